"""Jobs that apply the files delivered to `source` to the tables stored under `target`.

Tables missing from `target` are first built from the bronze tables in `source`. Each run writes
its ingested and quarantined records to its own directory under `deliveries`.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.dashboard import DashboardSession
from chandlery.analytics.facets import Selection
from chandlery.functions import column_map, aliased_columns
from chandlery.incremental import audit, compaction, merge, tables
from chandlery.incremental.bulk import BucketedSalesStore
from chandlery.incremental.changes import diff_star_schema
from chandlery.incremental.pair_counts import PairCounts
from chandlery.ingest import feeds
from chandlery.ingest.load import ingest_all, ingest_feed
from chandlery.layers import gold, silver
from chandlery.layers.model import Layers
from chandlery.layers.tables import SALE_SUMMARY_COLUMNS, STAR_PRIMARY_KEYS
from chandlery.operators.reshape import union_all
from chandlery.session import run_concurrently
from chandlery.sources.catalog import estimate_bucket_count
from chandlery.sources.lake import Lake
from chandlery.sources.tables import BRONZE_SALES, STATE_NAMES, Table

log = logging.getLogger(__name__)

UNDATED_SALES = Table("undated_sales")
REFRESH_AUDIT = Table("refresh_audit")

# The board's typical drill-down: all sales, the last year, then one channel and category in it.
DEFAULT_DASHBOARD_SELECTIONS = (
    {},
    {"year": [2024]},
    {"year": [2024], "channel": ["ecommerce"], "category": ["Propulsão"]},
)


def _get_run_lake(lake: Lake) -> Lake:
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return lake.within(f"deliveries/{run_id}")


def _ingest_delivery(lake: Lake, source: str, feed: feeds.Feed) -> DataFrame:
    run_lake = _get_run_lake(lake)
    records = ingest_feed(source, feed, run_lake, register=lake)
    if feed is feeds.SALES:
        run_lake.write(UNDATED_SALES, silver.undated_sales(records))
    return records


def _ingest_all_deliveries(lake: Lake, source: str) -> Mapping[Table, DataFrame]:
    run_lake = _get_run_lake(lake)
    delivered, _ = run_concurrently(
        lake.spark,
        lambda: ingest_all(source, run_lake, register=lake),
        lambda: Layers(lake.spark, source).start(lake, *tables.REFRESHED_TABLES),
    )
    run_lake.write(UNDATED_SALES, silver.undated_sales(delivered[feeds.SALES.table]))
    return delivered


def _ingest_and_refresh(lake: Lake, source: str, exchange_rate: Decimal) -> None:
    states = Lake(lake.spark, source).read(STATE_NAMES)
    merge.refresh_star(
        lake, _ingest_all_deliveries(lake, source), states, exchange_rate
    )


def incremental_gold_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    exchange_rate: Decimal = silver.EXCHANGE_RATE,
) -> DataFrame:
    """Apply all four feeds to the star schema, and return the fact joined to its dimensions."""
    lake = Lake(spark, target)
    _ingest_and_refresh(lake, source, exchange_rate)
    layers = Layers(spark, lake.root)
    customers = layers.customers.select("customer_id", "state")
    products = layers.products.select("product_id", "category", "unit_margin_pct")
    joined = gold.with_dimensions(layers.fact, customers, products, stored=True)
    return joined.select(
        *SALE_SUMMARY_COLUMNS, "state", "category", "unit_margin_pct"
    ).drop("quantity")


def gold_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    exchange_rate: Decimal = silver.EXCHANGE_RATE,
    since: int | None = None,
) -> DataFrame:
    """Publish the refreshed star schema as one new version, and return the changed rows.

    The latest version is compared with version `since`, which defaults to the previous one. No
    version is published if the files contain no new data, so a rerun returns the same diff. The
    first version that contains the star schema is treated as the baseline, not as a change.
    """
    lake = Lake(spark, target)
    _ingest_and_refresh(lake, source, exchange_rate)
    after = lake.as_of()
    before = lake.as_of(max(after.version.number - 1, 0) if since is None else since)
    is_first_version = since is None and not all(
        table.name in before.version.folders for table in STAR_PRIMARY_KEYS
    )
    return diff_star_schema(after if is_first_version else before, after)


def audited_gold_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    limits: Mapping[str, float] | None = None,
    exchange_rate: Decimal = silver.EXCHANGE_RATE,
) -> DataFrame:
    """Refresh the star schema using write-audit-publish, and return the audit report.

    `limits` overrides the maximum failure percentage by check name. If any check fails, the draft
    is discarded: readers still see the published version, and the next run retries the same
    deliveries.
    """
    lake = Lake(spark, target)
    checks = audit.override_check_limits(limits or {})
    delivered = _ingest_all_deliveries(lake, source)
    states = Lake(spark, source).read(STATE_NAMES)
    with lake.draft() as draft:
        published = lake.as_of(draft.version.number - 1)
        merge.refresh_star(draft, delivered, states, exchange_rate)
        report = _get_run_lake(lake).write(
            REFRESH_AUDIT, audit.audit_refresh(published, draft, checks)
        )
        if failed_checks := [
            row.check_name for row in report.filter("NOT passed").collect()
        ]:
            log.warning(
                "the refresh of %s is refused: %s", lake.root, ", ".join(failed_checks)
            )
            draft.discard()
    return report


def dashboard_session(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    selections: Sequence[Selection] | None = None,
    exchange_rate: Decimal = silver.EXCHANGE_RATE,
) -> DataFrame:
    """Run the dashboard queries before and after a gold refresh, within the same session."""
    lake, selections = Lake(spark, target), selections or DEFAULT_DASHBOARD_SELECTIONS
    Layers(spark, source).start(lake, *tables.REFRESHED_TABLES)
    with DashboardSession(spark, lake.root) as session:
        results = [session.answer(selection) for selection in selections]
        _ingest_and_refresh(lake, source, exchange_rate)
        results += [session.answer(selection) for selection in selections]
    return union_all(
        result.selectExpr(f"{n} AS request", "*") for n, result in enumerate(results, 1)
    )


def incremental_sales_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the delivered sales that are not stored yet, and return the full fact table."""
    lake = Lake(spark, target)
    layers = Layers(spark, source)
    delivered, _ = run_concurrently(
        spark,
        lambda: _ingest_delivery(lake, source, feeds.SALES),
        lambda: layers.start(
            lake, tables.FACT_SALES, tables.DIM_CUSTOMERS, tables.SILVER_COSTS
        ),
    )
    merge.insert_sales(lake, delivered)
    return lake.read(tables.FACT_SALES).select(*SALE_SUMMARY_COLUMNS, "file_id")


def gold_compaction(
    spark: SparkSession, source: str, target: str | None = None, max_writes: int = 1
) -> DataFrame:
    """Run the weekly load: append sales, compact fragmented partitions and return monthly totals.

    A monthly partition is fragmented once it spans more than `max_writes` writes.
    """
    lake = Lake(spark, target)
    incremental_sales_load(spark, source, lake.root)
    compacted = compaction.compact(lake, tables.FACT_SALES, max_writes)
    aggregates = aliased_columns(
        n_sales="count(*)", n_delivered="count(file_id)", net="sum(net)"
    )
    monthly_totals = (
        lake.read(tables.FACT_SALES).groupBy("year", "month").agg(*aggregates)
    )
    return monthly_totals.withColumns(
        column_map(
            compacted=compaction.build_partition_filter(tables.FACT_SALES, compacted)
        )
    )


def bulk_sales_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load delivered sales into the bucketed fact and return them; stored rows are not shuffled."""
    layers = Layers(spark, source)
    store = BucketedSalesStore(
        spark,
        target,
        database,
        buckets or estimate_bucket_count(layers.lake, BRONZE_SALES),
    )
    delivered, _ = run_concurrently(
        spark,
        lambda: _ingest_delivery(store.lake, source, feeds.SALES),
        lambda: store.start(layers),
    )
    return (
        store.add(delivered)
        .filter("file_id IS NOT NULL")
        .select(*SALE_SUMMARY_COLUMNS, "file_id")
    )


def customer_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the delivered records into the customer dimension, and return the full dimension."""
    lake = Lake(spark, target)
    layers = Layers(spark, source)
    delivered, _ = run_concurrently(
        spark,
        lambda: _ingest_delivery(lake, source, feeds.CUSTOMERS),
        lambda: layers.start(lake, tables.DIM_CUSTOMERS),
    )
    merge.upsert_customers(lake, delivered, layers.lake.read(STATE_NAMES))
    return merge.get_customer_changes(lake.read(tables.DIM_CUSTOMERS))


def cost_restatement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    exchange_rate: Decimal = silver.EXCHANGE_RATE,
) -> DataFrame:
    """Merge the delivered import costs, restate the fact, and return the sales that changed."""
    lake = Lake(spark, target)
    layers = Layers(spark, source)
    delivered, _ = run_concurrently(
        spark,
        lambda: _ingest_delivery(lake, source, feeds.COSTS),
        lambda: layers.start(lake, tables.FACT_SALES, tables.SILVER_COSTS),
    )
    merge.restate_costs(lake, delivered, exchange_rate)
    return lake.read(tables.RESTATED_SALES)


def incremental_basket_pairs(
    spark: SparkSession, source: str, target: str | None = None, min_customers: int = 2
) -> DataFrame:
    """Update pair counts with the delivered sales, and return the pairs whose count increased."""
    lake = Lake(spark, target)
    pair_counts = PairCounts(lake, min_customers)
    delivered, _ = run_concurrently(
        spark,
        lambda: _ingest_delivery(lake, source, feeds.SALES),
        lambda: pair_counts.is_started()
        or pair_counts.start(Layers(spark, source).sales),
    )
    pair_counts.add(delivered)
    return pair_counts.last_gains()
