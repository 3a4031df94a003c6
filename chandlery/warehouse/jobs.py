"""Jobs that load the warehouse under `target` from the exports in `source`, and report on it."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import facets
from chandlery.functions import literal
from chandlery.layers.jobs import gold_fact_sales
from chandlery.layers.tables import FACT_SALES
from chandlery.operators.reshape import union_all
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize
from chandlery.sources.tables import Table
from chandlery.warehouse import customer_page as page
from chandlery.warehouse import measures
from chandlery.warehouse.lines import filter_completed
from chandlery.warehouse.load import WarehouseLoader
from chandlery.warehouse.lookups import Sought, StoredFact
from chandlery.warehouse.model import WarehouseModel
from chandlery.warehouse.reports import REPORTS, run_reports
from chandlery.warehouse.tables import FACT_LINES, WIDE_VIEW

SLICER_CUBE = Table("slicer_cube")


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Create the warehouse if needed, load it once, and return its objects with row counts."""
    loader = WarehouseLoader(spark, source, target, database, buckets)
    loader.load()
    return loader.inventory()


def warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the warehouse twice and return the row counts after each load, to show idempotency."""
    root = Lake(spark, target).root
    first_counts_df = warehouse_refresh(spark, source, root, database)
    first_counts_df = materialize(
        first_counts_df.selectExpr("object_name", "n_rows AS rows_first")
    )
    second_counts_df = warehouse_refresh(spark, source, root, database)
    return first_counts_df.join(
        second_counts_df.withColumnRenamed("n_rows", "rows_second"), "object_name"
    )


def warehouse_dim_date(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the date dimension, inserting only missing dates."""
    return WarehouseLoader(spark, source, target).load_calendar()


def warehouse_dim_channel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new channels into the channel dimension, preserving existing ids."""
    return WarehouseLoader(spark, source, target).load_channels()


def warehouse_dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the customer dimension, without phone, tax number or postcode."""
    return WarehouseLoader(spark, source, target).load_customers()


def warehouse_dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the product dimension with supplier, stock and unit margin."""
    return WarehouseLoader(spark, source, target).load_products()


def warehouse_fact_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the channel and product dimensions, then the order-line fact, quarantining bad rows."""
    loader = WarehouseLoader(spark, source, target)
    run_concurrently(spark, loader.load_channels, loader.load_products)
    return loader.load_lines()


def fact_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
    customer: str | None = None,
    product: str | None = None,
    order: str | None = None,
    channel: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Query both sales fact tables by date range, customer, product, order, channel or status.

    A fact table missing from `source` is first built under `target`. With no filters, return the
    rows of the month, customer, product and order with the `most` and the `fewest` rows.
    """
    source_lake = Lake(spark, source)
    target_lake = Lake(spark, target)

    def ensure_table(table: Table, load_job: Callable[..., DataFrame]) -> Lake:
        if source_lake.holds(table):
            return source_lake
        load_job(spark, source, target_lake.root)
        return target_lake

    def query_fact(fact_name: str, fact: StoredFact) -> DataFrame:
        def add_labels(lookup_type: str, pick: str, rows: DataFrame) -> DataFrame:
            labels = {"fact": fact_name, "lookup": lookup_type, "pick": pick}
            return rows.selectExpr(
                *(f"{literal(labels[key])} AS {key}" for key in labels), "*"
            )

        matched_df = add_labels("conditions", "asked", fact.find(filters))
        if filters != Sought():
            return matched_df
        extreme_dfs = (
            add_labels(lookup_type, pick, fact.find(Sought.one(lookup_type, value)))
            for lookup_type, *values in fact.extremes()
            for pick, value in zip(("most", "fewest"), values)
        )
        return union_all([matched_df.limit(0), *extreme_dfs])

    date_bounds = (day and date.fromisoformat(day) for day in (first_day, last_day))
    filters = Sought(*date_bounds, customer, product, order, channel, status)
    result_dfs = run_concurrently(
        spark,
        lambda: query_fact(
            "gold", StoredFact.gold(ensure_table(FACT_SALES, gold_fact_sales))
        ),
        lambda: query_fact(
            "warehouse",
            StoredFact.warehouse(ensure_table(FACT_LINES, warehouse_fact_lines)),
        ),
    )
    return union_all(result_dfs)


def warehouse_wide_view(spark: SparkSession, source: str) -> DataFrame:
    """Register `warehouse_wide_view`, the lines with all their dimensions, for SQL users."""
    wide_df = WarehouseModel(spark, source).wide
    wide_df.createOrReplaceTempView(WIDE_VIEW)
    return wide_df


def warehouse_report_pack(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    reports: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Run the selected reports (all by default) and write each as a table under `reports`.

    The written tables also include the `name` for each product and customer id.
    """
    report_dfs = run_reports(
        filter_completed(warehouse_wide_view(spark, source)), reports
    )
    lake = Lake(spark, target).within("reports")
    write_tasks = (
        partial(lake.write, Table(name), df) for name, df in report_dfs.items()
    )
    return union_all(run_concurrently(spark, *write_tasks)).drop("name")


def measure_catalog(
    spark: SparkSession, source: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the dashboard's measures per year and overall, also grouped by any `by` columns."""
    return measures.measure_catalog(
        filter_completed(WarehouseModel(spark, source).wide), by
    )


def slicer_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Precompute and write the dashboard's measures for every combination of its four filters."""
    cube_df = measures.slicer_cube(filter_completed(WarehouseModel(spark, source).wide))
    return Lake(spark, target).write(SLICER_CUBE, cube_df)


def customer_page(
    spark: SparkSession,
    source: str,
    selection: facets.Selection | None = None,
    enabled: Sequence[str] = facets.FACETS,
    rows: bool = False,
) -> DataFrame:
    """Return the dashboard's filtered customer page, or the matching order lines if `rows`."""
    query_fn = facets.filtered_rows if rows else page.customer_page
    filters = facets.opening(selection, page.DEFAULT_FILTERS, enabled)
    return query_fn(WarehouseModel(spark, source).wide, filters, enabled)


def cancellation_stats(spark: SparkSession, source: str) -> DataFrame:
    """Summarize cancelled and returned orders and the resulting lost revenue."""
    return measures.cancellation_stats(WarehouseModel(spark, source).lines)


def time_intelligence(
    spark: SparkSession, source: str, by: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Compare each series' monthly revenue month over month and year over year."""
    return measures.time_intelligence(
        filter_completed(WarehouseModel(spark, source).lines), by
    )
