"""Tests that the storage layout of the fact tables enables data skipping and avoids shuffles."""

import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chandlery.functions import aliased_columns
from chandlery.incremental.bulk import SALES, BucketedSalesStore
from chandlery.ingest import feeds
from chandlery.layers.jobs import gold_fact_sales
from chandlery.layers.model import Layers
from chandlery.layers.tables import FACT_SALES
from chandlery.operators.joins import semi_join_keys
from chandlery.session import run_concurrently
from chandlery.sources import layout, tables
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize
from chandlery.warehouse.load import WarehouseLoader
from chandlery.warehouse.lookups import Sought, StoredFact
from chandlery.warehouse.model import WarehouseModel
from chandlery.warehouse.tables import FACT_LINES
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.plans import NO_BROADCAST_CONF, get_final_plan, count_scanned_rows
from tests.tables import write_source_tables

N_SALES = 90_000
# Customer 0 is a hot key with a third of the sales. Other customers have about three sales
# each, and products about nine.
SALE_COLUMN_EXPRS = {
    "day": "string(make_date(2024, int(1 + id % 7), int(1 + id % 23)))",
    "customer": "if(id % 3 = 0, 0, pmod(xxhash64(id), 20000))",
    "product": "pmod(xxhash64(1, id), 10000)",
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Load a warehouse and a gold fact table, using small row groups to simulate a large table."""
    source = write_source_tables(tmp_path_factory.mktemp("many"))
    source_lake = Lake(spark, source)
    sales_df = spark.range(N_SALES).select("id", *aliased_columns(**SALE_COLUMN_EXPRS))
    ids_df = spark.range(20_000)
    table_specs = {
        tables.BRONZE_SALES: (sales_df, "id, id, customer, product, 1, 10, day, NULL"),
        tables.ERP_ORDER_LINES: (
            sales_df,
            "id, day, customer, product, 1, 10, 0, 'web', 'concluida'",
        ),
        tables.ERP_CUSTOMERS: (
            ids_df,
            "id, 'n' || id, NULL, NULL, 'SC', NULL, 'regata', NULL",
        ),
        tables.ERP_PRODUCTS: (
            ids_df,
            "id, 'p' || id, 'Casco', NULL, 4, 9, 1, NULL, NULL, 1, NULL",
        ),
    }
    for table, (df, exprs) in table_specs.items():
        typed_exprs = zip(exprs.split(", "), table.columns.items(), strict=True)
        columns = (
            f"({expr})::{data_type} AS {name}"
            for expr, (name, data_type) in typed_exprs
        )
        source_lake.write(table, df.selectExpr(*columns))

    warehouse = WarehouseLoader(spark, source, str(tmp_path_factory.mktemp("stored")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "ROW_GROUP_ROWS", 1024)
        run_concurrently(
            spark,
            warehouse.load,
            lambda: gold_fact_sales(spark, source, warehouse.lake.root),
        )
    return warehouse


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


@pytest.mark.parametrize("open_fact", [StoredFact.gold, StoredFact.warehouse])
def test_lookup_skips_most_fact_rows(stored, open_fact):
    fact = open_fact(stored.lake)
    unfiltered_df = fact.find(Sought())
    assert count_scanned_rows(unfiltered_df) == N_SALES
    all_rows = unfiltered_df.toArrow().to_pylist()
    sale = next(row for row in all_rows if row["order_id"] == "45001")
    customer = sale["customer_id"]
    product = sale["product_id"]
    cases = [
        (Sought.one("month", "2024-03"), lambda row: row["sale_date"].month == 3, 0.15),
        (Sought(order="45001"), lambda row: row == sale, 0.03),
        (Sought(customer=customer), lambda row: row["customer_id"] == customer, 0.1),
        (Sought(product=product), lambda row: row["product_id"] == product, 0.15),
    ]
    for criteria, predicate, max_scan_fraction in cases:
        result = fact.find(criteria)
        assert 0 < count_scanned_rows(result) < max_scan_fraction * N_SALES, criteria
        assert collect_sorted_rows(result, "order_id") == sorted(
            (r["order_id"],) for r in all_rows if predicate(r)
        )


@pytest.mark.parametrize("open_fact", [StoredFact.gold, StoredFact.warehouse])
def test_lookup_combines_filters_and_matches_ids_exactly(stored, open_fact):
    fact = open_fact(stored.lake)
    period = {"first_day": date(2024, 2, 23), "last_day": date(2024, 3, 1)}
    expected_ids = [
        n for n in range(0, N_SALES, 3) if (n % 7, n % 23) in ((1, 22), (2, 0))
    ]
    assert fact.find(Sought(**period, customer="0", status="concluida")).count() == len(
        expected_ids
    )
    for non_matching in (
        {"order": "007"},
        {"order": "it's"},
        {"channel": "fax"},
        {"status": "aberta"},
    ):
        assert fact.find(Sought(**non_matching)).isEmpty()


def test_semi_join_with_small_batch_skips_most_fact_rows(spark, stored):
    fact_df = stored.lake.read(FACT_SALES)
    matched_df = semi_join_keys(
        fact_df, "sale_id", spark.range(50_000, 50_005).toDF("sale_id")
    )
    assert count_scanned_rows(matched_df) < 0.1 * N_SALES and matched_df.count() == 5
    assert (
        semi_join_keys(
            fact_df, "sale_id", spark.range(-500, 500).toDF("sale_id")
        ).count()
        == 500
    )


def test_view_avoids_dimension_shuffles_and_bucket_skew(spark, stored, configure):
    configure(NO_BROADCAST_CONF)
    view_df = spark.table(stored.view)
    assert get_shuffle_keys(get_final_plan(view_df)) == ["product_id_slot"]
    assert_tables_equal(view_df, WarehouseModel(spark, stored.exports.root).wide)

    bucket_sizes = [0] * stored.buckets
    for path in Path(stored.lake.path(FACT_LINES).removeprefix("file:")).rglob(
        "part-*"
    ):
        bucket_sizes[int(re.search(r"_(\d+)\.c", path.name)[1])] += pq.read_metadata(
            path
        ).num_rows
    assert sum(bucket_sizes) == N_SALES and max(bucket_sizes) < 1.1 * min(bucket_sizes)


def test_bucketed_view_handles_edge_case_keys(spark, awkward, target):
    warehouse = WarehouseLoader(spark, awkward, target, buckets=3)
    warehouse.load()
    assert_tables_equal(
        spark.table(warehouse.view), run_reference_query("warehouse_wide_view", awkward)
    )
    assert (
        WarehouseLoader(spark, awkward, target, "another_catalog", buckets=9).buckets
        == 3
    )


def test_bulk_load_shuffles_only_incoming_batch_and_deduplicates_sales(
    spark, awkward, target, configure
):
    configure(NO_BROADCAST_CONF)
    incoming_df = spark.createDataFrame(
        run_reference_query("ingest_sales_csv", awkward)
    )
    incoming_df = incoming_df.toDF(*feeds.SALES.table.columns)
    store = BucketedSalesStore(spark, target)
    store.start(Layers(spark, awkward))
    new_sales_df = store.unseen(incoming_df)
    plan = get_final_plan(new_sales_df)
    assert get_shuffle_keys(plan) == ["sale_id"] and "Bucketed: true" in plan
    plan = get_final_plan(store.enriched(materialize(new_sales_df)))
    assert get_shuffle_keys(plan) == ["product_id_slot", "customer_id_slot"]
    assert plan.count("SortMergeJoin") == 2

    store.add(incoming_df.filter("file_id < 400"))
    task_dir = Path(
        target, f"{SALES.name}.parquet", "_temporary", "0", "task_1_0001_m_000000"
    )
    task_dir.mkdir(parents=True)
    committed_file = next(task_dir.parents[2].glob("part-*"))
    shutil.copyfile(
        committed_file, task_dir / committed_file.name.replace("part", "killed")
    )

    reopened_store = BucketedSalesStore(spark, target, "bulk_after_a_stop")
    reopened_store.start(Layers(spark, awkward))
    expected = run_reference_query("incremental_sales_load", awkward)
    assert_tables_equal(
        reopened_store.add(incoming_df).select(*expected.column_names), expected
    )
