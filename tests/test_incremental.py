"""Tests for incremental loads: multiple batches, reruns, out-of-order files and crash recovery."""

import json
import shutil
from collections import Counter, defaultdict
from decimal import Decimal
from functools import partial
from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from chandlery.incremental import jobs, tables
from chandlery.incremental.pair_counts import PAIR_COUNTS, PairCounts
from chandlery.ingest import feeds
from chandlery.layers.silver import clean_sales
from chandlery.layers.tables import SALE_SUMMARY_COLUMNS
from chandlery.session import run_concurrently
from chandlery.sources.lake import BatchTable, Lake
from chandlery.sources.tables import Table
from chandlery.sources.versions import VersionHistory
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.stops import stopped_at
from tests.tables import (
    parse_landing_files_as_bronze,
    make_landing_file,
    drop,
    frame,
    history,
    sales,
)


@pytest.fixture
def halves(make_source):
    """Return two edge-case sources, holding the first and second half of the landing files."""
    table_rows = generate_edge_case_tables()
    files = table_rows.pop("landing_files")
    return [
        make_source(**table_rows, landing_files=batch)
        for batch in (files[:60], files[60:])
    ]


def test_sales_load_is_idempotent_across_batches_and_crashes(
    spark, awkward, halves, target
):
    with stopped_at(Lake, "append", after=True):
        jobs.incremental_sales_load(spark, halves[0], target)
    assert (
        Lake(spark, target)
        .read(tables.FACT_SALES)
        .filter("file_id IS NOT NULL")
        .isEmpty()
    )
    with stopped_at(VersionHistory, "publish", after=True):
        jobs.incremental_sales_load(spark, halves[0], target)
    jobs.incremental_sales_load(spark, halves[1], target)
    result = jobs.incremental_sales_load(spark, awkward, target)
    assert_tables_equal(result, run_reference_query("incremental_sales_load", awkward))
    undated_df = spark.read.parquet(f"{target}/deliveries/*/undated_sales.parquet")
    assert set(collect_sorted_rows(undated_df, "reason")) == {("unreadable_date",)}


def test_append_ignores_uncommitted_files_from_killed_write(spark, target):
    lake = Lake(spark, target)
    table = Table("numbers", {"id": "bigint"})
    lake.write(table, spark.range(1, numPartitions=1))
    task_dir = Path(lake.path(table), "_temporary", "0", "task_1_0001_m_000000")
    task_dir.mkdir(parents=True)
    shutil.copyfile(
        next(Path(lake.path(table)).glob("part-*")), task_dir / "part-killed.parquet"
    )
    lake.append(table, spark.range(1, 2))
    assert collect_sorted_rows(lake.read(table)) == [(0,), (1,)]


def test_customer_upsert_keeps_latest_record_per_customer(spark, awkward, make_source):
    def get_reference_rows(name, source):
        return [
            tuple(row.values()) for row in run_reference_query(name, source).to_pylist()
        ]

    initial = {
        code: details
        for code, *details in get_reference_rows("gold_dim_customers", awkward)
    }
    expected = {
        code: (code, *details, "unchanged", None) for code, details in initial.items()
    }
    cleaned = sorted(
        get_reference_rows(
            "silver_customers", make_source(**parse_landing_files_as_bronze(awkward))
        )
    )
    file_ids = sorted(
        row[0] for row in get_reference_rows("ingest_customers_json", awkward)
    )
    for file_id, (_, code, *details) in zip(file_ids, cleaned, strict=True):
        matched_status = "unchanged" if initial.get(code) == details else "updated"
        expected[code] = (
            code,
            *details,
            matched_status if code in initial else "inserted",
            file_id,
        )
    assert collect_sorted_rows(jobs.customer_upsert(spark, awkward)) == sorted(
        expected.values()
    )


def test_customer_upsert_is_independent_of_load_order(spark, make_source, target):
    def make_record(code, email):
        return {"code": code, "full_name": "ana", "location": "Vila/SC", "email": email}

    def build_source(*files):
        customers = [
            (code, "ANA ", "SC, Vila", code, "a@a.example") for code in (1, 2, 3)
        ]
        return make_source(bronze_customers=customers, landing_files=list(files))

    early = make_landing_file(
        1,
        "customers",
        [make_record(1, "b@a.example"), make_record(4, "x"), {"code": "5"}],
    )
    late = make_landing_file(
        2,
        "customers",
        [make_record(1, "a@a.example"), make_record(2, "x"), {"code": 2}],
    )
    original_details = ("Ana", "a@a.example", True, "Vila", "SC")
    expected = [
        (1, *original_details, "unchanged", 2),
        (2, None, None, False, "Desconhecida", "NA", "updated", 2),
        (3, *original_details, "unchanged", None),
        (4, "Ana", "x", False, "Vila", "SC", "inserted", 1),
    ]
    assert (
        collect_sorted_rows(jobs.customer_upsert(spark, build_source(early, late)))
        == expected
    )

    jobs.customer_upsert(spark, build_source(early), target)
    with stopped_at(VersionHistory, "publish"):
        jobs.customer_upsert(spark, build_source(late), target)
    assert (
        collect_sorted_rows(jobs.customer_upsert(spark, build_source(late), target))
        == expected
    )
    assert (
        collect_sorted_rows(jobs.customer_upsert(spark, build_source(early), target))
        == expected
    )


def test_restatement_recovers_from_crash_and_skips_unaffected_partitions(
    spark, make_source, target
):
    def make_cost(product_id, usd_price):
        return {
            "product_id": product_id,
            "historic_data": history(("01/01/2001", usd_price)),
        }

    source = make_source(
        bronze_sales=sales(
            (1, 1, 1, 2, 300.0, "2024-01-05"),
            (2, 1, 2, 1, 100.0, "2024-01-05"),
            (3, 1, 2, 1, 100.0, "2023-01-05"),
            (4, 1, 3, 1, 100.0, "2024-01-05"),
        ),
        bronze_costs=[
            (n, n, None, None, history(("01/01/2023", 10.0))) for n in (1, 2)
        ],
        landing_files=[
            make_landing_file(
                1, "costs", [make_cost(1, 20), make_cost(1, None), make_cost(3, 1)]
            )
        ],
    )
    lake = Lake(spark, target)
    with stopped_at(VersionHistory, "publish", lambda _, version: version.number == 2):
        jobs.cost_restatement(spark, source, target)
    files_2023 = {
        path
        for path in lake.read(tables.FACT_SALES).inputFiles()
        if "year=2023" in path
    }

    for _ in range(2):
        restated_df = jobs.cost_restatement(spark, source, target)
        assert_tables_equal(
            restated_df, run_reference_query("cost_restatement", source)
        )
        fact_rows = collect_sorted_rows(lake.read(tables.FACT_SALES), "sale_id", "cost")
        assert fact_rows == [(1, 2 * 102), (2, 51), (3, 51), (4, Decimal("5.10"))]
        assert collect_sorted_rows(lake.read(tables.SILVER_COSTS), "unit_cost_usd") == [
            (1,),
            (10,),
            (20,),
        ]
    files_after = lake.read(tables.FACT_SALES).inputFiles()
    assert files_2023 and files_2023 == {
        path for path in files_after if "year=2023" in path
    }


def test_pair_count_increments_are_not_double_counted_on_retry(spark, awkward, target):
    def is_final_write(batch_table, batch_number, df):
        return batch_table.table is PAIR_COUNTS and batch_number == 1

    with stopped_at(BatchTable, "write", is_final_write):
        jobs.incremental_basket_pairs(spark, awkward, target)
    for _ in range(2):
        increments_df = jobs.incremental_basket_pairs(spark, awkward, target)
        assert_tables_equal(
            increments_df, run_reference_query("incremental_basket_pairs", awkward)
        )


@pytest.mark.parametrize("min_customers", [1, 2])
def test_incremental_pair_counts_match_full_recount_as_largest_basket_changes(
    spark, target, min_customers
):
    rng, purchases = Random(4), []

    def make_batch(customer, products):
        batch = [(customer, product) for product in products]
        batch += [(rng.randint(1, 12), rng.randint(1, 20)) for _ in range(15)]
        rows = [
            (1, n, n, *sale, 1, 1.0, "2025-01-01")
            for n, sale in enumerate(batch, len(purchases))
        ]
        purchases.extend(batch)
        return frame(spark, rows, feeds.SALES.table.ddl)

    def recount_pairs():
        baskets = defaultdict(set)
        for customer, product in purchases:
            baskets[customer].add(product)
        return Counter(
            pair for ids in baskets.values() for pair in combinations(sorted(ids), 2)
        )

    pair_counts = PairCounts(Lake(spark, target), min_customers)
    pair_counts.start(clean_sales(make_batch(13, range(255)), feeds.DELIVERY_ORDER))
    for customer, products in [(13, [255]), (13, [256, 257]), (2, range(200, 500))]:
        before = recount_pairs()
        pair_counts.add(make_batch(customer, products))
        after = sorted(
            (*pair, n) for pair, n in recount_pairs().items() if n >= min_customers
        )
        assert collect_sorted_rows(pair_counts.current()) == after
        increments = [(a, b, before[a, b], n) for a, b, n in after if n > before[a, b]]
        assert collect_sorted_rows(pair_counts.last_gains()) == increments


def test_loading_landing_folders_separately_matches_combined_load(
    spark, make_source, tmp_path
):
    def make_landing_folder(*days):
        source = make_source(
            bronze_sales=sales((1, 1, 1, 1, 90.0, "2024-01-05")), plain_files=True
        )
        for day in days:
            cost = {"product_id": 1, "historic_data": history(("01/01/2024", day + 1))}
            customer = {"code": 1, "email": str(day)}
            drop(source, f"customers/{9 - day}.json", json.dumps(customer), day)
            drop(source, f"costs/{9 - day}.json", json.dumps(cost), day)
        return source

    def load_and_collect(name, *sources):
        lake = Lake(spark, tmp_path / name)
        for source in sources:
            customers_df = jobs.customer_upsert(spark, source, lake.root)
            jobs.cost_restatement(spark, source, lake.root)
        return collect_sorted_rows(
            customers_df, "email", "file_id"
        ), collect_sorted_rows(lake.read(tables.FACT_SALES), "cost")

    day_1 = make_landing_folder(1)
    day_2 = make_landing_folder(2)
    runs = {
        "both": [make_landing_folder(1, 2)],
        "in_turn": [day_1, day_2, day_1],
        "late": [day_2, day_1],
    }
    combined, *separate = run_concurrently(
        spark, *(partial(load_and_collect, name, *run) for name, run in runs.items())
    )
    assert (combined[0][0][0], combined[1]) == ("2", [(Decimal("15.30"),)])
    assert separate == [combined, combined]


def test_incremental_gold_refresh_matches_full_rebuild(
    spark, awkward, halves, make_source, target
):
    bronze_rows = generate_edge_case_tables()
    new_rows = parse_landing_files_as_bronze(awkward)
    per_record_source = make_source(
        bronze_costs=[(n, n, *rest) for n, _, *rest in new_rows["bronze_costs"]]
    )
    valid_cost_ids = (
        run_reference_query("silver_costs", per_record_source)
        .drop_null()["product_id"]
        .to_pylist()
    )
    new_rows["bronze_costs"] = [
        row for row in new_rows["bronze_costs"] if row[0] in valid_cost_ids
    ]
    for name, rows in new_rows.items():
        # Deduplication keeps the first record for sales and the latest for every other table.
        sort_sign = 1 if name == "bronze_sales" else -1
        bronze_rows[name] += [
            (sort_sign * (row_number + 10**6), *rest) for row_number, *rest in rows
        ]
    full_source = make_source(**bronze_rows)
    attributes = run_reference_query("dashboard_frame", full_source)
    attributes = attributes.select(["sale_id", "state", "category", "unit_margin_pct"])
    fact = (
        run_reference_query("gold_fact_sales", full_source)
        .select(SALE_SUMMARY_COLUMNS)
        .drop_columns("quantity")
    )

    jobs.incremental_gold_refresh(spark, halves[0], target)
    with stopped_at(VersionHistory, "publish"):
        jobs.incremental_gold_refresh(spark, halves[1], target)
    assert_tables_equal(
        jobs.incremental_gold_refresh(spark, awkward, target),
        fact.join(attributes, "sale_id"),
    )
    products_df = Lake(spark, target).read(tables.DIM_PRODUCTS)
    assert_tables_equal(
        products_df, run_reference_query("gold_dim_products", full_source)
    )
