"""Tests for star schema versioning: snapshot isolation, incremental writes and the dashboard."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chandlery.analytics.dashboard import DashboardSession
from chandlery.functions import column_map
from chandlery.incremental import jobs
from chandlery.incremental.audit import audit_refresh
from chandlery.incremental.changes import diff_star_schema
from chandlery.incremental.compaction import compact
from chandlery.incremental.tables import REFRESHED_TABLES
from chandlery.layers.model import Layers
from chandlery.layers.tables import DIM_PRODUCTS, FACT_SALES
from chandlery.operators.reshape import union_all
from chandlery.sources import files
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table
from chandlery.sources.versions import ConcurrentWriteError, VersionHistory, Version
from tests.compare import collect_sorted_rows
from tests.stops import stopped_at
from tests.tables import make_landing_file, history, sales, make_sales_file

NUMBERS_TABLE = Table(
    "numbers", {"id": "bigint", "part": "int"}, ("part",), versioned=True
)
EXPECTED_CHANGES = [
    ("gold_dim_customers", 2, "updated", "state", None),
    ("gold_dim_products", 1, "updated", "unit_cost_brl,unit_margin_pct", None),
    ("gold_fact_sales", 1, "updated", "cost,profit,margin_pct", -51),
    ("gold_fact_sales", 2, "updated", "channel", 0),
    ("gold_fact_sales", 9, "inserted", None, 19),
]


@pytest.fixture
def shop(make_source):
    """Build a source with three months of sales and one pending change per month.

    A cost update affects January, a customer location update February and a new sale March.
    """
    unchanged_customer = {"code": 1, "full_name": "ANA", "location": "SP, Vila"}
    return make_source(
        bronze_sales=sales(
            (1, 1, 1, 1, 200.0, "2024-01-05"),
            (2, 2, 2, 1, 100.0, "2024-02-05"),
            (3, 1, 2, 1, 100.0, "2024-03-05"),
            (4, 1, 2, 1, 100.0, "2024-01-06"),
        ),
        bronze_products=[(n, "Boia", "200", n, "Ancoragem") for n in (1, 2)],
        bronze_customers=[
            (1, "ana", "Vila/SP", 1, None),
            (2, None, "Vila/SP", 2, None),
        ],
        bronze_costs=[
            (n, n, None, None, history(("01/01/2023", 10.0))) for n in (1, 2)
        ],
        landing_files=[
            make_landing_file(
                1,
                "costs",
                {"product_id": 1, "historic_data": history(("01/01/2024", 20))},
            ),
            make_landing_file(
                2, "customers", [unchanged_customer, {"code": 2, "location": "Vila/SC"}]
            ),
            make_sales_file(3, "3,1,2,1,1.0,2024-03-05", "9,1,2,1,70.0,2024-03-09"),
        ],
    )


def numbers(spark, *ids):
    return (
        spark.range(10)
        .filter(f"id IN {(-1, *ids)}")
        .selectExpr("id", "int(id % 2) AS part")
    )


def collect_star_summary(star):
    return (
        star.fact.selectExpr("sum(profit)").first()[0],
        collect_sorted_rows(star.customers, "state"),
        collect_sorted_rows(star.products, "unit_cost_brl"),
    )


def test_readers_see_consistent_snapshot_across_interrupted_refresh(
    spark, shop, target
):
    lake = Lake(spark, target)
    old_summary = (296, [("SP",), ("SP",)], [(51,), (51,)])
    with stopped_at(files, "rename", lambda *paths: paths[-1].endswith("/2")):
        jobs.gold_publish(spark, shop, target)
    assert collect_star_summary(Layers(spark, target)) == old_summary
    old_reader = Layers(spark, target)
    files_before = set(Path(target).rglob("part-*.parquet"))

    for _ in range(2):
        changes_df = jobs.gold_publish(spark, shop, target)
        assert collect_sorted_rows(changes_df) == EXPECTED_CHANGES
    assert lake.version.number == 2
    assert (
        collect_star_summary(old_reader)
        == collect_star_summary(Layers(spark, target, version=1))
        == old_summary
    )
    assert collect_star_summary(Layers(spark, target)) == (
        296 - 51 + 19,
        [("SC",), ("SP",)],
        [(51,), (102,)],
    )

    # January and February are rewritten once; for March, only the new sale is appended.
    new_files = (
        set(Path(target).rglob(f"{FACT_SALES.name}*/**/part-*.parquet")) - files_before
    )
    sale_ids = [
        sale_id
        for path in new_files
        for sale_id in pq.ParquetFile(path).read()["sale_id"].to_pylist()
    ]
    assert sorted(sale_ids) == [1, 2, 4, 9]
    assert len([path for path in changes_df.inputFiles() if "month=3" in path]) == 1


def test_refresh_propagates_pending_changes_from_standalone_loads(spark, shop, target):
    lake = Lake(spark, target)
    Layers(spark, shop).start(lake, *REFRESHED_TABLES)
    jobs.customer_upsert(spark, shop, target)
    jobs.cost_restatement(spark, shop, target)
    assert (
        collect_sorted_rows(jobs.gold_publish(spark, shop, target, since=1))
        == EXPECTED_CHANGES
    )

    before = lake.as_of()
    lake.write(DIM_PRODUCTS, lake.read(DIM_PRODUCTS).filter("product_id = 1"))
    expected_deletes = [("gold_dim_products", 2, "deleted", None, None)]
    assert (
        collect_sorted_rows(diff_star_schema(before, lake.as_of())) == expected_deletes
    )


def test_dashboard_session_caches_gold_and_reloads_after_refresh(spark, shop, target):
    def get_totals(session, **filters):
        return collect_sorted_rows(
            session.answer(filters).filter("section = 'total'"), "n_sales", "profit"
        )

    def count_cached_rdds():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    lake = Lake(spark, target)
    cached_before = count_cached_rdds()
    Layers(spark, shop).start(lake, *REFRESHED_TABLES)
    with DashboardSession(spark, target) as session:
        assert get_totals(session) == [(4, 296)]

        # Truncate the files so that any further read of the gold layer would fail.
        contents = {
            path: path.read_bytes() for path in Path(target).rglob("part-*.parquet")
        }
        for path in contents:
            path.write_bytes(b"")
        assert get_totals(session, month=[1]) == [(2, 198)]
        assert get_totals(session, channel=["loja_fisica"]) == [(0, 0)]
        for path, content in contents.items():
            path.write_bytes(content)

        jobs.incremental_gold_refresh(spark, shop, target)
        assert get_totals(session, channel=["loja_fisica"]) == [(1, Decimal(49))]
        assert count_cached_rdds() == cached_before + 1
    assert count_cached_rdds() == cached_before
    with pytest.raises(ValueError, match="published"):
        DashboardSession(spark, shop).answer({})


def test_rejected_refresh_is_not_published_and_retries_without_data_loss(
    spark, shop, target
):
    lake = Lake(spark, target)
    with pytest.raises(ValueError, match="unknown checks"):
        jobs.audited_gold_refresh(spark, shop, target, limits={"typo": 1})

    # With a mistyped exchange rate, the new cost turns one of the four stored sales into a loss.
    rejected_df = jobs.audited_gold_refresh(
        spark, shop, target, exchange_rate=Decimal(51)
    )
    assert collect_sorted_rows(rejected_df.filter("NOT passed")) == [
        ("turned_to_loss", 4, 1, 10, False, False)
    ]
    assert lake.version.number == 1
    assert collect_star_summary(Layers(spark, target)) == (
        296,
        [("SP",), ("SP",)],
        [(51,), (51,)],
    )
    assert len(lake.superseded(FACT_SALES)) == 3

    accepted_df = jobs.audited_gold_refresh(
        spark, shop, target, limits={"turned_to_loss": 0}
    )
    assert set(collect_sorted_rows(accepted_df, "n_sales", "n_failed", "accepted")) == {
        (1, 0, True),
        (4, 0, True),
    }
    assert (
        collect_sorted_rows(diff_star_schema(lake.as_of(1), lake.as_of(2)))
        == EXPECTED_CHANGES
    )


def test_audit_counts_violations_of_every_check(spark, shop, target):
    lake = Lake(spark, target)
    Layers(spark, shop).start(lake, *REFRESHED_TABLES)
    before = lake.as_of()
    fact_df = lake.read(FACT_SALES)
    orphan_columns = column_map(
        sale_id="7L", customer_id="8L", product_id="9L", net="-net"
    )
    corrupted_dfs = [
        fact_df.filter("sale_id = 1"),
        fact_df.filter("sale_id = 2").withColumns(column_map(net="-net")),
        fact_df.filter("sale_id = 3").withColumns(column_map(profit="-profit")),
        fact_df.filter("sale_id = 4").withColumns(
            orphan_columns | column_map(cost="nullif(cost, cost)")
        ),
    ]
    lake.write(FACT_SALES, union_all(corrupted_dfs))
    assert (
        collect_sorted_rows(audit_refresh(before, lake.as_of()), "n_failed", "passed")
        == [(1, False)] * 7
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, target
):
    lake = Lake(spark, target)
    table = replace(NUMBERS_TABLE, cluster_by=("id",))
    for ids in [(7, 2), (1, 4), (5,), (3, 9)]:
        lake.append(table, numbers(spark, *ids))
    before = lake.as_of()
    assert lake.writes_by_partition(table) == {(0,): 2, (1,): 4}

    assert compact(lake, table, max_writes=2) == [(1,)]
    assert collect_sorted_rows(lake.read(table)) == collect_sorted_rows(
        before.read(table)
    )
    (compacted_file,) = lake.read_apart_from(before, table).inputFiles()
    assert [row.id for row in spark.read.parquet(compacted_file).collect()] == [
        1,
        3,
        5,
        7,
        9,
    ]
    assert compact(lake, table, max_writes=2) == []
    assert lake.version.number == before.version.number + 1


def test_concurrent_write_rejects_second_commit(spark, target):
    lake = Lake(spark, target)
    with pytest.raises(ConcurrentWriteError), lake.draft() as stale_draft:
        stale_draft.write(NUMBERS_TABLE, numbers(spark, 1))
        assert not lake.holds(NUMBERS_TABLE)
        lake.write(NUMBERS_TABLE, numbers(spark, 2))
    assert collect_sorted_rows(lake.read(NUMBERS_TABLE), "id") == [(2,)]


def test_unversioned_table_is_migrated_and_superseded_directories_are_listed(
    spark, target
):
    lake = Lake(spark, target)
    numbers(spark, 1, 2).write.parquet(lake.path(NUMBERS_TABLE))
    lake.append(NUMBERS_TABLE, numbers(spark, 3))
    lake.append(NUMBERS_TABLE, numbers(spark, 4), replacing=[(0,)])
    assert collect_sorted_rows(lake.read(NUMBERS_TABLE), "id") == [(1,), (3,), (4,)]
    assert collect_sorted_rows(lake.as_of(1).read(NUMBERS_TABLE), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert lake.superseded(NUMBERS_TABLE, keep=2) == []
    assert collect_sorted_rows(
        spark.read.parquet(*lake.superseded(NUMBERS_TABLE, keep=1))
    ) == [(2,)]


def test_version_history_finds_latest_version(spark, target):
    version_history = VersionHistory(spark, target)
    for number in range(1, 20):
        assert version_history.latest_number() == number - 1
        version_history.publish(Version(number, {"table": [str(number)]}))
    assert version_history.version(7).folders == {"table": ["7"]}
    with pytest.raises(ValueError, match="version 20"):
        version_history.version(20)
