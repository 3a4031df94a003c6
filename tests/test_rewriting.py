"""Tests for copy-on-write: only affected files are rewritten and every version stays readable."""

from pathlib import Path

import pytest

from chandlery.incremental import jobs
from chandlery.incremental.changes import diff_star_schema
from chandlery.incremental.compaction import compact
from chandlery.incremental.tables import REFRESHED_TABLES
from chandlery.layers.model import Layers
from chandlery.layers.tables import FACT_SALES
from chandlery.sources import lake as lakes
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.plans import count_scanned_rows
from tests.tables import make_landing_file, history, sales

NUMBERS_TABLE = Table(
    "numbers", {"id": "bigint", "part": "int"}, ("part",), versioned=True
)


@pytest.fixture
def lake(spark, tmp_path):
    """Create a lake with IDs 0-59 in two partitions, ten rows per file."""
    lake = Lake(spark, tmp_path / "a lake")
    lake.write(
        NUMBERS_TABLE,
        spark.range(60, numPartitions=6).selectExpr("id", "int(id DIV 30) AS part"),
    )
    return lake


def delete_rows(lake, condition):
    with lake.draft() as draft:
        locations = draft.places_of(
            NUMBERS_TABLE, draft.located(NUMBERS_TABLE).filter(condition)
        )
        remaining_df = draft.read_places(NUMBERS_TABLE, locations).filter(
            f"NOT ({condition})"
        )
        draft.rewrite(NUMBERS_TABLE, locations, remaining_df)


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def test_retired_file_is_skipped_but_readable_in_earlier_versions(lake):
    delete_rows(lake, "id = 10")
    first_version = lake.as_of(1)
    remaining_ids = [*range(10), *range(11, 60)]
    assert (
        ids(lake.read(NUMBERS_TABLE))
        == ids(lake.read(Table(NUMBERS_TABLE.name)))
        == remaining_ids
    )
    assert count_scanned_rows(lake.read(NUMBERS_TABLE)) == 59
    assert ids(first_version.read(NUMBERS_TABLE)) == list(range(60))
    assert ids(first_version.read_apart_from(lake, NUMBERS_TABLE)) == list(
        range(10, 20)
    )
    assert ids(lake.read_apart_from(first_version, NUMBERS_TABLE)) == list(
        range(11, 20)
    )

    assert lake.superseded(NUMBERS_TABLE, keep=2) == []
    (superseded_file,) = lake.superseded(NUMBERS_TABLE, keep=1)
    Path(superseded_file).write_bytes(b"made up to be unreadable")
    assert ids(lake.read(NUMBERS_TABLE)) == remaining_ids


def test_retired_file_entries_are_removed_with_their_directory(spark, lake):
    def count_retired_files():
        return len(lake.version.retired.get(NUMBERS_TABLE.name, []))

    delete_rows(lake, "id IN (0, 10, 30)")
    lake.append(NUMBERS_TABLE, spark.sql("SELECT 60L AS id, 2 AS part"))
    assert count_retired_files() == 3
    delete_rows(lake, "id IN (1, 11, 20)")
    assert count_retired_files() == 1
    assert compact(lake, NUMBERS_TABLE) == [(1,)] and count_retired_files() == 0
    assert ids(lake.read(NUMBERS_TABLE)) == sorted(
        set(range(61)) - {0, 1, 10, 11, 20, 30}
    )


def test_exceeding_max_retired_rewrites_whole_directories(lake, monkeypatch):
    monkeypatch.setattr(lakes, "MAX_RETIRED", 1)
    delete_rows(lake, "id = 0")
    delete_rows(lake, "id = 10")
    assert not lake.version.retired
    assert ids(lake.read(NUMBERS_TABLE)) == sorted(set(range(60)) - {0, 10})
    assert ids(lake.read_apart_from(lake.as_of(2), NUMBERS_TABLE)) == list(
        range(11, 30)
    )


def test_cost_update_across_all_partitions_rewrites_few_rows_and_can_be_rolled_back(
    spark, make_source, configure, target
):
    sale_rows = (
        (n, 1, n % 100, 1, 200.0, f"2024-0{1 + n % 3}-05") for n in range(3000)
    )
    new_cost = {"product_id": 42, "historic_data": history(("01/01/2024", 20))}
    source = make_source(
        bronze_sales=sales(*sale_rows),
        bronze_costs=[
            (n, n, None, None, history(("01/01/2023", 10.0))) for n in range(100)
        ],
        landing_files=[make_landing_file(1, "costs", new_cost)],
    )
    lake = Lake(spark, target)
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    configure({coalesce_key: "false", "spark.sql.shuffle.partitions": "48"})
    Layers(spark, source).start(lake, FACT_SALES)
    configure({coalesce_key: "true", "spark.sql.shuffle.partitions": "8"})
    Layers(spark, source).start(lake, *REFRESHED_TABLES)
    before = lake.as_of()

    assert_tables_equal(
        jobs.gold_publish(spark, source, target),
        run_reference_query("gold_publish", source),
    )
    assert_tables_equal(
        lake.read(FACT_SALES), run_reference_query("refreshed_fact", source)
    )
    assert 30 <= lake.read_apart_from(before, FACT_SALES).count() < 450

    refreshed = lake.as_of()
    files_before_restore = set(Path(target).rglob("*.parquet"))
    lake.restore(before.version.number)
    assert_tables_equal(
        lake.read(FACT_SALES), run_reference_query("gold_fact_sales", source)
    )
    assert (
        collect_sorted_rows(diff_star_schema(refreshed, lake.as_of()), "profit_change")
        == [(51,)] * 30
    )
    assert set(Path(target).rglob("*.parquet")) == files_before_restore
    assert_tables_equal(
        jobs.gold_publish(spark, source, target),
        run_reference_query("gold_publish", source),
    )
