"""Tests for incremental archive sync. All files, including the malformed ones, are synthetic."""

import os
from pathlib import Path

import pytest

from chandlery.ingest import feeds, jobs
from chandlery.ingest.load import ingest_all
from chandlery.ingest.sync import FILE_OVERHEAD_BYTES, read_synced_tables
from chandlery.sources.lake import Lake
from chandlery.sources.versions import VersionHistory
from tests.compare import collect_sorted_rows
from tests.stops import stopped_at
from tests.tables import SALES_HEADER, drop

SALES_FILTER = "dataset = 'sales'"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "archive")


def make_sales_csv(*sale_ids):
    return "\n".join(
        [SALES_HEADER, *(f"{sale_id},1,1,1,1,hoje" for sale_id in sale_ids)]
    )


def read_stored_ids(lake):
    return [
        sale_id
        for (sale_id,) in collect_sorted_rows(
            read_synced_tables(lake)[feeds.SALES.table], "id"
        )
    ]


def test_incremental_sync_matches_full_load(spark, root, target):
    lake = Lake(spark, target)
    for mtime in range(12):
        drop(root, f"sales/old/{mtime:02}.csv", make_sales_csv(100 + mtime), mtime)
    drop(root, "sales/_resent.csv", make_sales_csv(1, "x", 2), 20)
    drop(root, "customers/copying.json", '[{"code": 4}, {"co', 21)
    jobs.sync_archive(spark, root, target)

    drop(root, "sales/_resent.csv", make_sales_csv(3, 2), 30)
    drop(root, "customers/copying.json", '[{"code": 4}, {"code": 5}, {}]', 31)
    drop(root, "costs/late.json", '{"product_id": 7}', 0)
    drop(root, "notes/readme", "no feed", 32)
    drop(root, "products/empty.csv", "", 33)
    assert collect_sorted_rows(jobs.sync_archive(spark, root, target)) == [
        ("costs/late.json", "costs", "added", "loaded", 1, 1),
        ("customers/copying.json", "customers", "replaced", "loaded", 3, 2),
        ("notes/readme", "notes", "added", "failed", 0, 0),
        ("products/empty.csv", "products", "added", "failed", 0, 0),
        ("sales/_resent.csv", "sales", "replaced", "loaded", 2, 2),
        *(
            (f"sales/old/{n:02}.csv", "sales", "unchanged", "loaded", 1, 1)
            for n in range(12)
        ),
    ]
    full_load = ingest_all(root, lake.within("whole"), register=lake)
    for table, synced_df in read_synced_tables(lake).items():
        assert collect_sorted_rows(synced_df) == collect_sorted_rows(
            full_load[table], *table.columns
        )
    assert read_stored_ids(lake.as_of(1)) == [1, 2, *range(100, 112)]


def test_interrupted_backfill_resumes_without_rereading_loaded_files(
    spark, root, target
):
    lake = Lake(spark, target)
    two_file_batch_bytes = 2 * FILE_OVERHEAD_BYTES
    for sale_id in (1, 2, 3):
        drop(root, f"sales/{sale_id}.csv", make_sales_csv(sale_id), sale_id)
    with stopped_at(VersionHistory, "publish", lambda _, version: version.number == 2):
        jobs.sync_archive(spark, root, target, two_file_batch_bytes)
    assert read_stored_ids(lake) == [1, 2]

    # Size and mtime stay the same, so this change would only show up if the file were re-read.
    drop(root, "sales/1.csv", make_sales_csv(9), 1)
    actions_df = jobs.sync_archive(spark, root, target, two_file_batch_bytes).filter(
        SALES_FILTER
    )
    assert collect_sorted_rows(actions_df, "action") == [
        ("added",),
        ("unchanged",),
        ("unchanged",),
    ]

    os.rename(Path(root, "sales/2.csv"), Path(root).with_name("withdrawn.csv"))
    actions_df = jobs.sync_archive(spark, root, target).filter(
        f"{SALES_FILTER} AND action <> 'unchanged'"
    )
    assert collect_sorted_rows(actions_df, "path", "action") == [
        ("sales/2.csv", "vanished")
    ]
    assert (read_stored_ids(lake), lake.version.number) == ([1, 2, 3], 2)


def test_failed_file_is_reprocessed_after_reload_detects_its_format(
    spark, root, target
):
    def run_sync():
        return collect_sorted_rows(
            jobs.sync_archive(spark, root, target).filter(SALES_FILTER),
            "action",
            "status",
        )

    lake = Lake(spark, target)
    drop(root, "sales/regional.csv", make_sales_csv(1).replace(",", ";"), 1)
    assert run_sync() == [("added", "failed")]
    jobs.reload_failed_csv(spark, root, target)
    assert run_sync() == [("replaced", "loaded")]
    assert run_sync() == [("unchanged", "loaded")]
    assert (
        read_stored_ids(lake) == [1]
        and read_synced_tables(lake)[feeds.QUARANTINE].isEmpty()
    )


def test_missing_archive_is_reported_and_publishes_no_version(spark, root, target):
    report_df = jobs.sync_archive(spark, root, target)
    assert collect_sorted_rows(report_df, "action", "status") == [
        ("awaited", "missing")
    ] * len(feeds.FEEDS)
    assert (
        read_stored_ids(Lake(spark, target)) == []
        and Lake(spark, target).version.number == 0
    )
    with pytest.raises(ValueError, match="wave"):
        jobs.sync_archive(spark, root, target, wave_bytes=0)
