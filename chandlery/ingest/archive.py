"""Backfill from an archive of past deliveries, and report the outcome of every file and record."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chandlery.ingest import feeds
from chandlery.ingest.deliveries import PlainFiles
from chandlery.ingest.feeds import DELIVERY_ORDER, FEEDS, LOAD_REPORT, QUARANTINE
from chandlery.ingest.load import write_all_feeds
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import union_all
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table

# A human-readable value for each feed, shown next to the key to help identify a record.
_DETAIL_EXPRS = {
    feeds.SALES: "sale_date",
    feeds.PRODUCTS: "name",
    feeds.CUSTOMERS: "full_name",
    feeds.COSTS: "try_element_at(historic_data, -1).start_date",
}


def backfill(root: str, lake: Lake) -> DataFrame:
    """Overwrite the bronze tables from the archive under `root`, and return the record ledger.

    The archive has one directory per feed and is never modified. The backfill is idempotent.
    """
    archive = PlainFiles.by_folder(root, [feed.dataset for feed in FEEDS], lake)
    return build_record_ledger(archive, write_all_feeds(archive, lake))


def build_record_ledger(
    archive: PlainFiles, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each record's outcome by `path` and `position`, derived from the stored tables.

    A record is either `loaded`, with its `record_id` and `detail`, or `quarantined`. A file with
    no records appears at position 0, as `empty` if it is valid and as `failed` otherwise.
    """
    loaded = (
        stored[feed.table].selectExpr(
            *DELIVERY_ORDER,
            "'loaded' AS outcome",
            f"{feed.key} AS record_id",
            f"{detail_expr} AS detail",
        )
        for feed, detail_expr in _DETAIL_EXPRS.items()
    )
    quarantined = stored[QUARANTINE].filter("record_no IS NOT NULL")
    files_without_records = stored[LOAD_REPORT].filter(
        "n_records = 0 AND status <> 'missing'"
    )
    outcomes = [
        *loaded,
        quarantined.selectExpr(*DELIVERY_ORDER, "'quarantined' AS outcome"),
        files_without_records.selectExpr(
            "file_id", "if(status = 'loaded', 'empty', 'failed') AS outcome"
        ),
    ]
    paths = archive.rows.select("file_id", "path")
    return lookup(union_all(outcomes), paths, "file_id").selectExpr(
        "path", "coalesce(record_no, 0) AS position", "outcome", "record_id", "detail"
    )
