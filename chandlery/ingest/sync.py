"""Incrementally sync bronze tables with a growing archive, at a cost proportional to the new data.

Only files that have not been loaded yet are read. They are processed in size-bounded batches, in
delivery order, and each batch is committed as one version together with its entries in the
loaded-files table. A backfill of any size can therefore be interrupted and lose at most one batch.
"""

import logging
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame

from chandlery.ingest import feeds
from chandlery.ingest.deliveries import PlainFiles
from chandlery.ingest.feeds import FEEDS, LOAD_REPORT, QUARANTINE
from chandlery.ingest.load import RECOVERED_FILES, apply_recovery_options, write_records
from chandlery.operators.joins import semi_join_keys, lookup
from chandlery.operators.ranking import running_totals
from chandlery.sources.lake import Draft, Lake
from chandlery.sources.scratch import materialize, short_lived_scratch
from chandlery.sources.tables import Table

log = logging.getLogger(__name__)

MAX_BATCH_BYTES = 1 << 40
# Fixed cost added to each file's size, so that the number of files per batch is also bounded.
FILE_OVERHEAD_BYTES = 64 << 10

LOADED_FILES = Table(
    "archive_files",
    {**LOAD_REPORT.columns, "path": "string", "version": "int"},
    versioned=True,
)
# Maps each table that a one-off full load would write to its versioned counterpart.
SYNCED_TABLES = {
    **{
        feed.table: replace(feed.table, name=f"archive_{feed.dataset}", versioned=True)
        for feed in FEEDS
    },
    QUARANTINE: replace(QUARANTINE, name="archive_quarantine", versioned=True),
    LOAD_REPORT: LOADED_FILES,
}


def synchronise(
    root: str, lake: Lake, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Load new files under `root` and return the `action` taken for every file ever loaded.

    A file is `added` if its path is new. It is `replaced` if its size or timestamp has changed, or
    if it failed and a reload has since detected its format; its old records are then deleted. A
    file removed from the archive is `vanished` and keeps its records. All others are `unchanged`.
    A feed with no folder is reported as `awaited` with status `missing`; nothing is stored for it.

    A batch holds at most `max_batch_bytes` plus one file. Batch size does not affect the result.
    """
    if max_batch_bytes < 1:
        raise ValueError(f"a wave must hold at least one byte, not {max_batch_bytes}")
    archive = PlainFiles.by_folder(root, [feed.dataset for feed in FEEDS], lake)
    missing_feeds = archive.rows.filter("content IS NULL").selectExpr(
        "path", "dataset", "'awaited'", "'missing'", "0", "0"
    )
    archive = replace(archive, rows=archive.rows.filter("content IS NOT NULL"))
    before = lake.as_of()
    for batch in _iter_file_batches(
        archive.without(_get_up_to_date_file_ids(before)), max_batch_bytes
    ):
        with short_lived_scratch(lake.spark), lake.draft() as draft:
            _load_file_batch(batch, draft)
    return _summarize_sync_actions(archive, before, lake.as_of()).union(missing_feeds)


def read_synced_tables(lake: Lake) -> dict[Table, DataFrame]:
    """Read one snapshot of the bronze tables, quarantine and load report, keyed like `ingest_all`."""
    lake = lake.as_of()
    return {
        table: lake.read_if_present(synced_table).select(*table.columns)
        for table, synced_table in SYNCED_TABLES.items()
    }


def _get_up_to_date_file_ids(lake: Lake) -> DataFrame:
    """Return the IDs of files that do not need to be reloaded."""
    recovered = lake.read_if_present(RECOVERED_FILES).selectExpr(
        "file_id", "'failed' AS status"
    )
    loaded = lake.read_if_present(LOADED_FILES)
    return loaded.join(recovered, ["file_id", "status"], "left_anti").select("file_id")


def _iter_file_batches(
    pending: PlainFiles, max_batch_bytes: int
) -> Iterator[PlainFiles]:
    size_expr = f"size + {FILE_OVERHEAD_BYTES}"
    cumulative = running_totals(pending.rows, ["file_id"], so_far=size_expr)
    batched = materialize(
        cumulative.selectExpr(
            *pending.rows.columns,
            f"(so_far - ({size_expr})) DIV {max_batch_bytes} AS wave",
        )
    )
    batch_ids = sorted(
        batch_id for (batch_id,) in batched.select("wave").distinct().collect()
    )
    for i, batch_id in enumerate(batch_ids, 1):
        log.info("loading wave %d of %d from %s", i, len(batch_ids), pending.root)
        yield replace(pending, rows=batched.filter(f"wave = {batch_id}").drop("wave"))


def _load_file_batch(batch: PlainFiles, draft: Draft) -> None:
    """Load a batch of files, replacing any records previously loaded from the same paths."""
    paths = batch.rows.selectExpr(
        "file_id", "path", f"{draft.version.number} AS version"
    )
    stale_files = draft.read_if_present(LOADED_FILES).join(paths, "path", "left_semi")
    stale_files = materialize(stale_files.select("file_id"))
    has_stale_files = not stale_files.isEmpty()

    def upsert(table: Table, df: DataFrame) -> DataFrame:
        synced_table, locations = SYNCED_TABLES[table], []
        if synced_table is LOADED_FILES:
            df = df.join(paths, "file_id")
        if has_stale_files:
            locations = draft.places_of(
                synced_table,
                semi_join_keys(draft.located(synced_table), "file_id", stale_files),
            )
            retained = lookup(
                draft.read_places(synced_table, locations),
                stale_files,
                "file_id",
                "left_anti",
            )
            df = df.unionByName(retained)
        draft.rewrite(synced_table, locations, df)
        return df

    configured_feeds = [apply_recovery_options(feed, draft) for feed in FEEDS]
    write_records(feeds.read_all_feeds(batch, configured_feeds), FEEDS, upsert)


def _summarize_sync_actions(
    archive: PlainFiles, before: Lake, after: Lake
) -> DataFrame:
    action_expr = f"""CASE
        WHEN is_listed IS NULL THEN 'vanished'
        WHEN version <= {before.version.number} THEN 'unchanged'
        WHEN was_loaded THEN 'replaced'
        ELSE 'added'
    END AS action"""
    listed = archive.rows.selectExpr("path", "true AS is_listed")
    previously_loaded = before.read_if_present(LOADED_FILES).selectExpr(
        "path", "true AS was_loaded"
    )
    return (
        after.read_if_present(LOADED_FILES)
        .join(listed, "path", "left")
        .join(previously_loaded, "path", "left")
        .selectExpr("path", "dataset", action_expr, "status", "n_records", "n_good")
    )
