"""Load records from delivered files into the bronze and quarantine tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from chandlery.functions import literal
from chandlery.ingest import feeds
from chandlery.ingest.csv_files import CsvFormat
from chandlery.ingest.deliveries import Deliveries, PlainFiles
from chandlery.ingest.feeds import DELIVERY_ORDER, FEEDS, LOAD_REPORT, QUARANTINE, Feed
from chandlery.operators.reshape import union_all
from chandlery.session import run_concurrently
from chandlery.sources import files
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize
from chandlery.sources.tables import LANDING_FILES, Table

# Files recovered by a reload, with the CSV options that parsed them serialized as JSON.
RECOVERED_FILES = Table(
    "recovered_files", {"file_id": "bigint", "dataset": "string", "options": "string"}
)


def find_deliveries(
    source: str, selected_feeds: Sequence[Feed], lake: Lake
) -> Deliveries:
    """Return deliveries from the `landing_files` table in `source`, or else from its plain files.

    Plain files are expected in one directory per feed. For a single feed, `source` may also be
    that directory itself.
    """
    source_lake = Lake(lake.spark, source)
    datasets = [feed.dataset for feed in selected_feeds]
    if files.exists(lake.spark, source_lake.path(LANDING_FILES)):
        return Deliveries(source_lake.read(LANDING_FILES))
    if len(datasets) > 1:
        return PlainFiles.by_folder(source_lake.root, datasets, lake)
    has_feed_dirs = any(
        files.exists(lake.spark, f"{source_lake.root}/{feed.dataset}") for feed in FEEDS
    )
    feed_dir = (
        f"{source_lake.root}/{datasets[0]}" if has_feed_dirs else source_lake.root
    )
    return PlainFiles.of_dataset(feed_dir, datasets[0], lake)


def apply_recovery_options(feed: Feed, lake: Lake) -> Feed:
    """Return the feed configured to read each recovered file with the options from its reload."""
    if not lake.holds(RECOVERED_FILES):
        return feed
    recovered_df = lake.read(RECOVERED_FILES).filter(
        f"dataset = {literal(feed.dataset)}"
    )
    distinct_options = [
        options for (options,) in recovered_df.select("options").distinct().collect()
    ]
    return feed.except_for(
        [
            (
                recovered_df.filter(recovered_df["options"] == options),
                CsvFormat(**json.loads(options)),
            )
            for options in distinct_options
        ]
    )


def write_records(
    records_df: DataFrame,
    selected_feeds: Sequence[Feed],
    write: Callable[[Table, DataFrame], DataFrame],
) -> dict[Table, DataFrame]:
    """Write each feed's bronze table, the quarantine and the load report, parsing only once."""
    records_df = records_df.persist()
    outputs = {feed.table: feed.good_rows(records_df) for feed in selected_feeds}
    outputs |= {
        QUARANTINE: feeds.get_quarantine_records(records_df),
        LOAD_REPORT: feeds.load_report(records_df),
    }
    try:
        first_write, *other_writes = (
            partial(write, table, df) for table, df in outputs.items()
        )
        # Run one write first to populate the cache; otherwise each write would start parsing.
        return dict(
            zip(
                outputs,
                [
                    first_write(),
                    *run_concurrently(records_df.sparkSession, *other_writes),
                ],
            )
        )
    finally:
        records_df.unpersist()


def ingest_all(
    source: str, lake: Lake, register: Lake | None = None
) -> dict[Table, DataFrame]:
    """Load all files delivered to `source` into a lake and return the stored tables.

    Plain files are recorded in the file registry of `lake`, or of a longer-lived `register` lake.
    """
    return write_all_feeds(
        find_deliveries(source, FEEDS, register or lake), lake, register
    )


def write_all_feeds(
    deliveries: Deliveries, lake: Lake, register: Lake | None = None
) -> dict[Table, DataFrame]:
    """Overwrite the lake's bronze tables, quarantine and load report from `deliveries`."""
    configured_feeds = [
        apply_recovery_options(feed, register or lake) for feed in FEEDS
    ]
    return write_records(
        feeds.read_all_feeds(deliveries, configured_feeds), FEEDS, lake.write
    )


def ingest_feed(
    source: str, feed: Feed, lake: Lake, register: Lake | None = None
) -> DataFrame:
    """Load one feed's delivered files into a lake and return its stored bronze rows."""
    deliveries = find_deliveries(source, [feed], register or lake)
    return write_feed(deliveries, apply_recovery_options(feed, register or lake), lake)


def write_feed(deliveries: Deliveries, feed: Feed, lake: Lake) -> DataFrame:
    """Overwrite a feed's bronze table from `deliveries` and return the stored rows.

    The quarantine and load report go to `loads/<dataset>`, separate from those of other feeds.
    """
    feed_lake = lake.within(f"loads/{feed.dataset}")

    def write(table: Table, df: DataFrame) -> DataFrame:
        return (lake if table is feed.table else feed_lake).write(table, df)

    return write_records(feed.read(deliveries), [feed], write)[feed.table]


def reload_failed(
    source: str, selected_feeds: Sequence[Feed], form: CsvFormat, lake: Lake
) -> DataFrame:
    """Retry CSV files that fail in the default format using `form`, and return their records.

    Valid records not yet in bronze are appended, and later loads into the lake reuse this format
    for the recovered files. The quarantine and load report go to `loads/reload`.
    """
    deliveries = find_deliveries(source, selected_feeds, lake)

    def reparse_failed_files(feed: Feed) -> DataFrame:
        failed_ids_df = feed.read(deliveries).filter("NOT sound").select("file_id")
        return feed.written_as(form).read(deliveries.among(materialize(failed_ids_df)))

    def append_new_rows(
        table: Table, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        lake.append(
            table, df.join(lake.read_if_present(table), list(key_columns), "left_anti")
        )

    def write(table: Table, df: DataFrame) -> DataFrame:
        if table in (QUARANTINE, LOAD_REPORT):
            return lake.within("loads/reload").write(table, df)
        append_new_rows(table, df, DELIVERY_ORDER)
        return df

    records_df = materialize(union_all(map(reparse_failed_files, selected_feeds)))
    options_expr = f"{literal(json.dumps(asdict(form)))} AS options"
    recovered_df = records_df.filter("sound AND record_no IS NULL")
    append_new_rows(
        RECOVERED_FILES,
        recovered_df.selectExpr("file_id", "dataset", options_expr),
        ["file_id"],
    )
    write_records(records_df, selected_feeds, write)
    return records_df
