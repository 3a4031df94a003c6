"""Jobs that load delivered files into bronze tables under `target`.

`source` contains the `landing_files` table or plain files; see `find_deliveries`. Every job also
writes a quarantine table and a load report. Missing or malformed files do not fail the job.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chandlery.ingest import archive, feeds, sync
from chandlery.ingest.csv_files import CsvFormat
from chandlery.ingest.load import ingest_all, ingest_feed, reload_failed
from chandlery.ingest.spreadsheets import BRAZILIAN_CSV_FORMAT, load_sheets
from chandlery.sources.lake import Lake


def ingest_sources(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the files of all four feeds and report each as loaded, failed or missing."""
    outputs = ingest_all(source, Lake(spark, target))
    return outputs[feeds.LOAD_REPORT].select(
        "file_id", "dataset", "status", "n_records"
    )


def ingest_sales_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    separator: str = CsvFormat.separator,
    quote: str = CsvFormat.quote,
    encoding: str = CsvFormat.encoding,
    decimal_mark: str = CsvFormat.decimal_mark,
    thousands_mark: str = CsvFormat.thousands_mark,
    multiline: bool = CsvFormat.multiline,
) -> DataFrame:
    """Load the sales files as typed rows with their source file ID and line number."""
    csv_format = CsvFormat(
        separator, quote, encoding, decimal_mark, thousands_mark, multiline
    )
    sales_df = ingest_feed(
        source, feeds.SALES.written_as(csv_format), Lake(spark, target)
    )
    return sales_df.withColumnRenamed("record_no", "line_no")


def ingest_products_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    separator: str = CsvFormat.separator,
    quote: str = CsvFormat.quote,
    encoding: str = CsvFormat.encoding,
    decimal_mark: str = CsvFormat.decimal_mark,
    thousands_mark: str = CsvFormat.thousands_mark,
    multiline: bool = CsvFormat.multiline,
) -> DataFrame:
    """Load the catalogue files, leaving names, prices and categories exactly as written."""
    csv_format = CsvFormat(
        separator, quote, encoding, decimal_mark, thousands_mark, multiline
    )
    products_df = ingest_feed(
        source, feeds.PRODUCTS.written_as(csv_format), Lake(spark, target)
    )
    return products_df.withColumnRenamed("record_no", "line_no")


def reload_failed_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    separator: str = ";",
    quote: str = CsvFormat.quote,
    encoding: str = CsvFormat.encoding,
    datasets: Sequence[str] = ("sales", "products"),
    decimal_mark: str = CsvFormat.decimal_mark,
    thousands_mark: str = CsvFormat.thousands_mark,
    multiline: bool = CsvFormat.multiline,
) -> DataFrame:
    """Retry failed CSV files with different reader options and report each line's outcome.

    Each line is either `loaded` (without duplicates) or `quarantined`. A file that fails again is
    reported as `failed` with line number 0.
    """
    csv_feeds = (feeds.SALES, feeds.PRODUCTS)
    selected_feeds = [feed for feed in csv_feeds if feed.dataset in datasets]
    if not selected_feeds or len(selected_feeds) < len(set(datasets)):
        raise ValueError(f"only sales and products come as CSV; got {list(datasets)}")
    csv_format = CsvFormat(
        separator, quote, encoding, decimal_mark, thousands_mark, multiline
    )
    records_df = reload_failed(source, selected_feeds, csv_format, Lake(spark, target))
    field_exprs = (
        (
            f"if(reason IS NULL, {feed.dataset}.{name}, NULL) AS {name}"
            if feed in selected_feeds
            else f"CAST(NULL AS {dtype}) AS {name}"
        )
        for feed in csv_feeds
        for name, dtype in feed.fields.items()
    )
    return records_df.filter("NOT sound OR record_no IS NOT NULL").selectExpr(
        "file_id",
        "coalesce(record_no, 0) AS line_no",
        "dataset",
        "if(sound, if(reason IS NULL, 'loaded', 'quarantined'), 'failed') AS outcome",
        *field_exprs,
    )


def ingest_customers_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the customer files as typed rows with their source file ID and position."""
    customers_df = ingest_feed(source, feeds.CUSTOMERS, Lake(spark, target))
    return customers_df.withColumnRenamed("record_no", "position")


def ingest_costs_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the cost files with their histories nested, and return one row per history entry.

    A record with no entries produces a single row with `entry_no` 0.
    """
    costs_df = ingest_feed(source, feeds.COSTS, Lake(spark, target))
    entries_df = costs_df.selectExpr(
        "*", "posexplode_outer(historic_data) AS (index, entry)"
    )
    return entries_df.selectExpr(
        "file_id",
        "record_no AS position",
        "coalesce(index + 1, 0) AS entry_no",
        "product_id",
        "entry.*",
    )


def load_archive(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill a full archive of plain files, accounting for every file and record."""
    return archive.backfill(source, Lake(spark, target))


def sync_archive(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    wave_bytes: int = sync.MAX_BATCH_BYTES,
) -> DataFrame:
    """Load only new and changed archive files, in resumable batches, and report on every file."""
    return sync.synchronise(source, Lake(spark, target), wave_bytes)


def load_spreadsheets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    separator: str = BRAZILIAN_CSV_FORMAT.separator,
    quote: str = BRAZILIAN_CSV_FORMAT.quote,
    encoding: str = BRAZILIAN_CSV_FORMAT.encoding,
    decimal_mark: str = BRAZILIAN_CSV_FORMAT.decimal_mark,
    thousands_mark: str = BRAZILIAN_CSV_FORMAT.thousands_mark,
    multiline: bool = BRAZILIAN_CSV_FORMAT.multiline,
    exceptions: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Load a directory of sales spreadsheets exported as locale-specific CSV.

    `exceptions` maps regexes to option overrides for files whose path contains a match.
    """
    csv_format = CsvFormat(
        separator, quote, encoding, decimal_mark, thousands_mark, multiline
    )
    overrides = [
        (pattern, replace(csv_format, **options))
        for pattern, options in (exceptions or {}).items()
    ]
    return load_sheets(source, Lake(spark, target), csv_format, overrides)
