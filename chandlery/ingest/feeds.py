"""Definitions of the four feeds, and parsing of their delivered files into records."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from chandlery.functions import literal, aliased_columns
from chandlery.ingest.csv_files import CsvFormat, read_lines
from chandlery.ingest.deliveries import FILE_COLUMNS, Deliveries
from chandlery.ingest.json_files import read_elements
from chandlery.operators.reshape import union_all
from chandlery.session import run_concurrently
from chandlery.sources import tables
from chandlery.sources.tables import Table

# Delivered records are ordered by file, then by position within the file.
DELIVERY_ORDER = ("file_id", "record_no")

QUARANTINE = Table(
    "quarantine",
    {
        "file_id": "bigint",
        "dataset": "string",
        "record_no": "int",
        "reason": "string",
        "raw": "string",
    },
)
LOAD_REPORT = Table(
    "load_report",
    {
        "file_id": "bigint",
        "dataset": "string",
        "dropped_at": "timestamp",
        "status": "string",
        "n_records": "bigint",
        "n_good": "bigint",
    },
)

_IS_VALID_RECORD = "record_no IS NOT NULL AND reason IS NULL"


@dataclass(frozen=True, eq=False)
class Feed:
    """A dataset's name, schema, required key field and file parser."""

    dataset: str
    fields: Mapping[str, str]
    key: str
    parse: Callable[[Deliveries, str, Mapping[str, str], str], DataFrame]

    @cached_property
    def table(self) -> Table:
        """The bronze table that stores this feed's records."""
        columns = {"file_id": "bigint", "record_no": "int", **self.fields}
        return Table(f"bronze/{self.dataset}", columns, compression="zstd")

    def read(self, deliveries: Deliveries) -> DataFrame:
        """Parse this feed's files into records, returning at least one row per file.

        `sound` indicates whether the file could be parsed, and is null if the file is missing.
        `record_no` is the CSV record number or JSON element position, and is null in file-level
        rows. Rejected records and files have a `reason`; rejected records also keep their `raw`
        text. The typed values are in a struct column named after the dataset.
        """
        records_df = self.parse(deliveries, self.dataset, self.fields, self.key)
        return records_df.withColumnRenamed("record", self.dataset)

    def written_as(self, form: CsvFormat) -> "Feed":
        """Return a copy of this CSV feed that uses the given format options."""
        return replace(self, parse=partial(read_lines, form=form))

    def except_for(self, overrides: Sequence[tuple[DataFrame, CsvFormat]]) -> "Feed":
        """Return a copy with per-file format overrides; the first match on `file_id` applies."""

        def parse(deliveries: Deliveries, *parser_args: object) -> DataFrame:
            override_dfs = []
            for file_ids_df, form in overrides:
                override_dfs.append(
                    read_lines(deliveries.among(file_ids_df), *parser_args, form)
                )
                deliveries = deliveries.without(file_ids_df)
            return union_all([self.parse(deliveries, *parser_args), *override_dfs])

        return replace(self, parse=parse)

    def good_rows(self, records_df: DataFrame) -> DataFrame:
        """Return this feed's valid records in the schema of its bronze table."""
        valid_df = records_df.filter(
            f"dataset = {literal(self.dataset)} AND {_IS_VALID_RECORD}"
        )
        return valid_df.selectExpr(*DELIVERY_ORDER, f"{self.dataset}.*")


SALES = Feed("sales", tables.SALE_FIELDS, "id", read_lines)
PRODUCTS = Feed("products", tables.PRODUCT_FIELDS, "code", read_lines)
CUSTOMERS = Feed("customers", tables.CUSTOMER_FIELDS, "code", read_elements)
COSTS = Feed("costs", tables.COST_FIELDS, "product_id", read_elements)
FEEDS = (SALES, PRODUCTS, CUSTOMERS, COSTS)


def read_all_feeds(
    deliveries: Deliveries, known_feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Parse all files with `Feed.read`, rejecting those that belong to no known feed."""
    unknown_df = deliveries.strangers(
        [feed.dataset for feed in known_feeds]
    ).selectExpr(
        *FILE_COLUMNS,
        "if(came, false, NULL) AS sound",
        "if(came, 'unknown_dataset', NULL) AS reason",
    )
    readers = (partial(feed.read, deliveries) for feed in known_feeds)
    return union_all([*run_concurrently(unknown_df.sparkSession, *readers), unknown_df])


def get_quarantine_records(records_df: DataFrame) -> DataFrame:
    """Return quarantine rows for missing or invalid files, and rejected records in valid files."""
    return records_df.filter("sound IS NULL OR reason IS NOT NULL").selectExpr(
        "file_id",
        "dataset",
        "record_no",
        "coalesce(reason, 'missing_file') AS reason",
        "raw",
    )


def load_report(records_df: DataFrame) -> DataFrame:
    """Return one row per file with its status (`loaded`, `failed`, `missing`) and record counts."""
    status = (
        "CASE WHEN sound THEN 'loaded' WHEN NOT sound THEN 'failed' ELSE 'missing' END"
    )
    return records_df.groupBy(*FILE_COLUMNS, *aliased_columns(status=status)).agg(
        *aliased_columns(
            n_records="count(record_no)", n_good=f"count_if({_IS_VALID_RECORD})"
        )
    )
