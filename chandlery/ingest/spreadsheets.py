"""Load sales spreadsheets exported as CSV with locale-specific settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions.money import MONEY
from chandlery.functions.text import matches, regex_replace
from chandlery.ingest.csv_files import CsvFormat, read_lines
from chandlery.ingest.deliveries import PlainFiles
from chandlery.ingest.feeds import Feed
from chandlery.ingest.load import write_feed
from chandlery.operators.joins import lookup
from chandlery.sources.lake import Lake

SHEETS = Feed(
    "sales_sheets",
    {
        "sale_id": "bigint",
        "quantity": "int",
        "gross": MONEY,
        "product_name": "string",
        "contact": "string",
    },
    "sale_id",
    read_lines,
)

# The format of a "CSV UTF-8" spreadsheet export under the Brazilian locale.
BRAZILIAN_CSV_FORMAT = CsvFormat(
    separator=";", decimal_mark=",", thousands_mark=".", multiline=True
)


def load_sheets(
    root: str,
    lake: Lake,
    form: CsvFormat = BRAZILIAN_CSV_FORMAT,
    overrides: Sequence[tuple[str, CsvFormat]] = (),
) -> DataFrame:
    """Load every file under `root` into bronze and return the stored rows with their `sheet`.

    `sheet` is the file's path without the extension, and `record_no` counts from the first record
    after the header. Each file is parsed with the first format in `overrides` whose regex matches
    part of its path, falling back to `form`.
    """
    deliveries = PlainFiles.of_dataset(root, SHEETS.dataset, lake)
    file_overrides = [
        (deliveries.rows.filter(matches("path", pattern)).select("file_id"), csv_format)
        for pattern, csv_format in overrides
    ]
    bronze_df = write_feed(
        deliveries, SHEETS.written_as(form).except_for(file_overrides), lake
    )
    sheet_names_df = deliveries.rows.selectExpr(
        "file_id", regex_replace("path", r"\.[^./]*\z") + " AS sheet"
    )
    return lookup(bronze_df, sheet_names_df, "file_id").selectExpr(
        "sheet", "record_no - 1 AS record_no", *SHEETS.fields
    )
