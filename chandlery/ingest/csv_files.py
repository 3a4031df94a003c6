"""Strict, record-level CSV parsing.

Spark's built-in CSV reader repairs stray quotes, cannot number records, and reads each file in a
single task in multiline mode. This module either parses a record exactly as written or rejects
it with a reason, and every record can be traced to its source file.
"""

import codecs
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chandlery.functions import literal
from chandlery.functions.cleaning import is_finite
from chandlery.functions.measures import only_if
from chandlery.functions.text import matches, regex_replace
from chandlery.ingest.boundaries import CsvRecords
from chandlery.ingest.deliveries import FILE_COLUMNS, Deliveries


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. The defaults are the strictest: one record per line.

    `encoding` is a Python codec name; `utf-16` and `utf-32` follow the file's byte order mark.
    Numbers may omit the `thousands_mark`, but if used it must separate every three-digit group.
    If `multiline` is set, quoted fields may contain line breaks.
    """

    separator: str = ","
    quote: str = '"'
    encoding: str = "utf-8"
    decimal_mark: str = "."
    thousands_mark: str = ""
    multiline: bool = False

    def __post_init__(self) -> None:
        codecs.lookup(self.encoding)
        delimiters = self.separator + self.quote
        marks = self.decimal_mark + self.thousands_mark
        if (
            len(self.separator) != 1
            or len(self.quote) != 1
            or len(set(delimiters) - set("\r\n")) < 2
        ):
            raise ValueError("separator and quote must be two different characters")
        if self.multiline and not delimiters.isascii():
            raise ValueError(
                "fields can span lines only if separator and quote are ASCII"
            )
        if len(self.decimal_mark) != 1 or not re.fullmatch(
            r"([^\d-])(?!\1)[^\d-]?", marks
        ):
            raise ValueError(
                "the marks in numbers must differ, and be neither digit nor minus"
            )


def read_lines(
    files: Deliveries,
    dataset: str,
    fields: Mapping[str, str],
    key: str,
    form: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Parse a dataset's CSV files into records. See `Feed.read` for the output columns.

    A file is valid (`sound`) if its header matches the field names, ignoring a byte order mark.
    """
    header = form.separator.join(fields)
    header_pattern = rf"^\x{{feff}}?{re.escape(header)}(?:\r?\n|\z)"
    has_valid_header = matches(f"left(opening, {len(header) + 3})", header_pattern)
    actual_header = regex_replace("opening", r"(?s)\r?\n.*")
    lines = only_if("sound", _split_records(form))
    text_exprs = (
        f"{_unquote_field(index, form.quote)} AS text_{name}"
        for index, name in enumerate(fields)
    )
    cast_exprs = (
        f"{_cast_field(f'text_{name}', dtype, form)} AS {name}"
        for name, dtype in fields.items()
    )
    return (
        files.pieces(
            dataset,
            CsvRecords(form.separator, form.quote, form.encoding, form.multiline),
        )
        .selectExpr("*", f"{has_valid_header} AS sound")
        .selectExpr("*", f"{only_if('NOT sound', actual_header)} AS header")
        .selectExpr(
            "* EXCEPT (opening, content)", f"posexplode_outer({lines}) AS (at, line)"
        )
        .selectExpr("*", "int(nullif(first + coalesce(at, 0), 0) + 1) AS record_no")
        # Keep the header row (null record_no) so that files with no records still appear.
        .filter("record_no IS NULL OR line <> ''")
        .selectExpr("*", f"{_split_fields(form)} AS cells")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", f"{_rejection_reason(fields, key)} AS reason")
        .selectExpr(
            *FILE_COLUMNS,
            "sound",
            "record_no",
            f"struct({', '.join(fields)}) AS record",
            "reason",
            "if(reason IS NOT NULL, coalesce(line, header), NULL) AS raw",
        )
    )


def _escape_regex_chars(*characters: str) -> list[str]:
    return [rf"\x{{{ord(character):x}}}" for character in characters]


def _split_records(form: CsvFormat) -> str:
    """Build SQL that splits `content` at the `CsvRecords` boundaries, dropping line endings."""
    if not form.multiline:
        line_end = literal(r"\r?\n")
        return f"split(content, {line_end})"
    sep, quote = _escape_regex_chars(form.separator, form.quote)
    quoted_pattern = rf"{quote}(?:[^{quote}]++|{quote}{quote})*+(?:{quote}|\z)"
    field_pattern = rf"(?:{quoted_pattern})?+(?:[^{sep}\r\n]++|\r(?!\n))*+"
    record_pattern = literal(
        rf"\G(?!\z)({field_pattern}(?:{sep}{field_pattern})*+)(?:\r?\n|\z)"
    )
    return f"regexp_extract_all(content, {record_pattern}, 1)"


def _split_fields(form: CsvFormat) -> str:
    """Build SQL that splits `line` into fields, keeping quotes; null if quoting is malformed."""
    sep, quote = _escape_regex_chars(form.separator, form.quote)
    field_pattern = (
        f"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|[^{quote}{sep}]*+)"
    )
    is_well_formed = matches("line", rf"^{field_pattern}(?:{sep}{field_pattern})*+\z")
    next_field_pattern = literal(rf"\G({field_pattern}){sep}")
    return f"""CASE
        WHEN NOT contains(line, {literal(form.quote)})
        THEN split(line, {literal(re.escape(form.separator))})
        WHEN {is_well_formed}
        THEN regexp_extract_all(line || {literal(form.separator)}, {next_field_pattern}, 1)
    END"""


def _unquote_field(index: int, quote: str) -> str:
    cell = f"get(cells, {index})"
    quote_char = literal(quote)
    escaped_quote = literal(2 * quote)
    return f"""CASE
        WHEN {cell} IN ('', {escaped_quote}) THEN NULL
        WHEN startswith({cell}, {quote_char})
        THEN replace(substr({cell}, 2, length({cell}) - 2), {escaped_quote}, {quote_char})
        ELSE {cell}
    END"""


def _cast_field(column: str, dtype: str, form: CsvFormat) -> str:
    """Build SQL that casts a field to `dtype`; null if it is invalid or would lose decimals."""
    if dtype == "string":
        return column
    decimal_mark, *thousands_marks = _escape_regex_chars(
        *form.decimal_mark, *form.thousands_mark
    )
    integer_pattern = "|".join(
        [*(rf"[1-9]\d?\d?(?:{mark}\d\d\d)++" for mark in thousands_marks), r"\d++"]
    )
    if dtype == "double":
        fraction_pattern = rf"(?:{decimal_mark}\d++)?"
    elif scale_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", dtype):
        fraction_pattern = rf"(?:{decimal_mark}(?=\d)\d{{0,{scale_match[1]}}}0*+)?"
    else:
        fraction_pattern = ""
    marks = form.decimal_mark + form.thousands_mark
    normalized = (
        column if marks == "." else f"translate({column}, {literal(marks)}, '.')"
    )
    number = f"try_cast({normalized} AS {dtype})"
    is_number = matches(column, rf"^-?(?:{integer_pattern}){fraction_pattern}\z")
    return only_if(
        f"{is_number} AND {is_finite(number) if dtype == 'double' else 'true'}", number
    )


def _rejection_reason(fields: Mapping[str, str], key: str) -> str:
    cast_failed = " OR ".join(
        f"text_{name} IS NOT NULL AND {name} IS NULL" for name in fields
    )
    return f"""CASE
        WHEN NOT sound THEN 'wrong_header'
        WHEN record_no IS NULL THEN NULL
        WHEN too_long THEN 'too_long'
        WHEN cells IS NULL THEN 'stray_quote'
        WHEN size(cells) <> {len(fields)} THEN 'wrong_field_count'
        WHEN {cast_failed} THEN 'bad_number'
        WHEN {key} IS NULL THEN 'missing_key'
    END"""
