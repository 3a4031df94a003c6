"""Helpers for writing small source tables. All names and addresses in tests are fictitious."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timezone
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chandlery.sources import tables
from chandlery.sources.lake import Lake
from tests.compare import run_reference_query

SOURCE_TABLES = (
    *tables.BRONZE_TABLES,
    tables.LANDING_FILES,
    tables.STATE_NAMES,
    tables.ERP_ORDER_LINES,
    tables.ERP_PRODUCTS,
    tables.ERP_CUSTOMERS,
    tables.ERP_IMPORTS,
    tables.ERP_PURCHASE_ORDERS,
    tables.ERP_LEAD_TIMES,
)
STATES = [
    ("SC", "Santa Catarina"),
    ("SP", "São Paulo"),
    ("BA", "Bahia"),
    ("PA", "Pará"),
]
NOON = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)
SALES_HEADER = "id,id_client,id_product,qtd,total,sale_date"
PRODUCTS_HEADER = "name,price,code,actual_category"


def write_source_tables(
    directory: Path, plain_files: bool = False, **rows: list[tuple]
) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, except for `state_names`.

    With `plain_files`, skip the landing files table so raw files can be added with `drop` instead.
    """
    rows = {"state_names": STATES, **rows}
    for table in SOURCE_TABLES:
        if plain_files and table is tables.LANDING_FILES:
            continue
        arrow_table = _to_arrow(rows.get(table.name, []), table.ddl)
        pq.write_table(arrow_table, Path(directory, f"{table.name}.parquet"))
    return str(directory)


def drop(directory: Path | str, name: str, content: str | bytes, mtime: int) -> None:
    """Write a raw landing file and set its modification time to `mtime` (Unix epoch seconds)."""
    path = Path(directory, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (mtime, mtime))


def frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    return spark.createDataFrame(_to_arrow(rows, ddl))


def _to_arrow(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def sales(*rows: tuple) -> list[tuple]:
    """Build numbered bronze sales rows from (id, customer, product, quantity, total, date)."""
    return [(row_no, *row, NOON) for row_no, row in enumerate(rows, 1)]


def make_landing_file(file_id: int, dataset: str, content: object) -> tuple:
    """Build a landing file row. Content other than a string or None is serialized as JSON."""
    if content is not None and not isinstance(content, str):
        content = json.dumps(content)
    return (file_id, dataset, f"{dataset}_{file_id}", NOON, content)


def make_sales_file(file_id: int, *lines: str) -> tuple:
    """Build a landing file row for a sales CSV with the expected header."""
    return make_landing_file(file_id, "sales", "\n".join([SALES_HEADER, *lines]))


def history(*entries: tuple) -> list[dict]:
    """Build a price history from (start date, USD price) pairs."""
    return [
        {"start_date": start_date, "usd_price": price} for start_date, price in entries
    ]


def parse_landing_files_as_bronze(source):
    """Return the valid records of all landing files as bronze rows, numbered in file order."""

    def get_sorted_records(query_name):
        rows = [
            tuple(row.values())
            for row in run_reference_query(query_name, source).to_pylist()
        ]
        return sorted(
            rows,
            key=lambda row: row[:3] if query_name == "ingest_costs_json" else row[:2],
        )

    def get_numbered_rows(query_name, *extra_values):
        return [
            (row_no, *row[2:], *extra_values)
            for row_no, row in enumerate(get_sorted_records(query_name))
        ]

    cost_groups = groupby(
        get_sorted_records("ingest_costs_json"), key=lambda row: (*row[:2], row[3])
    )
    return {
        "bronze_sales": get_numbered_rows("ingest_sales_csv", NOON),
        "bronze_products": get_numbered_rows("ingest_products_csv"),
        "bronze_customers": get_numbered_rows("ingest_customers_json"),
        "bronze_costs": [
            (row_no, key[2], None, None, history(*(entry[4:] for entry in entries)))
            for row_no, (key, entries) in enumerate(cost_groups)
        ],
    }


def read_audit_metrics(target: str, table_name: str) -> dict:
    """Return the audit metrics that a job recorded for a table."""
    return Lake(SparkSession.active(), target).audit(tables.Table(table_name))
