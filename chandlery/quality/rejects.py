"""Audit trail of the bronze rows that are rejected before the gold layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chandlery.functions import literal, literal_list, aliased_columns
from chandlery.functions.dates import parse_sale_date
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import union_all
from chandlery.sources import tables
from chandlery.sources.tables import Table

UNREADABLE_DATE = "unreadable_date"
REPEATED_KEY = "repeated_key"

# Deduplication key of each bronze table.
RECORD_KEYS = {
    tables.BRONZE_SALES: "id",
    tables.BRONZE_PRODUCTS: "code",
    tables.BRONZE_CUSTOMERS: "code",
    tables.BRONZE_COSTS: "product_id",
}


def _rejection_reasons(table: Table) -> tuple[str, ...]:
    """Return a table's rejection reasons in the order they are applied."""
    return (
        (UNREADABLE_DATE, REPEATED_KEY)
        if table is tables.BRONZE_SALES
        else (REPEATED_KEY,)
    )


def rejected_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return a bronze table's rejected rows with the reason, retained row number and raw values."""
    has_date_check = UNREADABLE_DATE in _rejection_reasons(table)
    is_valid = (
        f"{parse_sale_date('sale_date')} IS NOT NULL" if has_date_check else "true"
    )
    keyed_df = df.selectExpr("*", f"{RECORD_KEYS[table]} AS record_id")
    keys_with_rejects = (
        keyed_df.groupBy("record_id")
        .agg(
            *aliased_columns(
                kept=f"min(if({is_valid}, row_no, NULL))", n_copies="count(*)"
            )
        )
        .filter("n_copies > 1 OR kept IS NULL")
    )
    return (
        lookup(keyed_df, keys_with_rejects, "record_id", "inner")
        .filter("NOT row_no <=> kept")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            "row_no",
            "record_id",
            f"if({is_valid}, '{REPEATED_KEY}', '{UNREADABLE_DATE}') AS reason",
            f"if({is_valid}, kept, NULL) AS kept_row_no",
            f"to_json(struct({', '.join(table.columns)}), map('timeZone', 'UTC')) AS raw",
        )
    )


def cleaning_steps(
    bronze_dfs: Mapping[Table, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    """Return each table's row count before and after each cleaning step."""
    steps = union_all(
        df.selectExpr(
            f"{literal(table.name)} AS table_name", "count(*) AS n_read"
        ).selectExpr(
            "*",
            f"posexplode(array({literal_list(_rejection_reasons(table))})) AS (index, reason)",
        )
        for table, df in bronze_dfs.items()
    )
    n_rejected = "coalesce(count, 0)"
    n_remaining = (
        f"n_read - sum({n_rejected}) OVER (PARTITION BY table_name ORDER BY index)"
    )
    reject_counts = rejected_df.groupBy("table_name", "reason").count()
    return steps.join(reject_counts, ["table_name", "reason"], "left").selectExpr(
        "table_name",
        "index + 1 AS step",
        "reason",
        f"{n_remaining} + {n_rejected} AS rows_before",
        f"{n_remaining} AS rows_after",
    )
