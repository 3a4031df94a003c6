"""Reduce shuffle size by dropping derived columns and restoring them afterwards.

Each of a table's `implied` columns has a SQL expression, which may reference earlier ones. A row
that differs from any expression keeps all its derived values in a struct. The encoding is therefore
lossless, and encoded rows are equal whenever the original rows are.
"""

import re

from pyspark.sql import DataFrame

from chandlery.functions import column_map
from chandlery.sources.tables import Table

_EXCEPTION_COLUMN = "_exception"


def drop_derived_columns(df: DataFrame, table: Table) -> DataFrame:
    """Drop the derived columns, unless a column they need is missing or has the wrong type."""
    derived_cols = ", ".join(table.implied)
    match_condition = " AND ".join(
        f"{name} <=> ({expr})" for name, expr in table.implied.items()
    )
    required_cols = table.columns.keys() & re.findall(r"\w+", match_condition)
    dtypes = dict(df.dtypes)
    if not required_cols or any(
        dtypes.get(name) != table.columns[name] for name in required_cols
    ):
        return df
    exception_expr = (
        f"if({match_condition}, NULL, struct({derived_cols})) AS {_EXCEPTION_COLUMN}"
    )
    return df.selectExpr(f"* EXCEPT ({derived_cols})", exception_expr)


def restore_derived_columns(df: DataFrame, table: Table) -> DataFrame:
    """Reverse `drop_derived_columns`, appending the derived columns at the end of the schema."""
    if _EXCEPTION_COLUMN not in df.columns:
        return df
    for name, expr in table.implied.items():
        restored_expr = (
            f"if({_EXCEPTION_COLUMN} IS NULL, {expr}, {_EXCEPTION_COLUMN}.{name})"
        )
        df = df.withColumns(column_map(**{name: restored_expr}))
    return df.drop(_EXCEPTION_COLUMN)
