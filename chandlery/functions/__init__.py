"""Spark SQL expression builders shared by all jobs. No Python UDFs are used.

Each builder takes SQL strings, such as column names, and returns a SQL string that is safe to use
as an operand. The same expression therefore works in `selectExpr`, `where` and plain SQL queries,
and reaches the JVM in one call, whereas `Column` objects need about a dozen per operator.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | bool | int | float | Decimal | None) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to `${name}`, even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"{value!r} has no SQL constant")


def literal_list(values: Iterable) -> str:
    """Format values as comma-separated SQL literals, for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def over(partition_by: Iterable[str] = (), order_by: str = "", frame: str = "") -> str:
    """Build a window OVER clause from partition columns, an ordering and a frame."""
    partition = ", ".join(map(quoted, partition_by))
    clauses = [
        partition and f"PARTITION BY {partition}",
        order_by and f"ORDER BY {order_by}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for `select` and `agg`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping, for `withColumns`."""
    return {name: F.expr(sql) for name, sql in expressions.items()}
