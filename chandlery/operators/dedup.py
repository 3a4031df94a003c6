"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns, quoted


def sort_key(order: Sequence[str]) -> str:
    """Return a single SQL expression that sorts in the same order as the given columns."""
    columns_sql = ", ".join(map(quoted, order))
    return columns_sql if len(order) == 1 else f"struct({columns_sql})"


def first_per_key(
    rows: DataFrame, key: str, order: str, **aggregates: str
) -> DataFrame:
    """Return the row with the lowest `order` per key, plus `aggregates` over all the key's rows.

    `order` must be unique within a key; rows where it is null are never selected. This uses an
    aggregation rather than a window, so partial aggregation collapses any number of duplicates
    before the shuffle and unused columns are pruned from the scan.
    """
    return _deduplicate_by_key(rows, key, "min_by", order, aggregates)


def last_per_key(rows: DataFrame, key: str, order: str, **aggregates: str) -> DataFrame:
    """Like `first_per_key`, but keep the row with the highest `order`."""
    return _deduplicate_by_key(rows, key, "max_by", order, aggregates)


def _deduplicate_by_key(
    rows: DataFrame, key: str, agg_func: str, order: str, aggregates: dict[str, str]
) -> DataFrame:
    column_exprs = {
        name: f"{agg_func}({quoted(name)}, {order})"
        for name in rows.columns
        if name != key
    }
    return rows.groupBy(key).agg(*aliased_columns(**column_exprs, **aggregates))
