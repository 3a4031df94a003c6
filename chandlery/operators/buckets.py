"""Salted joins from facts to bucketed dimensions, avoiding dimension shuffles and bucket skew.

Spark cannot split a skewed bucket as it does a skewed shuffle partition, so facts are bucketed or
shuffled by a salted key, `<key>_slot`. It equals the join key, except that hot and null keys are
replaced by a row hash. Hot keys are few by definition, and their dimension rows are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import literal
from chandlery.operators.reshape import explode_variants


def find_hot_keys(facts: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Return the column `name` and `id` of each key with over half an average bucket's rows.

    Each key column therefore has fewer than `2 * n_buckets` hot keys.
    """
    unpivot_expr = explode_variants(
        {"name": literal(key), "id": f"string({key})"} for key in keys
    )
    counts = facts.selectExpr(unpivot_expr).dropna().groupBy("name", "id").count()
    is_hot = counts["count"] * (2 * n_buckets) > facts.selectExpr("count(*)").scalar()
    return counts.filter(is_hot).drop("count")


def add_salted_keys(
    facts: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add a salted `<key>_slot` column per key, given the materialized `find_hot_keys` result."""
    row_hash = f"xxhash64({', '.join(facts.columns)})"
    dtypes = dict(facts.dtypes)
    for key in keys:
        hot_ids = hot_keys.filter(f"name = {literal(key)}").selectExpr("id AS hot_id")
        salted_key = f"if({key} IS NULL OR hot_id IS NOT NULL, CAST({row_hash} AS {dtypes[key]}), {key})"
        joined = facts.join(
            F.broadcast(hot_ids), F.expr(f"string({key}) = hot_id"), "left"
        )
        facts = joined.selectExpr("* EXCEPT (hot_id)", f"{salted_key} AS {key}_slot")
    return facts


def salted_join_sql(
    facts: str, dimension: str, hot_keys: str, key: str, columns: Sequence[str]
) -> str:
    """Return SQL that left-joins salted facts to `columns` of a dimension unique on `key`.

    The first three arguments are table names or parenthesised subqueries. Unmatched keys get nulls.
    """
    dimension_exprs = (
        f"if(fact.{key} = own.{key}, own.{name}, busy.{name}) AS {name}"
        for name in columns
    )
    return f"""
        SELECT /*+ BROADCAST(busy) */ fact.*, {', '.join(dimension_exprs)}
        FROM {facts} AS fact
        LEFT JOIN {dimension} AS own ON own.{key} = fact.{key}_slot
        LEFT JOIN (
            SELECT /*+ BROADCAST(hot) */ * FROM {dimension} AS known
            SEMI JOIN {hot_keys} AS hot ON hot.name = {literal(key)} AND hot.id = string(known.{key})
        ) AS busy ON busy.{key} = fact.{key}
    """
