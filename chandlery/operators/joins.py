"""Skew-tolerant joins. A side is broadcast only if its measured size is small enough."""

from pyspark.sql import Column, DataFrame

from chandlery.functions import literal_list, aliased_columns
from chandlery.session import set_conf_if_unset
from chandlery.sources.scratch import materialize

BROADCAST_BYTES = 16 << 20
# With more keys than this, nearly every bloom filter would return a false positive.
MAX_PUSHDOWN_KEYS = 256
_SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24


def broadcast_if_small(rows: DataFrame, row_bytes: str | None = None) -> DataFrame:
    """Add a broadcast hint if the size of `rows` is at most `BROADCAST_BYTES`.

    Adaptive query execution (AQE) detects a small side only after shuffling the other one; the
    hint avoids that shuffle for a wide table. `row_bytes` is a SQL expression for the size of a
    row with variable-width columns. Measuring scans `rows`, so it should be materialized.
    """
    size_bytes = rows.selectExpr(
        f"sum({row_bytes or 8 * len(rows.columns)} + 16L)"
    ).first()[0]
    return rows.hint("broadcast") if (size_bytes or 0) <= BROADCAST_BYTES else rows


def prepare_for_skew_join(dimension: DataFrame) -> DataFrame:
    """Discard a dimension's known partitioning so that AQE can optimise a skewed join with it.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a dimension
    that was just grouped by its key would skip that shuffle. The `coalesce` merges no partitions;
    it only hides the output partitioning from the planner.
    """
    return dimension.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a dimension to facts that may be heavily skewed towards one join key or null."""
    # By default Spark won't split a skewed partition if the next step groups or joins by that key.
    set_conf_if_unset(facts.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin")
    return facts.join(prepare_for_skew_join(dimension), on, how)


def with_membership(
    facts: DataFrame, members: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether a fact's integer `key` is in `members`.

    Member keys are packed into exact bitmaps, up to 64 per row, so millions can be broadcast
    without shuffling the facts. Falls back to a shuffle join if the bitmaps are too large.
    """
    word_expr = f"shiftright({key}, 6) AS _word"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    member_bits = members.selectExpr(word_expr, f"{bit_mask} AS _bits")
    bitmaps = materialize(
        member_bits.groupBy("_word").agg(*aliased_columns(_bits="bit_or(_bits)"))
    )
    joined = lookup(
        facts.selectExpr("*", word_expr), broadcast_if_small(bitmaps), "_word"
    )
    is_member = f"(coalesce(_bits & {bit_mask}, 0) <> 0) AS {name}"
    return joined.selectExpr("* EXCEPT (_word, _bits)", is_member)


def semi_join_keys(stored: DataFrame, key: str, incoming: DataFrame) -> DataFrame:
    """Return the rows of a large stored table whose key is in `incoming`.

    `incoming` should be cheap to read. A small key set is pushed down as an `IN` predicate, so
    the scan can skip most files.
    """
    keys = incoming.select(key).dropna().distinct()
    key_values = [value for (value,) in keys.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return lookup(stored, keys, key, "left_semi")
    return stored.filter(
        f"{key} IN ({literal_list(key_values)})" if key_values else "false"
    )


def anti_join_keys(
    rows: DataFrame, stored: DataFrame, key: str, incoming: DataFrame
) -> DataFrame:
    """Return the rows whose key is not in a much larger stored table.

    `incoming` must contain every key of `rows` and should be cheap to read. The stored keys are
    filtered to those first, so a small batch scans the stored table without shuffling it.
    """
    existing_keys = stored.select(key).join(
        incoming.select(key).distinct(), key, "left_semi"
    )
    return rows.join(existing_keys, key, "left_anti")
