"""Hybrid broadcast/shuffle join for dimensions that are too large to broadcast in full.

Dimension rows for the hottest keys are broadcast, up to the size limit, and only facts with other
keys are shuffled. The choice of hot keys affects performance but never the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.operators import joins
from chandlery.operators.reshape import union_all
from chandlery.sources.scratch import materialize


@dataclass(frozen=True)
class SplitLookup:
    """A two-phase left join to a dimension unique on `key`: call `add_rare`, then `add_busy`.

    Run other shuffles between the two, while most facts still lack the dimension's columns.
    `busy` holds the broadcast hot-key rows. `whole` is the full dimension, or None if `busy`
    already contains all of it.
    """

    key: str
    busy: DataFrame
    whole: DataFrame | None = None

    @classmethod
    def of(cls, dimension: DataFrame, key: str, facts: DataFrame) -> "SplitLookup":
        """Split a dimension by key frequency in `facts`. Both inputs should be materialized."""
        row_sizes = dimension.selectExpr(key, f"{_row_bytes(dimension)} AS size")
        remaining_bytes = joins.BROADCAST_BYTES
        if (row_sizes.selectExpr("sum(size)").first()[0] or 0) <= remaining_bytes:
            return cls(key, dimension)
        key_counts = materialize(facts.groupBy(key).count().join(row_sizes, key))
        # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
        sizes_by_count = (
            key_counts.groupBy("count")
            .agg(*aliased_columns(size="sum(size)"))
            .collect()
        )
        for count, size in sorted(sizes_by_count, reverse=True):
            remaining_bytes -= size
            if remaining_bytes < 0:
                key_counts = key_counts.filter(f"count > {count}")
                break
        hot_rows = dimension.join(
            key_counts.select(key).hint("broadcast"), key, "left_semi"
        )
        return cls(key, materialize(hot_rows), dimension)

    def add_rare(self, facts: DataFrame) -> DataFrame:
        """Join the dimension's columns for keys that are not hot. Evaluates `facts` twice."""
        if self.whole is None:
            return facts
        hot_keys = self.busy.select(self.key).hint("broadcast")
        cold_facts = joins.lookup(
            facts.join(hot_keys, self.key, "left_anti"), self.whole, self.key
        )
        return union_all([cold_facts, facts.join(hot_keys, self.key, "left_semi")])

    def add_busy(self, facts: DataFrame) -> DataFrame:
        """Complete the join by broadcasting the hot-key rows, without shuffling `facts`."""
        if self.whole is None:
            return facts.join(self.busy.hint("broadcast"), self.key, "left")
        value_columns = [name for name in self.busy.columns if name != self.key]
        hot_rows = self.busy.selectExpr(
            self.key, *(f"{name} AS _busy_{name}" for name in value_columns)
        )
        return facts.join(hot_rows.hint("broadcast"), self.key, "left").selectExpr(
            self.key,
            *(name for name in facts.columns if name not in self.busy.columns),
            *(f"coalesce(_busy_{name}, {name}) AS {name}" for name in value_columns),
        )


def join_stored_dimensions(facts: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left-join materialized facts to materialized dimensions, passed as `join_key=dimension`."""
    lookups = [
        SplitLookup.of(dimension, key, facts) for key, dimension in dimensions.items()
    ]
    for lookup in lookups:
        facts = lookup.add_rare(facts)
    for lookup in lookups:
        facts = lookup.add_busy(facts)
    return facts


def _row_bytes(df: DataFrame) -> str:
    string_lengths = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return " + ".join([f"{16 + 8 * len(df.columns)}L", *string_lengths])
