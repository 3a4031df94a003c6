"""Percent-of-total calculations for data that may be too large for a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions import column_map, aliased_columns, quoted
from chandlery.functions.measures import percent
from chandlery.operators.joins import lookup


def with_share(
    df: DataFrame, value: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Set column `name` to `value` as a percentage of the grand total or `within` group total.

    `df` is read twice, so it should be materialized.
    """
    total_agg = aliased_columns(_whole=f"sum({value})")
    if within:
        keyed = df.withColumns(
            column_map(_key=f"struct({', '.join(map(quoted, within))})")
        )
        with_totals = lookup(keyed, keyed.groupBy("_key").agg(*total_agg), "_key")
    else:
        with_totals = df.withColumn("_whole", df.agg(*total_agg).scalar())
    return with_totals.withColumns(column_map(**{name: percent(value, "_whole")})).drop(
        "_key", "_whole"
    )
