"""Explode, union and repartition helpers that let one table scan serve many groupings."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions import literal, literal_list, aliased_columns, quoted
from chandlery.session import partitions_at_least, switched_on

# Sorting or aggregating this many rows takes a few hundred MB per task.
TASK_ROWS = 1 << 20
# Spark sizes tasks by compressed bytes, so its defaults fit far more than `TASK_ROWS` narrow rows.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def explode_variants(variants: Iterable[Mapping[str, str]]) -> str:
    """Return a `selectExpr` expression that emits one row per variant.

    Each variant maps column names to SQL expressions. All variants must list the same columns in
    the same order.
    """

    def to_named_struct(variant: Mapping[str, str]) -> str:
        fields = ", ".join(f"{literal(name)}, {sql}" for name, sql in variant.items())
        return f"named_struct({fields})"

    return f"inline(array({', '.join(map(to_named_struct, variants))}))"


def estimate_task_count(n_rows: int) -> int:
    """Return the number of tasks needed to hold `n_rows` rows in memory."""
    return math.ceil(n_rows / TASK_ROWS)


def repartition_for_explode(rows: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition before an explode, so that Spark does not coalesce the still-small partitions.

    Given `n_rows`, the expected row count after the explode, the partition count scales with the
    data and partition size stays bounded.
    """
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    min_partitions = max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)
    return rows.repartition(max(min_partitions, estimate_task_count(n_rows)), *keys)


@contextmanager
def sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Scale the task count with `n_rows` for actions in the block, keeping task size bounded.

    Unlike `repartition_for_explode`, this lets Spark plan the shuffles, so partial aggregation and
    skew join splitting still apply to hot keys. Settings made by the user are not overridden.
    """
    with ExitStack() as stack:
        if estimate_task_count(n_rows) > 1:
            stack.enter_context(partitions_at_least(spark, estimate_task_count(n_rows)))
            for conf_key, size in _TASK_SIZE_SETTINGS.items():
                stack.enter_context(switched_on(spark, conf_key, size))
        yield


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows inside the JVM, using a `VALUES` clause."""
    rows = list(rows)
    values = ", ".join(f"({literal_list(row.values())})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({', '.join(map(quoted, rows[0]))})")


def append_placeholder_row(rows: DataFrame, **values: object) -> DataFrame:
    """Append a row that is null except for `values`, so its group exists even without data."""
    return union_all([rows, constant_rows(rows.sparkSession, [values])])


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *rest = parts
    for part in rest:
        result = result.unionByName(part, allowMissingColumns=True)
    return result


def merge_by_keys(by: Sequence[str], *parts: DataFrame) -> DataFrame:
    """Merge DataFrames holding different columns for the same keys; key matching is null-safe."""
    unioned = union_all(parts)
    agg_exprs = {
        name: f"max({quoted(name)})" for name in unioned.columns if name not in by
    }
    return unioned.groupBy(*by).agg(*aliased_columns(**agg_exprs))
