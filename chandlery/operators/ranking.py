"""Top-k, ranking and running totals that avoid sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import column_map, aliased_columns, over
from chandlery.operators.reshape import repartition_for_explode
from chandlery.sources.scratch import materialize, stored_bytes

Order = Sequence[Column | str]

# Up to this k, Spark applies the window group limit before the shuffle automatically.
_SMALL_K_THRESHOLD = 1000
_POSITIONS_PER_CHUNK = 1024
_SINGLE_SLICE_MAX_BYTES = 2 << 20


def top_k(rows: DataFrame, k: int, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rows per group, or overall, with a 1-based `rank`.

    Each task emits at most `k` rows per group, so a hot group does not skew the shuffle. For
    large `k`, where Spark does not push the limit down, each partition is ranked first.
    """
    if k < 1:
        raise ValueError(f"a list must have at least one place, not {k}")
    if not by:
        rows = rows.orderBy(*order).limit(k)
    elif k > _SMALL_K_THRESHOLD:
        partition_rank = F.row_number().over(
            Window.partitionBy(*by, "_task").orderBy(*order)
        )
        rows = rows.withColumn("_task", F.spark_partition_id()).withColumn(
            "rank", partition_rank
        )
        rows = rows.filter(f"rank <= {k}").drop("_task")
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {k}")


def explode_positions(rows: DataFrame, count: str, key: str) -> DataFrame:
    """Repeat each row with `place` from 1 to a positive `count`, in chunks to avoid skew."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1, {count}, {_POSITIONS_PER_CHUNK})) AS _start"
    )
    position_expr = f"explode(sequence(_start, least(_start + {_POSITIONS_PER_CHUNK - 1}, {count}))) AS place"
    return repartition_for_explode(chunks, key, "_start").selectExpr(
        "* EXCEPT (_start)", position_expr
    )


def running_totals(
    rows: DataFrame, order: Order, by: Sequence[str] = (), **amounts: str
) -> DataFrame:
    """Add each amount's inclusive running total as `<name>` and its group total as `<name>_all`.

    `order` must be unique within a group, and the `by` columns must not contain nulls. The rows
    are range-partitioned by the sort order; each partition is summed independently, then offset
    by the totals of the preceding partitions. Only those totals, one row per partition, go to a
    single task. The input is materialized first because range partitioning also samples it;
    small tables skip the repartition.
    """
    partitioned = materialize(rows.withColumns(column_map(_slice="0", **amounts)))
    coalesce_enabled = rows.sparkSession.conf.get(
        "spark.sql.adaptive.coalescePartitions.enabled"
    )
    is_single_partition = (
        coalesce_enabled == "true"
        and stored_bytes(partitioned) <= _SINGLE_SLICE_MAX_BYTES
    )
    if not is_single_partition:
        range_partitioned = partitioned.repartitionByRange(*by, *order)
        partitioned = materialize(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )

    partition_window = Window.partitionBy(*by, "_slice")
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = {name: F.sum(name).over(running_window) for name in amounts}
    if is_single_partition:
        totals = {f"{name}_all": F.sum(name).over(partition_window) for name in amounts}
        return partitioned.withColumns(local_sums | totals).drop("_slice")

    preceding_window = over(
        by, "_slice", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offset_exprs = {
        f"_{name}_before": f"coalesce(sum(sum({name})) {preceding_window}, 0)"
        for name in amounts
    }
    totals = {f"{name}_all": f"sum(sum({name})) {over(by)}" for name in amounts}
    offsets = partitioned.groupBy(*by, "_slice").agg(
        *aliased_columns(**offset_exprs, **totals)
    )
    running_sums = {
        name: local_sums[name] + F.col(f"_{name}_before") for name in amounts
    }
    return (
        partitioned.join(offsets, [*by, "_slice"])
        .withColumns(running_sums)
        .drop("_slice", *offset_exprs)
    )


def with_global_rank(
    rows: DataFrame, order: Order, name: str = "rank", **amounts: str
) -> DataFrame:
    """Add a 1-based global rank by a unique `order`, plus `running_totals` of any `amounts`."""
    return running_totals(rows, order, **{name: "1"}, **amounts).drop(f"{name}_all")
