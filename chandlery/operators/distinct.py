"""Exact distinct counts of several id columns of one type, computed separately from group sums.

With `count(DISTINCT ...)`, each of the many shuffled rows would also carry those partial sums.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.operators.reshape import repartition_for_explode


def distinct_counts(rows: DataFrame, by: Sequence[str], **id_columns: str) -> DataFrame:
    """Count the distinct non-null values of each id column per group."""
    return _count_ids(_unpivot_ids(rows, by, id_columns).distinct(), by, id_columns)


def bounded_distinct_counts(
    rows: DataFrame, by: Sequence[str], **id_columns: str
) -> DataFrame:
    """Compute `distinct_counts` with bounded task size. Counts `rows`, so materialize it first."""
    return _count_ids(
        _deduplicate_bounded(
            _unpivot_ids(rows, by, id_columns), rows.count() * len(id_columns)
        ),
        by,
        id_columns,
    )


def overlapping_distinct_counts(
    rows: DataFrame,
    attributes: Sequence[str],
    explode_groups: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    **id_columns: str,
) -> DataFrame:
    """Compute `distinct_counts` where each row belongs to many groups, as in a cube.

    `explode_groups` emits a row once for each group that its `attributes` belong to. The data is
    partitioned by id first, so the exploded rows are never shuffled. Even a hot id contributes
    only one row per combination of attributes.

    The partition count scales with the exploded row count, so memory per task stays bounded.
    This requires counting `rows`, so it should be materialized.
    """
    unpivoted = _unpivot_ids(rows, attributes, id_columns)
    n_unpivoted = rows.count() * len(id_columns)
    n_exploded = n_unpivoted * explode_groups(unpivoted.limit(1)).count()
    partitioned = repartition_for_explode(
        _deduplicate_bounded(unpivoted, n_unpivoted), "kind", "id", n_rows=n_exploded
    )
    return _count_ids(
        explode_groups(partitioned).select(*by, "kind", "id").distinct(), by, id_columns
    )


def _unpivot_ids(
    rows: DataFrame, by: Sequence[str], id_columns: dict[str, str]
) -> DataFrame:
    unpivot_expr = f"posexplode(array({', '.join(id_columns.values())})) AS (kind, id)"
    return rows.selectExpr(*by, unpivot_expr)


def _deduplicate_bounded(rows: DataFrame, n_rows: int) -> DataFrame:
    # Partition by a row hash: using the columns directly adds a shuffle if one of them is constant.
    partitioned = repartition_for_explode(
        rows.selectExpr("*", "hash(*) AS _lot"), "_lot", n_rows=n_rows
    )
    return partitioned.distinct().drop("_lot")


def _count_ids(
    distinct_ids: DataFrame, by: Sequence[str], id_columns: dict[str, str]
) -> DataFrame:
    counts = {
        name: f"count_if(kind = {i} AND id IS NOT NULL)"
        for i, name in enumerate(id_columns)
    }
    return distinct_ids.groupBy(*by).agg(*aliased_columns(**counts))
