"""Customer segmentation by k-means on recency, frequency and monetary value (RFM).

Initialisation is deterministic: the cluster with the largest scatter along its principal axis is
split in two until there are enough clusters (Su and Dy, 2007). Lloyd's algorithm then runs over
all customers.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame

from chandlery.functions import column_map, literal, aliased_columns
from chandlery.functions.measures import mean, steady_sum
from chandlery.sources.scratch import materialize

log = logging.getLogger(__name__)

N_SEGMENTS = 5
MAX_PASSES = 100
# K-means has converged once at most this fraction of customers change segment in a pass.
CONVERGENCE_THRESHOLD = 0.01

_MEASURES = ("n_sales", "net", "idle_days")
COORDINATES = tuple(f"z_{name}" for name in _MEASURES)


def segment_customers(customers: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Add each customer's `COORDINATES` and `segment`, numbered in descending order of value.

    `customers` must have `n_sales`, `net` and `idle_days`, and is read twice.
    """
    points = materialize(
        customers.withColumns(column_map(**_standardise_measures(customers)))
    )
    centroids = np.zeros((1, len(COORDINATES)))
    prev_cluster_expr = "0"
    for _ in range(MAX_PASSES + n_segments):
        sizes, n_reassigned, means, scatter_matrices = _compute_cluster_stats(
            points, _nearest_centroid(centroids), prev_cluster_expr
        )
        if not len(sizes):
            break
        prev_cluster_expr = _nearest_centroid(centroids)
        centroids = means
        eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrices)
        split_idx = eigenvalues[:, -1].argmax()
        stddev = np.sqrt(max(eigenvalues[split_idx, -1], 0) / sizes[split_idx])
        if len(centroids) < n_segments and stddev > 1e-7:
            offset = stddev / 2 * eigenvectors[split_idx, :, -1]
            split_centroids = [means[split_idx] - offset, means[split_idx] + offset]
            centroids = np.vstack([np.delete(means, split_idx, 0), *split_centroids])
        elif n_reassigned.sum() <= CONVERGENCE_THRESHOLD * sizes.sum():
            break
    else:
        log.warning(
            "after %d passes %d customers still change segment",
            MAX_PASSES,
            n_reassigned.sum(),
        )
    sorted_centroids = centroids[
        np.argsort(-centroids[:, _MEASURES.index("net")], kind="stable")
    ]
    return points.withColumns(column_map(segment=_nearest_centroid(sorted_centroids)))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, centroid (in standardised log space) and unscaled means."""
    centroid = {
        f"centre_{name}": f"avg({z})" for name, z in zip(_MEASURES, COORDINATES)
    }
    means = {f"mean_{name}": mean(name) for name in _MEASURES}
    return segmented.groupBy("segment").agg(
        *aliased_columns(n_customers="count(*)", **centroid, **means)
    )


def _standardise_measures(customers: DataFrame) -> dict[str, str]:
    """Return SQL for the z-score of each log-transformed measure, or 0 if it is constant."""
    log_exprs = [f"log1p(greatest(double({name}), 0))" for name in _MEASURES]
    stat_exprs = (
        f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in log_exprs
    )
    stats = customers.selectExpr(*stat_exprs).first()
    return {
        name: (
            f"({x} - {literal(avg)}) / {literal(stddev)}"
            if has_variance
            else "double(0)"
        )
        for name, x, (avg, stddev, has_variance) in zip(COORDINATES, log_exprs, stats)
    }


def _nearest_centroid(centroids: np.ndarray) -> str:
    """Return SQL for the 1-based index of the centroid nearest to a customer."""
    distances = ", ".join(
        " + ".join(
            f"pow({z} - {literal(float(c))}, 2)" for z, c in zip(COORDINATES, centroid)
        )
        for centroid in centroids
    )
    return f"int(array_position(array({distances}), array_min(array({distances}))))"


def _compute_cluster_stats(
    points: DataFrame, cluster_expr: str, prev_cluster_expr: str
) -> tuple[np.ndarray, ...]:
    """Return the size, reassignment count, mean and scatter matrix of each non-empty cluster."""
    n_dims = len(COORDINATES)
    terms = [*COORDINATES, *(f"{a} * {b}" for a in COORDINATES for b in COORDINATES)]
    agg_sql = ", ".join(
        ["count(*)", f"count_if(own <> {prev_cluster_expr})", *map(steady_sum, terms)]
    )
    grouped = points.withColumns(column_map(own=cluster_expr)).groupBy("own")
    rows = sorted(grouped.agg(*aliased_columns(sums=f"array({agg_sql})")).collect())
    stats = np.array([row.sums for row in rows]).reshape(-1, 2 + len(terms))
    sizes = stats[:, 0]
    totals = stats[:, 2 : 2 + n_dims]
    means = totals / sizes[:, None]
    scatter_matrices = (
        stats[:, 2 + n_dims :].reshape(-1, n_dims, n_dims)
        - totals[:, :, None] * means[:, None]
    )
    return sizes, stats[:, 1], means, scatter_matrices
