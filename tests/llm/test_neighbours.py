"""Test graph-based approximate nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from chandlery.llm import jobs, neighbours
from chandlery.llm.neighbours import build_graph, nearest_neighbours, search_graph
from tests.llm.samples import collect_by_id, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_id, k):
    distances = {
        n: math.dist(vectors[query_id], vectors[n]) for n in vectors if n != query_id
    }
    return sorted(distances, key=lambda n: (distances[n], n))[:k]


def compute_recall(vectors, results, query_ids, k=10):
    for row in results:
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
    expected = {
        (query_id, n)
        for query_id in query_ids
        for n in brute_force_knn(vectors, query_id, k)
    }
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_job_recall_is_at_least_90_percent(spark, sample):
    vectors = collect_by_id(
        spark.read.parquet(f"{sample}/embeddings.parquet"), "embedding", key="vec_id"
    )
    results = jobs.nearest_embeddings(spark, sample).collect()
    assert compute_recall(vectors, results, [n for n in vectors if n % 100 == 0]) >= 0.9


def test_nn_descent_refines_random_graph_and_supports_external_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ENTRY_POINTS", 8)
    embeddings = np.random.default_rng(1).normal(size=(1520, 8)).astype(np.float32)
    vectors = dict(enumerate(embeddings[:1500].tolist()))
    query_vectors = embeddings[1500:].tolist()
    embeddings_df = spark.createDataFrame(list(vectors.items()), EMBEDDINGS_SCHEMA)
    graph = build_graph(embeddings_df, degree=10, start_group=16)
    edges = collect_by_id(graph.edges, "neighbours", key="hub")
    assert (
        np.mean(
            [
                neighbour in edges[n]
                for n in range(100)
                for neighbour in brute_force_knn(vectors, n, 10)
            ]
        )
        > 0.9
    )

    queries_df = spark.createDataFrame(
        list(enumerate(query_vectors, -20)), EMBEDDINGS_SCHEMA
    )
    rows = search_graph(graph, queries_df, beam=40).collect()
    recalls = [
        compute_recall(
            vectors | {n: vector}, [row for row in rows if row.query_id == n], [n]
        )
        for n, vector in enumerate(query_vectors, -20)
    ]
    assert np.mean(recalls) >= 0.9


@pytest.mark.usefixtures("small_batches")
def test_breaks_ties_by_id_separates_dimensions_and_skips_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        *((n, [1.0, 0.0]) for n in range(10, 60)),
        (None, [1.0, 0.0]),
    ]
    rows += [(1, [4.0, 4.0]), (1, [4.0, 4.0]), (2, [7.0, 8.0]), (3, [3e38, -3e38])]
    rows += [(200, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 2.0])]
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(2)
    )
    with pytest.raises(ValueError, match="of 2 and of 3"):
        build_graph(embeddings_df)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (1, 11) OR vec_id > 58"), k=3
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *[(1, 1, 2, 5.0), (1, 2, 10, 5.0), (1, 3, 11, 5.0)],
        *[(11, 1, 10, 0.0), (11, 2, 12, 0.0), (11, 3, 13, 0.0)],
        *[(59, 1, 10, 0.0), (59, 2, 11, 0.0), (59, 3, 12, 0.0)],
        (200, 1, 4, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(1)
    assert nearest_neighbours(embeddings_df, embeddings_df).count() == 0
