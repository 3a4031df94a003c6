"""Approximate nearest neighbours on a graph built by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass joins every node's neighbours
with one another and keeps the nearest. Queries then run a greedy beam search over the graph. The
graph and the beams are DataFrames, so neither has to fit in a single task's memory.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, literal_list, aliased_columns, over
from chandlery.llm import arrays
from chandlery.llm.corpus import deduplicate_by_id
from chandlery.operators.joins import broadcast_if_small, lookup
from chandlery.operators.ranking import top_k
from chandlery.operators.reshape import repartition_for_explode, union_all
from chandlery.sources.scratch import materialize, materialize_narrow

log = logging.getLogger(__name__)

ENTRY_POINTS = 256

_VECTOR_BYTES = "32 + length(vector)"


@dataclass(frozen=True)
class NeighbourGraph:
    """An index over all valid vectors. Duplicates share one node, keyed by their smallest id.

    A node's `vector` is packed as binary so that joins and Arrow can copy it as a single value.
    """

    nodes: DataFrame
    members: DataFrame
    edges: DataFrame
    entries: tuple[int, ...]
    dimensions: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for non-null, non-zero vectors whose elements are all finite.

    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    """
    rows = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = "forall(embedding, part -> coalesce(abs(part) < double('inf'), false))"
    return rows.filter(
        f"{is_finite} AND exists(embedding, part -> part <> 0)"
    ).selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding AS vector")


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run `search_graph` for each query against the embeddings of the same dimension.

    Distance is undefined across dimensions, so a separate graph is built per query dimension.
    """
    lengths = (
        select_valid_vectors(queries).selectExpr("size(vector)").distinct().collect()
    )
    predicates = [f"size(embedding) = {length}" for (length,) in sorted(lengths)] or [
        "false"
    ]
    return union_all(
        search_graph(
            build_graph(embeddings.filter(predicate)), queries.filter(predicate), k
        )
        for predicate in predicates
    )


def build_graph(
    embeddings: DataFrame,
    degree: int = 24,
    min_change: float = 0.1,
    max_passes: int = 20,
    start_group: int = 512,
) -> NeighbourGraph:
    """Build a graph that links each valid vector to `degree` approximate nearest neighbours.

    All vectors from `select_valid_vectors` must have the same dimension. Links are initialized
    within random groups of about `start_group` nodes. Iteration stops once the fraction of new
    links is at most `min_change`. The final graph also includes reverse links.
    """
    vectors = select_valid_vectors(embeddings)
    lengths = vectors.selectExpr("min(size(vector))", "max(size(vector))").first()
    min_dimensions, dimensions = (length or 0 for length in lengths)
    if min_dimensions < dimensions:
        raise ValueError(
            f"one graph cannot hold vectors of {min_dimensions} and of {dimensions} parts"
        )
    vectors = _pack_vectors(vectors, dimensions)
    nodes = materialize(
        vectors.groupBy("vector").agg(*aliased_columns(node="min(vec_id)"))
    )
    members = lookup(vectors, nodes, "vector", "inner").select("node", "vec_id")
    entries = nodes.select("node").orderBy(F.xxhash64("node")).take(ENTRY_POINTS)

    num_groups = -(-max(nodes.count(), 1) // start_group)
    hubs = (
        f"{salt * num_groups} + pmod(xxhash64({salt}, node), {num_groups})"
        for salt in (0, 1)
    )
    hub_nodes = nodes.selectExpr("*", f"explode(array({', '.join(hubs)})) AS hub")
    hub_nodes = hub_nodes.withColumns(column_map(is_new="true", radius="double('inf')"))
    links = materialize_narrow(
        _select_nearest_links(_run_local_join(hub_nodes, degree, dimensions), degree)
    )
    nodes = broadcast_if_small(nodes, _VECTOR_BYTES)
    change = 1.0
    for _ in range(max_passes):
        radii = links.filter(f"rank = {degree}").selectExpr(
            "node", "distance AS radius"
        )
        hub_nodes = lookup(_build_neighbourhoods(links, degree), nodes, "node", "inner")
        hub_nodes = lookup(hub_nodes, broadcast_if_small(radii), "node").fillna(
            float("inf"), "radius"
        )
        existing_links = links.selectExpr(
            "node", "neighbour", "distance", "false AS is_new"
        )
        candidates = existing_links.unionByName(
            _run_local_join(hub_nodes, degree, dimensions)
        )
        links = materialize_narrow(_select_nearest_links(candidates, degree))
        if (
            change := links.selectExpr("avg(int(is_new))").first()[0] or 0
        ) <= min_change:
            break
    else:
        log.warning(
            "after %d passes %.0f%% of the links are still new",
            max_passes,
            100 * change,
        )

    edges = (
        _build_neighbourhoods(links, degree)
        .groupBy("hub")
        .agg(*aliased_columns(neighbours="collect_list(node)"))
    )
    edges = broadcast_if_small(materialize_narrow(edges), "32 + 8 * size(neighbours)")
    return NeighbourGraph(
        nodes, members, edges, tuple(node for (node,) in entries), dimensions
    )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int = 256,
    patience: int = 2,
) -> DataFrame:
    """Return the `k` nearest rows found per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` has the embeddings schema. Invalid queries and those of another dimension return no
    rows, and a query never matches the row with its own id. The score is the Euclidean distance in
    double precision, with ties broken by the smaller id. The search starts from the entry points
    and from the query's own vector if it is indexed. It stops after `patience` hops with no
    improvement to the top `k`.
    """
    query_vectors = _pack_vectors(select_valid_vectors(queries), graph.dimensions)
    query_vectors = broadcast_if_small(materialize(query_vectors), _VECTOR_BYTES).toDF(
        "query_id", "query"
    )
    entries = f"explode(array({literal_list(graph.entries)})::array<bigint>) AS node"
    exact_matches = graph.nodes.join(query_vectors, F.expr("vector = query")).select(
        "query_id", "node"
    )
    candidates = query_vectors.selectExpr("query_id", entries).unionByName(
        exact_matches
    )
    candidates = candidates.withColumns(column_map(radius="double('inf')"))

    beams, hop = None, 0
    while True:
        pairs = lookup(
            lookup(candidates, graph.nodes, "node", "inner"),
            query_vectors,
            "query_id",
            "inner",
        )
        scored = _score_within_radius(pairs, graph.dimensions).withColumns(
            column_map(hop=str(hop))
        )
        if beams is not None:
            scored = scored.unionByName(beams.select(*scored.columns))
        beams = materialize_narrow(_prune_beam(scored, k, max(beam, k + 1)))
        frontier = beams.filter(f"hop = {hop} AND last_gain > {hop - patience}")
        if frontier.isEmpty():
            break
        frontier = frontier.selectExpr("query_id", "radius", "node AS hub")
        frontier_edges = repartition_for_explode(
            lookup(frontier, graph.edges, "hub", "inner"), "query_id"
        )
        candidates = frontier_edges.selectExpr(
            "query_id", "radius", "explode(neighbours) AS node"
        ).distinct()
        hop += 1

    first_members = top_k(graph.members, k + 1, ["vec_id"], by=["node"]).drop("rank")
    matches = lookup(
        beams.filter(f"rank <= {k + 1}").drop("rank"), first_members, "node", "inner"
    )
    nearest = top_k(
        matches.filter("vec_id <> query_id"), k, ["score", "vec_id"], by=["query_id"]
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _pack_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Serialize float or double vectors of the given dimension, normalizing negative zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy() + 0.0
            packed = arrays.to_binary_array(
                values, dimensions * np.arange(len(batch) + 1)
            )
            yield pa.record_batch({"vec_id": batch["vec_id"], "vector": packed})

    matching_vectors = vectors.filter(f"size(vector) = {dimensions}")
    return matching_vectors.mapInArrow(pack, "vec_id long, vector binary")


def _unpack_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    data, offsets = arrays.get_bytes_and_offsets(vectors)
    return (
        data.view(f"<f{offsets[1] // dimensions}")
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _score_within_radius(pairs: DataFrame, dimensions: int) -> DataFrame:
    """Compute the `score` of each query-node pair and keep those within the beam's `radius`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            diffs = _unpack_vectors(batch["query"], dimensions) - _unpack_vectors(
                batch["vector"], dimensions
            )
            scores = np.sqrt(np.square(diffs, out=diffs).sum(1))
            scored = batch.select(["query_id", "node"]).append_column("score", scores)
            yield scored.filter(scores <= batch["radius"].to_numpy())

    return pairs.mapInArrow(score_batches, "query_id long, node long, score double")


def _prune_beam(scored: DataFrame, k: int, beam: int) -> DataFrame:
    """Keep the `beam` nearest nodes per query, adding the beam's `radius` and `last_gain`.

    `last_gain` is the most recent hop that improved the query's top results.
    """
    distinct = scored.repartition("query_id").groupBy("query_id", "node")
    distinct = distinct.agg(*aliased_columns(score="min(score)", hop="min(hop)"))
    nearest = top_k(distinct, beam, ["score", "node"], by=["query_id"])
    last_gain = f"max(if(rank <= {k + 1}, hop, NULL)) {over(['query_id'])}"
    radius = f"min(if(rank = {beam}, score, double('inf'))) {over(['query_id'])}"
    return nearest.withColumns(column_map(last_gain=last_gain, radius=radius))


def _build_neighbourhoods(links: DataFrame, degree: int) -> DataFrame:
    """Return each `hub` node's forward neighbours and its nearest reverse neighbours."""
    forward = links.selectExpr(
        "node AS hub", "neighbour AS node", "-1D AS distance", "is_new"
    )
    reverse = links.selectExpr("neighbour AS hub", "node", "distance", "is_new")
    nearest = top_k(
        forward.unionByName(reverse), 3 * degree, ["distance", "node"], by=["hub"]
    )
    return nearest.groupBy("hub", "node").agg(*aliased_columns(is_new="max(is_new)"))


def _select_nearest_links(offers: DataFrame, degree: int) -> DataFrame:
    distinct = offers.repartition("node").groupBy("node", "neighbour")
    distinct = distinct.agg(
        *aliased_columns(distance="min(distance)", is_new="min(is_new)")
    )
    return top_k(distinct, degree, ["distance", "neighbour"], by=["node"])


def _run_local_join(hub_nodes: DataFrame, degree: int, dimensions: int) -> DataFrame:
    """Generate candidate links from each node to nodes that share a hub and are within `radius`.

    Pairs in which neither node is new were compared in an earlier pass and are skipped. Each batch
    emits at most `degree` candidates per node, so a node in many hubs does not cause task skew.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, "hub"):
            ids, radius = batch["node"].to_numpy(), batch["radius"].to_numpy()
            is_new = batch["is_new"].to_numpy(zero_copy_only=False)
            vectors = _unpack_vectors(batch["vector"], dimensions)
            offsets = arrays.find_run_offsets(batch["hub"].to_numpy()).tolist()
            candidates = [
                _find_close_pairs(
                    ids[hub], vectors[hub], radius[hub], is_new[hub], degree
                )
                for hub in map(slice, offsets, offsets[1:])
            ]
            yield _select_nearest_candidates(
                *map(np.concatenate, zip(*candidates)), degree
            )

    by_hub = hub_nodes.repartition("hub").sortWithinPartitions("hub", "node")
    candidates = by_hub.mapInArrow(
        generate_candidates, "node long, neighbour long, distance double"
    )
    return candidates.withColumns(column_map(is_new="true"))


def _find_close_pairs(
    ids: np.ndarray,
    vectors: np.ndarray,
    radius: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs within one hub and their squared distances."""
    centred = vectors - vectors[0]
    products = centred @ centred.T
    distances = np.maximum(
        products.diagonal()[:, None] + products.diagonal() - 2 * products, 0
    )
    np.fill_diagonal(distances, np.inf)
    is_close = (distances < radius[:, None]) & (is_new[:, None] | is_new)
    if np.count_nonzero(is_close) > degree * len(ids):
        is_close &= (
            distances <= np.partition(distances, degree - 1)[:, degree - 1 : degree]
        )
    rows, cols = np.nonzero(is_close)
    return ids[rows], ids[cols], distances[rows, cols]


def _select_nearest_candidates(
    nodes: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, degree: int
) -> pa.RecordBatch:
    # Round away the floating-point noise that makes a pair's distance differ between hubs.
    mantissas, exponents = np.frexp(distances)
    distances = np.ldexp(mantissas.astype(np.float32).astype(float), exponents)
    order = np.lexsort((neighbours, distances, nodes))
    order = order[arrays.is_run_start(nodes[order], neighbours[order])]
    order = order[
        arrays.concat_ranges(0, np.diff(arrays.find_run_offsets(nodes[order]))) < degree
    ]
    candidates = {"node": nodes, "neighbour": neighbours, "distance": distances}
    return pa.record_batch(candidates).take(order)
