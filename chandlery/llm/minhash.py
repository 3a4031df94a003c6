"""Near-duplicate clustering with MinHash LSH, Bayesian pruning and exact verification.

Shingle sets that share a band are candidates. Candidate pairs are never materialized. Instead, sets
are assigned to comparison groups of bounded size (the `meeting` column) and compared by signature;
only those that pass are compared again by text. A first pass, linear in the corpus size, connects
most of each cluster. A second pass runs only the comparisons that could still merge two clusters,
so a large cluster of duplicates is not compared with itself again.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.functions import column_map, aliased_columns
from chandlery.llm import arrays
from chandlery.llm.corpus import among, deduplicate_by_id, get_document_texts, without
from chandlery.llm.jaccard import compute_shingle_sets
from chandlery.llm.signatures import LshScheme
from chandlery.operators.components import connected_components
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import repartition_for_explode
from chandlery.sources.scratch import materialize, materialize_and_clean_up

BLOCK_BYTES = 2 << 20
# Per-set overhead added to the text size, so that the number of sets in a block is also bounded.
_SET_BYTES = 1024
_SKETCH_SCHEMA = "bands array<long>, signature binary"

# Takes a probe row and the rows that passed its signature filter, and returns those that match.
PairVerifier = Callable[[int, np.ndarray], np.ndarray]


def near_duplicates(
    documents: DataFrame,
    width: int = 5,
    scheme: LshScheme = LshScheme(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (its cluster's lowest id) and `kept`.

    Each document is represented by its set of `width`-word shingles, with A-Z lower-cased; a
    shorter document is a single shingle. Two documents match if their Jaccard similarity is at
    least `scheme.percent` percent. Every match is verified on the full sets of 64-bit shingle
    hashes, and the false negative probability is at most `scheme.miss`. The first document of each
    cluster is marked `kept`.

    Null texts and texts without words match nothing. Very long texts are not truncated. Rows with
    a null id are dropped, rows are deduplicated by id, other columns are ignored, and an empty
    table returns no rows. `block_bytes` sets the size of the comparison groups and does not affect
    the result. Only the result stays in the shared scratch directory; signatures and comparison
    groups are deleted once it is written.
    """
    if width < 1:
        raise ValueError(f"a shingle must have at least one word, not {width}")
    build_clusters = partial(
        _cluster_documents, get_document_texts(documents), width, scheme, block_bytes
    )
    return materialize_and_clean_up(documents.sparkSession, build_clusters)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, scheme: LshScheme = LshScheme()
) -> DataFrame:
    """Return the documents that `near_duplicates` marks as `kept`, with all their columns."""
    duplicates = near_duplicates(documents, width, scheme).filter("NOT kept")
    return without(deduplicate_by_id(documents), duplicates)


def _cluster_documents(
    texts: DataFrame, width: int, scheme: LshScheme, block_bytes: int
) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, width, scheme))
    members = materialize(_assign_set_ids(sketches))
    distinct_sets = without(sketches, members.filter("doc_id <> set_id")).filter(
        "n_shingles > 0"
    )
    distinct_sets = distinct_sets.selectExpr(
        "doc_id AS set_id", "weight", "bands", "signature"
    )

    bucket_members = materialize(_find_shared_buckets(distinct_sets))
    blocking_keys = bucket_members.groupBy("set_id").agg(
        *aliased_columns(family="min(lowest)", kin="max(highest)")
    )
    candidates = materialize(distinct_sets.join(blocking_keys, "set_id"))
    blocked_sets = materialize(
        _assign_blocks(candidates.drop("bands", "signature"), "family", block_bytes)
    )

    verify = partial(_verify, candidates, texts, width, scheme)
    clusters = blocked_sets.selectExpr("*", "set_id AS group")
    clusters = _merge_linked_groups(
        clusters, verify(_initial_comparison_groups(blocked_sets, block_bytes))
    )
    clusters = _merge_linked_groups(
        clusters,
        verify(_remaining_comparison_groups(clusters, bucket_members, block_bytes)),
    )
    return lookup(members, clusters.select("set_id", "group"), "set_id").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(group, set_id) AS component_id",
        "doc_id = coalesce(group, set_id) AS kept",
    )


def _compute_sketches(texts: DataFrame, width: int, scheme: LshScheme) -> DataFrame:
    """Compute the MinHash sketch and metadata that replace each text until exact verification."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, limit=1 << 20):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            bands, signatures = scheme.sketch(shingles, sizes)
            sets, rows = np.split(shingles, np.cumsum(sizes)[:-1]), np.arange(
                len(batch) + 1
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "weight": np.diff(arrays.get_bytes_and_offsets(batch["text"])[1])
                + _SET_BYTES,
                "digest": [
                    hashlib.blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in sets
                ],
                "bands": arrays.to_list_array(bands.ravel(), rows * bands.shape[1]),
                "signature": arrays.to_binary_array(
                    signatures.ravel(), rows * signatures.shape[1]
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        f"doc_id long, n_shingles long, weight long, digest binary, {_SKETCH_SCHEMA}"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _assign_set_ids(sketches: DataFrame) -> DataFrame:
    """Assign `set_id`, the lowest `doc_id` with the same shingle set. Empty sets stay distinct."""
    first_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*aliased_columns(first="min(doc_id)"))
    )
    return lookup(sketches, first_ids, "digest").selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS set_id"
    )


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    """Return the members of each `bucket` with two or more sets, and its min and max member hash.

    Near-duplicates usually have the same lowest and highest member hash across their buckets.
    """
    bucket_members = sets.selectExpr("set_id", "explode(bands) AS bucket")
    hash_bounds = aliased_columns(
        lowest="min(xxhash64(set_id))", highest="max(xxhash64(set_id))"
    )
    shared_buckets = (
        bucket_members.groupBy("bucket").agg(*hash_bounds).filter("lowest < highest")
    )
    return lookup(bucket_members, shared_buckets, "bucket", "inner")


def _assign_blocks(sets: DataFrame, by: str, block_bytes: int) -> DataFrame:
    """Assign each set a `block` by its `by` value, salting oversized blocks into even `parts`."""
    block_counts = sets.groupBy(by).agg(
        *aliased_columns(needed=f"ceil(sum(weight) / {block_bytes})")
    )
    return (
        lookup(sets, block_counts.filter("needed > 1"), by)
        .withColumns(column_map(parts="coalesce(needed, 1)"))
        .withColumns(
            column_map(
                block=f"xxhash64('{by}', {by}, pmod(xxhash64({by}, set_id), parts))"
            )
        )
        .drop("needed")
    )


def _initial_comparison_groups(blocked_sets: DataFrame, block_bytes: int) -> DataFrame:
    """Return one comparison group per block. Sets of a split `family` are also blocked by `kin`."""
    secondary_blocks = _assign_blocks(
        blocked_sets.filter("parts > 1"), "kin", block_bytes
    )
    return blocked_sets.unionByName(secondary_blocks).selectExpr(
        "set_id", "block AS meeting", "0 AS side"
    )


def _remaining_comparison_groups(
    clusters: DataFrame, seats: DataFrame, block_bytes: int
) -> DataFrame:
    """Return comparison groups for cross-cluster candidates that may not have been compared yet.

    `seats` holds the bucket memberships. Sets are reblocked by `camp`, which is either a `family`
    or a large cluster within a split `family`. A set is compared with another block only if that
    block's `camp` has a set from a different cluster in one of the same buckets.
    """
    large_clusters = clusters.filter("parts > 1").groupBy("family", "group")
    large_clusters = large_clusters.agg(
        *aliased_columns(is_crowd=f"4 * sum(weight) > {block_bytes}")
    ).filter("is_crowd")
    blocking_key = "if(is_crowd, xxhash64('crowd', group), family)"
    reblocked = lookup(clusters, large_clusters, ["family", "group"]).selectExpr(
        "set_id", "group", "weight", "parts = 1 AS met_camp", f"{blocking_key} AS camp"
    )
    reblocked = _assign_blocks(materialize(reblocked), "camp", block_bytes).drop(
        "weight", "parts"
    )
    seats = materialize(seats.select("set_id", "bucket").join(reblocked, "set_id"))

    other_blocks = seats.selectExpr(
        "bucket", "camp AS other_camp", "block AS other", "group"
    )
    single_cluster = aliased_columns(
        sole="if(min(group) = max(group), min(group), NULL)"
    )
    bucket_clusters = other_blocks.groupBy("bucket", "other_camp").agg(*single_cluster)
    pending = lookup(seats, bucket_clusters, "bucket", "inner").filter(
        "NOT group <=> sole AND NOT (met_camp AND camp = other_camp)"
    )
    pending = lookup(
        pending,
        other_blocks.drop("group").distinct(),
        ["bucket", "other_camp"],
        "inner",
    )
    return pending.selectExpr(
        "set_id",
        "xxhash64(least(block, other), greatest(block, other)) AS meeting",
        "int(block > other) - int(block < other) AS side",
    ).distinct()


def _merge_linked_groups(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the clusters connected by `links`, setting `group` to the lowest of their ids."""
    for endpoint in links.columns:
        links = lookup(
            links,
            clusters.selectExpr(f"set_id AS {endpoint}", f"group AS of_{endpoint}"),
            endpoint,
        )
    cluster_edges = (
        links.filter("of_set_id <> of_root").select("of_set_id", "of_root").distinct()
    )
    components = connected_components(materialize(cluster_edges)).selectExpr(
        "node AS group", "component"
    )
    relabeled = lookup(clusters, components, "group").withColumns(
        column_map(group="nvl(component, group)")
    )
    return materialize(relabeled.drop("component"))


def _verify(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    scheme: LshScheme,
    meetings: DataFrame,
) -> DataFrame:
    """Compare the sets in each comparison group by signature, then by exact Jaccard similarity.

    Return each matched `set_id` with the `root` of its component within the comparison group.
    """
    with_signatures = lookup(
        meetings, candidates.select("set_id", "bands", "signature"), "set_id", "inner"
    )
    likely_matches = _hold(
        with_signatures, scheme, lambda meeting: lambda probe, survivors: survivors
    )
    likely_matches = materialize(
        likely_matches.withColumns(column_map(meeting="xxhash64(meeting, root)"))
    )
    candidate_texts = among(texts, likely_matches.selectExpr("set_id AS doc_id")).toDF(
        "set_id", "text"
    )
    with_texts = lookup(likely_matches.drop("root"), candidate_texts, "set_id", "inner")
    matches = _hold(
        with_texts, scheme, partial(_make_jaccard_verifier, width, scheme.percent)
    )
    return matches.select("set_id", "root")


def _hold(
    members: DataFrame,
    scheme: LshScheme,
    make_verifier: Callable[[pa.RecordBatch], PairVerifier],
) -> DataFrame:
    """Return the sets that match another in their comparison group, with their component `root`."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, "meeting"):
            bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
            signatures = arrays.get_bytes_and_offsets(batch["signature"])[0].reshape(
                len(batch), -1
            )
            sides = batch["side"].to_numpy()
            roots = np.arange(len(batch))
            offsets = arrays.find_run_offsets(batch["meeting"].to_numpy()).tolist()
            for span in map(slice, offsets, offsets[1:]):
                verifier = make_verifier(batch[span])
                local_roots = _find_local_components(
                    scheme, bands[span], signatures[span], sides[span], verifier
                )
                roots[span] = span.start + local_roots
            result = batch.select(["set_id", "meeting", "side", "bands", "signature"])
            result = result.append_column("root", batch["set_id"].take(roots))
            yield result.filter(np.bincount(roots)[roots] > 1)

    sorted_members = repartition_for_explode(members, "meeting").sortWithinPartitions(
        "meeting", "side", "set_id"
    )
    return sorted_members.mapInArrow(
        compare_batches,
        f"set_id long, meeting long, side int, {_SKETCH_SCHEMA}, root long",
    )


def _find_local_components(
    scheme: LshScheme,
    bands: np.ndarray,
    signatures: np.ndarray,
    sides: np.ndarray,
    verifier: PairVerifier,
) -> np.ndarray:
    """Return the first row of each row's connected component within one comparison group.

    Rows that are already connected are not compared. Rows on side -1 come first and are compared
    with side 1; rows on side 0 are compared with each other.
    """
    roots = np.arange(len(sides))
    num_probes = int(np.count_nonzero(sides < 1))
    for probe in range(min(num_probes, len(sides) - 1)):
        start = num_probes if sides[probe] else probe + 1
        unconnected = start + np.flatnonzero(roots[start:] != roots[probe])
        band_matches = unconnected[(bands[unconnected] == bands[probe]).any(axis=1)]
        survivors = scheme.survivors(signatures, probe, band_matches)
        if len(survivors) and len(matches := verifier(probe, survivors)):
            is_merged = np.zeros(len(roots), bool)
            is_merged[roots[matches]] = is_merged[roots[probe]] = True
            roots[is_merged[roots]] = is_merged.argmax()
    return roots


def _make_jaccard_verifier(
    width: int, percent: int, meeting: pa.RecordBatch
) -> PairVerifier:
    """Build a verifier that checks exact Jaccard similarity between texts in a comparison group."""
    shingles, sizes = compute_shingle_sets(meeting["text"], width)
    encoded = pa.array(shingles).dictionary_encode()
    offsets = arrays.lengths_to_offsets(sizes)
    tokens = encoded.indices.to_numpy()
    in_probe = np.zeros(len(encoded.dictionary), bool)

    def verify_pairs(probe: int, others: np.ndarray) -> np.ndarray:
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        lengths = sizes[others]
        in_probe[probe_tokens] = True
        hits = in_probe[tokens[arrays.concat_ranges(offsets[others], lengths)]]
        in_probe[probe_tokens] = False
        intersection = np.add.reduceat(
            hits, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return others[
            100 * intersection >= percent * (len(probe_tokens) + lengths - intersection)
        ]

    return verify_pairs
