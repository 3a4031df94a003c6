"""Exact Jaccard join on word shingles that clusters near duplicates without materializing pairs.

Identical sets are deduplicated, and sets with too many unique shingles to reach the threshold are
filtered out. The rest are partitioned into size-bounded blocks of similar sets. Two blocks are
compared, using `set_index`, only if they share one of their rarest shingles (prefix filtering).
Shingles are compared by 64-bit hash.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.functions import column_map, aliased_columns
from chandlery.llm import arrays
from chandlery.llm.corpus import among, deduplicate_by_id, get_document_texts, without
from chandlery.llm.set_index import SetIndex, find_similar_sets
from chandlery.llm.shared_keys import find_duplicate_keys
from chandlery.operators.components import connected_components
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import repartition_for_explode
from chandlery.sources.scratch import materialize, materialize_narrow

BLOCK_SHINGLES = 1 << 18
# Per-set overhead added to the shingle count, so that the number of sets per block is also bounded.
_SET_WEIGHT = 64


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `n_links` for each `doc_id`.

    Each document is represented by its set of `width`-word shingles, with A-Z lowercased; a
    shorter document is a single shingle. Two documents are linked if their Jaccard similarity is
    at least `percent` percent, and `component_id` is the minimum id in the connected component.
    Texts that are null or have no words match nothing, and long texts are not truncated. Rows with
    a null id are dropped, duplicate ids count once, and other columns are ignored.
    `block_shingles` does not affect the result.

    Counting links requires comparing every pair in a cluster of near duplicates. If `count_links`
    is false, `n_links` is omitted and further comparisons within a large cluster are skipped once
    it is connected.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width must be positive and percent must lie between 1 and 100"
        )
    texts = get_document_texts(documents)
    members = _group_identical_sets(texts, width)
    sets = _order_shingles_by_frequency(
        texts, _find_candidate_sets(texts, members, width, percent), width, percent
    )
    sets, members = _collapse_equivalent_sets(sets, members, percent)
    if count_links:
        blocked_sets = _assign_blocks(sets, block_shingles).drop("parts")
        matches = _join_blocks(blocked_sets, percent)
    else:
        matches = _join_blocks_with_pruning(sets, percent, block_shingles)
    return lookup(
        members, _assign_components(materialize(matches)), "set_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, set_id) AS component_id",
        *(["copies - 1 + coalesce(links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the lowest id in each `jaccard_join` component, with all its columns."""
    components = jaccard_join(documents, width, percent, count_links=False)
    duplicates = components.filter("doc_id <> component_id")
    return without(
        deduplicate_by_id(documents), materialize_narrow(duplicates.select("doc_id"))
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    words, counts = arrays.split_lowercase_words(texts)
    # Zero-pad each text so that one with fewer than `width` words yields a single shingle.
    starts = arrays.lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], counts)] = arrays.hash_strings(words)
    rolling_hash = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hash = (
            rolling_hash * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + starts[-1]]
        )

    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = arrays.mix(rolling_hash[arrays.concat_ranges(starts[:-1], sizes)])
    offsets = arrays.lengths_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = arrays.is_run_start(shingles, arrays.lengths_to_run_ids(sizes))
    return shingles[is_first], np.diff(arrays.lengths_to_offsets(is_first)[offsets])


def _list_shingles(width: int, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = compute_shingle_sets(batch["text"], width)
    return shingles, np.repeat(batch["doc_id"].to_numpy(), sizes)


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Group documents by identical shingle set.

    Returns each document's `n_shingles`, plus its group's minimum id (`set_id`) and size (`copies`).
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            sets = np.split(shingles, np.cumsum(sizes)[:-1])
            digests = [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in sets
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": sizes, "digest": digests}
            )

    # Give each empty set a unique digest so that empty documents are not grouped together.
    digest = "if(n_shingles = 0, binary(string(doc_id)), concat(X'00', digest))"
    fingerprints = arrays.map_batches(
        texts, compute_fingerprints, "doc_id long, n_shingles long, digest binary"
    )
    fingerprints = materialize(fingerprints.withColumns(column_map(digest=digest)))
    groups = fingerprints.groupBy("digest").agg(
        *aliased_columns(set_id="min(doc_id)", copies="count(*)")
    )
    return materialize_narrow(lookup(fingerprints, groups, "digest").drop("digest"))


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the distinct sets that share enough shingles with the rest of the corpus to match."""
    distinct_sets = members.filter("doc_id = set_id")
    shared_shingles = find_duplicate_keys(
        without(texts, members.filter("doc_id <> set_id")),
        partial(_list_shingles, width),
        ["doc_id"],
        expected=distinct_sets.selectExpr("sum(n_shingles)").first()[0] or 0,
    )
    shared_counts = distinct_sets.join(
        shared_shingles.groupBy("doc_id").count(), "doc_id"
    )
    return materialize_narrow(
        shared_counts.filter(f"100 * count >= {percent} * n_shingles").drop("count")
    )


def _order_shingles_by_frequency(
    texts: DataFrame, candidates: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the candidates with their shared `shingles`, rarest first, and a `family` blocking key.

    The key is the minimum hash among the shingles that are not unusually rare for the set, so near
    duplicates usually share it. It affects only block assignment, not which sets match.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            shingles, ids = _list_shingles(width, batch)
            yield pa.record_batch({"set_id": ids, "shingle": shingles.view(np.int64)})

    set_shingles = arrays.map_batches(
        among(texts, candidates), explode_shingles, "set_id long, shingle long"
    )
    set_shingles = materialize(set_shingles)
    frequencies = set_shingles.groupBy("shingle").count().filter("count > 1")
    ordered = (
        lookup(set_shingles, frequencies, "shingle", "inner")
        .groupBy("set_id")
        .agg(*aliased_columns(held="sort_array(collect_list(struct(count, shingle)))"))
        .join(candidates, "set_id")
        .filter(f"100L * size(held) >= {percent} * n_shingles")
    )
    frequent_shingles = (
        "filter(held, one -> 2 * one.count >= held[size(held) DIV 2].count)"
    )
    return materialize_narrow(
        ordered.selectExpr(
            "set_id",
            "n_shingles",
            "copies",
            "held.shingle AS shingles",
            f"array_min({frequent_shingles}.shingle) AS family",
        )
    )


def _collapse_equivalent_sets(
    sets: DataFrame, members: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Merge sets that match each other and differ only in an equal number of unique shingles.

    Such sets have identical join results, so a template filled in a million times is joined once.
    """
    meets_threshold = f"{100 + percent}L * size(shingles) >= {2 * percent} * n_shingles"
    signatures = sets.filter(meets_threshold).selectExpr(
        "set_id", "copies", "struct(family, n_shingles, xxhash64(shingles)) AS shape"
    )
    groups = signatures.groupBy("shape").agg(
        *aliased_columns(first="min(set_id)", total="sum(copies)")
    )
    equivalents = lookup(signatures, groups, "shape").filter("total > copies")
    equivalents = materialize_narrow(equivalents.select("set_id", "first", "total"))

    def remap_to_representative(df: DataFrame) -> DataFrame:
        updates = column_map(
            set_id="coalesce(first, set_id)", copies="coalesce(total, copies)"
        )
        return df.withColumns(updates).drop("first", "total")

    representatives = sets.join(equivalents, "set_id", "left").filter(
        "coalesce(first, set_id) = set_id"
    )
    return materialize_narrow(
        remap_to_representative(representatives)
    ), remap_to_representative(lookup(members, equivalents, "set_id"))


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set a `block` by `family`, salting oversized families into `parts` even buckets."""
    num_parts = f"ceil(sum(n_shingles + {_SET_WEIGHT}) / {block_shingles})"
    oversized = materialize_narrow(
        sets.groupBy("family")
        .agg(*aliased_columns(parts=num_parts))
        .filter("parts > 1")
    )
    block = "xxhash64(family, pmod(xxhash64(set_id), coalesce(parts, 1)))"
    return (
        lookup(sets, oversized, "family")
        .withColumns(column_map(block=block))
        .drop("family")
    )


def _find_candidate_block_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs of distinct blocks (`host`, `guest`) that may contain matching sets.

    Uses prefix filtering: the rarest common shingle of two matching sets must be in the prefix of
    the larger set and in an even shorter prefix of the smaller one.
    """
    max_prefix_length = (
        f"int(size(shingles) - ({percent} * n_shingles + 99) DIV 100 + 1)"
    )
    prefixes = materialize_narrow(
        sets.selectExpr(
            "block",
            "n_shingles",
            "size(shingles) AS listed",
            f"posexplode(slice(shingles, 1, {max_prefix_length})) AS (place, shingle)",
        )
        .groupBy("shingle", "block")
        .agg(
            *aliased_columns(
                least="min(n_shingles)",
                most="max(n_shingles)",
                is_early=f"any({100 + percent}L * (listed - place) >= {2 * percent} * n_shingles)",
            )
        )
    )
    short_prefixes = prefixes.filter("is_early").selectExpr(
        "shingle", "block AS other", "least AS other_least", "most AS other_most"
    )
    pairs = lookup(prefixes, short_prefixes, "shingle", "inner").filter(
        f"block <> other AND other_least <= most AND 100 * other_most >= {percent} * least"
    )
    ordered_pairs = pairs.selectExpr(
        "least(block, other) AS host", "greatest(block, other) AS guest"
    )
    return ordered_pairs.distinct()


def _assign_components(matches: DataFrame) -> DataFrame:
    """Return each matched set's total `links` across all block pairs and its connected `component`."""
    # Each block pair already yields one root per local component, so only the roots need connecting.
    matched_sets = matches.groupBy("set_id").agg(
        *aliased_columns(links="sum(links)", node="min(root)")
    )
    matched_sets = materialize_narrow(matched_sets)
    root_edges = (
        lookup(matches, matched_sets, "set_id")
        .filter("root <> node")
        .select("root", "node")
    )
    components = connected_components(materialize_narrow(root_edges.distinct()))
    return lookup(matched_sets, components, "node").selectExpr(
        "set_id", "links", "coalesce(component, node) AS component"
    )


def _join_blocks(blocked_sets: DataFrame, percent: int) -> DataFrame:
    """Join each block with itself and with every other block that may contain a match."""
    return _hold(
        _prepare_self_join_rows(blocked_sets).unionByName(
            _prepare_cross_block_rows(
                blocked_sets, _find_candidate_block_pairs(blocked_sets, percent)
            )
        ),
        percent,
    )


def _join_blocks_with_pruning(
    sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Like `_join_blocks`, but skip block pairs that cannot merge two components.

    Families that span multiple blocks are first self-joined within blocks, using two different
    salts. This connects most of a large cluster, which is then treated as one group of blocks
    (`camp`) and compared with other groups but not with itself.
    """
    blocked_sets = _assign_blocks(sets, block_shingles)
    salted = blocked_sets.filter("parts > 1")
    blocked_sets = blocked_sets.drop("parts")
    if salted.isEmpty():
        return _join_blocks(blocked_sets, percent)
    resalted = lookup(salted, sets.select("set_id", "family"), "set_id").withColumns(
        column_map(
            block="xxhash64(family, parts + pmod(xxhash64(family, set_id), parts))"
        )
    )
    first_pass_sets = salted.unionByName(resalted.drop("family")).drop("parts")
    first_pass_matches = materialize(
        _hold(_prepare_self_join_rows(first_pass_sets), percent)
    )

    clustered = _assign_components(first_pass_matches).join(
        sets.select("set_id", "n_shingles"), "set_id"
    )
    weight = f"sum(n_shingles + {_SET_WEIGHT})"
    cluster_sizes = clustered.groupBy("component").agg(
        *aliased_columns(parts=f"ceil({weight} / {block_shingles})")
    )
    large_cluster_sets = lookup(
        clustered, cluster_sizes.filter("parts > 1"), "component", "inner"
    ).selectExpr(
        "set_id",
        "xxhash64('crowd', component) AS camp",
        "xxhash64('crowd', component, pmod(xxhash64(set_id), parts)) AS crowd_block",
    )
    reblocked = materialize(
        lookup(blocked_sets, materialize_narrow(large_cluster_sets), "set_id")
        .withColumns(
            column_map(
                camp="coalesce(camp, block)", block="coalesce(crowd_block, block)"
            )
        )
        .drop("crowd_block")
    )
    block_pairs = _find_candidate_block_pairs(
        reblocked.withColumns(column_map(block="camp")), percent
    )
    for side in block_pairs.columns:
        blocks = reblocked.selectExpr(f"camp AS {side}", "block").distinct()
        block_pairs = lookup(block_pairs, blocks, side, "inner").drop(side)
        block_pairs = block_pairs.withColumnRenamed("block", side)
    join_rows = _prepare_self_join_rows(reblocked.filter("camp = block")).unionByName(
        _prepare_cross_block_rows(reblocked, block_pairs)
    )
    return first_pass_matches.union(_hold(join_rows.drop("camp"), percent))


def _prepare_self_join_rows(blocked_sets: DataFrame) -> DataFrame:
    return blocked_sets.withColumns(column_map(meeting="block", side="0")).drop("block")


def _prepare_cross_block_rows(
    blocked_sets: DataFrame, block_pairs: DataFrame
) -> DataFrame:
    sides = block_pairs.selectExpr(
        "xxhash64(host, guest) AS meeting",
        "posexplode(array(host, guest)) AS (side, block)",
    )
    return lookup(blocked_sets, sides, "block", "inner").drop("block")


def _hold(seated: DataFrame, percent: int) -> DataFrame:
    """Run the similarity join within each block pair, keyed by `meeting`.

    Returns one row per block pair and matched set, with the number of matching documents (`links`)
    and the `root` of the set's local component.
    """

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, "meeting"):
            offsets = arrays.find_run_offsets(batch["meeting"].to_numpy()).tolist()
            groups = [
                batch[start:end]
                for start, end in zip(offsets, offsets[1:])
                if end - start > 1
            ]
            if groups:
                yield pa.concat_batches(
                    [_find_similar_pairs(group, percent) for group in groups]
                )

    sorted_rows = repartition_for_explode(seated, "meeting").sortWithinPartitions(
        "meeting", "set_id"
    )
    return arrays.map_batches(
        sorted_rows, join_partition, "set_id long, links long, root long"
    )


def _find_similar_pairs(meeting: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Self-join a single block, or join the two sides of a block pair."""
    ids, sizes, copies, side = (
        meeting[name].to_numpy() for name in ("set_id", "n_shingles", "copies", "side")
    )
    lengths = meeting["shingles"].value_lengths().to_numpy()
    encoded = meeting["shingles"].flatten().dictionary_encode()
    tokens = encoded.indices.to_numpy()
    starts = arrays.lengths_to_offsets(lengths)

    def build_index(rows: np.ndarray) -> SetIndex:
        row_tokens = tokens[arrays.concat_ranges(starts[rows], lengths[rows])]
        return SetIndex(row_tokens, lengths[rows], sizes[rows], len(encoded.dictionary))

    is_self_join = not side.any()
    build_rows = np.flatnonzero(side == 0)
    probe_rows = build_rows if is_self_join else np.flatnonzero(side)
    index = build_index(build_rows)
    links = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for probe, matches in find_similar_sets(
        index if is_self_join else build_index(probe_rows), index, percent
    ):
        probe_row = probe_rows[probe]
        matched_rows = build_rows[matches][build_rows[matches] != probe_row]
        links[probe_row] += copies[matched_rows].sum()
        if not is_self_join:
            links[matched_rows] += copies[probe_row]
        if (roots[matched_rows] != roots[probe_row]).any():
            roots_to_merge = np.append(roots[matched_rows], roots[probe_row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch({"set_id": ids, "links": links, "root": roots}).filter(
        links > 0
    )
