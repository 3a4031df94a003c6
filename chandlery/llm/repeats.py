"""Exact substring deduplication: find and remove long byte strings that repeat in a corpus.

A suffix array over the whole corpus would not fit in one task, so it is partitioned by content.
Every window of `min_length` bytes has an anchor (its minimizer, the smallest hash of its n-grams),
so equal windows have equal anchors. Texts are split into overlapping segments of windows that share
an anchor. All segments of a recurring anchor are shuffled to one task, which sorts their suffixes
(`suffix_array`). Hashes partition and identify segments; string equality is checked on the bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.functions import column_map, aliased_columns, over
from chandlery.llm import arrays
from chandlery.llm.corpus import among, let, get_document_texts, without
from chandlery.llm.shared_keys import find_duplicate_keys
from chandlery.llm.suffix_array import Repeats, find_maximal_repeats
from chandlery.llm.whole_repeats import find_full_length_repeats
from chandlery.operators.joins import broadcast_if_small, lookup
from chandlery.sources.scratch import materialize, materialize_narrow

ANCHOR_SEGMENTS = 2048
_SUFFIX_BATCH_BYTES = 4 << 20
_SCAN_BATCH_SIZE = 1 << 17
# A 64-bit digest is enough because it only has to distinguish the few segments of one anchor.
_SEGMENT_KEY = ["anchor", "digest"]

# Takes segments and their repeats; returns segment row indices followed by the result columns.
RepeatReporter = Callable[[pa.RecordBatch, Repeats], list[np.ndarray]]


def remove_repeats(
    documents: DataFrame, min_length: int = 100, anchor_segments: int = ANCHOR_SEGMENTS
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Returns one row per `doc_id` with its UTF-8 size `n_bytes`, the merged `spans` that were removed
    (`start` inclusive, `end` exclusive) and the remaining bytes `kept`, which may begin or end in
    the middle of a character. Null texts are treated as empty, and long texts are not truncated.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    `anchor_segments` limits how many segments are sorted together and does not affect the result.
    """
    texts = _to_binary_texts(documents)
    duplicates = materialize_narrow(_duplicate_text_spans(texts, min_length))
    segments = _find_recurring_segments(
        without(texts, duplicates), min_length, anchor_segments
    )
    segment_spans = _search_segment_repeats(
        segments, min_length, _report_covered_spans, "is_first boolean, a long, b long"
    )
    covered = lookup(
        segments.drop("text"), segment_spans, _SEGMENT_KEY, "inner"
    ).filter("is_first = (doc_id = first_doc AND start = first_start)")
    covered = covered.selectExpr("doc_id", "start + a AS start", "start + b AS end")
    spans = _merge_spans(covered, "doc_id")
    span_aggs = aliased_columns(
        spans="sort_array(collect_list(struct(int(start) AS start, int(end) AS end)))"
    )
    removed = materialize_narrow(
        spans.unionByName(duplicates).groupBy("doc_id").agg(*span_aggs)
    )

    gaps_expr = (
        "zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(text)), "
        "(a, b) -> string(substring(whole, a + 1, b - a)))"
    )
    return (
        texts.join(removed, "doc_id", "left")
        .withColumns(column_map(spans="coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "spans",
            f"binary(concat_ws('', {let('whole', 'text', gaps_expr)})) AS kept",
        )
    )


def find_repeat_groups(
    documents: DataFrame, min_length: int = 100, anchor_segments: int = ANCHOR_SEGMENTS
) -> DataFrame:
    """Find all occurrences (`doc_id`, `start`) of maximal repeats of at least `min_length` bytes.

    A repeat is maximal if extending it at either end would lose an occurrence; repeats may nest
    and overlap. Each is keyed by `first_doc`, `first_start` and `length`, and has `n_occurrences`.
    Nulls and duplicate ids are handled as in `remove_repeats`, and `anchor_segments` does not
    affect the result.

    The segments identify the repeated regions and the candidate start positions of repeats.
    `find_full_length_repeats` then sorts the suffixes at those positions again, each truncated at
    the end of its region.
    """
    texts = _to_binary_texts(documents)
    segments = _find_recurring_segments(texts, min_length, anchor_segments)
    matches = _search_segment_repeats(
        segments, min_length, _report_longest_repeats, "offset long, length long"
    )
    # Represent each match by its range of window starts, so that only contiguous matches merge.
    matches = lookup(segments.drop("text"), matches, _SEGMENT_KEY, "inner").selectExpr(
        "doc_id",
        "start + offset AS start",
        f"start + offset + length - {min_length - 1} AS end",
    )
    regions = _merge_spans(matches, "doc_id", starts="collect_list(start)")
    candidates = materialize_narrow(
        regions.selectExpr(
            "doc_id", "explode(starts) AS start", f"end + {min_length - 1} AS end"
        )
    )
    return find_full_length_repeats(texts.drop("start"), candidates, min_length)


def _to_binary_texts(documents: DataFrame) -> DataFrame:
    return get_document_texts(documents).selectExpr(
        "doc_id", "0L AS start", "binary(text) AS text"
    )


def _duplicate_text_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Return a full span for each duplicate of an earlier text. These hold no first occurrences."""
    digests = texts.filter(f"length(text) >= {min_length}").selectExpr(
        "doc_id",
        "start",
        "bigint(length(text)) AS end",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = materialize(digests)
    first_docs = digests.groupBy("digest").agg(*aliased_columns(first="min(doc_id)"))
    return (
        lookup(digests, first_docs, "digest")
        .filter("doc_id > first")
        .drop("digest", "first")
    )


def _find_recurring_segments(
    texts: DataFrame, min_length: int, anchor_segments: int
) -> DataFrame:
    """Return the segments (`doc_id`, `start`, `text`, `digest`) of every recurring `anchor`.

    A very common n-gram causes skew by anchoring too many distinct segments for one task. Those
    segments are split again, using each full window as its own anchor.
    """
    if min_length < 8:
        raise ValueError(f"a repeat must be at least 8 bytes long, not {min_length}")
    segments = materialize(
        _extract_segments(texts, max(min_length // 3, 8), min_length)
    )
    anchor_counts = (
        segments.select("anchor", "digest").distinct().groupBy("anchor").count()
    )
    hot_anchors = materialize_narrow(
        anchor_counts.filter(f"count > {anchor_segments}").select("anchor")
    )
    if hot_anchors.isEmpty():
        return segments
    hot_anchors = broadcast_if_small(hot_anchors)
    to_split = segments.join(hot_anchors, "anchor", "left_semi").select(
        "doc_id", "start", "text"
    )
    windows = materialize_narrow(
        _extract_segments(materialize(to_split), min_length, min_length)
    )
    return segments.join(hot_anchors, "anchor", "left_anti").unionByName(windows)


def _extract_segments(texts: DataFrame, anchor_length: int, window: int) -> DataFrame:
    """Find recurring anchors without shuffling any text, then extract only their segments."""

    def list_anchors(batch: pa.RecordBatch) -> list[np.ndarray]:
        results = []
        for chunk in arrays.rebatch_by_text_size([batch], limit=_SCAN_BATCH_SIZE):
            anchors, rows, *span = _compute_segment_bounds(
                *arrays.get_bytes_and_offsets(chunk["text"]), anchor_length, window
            )
            origin = (chunk[name].to_numpy()[rows] for name in ("doc_id", "start"))
            results.append((anchors, *origin, *span))
        return [np.concatenate(column) for column in zip(*results)]

    texts = texts.filter(f"length(text) >= {window}")
    n_windows = texts.selectExpr(f"sum(length(text) - {window - 1})").first()[0] or 0
    expected_anchors = 2 * n_windows // (window - anchor_length + 2)
    recurring = find_duplicate_keys(
        texts, list_anchors, ["doc_id", "start", "offset", "length"], expected_anchors
    )
    bounds_expr = "struct(int(offset) AS offset, int(length) AS length, key)"
    by_text = recurring.filter("length > 0").groupBy("doc_id", "start")
    segment_bounds = materialize_narrow(
        by_text.agg(*aliased_columns(cuts=f"sort_array(collect_list({bounds_expr}))"))
    )
    segment_expr = "struct(cut.key, cut.offset, substring(whole, cut.offset + 1, cut.length) AS text)"
    segments_expr = let("whole", "text", f"transform(cuts, cut -> {segment_expr})")
    return (
        among(texts, segment_bounds)
        .join(segment_bounds, ["doc_id", "start"])
        .selectExpr("doc_id", "start", f"inline({segments_expr})")
        .selectExpr(
            f"xxhash64({anchor_length}, key) AS anchor",
            "doc_id",
            "start + offset AS start",
            "text",
            "xxhash64(text) AS digest",
        )
    )


def _compute_segment_bounds(
    data: np.ndarray, offsets: np.ndarray, anchor_length: int, window: int
) -> list[np.ndarray]:
    """Return the anchor, text index, offset and length of each run of windows sharing an anchor.

    A run has at most `window` windows. If its anchor recurs within the run, it is emitted a second
    time with length 0 so that the anchor counts as recurring.
    """
    hashes = arrays.mix(arrays.sliding_uint64_view(data).copy())
    width = 8
    while width < anchor_length:
        step = min(width, anchor_length - width)
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width // 8, 1 << 64))
        hashes = hashes[:-step] * factor + hashes[step:]
        width = width + step
    min_hashes = hashes
    while width < window:
        step = min(width - anchor_length + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    is_boundary = np.append(arrays.is_run_start(min_hashes), True)
    limits = offsets[1:] - window + 1
    is_boundary[offsets[:-1]] = is_boundary[limits] = True
    edges = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, edges[:-1], "right") - 1
    n_splits = np.where(
        edges[:-1] < limits[rows], (np.diff(edges) + window - 1) // window, 0
    )
    starts = np.repeat(edges[:-1], n_splits) + window * arrays.concat_ranges(
        0, n_splits
    )
    ends = np.minimum(starts + window, np.repeat(edges[1:], n_splits))
    rows = np.repeat(rows, n_splits)

    # An anchor recurs if it slides out of the window and the minimum hash stays the same.
    recurrences = np.flatnonzero(
        (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_boundary[1:-1]
    )
    is_recurring = np.searchsorted(recurrences, ends) > np.searchsorted(
        recurrences, starts
    )
    columns = (arrays.mix(min_hashes[starts]), rows, starts - offsets[rows])
    lengths = np.pad(ends - starts + window - 1, (0, is_recurring.sum()))
    return [*(np.append(column, column[is_recurring]) for column in columns), lengths]


def _search_segment_repeats(
    segments: DataFrame, min_length: int, reporter: RepeatReporter, result_schema: str
) -> DataFrame:
    """Sort the suffixes of each anchor's distinct segments and pass their repeats to `reporter`.

    Each output row has the segment's `anchor` and `digest` and the position of its first copy.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, "anchor"):
            data, offsets = arrays.get_bytes_and_offsets(batch["text"])
            lengths = np.diff(offsets)
            copies = batch["copies"].to_numpy()
            anchor_offsets = arrays.find_run_offsets(batch["anchor"].to_numpy())
            sizes = np.add.reduceat(
                lengths * (lengths - min_length + 1), anchor_offsets[:-1]
            )
            for start, end in arrays.split_by_size(sizes, _SUFFIX_BATCH_BYTES):
                chunk = slice(anchor_offsets[start], anchor_offsets[end])
                chunk_bytes = data[offsets[chunk.start] : offsets[chunk.stop]]
                repeats = find_maximal_repeats(
                    chunk_bytes, lengths[chunk], copies[chunk], min_length
                )
                rows, *result_columns = reporter(batch[chunk], repeats)
                keys = (
                    batch[chunk].select([*_SEGMENT_KEY, "doc_id", "start"]).take(rows)
                )
                yield pa.record_batch([*keys.columns, *result_columns], column_names)

    schema = (
        f"anchor long, digest long, first_doc long, first_start long, {result_schema}"
    )
    column_names = [column.split()[0] for column in schema.split(",")]
    distinct_segments = (
        segments.groupBy("anchor", "digest", "text")
        .agg(*aliased_columns(first="min(struct(doc_id, start))", copies="count(*)"))
        .select("anchor", "digest", "text", "first.*", "copies")
    )
    by_anchor = distinct_segments.repartition("anchor").sortWithinPartitions("anchor")
    return materialize(by_anchor.mapInArrow(search_partition, schema))


def _report_occurrences(segments: pa.RecordBatch, repeats: Repeats) -> list[np.ndarray]:
    """Return each occurrence's segment, offset and length, and where its repeat first occurs."""
    counts = repeats.end - repeats.first
    suffixes = arrays.concat_ranges(repeats.first, counts)
    rows = repeats.text[suffixes]
    offsets = repeats.offset[suffixes]
    doc_ids, ranks = np.unique(segments["doc_id"].to_numpy(), return_inverse=True)
    positions = ((ranks << 32) + segments["start"].to_numpy())[rows] + offsets
    earliest = np.repeat(
        np.minimum.reduceat(positions, arrays.lengths_to_offsets(counts)[:-1]), counts
    )
    return [
        rows,
        offsets,
        np.repeat(repeats.length, counts),
        doc_ids[earliest >> 32],
        earliest & 0xFFFFFFFF,
    ]


def _report_longest_repeats(
    segments: pa.RecordBatch, repeats: Repeats
) -> list[np.ndarray]:
    """Return each segment position where a repeat starts, with the longest such repeat's length."""
    counts = repeats.end - repeats.first
    longest = np.zeros(len(repeats.text), np.int64)
    np.maximum.at(
        longest,
        arrays.concat_ranges(repeats.first, counts),
        np.repeat(repeats.length, counts),
    )
    return [column[longest > 0] for column in (repeats.text, repeats.offset, longest)]


def _report_covered_spans(
    segments: pa.RecordBatch, repeats: Repeats
) -> list[np.ndarray]:
    """Return the spans covered by all but the earliest occurrence of each repeat.

    Spans are reported separately for a segment's first copy and for its other copies.
    """
    rows, offsets, lengths, first_doc, first_start = _report_occurrences(
        segments, repeats
    )
    doc_ids, starts, copies = (
        segments[name].to_numpy()[rows] for name in ("doc_id", "start", "copies")
    )
    results = []
    for is_first in (True, False):
        is_later = (
            (doc_ids != first_doc) | (starts + offsets != first_start)
            if is_first
            else copies > 1
        )
        span_starts = ((rows << 32) + offsets)[is_later]
        span_starts, span_ends = np.sort(span_starts), np.sort(
            span_starts + lengths[is_later]
        )
        is_new_span = span_starts > np.append(-1, span_ends)[:-1]
        span_starts = span_starts[is_new_span]
        span_ends = span_ends[np.roll(is_new_span, -1)]
        is_first_flags = np.full(len(span_starts), is_first)
        results.append(
            (
                span_starts >> 32,
                is_first_flags,
                span_starts & 0xFFFFFFFF,
                span_ends & 0xFFFFFFFF,
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _merge_spans(spans: DataFrame, *by: str, **aggregates: str) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) spans within each `by` group."""
    preceding_window = over(
        by, "start, end", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    runs = spans.withColumns(
        column_map(begins=f"start > max(end) {preceding_window}")
    ).withColumns(column_map(run=f"count_if(begins) {over(by, 'start, end')}"))
    run_aggs = aliased_columns(**aggregates, run_start="min(start)", run_end="max(end)")
    merged = runs.groupBy(*by, "run").agg(*run_aggs)
    return merged.selectExpr(*by, "run_start AS start", "run_end AS end", *aggregates)
