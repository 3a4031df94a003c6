"""Extension of candidate start positions to full-length maximal repeats.

A maximal repeat starts with a left-diverse window: one whose occurrences are preceded by different
bytes. Such windows are rare, so only their suffixes are extracted from the texts. The suffixes are
deduplicated and sorted by Spark, then converted in one pass to longest common prefix (LCP) lengths
for `suffix_array.scan`.

Nested repeats have far more occurrences than there are suffixes, so each suffix stores its
positions inline and the task that finds a repeat emits its occurrences without another shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.llm import arrays
from chandlery.llm.corpus import among, let
from chandlery.llm.suffix_array import NO_SYMBOL, scan
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import repartition_for_explode
from chandlery.sources.scratch import materialize, materialize_narrow

# Maximum inline positions per suffix. A more frequent (hot) suffix stores none; its positions are
# joined back later, which spreads its occurrences across tasks.
CARRIED_PLACES = 1024
_OCCURRENCE_BATCH_SIZE = 1 << 16
_COMMON_PRECEDING_BYTE = f"if(min(before) = max(before), min(before), {NO_SYMBOL})"

# Maps a batch of suffixes to their concatenated output rows and the row count per suffix.
EntryExtractor = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray]]


def find_full_length_repeats(
    texts: DataFrame, candidates: DataFrame, min_length: int
) -> DataFrame:
    """Return the rows of `find_repeat_groups` for binary texts, given materialized `candidates`.

    Each candidate has a `doc_id`, a `start`, and an `end` that bounds any repeat starting there.
    The candidates must include every occurrence of every window that starts a maximal repeat.
    """
    prev_byte_expr = "int(conv(hex(substring(whole, at.start, 1)), 16, 10))"
    windows = _lookup_text_slices(
        texts,
        candidates,
        window=f"xxhash64(substring(whole, at.start + 1, {min_length}))",
        before=f"if(at.start = 0, {NO_SYMBOL}, {prev_byte_expr})",
    )
    windows = materialize(windows)
    left_contexts = windows.groupBy("window").agg(
        *aliased_columns(before=_COMMON_PRECEDING_BYTE)
    )
    seeds = lookup(
        windows, left_contexts.filter(f"before = {NO_SYMBOL}"), "window", "left_semi"
    )
    suffix_expr = "substring(whole, at.start + 1, at.end - at.start)"
    seeds = materialize(
        _lookup_text_slices(
            texts, materialize_narrow(seeds), digest=f"unhex(sha2({suffix_expr}, 256))"
        )
    )
    hot_keys = (
        seeds.groupBy("window", "digest").count().filter(f"count > {CARRIED_PLACES}")
    )
    hot_keys = materialize_narrow(hot_keys)

    suffix_aggs = aliased_columns(
        first="min(struct(doc_id, start, end))",
        copies="count(*)",
        before=_COMMON_PRECEDING_BYTE,
        places="collect_list(struct(doc_id, start)) FILTER (WHERE count IS NULL)",
    )
    unique_suffixes = (
        lookup(seeds, hot_keys, ["window", "digest"])
        .groupBy("window", "digest")
        .agg(*suffix_aggs)
    )
    unique_suffixes = materialize_narrow(
        unique_suffixes.selectExpr("* EXCEPT (first)", "first.*")
    )

    def find_repeats(
        suffix_refs: DataFrame, extract_entries: EntryExtractor, entry_schema: str
    ) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_group(
                _with_common_prefixes(batches), "window"
            ):
                yield from _iter_repeat_occurrences(
                    batch, min_length, *extract_entries(batch)
                )

        suffixes = _lookup_text_slices(texts, suffix_refs, suffix=suffix_expr).drop(
            "end"
        )
        sorted_suffixes = repartition_for_explode(
            suffixes, "window"
        ).sortWithinPartitions("window", "suffix")
        group_schema = (
            "first_doc long, first_start long, length long, n_occurrences long"
        )
        return sorted_suffixes.mapInArrow(
            scan_partition, f"{group_schema}, {entry_schema}"
        )

    occurrences = find_repeats(
        unique_suffixes.drop("digest"),
        _extract_inline_positions,
        "doc_id long, start long",
    )
    if hot_keys.isEmpty():
        return occurrences
    hot_window_suffixes = materialize_narrow(
        lookup(unique_suffixes, hot_keys, "window", "left_semi")
    )
    hot_repeats = find_repeats(
        hot_window_suffixes, _extract_deferred_digests, "digest binary"
    )
    hot_positions = lookup(seeds, hot_keys, "digest", "left_semi").select(
        "digest", "doc_id", "start"
    )
    return occurrences.unionByName(
        lookup(hot_repeats, hot_positions, "digest", "inner").drop("digest")
    )


def _lookup_text_slices(texts: DataFrame, places: DataFrame, **parts: str) -> DataFrame:
    """Join the materialized positions in `places` to their texts and add a column per `parts` item.

    Each item is a SQL expression over the full text (`whole`) and the position (`at`).
    """
    positions_agg = aliased_columns(marks="collect_list(struct(* EXCEPT (doc_id)))")
    fields = ", ".join(f"{sql} AS {name}" for name, sql in parts.items())
    slices_expr = let("whole", "text", f"transform(marks, at -> struct(at, {fields}))")
    joined = among(texts, places).join(
        places.groupBy("doc_id").agg(*positions_agg), "doc_id"
    )
    return joined.selectExpr("doc_id", f"inline({slices_expr})").select(
        "doc_id", "at.*", *parts
    )


def _extract_inline_positions(
    suffixes: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the flattened inline positions and their count per suffix."""
    positions = suffixes["places"]
    return (
        pa.RecordBatch.from_struct_array(positions.flatten()),
        positions.value_lengths().to_numpy(),
    )


def _extract_deferred_digests(
    suffixes: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the digests of suffixes without inline positions, and a 0/1 count per suffix."""
    is_hot = suffixes["places"].value_lengths().to_numpy() == 0
    return suffixes.select(["digest"]).filter(is_hot), is_hot.astype(np.int64)


def _with_common_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each sorted suffix with its `length` and its LCP with the previous one (`common`)."""
    previous = np.empty(0, np.uint8)
    for batch in filter(len, batches):
        data, offsets = arrays.get_bytes_and_offsets(batch["suffix"])
        lcp = []
        for suffix in np.split(data, offsets[1:-1]):
            mismatches = previous[: len(suffix)] != suffix[: len(previous)]
            lcp.append(
                int(mismatches.argmax()) if mismatches.any() else len(mismatches)
            )
            previous = suffix
        with_lengths = batch.drop_columns("suffix").append_column(
            "length", np.diff(offsets)
        )
        yield with_lengths.append_column("common", pa.array(lcp))


def _iter_repeat_occurrences(
    suffixes: pa.RecordBatch,
    min_length: int,
    entries: pa.RecordBatch,
    n_entries: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each maximal repeat with the `entries` of the suffixes that start with it.

    `suffixes` must contain complete `window` groups.
    """
    doc_ids, starts, copy_counts, prev_bytes, lengths, lcp = (
        suffixes[name].to_numpy()
        for name in ("doc_id", "start", "copies", "before", "length", "common")
    )
    # Scan a duplicated suffix twice so that it is detected as a repeat of its full length.
    leaves = arrays.lengths_to_run_ids(np.minimum(copy_counts, 2))
    lcp = np.where(arrays.is_run_start(leaves), lcp[leaves], lengths[leaves])
    lcp_with_next = np.append(np.where(lcp < min_length, 0, lcp)[1:], 0)
    intervals = np.array(
        scan(lcp_with_next.tolist(), prev_bytes[leaves].tolist(), 0), np.int64
    ).reshape(-1, 3)
    firsts = leaves[intervals[:, 1]]
    ends = leaves[intervals[:, 2] - 1] + 1
    entry_offsets = arrays.lengths_to_offsets(n_entries)
    copy_offsets = arrays.lengths_to_offsets(copy_counts)
    n_suffixes = ends - firsts
    n_rows = entry_offsets[ends] - entry_offsets[firsts]

    position_order = np.lexsort((starts, doc_ids))
    ranks = np.argsort(position_order)
    for chunk in (
        slice(*bounds)
        for bounds in arrays.split_by_size(n_suffixes + n_rows, _OCCURRENCE_BATCH_SIZE)
    ):
        indices = arrays.concat_ranges(firsts[chunk], n_suffixes[chunk])
        offsets = arrays.lengths_to_offsets(n_suffixes[chunk])[:-1]
        first_occurrences = position_order[np.minimum.reduceat(ranks[indices], offsets)]
        groups = {
            "first_doc": doc_ids[first_occurrences],
            "first_start": starts[first_occurrences],
            "length": intervals[chunk, 0],
            "n_occurrences": copy_offsets[ends[chunk]] - copy_offsets[firsts[chunk]],
        }
        group_columns = {
            name: np.repeat(values, n_rows[chunk]) for name, values in groups.items()
        }
        chunk_entries = entries.take(
            arrays.concat_ranges(entry_offsets[firsts[chunk]], n_rows[chunk])
        )
        yield pa.record_batch(
            group_columns | dict(zip(chunk_entries.column_names, chunk_entries.columns))
        )
