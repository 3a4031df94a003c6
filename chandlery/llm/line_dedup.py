"""Fuzzy line deduplication: remove lines within a small edit distance of an earlier line.

Distinct lines are grouped by the blocking keys from `line_segments`, and candidate pairs are
verified with `edit_distance`. For a hot key, all lines are first compared only with the earliest
ones, which resolves large groups of matching lines. The other lines are split by refined keys,
and any groups that remain large are compared in tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, literal, aliased_columns
from chandlery.llm import arrays
from chandlery.llm.corpus import WORD_PATTERN, deduplicate_by_id, get_document_texts
from chandlery.llm.edit_distance import Lines, compute_banded_distances
from chandlery.llm.line_segments import (
    SEGMENT_ROLE,
    EditTolerance,
    refine_segment_keys,
    segment_keys,
)
from chandlery.llm.shared_keys import find_duplicate_keys
from chandlery.operators.joins import broadcast_if_small, lookup
from chandlery.operators.ranking import top_k
from chandlery.operators.reshape import repartition_for_explode
from chandlery.sources.scratch import materialize, materialize_narrow

TILE_LINES = 1000
# A line's weight in a tile is 1, plus 1 for each multiple of this many bytes.
_BYTES_PER_WEIGHT_UNIT = 4096
_PAIR_BATCH_SIZE = 1 << 20
_VERIFY_BATCH_SIZE = 1 << 13
_POSITION_COLUMNS = ["doc_id", "line_no"]


def distinct_lines(
    documents: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Return one row for each distinct line that contains a word.

    Each row has the `doc_id` and zero-based `line_no` of the line's first occurrence, its number
    of `copies`, and `resembles`, the position of the earliest preceding line that it matches.

    Lines are split on line feeds and compared by code point. `tile_lines` limits how many lines
    are compared in one step, however many share a segment, and does not affect the result.
    """
    lines = get_document_texts(documents).selectExpr(
        "doc_id", "posexplode(split(make_valid_utf8(text), '\\n')) AS (line_no, text)"
    )
    distinct = materialize(
        lines.filter(f"text RLIKE {literal(WORD_PATTERN)}")
        .groupBy("text")
        .agg(
            *aliased_columns(
                first="min(struct(doc_id, bigint(line_no) AS line_no))",
                copies="count(*)",
            )
        )
        .select("first.*", "copies", "text")
    )
    matches = materialize_narrow(
        _find_earliest_matches(distinct.drop("copies"), tolerance, tile_lines)
    )
    return distinct.drop("text").join(
        broadcast_if_small(matches, "48"), _POSITION_COLUMNS, "left"
    )


def dedup_lines(
    documents: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return each `doc_id` with its `text`, after removing lines that match an earlier line.

    A line is earlier if it is in a document with a smaller id or precedes it in the same document,
    even if that line is itself removed. `n_lines` is the original line count and `n_removed` is
    the number of lines removed. Lines without a word are always kept, as are null and empty texts.
    Very long texts and lines are not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """
    return _rewrite_documents(
        documents.select("doc_id", "text"), tolerance, "left"
    ).drop("row")


def drop_repeated_lines(
    documents: DataFrame, tolerance: EditTolerance = EditTolerance(), min_rest: int = 1
) -> DataFrame:
    """Return documents that still have a word after `dedup_lines`, with new text and all columns.

    A document that had lines removed is kept only if at least `min_rest` words remain.
    """
    min_words_pattern = literal(rf"^(?:\s*+{WORD_PATTERN}+){{{min_rest}}}")
    updated_row = F.col("row").withField("text", F.col("text"))
    # Filter with a generator to avoid predicate pushdown, which would rewrite each text twice.
    retained_rows = F.when(
        F.expr(f"n_removed = 0 OR text RLIKE {min_words_pattern}"), F.array(updated_row)
    )
    return _rewrite_documents(documents, tolerance, "inner").select(
        F.inline(retained_rows)
    )


def _rewrite_documents(
    documents: DataFrame, tolerance: EditTolerance, how: str
) -> DataFrame:
    originals = distinct_lines(documents, tolerance).filter("resembles IS NULL")
    retained_lines = originals.groupBy("doc_id").agg(
        *aliased_columns(kept="collect_list(int(line_no))")
    )
    rows = deduplicate_by_id(documents).selectExpr("doc_id", "struct(*) AS row")
    blank_line_numbers = f"transform(lines, (line, n) -> if(line RLIKE {literal(WORD_PATTERN)}, NULL, n))"
    return (
        rows.join(materialize_narrow(retained_lines), "doc_id", how)
        .withColumns(column_map(lines="split(row.text, '\\n')"))
        .withColumns(
            column_map(
                kept=f"concat(coalesce(kept, array()), array_compact({blank_line_numbers}))"
            )
        )
        .selectExpr(
            "doc_id",
            "array_join(transform(sort_array(kept), n -> lines[n]), '\\n') AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
            "row",
        )
    )


def _find_earliest_matches(
    lines: DataFrame, tolerance: EditTolerance, tile_lines: int
) -> DataFrame:
    def extract_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, rows, roles = segment_keys(Lines.of(batch["text"]), tolerance)
        metadata_columns = _compute_line_weights(batch).columns
        # Offset roles to start at 0 so that they take one byte in the shuffle.
        return [
            keys,
            *(column.to_numpy()[rows] for column in metadata_columns),
            roles - SEGMENT_ROLE,
        ]

    estimated_keys = lines.count() * (tolerance.max_edits + 1) ** 3 // 2
    fields = [*_POSITION_COLUMNS, "weight", "role"]
    entries = materialize_narrow(
        find_duplicate_keys(lines, extract_keys, fields, estimated_keys)
    )
    overflow = top_k(entries, tile_lines, _POSITION_COLUMNS, by=["key"]).filter(
        f"rank * weight >= {tile_lines}"
    )
    cutoffs = overflow.groupBy("key").agg(
        *aliased_columns(last="min(struct(doc_id, line_no))")
    )
    cutoffs = materialize_narrow(cutoffs)
    within_cutoff = "coalesce(struct(doc_id, line_no) <= last, true)"
    entries = lookup(entries, cutoffs, "key").withColumns(
        column_map(role=f"role + {SEGMENT_ROLE}", seeks="true", offers=within_cutoff)
    )
    results = _match_by_key(lines, entries, tolerance, tile_lines, refine=True)
    if not cutoffs.isEmpty():
        refined = results.filter("key IS NOT NULL")
        refined = refined.withColumns(
            column_map(seeks="resembles IS NULL", offers="true")
        )
        results = results.union(
            _match_by_key(lines, refined, tolerance, tile_lines, refine=False)
        )
    matches = results.filter("resembles IS NOT NULL")
    return matches.groupBy(*_POSITION_COLUMNS).agg(
        *aliased_columns(resembles="min(resembles)")
    )


def _match_by_key(
    lines: DataFrame,
    entries: DataFrame,
    tolerance: EditTolerance,
    tile_lines: int,
    refine: bool,
) -> DataFrame:
    """Match each query entry (`seeks`) to the earliest similar candidate (`offers`) with its key.

    With `refine`, each key has at most one tile of candidates, and its other entries are also
    emitted with refined keys.
    """

    def num_splits_sql(flag_column: str) -> str:
        return f"int(least(ceil(sum(if({flag_column}, weight, 0)) / {tile_lines}), count_if({flag_column})))"

    grid_aggs = aliased_columns(
        rows=num_splits_sql("seeks"),
        columns="1" if refine else num_splits_sql("offers"),
        is_live=f"count(*) > 1 AND any(seeks) AND any(role = {SEGMENT_ROLE})",
    )
    grids = entries.groupBy("key").agg(*grid_aggs).filter("is_live")
    # A key's tiles form a grid: queries are replicated across a row, candidates down a column.
    tiles_sql = """array_union(
        if(seeks, sequence(row * columns, row * columns + columns - 1), array()),
        if(offers, sequence(col, (rows - 1L) * columns + col, bigint(columns)), array()))"""
    assignment_sql = (
        "struct(xxhash64(key, tile) AS tile, key, role, seeks AND tile DIV columns = row AS seeks, "
        "offers AND tile % columns = col AS offers)"
    )
    position_hash = "xxhash64(doc_id, line_no)"
    assignments = materialize_narrow(
        lookup(entries, grids, "key", "inner")
        .withColumns(
            column_map(
                row=f"pmod({position_hash}, rows)",
                col=f"pmod({position_hash}, columns)",
            )
        )
        .selectExpr("*", f"explode({tiles_sql}) AS tile")
        .groupBy(*_POSITION_COLUMNS)
        .agg(*aliased_columns(seats=f"collect_list({assignment_sql})"))
    )
    assigned_lines = lines.join(
        broadcast_if_small(assignments.select(*_POSITION_COLUMNS)),
        _POSITION_COLUMNS,
        "left_semi",
    )
    tiled_lines = assigned_lines.join(assignments, _POSITION_COLUMNS).selectExpr(
        *_POSITION_COLUMNS, "text", "inline(seats)"
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(
            arrays.rebatch_by_text_size(batches), "tile"
        ):
            earliest = _match_in_tiles(batch, tolerance)
            positions = batch.select(_POSITION_COLUMNS).to_struct_array()
            match_positions = positions.take(pa.array(earliest, mask=earliest < 0))
            results = _compute_line_weights(batch).append_column(
                "resembles", match_positions
            )
            nulls = pa.nulls(np.count_nonzero(earliest >= 0), pa.int64())
            yield _append_keys_and_roles(results.filter(earliest >= 0), nulls, nulls)
            if refine:
                yield from _generate_refined_keys(batch, results, tolerance)

    sorted_lines = repartition_for_explode(tiled_lines, "tile").sortWithinPartitions(
        "tile", *_POSITION_COLUMNS
    )
    position_schema = "doc_id long, line_no long"
    schema = f"{position_schema}, weight long, resembles struct<{position_schema}>, key long, role long"
    return materialize(arrays.map_batches(sorted_lines, verify_batches, schema))


def _compute_line_weights(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes = np.diff(arrays.get_bytes_and_offsets(batch["text"])[1])
    return batch.select(_POSITION_COLUMNS).append_column(
        "weight", 1 + sizes // _BYTES_PER_WEIGHT_UNIT
    )


def _append_keys_and_roles(
    results: pa.RecordBatch, keys: pa.Array, roles: pa.Array
) -> pa.RecordBatch:
    return results.append_column("key", keys).append_column("role", roles)


def _generate_refined_keys(
    batch: pa.RecordBatch, results: pa.RecordBatch, tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Yield refined keys for non-candidate rows. All tiles of a key use the same sample lines."""
    offsets = arrays.find_run_offsets(batch["tile"].to_numpy())
    is_candidate = batch["offers"].to_numpy(zero_copy_only=False)
    for tile in np.unique(arrays.lengths_to_run_ids(np.diff(offsets))[~is_candidate]):
        span = slice(offsets[tile], offsets[tile + 1])
        samples = batch[span].filter(is_candidate[span])
        overflow = batch[span].filter(~is_candidate[span])
        keys, rows, roles = refine_segment_keys(
            Lines.of(overflow["text"]),
            overflow["role"].to_numpy(),
            Lines.of(samples["text"]),
            tolerance,
        )
        keys = keys.view(np.int64) ^ overflow["key"][0].as_py()
        yield _append_keys_and_roles(
            results[span].filter(~is_candidate[span]).take(rows),
            pa.array(keys),
            pa.array(roles),
        )


def _match_in_tiles(batch: pa.RecordBatch, tolerance: EditTolerance) -> np.ndarray:
    """Return the index of each row's earliest preceding match in its tile, or -1 if it has none."""
    lines = Lines.of(batch["text"])
    signatures = lines.signatures()
    tile_ids = batch["tile"].to_numpy()
    is_segment = batch["role"].to_numpy() == SEGMENT_ROLE
    is_query, is_candidate = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("seeks", "offers")
    )
    tile_offsets = arrays.find_run_offsets(tile_ids)
    line_offsets = arrays.find_run_offsets(
        tile_ids, *(batch[name].to_numpy() for name in _POSITION_COLUMNS)
    )
    cursor = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    scan_end = np.repeat(line_offsets[:-1], np.diff(line_offsets))

    # Each row scans candidates in growing batches and stops at its first match, so a tile in
    # which all lines match costs one comparison per line.
    earliest = np.full(len(tile_ids), -1)
    stride = 1
    while len(rows := np.flatnonzero(is_query & (cursor < scan_end) & (earliest < 0))):
        counts = np.minimum(scan_end[rows] - cursor[rows], stride)
        later = np.repeat(rows, counts)
        earlier = arrays.concat_ranges(cursor[rows], counts)
        cursor[rows] += counts
        stride = min(4 * stride, 1 + _PAIR_BATCH_SIZE // len(rows))

        allowed_edits = tolerance.edits(
            np.minimum(lines.lengths[later], lines.lengths[earlier])
        )
        candidate_pairs = np.flatnonzero(
            (
                np.bitwise_count(signatures[later] ^ signatures[earlier])
                <= 4 * allowed_edits
            )
            & is_candidate[earlier]
            & (is_segment[later] | is_segment[earlier])
        )
        for start in range(0, len(candidate_pairs), _VERIFY_BATCH_SIZE):
            pairs = candidate_pairs[start : start + _VERIFY_BATCH_SIZE]
            pairs = pairs[earliest[later[pairs]] < 0]
            distances = compute_banded_distances(
                lines, later[pairs], earlier[pairs], tolerance.max_edits
            )
            matched = pairs[distances <= allowed_edits[pairs]]
            first_matches = matched[arrays.is_run_start(later[matched])]
            earliest[later[first_matches]] = earlier[first_matches]
    return earliest
