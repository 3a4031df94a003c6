"""Duplicate key detection at scale, shuffling only a few bytes per key.

Most shingles, anchors and line segments in a corpus are unique. Filtering them out first, without
shuffling any text, limits the downstream joins to a small fraction of the corpus.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_batches,
    find_run_offsets,
    rebatch_by_text_size,
)

BUCKET_KEYS = 1 << 20
# Maximum number of destination buckets per batch. More would leave only a few keys per block.
FAN_OUT = 4096

# Status of an occurrence: not yet known, a known duplicate, or a known duplicate that need not be
# routed to its key's bucket because another occurrence is already being sent there.
_UNKNOWN, _REPEATED, _SURPLUS = range(3)

KeyExtractor = Callable[[pa.RecordBatch], Sequence[np.ndarray]]


def find_duplicate_keys(
    rows: DataFrame, extract_keys: KeyExtractor, fields: Sequence[str], expected: int
) -> DataFrame:
    """Return every occurrence of a duplicated key, as a truncated `key` and its `fields`.

    `rows` has a `text` column and integer columns that identify it. `extract_keys` returns a
    batch's 64-bit hashes followed by one integer array per field; `expected` is the estimated
    total number of hashes. Truncation preserves equality, but about one unique key in 4,000 is
    returned as a false positive.

    Keys are shuffled in blocks, one per batch and bucket. Each batch sends a key to its bucket
    only once, so hot keys cause no skew. With more than `FAN_OUT` buckets, the shuffle runs in
    stages that each resolve one digit of the bucket id, so blocks stay full at any corpus size.
    """
    min_buckets = max(1, math.ceil(expected / BUCKET_KEYS))
    n_stages = next(n for n in count(1) if FAN_OUT**n >= min_buckets)
    radix = next(n for n in count(1) if n**n_stages >= min_buckets)
    n_buckets = radix**n_stages

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, *values = extract_keys(batch)
            if len(hashes):
                bucket = ((hashes >> 32) * np.uint64(n_buckets)) >> 32
                keys = ((bucket << 32) | (hashes & np.uint64(0xFFFFFFFF))).view(
                    np.int64
                )
                source_bucket = (
                    zlib.crc32(b"".join(column[-1].tobytes() for column in values))
                    % n_buckets
                )
                status = np.full(len(keys), _UNKNOWN)
                yield _encode_blocks(
                    [status, keys, *values], source_bucket, n_buckets // radix
                )

    def make_repartitioner(span: int) -> Callable[[pa.Table], pa.Table]:
        def repartition_blocks(blocks: pa.Table) -> pa.Table:
            # Sort the blocks so that a retried task forwards the same occurrences.
            planes = _decode_blocks(
                blocks["block"].combine_chunks().sort(), 2 + len(fields)
            )
            return pa.table(
                _encode_blocks(
                    list(_byte_planes_to_int64(planes)),
                    blocks["bucket"][0].as_py(),
                    span,
                )
            )

        return repartition_blocks

    def select_duplicates(blocks: pa.Table) -> pa.Table:
        planes = _decode_blocks(blocks["block"].combine_chunks(), 2 + len(fields))
        is_duplicate = (
            planes[0].astype(bool)
            | _duplicate_masks(_byte_planes_to_int64(planes[8:16])[0])[0]
        )
        return pa.table(
            list(_byte_planes_to_int64(planes[8:, np.flatnonzero(is_duplicate)])),
            ["key", *fields],
        )

    # A deterministic row order ensures that a retried task produces the same batches and blocks.
    sorted_rows = rows.sortWithinPartitions(
        *(name for name in rows.columns if name != "text")
    )
    blocks = map_batches(sorted_rows, partition_keys, "bucket long, block binary")
    for remaining_stages in reversed(range(n_stages - 1)):
        blocks = blocks.groupBy("bucket").applyInArrow(
            make_repartitioner(radix**remaining_stages), blocks.schema
        )
    schema = ", ".join(f"{name} long" for name in ("key", *fields))
    return blocks.groupBy("bucket").applyInArrow(select_duplicates, schema)


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    repeat_indices = np.flatnonzero(~is_run_start(keys[order]))
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[repeat_indices]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate, is_redundant


def _encode_blocks(
    entries: Sequence[np.ndarray], source_bucket: int, span: int
) -> pa.RecordBatch:
    """Encode entries as one block per destination bucket.

    Each entry is routed to the range of `span` buckets that contains its final bucket, at an offset
    determined by `source_bucket`. Redundant occurrences stay in `source_bucket`. A block stores the
    entry count, one full-width base entry, a mask of the varying bytes, and those bytes of every
    entry.
    """
    status, keys, *values = entries
    active = np.flatnonzero(status != _SURPLUS)
    is_duplicate, is_redundant = _duplicate_masks(keys[active])
    status = status.copy()
    status[active[is_duplicate]], status[active[is_redundant]] = _REPEATED, _SURPLUS
    bucket = np.where(
        status == _SURPLUS,
        source_bucket,
        (keys >> 32) // span * span + source_bucket % span,
    )

    order = np.argsort(bucket.astype(np.min_scalar_type(bucket.max())), kind="stable")
    columns = [
        np.ascontiguousarray(column, "<i8") for column in (status, keys, *values)
    ]
    common_bits = np.array([np.bitwise_and.reduce(column) for column in columns])
    varying_bits = common_bits ^ [np.bitwise_or.reduce(column) for column in columns]
    planes = np.empty(
        (np.count_nonzero(varying_bits.view(np.uint8)), len(keys)), np.uint8
    )
    for plane, byte_index in zip(planes, np.flatnonzero(varying_bits.view(np.uint8))):
        plane[:] = (
            columns[byte_index // 8].view(np.uint8)[byte_index % 8 :: 8].take(order)
        )

    offsets = find_run_offsets(bucket[order]).tolist()
    header = common_bits.tobytes() + varying_bits.tobytes()
    blocks = [
        (end - start).to_bytes(8, "little") + header + planes[:, start:end].tobytes()
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch({"bucket": bucket[order[offsets[:-1]]], "block": blocks})


def _decode_blocks(blocks: pa.Array, columns: int) -> np.ndarray:
    """Decode blocks into byte planes, with one row per byte position and one column per entry."""
    data, block_offsets = get_bytes_and_offsets(blocks)
    width = 8 * columns
    entry_offsets = lengths_to_offsets(
        data[block_offsets[:-1, None] + np.arange(8)].view("<i8").ravel()
    ).tolist()
    planes = np.empty((width, entry_offsets[-1]), np.uint8)
    for block, start, end in zip(
        np.split(data, block_offsets[1:-1]), entry_offsets, entry_offsets[1:]
    ):
        common_bits, varying_bits = block[8 : 8 + 2 * width].reshape(2, width)
        planes[:, start:end] = common_bits[:, None]
        planes[varying_bits > 0, start:end] = block[8 + 2 * width :].reshape(
            -1, end - start
        )
    return planes


def _byte_planes_to_int64(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view("<i8").T
