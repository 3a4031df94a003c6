"""Split files of any size into chunks of complete records, reading their blocks in parallel.

For a block in the middle of a file, the initial quote state and bracket depth are unknown. A first
pass therefore summarizes each block for both quote states. Running sums over the summaries give
each block's actual parser state and the number of preceding records. A second pass reads the
records that start in each block. Only the summaries are shuffled, and a file's last block does not
need one.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chandlery.functions import column_map, over
from chandlery.ingest.boundaries import BlockScan, RecordSyntax
from chandlery.sources import files
from chandlery.sources.listing import resolve_file_system

# Pickle this module by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 16 << 20
# Matches Spark's maximum JSON value size. It also prevents an unterminated quote from pulling the
# rest of the file into a single task.
RECORD_BYTES = 128 << 20
_CHUNK_CODE_UNITS = 256 << 10
_HEAD_BYTES = 64 << 10
_BATCH_CHARACTERS = 4 << 20

_BLOCK_SUMMARY_SCHEMA = (
    "cases array<struct<quoted: boolean, rise: long, least: long, n_least: long>>"
)
_CHUNK_SCHEMA = (
    "opening string, first long, n_records long, too_long boolean, content string"
)


def read_file_chunks(root: str, files_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Expand a materialized `list_files` result into one row per file chunk.

    `content` holds complete records starting at record number `first`, and can be parsed as a
    standalone file. `n_records` is the expected record count, or null if the chunk is the whole
    file. `opening` is the file's first line. A record larger than `RECORD_BYTES` is truncated and
    flagged as `too_long`.
    """
    spark = files_df.sparkSession
    max_record_bytes = RECORD_BYTES
    root, task_bytes = files.qualify_path(spark, root), files.bytes_per_task(spark)
    # Align the block size so that a block never splits a code unit.
    block_bytes = max(min(BLOCK_BYTES, task_bytes) // 4 * 4, 4)
    n_blocks = f"greatest((size + {block_bytes - 1}) DIV {block_bytes}, 1)"
    agg_exprs = ("count(*)", f"sum({n_blocks})", f"sum(size + {_HEAD_BYTES})")
    n_files, total_blocks, total_bytes = (
        value or 0 for value in files_df.selectExpr(*agg_exprs).first()
    )
    n_tasks = max(
        math.ceil(total_bytes / task_bytes), spark.sparkContext.defaultParallelism
    )

    def map_blocks(
        blocks_df: DataFrame, read_block: Callable[..., Iterable[dict]], added_ddl: str
    ) -> DataFrame:
        schema = StructType([*blocks_df.schema, *StructType.fromDDL(added_ddl)])
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (fs, base_path), rows, size = resolve_file_system(root), [], 0
            for block in (block for batch in batches for block in batch.to_pylist()):
                with fs.open_input_file(f"{base_path}/{block['path']}") as stream:
                    reader = _BlockReader(
                        stream, block["size"], syntax, max_record_bytes
                    )
                    start = block["block"] * block_bytes
                    for result in read_block(
                        reader, start, start + block_bytes, **block.get("state", {})
                    ):
                        rows.append(block | result)
                        size += len(result.get("content", "")) + 256
                        if size > _BATCH_CHARACTERS:
                            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                            rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return blocks_df.repartition(max(min(n_tasks, total_blocks), 1)).mapInArrow(
            process_partition, schema
        )

    blocks_df = files_df.selectExpr(
        "*", "0L AS block", f"{_state_struct('false', '0L', '0L')} AS state"
    )
    if total_blocks > n_files:
        non_final_blocks_df = files_df.where(f"size > {block_bytes}").selectExpr(
            "*", f"explode(sequence(0L, {n_blocks} - 2)) AS block"
        )
        next_blocks_df = _compute_next_block_states(
            map_blocks(non_final_blocks_df, _BlockReader.summary, _BLOCK_SUMMARY_SCHEMA)
        )
        blocks_df = blocks_df.union(next_blocks_df.select(*blocks_df.columns))
    return map_blocks(blocks_df, _BlockReader.pieces, _CHUNK_SCHEMA).drop(
        "block", "state"
    )


def _compute_next_block_states(summaries_df: DataFrame) -> DataFrame:
    """Return the block following each summarized block, with its initial parser `state`."""
    running_window = over(["path"], "block")
    # If a block ends in the same quote state either way, earlier blocks no longer affect it.
    reset_count = f"count_if(cases[0].quoted = cases[1].quoted) {running_window}"
    toggle_count = f"count_if(cases[0].quoted) {over(['path', 'restarts'], 'block')}"
    boundary_count = (
        f"sum(if(depth - own.rise + own.least = 0, own.n_least, 0)) {running_window}"
    )
    return (
        summaries_df.withColumns(column_map(restarts=reset_count))
        .withColumns(column_map(quoted=f"{toggle_count} % 2 = 1"))
        .withColumns(
            column_map(own=f"cases[int(lag(quoted, 1, false) {running_window})]")
        )
        .withColumns(column_map(depth=f"sum(own.rise) {running_window}"))
        .withColumns(column_map(state=_state_struct("quoted", "depth", boundary_count)))
        .withColumns(column_map(block="block + 1"))
    )


def _state_struct(quoted: str, depth: str, boundaries: str) -> str:
    return f"struct({quoted} AS quoted, {depth} AS depth, {boundaries} AS boundaries)"


class _BlockReader:
    """Reader for an open file. Block ranges are in bytes; all other offsets are in code units."""

    def __init__(
        self,
        stream: pa.NativeFile,
        size: int,
        syntax: RecordSyntax,
        max_record_bytes: int,
    ):
        self.stream = stream
        self.held_from = 0
        self.held = stream.read_at(min(size, _HEAD_BYTES), 0)
        self.syntax = syntax.of_file(self.held)
        self.width = self.syntax.unit.itemsize
        self.size, self.length = size, -(-size // self.width)
        self.longest = max_record_bytes // self.width
        head = self.held.decode(self.syntax.encoding, "replace")
        self.opening = "".join(head.partition("\n")[:2])

    def summary(self, start: int, end: int) -> Iterator[dict]:
        """Yield a block's end state and minimum-depth delimiters for both initial quote states.

        Only those delimiters can be record boundaries, and only if the block starts at the
        matching depth.
        """
        start, end = self._edge(start // self.width), self._edge(end // self.width)
        cases = []
        for scan in (self._scan(start, end, quoted) for quoted in (False, True)):
            min_depth = int(scan.depths.min()) if len(scan.depths) else 0
            cases.append(
                (
                    scan.quoted,
                    scan.rise,
                    min_depth,
                    np.count_nonzero(scan.depths == min_depth),
                )
            )
        yield {"cases": cases}

    def pieces(
        self, start: int, end: int, quoted: bool, depth: int, boundaries: int
    ) -> Iterator[dict]:
        """Yield chunks of the records that follow a boundary in this block.

        The first block also yields the file's first record.
        """
        end = self._edge(end // self.width)
        scan = self._scan(self._edge(start // self.width), end, quoted)
        offsets = scan.marks[scan.depths + depth == 0]
        offsets, base_record_no = (
            (offsets, boundaries + 1) if start else (np.append(-1, offsets), 0)
        )
        if not len(offsets):
            return
        # The last record gets its own chunk if it extends past the end of the block.
        split_indices = np.flatnonzero(
            np.diff((offsets + 1) // _CHUNK_CODE_UNITS, prepend=-1)
        ).tolist()
        split_indices = sorted(
            {*split_indices, len(offsets) - (end < self.length), len(offsets)}
        )
        for first, next_first in zip(split_indices, split_indices[1:]):
            chunk_start = int(offsets[first]) + 1
            if next_first < len(offsets):
                chunk_end = int(offsets[next_first])
            else:
                chunk_end = self._next_cut(
                    end, scan.quoted, depth + scan.rise, chunk_start + self.longest
                )
            yield self._piece(
                chunk_start, chunk_end, base_record_no + first, next_first - first
            )

    def _piece(self, start: int, end: int, first: int, n_records: int) -> dict:
        too_long = n_records == 1 and end - start > self.longest
        data = self._bytes(
            start, min(end, start + _CHUNK_CODE_UNITS) if too_long else end
        )
        prefix = self.syntax.opener if start > 0 else ""
        suffix = self.syntax.closer if end < self.length and not too_long else ""
        return {
            "opening": self.opening,
            "first": first,
            "n_records": n_records if end - start < self.length else None,
            "too_long": too_long,
            "content": prefix + data.decode(self.syntax.encoding, "replace") + suffix,
        }

    def _next_cut(self, start: int, quoted: bool, depth: int, limit: int) -> int:
        """Return the next record boundary from `start`, else EOF or an offset past `limit`."""
        step = 1024
        while start < self.length and start <= limit:
            end = self._edge(start + step)
            scan = self._scan(start, end, quoted)
            if len(offsets := scan.marks[scan.depths + depth == 0]):
                return int(offsets[0])
            start = end
            quoted = scan.quoted
            depth = depth + scan.rise
            step = min(4 * step, BLOCK_BYTES // self.width)
        return start

    def _edge(self, offset: int) -> int:
        """Return the first safe split point between blocks at or after `offset`."""
        while 0 < offset < self.length:
            is_unsplittable = self.syntax.binds_next(
                self._units(offset - 1, offset + 1023)
            )
            offset += (
                len(is_unsplittable)
                if is_unsplittable.all()
                else int(is_unsplittable.argmin())
            )
            if not is_unsplittable.all():
                break
        return min(offset, self.length)

    def _scan(self, start: int, end: int, quoted: bool) -> BlockScan:
        """Scan a range, returning absolute offsets and depths that are 0 between records."""
        units = self._units(max(start - 1, 0), end)
        previous_unit, units = (int(units[0]), units[1:]) if start else (None, units)
        offsets, depths, quoted, depth_change = self.syntax.scan(
            units, previous_unit, quoted
        )
        return BlockScan(
            offsets + start, depths - self.syntax.record_depth, quoted, depth_change
        )

    def _units(self, start: int, end: int) -> np.ndarray:
        data = self._bytes(start, end)
        # A truncated file may end in a partial code unit; pad it so it cannot match a delimiter.
        return np.frombuffer(
            data + b"\xff" * (-len(data) % self.width), self.syntax.unit
        )

    def _bytes(self, start: int, end: int) -> bytes:
        start, end = (min(offset * self.width, self.size) for offset in (start, end))
        if start < self.held_from or end > self.held_from + len(self.held):
            self.held_from, self.held = start, self.stream.read_at(end - start, start)
            if len(self.held) < end - start:
                raise OSError("a file has become shorter since it was listed")
        return self.held[start - self.held_from : end - self.held_from]
