"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Pieces are placed online. An array counts the open windows (bins) at each fill level, and a piece
goes to the level that minimizes the sum of the squared counts. This keeps a wide range of gap
sizes available, so later pieces are likely to find an exact fit.
"""

import os
from collections import deque
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.llm.arrays import map_batches, rebatch_by_text_size
from chandlery.llm.token_ids import Encoder, get_tokenizer_path

ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, encoded as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of token ids."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        """Return the slice of this piece from `start` up to, but excluding, `end`."""
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Online bin packer for one stream of pieces that tracks open windows by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the best fill level for a piece, or 0 for a new window; ties prefer the fuller."""
        sources = self.counts[: self.capacity - length + 1]
        targets = self.counts[length:]
        source_delta = 1 - 2 * sources
        target_delta = 2 * targets + 1
        # Empty and full windows are not counted.
        source_delta[0] = target_delta[-1] = 0
        delta = source_delta + target_delta
        delta[1:][sources[1:] == 0] = np.iinfo(np.int64).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece and return its window if that window is now full."""
        level = self.best_level(piece.length) if piece.length < self.capacity else 0
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + piece.length == self.capacity:
            return window
        self.windows[level + piece.length].append(window)
        self.counts[level + piece.length] += 1
        return None

    def close(self, max_gap: int) -> Iterator[list[Piece]]:
        """Flush all open windows, splitting the emptiest to fill gaps larger than `max_gap`."""
        remaining = deque(chain.from_iterable(self.windows))
        self.__init__(self.capacity)
        while remaining:
            window = remaining.pop()
            gap = self.capacity - sum(piece.length for piece in window)
            while gap > max_gap and remaining:
                piece = remaining[0].pop()
                if piece.length > gap:
                    remaining[0].append(piece.part(gap, piece.length))
                elif not remaining[0]:
                    remaining.popleft()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
            yield window


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 0,
    max_gap: int = 16,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most `capacity` token ids.

    Each output row is one piece: its `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, its `ids` (little-endian uint32), its `sequence_id` and its `offset` in that
    sequence. `end_id` is appended to every document, so a null or empty text yields only that
    token. Every input row is packed, including duplicates and null ids; other columns are ignored.

    Each input partition is packed independently, so there is no shuffle. Documents are split when
    they exceed `capacity`, and at the end of a partition to fill gaps larger than `max_gap`; set
    `max_gap` to `capacity` to disable the latter. `tokenizer` is the path to a `tokenizers` file.
    A task buffers only its open windows, which in the worst case hold all ids in its partition.
    """
    if capacity < 1 or max_gap < 0:
        raise ValueError("capacity must be positive and max_gap must not be negative")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(
        Path(tokenizer or get_tokenizer_path()).read_text("utf-8")
    )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_text_size(batches)
        if (first_batch := next(batches, None)) is None:
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json.value)
        packer = SumOfSquaresPacker(capacity)
        sequence_ids = count(first_batch["stream"][0].as_py() << 32)
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            full_windows = []
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                doc = Piece(
                    doc_id,
                    int(stop - start) + 1,
                    0,
                    ids[start:stop].tobytes() + end_bytes,
                )
                pieces = (
                    doc.part(pos, pos + capacity)
                    for pos in range(0, doc.length, capacity)
                )
                full_windows.extend(filter(None, map(packer.place, pieces)))
            yield from _to_piece_batches(full_windows, sequence_ids)
        yield from _to_piece_batches(list(packer.close(max_gap)), sequence_ids)

    texts = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "make_valid_utf8(coalesce(text, '')) AS text",
        "spark_partition_id() AS stream",
    )
    # Sort within partitions so that a retried task builds the same sequences.
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _PIECE_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Insert an `ids_crc32` column before `ids` so that a data loader can verify the token ids."""
    ids_index = pieces.columns.index("ids")
    return pieces.selectExpr(
        *pieces.columns[:ids_index],
        "crc32(ids) AS ids_crc32",
        *pieces.columns[ids_index:],
    )


def build_training_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Concatenate packed pieces into one training row per `sequence_id`.

    `ids` is zero-padded to `capacity` unless its `length` is a power of two. `offsets` and
    `doc_ids` describe the pieces, for building masks that prevent cross-document attention.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            length="sum(length)",
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    concatenated_ids = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    padded_length = f"if(bit_count(length) = 1, length, {capacity})"
    return grouped.selectExpr(
        "sequence_id",
        "length",
        f"rpad({concatenated_ids}, int({ID_BYTES} * {padded_length}), X'00') AS ids",
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )


def _to_piece_batches(
    windows: list[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window:
            doc_id, doc_tokens, start, ids = piece
            rows.append(
                (doc_id, start, piece.length, ids, doc_tokens, sequence_id, offset)
            )
            offset += piece.length
    if rows:
        names = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]
        schema = pa.schema(
            (name, pa.binary() if name == "ids" else pa.int64()) for name in names
        )
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
