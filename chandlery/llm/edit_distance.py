"""Banded bit-parallel Levenshtein distance, vectorized over pairs of lines (Hyyrö, 2003)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chandlery.llm.arrays import lengths_to_offsets, get_bytes_and_offsets

MAX_EDITS = 15
_COLUMNS = 32
_LONG_LINE = 1024
# Padding around the buffer, so that a band and a chunk of columns can be read past either end.
_MARGIN = _COLUMNS + 3 * MAX_EDITS


class Lines(NamedTuple):
    """Lines stored as a flat buffer of code points, with each line's start offset and length."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Build `Lines` from an Arrow array of valid UTF-8 strings."""
        encoded = get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le")
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        code_points = np.pad(np.frombuffer(encoded, "<u4"), _MARGIN)
        return cls(code_points, lengths_to_offsets(lengths)[:-1] + _MARGIN, lengths)

    def signatures(self) -> np.ndarray:
        """Return a 64-bit bigram parity signature per line. One edit flips at most four bits."""
        bigram_hashes = (
            self.points[:-1] * np.uint32(0x01000193) + self.points[1:]
        ) * np.uint32(0x9E3779B1)
        parities = np.bitwise_xor.accumulate(np.uint64(1) << (bigram_hashes >> 26))
        return (
            parities[self.starts + np.maximum(self.lengths, 1) - 2]
            ^ parities[self.starts - 1]
        )


def compute_banded_distances(
    lines: Lines, first: np.ndarray, second: np.ndarray, band: int
) -> np.ndarray:
    """Return the edit distance for each pair of line indices, capped at `band + 1`.

    One machine word holds the vertical deltas of the `2 * band + 1` cells around the diagonal and
    shifts down one row per column. The score is tracked along the diagonal that ends in the last
    cell. It never decreases, so a pair is pruned as soon as its score exceeds `band`.
    """
    width = 2 * band + 1
    word_dtype = np.min_scalar_type(1 << width)
    band_mask = word_dtype.type((1 << width) - 1)
    last_row_bit = word_dtype.type(1 << (width - 1))
    windows = np.lib.stride_tricks.sliding_window_view(
        lines.points, _COLUMNS + width - 1
    )

    starts, lengths = _trim_common_affixes(lines, first, second)
    length_diff = lengths[0] - lengths[1]
    scores = np.abs(length_diff)
    active = np.flatnonzero(scores <= band)
    # Virtual rows above the matrix mirror the first column, so the top row increases by one per cell.
    vert_neg = np.full(len(active), (1 << band) - 1, word_dtype)
    vert_pos = band_mask ^ vert_neg
    offset = 0
    while len(active):
        rows = np.ascontiguousarray(windows[starts[0, active] + offset - band].T)
        columns = np.ascontiguousarray(windows[starts[1, active] + offset, :_COLUMNS].T)
        if not offset:
            rows[:band] = 0xFFFFFFFF
        matches = np.zeros(columns.shape, word_dtype)
        for bit in range(width):
            matches |= (rows[bit : bit + _COLUMNS] == columns).astype(word_dtype) << bit

        for column, eq_mask in enumerate(matches):
            diag_zero = (
                ((eq_mask & vert_pos) + vert_pos) ^ vert_pos | eq_mask | vert_neg
            ) & band_mask
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            diag_shifted = diag_zero >> 1
            vert_pos = (
                horiz_neg | ~(diag_shifted | horiz_pos)
            ) & band_mask | last_row_bit
            vert_neg = diag_shifted & horiz_pos
            matches[column] = diag_zero

        remaining = lengths[1, active] - offset
        diag_bit = (1 << (band + length_diff[active])).astype(word_dtype)
        scores[active] += (
            (matches & diag_bit == 0) & (np.arange(_COLUMNS)[:, None] < remaining)
        ).sum(0)
        still_active = (scores[active] <= band) & (remaining > _COLUMNS)
        active = active[still_active]
        vert_pos = vert_pos[still_active]
        vert_neg = vert_neg[still_active]
        offset += _COLUMNS
    return np.minimum(scores, band + 1)


def _trim_common_affixes(
    lines: Lines, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both sides' starts and lengths, trimming the common prefix and suffix of long pairs."""
    pairs = np.stack((first, second))
    starts = lines.starts[pairs]
    lengths = lines.lengths[pairs]
    for pair in np.flatnonzero(lengths.min(0) > _LONG_LINE).tolist():
        a, b = (
            lines.points[starts[side, pair] :][: lengths[side, pair]] for side in (0, 1)
        )
        prefix_len = _common_prefix_length(a, b)
        starts[:, pair] += prefix_len
        lengths[:, pair] -= prefix_len + _common_prefix_length(
            a[prefix_len:][::-1], b[prefix_len:][::-1]
        )
    return starts, lengths


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.append(a[: len(b)] != b[: len(a)], True).argmax())
