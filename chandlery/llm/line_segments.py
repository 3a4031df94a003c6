"""Segment-based blocking keys for edit distance joins (Pass-Join; Li et al., VLDB 2011).

A line that allows k edits is split into k + 1 segments, so any matching line must contain at least
one of them unchanged. Segments are indexed by line length and segment number. Each line probes the
index only with the few substrings that could be a segment of a line of equal or shorter length.
"""

from dataclasses import dataclass

import numpy as np

from chandlery.llm.arrays import mix
from chandlery.llm.edit_distance import MAX_EDITS, Lines

# Marks a key as one of the line's own segments. Any other role marks a probe, and its value is
# how many characters shorter the target lines are.
SEGMENT_ROLE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_COMPARED_PAIRS = 64


@dataclass(frozen=True)
class EditTolerance:
    """Match threshold: one edit per `chars_per_edit` of the shorter line, up to `max_edits`."""

    max_edits: int = 3
    chars_per_edit: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_EDITS or self.chars_per_edit < 2:
            raise ValueError(
                f"allow 0 to {MAX_EDITS} edits, and one per two characters at most"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of edits allowed for each given length of the shorter line."""
        return np.minimum(lengths // self.chars_per_edit, self.max_edits)


def segment_keys(lines: Lines, tolerance: EditTolerance) -> list[np.ndarray]:
    """Return the keys, line indices and roles for evenly split segments and their probes."""
    substrings = []
    for length_diff in range(tolerance.max_edits + 1):
        for edits in range(max(length_diff, 1), tolerance.max_edits + 1):
            rows = np.flatnonzero(tolerance.edits(lines.lengths - length_diff) == edits)
            substrings += _candidate_substrings(
                lines, rows, length_diff, np.linspace(0, 1, edits + 2)
            )
    return _hash_substrings(lines, substrings)


def refine_segment_keys(
    lines: Lines, roles: np.ndarray, samples: Lines, tolerance: EditTolerance
) -> list[np.ndarray]:
    """Recompute `segment_keys` for the lines of a hot key, splitting where `samples` differ.

    Lines generated from one template share most segments when split evenly. Cut points that spread
    the varying characters across segments separate them. If there are no such cut points, all
    lines keep a single key.
    """
    length_diffs = np.maximum(roles, 0)
    edits = tolerance.edits(lines.lengths - length_diffs)
    substrings = []
    for length_diff, allowed_edits in np.unique(
        np.stack((length_diffs, edits), 1), axis=0
    ).tolist():
        rows = np.flatnonzero((length_diffs == length_diff) & (edits == allowed_edits))
        if (cuts := _find_selective_cuts(samples, allowed_edits + 1)) is None:
            substrings.append(np.stack(np.broadcast_arrays(rows, 0, 0, 0, roles[rows])))
        else:
            substrings += _candidate_substrings(lines, rows, length_diff, cuts)
    return _hash_substrings(lines, substrings)


def _candidate_substrings(
    lines: Lines, rows: np.ndarray, length_diff: int, cuts: np.ndarray
) -> list:
    """Return the row, index, start, end and role of each possible segment for fractional `cuts`."""
    length = lines.lengths[rows] - length_diff
    edits = len(cuts) - 2
    substrings = []
    for segment in range(edits + 1):
        start, end = np.rint(np.outer(cuts[segment : segment + 2], length)).astype(
            np.int64
        )
        # At least one unchanged segment has no more edits than segments on each side of it,
        # which bounds the shifts to probe.
        segments_after = edits - segment
        for shift in range(
            max(-segment, length_diff - segments_after),
            min(segment, length_diff + segments_after) + 1,
        ):
            role = SEGMENT_ROLE if length_diff == shift == 0 else length_diff
            entry = (
                rows,
                length * (MAX_EDITS + 1) + segment,
                start + shift,
                end + shift,
                role,
            )
            substrings.append(np.stack(np.broadcast_arrays(*entry)))
    return substrings


def _hash_substrings(lines: Lines, substrings: list) -> list[np.ndarray]:
    """Compute polynomial hashes of all substrings from one prefix sum over the code points."""
    rows, index, start, end, roles = np.hstack(
        [np.empty((5, 0), np.int64), *substrings]
    )
    start = lines.starts[rows] + start
    end = lines.starts[rows] + end
    prefix_sums = np.outer(*_power_tables(_HASH_BASE, len(lines.points))).ravel()[
        : len(lines.points)
    ]
    prefix_sums *= lines.points
    np.cumsum(prefix_sums, out=prefix_sums)
    # Divide by the power at the substring's start to make the hash position-independent.
    high, low = _power_tables(pow(_HASH_BASE, -1, 1 << 64), len(lines.points))
    hashes = (
        (prefix_sums[end - 1] - prefix_sums[start - 1])
        * high[start // len(low)]
        * low[start % len(low)]
    )
    return [mix(hashes + mix(index.view(np.uint64))), rows, roles]


def _power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two small tables whose outer product contains `count` consecutive powers of `base`."""
    low = np.full(1024, base, np.uint64).cumprod()
    return np.full(count // len(low) + 1, low[-1]).cumprod(), low


def _find_selective_cuts(samples: Lines, num_segments: int) -> np.ndarray | None:
    """Return cut points that spread the samples' differences evenly across segments.

    Return None if too many sample pairs would still share a segment.
    """
    length = int(np.bincount(samples.lengths).argmax())
    starts = samples.starts[samples.lengths == length]
    first, second = (
        samples.points[offsets[:_COMPARED_PAIRS, None] + np.arange(length)]
        for offsets in (starts, starts[::-1])
    )
    is_equal = first == second
    cumulative_entropy = -np.log(
        np.maximum(is_equal.mean(0), 1 / _COMPARED_PAIRS)
    ).cumsum()
    inner_cuts = (
        np.searchsorted(
            cumulative_entropy,
            cumulative_entropy[-1] * np.arange(1, num_segments) / num_segments,
        )
        + 1
    )
    collision_rate = sum(
        segment.all(1).mean() for segment in np.split(is_equal, inner_cuts, axis=1)
    )
    return (
        np.concatenate(([0], inner_cuts / length, [1]))
        if collision_rate < 0.5
        else None
    )
