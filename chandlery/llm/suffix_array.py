"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix form a longest common prefix (LCP) interval of the array, and these
intervals nest like the nodes of a suffix tree. A repeat is right-maximal if it is the full common
prefix of an LCP interval, and left-maximal if the bytes preceding its occurrences differ.
"""

from typing import NamedTuple

import numpy as np

from chandlery.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges

# Sentinel for the byte before the start of a text. Treated as unequal to every byte and to itself.
NO_SYMBOL = -1


class Repeats(NamedTuple):
    """A suffix array and its maximal repeats.

    `text` and `offset` identify the sorted suffixes. Each repeat has a `length` and a suffix
    interval [`first`, `end`) that contains all its occurrences.
    """

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    first: np.ndarray
    end: np.ndarray


def find_maximal_repeats(
    data: np.ndarray, lengths: np.ndarray, copy_counts: np.ndarray, min_length: int
) -> Repeats:
    """Find the maximal repeats of at least `min_length` bytes in a collection of short texts.

    `data` concatenates the texts, which must each be at least `min_length` bytes long.
    `copy_counts` is the number of identical copies that each text represents.
    """
    starts = lengths_to_offsets(lengths)
    suffix_counts = lengths - min_length + 1
    text_ids = lengths_to_run_ids(suffix_counts)
    offsets = concat_ranges(0, suffix_counts)
    order, lcp = _sort_suffixes(
        data, starts[text_ids] + offsets, lengths[text_ids] - offsets
    )
    text_ids = text_ids[order]
    offsets = offsets[order]
    lcp[lcp < min_length] = 0
    prev_bytes = np.where(
        offsets > 0, data[starts[text_ids] + offsets - 1].astype(np.int16), NO_SYMBOL
    )

    # A duplicated text is itself a repeat; add it unless an LCP interval already represents it.
    max_lcp = np.maximum(lcp[:-1], lcp[1:])
    singletons = np.flatnonzero(
        (offsets == 0) & (copy_counts[text_ids] > 1) & (max_lcp < lengths[text_ids])
    )
    intervals = [
        np.stack((lengths[text_ids[singletons]], singletons, singletons + 1), axis=1)
    ]

    # An interval tree can contain a maximal repeat only if its suffixes' preceding bytes differ.
    tree_offsets = np.flatnonzero(lcp == 0)
    is_left_diverse = (lcp[1:-1] > 0) & (
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == NO_SYMBOL)
    )
    for tree in np.unique(
        np.searchsorted(tree_offsets, np.flatnonzero(is_left_diverse), "right")
    ).tolist():
        first, end = tree_offsets[tree - 1 : tree + 1].tolist()
        intervals.append(
            scan(
                lcp[first + 1 : end + 1].tolist(), prev_bytes[first:end].tolist(), first
            )
        )
    return Repeats(text_ids, offsets, *np.concatenate(intervals).T)


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and their LCP array, zero-padded at both ends."""
    width = int(lengths.max()) + 1
    sliding_windows = np.lib.stride_tricks.sliding_window_view
    # Zero-pad each suffix and append its length, so it sorts before suffixes with real zero bytes.
    keys = sliding_windows(np.pad(data, (0, width + 4)), width + 4)[starts]
    keys &= sliding_windows(np.repeat(np.uint8([0xFF, 0]), width + 4), width + 4)[
        width + 4 - lengths
    ]
    keys[:, width:] = lengths.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"S{width + 4}").ravel(), kind="stable")

    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, width - 1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.pad(lcp, 1)


def scan(
    lcp_with_next: list[int], prev_bytes: list[int], start_index: int
) -> list[tuple[int, ...]]:
    """Traverse an LCP interval tree bottom-up with a stack; return its left-diverse intervals."""
    intervals = []
    stack = [[0, start_index, NO_SYMBOL]]
    for i, (depth, prev_byte) in enumerate(zip(lcp_with_next, prev_bytes), start_index):
        first = i
        while stack[-1][0] > depth:
            length, first, interval_byte = stack.pop()
            if interval_byte != prev_byte or prev_byte == NO_SYMBOL:
                prev_byte = NO_SYMBOL
                intervals.append((length, first, i + 1))
        if stack[-1][0] < depth:
            stack.append([depth, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = NO_SYMBOL
    return intervals
