"""Set similarity join between two blocks of sets (Wang, Qin, Lin, Zhang and Chang, VLDB 2017).

Posting lists are split into runs of equal set size and sorted by position, so a probe reads only
a prefix of each run. A set that is similar to one already probed skips the probe: its overlaps
are computed incrementally from that set's overlaps and the few tokens in which the two differ.
"""

from collections.abc import Iterator

import numpy as np

from chandlery.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_offsets,
)


def required_overlap(size_sums: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap for `percent` Jaccard similarity, given each pair's total size."""
    return -(-percent * size_sums // (100 + percent))


class SetIndex:
    """An inverted index over sets of token ids in the range [0, `vocab_size`).

    `tokens` concatenates the sets, each with `lengths` tokens ordered rarest first. Tokens unique
    to one set are omitted, but count towards `sizes` and occupy the first positions.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        vocab_size: int,
    ):
        self.tokens = tokens
        self.lengths = lengths
        self.sizes = sizes
        self.bounds = lengths_to_offsets(lengths)
        self.marked = np.zeros(vocab_size, bool)

        set_ids = lengths_to_run_ids(lengths)
        positions = concat_ranges(sizes - lengths, lengths)
        order = np.lexsort((positions, sizes[set_ids], tokens))
        self.entries = set_ids[order]
        self.runs = find_run_offsets(tokens[order], sizes[self.entries])
        self.run_sizes = sizes[self.entries[self.runs[:-1]]]
        self.token_runs = np.searchsorted(
            tokens[order[self.runs[:-1]]], np.arange(vocab_size + 1)
        )
        self.places = (lengths_to_run_ids(np.diff(self.runs)) << 32) + positions[order]

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.bounds[number] : self.bounds[number + 1]]

    def candidates(
        self, tokens: np.ndarray, size: int, percent: int, slack: int
    ) -> np.ndarray:
        """Return the ids of sets that may be within `slack` tokens of the required overlap."""
        runs_per_token = self.token_runs[tokens + 1] - self.token_runs[tokens]
        runs = concat_ranges(self.token_runs[tokens], runs_per_token)
        min_overlap = required_overlap(size + self.run_sizes[runs], percent) - slack
        # Position filter: both sets need enough tokens remaining from their first common token on.
        remaining = np.repeat(np.arange(len(tokens), 0, -1), runs_per_token)
        is_feasible = min_overlap <= np.minimum(remaining, self.run_sizes[runs])
        runs, last_position = (
            runs[is_feasible],
            (self.run_sizes[runs] - min_overlap)[is_feasible],
        )
        ends = np.searchsorted(self.places, (runs << 32) + last_position, "right")
        return np.unique(
            self.entries[concat_ranges(self.runs[runs], ends - self.runs[runs])]
        )

    def verify(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's exact overlap with `tokens`."""
        lengths = self.lengths[candidates]
        self.marked[tokens] = True
        hits = self.marked[self.tokens[concat_ranges(self.bounds[candidates], lengths)]]
        self.marked[tokens] = False
        return np.add.reduceat(hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64)

    def holdings(self, tokens: np.ndarray) -> np.ndarray:
        """Return every set's overlap with `tokens` by scanning the full posting lists."""
        starts = self.runs[self.token_runs[tokens]]
        ends = self.runs[self.token_runs[tokens + 1]]
        return np.bincount(
            self.entries[concat_ranges(starts, ends - starts)], minlength=len(self)
        )

    def difference(self, number: int, other: int) -> np.ndarray:
        """Return the tokens of set `number` that are not in set `other`."""
        self.marked[self[other]] = True
        tokens = self[number][~self.marked[self[number]]]
        self.marked[self[other]] = False
        return tokens


def find_similar_sets(
    probes: SetIndex, index: SetIndex, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe id with the ids in `index` of at least `percent` Jaccard similarity."""
    is_pending = np.ones(len(probes), bool)
    for pivot in np.argsort(-probes.lengths, kind="stable").tolist():
        if not is_pending[pivot]:
            continue
        size = int(probes.sizes[pivot])
        slack = required_overlap(size, percent) // 3
        candidates = index.candidates(probes[pivot], size, percent, slack)
        pivot_overlaps = index.verify(probes[pivot], candidates)
        candidate_sizes = index.sizes[candidates]

        # Each added token and each unit decrease in size cuts a candidate's overlap deficit by at
        # most one, so the pivot's candidates include every match of any set within the slack.
        n_shared = probes.holdings(probes[pivot])
        distance = probes.lengths - n_shared + np.maximum(size - probes.sizes, 0)
        neighbors = np.flatnonzero(
            is_pending & (distance <= slack) & (2 * n_shared >= n_shared[pivot])
        )
        is_pending[neighbors] = False
        for neighbor in neighbors.tolist():
            overlaps = pivot_overlaps
            if len(added := probes.difference(neighbor, pivot)):
                overlaps = overlaps + index.holdings(added)[candidates]
            if len(removed := probes.difference(pivot, neighbor)):
                overlaps = overlaps - index.holdings(removed)[candidates]
            min_overlap = required_overlap(
                probes.sizes[neighbor] + candidate_sizes, percent
            )
            yield neighbor, candidates[overlaps >= min_overlap]
