"""MinHash signatures, LSH banding, and the BayesLSH-Lite sequential test.

See Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search"
(VLDB 2012). Each MinHash of two sets matches with probability equal to their Jaccard similarity.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from chandlery.llm.arrays import lengths_to_offsets, mix


@dataclass(frozen=True)
class LshScheme:
    """LSH parameters for finding pairs of at least `percent` similarity.

    `miss` is the allowed false negative rate. Half of it determines the number of bands, each of
    `band_hashes` hashes. The other half is allocated to pruning, which compares `batches` batches
    of `batch_hashes` additional hashes.
    """

    percent: int = 75
    miss: float = 1e-6
    band_hashes: int = 5
    batches: int = 4
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.miss < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and miss between 0 and 1"
            )
        if min(self.band_hashes, self.batches, self.batch_hashes) < 1:
            raise ValueError("bands and batches need at least one hash")

    @cached_property
    def bands(self) -> int:
        """The fewest bands that miss a pair at the threshold with probability <= `miss` / 2."""
        mismatch_prob = 1 - (self.percent / 100) ** self.band_hashes
        return math.ceil(math.log(self.miss / 2, mismatch_prob)) if mismatch_prob else 1

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        A pair at the threshold falls below a posterior bound with probability at most
        bound / (1 - threshold), and it is tested once per batch.
        """
        bound = self.miss / 2 / self.batches * (1 - self.percent / 100)
        return [
            next(
                (m for m in range(n_compared) if self.posterior(m, n_compared) > bound),
                n_compared,
            )
            for n_compared in (
                self.batch_hashes * (batch + 1) for batch in range(self.batches)
            )
        ]

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold, under a uniform prior.

        This is the upper tail of a beta distribution, computed as the equivalent binomial CDF.
        """
        threshold, n = self.percent / 100, n_compared + 1
        k_values = range(n_matches + 1)
        return sum(
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in k_values
        )

    def sketch(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute band keys and signatures for concatenated shingle sets, with one row per set.

        Signatures store one byte per hash. Accidental byte collisions only delay pruning.
        """
        n_band_hashes = self.bands * self.band_hashes
        seeds = np.arange(
            1, 1 + n_band_hashes + self.batches * self.batch_hashes, dtype=np.uint64
        )
        min_hashes = np.zeros((len(seeds), len(sizes)), np.uint64)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, mix(seeds).astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        hashes = mix(min_hashes + (seeds[:, None] << 32))
        band_keys = (
            hashes[:n_band_hashes]
            .reshape(self.bands, self.band_hashes, len(sizes))
            .sum(axis=1)
        )
        return band_keys.T.view(np.int64), hashes[n_band_hashes:].T.astype(np.uint8)

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass the sequential test against `probe` after every batch."""
        n_matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_agreements):
            if not len(candidates):
                break
            hashes = signatures[
                :, batch * self.batch_hashes : (batch + 1) * self.batch_hashes
            ]
            n_matches += (hashes[candidates] == hashes[probe]).sum(axis=1)
            has_enough_matches = n_matches >= min_matches
            candidates = candidates[has_enough_matches]
            n_matches = n_matches[has_enough_matches]
        return candidates
