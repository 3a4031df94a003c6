"""Count many terms in raw text in a single pass with an Aho-Corasick automaton (CACM 1975)."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from chandlery.llm import arrays

_WORD_BOUNDARY = " "
# A term is a run of ASCII letters, digits and non-ASCII characters. This translation table
# lowercases A-Z in UTF-8 bytes and maps every byte between terms to the word boundary.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(_WORD_BOUNDARY)
    for byte in range(256)
).lower()


class TermMatches(NamedTuple):
    """Each text's length in terms, plus parallel (`text`, `term`, `frequency`) arrays sorted by text."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    frequency: np.ndarray


class TermAutomaton:
    """Whole-word matcher for the terms in `items`, with an inverted index from terms to items.

    Each pattern is a term wrapped in word boundaries, so it cannot match inside a longer term.
    Adjacent matches share the boundary between them.
    """

    def __init__(self, items: Sequence[bytes]):
        postings: dict[bytes, list[int]] = {}
        for item_id, item in enumerate(items):
            for term in dict.fromkeys(item.translate(_NORMALIZATION_TABLE).split()):
                postings.setdefault(term, []).append(item_id)
        self.n_items = len(items)
        self.n_terms = len(postings)
        self.n_holders = np.fromiter(map(len, postings.values()), np.int64)
        self._holders = np.fromiter(chain.from_iterable(postings.values()), np.int64)
        self._first_holder = arrays.lengths_to_offsets(self.n_holders)
        self._machine = ahocorasick.Automaton()
        for term_id, term in enumerate(postings):
            self._machine.add_word(
                _WORD_BOUNDARY + term.decode("latin-1") + _WORD_BOUNDARY, term_id
            )
        self._machine.make_automaton()

    def scan(self, texts: pa.Array) -> TermMatches:
        """Count term matches across all `texts` in a single pass. Texts must not be null."""
        data, offsets = arrays.get_bytes_and_offsets(texts)
        normalized = (
            np.insert(data, offsets, ord(_WORD_BOUNDARY))
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        offsets = offsets + np.arange(len(offsets))
        is_boundary = np.frombuffer(normalized, np.uint8) == ord(_WORD_BOUNDARY)
        lengths = np.diff(
            np.searchsorted(np.flatnonzero(is_boundary[:-1] > is_boundary[1:]), offsets)
        )

        matches = (
            self._machine.iter(normalized.decode("latin-1")) if self.n_terms else ()
        )
        match_ends, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        text_ids = arrays.lengths_to_run_ids(
            np.diff(np.searchsorted(match_ends, offsets, "right"))
        )
        packed_keys, frequencies = np.unique(
            (text_ids << 32) + term_ids, return_counts=True
        )
        return TermMatches(
            lengths, packed_keys >> 32, packed_keys & 0xFFFFFFFF, frequencies
        )

    def items_of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms, `n_holders` item IDs per term."""
        return self._holders[
            arrays.concat_ranges(self._first_holder[term_ids], self.n_holders[term_ids])
        ]
