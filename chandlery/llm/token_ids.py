"""Text tokenization from a `tokenizers` file, with a cache to avoid re-encoding repeated words."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chandlery.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)

REMEMBERED_WORDS = 1 << 19
_WORDS_PER_CALL = 256

# Bytes that cannot start whitespace (ASCII or Unicode) or a special token.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3, ord("<")]] = False


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level BPE never merges across a word's leading space, so texts are split there
    and token ids are cached per word. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = pa.array([], pa.binary())
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self.by_word:
            return self._encode_whole(texts)
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[text_offsets] = True
        is_boundary[
            spaces[_IS_WORD_START[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        lengths = np.diff(self.bounds)[cache_indices]
        ids = self.ids[concat_ranges(self.bounds[cache_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and caching any misses.

        Only the first `REMEMBERED_WORDS` words seen are retained across calls.
        """
        self.words = self.words[:REMEMBERED_WORDS]
        self.bounds = self.bounds[: REMEMBERED_WORDS + 1]
        word_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids, offsets = self._encode_words(new_words)
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = np.concatenate((self.ids[: self.bounds[-1]], ids))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + offsets[1:]))
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, then recover word boundaries from the tokens' byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        can_concat = (np.diff(offsets) > 1) & (data[starts] == 0x20)
        can_concat &= _IS_WORD_START[data.take(starts + 1, mode="clip")]
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            to_binary_array(data, np.append(starts[~can_concat], len(data)))
        )
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens_are_split_safe = all(
        token["content"].startswith("<")
        and token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in config.get("added_tokens", [])
    )
    return (
        not config.get("normalizer")
        and "merges" in config["model"]
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and special_tokens_are_split_safe
    )
