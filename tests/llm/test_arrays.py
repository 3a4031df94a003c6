"""Test the array helpers and duplicate key detection against pure-Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.llm import arrays
from chandlery.llm.shared_keys import BUCKET_KEYS, find_duplicate_keys
from tests.llm.samples import tokenize_lowercase


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0\x00"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, counts = arrays.split_lowercase_words(pa.array(["skipped", *texts])[1:])
    assert words.to_pylist() == [
        word for text in texts for word in tokenize_lowercase(text)
    ]
    assert counts.tolist() == [len(tokenize_lowercase(text)) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=20)))
def test_hashes_match_only_for_equal_strings(strings):
    hashes = arrays.hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        b["key"].to_pylist()
        for b in arrays.rebatch_by_group(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


@pytest.mark.usefixtures("small_batches")
def test_finds_all_occurrences_of_duplicate_keys(spark):
    texts = {n: "hot" if n % 3 == 0 else f"key{n % 401}" for n in range(600)}

    def extract_keys(batch):
        return arrays.hash_strings(batch["text"]), np.asarray(batch["doc_id"])

    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    duplicates = find_duplicate_keys(
        df, extract_keys, ["doc_id"], expected=7 * BUCKET_KEYS
    ).collect()
    counts = Counter(texts.values())
    assert sorted(row.doc_id for row in duplicates) == [
        n for n in texts if counts[texts[n]] > 1
    ]
    assert len({(row.key, texts[row.doc_id]) for row in duplicates}) == len(
        {row.key for row in duplicates}
    )
