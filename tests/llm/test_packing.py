"""Test sequence packing with token ID round trips and a brute-force check of bin placement."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chandlery.llm import jobs, token_ids
from chandlery.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    build_training_sequences,
)
from chandlery.llm.token_ids import Encoder, get_tokenizer_path
from tests.llm.samples import generate_text, add_conflicting_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def get_sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 200)
    rng = random.Random(1)
    fragments = [
        *"   \n\t\xa0 　\x85\x1c'.<é7😀\x00",
        "s",
        "ll",
        "word",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    for max_fragments in (0, 1, 3, 30, 30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(600)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_every_placement_minimises_the_sum_of_squares():
    rng, packer, level_counts = random.Random(2), SumOfSquaresPacker(20), Counter()

    def simulate_placement(level, length):
        updated_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter({fill: n for fill, n in updated_counts.items() if fill < 20})

    for _ in range(2000):
        length = rng.choice([3, 7, 8, 13, 20, rng.randint(1, 20)])
        candidates = [level for level in (0, *level_counts) if level + length <= 20]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        window = packer.place(Piece(1, length, 0, bytes(4 * length)))
        level_counts = simulate_placement(best_level, length)
        assert packer.counts.tolist() == [level_counts[level] for level in range(21)]
        assert (window is not None) == (best_level + length == 20)
    pending_lengths = [piece.length for window in packer.close(20) for piece in window]
    assert sum(pending_lengths) == sum(level_counts.elements())


def test_partial_windows_stay_open_until_end_of_input(spark):
    word_count_expr = "if(id < 9000, 999, 23)"
    df = spark.range(18_000, numPartitions=1)
    pieces_df = pack_documents(
        df.selectExpr("id AS doc_id", f"repeat(' a', {word_count_expr}) AS text")
    )
    agg_exprs = ("count(*)", "count(DISTINCT sequence_id)", "sum(length)")
    assert pieces_df.selectExpr(*agg_exprs).first() == (18_000, 9000, 9000 * 1024)


@pytest.mark.parametrize("max_gap", [0, 64])
@pytest.mark.usefixtures("small_batches")
def test_every_token_is_packed_exactly_once(spark, ids_of, max_gap):
    rows = [(n, generate_text(n % 40, n)) for n in range(150)]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, generate_text(20_000, 1)),
        (None, "no id"),
        rows[5],
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    pieces = pack_documents(df.coalesce(3), 64, max_gap=max_gap).coalesce(1).collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert max(get_sequence_lengths(pieces)) == 64
    if max_gap:
        assert all(piece.start % 64 == 0 for piece in pieces)
    else:
        assert sum(length < 64 for length in get_sequence_lengths(pieces)) <= 3


def test_job_packs_sample_with_minimal_padding(spark, sample, sample_texts, ids_of):
    pieces = jobs.packed_pieces(spark, sample).collect()
    packed_counts = defaultdict(int)
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == packed_counts[piece.doc_id]
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(get_sequence_lengths(pieces)) > 0.99 * 1024


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(1, 7, 0, 2, b"aaaabbbb"), (1, 8, 2, 1, b"cccc"), (2, 9, 0, 2, b"ddddeeee")]
    schema = "sequence_id long, doc_id long, offset long, length long, ids binary"
    sequences_df = build_training_sequences(
        spark.createDataFrame(rows[::-1], schema), capacity=5
    )
    assert sorted(map(tuple, sequences_df.collect())) == [
        (1, 3, b"aaaabbbbcccc" + bytes(8), [0, 2], [7, 8]),
        (2, 2, b"ddddeeee", [0], [9]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(spark.createDataFrame([], "doc_id long, text string")).count()
        == 0
    )
