"""Test line deduplication against brute-force pairwise Levenshtein distances."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm import edit_distance
from chandlery.llm.edit_distance import Lines, compute_banded_distances
from chandlery.llm.line_dedup import (
    EditTolerance,
    dedup_lines,
    distinct_lines,
    drop_repeated_lines,
)
from tests.llm.samples import WORD_PATTERN, collect_by_id, documents, generate_text


def levenshtein(a, b):
    columns = np.arange(len(b) + 1)
    code_points = np.array([ord(char) for char in b])
    row = columns
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row[-1]


def edited(line, n_edits, rng, alphabet="abé😀"):
    for _ in range(n_edits):
        pos = rng.choice([0, len(line), *rng.choices(range(len(line) + 1), k=2)])
        inserted = rng.choice(alphabet) * rng.randint(0, 1)
        line = line[:pos] + inserted + line[pos + rng.randint(0, 1) :]
    return line


def is_fuzzy_match(a, b, tolerance):
    max_edits = tolerance.edits(min(len(a), len(b)))
    return (
        a == b or abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits
    )


def make_edge_case_texts():
    rng = random.Random(7)
    bases = [generate_text(n_words, n_words) for n_words in (1, 3, 6, 9, 15)] + [
        "ab" * 30,
        "a" * 41,
    ]
    lines = [edited(base, rng.randint(0, 5), rng) for base in bases * 18] + [
        "",
        " \r",
    ] * 6
    codes = ["".join(rng.choices("0123456789abcdef", k=16)) for _ in range(25)] * 3
    lines += [
        f"{bases[3]} Order {edited(code, rng.randint(0, 3), rng)}." for code in codes
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    return dict(enumerate([*texts, None, "", "\n\n", texts[0]], -3))


@pytest.mark.parametrize("band", [0, 1, 2, 3, 4, 9, 15])
def test_banded_distances_match_levenshtein_within_band(band, monkeypatch):
    monkeypatch.setattr(edit_distance, "_LONG_LINE", 70)
    rng = random.Random(band)
    originals = [
        "".join(rng.choices("ab\x00", k=rng.randint(0, 80))) for _ in range(400)
    ]
    variants = [edited(line, rng.randint(0, 2 * band + 2), rng) for line in originals]
    lines = Lines.of(pa.array(originals + variants))
    expected = np.array([levenshtein(a, b) for a, b in zip(originals, variants)])
    left_idx = np.arange(400)
    right_idx = np.arange(400, 800)
    for pair in ((left_idx, right_idx), (right_idx, left_idx)):
        assert (
            compute_banded_distances(lines, *pair, band).tolist()
            == expected.clip(0, band + 1).tolist()
        )
    signatures = lines.signatures()
    assert (
        np.bitwise_count(signatures[left_idx] ^ signatures[right_idx]) <= 4 * expected
    ).all()


@pytest.mark.parametrize(
    "tolerance, tile", [(EditTolerance(), 1000), (EditTolerance(4, 3), 5)]
)
@pytest.mark.usefixtures("small_batches")
def test_each_line_references_its_earliest_fuzzy_match(spark, tolerance, tile):
    texts = make_edge_case_texts()
    first_positions = {}
    for doc_id, text in texts.items():
        for line_no, line in enumerate((text or "").split("\n")):
            if WORD_PATTERN.search(line):
                first_positions.setdefault(line, (doc_id, line_no))
    expected = {}
    for line, position in first_positions.items():
        earliest = next(
            pos
            for other, pos in first_positions.items()
            if is_fuzzy_match(other, line, tolerance)
        )
        expected[position] = earliest if earliest < position else None
    actual = distinct_lines(documents(spark, texts), tolerance, tile).collect()
    assert {(row.doc_id, row.line_no): row.resembles for row in actual} == expected
    assert sum(map(bool, expected.values())) > 30


def test_deduplicates_templated_lines_without_all_pairs_comparison(spark):
    template = "All rights reserved by the made-up Example Shop. Your number is "
    templated_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        f"'{template}' || if(id < 30000, md5(string(id)), string(id)) AS text",
    )
    deduped_df = distinct_lines(templated_df, tile_lines=200).filter(
        "resembles IS NULL"
    )
    assert deduped_df.selectExpr("count(*)", "max(doc_id)").first() == (30_001, 30_000)


def test_removes_only_duplicate_lines(spark):
    line = generate_text(20, 1)
    long_line = generate_text(15_000, 2)
    texts = {
        1: f"{line}\n\nshort\n{line}\n",
        2: f"{line[:30]}xy{line[31:]}\nshort\nshorts\n \n{long_line}",
        3: f"{long_line[:-1]}!\n{line[:30]}wxyz{line[30:]}QQQQ",
        4: None,
        5: "",
        6: "short",
    }
    docs_df = documents(spark, texts)
    assert collect_by_id(dedup_lines(docs_df), "text", "n_lines", "n_removed") == {
        1: (f"{line}\n\nshort\n", 5, 1),
        2: (f"shorts\n \n{long_line}", 5, 2),
        3: (f"{line[:30]}wxyz{line[30:]}QQQQ", 2, 1),
        4: (None, 0, 0),
        5: ("", 1, 0),
        6: ("", 1, 1),
    }
    deduped_df = drop_repeated_lines(docs_df, EditTolerance(max_edits=0))
    assert deduped_df.columns == docs_df.columns
    assert collect_by_id(deduped_df, "row") == {1: "extra", 2: "extra", 3: "extra"}


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, {})).count() == 0
