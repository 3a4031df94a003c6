"""Test quality metrics against SQL, and the label model against known accuracies and labels."""

import random
from collections import Counter

import pytest

from chandlery.llm import jobs
from chandlery.llm.quality import fit_label_model, score_quality, filter_by_quality
from tests.compare import assert_tables_equal, run_reference_query
from tests.llm.samples import WORD_PATTERN, collect_by_id, documents, generate_text

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [pos for pos, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({pos + offset for pos in repeat_starts for offset in range(8)})
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_sql_and_python_references(spark, sample, sample_texts):
    actual_df = jobs.quality_verdicts(spark, sample).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_tables_equal(actual_df, run_reference_query("base_quality_signals", sample))
    assert collect_by_id(actual_df, *BASE_METRIC_COLUMNS) == {
        doc_id: compute_reference_metrics(text or "")
        for doc_id, text in sample_texts.items()
    }


def test_base_metrics_for_edge_case_texts(spark):
    texts = {
        1: None,
        2: "",
        3: "a#\n \n \na#\na#\r\n😀\xa0<>",
        4: "x " * 8,
        5: "x " * 9,
        6: "1 2 3 4 5 6 7 8 9 and 1 2 3 4\n5 6 7\t8 but 1 2 3 4 5 6 7 no",
        7: " ".join(map(str, [*range(30_000), *range(100, 110)])),
    }
    assert collect_by_id(
        score_quality(documents(spark, texts)), *BASE_METRIC_COLUMNS
    ) == {
        1: (0, 0, 0, 0, 0, True),
        2: (0, 0, 0, 0, 0, True),
        3: (4, 10, 5, 1, 0, True),
        4: (8, 8, 0, 0, 0, True),
        5: (9, 9, 0, 0, 9, True),
        6: (27, 32, 0, 0, 16, True),
        7: (30_010, 138_920, 0, 0, 20, False),
    }


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote if rng.random() < 0.7 else 0 for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert (model.prior, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.015
    )
    assert (
        model.probability((1, 0, 0, -1, -1)) > 0.5 > model.probability((-1, 0, 0, 1, 1))
    )


def test_filter_tolerates_one_failed_rule_and_drops_low_quality_text(spark):
    texts = {n: generate_text(120, n) for n in range(60)}
    texts[60] = generate_text(120, 60) + " <#>" * 5
    texts[61] = "!! ".join(generate_text(120, 61).upper().split())
    texts[62] = "*** ".join(generate_text(120, 62).split())
    texts[63], texts[64] = generate_text(19, 63), None
    df = documents(spark, texts)
    assert -1 in collect_by_id(score_quality(df), "votes")[60]
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns
    assert sorted(collect_by_id(filtered_df, "text")) == list(range(61))


def test_verdicts_agree_with_held_out_labels(spark, larger_sample):
    labels = collect_by_id(
        spark.read.parquet(f"{larger_sample}/labels.parquet"), "quality"
    )
    verdicts = collect_by_id(
        jobs.quality_verdicts(spark, larger_sample).filter("n_words >= 20"), "kept"
    )
    confusion_matrix = Counter(
        (labels[doc_id], is_kept)
        for doc_id, is_kept in verdicts.items()
        if doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, {})).count() == 0
