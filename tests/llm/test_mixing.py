"""Test data mixing: held-out classifier accuracy and sampling rates against hand-computed targets."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from chandlery.llm import jobs
from chandlery.llm.mixing import (
    domain_posteriors,
    sample_mixture,
    fit_sampling_rates,
    plan_mixture,
)
from chandlery.llm.recipe import LANGUAGE_WEIGHTS
from tests.llm.samples import collect_by_id, documents, generate_text

MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"
LABELLED_SCHEMA = "doc_id long, domain string"


def expected_tokens(rows):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_job_matches_target_weights_by_true_language(spark, larger_sample):
    languages = collect_by_id(
        spark.read.parquet(f"{larger_sample}/documents.parquet"), "lang"
    )
    labelled = collect_by_id(
        spark.read.parquet(f"{larger_sample}/labels.parquet"), "quality"
    )
    plan = jobs.language_mixture(spark, larger_sample).collect()
    lang_codes = list(LANGUAGE_WEIGHTS)
    held_out = [row for row in plan if row.doc_id not in labelled]
    assert (
        np.mean(
            [
                lang_codes[np.argmax(r.posteriors)] == languages[r.doc_id]
                for r in held_out
            ]
        )
        > 0.97
    )

    total_tokens = sum(row.n_tokens for row in plan)
    weights = list(LANGUAGE_WEIGHTS.values())
    assert expected_tokens(plan) / total_tokens == pytest.approx(weights, abs=1e-3)
    sampled_tokens = [
        sum(r.copies * r.n_tokens for r in plan if languages[r.doc_id] == lang)
        for lang in lang_codes
    ]
    assert np.array(sampled_tokens) / sum(sampled_tokens) == pytest.approx(
        weights, abs=0.03
    )


def test_fits_bounded_rates_for_soft_memberships(spark):
    rows = [
        (1, 100, [0.9, 0.1]),
        (2, 50, [0.2, 0.8]),
        (3, 10, [0.6, 0.4]),
        (4, 30, [1.0, 0.0]),
    ]
    rate_rows = fit_sampling_rates(
        spark.createDataFrame(rows, MEMBERSHIPS_SCHEMA).coalesce(1), [3, 7], 100
    ).collect()
    assert expected_tokens(rate_rows) == pytest.approx([30, 70], abs=0.1)
    assert min(row.rate for row in rate_rows) == 0


def test_infeasible_targets_return_closest_mixture_and_log_residual(spark, caplog):
    rows = [(1, 100, [1.0, 0.0, 0.0]), (2, 10, [0.0, 1.0, 0.0])]
    rates_df = fit_sampling_rates(
        spark.createDataFrame(rows, MEMBERSHIPS_SCHEMA).coalesce(1), [1, 1, 5], 100, 2
    )
    assert collect_by_id(rates_df, "rate") == pytest.approx({1: 0.5, 2: 2})
    assert rates_df.first().residual == pytest.approx(0.3) and "30.00%" in caplog.text


@pytest.mark.parametrize("weights, tokens", [([1, 1, 1], 150), ([8, 1, 1], 400)])
def test_token_totals_match_brute_force_least_squares(spark, weights, tokens):
    sizes = np.array([90, 40, 70, 20, 55])
    posteriors = np.array([[8, 1, 1], [1, 9, 0], [0, 1, 9], [5, 5, 0], [2, 2, 6]]) / 10
    domain_tokens = (posteriors * sizes[:, None]).T
    targets = tokens * np.array(weights) / sum(weights)
    scale = domain_tokens.sum(axis=1) ** -0.5

    def solve_with_bounds(bounds):
        """Fit the free (NaN) rates with the rest fixed at their bounds; return tokens per domain."""
        rates = np.nan_to_num(bounds)
        is_free = np.isnan(bounds)
        residual = scale * (targets - domain_tokens @ rates)
        rates[is_free] = np.linalg.lstsq(
            scale[:, None] * domain_tokens[:, is_free], residual
        )[0]
        return domain_tokens @ rates.clip(0, 2)

    candidates = (
        solve_with_bounds(np.array(bounds))
        for bounds in product([0, 2, np.nan], repeat=len(sizes))
    )
    best_totals = min(
        candidates, key=lambda totals: np.linalg.norm(scale * (totals - targets))
    )
    rows = list(zip(range(5), sizes.tolist(), posteriors.tolist()))
    rates_df = fit_sampling_rates(
        spark.createDataFrame(rows, MEMBERSHIPS_SCHEMA).coalesce(1), weights, tokens, 2
    )
    assert expected_tokens(rates_df.collect()) == pytest.approx(
        best_totals, abs=0.005 * tokens
    )


def test_posteriors_match_reference_naive_bayes(spark):
    texts = {1: "mar sol mar", 2: "sea sun sol", 3: "Mar, sun. SOL novo", 4: "sea"}
    labels_df = spark.createDataFrame([(1, "pt"), (2, "en")], LABELLED_SCHEMA)
    actual = collect_by_id(
        domain_posteriors(documents(spark, texts), labels_df, ["pt", "en"]),
        "posteriors",
    )
    training_counts = [Counter(texts[n].split()) for n in (1, 2)]
    for n, text in texts.items():
        words = [word.strip(".,") for word in text.lower().split()]
        counts = np.array(
            [
                [word_counts[word] for word_counts in training_counts]
                for word in words
                if word != "novo"
            ]
        )
        word_probs = 0.9 * counts / 3 + 0.1 * counts.sum(axis=1, keepdims=True) / 6
        likelihoods = word_probs.prod(axis=0) ** len(words) ** -0.5
        assert actual[n] == pytest.approx(likelihoods / likelihoods.sum())


def test_sampling_handles_edge_cases_and_preserves_columns(spark):
    texts = {1: "aa ab " * 15_000, 2: "ba bb " * 5000, 3: None, 4: ""}
    labels = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, None),
        (None, "a"),
        (9, "a"),
        (2, "z"),
    ]
    docs_df = documents(spark, texts)
    plan_df = plan_mixture(
        docs_df,
        spark.createDataFrame(labels, LABELLED_SCHEMA),
        {"a": 0, "b": 1, "c": 1},
    )
    assert collect_by_id(plan_df, "n_tokens", "posteriors")[3] == (0, [0.5, 0.5, 0])
    sampled_df = sample_mixture(docs_df, plan_df)
    assert sampled_df.columns == docs_df.columns
    sample_counts = Counter(row.doc_id for row in sampled_df.collect())
    assert (sample_counts[1], sample_counts[2], sample_counts) == (
        0,
        4,
        Counter(collect_by_id(plan_df, "copies")),
    )


@pytest.mark.parametrize("texts", [{}, {1: generate_text(9, 1), 2: None}])
def test_samples_each_document_once_without_labels(spark, texts):
    plan_df = plan_mixture(
        documents(spark, texts), spark.createDataFrame([], LABELLED_SCHEMA), {"a": 1}
    )
    assert collect_by_id(plan_df, "copies") == dict.fromkeys(texts, 1)
