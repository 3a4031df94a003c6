"""Test MinHash deduplication against a brute-force pairwise comparison. All texts are synthetic."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from chandlery.llm import jobs, minhash
from chandlery.llm.arrays import mix
from chandlery.llm.signatures import LshScheme
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    tokenize_lowercase,
    generate_text,
)


def brute_force_components(texts, width, percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in texts}
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        if (
            x
            and components[a] is not components[b]
            and 100 * len(x & y) >= percent * len(x | y)
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        n: (len(shingles[n]), min(members), n == min(members))
        for n, members in components.items()
    }


def edited(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def collect_dedup_results(df):
    return collect_by_id(df, "n_shingles", "component_id", "kept")


@pytest.fixture(scope="module")
def corpus():
    """Build texts with near-threshold clusters, a transitive chain, a shared passage and edge cases."""
    texts = [
        edited(generate_text(90, cluster), n % 6, n)
        for cluster in range(3)
        for n in range(20 << cluster)
    ]
    chain_words = generate_text(200, 7).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)]
    texts += [
        f"{generate_text(40, 8)} {generate_text(5 + n, 100 + n)}" for n in range(30)
    ]
    texts += [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
        "b a",
        "x " * 500,
    ]
    texts += [generate_text(30_000, 9), edited(generate_text(30_000, 9), 300, 1)]
    ids = random.Random(1).sample(range(-500, 500), len(texts) - 1) + [2**63 - 1]
    return dict(zip(ids, texts))


@pytest.mark.parametrize(
    "width, percent, block_bytes",
    [(4, 80, 1 << 21), (4, 80, 12_000), (5, 75, 40_000), (1, 100, 1)],
)
def test_components_match_brute_force(
    spark, corpus, small_batches, width, percent, block_bytes
):
    components_df = minhash.near_duplicates(
        documents(spark, corpus), width, LshScheme(percent), block_bytes
    )
    assert collect_dedup_results(components_df) == brute_force_components(
        corpus, width, percent
    )


def test_job_matches_brute_force_on_sample(spark, sample, sample_texts):
    assert collect_dedup_results(
        jobs.near_duplicate_groups(spark, sample)
    ) == brute_force_components(sample_texts, 4, 80)


def test_dedup_uses_exact_jaccard_at_threshold_and_preserves_columns(spark):
    words = [f"w{n}" for n in range(1003)]
    texts = {1: " ".join(words), 2: " ".join(words[:803]), 3: " ".join(words[201:])}
    deduped_df = minhash.drop_near_duplicates(documents(spark, texts), 4, LshScheme(80))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_by_id(deduped_df, "kept") == {1: "extra", 3: "extra"}


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(minhash.near_duplicates(documents(spark, {}))) == {}


def test_multi_block_cluster_needs_two_block_comparisons_per_document(
    spark, monkeypatch
):
    assignment_counts = []
    original_verify = minhash._verify

    def count_assignments(*args):
        assignment_counts.append(args[-1].count())
        return original_verify(*args)

    monkeypatch.setattr(minhash, "_verify", count_assignments)
    cluster = {n: edited(generate_text(200, 0), 1, n) for n in range(600)}
    components_df = minhash.near_duplicates(
        documents(spark, cluster), block_bytes=60_000
    )
    assert set(collect_by_id(components_df, "component_id").values()) == {0}
    assert assignment_counts == [2 * len(cluster), 0]


def simulate_lsh_pairs(scheme, n_shared, n_unique, n_pairs):
    """Return whether each simulated pair collides in an LSH band and whether it passes pruning."""
    union = mix(
        np.arange(n_pairs * (n_shared + 2 * n_unique), dtype=np.uint64)
    ).reshape(n_pairs, -1)
    sets = np.concatenate((union[:, : n_shared + n_unique], union[:, n_unique:]))
    bands, signatures = scheme.sketch(
        sets.ravel(), np.full(len(sets), n_shared + n_unique)
    )
    passes_pruning = [
        len(scheme.survivors(signatures, n, np.array([n_pairs + n])))
        for n in range(n_pairs)
    ]
    return (bands[:n_pairs] == bands[n_pairs:]).any(axis=1), np.array(
        passes_pruning, bool
    )


def test_false_negative_rate_is_bounded_and_dissimilar_pairs_are_pruned():
    is_candidate, passes_pruning = simulate_lsh_pairs(
        LshScheme(80, miss=0.1), 80, 10, 4000
    )
    assert 0.02 < 1 - (is_candidate & passes_pruning).mean() <= 0.1
    assert all(np.concatenate(simulate_lsh_pairs(LshScheme(80), 80, 10, 4000)))
    is_candidate, passes_pruning = simulate_lsh_pairs(LshScheme(80), 40, 30, 4000)
    assert is_candidate.mean() > 0.2 and passes_pruning.mean() < 0.002


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    likelihood = similarity**20 * (1 - similarity) ** 12
    tail = likelihood[similarity > 0.8].sum() / likelihood.sum()
    assert math.isclose(LshScheme(80).posterior(20, 32), tail, rel_tol=1e-6)
