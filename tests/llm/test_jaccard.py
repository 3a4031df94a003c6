"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chandlery.llm import jaccard, jobs
from chandlery.llm.jaccard import drop_near_duplicates, jaccard_join
from chandlery.llm.set_index import SetIndex, find_similar_sets
from tests.llm.samples import (
    collect_by_id,
    documents,
    tokenize_lowercase,
    generate_text,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force_components(texts, width=5, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            low, high = sorted((components[a], components[b]))
            components = {
                n: low if label == high else label for n, label in components.items()
            }
    return {n: (len(shingles[n]), components[n], link_counts[n]) for n in shingles}


def edited(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        inserted = rng.choices(["edit0", "edit1", "edit2"], k=rng.randint(0, 1))
        words[pos : pos + rng.randint(0, 1)] = inserted
    return " ".join(words)


def make_edge_case_texts():
    rng = random.Random(1)
    base = generate_text(90, 1)
    long_text = generate_text(20_000, 2)
    chain = [generate_text(120, 3)]
    for _ in range(25):
        chain.append(edited(chain[-1], 3, rng))
    texts = [
        *(edited(base, rng.randint(0, 5), rng) for _ in range(120)),
        *chain,
        *(f"{base} {generate_text(n, n)}" for n in range(4, 40, 3)),
        *(f"{base} own{n} " + "tail " * (n % 2) for n in [1, *range(12)]),
        *(generate_text(30, seed) for seed in range(100, 110)),
        *[
            None,
            None,
            "",
            "",
            " \n\t",
            "Two words",
            "two\tWORDS\n",
            "two words more",
            "É",
            "é",
        ],
        *[
            "a b c d e f g",
            "a b c d e f g h",
            "a b c d e f",
            "x " * 50,
            "x " * 5,
            "x " * 4,
        ],
        long_text,
        edited(long_text, 40, rng),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize("width, percent, block", [(5, 75, 2500), (2, 50, 1 << 18)])
@pytest.mark.usefixtures("small_batches")
def test_components_and_link_counts_match_brute_force(spark, width, percent, block):
    texts = make_edge_case_texts()
    result_df = jaccard_join(documents(spark, texts), width, percent, block)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force_components(
        texts, width, percent
    )


@pytest.mark.parametrize("block", [900, 2500])
def test_components_match_brute_force_without_link_counts(spark, block):
    texts = make_edge_case_texts()
    result_df = jaccard_join(
        documents(spark, texts), block_shingles=block, count_links=False
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS[:2]) == {
        n: values[:2] for n, values in brute_force_components(texts).items()
    }


def test_large_cluster_needs_few_block_comparisons_without_link_counts(
    spark, monkeypatch
):
    def count_assignments(assignments_df, percent):
        assignment_counts.append(assignments_df.count())
        return original_hold(assignments_df, percent)

    assignment_counts = []
    original_hold = jaccard._hold
    rng = random.Random(2)
    monkeypatch.setattr(jaccard, "_hold", count_assignments)
    cluster = {n: edited(generate_text(300, 0), 2, rng) for n in range(900)}
    components_df = jaccard_join(
        documents(spark, cluster), block_shingles=15_000, count_links=False
    )
    assert set(collect_by_id(components_df, "component_id").values()) == {0}
    # The cluster spans about 20 blocks. The few near-duplicates assigned to another group
    # are compared with each block once.
    assert assignment_counts[0] <= 2 * len(cluster) and sum(
        assignment_counts
    ) < 6 * len(cluster)


def test_job_matches_brute_force_on_sample(spark, sample, sample_texts):
    assert collect_by_id(
        jobs.near_copy_groups(spark, sample), *RESULT_COLUMNS
    ) == brute_force_components(sample_texts)


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(200, 1)
    docs_df = documents(
        spark, {3: text, 2: f"{text} more", 5: text, 7: None, 8: None, 9: "alone"}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(collect_by_id(deduped_df, "text")) == [2, 7, 8, 9]


def test_templated_documents_form_one_fully_linked_component(spark):
    templated_df = spark.range(50_000).selectExpr(
        "id AS doc_id", f"'{generate_text(40, 1)} ' || id AS text"
    )
    components_df = (
        jaccard_join(templated_df).groupBy("component_id", "n_links").count()
    )
    assert components_df.collect() == [(0, 49_999, 50_000)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, {})).count() == 0


def build_set_index(sets, unique_counts):
    lengths = np.array([len(tokens) for tokens in sets])
    return SetIndex(
        np.array([t for tokens in sets for t in sorted(tokens)]),
        lengths,
        lengths + unique_counts,
        80,
    )


@pytest.mark.parametrize("percent", [10, 50, 75, 90, 100])
def test_pruning_and_result_reuse_preserve_all_matches(percent):
    rng = random.Random(percent)
    bases = [set(rng.sample(range(80), size)) for size in (1, 4, 12, 40, 45, 60)] * 25
    sets = [
        base ^ set(rng.sample(range(80), rng.randint(0, 6))) or {0} for base in bases
    ]
    unique_counts = np.array([rng.choice([0, 0, 1, 4]) for _ in sets])
    index = build_set_index(sets, unique_counts)
    actual = {
        probe: matches.tolist()
        for probe, matches in find_similar_sets(index, index, percent)
    }
    assert actual == {
        a: [
            b
            for b, right in enumerate(sets)
            if 100 * len(left & right)
            >= percent * (len(left | right) + unique_counts[a] + unique_counts[b])
        ]
        for a, left in enumerate(sets)
    }


def test_near_duplicates_reuse_a_single_index_probe(monkeypatch):
    index = build_set_index(
        [set(range(60)) - {n} for n in range(61)], np.zeros(61, int)
    )
    probes, original_candidates = [], index.candidates
    monkeypatch.setattr(
        index,
        "candidates",
        lambda *args: probes.append(1) or original_candidates(*args),
    )
    assert [len(matches) for _, matches in find_similar_sets(index, index, 75)] == [
        61
    ] * 61
    assert len(probes) == 1
