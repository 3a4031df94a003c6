"""Test BM25 ranking against brute-force scoring of all item-document pairs. Texts are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.llm import jobs
from chandlery.llm.automaton import TermAutomaton
from chandlery.llm.search import Bm25, rank_documents
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.llm.samples import documents, generate_text

TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# A small alphabet makes terms overlap, nest and repeat. It covers the character class boundaries.
TEXTS_STRATEGY = st.lists(
    st.text("aAbz09Éé /:@[`{\0\n\x7f\x80\x85\xa0😀", max_size=12), max_size=5
)


def terms(text):
    return Counter(term.encode().lower() for term in TERM_PATTERN.findall(text or ""))


def compute_reference_bm25(texts, items, k, k1=8, b=90):
    doc_terms = {doc_id: terms(text) for doc_id, text in texts.items() if terms(text)}
    doc_freqs = Counter(
        term for term_freqs in doc_terms.values() for term in term_freqs
    )
    total_length = sum(term_freqs.total() for term_freqs in doc_terms.values())

    def score_term(term, term_freqs):
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * term_freqs.total() * len(doc_terms) // total_length
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm)
        )

    rows = []
    for item_id, text in sorted(items.items()):
        query_terms = terms(text).keys()
        scores = {
            doc_id: sum(
                score_term(t, term_freqs) for t in query_terms & term_freqs.keys()
            )
            for doc_id, term_freqs in doc_terms.items()
        }
        top_k = sorted(
            (doc_id for doc_id in scores if scores[doc_id] > 0),
            key=lambda doc_id: (-scores[doc_id], doc_id),
        )[:k]
        rows += [
            (item_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_k, 1)
        ]
    return rows


def make_items_df(spark, items):
    df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return df.selectExpr(
        "*", "'extra' AS doc_id", "'extra' AS number", "'extra' AS rank"
    )


@pytest.mark.parametrize(
    "k, formula, block_bytes", [(10, (8, 90), 1 << 20), (3, (12, 0), 700)]
)
def test_rankings_match_reference_bm25(spark, small_batches, k, formula, block_bytes):
    edge_cases = [
        None,
        "",
        "?!",
        "cat",
        "CAT cat,cat",
        "concatenate cats",
        "cat_9 9cat",
        "Éa éa\xa0b",
    ]
    edge_cases += [
        "a\0b\x7fc\x85d",
        "😀 x😀",
        "a a a a",
        generate_text(3, 5),
        generate_text(20_000, 1),
    ]
    texts = dict(
        enumerate(
            [*edge_cases, *(generate_text(5 + n % 40, n % 60) for n in range(300))], -20
        )
    )
    items = dict(
        enumerate([*edge_cases, "unheard", *(generate_text(12, n) for n in range(8))])
    )
    ranked_df = rank_documents(
        documents(spark, texts),
        make_items_df(spark, items),
        k,
        Bm25(*formula),
        block_bytes,
    )
    assert collect_sorted_rows(ranked_df) == compute_reference_bm25(
        texts, items, k, *formula
    )


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS_STRATEGY.filter(len), TEXTS_STRATEGY)
def test_automaton_term_counts_match_regex(texts, items):
    automaton = TermAutomaton([item.encode() for item in items])
    query_terms = list(dict.fromkeys(term for item in items for term in terms(item)))
    hits = automaton.scan(pa.array(texts))
    assert hits.lengths.tolist() == [terms(text).total() for text in texts]
    assert list(zip(*hits[1:])) == [
        (doc_idx, term_idx, term_freqs[term])
        for doc_idx, term_freqs in enumerate(map(terms, texts))
        for term_idx, term in enumerate(query_terms)
        if term in term_freqs
    ]


def test_ties_are_broken_by_smallest_doc_id(spark, small_batches):
    texts = {n: "same words" if n % 3 else f"other {n}" for n in range(900, 0, -1)}
    ranked_df = rank_documents(
        documents(spark, texts), make_items_df(spark, {1: "words"}), 4
    )
    assert collect_sorted_rows(ranked_df, "rank", "doc_id") == [
        (1, 1),
        (2, 2),
        (3, 4),
        (4, 5),
    ]


def test_term_with_very_high_document_frequency_scores_zero(spark):
    texts = dict.fromkeys(range(600), "everywhere")
    assert rank_documents(
        documents(spark, texts), make_items_df(spark, {1: "everywhere"})
    ).isEmpty()


@pytest.mark.parametrize(
    "texts, items", [({}, {1: "a"}), ({1: "a"}, {}), ({1: "?"}, {1: None})]
)
def test_returns_no_rows_when_documents_or_items_have_no_terms(spark, texts, items):
    assert (
        collect_sorted_rows(
            rank_documents(documents(spark, texts), make_items_df(spark, items))
        )
        == []
    )


def test_job_matches_reference_query(spark, sample):
    assert_tables_equal(
        jobs.benchmark_matches(spark, sample),
        run_reference_query("benchmark_matches", sample),
    )
