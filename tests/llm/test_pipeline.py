"""Test the corpus pipeline stages in order, checking the output each passes to the next."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chandlery.sources.scratch import materialize
from tests.llm.samples import WORD_PATTERN, collect_by_id, documents, generate_text
from tests.llm.test_jaccard import brute_force_components


def test_every_stage_takes_effect(spark, sample):
    docs_df, texts_by_stage = spark.read.parquet(f"{sample}/documents.parquet"), {}
    input_dtypes = docs_df.dtypes
    input_texts = collect_by_id(docs_df, "text")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, sample))
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )
        texts_by_stage[name] = collect_by_id(docs_df, "text")

    assert texts_by_stage["quality_rules"].items() < input_texts.items()
    lines = [
        line
        for text in texts_by_stage["line_dedup"].values()
        for line in text.split("\n")
    ]
    lines = list(filter(WORD_PATTERN.search, lines))
    assert (
        len(set(lines)) == len(lines)
        and texts_by_stage["line_dedup"] != texts_by_stage["quality_rules"]
    )
    component_ids = {
        component
        for _, component, _ in brute_force_components(
            texts_by_stage["line_dedup"]
        ).values()
    }
    assert texts_by_stage["jaccard_join"].keys() == component_ids
    assert texts_by_stage["mixing"].items() < texts_by_stage["jaccard_join"].items()
    assert {
        piece.doc_id for piece in pack_stage(spark, docs_df, sample).collect()
    } == set(texts_by_stage["mixing"])


@pytest.fixture(scope="module")
def odd(spark):
    """Return null, empty, very long, duplicate and near-duplicate texts with unlabelled IDs."""
    first = generate_text(150, 1)
    second = generate_text(150, 2)
    texts = [
        None,
        "",
        generate_text(30_000, 3),
        first,
        first,
        second,
        f"{second}\n{generate_text(6, 4)}",
        "Short.",
    ]
    return documents(spark, dict(enumerate(texts, -8))).selectExpr("*", "'en' AS lang")


@pytest.mark.parametrize(
    "name, surely_kept, surely_dropped",
    [
        ("quality_rules", {-5, -4, -3, -2}, {-8, -7, -1}),
        ("line_dedup", {-6, -5, -3, -1}, {-8, -7, -4, -2}),
        ("jaccard_join", {-8, -7, -6, -5, -3, -1}, {-4, -2}),
        ("mixing", set(range(-8, 0)), set()),
    ],
)
def test_each_filter_handles_edge_case_rows(
    spark, sample, odd, name, surely_kept, surely_dropped
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd, sample)
    assert filtered_df.dtypes == odd.dtypes
    rows = collect_by_id(filtered_df, "text", "kept")
    assert rows.items() <= collect_by_id(odd.distinct(), "text", "kept").items()
    assert surely_kept <= rows.keys() and not rows.keys() & {None, *surely_dropped}


def test_packing_includes_all_edge_case_rows(spark, sample, odd):
    pieces = corpus_pipeline.pack_sequences(spark, odd, sample).collect()
    input_counts = Counter(row.doc_id for row in odd.select("doc_id").collect())
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == input_counts
    assert {piece.length for piece in pieces if piece.doc_id in (-8, -7)} == {1}


def test_empty_input_returns_no_sequences(spark, sample, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{sample}/{filename}")[:0], tmp_path / filename)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
