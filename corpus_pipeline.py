"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are materialized to shared storage,
so losing an executor recomputes at most part of one stage. All stages process very long texts
without truncation and return no rows for empty input. All but the last also preserve extra columns,
whatever their names, drop rows with a null ID, and count rows with the same ID once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm import jaccard, line_dedup, mixing, packing, quality
from chandlery.llm.corpus import DOCUMENTS
from chandlery.llm.recipe import LANGUAGE_WEIGHTS, reviewed_languages
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the weighted quality rules.

    Null and empty texts fail the minimum word count. Identical texts are kept or dropped together.
    """
    return quality.filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines. Of identical lines, keep the one with the lowest ID.

    Null texts, empty texts and documents left with no words are dropped. So are documents that lost
    lines and now fall below the minimum word count, as these are remnants of edited near-duplicates.
    The `n_chars` column, if present, is updated to the new length.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs, min_rest=quality.MIN_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (word-shingle Jaccard threshold of 0.75).

    Null and empty texts are never clustered and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest mixture that matches the target language weights, without replacement.

    Null and empty texts do not count towards any language. Identical texts have the same sampling
    probability, but each is sampled by a hash of its own ID. If no document is labelled, all are kept.
    """
    labelled_df = reviewed_languages(Lake(spark, sf_dir))
    plan = mixing.plan_mixture(docs, labelled_df, LANGUAGE_WEIGHTS, max_rate=1.0)
    return mixing.sample_mixture(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens.

    Null and empty texts yield only the EOS token. Duplicates and rows with a null ID are packed too.
    """
    return packing.with_checksums(packing.pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir` and return the packed chunks."""
    docs = Lake(spark, sf_dir).read(DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
