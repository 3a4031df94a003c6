"""Corpus table definitions and helpers shared by all operators."""

from pyspark.sql import DataFrame

from chandlery.functions import literal, aliased_columns
from chandlery.operators.joins import broadcast_if_small
from chandlery.sources.tables import Table

DOCUMENTS = Table("documents")
LABELS = Table("labels")
PAGES = Table("pages")
CONVERSATIONS = Table("conversations")
EMBEDDINGS = Table("embeddings")
BENCHMARK = Table("benchmark")
# Optional tables, of any size, that extend the recipe's URL rules and seed hosts.
URL_RULES_TABLE = Table("url_rules", {"rule": "string", "verdict": "string"})
SEED_HOSTS_TABLE = Table("seed_hosts", {"host": "string", "seed": "string"})

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str) -> str:
    """Return SQL that splits a text into an array of words. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(WORD_PATTERN)}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `value` to `name` in `body`, so lambdas do not re-evaluate it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, dropping rows with a null id.

    Among rows with the same id, the one with the greatest `content_col` value is kept. If there
    are no duplicates, only the ids are shuffled.
    """
    df = df.filter(f"{key} IS NOT NULL")
    if df.select(key).groupBy(key).count().filter("count > 1").count() == 0:
        return df
    keyed_rows = df.selectExpr(key, "struct(*) AS row")
    agg_exprs = aliased_columns(
        row=f"max_by(row, struct(row.{content_col}, to_json(row)))"
    )
    return keyed_rows.groupBy(key).agg(*agg_exprs).select("row.*")


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by id, with null texts replaced by empty strings."""
    return deduplicate_by_id(documents.select("doc_id", "text")).selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )


def among(documents: DataFrame, included: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `included`, which should be materialized."""
    return _join_on_doc_id(documents, included, "left_semi")


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, which should be materialized."""
    return _join_on_doc_id(documents, excluded, "left_anti")


def _join_on_doc_id(documents: DataFrame, other: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(other.selectExpr("doc_id AS listed_id"))
    return documents.join(ids, documents["doc_id"] == ids["listed_id"], how)
