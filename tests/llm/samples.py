"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_MAP = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)
_SYLLABLES = "ka lo mi ne su ra te vo pé ün".split()
_STOP_WORDS = "the of and to a in is that".split()

# Column names that collide with those the operators generate.
CONFLICTING_COLUMNS = "row kept count copies score start words lines listed_id key host node parts".split()


def tokenize_lowercase(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_MAP))


def generate_text(length: int, seed: int) -> str:
    """Generate `length` synthetic words, grouped into sentences."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(length)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, length, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators generate."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame with conflicting columns, a null-ID row and a duplicate row."""
    rows = list(texts.items())
    rows += [(None, generate_text(40, -1)), rows[0]] if rows else []
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return add_conflicting_columns(df.coalesce(3))


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect the given columns into a dict keyed by ID, asserting that IDs are unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
