"""Corpus-specific configuration for the generic operators."""

from pyspark.sql import DataFrame

from chandlery.llm.corpus import DOCUMENTS, LABELS
from chandlery.sources.lake import Lake

# Hold out one in seven documents from language model training for evaluation.
HELD_OUT = "crc32(binary(string(doc_id))) % 7 = 2"

# Target fraction of tokens for each language in the mixture.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Words that mark a host name as gambling, adult, pharmacy or advertising spam.
SPAM_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)


def reviewed_languages(lake: Lake) -> DataFrame:
    """Return the language, as `domain`, of documents labelled good; only their tags are trusted."""
    good_ids = lake.read(LABELS).filter("quality = 1").select("doc_id")
    language_tags = lake.read(DOCUMENTS).selectExpr("doc_id", "lang AS domain")
    return language_tags.join(good_ids, "doc_id", "left_semi")
