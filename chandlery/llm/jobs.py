"""Jobs that run the operators on a directory of corpus tables with production settings.

Jobs that would output text or token ids return digests instead, which are cheap to store and to
compare between runs. Call the operator directly for the full output.
"""

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions import aliased_columns
from chandlery.llm import (
    chat,
    jaccard,
    line_dedup,
    manifest,
    minhash,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    scoring,
    search,
    urls,
)
from chandlery.llm.corpus import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    URL_RULES_TABLE,
    SEED_HOSTS_TABLE,
    PAGES,
)
from chandlery.llm.recipe import (
    HELD_OUT,
    LANGUAGE_WEIGHTS,
    SPAM_WORDS,
    URL_RULES,
    reviewed_languages,
)
from chandlery.llm.signatures import LshScheme
from chandlery.sources.lake import Lake


def near_copy_groups(
    spark: SparkSession,
    source: str,
    width: int = 5,
    percent: int = 75,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by Jaccard similarity of word shingles and count each document's matches."""
    documents = Lake(spark, source).read(DOCUMENTS)
    return jaccard.jaccard_join(documents, width, percent, count_links=count_links)


def language_model_scores(
    spark: SparkSession, source: str, held_out: str = HELD_OUT
) -> DataFrame:
    """Train a recurrent language model on the corpus and score every document with it."""
    return scoring.score_documents(Lake(spark, source).read(DOCUMENTS), held_out)


def formatted_conversations(
    spark: SparkSession, source: str, turns_per_row: int | None = None
) -> DataFrame:
    """Format the conversations for training, with loss masks and attachment lists."""
    turns = chat.with_text_parts(Lake(spark, source).read(CONVERSATIONS))
    return chat.format_conversations(turns, turns_per_row=turns_per_row)


def packed_pieces(
    spark: SparkSession, source: str, capacity: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return the placement of each chunk."""
    chunks = packing.pack_documents(
        Lake(spark, source).read(DOCUMENTS), capacity, tokenizer
    )
    return packing.with_checksums(chunks).drop("ids")


def url_verdicts(
    spark: SparkSession, source: str, title_credits: bool = True
) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's position in the link graph.

    The `url_rules` and `seed_hosts` tables are also used if present in `source`. If `title_credits`
    is true, a page that repeats an earlier page's title is treated as linking to that page; see
    `urls.infer_title_links`.
    """
    lake = Lake(spark, source)
    pages = lake.read(PAGES)
    rules = urls.build_rule_table(spark, URL_RULES).union(
        lake.read_if_present(URL_RULES_TABLE)
    )
    seeds = urls.seeds_by_name(pages, SPAM_WORDS).union(
        lake.read_if_present(SEED_HOSTS_TABLE)
    )
    links = urls.extract_page_links(pages)
    if title_credits:
        links = links.union(urls.infer_title_links(pages))
    return urls.classify_urls(pages, rules, seeds, links)


def language_mixture(
    spark: SparkSession, source: str, tokens: int | None = None, max_rate: float = 4.0
) -> DataFrame:
    """Compute how often to sample each document so that languages reach their target weights."""
    lake = Lake(spark, source)
    language_labels = reviewed_languages(lake)
    return mixing.plan_mixture(
        lake.read(DOCUMENTS), language_labels, LANGUAGE_WEIGHTS, tokens, max_rate
    )


def deduplicated_lines(
    spark: SparkSession, source: str, max_edits: int = 3
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, allowing up to `max_edits` edits."""
    documents = Lake(spark, source).read(DOCUMENTS)
    return line_dedup.dedup_lines(documents, line_dedup.EditTolerance(max_edits))


def removed_repeats(
    spark: SparkSession, source: str, min_length: int = 100
) -> DataFrame:
    """Remove later occurrences of long duplicate byte strings and report per-document statistics."""
    cleaned = repeats.remove_repeats(Lake(spark, source).read(DOCUMENTS), min_length)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        *aliased_columns(
            n_removed="aggregate(spans, 0L, (n, span) -> n + span.end - span.start)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def repeated_passages(
    spark: SparkSession, source: str, min_length: int = 100
) -> DataFrame:
    """List each long duplicate substring in the corpus with all its occurrences."""
    return repeats.find_repeat_groups(Lake(spark, source).read(DOCUMENTS), min_length)


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Index all embeddings and find the `k` nearest neighbours of each id divisible by `every`."""
    embeddings = Lake(spark, source).read(EMBEDDINGS)
    queries = embeddings.filter(f"vec_id % {every} = 0")
    return neighbours.nearest_neighbours(embeddings, queries, k)


def quality_verdicts(
    spark: SparkSession, source: str, min_probability: float = 0.5
) -> DataFrame:
    """Classify each document by a weighted vote of the quality rules."""
    documents = Lake(spark, source).read(DOCUMENTS)
    return quality.score_quality(documents, min_probability=min_probability)


def near_duplicate_groups(
    spark: SparkSession,
    source: str,
    width: int = 4,
    percent: int = 80,
    miss: float = LshScheme.miss,
) -> DataFrame:
    """Cluster near duplicates with MinHash and flag the document to keep in each cluster."""
    documents = Lake(spark, source).read(DOCUMENTS)
    return minhash.near_duplicates(documents, width, LshScheme(percent, miss))


def dataset_manifest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest to `target` and return each document's inclusion proof."""
    merkle_manifest = manifest.build_manifest(Lake(spark, source).read(DOCUMENTS))
    return merkle_manifest.save(Lake(spark, target)).proofs()


def verified_documents(
    spark: SparkSession, source: str, against: str | None = None
) -> DataFrame:
    """Verify the documents against the manifest in the `against` directory (default: `source`)."""
    published_manifest = manifest.Manifest.load(Lake(spark, against or source))
    return published_manifest.verify(Lake(spark, source).read(DOCUMENTS))


def manifest_changes(
    spark: SparkSession, source: str, since: int | None = None
) -> DataFrame:
    """List the documents changed after manifest version `since` (default: the previous version)."""
    lake = Lake(spark, source).as_of()
    baseline = lake.as_of(max(lake.version.number - 1, 1) if since is None else since)
    return manifest.Manifest.load(baseline).changes_to(manifest.Manifest.load(lake))


def benchmark_matches(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Rank the documents against each benchmark item to detect possible benchmark contamination."""
    lake = Lake(spark, source)
    return search.rank_documents(lake.read(DOCUMENTS), lake.read(BENCHMARK), k)
