"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., NeurIPS 2016).

Each labeling rule votes a document good or bad, or abstains. Expectation-maximisation estimates
each rule's accuracy from their agreement, without labels. A document is then scored by its
posterior probability of being good, so a single failed rule does not necessarily reject it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chandlery.functions import column_map, literal, literal_list, aliased_columns
from chandlery.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    let,
    get_document_texts,
    without,
    words,
)
from chandlery.sources.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Bounds the number of vote patterns collected to the driver, which is at most 3 ** len(rules).
MAX_RULES = 12

# The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on are as with be by this from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un une du que est pour qui dans par pas au sur avec
    el y los se del las por con no una su para es al lo
""".split()


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates over `compute_text_signals` output; the rule abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> str:
        """SQL expression for the vote: -1 (bad), 1 (good) or 0 (abstain)."""
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


# Rules vote good only on evidence of prose; the absence of one defect says little about others.
RULES = (
    LabelingRule(
        "function_words",
        "50 * n_function_words < n_words",
        "12 * n_function_words > n_words",
    ),
    LabelingRule(
        "sentences", "100 * n_sentences + 50 < n_words", "40 * n_sentences > n_words"
    ),
    LabelingRule(
        "letters", "8 * n_non_letters > word_chars", "14 * n_non_letters < word_chars"
    ),
    LabelingRule(
        "variety",
        "n_distinct_words < 3 * sqrt(n_words)",
        "n_distinct_words > 0.6 * n_words",
    ),
    LabelingRule("symbols", "10 * n_symbols > n_words"),
    LabelingRule("capitals", "4 * n_capitals > word_chars"),
    LabelingRule("stutter", "5 * n_stutters > n_words"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    LabelingRule("repeated_phrases", "5 * n_repeat_words > n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the accuracy of each rule."""

    prior: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return 1 / (1 + math.exp(-_logit(self.prior) - evidence))

    def probability_sql(self, votes: str) -> str:
        """Build the SQL equivalent of `probability` for an array of votes."""
        terms = [
            f"{votes}[{i}] * {literal(_logit(accuracy))}"
            for i, accuracy in enumerate(self.accuracies)
        ]
        return (
            f"(1 / (1 + exp(-({' + '.join([literal(_logit(self.prior)), *terms])}))))"
        )


def score_quality(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each document's text signals, `votes`, `quality` (the posterior) and `kept` flag.

    Documents with too few words or too many repeated words, including null and empty texts, are
    flagged `base_failed` and never kept. Duplicate texts each count towards the fit and get the
    same result. Rows with a null id are dropped and the rest are deduplicated by id. Other columns
    are ignored. See `compute_text_signals` for the signal columns.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules, not {len(rules)}")
    with_votes = materialize(
        compute_text_signals(get_document_texts(documents))
    ).withColumns(
        column_map(
            base_failed=f"n_words < {MIN_WORDS} "
            f"OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
            votes=f"array({', '.join(rule.vote for rule in rules)})",
        )
    )
    pattern_counts = {
        tuple(votes): n for votes, n in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    scored = with_votes.withColumns(column_map(quality=model.probability_sql("votes")))
    return scored.withColumns(
        column_map(kept=f"NOT base_failed AND quality >= {min_probability}")
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the documents that `score_quality` marks as `kept`, with all their columns."""
    scored = score_quality(documents, rules, min_probability)
    return without(deduplicate_by_id(documents), scored.filter("NOT kept"))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    num_rules: int,
    prior_accuracy: float = 0.8,
    prior_weight: float = 10,
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count per vote pattern.

    Each rule starts at `prior_accuracy`, with a pseudo-count of `prior_weight` documents. This
    prior determines which class is the good one and regularizes rules that rarely vote.
    """
    sorted_counts = sorted(pattern_counts.items())
    model = LabelModel(0.5, (prior_accuracy,) * num_rules)
    for _ in range(500):
        n_good, n_correct, n_votes = (
            prior_weight / 2,
            [prior_weight * prior_accuracy] * num_rules,
            [prior_weight] * num_rules,
        )
        for votes, count in sorted_counts:
            p_good = model.probability(votes)
            n_good += count * p_good
            for i, vote in enumerate(votes):
                if vote:
                    n_votes[i] += count
                    n_correct[i] += count * (p_good if vote > 0 else 1 - p_good)
        accuracies = tuple(
            correct / total for correct, total in zip(n_correct, n_votes)
        )
        previous = model
        model = LabelModel(
            n_good / (prior_weight + sum(pattern_counts.values())), accuracies
        )
        if (
            math.dist(
                (previous.prior, *previous.accuracies), (model.prior, *accuracies)
            )
            < 1e-8
        ):
            break
    return model


def compute_text_signals(texts: DataFrame) -> DataFrame:
    """Compute the counts used by the labeling rules for each `doc_id`, over its full `text`."""

    def count_matches(pattern: str) -> str:
        return f"regexp_count(text, {literal(pattern)})"

    tokenized = texts.selectExpr(
        "doc_id",
        "text",
        f"{words('text')} AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)}) AS lines",
    ).selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words", "hashes", REPEAT_WINDOW),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(hashes))",
        "n_function_words": f"size(filter(words, word -> word IN ({literal_list(FUNCTION_WORDS)})))",
        "n_stutters": "size(filter(hashes, (word, place) -> word = get(hashes, place + 1)))",
        "n_sentences": count_matches(r"[.!?](?<=\p{L}.)\s+\p{Lu}\p{Ll}* \p{Ll}"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
    }
    return tokenized.select(
        "doc_id",
        *aliased_columns(**{name: f"bigint({expr})" for name, expr in counts.items()}),
    )


def _count_repeated_words(words: str, hashes: str, ngram_size: int) -> str:
    """Build SQL that counts the words covered by n-grams that occur more than once in a text.

    Sorting makes equal n-grams adjacent. Texts whose n-gram hashes are all distinct skip the sort.
    """
    starts = f"sequence(1, size({words}) - {ngram_size - 1})"
    ngram = f"concat_ws(' ', slice({words}, at, {ngram_size}))"
    hashed_size = 1
    while hashed_size < ngram_size:
        step = min(hashed_size, ngram_size - hashed_size)
        pairs = f"slice(short, 1, size(short) - {step}), slice(short, {step + 1}, size(short))"
        hashes = let(
            "short",
            hashes,
            f"zip_with({pairs}, (a, b) -> a ^ shiftleft(b, {hashed_size}))",
        )
        hashed_size += step
    repeated_starts = let(
        "ordered",
        f"sort_array(transform({starts}, at -> struct({ngram} AS phrase, at AS start)))",
        "filter(ordered, (own, n) -> own.phrase = get(ordered, n - 1).phrase "
        "OR own.phrase = get(ordered, n + 1).phrase).start",
    )
    repeated_word_count = let(
        "hits",
        f"sort_array({repeated_starts})",
        f"aggregate(transform(hits, (hit, n) -> least({ngram_size}, get(hits, n + 1) - hit)), "
        "0, (total, more) -> total + more)",
    )
    return (
        f"CASE WHEN size({words}) <= {ngram_size} THEN 0 "
        f"WHEN size(array_distinct({hashes})) = size({words}) - {ngram_size - 1} THEN 0 "
        f"ELSE {repeated_word_count} END"
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
