"""Resample a corpus to target domain weights using probabilistic domain assignments.

A naive Bayes classifier, fitted on a labelled table, gives every document a posterior over the
domains. Projected gradient descent then fits a sampling rate per document so that each domain's
expected token count, summed over all documents, is as close as possible to its target.
"""

import logging
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, literal, literal_list, aliased_columns
from chandlery.llm.corpus import deduplicate_by_id, get_document_texts, words
from chandlery.operators.joins import broadcast_if_small
from chandlery.sources.scratch import materialize

log = logging.getLogger(__name__)

# Words are hashed into this many features, which bounds the size of the broadcast model.
NUM_FEATURES = 1 << 15
# A step that reduces the residual by less than this fraction is considered stalled.
_STALL_THRESHOLD = 0.01
_CHECKPOINT_INTERVAL = 20


def domain_posteriors(
    documents: DataFrame,
    labelled: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return `n_tokens` (word count) and `posteriors`, ordered as `domains`, for each `doc_id`.

    `labelled` assigns a `domain` to some documents. The classifier trains on at most
    `max_labelled` of them, sampled by hash, and never truncates a text. A domain with no labelled
    words gets zero probability. A document with no words is uniform over the remaining domains.
    """
    texts = get_document_texts(documents)
    labels = (
        labelled.select("doc_id", "domain")
        .filter(f"domain IN ({literal_list(domains)})")
        .distinct()
    )
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(max_labelled)
    )
    examples = texts.join(
        broadcast_if_small(sample, "16 + octet_length(domain)"), "doc_id"
    )
    count_exprs = {
        f"n{k}": f"count_if(domain = {literal(name)})" for k, name in enumerate(domains)
    }
    features = _extract_features(examples, "domain").filter("feature IS NOT NULL")
    counts = materialize(
        features.groupBy("feature").agg(*aliased_columns(**count_exprs))
    )

    totals = counts.selectExpr(*(f"sum({col})" for col in count_exprs)).first()
    nonzero_totals = {col: total for col, total in zip(count_exprs, totals) if total}
    # Smooth towards the pooled distribution so that a word unseen in a domain does not favour it.
    pooled = f"({' + '.join(count_exprs)}) / {sum(nonzero_totals.values())}"
    log_probs = {
        col: f"ln(0.9D * {col} / {total} + 0.1D * {pooled})"
        for col, total in nonzero_totals.items()
    }
    model = counts.select("feature", *aliased_columns(**log_probs))
    # Words are not independent, so divide by sqrt(word count) to avoid overconfident posteriors.
    scores = [
        (
            f"coalesce(sum({col}) / sqrt(greatest(count(feature), 1)), 0)"
            if col in nonzero_totals
            else "NULL"
        )
        for col in count_exprs
    ]
    scored = (
        _extract_features(texts, "doc_id")
        .join(F.broadcast(model), "feature", "left")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                n_tokens="count(feature)",
                scores=f"array({', '.join(scores)})::array<double>",
            )
        )
    )
    odds = "transform(scores, score -> coalesce(exp(score - array_max(scores)), 0))"
    posteriors = "transform(odds, own -> own / greatest(aggregate(odds, 0D, (a, b) -> a + b), 1))"
    return scored.withColumns(column_map(odds=odds)).selectExpr(
        "doc_id", "n_tokens", f"{posteriors} AS posteriors"
    )


def fit_sampling_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a sampling `rate`, from 0 to `max_rate`, to each row from `domain_posteriors`.

    The `tokens` budget is split by `weights`, renormalized over the domains that have tokens. It
    defaults to the corpus size, capped at what the scarcest domain can supply.

    Each step sums the expected tokens in Spark and updates every rate against the gradient of the
    squared residuals, scaled by document and domain size so that a unit step always converges.
    Every row also gets the `residual`: the total absolute deviation from the domain targets, as a
    fraction of the budget. There is no iteration limit. The descent stops when the residual is
    within `tolerance`, or, with a warning, when it has stalled and the totals change by less than
    `tolerance` relative to the budget.
    """
    if min(weights) < 0 or min(max_rate, tolerance) <= 0:
        raise ValueError(
            "weights must not be negative; max_rate and tolerance must be positive"
        )
    rates = materialize(posteriors.select("doc_id", "n_tokens", "posteriors"))
    domain_sizes = _expected_tokens(rates, "1", len(weights))
    weights = [weight if size > 0 else 0 for weight, size in zip(weights, domain_sizes)]
    if not any(weights):
        fallback_rate = 0.0 if any(domain_sizes) else min(1.0, float(max_rate))
        return rates.withColumns(
            column_map(rate=literal(fallback_rate), residual="double(NULL)")
        )
    shares = [weight / sum(weights) for weight in weights]
    if tokens is None:
        limits = (
            max_rate * size / share
            for size, share in zip(domain_sizes, shares)
            if share
        )
        tokens = min(sum(domain_sizes), *limits)

    rates = rates.withColumns(
        column_map(rate=literal(float(min(tokens / sum(domain_sizes), max_rate))))
    )
    expected = [
        size * min(tokens / sum(domain_sizes), max_rate) for size in domain_sizes
    ]
    steps: list[list[float]] = []

    def compute_residual(totals: Sequence[float]) -> float:
        return sum(
            abs(share * tokens - total) for share, total in zip(shares, totals)
        ) / (tokens or 1)

    while True:
        if len(steps) == _CHECKPOINT_INTERVAL:
            rates = materialize(
                rates.withColumns(column_map(rate=_rate_after_steps(steps, max_rate)))
            )
            steps = []
        residuals = [share * tokens - total for share, total in zip(shares, expected)]
        steps.append(
            [
                error / size if size else 0.0
                for error, size in zip(residuals, domain_sizes)
            ]
        )
        previous, expected = expected, _expected_tokens(
            rates, _rate_after_steps(steps, max_rate), len(weights)
        )
        if (residual := compute_residual(expected)) <= tolerance:
            break
        change = sum(abs(new - old) for new, old in zip(expected, previous))
        if change <= tolerance * tokens and residual > (
            1 - _STALL_THRESHOLD
        ) * compute_residual(previous):
            log.warning(
                "the mixture stays %.2f%% of its tokens off the targets", 100 * residual
            )
            break
    log.info(
        "expected tokens by domain: %s, for shares %s of %.0f", expected, shares, tokens
    )
    return rates.withColumns(
        column_map(rate=_rate_after_steps(steps, max_rate), residual=literal(residual))
    )


def plan_mixture(
    documents: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = 4.0,
    max_labelled: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `n_tokens`, domain `posteriors`, sampling `rate` and `copies` count.

    `residual` is the whole mixture's deviation from its targets; see `fit_sampling_rates`.
    Fractional rates are rounded stochastically using a hash of the id, so runs are reproducible.
    Null and empty texts have no tokens. If there are no valid labels, every document is sampled
    once. Rows with a null id are dropped and the rest are deduplicated by id. Labels that are null
    or missing from `weights` are ignored, as are other columns.
    """
    posteriors = domain_posteriors(documents, labelled, list(weights), max_labelled)
    rates = fit_sampling_rates(posteriors, list(weights.values()), tokens, max_rate)
    uniform_draw = f"pmod(xxhash64({seed}, doc_id), {1 << 40}) / {1 << 40}D"
    return rates.withColumns(column_map(copies=f"int(floor(rate + {uniform_draw}))"))


def sample_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, by its `copies` count from `plan_mixture`."""
    copy_overrides = broadcast_if_small(
        plan.filter("copies <> 1").select("doc_id", "copies")
    )
    rows = deduplicate_by_id(documents).selectExpr("doc_id", "struct(*) AS row")
    repeated = "inline(array_repeat(row, coalesce(copies, 1)))"
    return rows.join(copy_overrides, "doc_id", "left").selectExpr(repeated)


def _extract_features(texts: DataFrame, key: str) -> DataFrame:
    """Return one row per word with its hashed `feature`, or a null feature for a text with none."""
    feature = f"pmod(hash(trim(TRAILING {literal(string.punctuation)} FROM word)), {NUM_FEATURES})"
    return texts.selectExpr(
        key, f"explode_outer({words('lower(text)')}) AS word"
    ).selectExpr(key, f"if(word IS NULL, NULL, {feature}) AS feature")


def _rate_after_steps(steps: Sequence[Sequence[float]], max_rate: float) -> str:
    """Build SQL that applies gradient steps to `rate`, clipping to [0, `max_rate`] after each."""
    update = " + ".join(f"posteriors[{k}] * step[{k}]" for k in range(len(steps[0])))
    step_arrays = ", ".join(f"array({literal_list(step)})" for step in steps)
    projected = f"least(greatest(now + {update}, 0), {literal(float(max_rate))})"
    return f"aggregate(array({step_arrays}), rate, (now, step) -> {projected})"


def _expected_tokens(rates: DataFrame, rate_expr: str, num_domains: int) -> list[float]:
    """Return the expected tokens per domain, summed as decimals to be independent of row order."""
    sampled_tokens = rates.selectExpr("posteriors", f"n_tokens * {rate_expr} AS drawn")
    sums = (
        f"sum(CAST(drawn * posteriors[{k}] AS decimal(24, 6)))"
        for k in range(num_domains)
    )
    return [float(total or 0) for total in sampled_tokens.selectExpr(*sums).first()]
