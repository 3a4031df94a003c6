"""Churn prediction: which customers will make no purchase within a given horizon."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from chandlery.functions import literal_list, aliased_columns
from chandlery.models.logistic import fit_logistic
from chandlery.operators.ranking import running_totals
from chandlery.sources.scratch import materialize

HORIZON_DAYS = 90


def build_snapshots(daily_sales: DataFrame, cutoffs: Iterable[int]) -> DataFrame:
    """Return each customer's features as of each `cutoff`, and days to the next purchase (`wait`).

    `daily_sales` has each customer's `n_sales` per `day`. Days and cutoffs are Unix epoch days.
    """
    snapshot_aggs = aliased_columns(
        n_sales="sum(if(day <= cutoff, n_sales, 0))",
        idle_days="cutoff - max(if(day <= cutoff, day, NULL))",
        tenure_days="cutoff - min(day)",
        wait="min(if(day > cutoff, day, NULL)) - cutoff",
    )
    return (
        daily_sales.filter("customer_id IS NOT NULL")
        .selectExpr(
            "*", f"explode(array({literal_list(sorted(set(cutoffs)))})) AS cutoff"
        )
        .groupBy("customer_id", "cutoff")
        .agg(*snapshot_aggs)
        .filter("n_sales > 0")
    )


def churn_scores(
    sales: DataFrame, horizon: int = HORIZON_DAYS, hold_out: bool = True
) -> DataFrame:
    """Predict each customer's probability of making no purchase for `horizon` days after a cutoff.

    The cutoff is the latest sale date or, with `hold_out`, one horizon earlier so that the outcome
    is known. The model is trained on three earlier cutoffs, each with label windows covering half
    and all of the time up to the scoring cutoff, capped at one horizon. The window length is a
    feature, so the model can learn how the probability decays even from a history shorter than
    the horizon.
    """
    grouped_sales = sales.groupBy(
        "customer_id", *aliased_columns(day="unix_date(sale_date)")
    )
    daily_sales = materialize(grouped_sales.agg(*aliased_columns(n_sales="count(*)")))
    first_day, last_day = daily_sales.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    cutoff = last_day - horizon if hold_out else last_day
    lags = (
        min((cutoff - first_day) * n // 4, math.ceil(horizon * (n + 2) / 3))
        for n in (1, 2, 3)
    )
    snapshots = materialize(
        build_snapshots(daily_sales, [cutoff, *(cutoff - max(lag, 1) for lag in lags)])
    )

    label_windows = (
        f"least(ceil(({cutoff} - cutoff) / {divisor}), {horizon})" for divisor in (1, 2)
    )
    training_examples = snapshots.filter(f"cutoff < {cutoff}").selectExpr(
        "*", f"explode(array({', '.join(label_windows)})) AS span"
    )
    features = [
        "ln(n_sales)",
        f"log1p(tenure_days / {horizon})",
        f"log1p(idle_days / {horizon})",
        f"ln(span / {horizon})",
    ]
    score_expr = fit_logistic(
        training_examples, features, label="coalesce(wait > span, true)"
    )
    return (
        snapshots.filter(f"cutoff = {cutoff}")
        .selectExpr(
            "*", f"{horizon} AS span", f"if({hold_out}, wait IS NULL, NULL) AS churned"
        )
        .selectExpr(
            "customer_id", "n_sales", "idle_days", "churned", f"{score_expr} AS score"
        )
    )


def evaluate_model(scores: DataFrame) -> DataFrame:
    """Return one row of metrics comparing the model with idle-days and best-constant baselines.

    ROC AUC is the probability that a churned customer ranks above a retained one, with ties
    counting as half.
    """
    predictors_expr = "stack(2, true, score, false, double(idle_days)) AS (model, x)"
    score_counts = (
        scores.selectExpr("churned", predictors_expr)
        .groupBy("model", "x")
        .agg(
            *aliased_columns(
                gone="double(count_if(churned))", kept="double(count_if(NOT churned))"
            )
        )
    )
    score_counts = running_totals(score_counts, ["x"], by=["model"], reached="kept")
    score_counts = score_counts.selectExpr("*", "reached - kept / 2 AS beaten")
    n_churned = "sum(if(model, gone, 0))"
    n_retained = "sum(if(model, kept, 0))"
    sum_squared_error = "sum(if(model, gone * pow(1 - x, 2) + kept * pow(x, 2), 0))"
    return score_counts.agg(
        *aliased_columns(
            model_auc=f"try_divide(sum(if(model, gone * beaten, 0)), {n_churned} * {n_retained})",
            idle_days_auc=f"try_divide(sum(if(model, 0, gone * beaten)), {n_churned} * {n_retained})",
            model_squared_error=f"try_divide({sum_squared_error}, {n_churned} + {n_retained})",
            constant_squared_error=f"try_divide({n_churned} * {n_retained}, pow({n_churned} + {n_retained}, 2))",
        )
    )
