"""Logistic regression by Newton's method, with one pass over the training data per iteration."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from chandlery.functions import literal
from chandlery.functions.measures import steady_sum

log = logging.getLogger(__name__)

MAX_STEPS = 25


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a boolean `label` on SQL `features` and return SQL for the predicted probability.

    A standard normal prior (L2 regularisation) keeps the weights finite if only one class occurs,
    and gives a probability of 0.5 if the training data is empty.
    """
    terms = ["1", *features]
    upper_indices = np.triu_indices(len(terms))
    gradient_exprs = [f"(y - p) * x{i}" for i in range(len(terms))]
    hessian_exprs = [f"p * (1 - p) * x{i} * x{j}" for i, j in zip(*upper_indices)]
    weights = np.zeros(len(terms))

    def build_probability_sql() -> str:
        logit = " + ".join(
            f"{literal(float(w))} * ({term})" for w, term in zip(weights, terms)
        )
        return f"(1 / (1 + exp(-({logit}))))"

    for _ in range(MAX_STEPS):
        feature_exprs = (f"{term} AS x{i}" for i, term in enumerate(terms))
        scored = train_df.selectExpr(
            *feature_exprs, f"int({label}) AS y", f"{build_probability_sql()} AS p"
        )
        sums = np.array(
            scored.selectExpr(*map(steady_sum, gradient_exprs + hessian_exprs)).first()
        )
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = sums[len(terms) :]
        step = np.linalg.solve(
            hessian + np.eye(len(terms)), sums[: len(terms)] - weights
        )
        weights += step
        if np.abs(step).max() < 0.01:
            break
    else:
        log.warning(
            "after %d steps the weights still move by %.3g",
            MAX_STEPS,
            np.abs(step).max(),
        )
    return build_probability_sql()
