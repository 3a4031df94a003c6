"""Monthly unit demand forecasts per product, using one model trained across all products.

Sales of a single product are too sparse to estimate trend and seasonality, so both are fitted on
total units. A product's forecast is its recency-weighted share of that curve minus an offset,
because intermittent demand is below its mean in most months. The decay factor and offset are
tuned by grid search, using the last training months as a validation set.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.forecasting.seasonal import compute_company_curve
from chandlery.forecasting.series import fill_missing_months
from chandlery.functions import column_map, literal, aliased_columns
from chandlery.functions.measures import zero_if_null, safe_divide, steady_sum
from chandlery.sources.scratch import materialize

HORIZON = 3
DECAY_FACTORS = (0.9, 0.6, 0.8, 0.95, 1.0)
FORECAST_OFFSETS = (0.0, 0.5, 1.0)


def demand_forecast(
    sales: DataFrame, horizon: int = HORIZON, hold_out: bool = True
) -> DataFrame:
    """Return `forecast` and `baseline` units per previously sold product and forecast `month`.

    The baseline is the mean of the last `horizon` months. With `hold_out`, the final months of
    sales are excluded from training and forecast instead, and `actual` holds their units.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one month, not {horizon}")
    monthly_units = materialize(
        sales.filter("product_id IS NOT NULL")
        .groupBy("product_id", *aliased_columns(month="trunc(sale_date, 'month')"))
        .agg(*aliased_columns(units="sum(greatest(quantity, 0))"))
    )
    holdout_months = horizon if hold_out else 0
    param_grid = list(product(range(len(DECAY_FACTORS)), FORECAST_OFFSETS))
    error_exprs = (
        steady_sum(f"abs({_forecast_expr(*params)} - actual)") for params in param_grid
    )
    errors = (
        _build_forecast_features(
            monthly_units, holdout_months + horizon, horizon, DECAY_FACTORS
        )
        .selectExpr(*error_exprs)
        .first()
    )
    decay_index, offset = param_grid[errors.index(min(errors))]
    return _build_forecast_features(
        monthly_units, holdout_months, horizon, [DECAY_FACTORS[decay_index]]
    ).selectExpr(
        "product_id",
        "month",
        f"if({hold_out}, actual, NULL) AS actual",
        "baseline",
        f"{_forecast_expr(0, offset)} AS forecast",
    )


def _forecast_expr(decay_index: int, offset: float) -> str:
    share = zero_if_null(
        safe_divide(f"own[{decay_index}]", f"everyones[{decay_index}]")
    )
    return f"greatest({share} * curve - {literal(offset)}, 0)"


def _build_forecast_features(
    monthly_units: DataFrame,
    holdout_months: int,
    horizon: int,
    decay_factors: Sequence[float],
) -> DataFrame:
    """Build features per product and forecast month, as of `holdout_months` before the latest month."""
    cutoff = monthly_units.selectExpr(
        f"add_months(max(month), -{holdout_months})"
    ).scalar()
    units_with_age = monthly_units.withColumn("cutoff", cutoff).withColumns(
        column_map(age="int(months_between(cutoff, month))")
    )
    weighted_units = (
        f"if(age >= 0, units * pow({literal(decay)}, age), 0)"
        for decay in decay_factors
    )
    weighted_sums = f"array({', '.join(map(steady_sum, weighted_units))})"
    company_units = materialize(
        units_with_age.filter("age >= 0")
        .groupBy("month", "cutoff", "age")
        .agg(*aliased_columns(units="sum(units)"))
    )
    history = fill_missing_months(
        company_units.withColumnRenamed("units", "actual"), (), until="cutoff"
    )
    future_units = (
        f"sum(if(age = -{step}, units, 0))" for step in range(1, horizon + 1)
    )
    aggregates = aliased_columns(
        own=weighted_sums,
        baseline=f"sum(if(age BETWEEN 0 AND {horizon - 1}, units, 0)) / {horizon}",
        coming=f"array({', '.join(future_units)})",
        oldest="max(age)",
    )
    return (
        units_with_age.groupBy("product_id", "cutoff")
        .agg(*aggregates)
        .filter("oldest >= 0")
        .selectExpr("*", "posexplode(coming) AS (step, actual)")
        .withColumns(column_map(month="add_months(cutoff, step + 1)"))
        .withColumn("everyones", company_units.selectExpr(weighted_sums).scalar())
        # Safe to broadcast: the curve has one row per calendar month.
        .join(F.broadcast(compute_company_curve(history, horizon)), "month", "left")
    )
