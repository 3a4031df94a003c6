"""Seasonal decomposition and forecasting of monthly series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.forecasting.series import (
    ordered_window,
    trend_value_at,
    full_series_window,
    with_future_months,
    with_linear_fit,
    with_positions,
    fill_missing_months,
)
from chandlery.functions import literal, aliased_columns, over
from chandlery.functions.measures import money_total, only_if, zero_if_null, safe_divide
from chandlery.sources.scratch import materialize

TEST_MONTHS = 6

# Per-month exponential decay factors, applied over the full history. MONTHLY_DECAY weights each
# series' share; COMPANY_DECAY weights the company-wide trend and seasonality.
MONTHLY_DECAY = 0.9
COMPANY_DECAY = 0.98


def decompose(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply classical additive decomposition into `trend`, `seasonal` and `remainder`.

    The trend is the centred 12-month moving average. Seasonal effects sum to 0 over a year and
    are null for series shorter than two full years.
    """
    inner_window = ordered_window(by, "5 PRECEDING AND 5 FOLLOWING")
    outer_window = ordered_window(by, "6 PRECEDING AND 6 FOLLOWING")
    centred_average = (
        f"double(sum(actual) {inner_window} + sum(actual) {outer_window}) / 24"
    )
    series_window = full_series_window(by)
    mean_effect = f"avg(if(place <= 12, effect, NULL)) {series_window}"
    seasonal = only_if(f"count(*) {series_window} >= 24", f"effect - {mean_effect}")
    return (
        fill_missing_months(series, by)
        .selectExpr(
            "*",
            f"if(count(*) {outer_window} = 13, {centred_average}, NULL) AS trend",
            f"row_number() {ordered_window(by)} AS place",
            "month(month) AS month_of_year",
        )
        .selectExpr(
            "*", f"avg(actual - trend) {over([*by, 'month_of_year'])} AS effect"
        )
        .select(*by, "month", "actual", "trend", *aliased_columns(seasonal=seasonal))
        .selectExpr("*", "actual - trend - seasonal AS remainder")
    )


def seasonal_forecast(history: DataFrame, by: Sequence[str], horizon: int) -> DataFrame:
    """Forecast `horizon` months. All series must have no gaps and end in the same month.

    A single series is too noisy to estimate seasonality, so the trend and month-of-year factors
    are fitted on the sum of all series. Each series' `forecast` is that curve multiplied by the
    series' recency-weighted share of it. `baseline` is the series' own linear trend.
    """
    decay = f"pow({literal(MONTHLY_DECAY)}, n - 1 - position)"
    weight = only_if("actual IS NOT NULL AND curve IS NOT NULL", decay)
    series_window = full_series_window(by)
    share = safe_divide(
        f"sum({weight} * actual) {series_window}",
        f"sum({weight} * curve) {series_window}",
    )
    return (
        with_future_months(with_linear_fit(history, by), horizon)
        # Safe to broadcast: the curve has one row per training or forecast month.
        .join(F.broadcast(compute_company_curve(history, horizon)), "month", "left")
        .selectExpr(
            "*",
            f"{trend_value_at()} AS baseline",
            f"greatest({share} * curve, 0) AS forecast",
        )
        .filter("ahead > 0")
        .select(*by, "month", "baseline", "forecast")
    )


def compute_company_curve(history: DataFrame, horizon: int) -> DataFrame:
    """Return the company-wide trend times its seasonal factors, for observed and future months."""
    company_series = history.groupBy("month").agg(
        *aliased_columns(actual=money_total("actual"))
    )
    weight = f"pow({literal(COMPANY_DECAY)}, n - 1 - position) AS weight"

    def weighted_mean(value: str) -> str:
        return f"(sum(weight * {value}) {full_series_window(())} / sum(weight) {full_series_window(())})"

    slope = safe_divide(
        weighted_mean("(position - middle) * actual"),
        weighted_mean("pow(position - middle, 2)"),
    )
    fitted_df = (
        with_positions(company_series, ())
        .selectExpr("*", weight)
        .selectExpr(
            "*",
            f"{weighted_mean('position')} AS middle",
            f"{weighted_mean('actual')} AS level",
        )
        .selectExpr("*", f"{zero_if_null(slope)} AS slope")
    )
    trend_value = "greatest(level + slope * (position - middle), 0)"
    month_of_year_window = "OVER (PARTITION BY month(month))"
    expected_total = (
        f"sum(if(ahead = 0, weight * {trend_value}, 0)) {month_of_year_window}"
    )
    seasonal_factor = safe_divide(
        f"sum(weight * actual) {month_of_year_window}", expected_total
    )
    extended_df = with_future_months(fitted_df, horizon)
    return extended_df.selectExpr(
        "month", f"{trend_value} * coalesce({seasonal_factor}, 1) AS curve"
    )


def evaluate_holdout(
    series: DataFrame, by: Sequence[str], months: int = TEST_MONTHS
) -> DataFrame:
    """Forecast the last `months` months from the earlier data and join the actual values."""
    series = materialize(series)
    cutoff = series.selectExpr(f"add_months(max(month), -{months})").scalar()
    train_df = series.withColumn("cutoff", cutoff).filter("month <= cutoff")
    return (
        seasonal_forecast(fill_missing_months(train_df, by, until="cutoff"), by, months)
        .join(series, [*by, "month"], "left")
        .select(
            *by,
            "month",
            *aliased_columns(actual="coalesce(actual, 0)"),
            "baseline",
            "forecast",
        )
    )
