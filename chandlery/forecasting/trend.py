"""Moving average and linear trend forecasts, with fit metrics and backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.forecasting.series import (
    ordered_window,
    trend_value_at,
    least_squares_slope,
    with_future_months,
    with_linear_fit,
    with_positions,
)
from chandlery.functions import literal, aliased_columns
from chandlery.functions.measures import mean, only_if, percent, safe_divide
from chandlery.operators.reshape import explode_variants

# Report labels for row kinds and trend directions.
OBSERVED, FORECAST = "historico", "previsao"
RISING, FALLING = "crescimento", "queda"

MOVING_AVERAGE_WINDOW = 3
MOVING_AVERAGE_HORIZON = 3
TREND_HORIZON = 6

# Half the width of the uncertainty band, in standard deviations of the residuals.
BAND_WIDTH = 1.5

_ROW_KIND_EXPR = f"if(ahead = 0, {literal(OBSERVED)}, {literal(FORECAST)})"


def _check_positive(**month_counts: int) -> None:
    for name, value in month_counts.items():
        if value < 1:
            raise ValueError(f"{name} must be at least one month, not {value}")


def moving_average(
    series: DataFrame,
    by: Sequence[str] = (),
    window: int = MOVING_AVERAGE_WINDOW,
    horizon: int = MOVING_AVERAGE_HORIZON,
) -> DataFrame:
    """Smooth each series over `window` observed months and use the last average as the forecast."""
    _check_positive(window=window)
    rolling_window = ordered_window(by, f"{window - 1} PRECEDING AND CURRENT ROW")
    average = safe_divide(f"sum(actual) {rolling_window}", f"count(*) {rolling_window}")
    smoothed_df = with_positions(series, by).selectExpr("*", f"{average} AS average")
    return with_future_months(smoothed_df, horizon).select(
        *by,
        "month",
        *aliased_columns(
            kind=_ROW_KIND_EXPR,
            actual="actual",
            moving_average=only_if(
                f"ahead = 0 AND position >= {window - 1}", "average"
            ),
            partial_average=only_if("ahead = 0", "average"),
            forecast=only_if("ahead > 0", "average"),
        ),
    )


def compute_linear_trend(
    series: DataFrame, by: Sequence[str] = (), horizon: int = TREND_HORIZON
) -> DataFrame:
    """Return each series' least-squares trend for its observed and `horizon` future months."""
    extended_df = with_future_months(with_linear_fit(series, by), horizon)
    return extended_df.select(
        *by,
        "month",
        *aliased_columns(kind=_ROW_KIND_EXPR, actual="actual", fitted=trend_value_at()),
    )


def _fit_series(
    series: DataFrame, by: Sequence[str], window: int = MOVING_AVERAGE_WINDOW
) -> DataFrame:
    """Return one row per series with its trend coefficients, fit metrics and recent mean."""
    residual_sum_squares = "sum(residual * residual)"
    total_sum_squares = "sum(deviation * deviation)"
    aggregates = aliased_columns(
        last_month="max(month)",
        recent_mean=mean(only_if(f"position >= n - {window}", "actual")),
        std=f"sqrt(try_divide({total_sum_squares}, n - 1))",
        mae="avg(abs(residual))",
        rmse=f"sqrt({residual_sum_squares} / n)",
        r2=f"coalesce(1 - try_divide({residual_sum_squares}, {total_sum_squares}), 1)",
    )
    return (
        with_linear_fit(series, by).groupBy(*by, "n", "mean", "slope").agg(*aggregates)
    )


def _project_trend(fits: DataFrame, horizon: str) -> DataFrame:
    """Return one row per fit and future `month`, with the extrapolated value as `trend`."""
    return fits.selectExpr("*", f"explode(sequence(1, {horizon})) AS ahead").selectExpr(
        "*",
        "add_months(last_month, ahead) AS month",
        f"{trend_value_at('n - 1 + ahead')} AS trend",
    )


def compute_model_metrics(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each series' level, volatility, trend direction and goodness of fit."""
    return _fit_series(series, by).select(
        *by,
        *aliased_columns(
            n_months="n",
            mean="mean",
            last3_mean="recent_mean",
            std="std",
            cv_pct=percent("std", "mean"),
            slope="slope",
            intercept=trend_value_at("0"),
            mae="mae",
            rmse="rmse",
            r2="r2",
            direction=f"if(slope > 0, {literal(RISING)}, {literal(FALLING)})",
        ),
    )


def compute_trend_band(
    series: DataFrame,
    by: Sequence[str] = (),
    horizon: int = TREND_HORIZON,
    width: float = BAND_WIDTH,
) -> DataFrame:
    """Forecast each series' trend with an uncertainty band whose lower bound is clipped at 0."""
    _check_positive(horizon=horizon)
    half_width = f"rmse * {literal(width)}"
    band_columns = aliased_columns(
        forecast="trend",
        lower_bound=f"greatest(trend - {half_width}, 0)",
        upper_bound=f"trend + {half_width}",
    )
    return _project_trend(_fit_series(series, by), literal(horizon)).select(
        *by, "month", *band_columns
    )


def combine_forecasts(
    series: DataFrame,
    by: Sequence[str] = (),
    window: int = MOVING_AVERAGE_WINDOW,
    average_horizon: int = MOVING_AVERAGE_HORIZON,
    trend_horizon: int = TREND_HORIZON,
) -> DataFrame:
    """Return forecasts per `model` and future month; linear model rows include fit metrics."""
    _check_positive(
        window=window, average_horizon=average_horizon, trend_horizon=trend_horizon
    )
    models = explode_variants(
        [
            {"model": "'moving_average'", "horizon": literal(average_horizon)},
            {"model": "'linear'", "horizon": literal(trend_horizon)},
        ]
    )
    fit_metrics = {
        name: only_if("model = 'linear'", name) for name in ("slope", "mae", "r2")
    }
    return _project_trend(
        _fit_series(series, by, window).selectExpr("*", models), "horizon"
    ).select(
        *by,
        "model",
        "month",
        *aliased_columns(
            forecast="if(model = 'linear', trend, recent_mean)", **fit_metrics
        ),
    )


def backtest(
    series: DataFrame, by: Sequence[str] = (), window: int = MOVING_AVERAGE_WINDOW
) -> DataFrame:
    """Compute both models' MAE and bias using one-step-ahead, walk-forward validation."""
    _check_positive(window=window)
    expanding_window = ordered_window(by, "UNBOUNDED PRECEDING AND 1 PRECEDING")
    rolling_window = ordered_window(by, f"{window} PRECEDING AND 1 PRECEDING")
    # A month's zero-based position equals `n`, the number of prior observations.
    prior_sums_df = series.selectExpr(
        "*", f"row_number() {ordered_window(by)} - 1 AS n"
    ).selectExpr(
        "*",
        f"sum(actual) {rolling_window} AS recent",
        f"sum(actual) {expanding_window} AS plain",
        f"sum(n * actual) {expanding_window} AS weighted",
    )
    slope = least_squares_slope("2 * weighted - (n - 1) * plain")
    average_error = f"double(recent) / {window} - actual"
    linear_error = f"double(plain) / n + {slope} * (n + 1) / 2 - actual"
    error_metrics = aliased_columns(
        n_tests="int(count(*))",
        average_mae=f"avg(abs({average_error}))",
        linear_mae=f"avg(abs({linear_error}))",
        average_bias=f"avg({average_error})",
        linear_bias=f"avg({linear_error})",
    )
    return (
        prior_sums_df.filter(f"n >= {window}")
        .groupBy(*by)
        .agg(*error_metrics)
        .filter("n_tests > 0")
    )
