"""Helpers for building monthly time series and fitting least-squares trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions import column_map, aliased_columns, over
from chandlery.functions.measures import money_total, zero_if_null, safe_divide


def build_monthly_series(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue as `actual` per series and `month`. Months without sales have no row."""
    return (
        sales.dropna(subset=list(by))
        .groupBy(*by, *aliased_columns(month="trunc(sale_date, 'month')"))
        .agg(*aliased_columns(actual=money_total("gross")))
    )


def ordered_window(by: Sequence[str], frame_bounds: str = "") -> str:
    """Return a window partitioned by series and ordered by month, with an optional row frame."""
    return over(by, "month", frame_bounds and f"ROWS BETWEEN {frame_bounds}")


def full_series_window(by: Sequence[str]) -> str:
    """Return an unbounded window per series, ordered so it shares a sort with `ordered_window`."""
    return ordered_window(by, "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")


def fill_missing_months(
    series: DataFrame, by: Sequence[str], until: str = "month"
) -> DataFrame:
    """Zero-fill the gaps in each series and any trailing months up to `until`."""
    gap_end = f"coalesce(add_months(lead(month) {ordered_window(by)}, -1), {until})"
    return (
        series.selectExpr("*", f"{gap_end} AS gap_end")
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(gap_end, month)))) AS step"
        )
        .select(
            *by,
            *aliased_columns(
                month="add_months(month, step)", actual="if(step = 0, actual, 0)"
            ),
        )
    )


def with_positions(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each month's zero-based `position`, the series length `n` and its sum `series_total`."""
    return series.selectExpr(
        "*",
        f"row_number() {ordered_window(by)} - 1 AS position",
        f"int(count(*) {full_series_window(by)}) AS n",
        f"sum(actual) {full_series_window(by)} AS series_total",
    )


def least_squares_slope(weighted_sum: str) -> str:
    """Return the least-squares slope of `n` values, given sum((2 * position - n + 1) * value)."""
    return zero_if_null(safe_divide(weighted_sum, "n * (pow(n, 2) - 1) / 6"))


def with_linear_fit(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add positions and each series' least-squares fit: `mean`, `slope` and `residual`.

    The sums use decimal arithmetic, so the sign of the slope is exact and a constant series has
    residuals of exactly 0.
    """
    fit_columns = column_map(
        mean=safe_divide("series_total", "n"),
        slope=least_squares_slope(
            f"sum((2 * position - n + 1) * actual) {full_series_window(by)}"
        ),
        deviation=safe_divide("actual * n - series_total", "n"),
    )
    residual = "deviation - slope * (position - (n - 1) / 2) AS residual"
    return with_positions(series, by).withColumns(fit_columns).selectExpr("*", residual)


def trend_value_at(position: str = "position") -> str:
    """Evaluate the trend fitted by `with_linear_fit` at the given position."""
    return f"(mean + slope * ({position} - (n - 1) / 2))"


def with_future_months(series: DataFrame, horizon: int) -> DataFrame:
    """Extend each series by `horizon` months. Requires the columns from `with_positions`.

    `ahead` is the number of months after the last observation, or 0 for observed months. Future
    rows have a null `actual` and copy their remaining values from the last observed row.
    """
    if horizon < 0:
        raise ValueError(f"the horizon cannot be negative: {horizon}")
    ahead_expr = f"explode(sequence(0, if(position = n - 1, {horizon}, 0))) AS ahead"
    return series.selectExpr("*", ahead_expr).withColumns(
        column_map(
            month="add_months(month, ahead)",
            position="position + ahead",
            actual="if(ahead = 0, actual, NULL)",
        )
    )
