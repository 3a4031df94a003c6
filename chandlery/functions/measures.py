"""Aggregate and ratio expressions shared by reports."""

from fractions import Fraction

from chandlery.functions import over
from chandlery.functions.money import MONEY_TOTAL


def zero_if_null(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def only_if(condition: str, value: str) -> str:
    """Return the value if the condition is true, otherwise null, which aggregates ignore."""
    return f"if({condition}, {value}, NULL)"


def total(value: str) -> str:
    """Sum the values, returning 0 for empty or all-null input."""
    return zero_if_null(f"sum({value})")


def steady_sum(value: str) -> str:
    """Sum doubles as decimals so the `total` is deterministic regardless of row order."""
    return f"double({total(f'CAST({value} AS decimal(38, 16))')})"


def money_total(value: str) -> str:
    """Sum monetary amounts and cast the `total` to the decimal type shared by all reports."""
    return f"CAST({total(value)} AS {MONEY_TOTAL})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding; return null if the denominator is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage; return null if the denominator is 0."""
    return f"({safe_divide(numerator, denominator)} * 100)"


def percent_change(value: str, previous: str) -> str:
    """Compute the percentage change from `previous` to `value`."""
    return percent(f"{value} - ({previous})", previous)


def percent_of_total(value: str, *within: str) -> str:
    """Compute a group's percentage of the total. Uses a window, so group count must be bounded."""
    return percent(value, f"sum({value}) {over(within)}")


def meets_min_share(count: str, total_count: str, min_share: float | Fraction) -> str:
    """Check that `count` is at least `min_share` of `total_count`, using integer arithmetic."""
    threshold = Fraction(min_share).limit_denominator(10_000_000)
    return f"(bigint({count}) * {threshold.denominator} >= bigint({total_count}) * {threshold.numerator})"


def mean(value: str) -> str:
    """Compute the unrounded mean of non-null values; `avg` would limit decimals to six places."""
    return safe_divide(f"sum({value})", f"count({value})")


# Standard aggregates over sales fact rows, used by most reports.
SALES_AGGREGATES = {
    "net": money_total("net"),
    "profit": money_total("profit"),
    "quantity": total("quantity"),
    "n_sales": "count(*)",
}
