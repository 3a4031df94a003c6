"""Monetary expressions. Amounts are decimals, rounded half away from zero and null on overflow."""

MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"


def to_money(value: str) -> str:
    """Round to cents. Doubles use their decimal representation, so 2.675 becomes 2.68."""
    return f"try_cast({value} AS {MONEY})"


def to_money_total(value: str) -> str:
    """Round to cents, using the wider decimal type for aggregated amounts."""
    return f"try_cast({value} AS {MONEY_TOTAL})"


def margin_pct(profit: str, revenue: str) -> str:
    """Compute profit as a percentage of revenue, to two decimal places; null if revenue is 0.

    Spark keeps 17 decimal places of this quotient, enough to round correctly for any two amounts.
    """
    return to_money(f"try_divide(({profit}) * 100, {revenue})")


def total_margin_pct(profit: str, revenue: str) -> str:
    """Compute `margin_pct` for aggregated amounts, where Spark's division keeps too few decimals.

    Subtracting the remainder first truncates the percentage to exactly three decimal places.
    """
    scaled_profit = f"({profit}) * 100000"
    return to_money_total(
        f"try_divide({scaled_profit} - try_mod({scaled_profit}, {revenue}), {revenue}) / 1000"
    )
