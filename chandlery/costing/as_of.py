"""As-of join of each sale to the import price in effect on its date.

This is an equi-join of sales with price periods plus a date range filter, which avoids the skew of
a window sorting all of a best-seller's sales in one task. Long price histories are bucketed by
month, with the bucket in the join key, so no sale is compared with more than a few dozen periods.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.dates import month_index
from chandlery.functions.money import to_money
from chandlery.layers.silver import EXCHANGE_RATE, usd_to_brl, valid_price_entries
from chandlery.operators.dedup import first_per_key
from chandlery.operators.joins import lookup

_IS_LONG_HISTORY = "size(history) > 32"


def cost_as_of_sale(
    sales: DataFrame, cost_records: DataFrame, exchange_rate: Decimal = EXCHANGE_RATE
) -> DataFrame:
    """Return each sale's cost and profit as of its date, and the profit shift vs. the latest price."""
    histories = _get_price_histories(cost_records)
    long_histories = histories.filter(_IS_LONG_HISTORY).selectExpr(
        "product_id", f"{month_index('try_element_at(history, -1).day')} AS last_month"
    )
    bucket = f"if(last_month IS NULL, 0, least({month_index('sale_date')}, last_month)) AS part"
    sales = lookup(sales, long_histories, "product_id").selectExpr("*", bucket)
    join_condition = F.expr(
        "product_id = priced_id AND part = priced_part"
        " AND sale_date >= price_date AND (next_date IS NULL OR sale_date < next_date)"
    )
    return (
        lookup(sales, _build_price_periods(histories, exchange_rate), join_condition)
        .selectExpr("*", f"{to_money('quantity * unit_cost_brl')} AS cost")
        .selectExpr(
            "sale_id",
            "product_id",
            "sale_date",
            "price_date",
            "unit_cost_brl",
            "cost",
            f"{to_money('gross - cost')} AS profit",
            f"{to_money('quantity * latest_cost - cost')} AS profit_shift",
        )
    )


def _get_price_histories(cost_records: DataFrame) -> DataFrame:
    """Return the dated prices from each product's first record, sorted oldest first."""
    dated_entries = f"filter({valid_price_entries('historic_data')}, entry -> entry.day IS NOT NULL)"
    histories = cost_records.selectExpr(
        "product_id", "row_no", f"sort_array({dated_entries}) AS history"
    )
    return first_per_key(histories, "product_id", "row_no")


def _build_price_periods(histories: DataFrame, exchange_rate: Decimal) -> DataFrame:
    """Build price periods valid from `price_date` until `next_date`, keeping the last price per day.

    Periods of a long history are replicated to each month bucket they overlap; others use bucket 0.
    """
    first_month = month_index("price_date")
    last_month = month_index("coalesce(next_date, price_date)")
    buckets = f"if(is_long, sequence({first_month}, {last_month}), array(0))"
    latest_cost = usd_to_brl("try_element_at(history, -1).usd", exchange_rate)
    return (
        histories.selectExpr(
            "*", f"{latest_cost} AS latest_cost", "posexplode(history) AS (i, entry)"
        )
        .selectExpr(
            "product_id AS priced_id",
            "entry.day AS price_date",
            "get(history, i + 1).day AS next_date",
            f"{usd_to_brl('entry.usd', exchange_rate)} AS unit_cost_brl",
            "latest_cost",
            f"{_IS_LONG_HISTORY} AS is_long",
        )
        .filter("NOT price_date <=> next_date")
        .selectExpr("*", f"explode({buckets}) AS priced_part")
    )
