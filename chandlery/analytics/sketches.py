"""Approximate aggregates from fixed-size sketches, for data too large to aggregate exactly."""

from pyspark.sql import DataFrame

from chandlery.functions import dates, literal_list, aliased_columns
from chandlery.operators.joins import lookup
from chandlery.operators.statistics import QUARTILES

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def buyer_sketches(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the exact sales count and a HyperLogLog sketch of buyers per category and month."""
    categories = catalogue.select("product_id", "category")
    return (
        lookup(
            sales.filter("customer_id IS NOT NULL"), categories, "product_id", "inner"
        )
        .groupBy("category", *aliased_columns(month="trunc(sale_date, 'month')"))
        .agg(
            *aliased_columns(
                n_sales="count(*)", buyers=f"hll_sketch_agg(customer_id, {SKETCH_BITS})"
            )
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct buyers per category for each month, year and 'all'."""
    periods = f"array({dates.year_month('month')}, string(year(month)), 'all')"
    estimate = "hll_sketch_estimate(hll_union_agg(buyers))"
    return (
        sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("category", "period")
        .agg(*aliased_columns(n_sales="sum(n_sales)", n_customers=estimate))
    )


def estimate_ticket_quantiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quartiles of sale amounts per state and year."""
    states = customers.select("customer_id", "state")
    probabilities = f"array({literal_list(QUARTILES.values())})"
    estimates = f"percentile_approx(gross, {probabilities}, {QUANTILE_ACCURACY})"
    quartiles = {name: f"{estimates}[{index}]" for index, name in enumerate(QUARTILES)}
    metrics = aliased_columns(
        n_sales="count(gross)", minimum="min(gross)", **quartiles, maximum="max(gross)"
    )
    return (
        lookup(sales, states, "customer_id", "inner")
        .groupBy("state", "year")
        .agg(*metrics)
        .filter("n_sales > 0")
    )
