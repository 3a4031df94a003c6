"""Checks that the gold fact table must pass before it is exposed to dashboards."""

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.functions.measures import mean, money_total, only_if, percent
from chandlery.operators.distinct import distinct_counts
from chandlery.operators.reshape import merge_by_keys

# Columns that must not contain nulls, keyed by the name of their null-count metric.
CRITICAL_COLUMNS = {
    "null_sale_ids": "sale_id",
    "null_customer_ids": "customer_id",
    "null_product_ids": "product_id",
    "null_net": "net",
    "null_profit": "profit",
}


def validate_fact(fact: DataFrame) -> DataFrame:
    """Return a one-row summary of null counts, coverage, totals and negative-margin sales."""
    null_counts = {
        name: f"count_if({column} IS NULL)" for name, column in CRITICAL_COLUMNS.items()
    }
    is_negative = "margin_pct < 0"
    checks = {
        "n_sales": "count(*)",
        **null_counts,
        "passed": f"{' + '.join(null_counts.values())} = 0",
    }
    coverage = {"n_customers": "customer_id", "n_products": "product_id"}
    totals = {
        "first_date": "min(sale_date)",
        "last_date": "max(sale_date)",
        "net": money_total("net"),
        "profit": money_total("profit"),
        "avg_margin_pct": mean("margin_pct"),
        "negative_sales": f"count_if({is_negative})",
        "negative_pct": percent(f"count_if({is_negative})", "count(*)"),
        "negative_net": money_total(only_if(is_negative, "net")),
        "negative_profit": money_total(only_if(is_negative, "profit")),
    }
    metrics_df = fact.agg(*aliased_columns(**checks, **totals))
    merged_df = merge_by_keys([], metrics_df, distinct_counts(fact, [], **coverage))
    return merged_df.selectExpr(*checks, *coverage, *totals)
