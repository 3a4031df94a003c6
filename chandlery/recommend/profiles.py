"""Recommendations by customer profile (segment and state), which also cover cold starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import aliased_columns
from chandlery.operators.joins import lookup
from chandlery.operators.ranking import explode_positions, running_totals, top_k
from chandlery.operators.reshape import union_all
from chandlery.recommend.purchases import PURCHASE
from chandlery.sources.scratch import materialize

_COUNT_COLUMNS = ("profile_buyers", "segment_buyers", "all_buyers")
# Join keys for a customer's three cohorts. Wrapping them in arrays makes the join null-safe.
_COHORT_LEVELS = (
    "array(segment, state)",
    "array(segment)",
    "CAST(array() AS array<string>)",
)


def profile_recommendations(
    order_lines: DataFrame, customers: DataFrame, products: DataFrame, length: int = 10
) -> DataFrame:
    """Return each customer's unpurchased products with the most buyers in their segment and state.

    Ties are broken by buyers in the segment, then by total buyers. Products are ranked once per
    profile, per segment and overall. Excluding a customer's purchases removes at most basket-size
    products from a ranking, so only its top basket size + `length` positions are read.
    """
    customers = materialize(customers.select("customer_id", "segment", "state"))
    purchases = lookup(
        order_lines.select(*PURCHASE).distinct(), products, "product_id", "left_semi"
    )
    purchases = materialize(lookup(purchases, customers, "customer_id", "inner"))
    order_by = [*map(F.desc, _COUNT_COLUMNS), "product_id"]
    rankings = running_totals(
        _count_buyers_by_cohort(purchases), order_by, by=["circle"], place="1"
    )

    basket_sizes = purchases.groupBy("customer_id").agg(
        *aliased_columns(size="count(*)")
    )
    customer_cohorts = customers.join(basket_sizes, "customer_id", "left").selectExpr(
        "customer_id", "size", f"explode(array({', '.join(_COHORT_LEVELS)})) AS circle"
    )
    rank_positions = explode_positions(
        customer_cohorts, f"coalesce(size, 0) + {length}", "customer_id"
    )
    candidates = lookup(rank_positions, rankings, ["circle", "place"], "inner")
    # A candidate that comes only from a broader cohort either has no buyers in the narrower ones,
    # so its counts of 0 there are correct, or ranks too low in them to be recommended.
    unpurchased = (
        union_all(
            [
                candidates.select(*PURCHASE, *_COUNT_COLUMNS),
                purchases.selectExpr(*PURCHASE, "1 AS owned"),
            ]
        )
        .groupBy(*PURCHASE)
        .agg(
            *aliased_columns(
                **{name: f"max({name})" for name in (*_COUNT_COLUMNS, "owned")}
            )
        )
        .filter("owned IS NULL")
    )
    recommendations = top_k(unpurchased, length, order_by, by=["customer_id"])
    return recommendations.select("customer_id", "rank", "product_id", *_COUNT_COLUMNS)


def _count_buyers_by_cohort(purchases: DataFrame) -> DataFrame:
    """Count product buyers per cohort (`circle`) and its parents; narrower levels are set to 0."""
    profile_key, segment_key, global_key = _COHORT_LEVELS
    profile_counts = materialize(
        purchases.groupBy(
            "product_id", *aliased_columns(circle=profile_key, wider=segment_key)
        ).agg(*aliased_columns(profile_buyers="count(*)"))
    )
    global_counts = profile_counts.groupBy("product_id").agg(
        *aliased_columns(all_buyers="sum(profile_buyers)")
    )
    segment_counts = profile_counts.groupBy("product_id", "wider")
    segment_counts = segment_counts.agg(
        *aliased_columns(segment_buyers="sum(profile_buyers)")
    )
    segment_counts = lookup(segment_counts, global_counts, "product_id")
    cohort_dfs = [
        profile_counts.join(segment_counts, ["product_id", "wider"]).drop("wider"),
        segment_counts.withColumnRenamed("wider", "circle"),
        global_counts.selectExpr("*", f"{global_key} AS circle"),
    ]
    return materialize(union_all(cohort_dfs).fillna(0, _COUNT_COLUMNS))
