"""Item-to-item recommendations ('customers also bought') and reactivation offers built on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import aliased_columns
from chandlery.operators.joins import lookup
from chandlery.operators.ranking import top_k
from chandlery.recommend.pairs import both_ways, count_pairs
from chandlery.recommend.purchases import PURCHASE
from chandlery.sources.scratch import materialize

_PAIR_KEY = ["product_id", "related_id"]


def _select_top_related(candidates: DataFrame, length: int) -> DataFrame:
    order_by = [F.desc("common_customers"), "related_id"]
    return top_k(candidates, length, order_by, by=["product_id"]).select(
        "product_id", "rank", "related_id", "common_customers", "times_bought"
    )


def related_products(
    purchases: DataFrame, length: int = 5, min_customers: int = 1
) -> DataFrame:
    """Return each product's top co-purchased products and how often its buyers bought them.

    `purchases` must have `n_sales`. Most pairs have a single buyer, so these are generated only
    to pad the results of products with fewer than `length` multi-buyer pairs.
    """
    sale_counts = {"times_a": "a.n_sales", "times_b": "b.n_sales"}
    pairs = count_pairs(purchases, max(min_customers, 2), **sale_counts)
    top_related = _select_top_related(
        both_ways(pairs, times_bought=tuple(sale_counts)), length
    )
    if min_customers > 1:
        return top_related
    top_related = materialize(top_related)
    complete_products = top_related.filter(f"rank = {length}")
    # Ties between single-buyer pairs are broken by ID, so only a basket's lowest IDs can qualify.
    lowest_id_purchases = top_k(
        purchases, length + 1, ["product_id"], by=["customer_id"]
    ).selectExpr("customer_id", "product_id AS related_id", "n_sales AS times_bought")
    single_buyer_pairs = (
        lookup(
            lookup(purchases, complete_products, "product_id", "left_anti"),
            lowest_id_purchases,
            "customer_id",
            "inner",
        )
        .filter("product_id <> related_id")
        .join(top_related, _PAIR_KEY, "left_anti")
        .selectExpr(*_PAIR_KEY, "1L AS common_customers", "times_bought")
    )
    return _select_top_related(
        top_related.drop("rank").unionByName(single_buyer_pairs), length
    )


def related_products_for(
    purchases: DataFrame, product_id: int, length: int = 5, min_customers: int = 1
) -> DataFrame:
    """Return the `related_products` rows for one product without counting any other pairs."""
    is_target = F.col("product_id") == product_id
    buyers = purchases.filter(is_target).select(*PURCHASE)
    other_purchases = purchases.filter(~is_target).withColumnRenamed(
        "product_id", "related_id"
    )
    candidates = (
        lookup(other_purchases, buyers, "customer_id", "inner")
        .groupBy(*_PAIR_KEY)
        .agg(*aliased_columns(common_customers="count(*)", times_bought="sum(n_sales)"))
    )
    return _select_top_related(
        candidates.filter(f"common_customers >= {min_customers}"), length
    )


def reactivation_offers(
    purchases: DataFrame, frequency: DataFrame, length: int = 5
) -> DataFrame:
    """For each inactive customer, return the unpurchased products most related to their basket."""
    inactive_customers = frequency.filter("inactive").select(
        "customer_id", "idle_days", "email_valid"
    )
    inactive_purchases = lookup(
        purchases, inactive_customers, "customer_id", "left_semi"
    )
    candidates = (
        lookup(
            inactive_purchases,
            materialize(related_products(purchases)),
            "product_id",
            "inner",
        )
        .groupBy("customer_id", *aliased_columns(product_id="related_id"))
        .agg(*aliased_columns(score="sum(common_customers)"))
        .join(purchases, PURCHASE, "left_anti")
    )
    return (
        top_k(candidates, length, [F.desc("score"), "product_id"], by=["customer_id"])
        .join(inactive_customers, "customer_id")
        .select(
            "customer_id", "rank", "product_id", "score", "idle_days", "email_valid"
        )
    )
