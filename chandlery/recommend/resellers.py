"""Product pairs co-purchased by resellers, as candidates for wholesale packs."""

from pyspark.sql import DataFrame

from chandlery.functions.measures import percent
from chandlery.operators.joins import lookup
from chandlery.recommend.pairs import BLOCK, PAIR, count_pairs
from chandlery.sources.scratch import materialize

# For comparison, a private boat owner buys about ten distinct products.
MIN_RESELLER_PRODUCTS = 30


def reseller_pairs(
    purchases: DataFrame,
    min_products: int = MIN_RESELLER_PRODUCTS,
    min_resellers: int = 2,
) -> DataFrame:
    """Return the pairs bought by at least `min_resellers`, with reseller count and percentage.

    A reseller is a customer with at least `min_products` distinct products. Only resellers are
    included, so the block size is reduced to count even their smaller baskets using bitmaps of
    their shared products.
    """
    basket_sizes = purchases.groupBy("customer_id").count()
    resellers = materialize(basket_sizes.filter(f"count >= {min_products}"))
    reseller_purchases = lookup(purchases, resellers, "customer_id", "left_semi")
    block_size = min(max(min_products // 2, 1), BLOCK)
    return count_pairs(reseller_purchases, min_resellers, block_size).selectExpr(
        *PAIR,
        "common_customers AS common_resellers",
        f"{percent('common_customers', str(resellers.count()))} AS resellers_pct",
    )
