"""Market basket analysis: product pairs, a summary report, a co-occurrence matrix and families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, aliased_columns
from chandlery.functions.measures import money_total, percent, meets_min_share, total
from chandlery.operators.components import connected_components
from chandlery.operators.joins import lookup
from chandlery.operators.ranking import top_k
from chandlery.operators.reshape import union_all
from chandlery.recommend.pairs import (
    BLOCK,
    PAIR,
    both_ways,
    count_pairs,
    count_pairs_among,
    with_both_ends,
)
from chandlery.recommend.purchases import Purchases
from chandlery.sources.scratch import materialize


def basket_pairs(
    sales: DataFrame, catalogue: DataFrame, min_customers: int = 2
) -> DataFrame:
    """Return product pairs with at least `min_customers` common buyers, with names and support."""
    purchases = Purchases(sales)
    pairs = count_pairs(purchases.rows(), min_customers)
    pairs = with_both_ends(
        pairs, catalogue.select("product_id", "product_name"), "name_{side}"
    )
    return _with_support(pairs, purchases).select(
        *PAIR, "name_a", "name_b", "common_customers", "support_pct"
    )


def _with_support(pairs: DataFrame, purchases: Purchases) -> DataFrame:
    total_customers = purchases.cells.selectExpr("count(DISTINCT customer_id)").scalar()
    support = column_map(support_pct=percent("common_customers", "everyone"))
    return pairs.withColumn("everyone", total_customers).withColumns(support)


def top_pairs(
    purchases: DataFrame, products: DataFrame, length: int, min_customers: int
) -> DataFrame:
    """Return the pairs with the most common buyers; `products` must have `n_customers`.

    Counting pairs among a few best-sellers gives a lower bound on the buyers a top pair needs.
    Products with fewer buyers cannot be in a top pair, which prunes nearly all of them.
    """
    order_by = [F.desc("common_customers"), *PAIR]
    top_products = products.orderBy(F.desc("n_customers"), "product_id").take(BLOCK + 1)
    seed_ids = [row.product_id for row in top_products[: min(2 * length, BLOCK)]]
    seed_pairs = (
        count_pairs_among(purchases, seed_ids, min_customers)
        .orderBy(*order_by)
        .take(length)
    )
    lower_bound = (
        seed_pairs[-1].common_customers
        if len(seed_pairs) == length > 0
        else min_customers
    )

    candidate_ids = [
        row.product_id for row in top_products if row.n_customers >= lower_bound
    ]
    if len(candidate_ids) <= BLOCK:
        return top_k(
            count_pairs_among(purchases, candidate_ids, lower_bound), length, order_by
        )
    candidates = products.filter(f"n_customers >= {lower_bound}")
    pair_counts = count_pairs(
        lookup(purchases, candidates, "product_id", "left_semi"), lower_bound
    )
    return top_k(pair_counts, length, order_by)


def recommendation_report(
    sales: DataFrame, length: int = 10, min_customers: int = 2
) -> DataFrame:
    """Return the top products by revenue ('popular') and top pairs by common buyers ('pair')."""
    purchases = Purchases(sales, net="sum(gross)")
    products = materialize(
        purchases.cells.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*aliased_columns(n_customers="count(customer_id)", net=money_total("net")))
    )
    top_products = top_k(products, length, [F.desc("net"), "product_id"]).withColumns(
        column_map(section="'popular'", product_a="product_id")
    )
    pairs = top_pairs(purchases.rows(), products, length, min_customers)
    pairs = _with_support(pairs, purchases).withColumns(
        column_map(section="'pair'", n_customers="common_customers")
    )
    return union_all([top_products, pairs]).select(
        "section", "rank", *PAIR, "n_customers", "net", "support_pct"
    )


def cooccurrence_cells(sales: DataFrame, size: int = 10) -> DataFrame:
    """Return the co-occurrence matrix of the top `size` products by sale count, in long format.

    Each cell counts the customers with a positive quantity of both products, net of returns.
    The diagonal is 0.
    """
    purchases = Purchases(sales, quantity=total("quantity"))
    product_sales = purchases.cells.filter("product_id IS NOT NULL").groupBy(
        "product_id"
    )
    product_sales = product_sales.agg(*aliased_columns(n_sales="sum(n_sales)"))
    top_products = materialize(
        top_k(product_sales, size, [F.desc("n_sales"), "product_id"])
    )
    net_purchases = purchases.rows("quantity").filter("quantity > 0").drop("quantity")
    pair_counts = both_ways(
        count_pairs(net_purchases.join(top_products, "product_id", "left_semi"), 1)
    )
    return (
        top_products.withColumn(
            "heads",
            top_products.selectExpr("collect_list((product_id, rank))").scalar(),
        )
        .selectExpr("product_id", "rank", "inline(heads) AS (related_id, rank_b)")
        .join(pair_counts, ["product_id", "related_id"], "left")
        .selectExpr(
            "product_id AS product_a",
            "related_id AS product_b",
            "rank AS rank_a",
            "rank_b",
            "coalesce(common_customers, 0) AS common_customers",
        )
    )


def cooccurrence_pivot(sales: DataFrame, size: int = 10) -> DataFrame:
    """Pivot `cooccurrence_cells` to one row and one column per product."""
    cells = materialize(cooccurrence_cells(sales, size))
    return (
        cells.groupBy("product_a", "rank_a").pivot("product_b").sum("common_customers")
    )


def product_families(
    sales: DataFrame, min_customers: int = 2, min_overlap: float = 0.2
) -> DataFrame:
    """Assign each purchased product to a family: its connected component in the co-purchase graph.

    Two products share an edge if at least `min_customers` bought both and the Jaccard similarity
    of their buyer sets is at least `min_overlap`.
    """
    purchases = Purchases(sales).rows()
    buyer_counts = purchases.groupBy("product_id").count()
    pairs = with_both_ends(
        count_pairs(purchases, min_customers), buyer_counts, "buyers_{side}"
    )
    meets_overlap = meets_min_share(
        "common_customers", "buyers_a + buyers_b - common_customers", min_overlap
    )
    edges = materialize(pairs.filter(meets_overlap).select(*PAIR))
    endpoints = edges.selectExpr("explode(array(product_a, product_b)) AS node")
    components = connected_components(edges).join(
        endpoints.groupBy("node").count(), "node"
    )
    return (
        buyer_counts.select("product_id")
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(component, product_id) AS family_id",
            "coalesce(size, 1) AS family_size",
            "coalesce(count, 0) AS n_links",
        )
    )
