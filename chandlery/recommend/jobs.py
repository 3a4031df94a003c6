"""Product recommendation jobs. `source` contains the bronze tables or the built layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.customers import customer_frequency
from chandlery.layers.model import Layers
from chandlery.recommend import (
    baskets,
    collaborative,
    kits,
    popularity,
    profiles,
    related,
    resellers,
)
from chandlery.recommend.purchases import Purchases
from chandlery.recommend.similar import NeighbourSearch
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table
from chandlery.warehouse.lines import filter_completed
from chandlery.warehouse.model import WarehouseModel

RECOMMENDATION_REPORT = Table("recommendation_report")
PERSONAL_LISTS = Table("personal_recommendations")


def recommendation_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    length: int = 10,
    min_customers: int = 2,
) -> DataFrame:
    """Write the report of top products by revenue and top pairs by common buyers."""
    report_df = baskets.recommendation_report(
        Layers(spark, source).sales, length, min_customers
    )
    return Lake(spark, target).write(RECOMMENDATION_REPORT, report_df)


def popular_products(
    spark: SparkSession,
    source: str,
    criteria: Sequence[str] = tuple(popularity.POPULARITY_CRITERIA),
    length: int = 10,
) -> DataFrame:
    """List the top products by revenue ('receita'), units ('volume') and sales ('frequencia')."""
    return popularity.popular_products(Layers(spark, source).sales, criteria, length)


def popularity_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all catalogue products that have sales by units sold."""
    layers = Layers(spark, source)
    return popularity.popularity_ranking(layers.sales, layers.catalogue)


def related_in_category(spark: SparkSession, source: str, length: int = 5) -> DataFrame:
    """For each product with sales, recommend the best-sellers in its category."""
    layers = Layers(spark, source)
    return popularity.related_in_category(layers.sales, layers.catalogue, length)


def related_products(
    spark: SparkSession,
    source: str,
    length: int = 5,
    min_customers: int = 1,
    product_id: int | None = None,
) -> DataFrame:
    """Find the top co-purchased products for every product, or only for `product_id`."""
    purchases = Purchases(Layers(spark, source).sales).rows("n_sales")
    if product_id is None:
        return related.related_products(purchases, length, min_customers)
    return related.related_products_for(purchases, product_id, length, min_customers)


def reactivation_offers(spark: SparkSession, source: str, length: int = 5) -> DataFrame:
    """Recommend unpurchased products to inactive customers based on their purchase history."""
    layers = Layers(spark, source)
    sales = layers.sales
    purchases, frequency = run_concurrently(
        spark,
        lambda: Purchases(sales),
        lambda: customer_frequency(sales, layers.customers),
    )
    return related.reactivation_offers(purchases.rows("n_sales"), frequency, length)


def basket_pairs(spark: SparkSession, source: str, min_customers: int = 2) -> DataFrame:
    """Find all product pairs with at least `min_customers` common buyers."""
    layers = Layers(spark, source)
    return baskets.basket_pairs(layers.sales, layers.catalogue, min_customers)


def reseller_pairs(
    spark: SparkSession,
    source: str,
    min_products: int = resellers.MIN_RESELLER_PRODUCTS,
    min_resellers: int = 2,
) -> DataFrame:
    """Find product pairs co-purchased by resellers, as candidates for wholesale packs."""
    purchases = Purchases(Layers(spark, source).sales).rows()
    return resellers.reseller_pairs(purchases, min_products, min_resellers)


def cooccurrence_matrix(
    spark: SparkSession, source: str, size: int = 10, wide: bool = False
) -> DataFrame:
    """Count common buyers among the top products, in long format or pivoted if `wide`."""
    build_matrix = baskets.cooccurrence_pivot if wide else baskets.cooccurrence_cells
    return build_matrix(Layers(spark, source).sales, size)


def product_families(
    spark: SparkSession, source: str, min_customers: int = 2, min_overlap: float = 0.2
) -> DataFrame:
    """Cluster products into families by the Jaccard similarity of their buyer sets."""
    return baskets.product_families(
        Layers(spark, source).sales, min_customers, min_overlap
    )


def frequent_kits(
    spark: SparkSession,
    source: str,
    min_customers: int = kits.SupportThreshold.customers,
    min_share: float = kits.SupportThreshold.share,
    max_size: int = kits.MAX_KIT_SIZE,
) -> DataFrame:
    """Find frequent itemsets as candidates for product kits."""
    purchases = Purchases(Layers(spark, source).sales)
    return kits.frequent_kits(
        purchases, kits.SupportThreshold(min_customers, min_share), max_size
    )


def association_rules(
    spark: SparkSession,
    source: str,
    min_customers: int = kits.SupportThreshold.customers,
    min_share: float = kits.SupportThreshold.share,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Derive association rules for cross-selling, with confidence and lift."""
    purchases = Purchases(Layers(spark, source).sales)
    return kits.association_rules(
        purchases, kits.SupportThreshold(min_customers, min_share), min_confidence
    )


def similar_customers(
    spark: SparkSession, source: str, length: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Find each customer's nearest neighbours by purchase similarity."""
    purchases = Purchases(Layers(spark, source).sales)
    return NeighbourSearch(length, min_similarity).run(purchases.rows())


def collaborative_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    length: int = 10,
    hold_out_days: int = collaborative.HOLD_OUT_DAYS,
) -> DataFrame:
    """Write personalized recommendations and report holdout hit rates against the best-sellers.

    Set `hold_out_days` to 0 to train on all sales, for production rather than evaluation.
    """
    train_sales, holdout_sales = collaborative.split_by_time(
        Layers(spark, source).sales, hold_out_days
    )
    recommender = collaborative.Recommender(train_sales, length)
    lake = Lake(spark, target)
    recommendations = lake.write(PERSONAL_LISTS, recommender.personal_lists())
    lake.report(
        PERSONAL_LISTS,
        recommender.hit_rates(recommendations, holdout_sales).first().asDict(),
    )
    return recommendations


def profile_recommendations(
    spark: SparkSession, source: str, length: int = 10
) -> DataFrame:
    """Recommend to each customer the most popular unpurchased products in their segment and state.

    Segments exist only in the ERP data, so `source` must contain the ERP exports or the warehouse.
    """
    warehouse = WarehouseModel(spark, source)
    order_lines = filter_completed(warehouse.lines)
    return profiles.profile_recommendations(
        order_lines, warehouse.customers, warehouse.products, length
    )
