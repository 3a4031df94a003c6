"""Popularity-based recommendations for cold-start customers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.analytics.products import rank_products_by_criteria
from chandlery.functions import column_map, aliased_columns
from chandlery.functions.measures import money_total, percent, total
from chandlery.operators.joins import lookup
from chandlery.operators.ranking import with_global_rank, top_k
from chandlery.sources.scratch import materialize

# Maps each popularity criterion to the aggregate column it ranks by.
POPULARITY_CRITERIA = {"receita": "net", "volume": "quantity", "frequencia": "n_sales"}


def _product_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(
        *aliased_columns(
            quantity=total("quantity"),
            net=money_total("gross"),
            n_sales="count(*)",
            n_customers="count(DISTINCT customer_id)",
        )
    )


def popular_products(
    sales: DataFrame, criteria: Iterable[str] = POPULARITY_CRITERIA, length: int = 10
) -> DataFrame:
    """Return the top products for each criterion, with their revenue and buyer count."""
    products = _product_totals(sales.filter("product_id IS NOT NULL"))
    return rank_products_by_criteria(
        products, criteria, POPULARITY_CRITERIA, length
    ).select("criterion", "rank", "product_id", "score", "net", "n_customers")


def popularity_ranking(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank catalogue products that have sales by units sold, with their share of all units."""
    known_products = catalogue.selectExpr(
        "product_id", "product_name", "category", "true AS known"
    )
    products = known_products.join(_product_totals(sales), "product_id", "right")
    # Unknown products count towards the total, so they are ranked last and dropped afterwards.
    order_by = [F.desc_nulls_last("known"), F.desc("quantity"), "product_id"]
    return (
        with_global_rank(products, order_by, units="quantity")
        .filter("known")
        .withColumns(
            column_map(share_pct=percent("quantity", "if(units_all = 0, 1, units_all)"))
        )
        .drop("known", "units", "units_all")
    )


def related_in_category(
    sales: DataFrame, catalogue: DataFrame, length: int = 5
) -> DataFrame:
    """For each catalogue product with sales, return the other best-sellers in its category.

    Only a category's top `length` + 1 products can be recommended, so each product is joined to
    those alone, avoiding a full self-join within the category.
    """
    totals = _product_totals(sales).select("product_id", "net", "quantity")
    sold_products = materialize(totals.join(catalogue.drop("list_price"), "product_id"))
    product_struct = "struct(rank, product_id, product_name, net, quantity)"
    top_by_category = (
        top_k(sold_products, length + 1, [F.desc("net"), "product_id"], by=["category"])
        .groupBy("category")
        .agg(*aliased_columns(leaders=f"sort_array(collect_list({product_struct}))"))
    )
    related_expr = (
        f"slice(filter(leaders, other -> other.product_id <> product_id), 1, {length})"
    )
    return (
        lookup(sold_products, top_by_category, "category")
        .selectExpr(
            "product_id", "category", f"posexplode({related_expr}) AS (place, other)"
        )
        .selectExpr(
            "product_id",
            "place + 1 AS rank",
            "category",
            "other.product_id AS related_id",
            "other.product_name AS related_name",
            "other.net",
            "other.quantity",
        )
    )
