"""Product and category performance. Sales are aggregated per product before the catalogue join."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, literal, aliased_columns
from chandlery.functions.measures import (
    SALES_AGGREGATES,
    mean,
    money_total,
    only_if,
    percent,
    safe_divide,
    total,
)
from chandlery.functions.money import to_money, to_money_total, total_margin_pct
from chandlery.operators.ranking import with_global_rank, top_k
from chandlery.operators.reshape import explode_variants
from chandlery.operators.shares import with_share
from chandlery.sources.scratch import materialize

# Maps each product ranking criterion to the aggregate column it ranks by.
RANKING_CRITERIA = {"receita": "net", "lucro": "profit", "volume": "quantity"}

_PRODUCT_COLUMNS = ("product_id", "product_name", "category")


def rank_products_by_criteria(
    products: DataFrame,
    criteria: Iterable[str],
    score_columns: Mapping[str, str],
    length: int,
) -> DataFrame:
    """Return the top products for each `criterion`, with their `score` and `rank`.

    `score_columns` maps every allowed criterion to the column that holds its score.
    """
    criteria = list(
        dict.fromkeys([criteria] if isinstance(criteria, str) else criteria)
    )
    if not criteria or set(criteria) - set(score_columns):
        raise ValueError(
            f"choose criteria from {', '.join(score_columns)}; got {criteria}"
        )
    scores = explode_variants(
        {"criterion": literal(name), "score": to_money_total(score_columns[name])}
        for name in criteria
    )
    order = [F.desc("score"), "product_id"]
    return top_k(products.selectExpr("*", scores), length, order, by=["criterion"])


def _aggregate_by_product(fact: DataFrame, **aggregates: str) -> DataFrame:
    grouped = fact.filter("product_id IS NOT NULL").groupBy("product_id")
    return grouped.agg(*aliased_columns(**SALES_AGGREGATES, **aggregates))


def product_margins(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank every catalogue product with sales by highest revenue and by lowest margin."""
    products = (
        catalogue.select(*_PRODUCT_COLUMNS)
        .join(_aggregate_by_product(fact), "product_id")
        .withColumns(column_map(margin_pct=total_margin_pct("profit", "net")))
    )
    by_revenue = with_global_rank(
        products, [F.desc("net"), "product_id"], "revenue_rank"
    )
    return with_global_rank(
        by_revenue, [F.asc_nulls_last("margin_pct"), "product_id"], "margin_rank"
    )


def loss_products(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank products with a loss over the whole period, largest first, and add their total loss."""
    unprofitable = (
        _aggregate_by_product(fact, avg_margin_pct=mean("margin_pct"))
        .filter("profit < 0")
        .join(catalogue.select(*_PRODUCT_COLUMNS), "product_id", "left")
    )
    return with_global_rank(
        unprofitable, ["profit", "product_id"], loss="profit"
    ).selectExpr(
        *_PRODUCT_COLUMNS,
        "net",
        "profit",
        "quantity",
        f"{percent('profit', 'net')} AS margin_pct",
        "avg_margin_pct",
        "rank",
        f"{to_money_total('loss_all')} AS total_loss",
    )


def price_review(fact: DataFrame, catalogue: DataFrame, costs: DataFrame) -> DataFrame:
    """Analyse the pricing of the `loss_products`, using sales with positive quantity and revenue.

    `break_even_price` is the list price, rounded up to cents, at which those sales would have
    covered their cost with the same relative discounts.
    """
    is_paid = "quantity > 0 AND net > 0"
    unprofitable = _aggregate_by_product(
        fact,
        units=total(only_if(is_paid, "quantity")),
        paid=f"sum({only_if(is_paid, 'net')})",
        n_below_cost=f"count_if({is_paid} AND profit < 0)",
    ).filter("profit < 0")
    # Work in integer cents so that the ceiling division is exact.
    price_cents, cost_cents, paid_cents = (
        f"CAST({name} * 100 AS decimal(38, 0))"
        for name in ("list_price", "unit_cost_brl", "paid")
    )
    numerator = f"try_multiply({price_cents} * {cost_cents}, units)"
    quotient = (
        f"try_divide({numerator} - try_mod({numerator}, {paid_cents}), {paid_cents})"
    )
    rounded_up = to_money(
        f"({quotient} + int(try_mod({numerator}, {paid_cents}) > 0)) / 100"
    )
    cause = f"""CASE
        WHEN list_price < unit_cost_brl THEN 'listed_below_cost'
        WHEN {paid_cents} < {cost_cents} * units THEN 'sold_below_cost'
        ELSE 'other'
    END"""
    with_prices = unprofitable.join(catalogue, "product_id", "left").join(
        costs, "product_id", "left"
    )
    return with_prices.select(
        *(
            "product_id",
            "profit",
            "list_price",
            "unit_cost_brl",
            "units",
            "n_below_cost",
        ),
        *aliased_columns(
            avg_price=safe_divide("paid", "units"),
            increase_pct=percent(f"{cost_cents} * units - {paid_cents}", paid_cents),
            break_even_price=only_if(
                "list_price > 0 AND unit_cost_brl > 0", rounded_up
            ),
            cause=cause,
        ),
    )


def product_rankings(
    fact: DataFrame,
    catalogue: DataFrame,
    criteria: Iterable[str] = RANKING_CRITERIA,
    length: int = 10,
) -> DataFrame:
    """Return the top products for each criterion, with catalogue names where available."""
    return (
        rank_products_by_criteria(
            _aggregate_by_product(fact), criteria, RANKING_CRITERIA, length
        )
        .join(catalogue, "product_id", "left")
        .select("criterion", "rank", *_PRODUCT_COLUMNS, "score")
    )


def category_performance(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each category's totals, revenue share, and weighted and unweighted mean margin."""
    metrics = aliased_columns(
        n_products="count(*)",
        quantity="sum(quantity)",
        net=money_total("net"),
        profit=money_total("profit"),
        margin_pct=percent("sum(profit)", "sum(net)"),
        avg_margin_pct=safe_divide("sum(margins)", "sum(n_margins)"),
    )
    categories = (
        _aggregate_by_product(
            fact, margins="sum(margin_pct)", n_margins="count(margin_pct)"
        )
        .join(catalogue, "product_id")
        .groupBy("category")
        .agg(*metrics)
    )
    return with_share(materialize(categories), "net", "share_pct")
