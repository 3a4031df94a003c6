"""Silver to gold: the sales fact table, its two dimensions and the denormalized dashboard table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions import column_map, dates, literal
from chandlery.functions.cleaning import ONLINE, STORE, normalize_status
from chandlery.functions.money import margin_pct, to_money
from chandlery.functions.text import trim
from chandlery.layers.silver import ROW_ORDER
from chandlery.layers.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from chandlery.operators.dedup import first_per_key, sort_key
from chandlery.operators.joins import lookup, with_membership
from chandlery.operators.split_lookup import join_stored_dimensions

# The state where the physical store is located.
STORE_STATE = "SC"

SALE_CHANNEL = (
    f"if(state = {literal(STORE_STATE)}, {literal(STORE)}, {literal(ONLINE)})"
)
SALE_COST = to_money("quantity * unit_cost_brl")

# Customer and product attributes available to dashboards.
DIMENSION_ATTRIBUTES = (
    *("full_name", "email_valid", "city", "state"),
    *("product_name", "category", "list_price", "unit_margin_pct"),
)


def build_dim_customers(
    customers: DataFrame, order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Build the customer dimension, taking all attributes from each customer's first silver row."""
    first_rows = first_per_key(customers, "customer_id", sort_key(order))
    return first_rows.selectExpr(*DIM_CUSTOMERS.columns)


def build_dim_products(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Build the product dimension with the latest import cost and the margin at list price."""
    margin_expr = margin_pct("list_price - unit_cost_brl", "list_price")
    return (
        products.join(costs, "product_id", "left")
        .withColumns(column_map(unit_margin_pct=margin_expr))
        .selectExpr(*DIM_PRODUCTS.columns)
    )


def with_channel(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `channel`, which the feed lacks: sales to customers in the store's state are store sales."""
    sales_with_state = lookup(
        sales, customers.select("customer_id", "state"), "customer_id"
    )
    return sales_with_state.selectExpr("* EXCEPT (state)", f"{SALE_CHANNEL} AS channel")


def with_profit(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Set `net`, `cost`, `profit` and `margin_pct` from each product's latest unit cost."""
    return with_profit_from_unit_cost(
        lookup(sales, costs.select("product_id", "unit_cost_brl"), "product_id")
    )


def with_profit_from_unit_cost(sales: DataFrame) -> DataFrame:
    """Like `with_profit`, for sales that already have a `unit_cost_brl` column."""
    undiscounted = sales.withColumns(
        column_map(discount_value=to_money("0"), net="gross")
    )
    return with_cost_and_profit(undiscounted, SALE_COST).drop("unit_cost_brl")


def with_cost_and_profit(sales: DataFrame, cost_expr: str) -> DataFrame:
    """Set `cost` to `cost_expr` and derive `profit` and `margin_pct` from it."""
    return (
        sales.withColumns(column_map(cost=cost_expr))
        .withColumns(column_map(profit=to_money("net - cost")))
        .withColumns(column_map(margin_pct=margin_pct("profit", "net")))
    )


def build_fact_sales(
    sales: DataFrame,
    dim_customers: DataFrame,
    costs: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per silver sale. `keep` lists extra columns to pass through."""
    enriched = with_profit(with_channel(sales, dim_customers), costs)
    return enriched.selectExpr(*FACT_SALES.columns, *keep)


def build_full_fact_sales(
    sales: DataFrame, dim_customers: DataFrame, costs: DataFrame
) -> DataFrame:
    """Like `build_fact_sales`, optimized for writing the entire fact table.

    Customers in the store's state are computed eagerly to avoid shuffling all sales by customer.
    """
    store_customers = dim_customers.filter(f"state = {literal(STORE_STATE)}")
    flagged = with_membership(sales, store_customers, "customer_id", "in_store")
    channel = column_map(channel=f"if(in_store, {literal(STORE)}, {literal(ONLINE)})")
    return (
        with_profit(flagged, costs).withColumns(channel).selectExpr(*FACT_SALES.columns)
    )


def with_dimensions(
    fact: DataFrame, customers: DataFrame, products: DataFrame, stored: bool = False
) -> DataFrame:
    """Left join the customer and product dimensions to the fact table.

    If the tables are `stored`, they are profiled first so that only sales with rare keys shuffle.
    """
    if stored:
        return join_stored_dimensions(fact, customer_id=customers, product_id=products)
    return lookup(lookup(fact, customers, "customer_id"), products, "product_id")


def dashboard_frame(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stored: bool = False,
    labels: Sequence[str] = DIMENSION_ATTRIBUTES,
) -> DataFrame:
    """Flatten the star schema into one table with display labels and normalized channel and status.

    Pass only the `labels` you need: the join strategy depends on the size of each stored
    dimension, which is measured before Spark can prune unused columns.
    """
    unused_columns = [name for name in DIMENSION_ATTRIBUTES if name not in labels]
    dimensions = customers.drop("email", *unused_columns), products.drop(
        "unit_cost_brl", *unused_columns
    )
    return with_dimensions(fact, *dimensions, stored).selectExpr(
        "sale_id",
        "sale_date",
        "year",
        "month",
        f"{dates.year_month('sale_date')} AS year_month",
        f"left({dates.month_name('sale_date')}, 3) AS month_name",
        f"{dates.weekday_name('sale_date')} AS weekday_name",
        "customer_id",
        "product_id",
        f"{trim('channel')} AS channel",
        f"{normalize_status('status')} AS status",
        "quantity",
        "net",
        "profit",
        *labels,
    )
