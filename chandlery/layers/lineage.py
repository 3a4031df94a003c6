"""Row-level lineage from gold sales back to their bronze source records.

To avoid duplicating business rules, this runs the actual cleaning and modelling steps and passes
each record's row number and raw values through them.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from chandlery.layers import gold, silver
from chandlery.layers.build import Bronze
from chandlery.operators.dedup import first_per_key
from chandlery.operators.joins import lookup

_RAW_SALE_COLUMNS = {
    "sale_row_no": "row_no",
    "raw_date": "sale_date",
    "raw_total": "total",
}


def build_sale_lineage(
    bronze: Bronze, exchange_rate: Decimal = silver.EXCHANGE_RATE
) -> DataFrame:
    """Return each sale's channel, net and cost, with the `row_no` and raw values of its sources.

    `cost_entry_no` is the 1-based position of the selected entry in its price history. Columns
    are null where a sale has no matching record or entry.
    """
    raw_sales = bronze.sales.selectExpr(
        "*", *(f"{column} AS {alias}" for alias, column in _RAW_SALE_COLUMNS.items())
    )
    sales = silver.clean_sales(raw_sales, keep=list(_RAW_SALE_COLUMNS))

    silver_customers = silver.clean_customers(bronze.customers, bronze.states)
    customers = first_per_key(silver_customers, "customer_id", "row_no").selectExpr(
        "customer_id", "state", "row_no AS customer_row_no", "raw_location"
    )
    products = first_per_key(bronze.products, "code", "row_no").selectExpr(
        "code AS product_id", "row_no AS product_row_no"
    )
    latest_prices = bronze.costs.selectExpr(
        "product_id", "row_no", f"{silver.latest_price_entry('historic_data')} AS entry"
    )
    costs = first_per_key(latest_prices, "product_id", "row_no").selectExpr(
        "product_id",
        "row_no AS cost_row_no",
        "entry.place + 1 AS cost_entry_no",
        "entry.usd AS raw_usd_price",
        f"{silver.usd_to_brl('entry.usd', exchange_rate)} AS unit_cost_brl",
    )

    sales_with_customers = lookup(sales, customers, "customer_id")
    return lookup(
        sales_with_customers, products.join(costs, "product_id", "full"), "product_id"
    ).selectExpr(
        "sale_id",
        f"{gold.SALE_CHANNEL} AS channel",
        "gross AS net",
        f"{gold.SALE_COST} AS cost",
        *_RAW_SALE_COLUMNS,
        "customer_row_no",
        "raw_location",
        "product_row_no",
        "cost_row_no",
        "cost_entry_no",
        "raw_usd_price",
    )
