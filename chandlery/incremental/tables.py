"""Tables updated by incremental loads, with lineage columns that identify the source delivery."""

from chandlery.functions.money import MONEY
from chandlery.layers import tables as layers
from chandlery.sources.tables import Table

CUSTOMER_DETAIL_COLUMNS = [
    name for name in layers.DIM_CUSTOMERS.columns if name != "customer_id"
]
_DETAILS_SCHEMA = ",".join(
    f"{name}:{layers.DIM_CUSTOMERS.columns[name]}" for name in CUSTOMER_DETAIL_COLUMNS
)

# A row written by a single-feed load is `pending` until a refresh propagates it to the star schema.
_DELIVERY_METADATA_COLUMNS = {
    "file_id": "bigint",
    "record_no": "int",
    "pending": "boolean",
}

FACT_SALES = layers.FACT_SALES.with_columns(file_id="bigint")
SILVER_COSTS = layers.SILVER_COSTS.with_columns(**_DELIVERY_METADATA_COLUMNS)
DIM_CUSTOMERS = layers.DIM_CUSTOMERS.with_columns(
    **_DELIVERY_METADATA_COLUMNS, original=f"struct<{_DETAILS_SCHEMA}>"
)
SILVER_PRODUCTS = layers.SILVER_PRODUCTS.with_columns(**_DELIVERY_METADATA_COLUMNS)
DIM_PRODUCTS = layers.DIM_PRODUCTS
RESTATED_SALES = Table(
    "restated_sales",
    {"sale_id": "bigint", "product_id": "bigint"}
    | dict.fromkeys(
        ("net", "old_cost", "old_profit", "cost", "profit", "margin_pct"), MONEY
    ),
    versioned=True,
)

# The tables that a star schema refresh reads and may modify.
REFRESHED_TABLES = (
    FACT_SALES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    SILVER_PRODUCTS,
    SILVER_COSTS,
)
