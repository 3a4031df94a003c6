"""Silver and gold table definitions. All are versioned and can be committed together."""

from functools import partial

from chandlery.functions import dates, literal
from chandlery.functions.cleaning import COMPLETED
from chandlery.functions.money import MONEY, margin_pct, to_money
from chandlery.sources.tables import Table

_versioned_table = partial(Table, versioned=True)

_SALE_COLUMNS = {
    "sale_id": "bigint",
    "sale_date": "date",
    "customer_id": "bigint",
    "product_id": "bigint",
}
_CALENDAR_COLUMNS = {
    "year": "int",
    "month": "int",
    "quarter": "int",
    "weekday": "string",
}
_CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "full_name": "string",
    "email": "string",
    "email_valid": "boolean",
    "city": "string",
    "state": "string",
}

# Identify a row's source: its position in either a bronze table or a delivered file.
LINEAGE_COLUMNS = {"row_no": "bigint", "file_id": "bigint", "record_no": "int"}

SILVER_SALES = _versioned_table(
    "silver_sales",
    {
        **_SALE_COLUMNS,
        "quantity": "int",
        "gross": MONEY,
        "status": "string",
        "discount_pct": "decimal(5,2)",
        **_CALENDAR_COLUMNS,
    },
)
SILVER_PRODUCTS = _versioned_table(
    "silver_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "list_price": MONEY,
        "category": "string",
    },
)
SILVER_CUSTOMERS = _versioned_table(
    "silver_customers",
    {**LINEAGE_COLUMNS, **_CUSTOMER_COLUMNS, "raw_location": "string"},
)
SILVER_COSTS = _versioned_table(
    "silver_costs",
    {"product_id": "bigint", "unit_cost_usd": MONEY, "unit_cost_brl": MONEY},
)

FACT_SALES = _versioned_table(
    "gold_fact_sales",
    {
        **_SALE_COLUMNS,
        "channel": "string",
        "status": "string",
        "quantity": "int",
        "gross": MONEY,
        "discount_pct": "decimal(5,2)",
        "discount_value": MONEY,
        "net": MONEY,
        "cost": MONEY,
        "profit": MONEY,
        "margin_pct": MONEY,
        **_CALENDAR_COLUMNS,
    },
    partition_by=("year", "month"),
    cluster_by=("product_id", "customer_id", "sale_id"),
    indexed=("customer_id", "sale_id"),
    implied={
        "status": literal(COMPLETED),
        "discount_pct": "CAST(0 AS decimal(5,2))",
        "discount_value": to_money("0"),
        "net": "gross",
        "profit": to_money("net - cost"),
        "margin_pct": margin_pct("profit", "net"),
        "quarter": "quarter(sale_date)",
        "weekday": dates.weekday_name("sale_date", dates.ENGLISH_WEEKDAYS),
    },
    compression="zstd",
)
DIM_CUSTOMERS = _versioned_table("gold_dim_customers", _CUSTOMER_COLUMNS)
DIM_PRODUCTS = _versioned_table(
    "gold_dim_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "list_price": MONEY,
        "unit_cost_brl": MONEY,
        "unit_margin_pct": MONEY,
    },
)

# The primary key of each table in the gold star schema.
STAR_PRIMARY_KEYS = {
    FACT_SALES: "sale_id",
    DIM_CUSTOMERS: "customer_id",
    DIM_PRODUCTS: "product_id",
}

# Columns returned for each sale by jobs that load the fact table.
SALE_SUMMARY_COLUMNS = (
    *_SALE_COLUMNS,
    "channel",
    "quantity",
    "net",
    "cost",
    "profit",
    "margin_pct",
)
