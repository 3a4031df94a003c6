"""Table and view definitions for the warehouse."""

from chandlery.functions import dates
from chandlery.functions.money import MONEY
from chandlery.sources.tables import ERP_ORDER_LINES, Table

DIM_DATE = Table(
    "warehouse_dim_date",
    {
        "date_key": "int",
        "calendar_date": "date",
        "year": "int",
        "half": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week_of_year": "int",
        "day_of_month": "int",
        "weekday": "int",
        "weekday_name": "string",
        "weekend": "boolean",
        "high_season": "boolean",
    },
)
DIM_CHANNEL = Table(
    "warehouse_dim_channel",
    {"channel": "string", "channel_id": "int", "preset": "boolean"},
)
DIM_CUSTOMERS = Table(
    "warehouse_dim_customers",
    {
        "customer_id": "string",
        "full_name": "string",
        "email": "string",
        "email_valid": "boolean",
        "city": "string",
        "state": "string",
        "segment": "string",
        "acquisition_channel": "string",
        "registered_on": "date",
        "active": "boolean",
    },
    bucket_by="customer_id",
)
DIM_PRODUCTS = Table(
    "warehouse_dim_products",
    {
        "product_id": "string",
        "sku": "string",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "unit_cost": "decimal(12,2)",
        "list_price": "decimal(12,2)",
        "unit_margin_pct": MONEY,
        "stock": "int",
        "supplier": "string",
        "unit": "string",
        "active": "boolean",
    },
    bucket_by="product_id",
)

SLOT_KEY_COLUMNS = ("customer_id", "product_id")
# Fact columns used only for physical layout: salted join keys and partition columns.
LAYOUT_COLUMNS = {
    **{f"{key}_slot": "string" for key in SLOT_KEY_COLUMNS},
    "year": "int",
    "month": "int",
}
FACT_LINES = Table(
    "warehouse_fact_lines",
    {
        "fact_id": "bigint",
        "order_id": "string",
        "date_key": "int",
        "customer_id": "string",
        "product_id": "string",
        "channel_id": "int",
        "channel": "string",
        "status": "string",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "discount_pct": "decimal(5,2)",
        "gross": MONEY,
        "discount_value": MONEY,
        "net": MONEY,
        "cost": MONEY,
        "profit": MONEY,
        "margin_pct": MONEY,
        **LAYOUT_COLUMNS,
    },
    partition_by=("year", "month"),
    bucket_by="customer_id_slot",
    cluster_by=("product_id", "customer_id"),
    indexed=("order_id", "customer_id", "product_id"),
)
HOT_KEYS = Table("warehouse_hot_keys", {"name": "string", "id": "string"})
QUARANTINE = Table(
    "warehouse_quarantine", {**ERP_ORDER_LINES.columns, "reason": "string"}
)

TABLES = (DIM_DATE, DIM_CHANNEL, DIM_CUSTOMERS, DIM_PRODUCTS, FACT_LINES, QUARANTINE)

WIDE_VIEW = "warehouse_wide_view"

# Dimension attributes included in the wide view.
CUSTOMER_ATTRIBUTES = ("full_name", "city", "state", "segment")
PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory")

# Calendar attributes are derived from the date key, which avoids a join to the date dimension.
_ORDER_DATE_SQL = dates.date_from_key("date_key")
WIDE_VIEW_COLUMNS = (
    "order_id",
    f"{_ORDER_DATE_SQL} AS order_date",
    "year",
    f"quarter({_ORDER_DATE_SQL}) AS quarter",
    "month",
    f"{dates.month_name(_ORDER_DATE_SQL)} AS month_name",
    f"{dates.weekday_name(_ORDER_DATE_SQL)} AS weekday_name",
    f"{dates.is_high_season('month')} AS high_season",
    "customer_id",
    "full_name AS customer_name",
    *CUSTOMER_ATTRIBUTES[1:],
    "product_id",
    *PRODUCT_ATTRIBUTES,
    *("channel", "status", "quantity", "unit_price", "discount_pct"),
    *("gross", "net", "cost", "profit", "margin_pct"),
)
