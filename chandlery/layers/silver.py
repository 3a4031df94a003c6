"""Bronze to silver: cast and clean each feed, and deduplicate those that have a key.

`order` lists the columns that determine which duplicate came first. `audit` collects metrics on
dropped and flagged rows while the result is being written.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Observation

from chandlery.functions import cleaning, dates, literal
from chandlery.functions.measures import only_if, total
from chandlery.functions.money import to_money
from chandlery.functions.text import trim
from chandlery.operators.dedup import first_per_key, sort_key
from chandlery.sources.lake import observe

ROW_ORDER = ("row_no",)

# BRL per USD, averaged over 2023 and 2024.
EXCHANGE_RATE = Decimal("5.10")

_DEDUP_METRICS = {
    "rows_read": total("n_copies"),
    "repeats_removed": total("n_copies - 1"),
}


def clean_sales(
    bronze: DataFrame,
    order: Sequence[str] = ROW_ORDER,
    keep: Sequence[str] = (),
    audit: Observation | None = None,
) -> DataFrame:
    """Clean and deduplicate sales, keeping the first row with a parseable date for each sale.

    `keep` lists bronze columns to pass through. The feed contains only completed sales without
    discounts, so status and discount are constants.
    """
    parsed = bronze.selectExpr(
        "id",
        "id_client",
        "id_product",
        "qtd",
        "total",
        f"{dates.parse_sale_date('sale_date')} AS sale_date",
        *dict.fromkeys([*order, *keep]),
    )
    # Filtering out invalid dates first would make Spark parse every date twice.
    has_valid_date = "sale_date IS NOT NULL"
    sales = first_per_key(
        parsed,
        "id",
        only_if(has_valid_date, sort_key(order)),
        n_copies="count(*)",
        n_readable="count(sale_date)",
    )
    sales = observe(
        sales,
        audit,
        rows_read=total("n_copies"),
        unreadable_dates=total("n_copies - n_readable"),
        repeats_removed=total("greatest(n_readable - 1, 0)"),
    )
    return sales.filter(has_valid_date).selectExpr(
        "id AS sale_id",
        "sale_date",
        "id_client AS customer_id",
        "id_product AS product_id",
        "qtd AS quantity",
        f"{to_money('total')} AS gross",
        f"{literal(cleaning.COMPLETED)} AS status",
        "CAST(0 AS decimal(5,2)) AS discount_pct",
        "year(sale_date) AS year",
        "month(sale_date) AS month",
        "quarter(sale_date) AS quarter",
        f"{dates.weekday_name('sale_date', dates.ENGLISH_WEEKDAYS)} AS weekday",
        *keep,
    )


def undated_sales(bronze: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_sales` rejects for unparseable dates, with a `reason`."""
    has_invalid_date = f"{dates.parse_sale_date('sale_date')} IS NULL"
    return bronze.filter(has_invalid_date).selectExpr(
        "*", "'unreadable_date' AS reason"
    )


def clean_products(
    bronze: DataFrame,
    order: Sequence[str] = ROW_ORDER,
    audit: Observation | None = None,
) -> DataFrame:
    """Keep the first row per product code, parsing its price and normalizing its category."""
    products = first_per_key(bronze, "code", sort_key(order), n_copies="count(*)")
    return standardize_products(observe(products, audit, **_DEDUP_METRICS))


def standardize_products(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map product rows to the silver schema plus any `keep` columns, without deduplicating."""
    return bronze.selectExpr(
        "code AS product_id",
        f"{trim('name')} AS product_name",
        f"{cleaning.parse_price('price')} AS list_price",
        f"{cleaning.normalize_category('actual_category')} AS category",
        *keep,
    )


def clean_customers(
    bronze: DataFrame,
    states: DataFrame,
    order: Sequence[str] = ROW_ORDER,
    audit: Observation | None = None,
) -> DataFrame:
    """Normalize each row's name, city and state. Invalid emails are flagged, not dropped."""
    state_codes = states.coalesce(1).selectExpr("collect_set(uf)").scalar()
    city, state = cleaning.split_location("location", "state_codes")
    customers = bronze.withColumn("state_codes", state_codes).selectExpr(
        *order,
        "code AS customer_id",
        f"{cleaning.normalize_person_name('full_name')} AS full_name",
        "email",
        f"{cleaning.is_valid_email('email')} AS email_valid",
        f"{city} AS city",
        f"{state} AS state",
        "location AS raw_location",
    )
    invalid_email_count = "count_if(NOT email_valid)"
    return observe(
        customers, audit, rows_read="count(*)", invalid_emails=invalid_email_count
    )


def valid_price_entries(history: str) -> str:
    """Return SQL for a price history's entries with a finite price, as (`day`, `place`, `usd`).

    The structs sort by date, then by array index (`place`). An unparseable date becomes null,
    which sorts before any other date.
    """
    date_expr = dates.parse_price_date("entry.start_date")
    entry_expr = (
        f"named_struct('day', {date_expr}, 'place', place, 'usd', entry.usd_price)"
    )
    entries_expr = f"transform({history}, (entry, place) -> {entry_expr})"
    return f"filter({entries_expr}, entry -> {cleaning.is_finite('entry.usd')})"


def latest_price_entry(history: str) -> str:
    """Return SQL for the latest of a history's `valid_price_entries`, or null if there are none."""
    return f"array_max({valid_price_entries(history)})"


def latest_usd_price(history: str) -> str:
    """Return SQL for the latest valid USD price in a history, rounded to cents."""
    return to_money(f"{latest_price_entry(history)}.usd")


def usd_to_brl(usd: str, exchange_rate: Decimal = EXCHANGE_RATE) -> str:
    """Return SQL that rounds a USD price to cents and converts it to BRL."""
    return to_money(f"{to_money(usd)} * {literal(Decimal(str(exchange_rate)))}")


def clean_costs(
    bronze: DataFrame,
    exchange_rate: Decimal = EXCHANGE_RATE,
    order: Sequence[str] = ROW_ORDER,
    audit: Observation | None = None,
) -> DataFrame:
    """Keep the first cost record per product and return its latest price in USD and BRL."""
    usd_expr = f"{latest_usd_price('historic_data')} AS unit_cost_usd"
    brl_expr = f"{usd_to_brl('unit_cost_usd', exchange_rate)} AS unit_cost_brl"
    prices = bronze.selectExpr("product_id", usd_expr, *order)
    costs = first_per_key(prices, "product_id", sort_key(order), n_copies="count(*)")
    costs = costs.selectExpr("product_id", "unit_cost_usd", brl_expr, "n_copies")
    missing_cost_count = "count_if(unit_cost_brl IS NULL)"
    return observe(
        costs, audit, **_DEDUP_METRICS, without_cost=missing_cost_count
    ).drop("n_copies")
