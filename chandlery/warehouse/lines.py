"""Validation, deduplication and pricing for the order-line fact table."""

from pyspark.sql import DataFrame

from chandlery.functions import column_map, dates, literal
from chandlery.functions.cleaning import COMPLETED, normalize_channel, normalize_status
from chandlery.functions.money import margin_pct, to_money
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import repartition_for_explode, estimate_task_count

# A raw order line has many string columns, so it uses as much memory as several typical rows.
_LINE_SIZE_FACTOR = 4

# The reason a raw order line fails validation, or null if it is valid.
_REJECTION_REASON_SQL = f"""CASE
    WHEN {dates.parse_sale_date('data_venda')} IS NULL THEN 'unreadable_date'
    WHEN quantidade IS NULL THEN 'missing_quantity'
    WHEN preco_unitario IS NULL THEN 'missing_unit_price'
    WHEN coalesce({normalize_status('status_venda')}, '') = '' THEN 'missing_status'
END"""


def get_rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the distinct invalid lines with their raw columns and a rejection `reason`."""
    rejected_df = raw_df.filter(f"{_REJECTION_REASON_SQL} IS NOT NULL").distinct()
    return rejected_df.selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason")


def repartition_by_order(raw_df: DataFrame) -> DataFrame:
    """Repartition the raw lines by order ID into partitions of bounded size.

    Deduplicating and aggregating by order then require no additional shuffle.
    """
    return repartition_for_explode(
        raw_df, "id_venda", n_rows=_LINE_SIZE_FACTOR * raw_df.count()
    )


def repartition_for_dedup(raw_df: DataFrame) -> DataFrame:
    """Repartition by all columns to colocate duplicates, unless the data fits in a single task.

    Deduplication then runs on partitions of bounded size, regardless of the input file sizes.
    """
    n_rows = _LINE_SIZE_FACTOR * raw_df.count()
    return (
        repartition_for_explode(raw_df, *raw_df.columns, n_rows=n_rows)
        if estimate_task_count(n_rows) > 1
        else raw_df
    )


def build_priced_lines(raw_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Deduplicate and price the valid lines, rounding each amount to cents before it is used.

    The export has no line numbers, so rows are duplicates only if all raw columns match.
    """
    valid_df = raw_df.filter(f"{_REJECTION_REASON_SQL} IS NULL").distinct()
    lines_df = valid_df.selectExpr(
        "id_venda AS order_id",
        f"{dates.parse_sale_date('data_venda')} AS order_date",
        "id_cliente AS customer_id",
        "id_produto AS product_id",
        f"{normalize_channel('canal_venda')} AS channel",
        f"{normalize_status('status_venda')} AS status",
        "quantidade AS quantity",
        "preco_unitario AS unit_price",
        "coalesce(desconto_pct, 0.00) AS discount_pct",
        f"{to_money('quantidade * preco_unitario')} AS gross",
    )
    return (
        lookup(lines_df, products_df.select("product_id", "unit_cost"), "product_id")
        .selectExpr(
            "* EXCEPT (order_date, unit_cost)",
            f"{dates.date_key('order_date')} AS date_key",
            f"{to_money('gross * discount_pct * 0.01')} AS discount_value",
            f"{to_money('quantity * unit_cost')} AS cost",
        )
        .selectExpr("*", f"{to_money('gross - discount_value')} AS net")
        .selectExpr("*", f"{to_money('net - cost')} AS profit")
        .selectExpr("*", f"{margin_pct('profit', 'net')} AS margin_pct")
    )


def add_partition_columns(lines_df: DataFrame) -> DataFrame:
    """Add the `year` and `month` partition columns, derived from `date_key`."""
    return lines_df.withColumns(
        column_map(year="int(date_key DIV 10000)", month="int(date_key DIV 100 % 100)")
    )


def filter_completed(lines_df: DataFrame) -> DataFrame:
    """Return the completed lines, which are the ones that count as revenue."""
    return lines_df.filter(f"status = {literal(COMPLETED)}")
