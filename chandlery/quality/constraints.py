"""Validation of exports against the constraints that a relational warehouse would enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chandlery.functions import literal, literal_list
from chandlery.functions.dates import parse_sale_date
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import explode_variants, union_all
from chandlery.warehouse.dimensions import DEFAULT_YEARS

PRODUCT_NAME_LIMIT = 150

# Maps (column, rule) to a SQL aggregate that counts violations.
Checks = Mapping[tuple[str, str], str]


def not_null(*columns: str) -> Checks:
    """Build checks that count nulls in each column. Blank strings are not violations."""
    return {(name, "not_null"): f"count_if({name} IS NULL)" for name in columns}


def unique(*columns: str) -> Checks:
    """Build checks that count duplicate non-null values, excluding the first occurrence."""
    return {
        (name, "unique"): f"count({name}) - count(DISTINCT {name})" for name in columns
    }


def foreign_key_check(column: str, match_condition: str) -> Checks:
    """Build a check that counts non-null foreign keys for which `match_condition` is not true."""
    return {
        (
            column,
            "reference",
        ): f"count_if({column} IS NOT NULL AND ({match_condition}) IS NOT TRUE)"
    }


def max_length_check(column: str, max_length: int) -> Checks:
    """Build a check that counts strings longer than `max_length` code points."""
    return {(column, "length"): f"count_if(length({column}) > {max_length})"}


def audit(df: DataFrame, table_name: str, *checks: Checks) -> DataFrame:
    """Evaluate all checks in a single pass over the table and return one row per check."""
    results_expr = explode_variants(
        {
            "table_name": literal(table_name),
            "column_name": literal(column),
            "rule": literal(rule),
            "n_rows": "count(*)",
            "n_violations": violations_expr,
        }
        for check_group in checks
        for (column, rule), violations_expr in check_group.items()
    )
    return df.selectExpr(results_expr).selectExpr("*", "n_violations = 0 AS passed")


def audit_exports(
    order_lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Check all warehouse constraints on the three raw exports."""
    for dimension, key in ((customers, "id_cliente"), (products, "id_produto")):
        known_ids = (
            dimension.select(key).distinct().selectExpr(key, f"true AS known_{key}")
        )
        order_lines = lookup(order_lines, known_ids, key)
    in_calendar = (
        f"year({parse_sale_date('data_venda')}) IN ({literal_list(DEFAULT_YEARS)})"
    )
    return union_all(
        [
            audit(
                customers,
                "erp_customers",
                not_null("nome_completo"),
                unique("id_cliente"),
            ),
            audit(
                products,
                "erp_products",
                not_null("nome_produto", "categoria"),
                unique("id_produto", "sku"),
                max_length_check("nome_produto", PRODUCT_NAME_LIMIT),
            ),
            audit(
                order_lines,
                "erp_order_lines",
                not_null("id_venda", "quantidade", "preco_unitario", "status_venda"),
                foreign_key_check("id_cliente", "known_id_cliente"),
                foreign_key_check("id_produto", "known_id_produto"),
                foreign_key_check("data_venda", in_calendar),
            ),
        ]
    )
