"""Data profiling for raw tables: columns, text formats, spellings and price histories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

from chandlery.functions import (
    cleaning,
    column_map,
    literal,
    literal_list,
    aliased_columns,
    quoted,
)
from chandlery.functions.measures import percent, total
from chandlery.functions.text import matches
from chandlery.layers.silver import valid_price_entries
from chandlery.operators.joins import lookup
from chandlery.operators.ranking import with_global_rank
from chandlery.operators.reshape import explode_variants, merge_by_keys


def profile_table(
    df: DataFrame, table_name: str, order: Sequence[str] = (), skip: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column with its type, null count, exact distinct count and an example.

    The example comes from the first row by `order`, or an arbitrary row if no order is given.
    Nested columns get no distinct count. The others are counted separately: a single aggregation
    would store each distinct value in a key as wide as the table, and hold the values of all
    columns in the same task.
    """
    fields = [field for field in df.schema if field.name not in skip]

    def build_stats_exprs(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        data_type = field.dataType
        return {
            "table_name": literal(table_name),
            "column_name": literal(field.name),
            "data_type": literal(data_type.simpleString()),
            "n_rows": "count(*)",
            "n_columns": literal(len(fields)),
            "n_null": f"count(*) - count({column})",
            "null_pct": percent(f"count(*) - count({column})", "count(*)"),
            "n_distinct": "bigint(NULL)",
        }

    def count_distinct(field: StructField) -> DataFrame:
        count_expr = f"count(DISTINCT {quoted(field.name)})"
        return df.select(
            *aliased_columns(column_name=literal(field.name), n_distinct=count_expr)
        )

    def is_scalar(field: StructField) -> bool:
        data_type = field.dataType
        return isinstance(data_type, AtomicType) and not isinstance(
            data_type, VariantType
        )

    def build_example_exprs(field: StructField) -> dict[str, str]:
        return {
            "column_name": literal(field.name),
            "example": f"string({quoted(field.name)})",
        }

    stats_df = df.selectExpr(explode_variants(map(build_stats_exprs, fields)))
    first_row_df = (df.orderBy(*order) if order else df).limit(1)
    examples_df = first_row_df.selectExpr(
        explode_variants(map(build_example_exprs, fields))
    )
    profile_dfs = (
        stats_df,
        examples_df,
        *map(count_distinct, filter(is_scalar, fields)),
    )
    return merge_by_keys(["column_name"], *profile_dfs).selectExpr(
        *stats_df.columns, "example"
    )


def count_pattern_matches(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the rows matching each condition, keyed by column and pattern name, in one pass."""
    count_exprs = (
        {
            "column_name": literal(column),
            "pattern": literal(pattern),
            "n_rows": f"count_if({condition})",
            "pct": percent(f"count_if({condition})", "count(*)"),
        }
        for column, conditions in patterns.items()
        for pattern, condition in conditions.items()
    )
    return df.selectExpr(explode_variants(count_exprs))


def format_census(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count raw rows by date format, location separator and email validity."""
    is_iso = matches("sale_date", r"^\d{4}-\d\d-\d\d\z")
    is_day_first = matches("sale_date", r"^\d\d-\d\d-\d{4}\z")
    date_patterns = {
        "iso": is_iso,
        "day_first": is_day_first,
        "other": f"({is_iso} OR {is_day_first}) IS NOT TRUE",
    }
    separators = {"comma": ",", "slash": "/", "dash": " - "}
    has_valid_email = cleaning.is_valid_email("email")
    customer_patterns = {
        "location": {
            name: f"contains(location, '{sep}')" for name, sep in separators.items()
        },
        "email": {"valid": has_valid_email, "invalid": f"NOT {has_valid_email}"},
    }
    return count_pattern_matches(sales, {"sale_date": date_patterns}).union(
        count_pattern_matches(customers, customer_patterns)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value of a column with `n_rows` and `rank` (1 = most frequent)."""
    counts = (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    return with_global_rank(counts, [F.desc("n_rows"), column])


def category_spellings(products: DataFrame) -> DataFrame:
    """Return each raw category spelling with its frequency and normalized category."""
    spellings = value_counts(
        products.selectExpr("actual_category AS spelling"), "spelling"
    )
    spellings = spellings.withColumns(
        column_map(category=cleaning.normalize_category("spelling"))
    )
    spelling_counts = spellings.groupBy("category").agg(
        *aliased_columns(n_spellings="count(*)")
    )
    canonical_expr = (
        f"category IN ({literal_list(cleaning.CATEGORY_PATTERNS)}) AS canonical"
    )
    return lookup(spellings, spelling_counts, "category").selectExpr(
        "spelling", "n_rows", "category", canonical_expr, "n_spellings", "rank"
    )


def duplicate_product_codes(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return catalogue rows with duplicate codes and the extra rows each adds to a sales join."""
    duplicate_codes = (
        products.groupBy("code")
        .agg(*aliased_columns(n_copies="count(*)", first_row="min(row_no)"))
        .filter("n_copies > 1")
        .join(
            sales.groupBy(*aliased_columns(code="id_product")).count(), "code", "left"
        )
    )
    return lookup(products, duplicate_codes, "code", "inner").selectExpr(
        "row_no",
        "code",
        "name",
        "actual_category",
        "n_copies",
        "row_no = first_row AS kept",
        "if(row_no = first_row, 0, coalesce(count, 0)) AS extra_sales_rows",
    )


def cost_history_stats(
    raw_costs: DataFrame, costs: DataFrame, products: DataFrame
) -> DataFrame:
    """Return a one-row summary of the raw price histories and the gaps in the silver `costs`."""
    histories = raw_costs.selectExpr(
        "array_size(historic_data) AS length",
        f"{valid_price_entries('historic_data')} AS priced",
    )
    unmatched_products = products.selectExpr("code AS product_id").distinct()
    unmatched_products = unmatched_products.join(costs, "product_id", "left_anti")
    agg_columns = aliased_columns(
        n_records="count(*)",
        n_null_lists="count_if(length IS NULL)",
        min_entries="min(length)",
        avg_entries="avg(length)",
        max_entries="max(length)",
        n_unpriced=total("length - array_size(priced)"),
        n_undated=total("array_size(filter(priced, entry -> entry.day IS NULL))"),
    )
    return histories.agg(*agg_columns).withColumns(
        {
            "n_without_cost": costs.selectExpr(
                "count_if(unit_cost_brl IS NULL)"
            ).scalar(),
            "n_without_record": unmatched_products.selectExpr("count(*)").scalar(),
        }
    )
