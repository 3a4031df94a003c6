"""Data quality jobs. They report on the tables in `source` without modifying them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery.layers.jobs import gold_fact_sales
from chandlery.layers.model import Layers
from chandlery.layers.silver import ROW_ORDER
from chandlery.layers.tables import FACT_SALES
from chandlery.operators import statistics
from chandlery.operators.reshape import constant_rows, union_all
from chandlery.quality import constraints, profiles, rejects
from chandlery.quality.validation import validate_fact
from chandlery.sources import tables
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table

CLEANING_REJECTS = Table("cleaning_rejects")
CLEANING_STEPS = Table("cleaning_steps")

SALES_BINS = {"total": 40, "qtd": 20}
DESCRIBED_COLUMNS = {
    "bronze": ("total", "qtd"),
    "gold": ("quantity", "gross", "net", "cost", "profit", "margin_pct"),
}

_BRONZE_TABLES_BY_NAME = {table.name: table for table in tables.BRONZE_TABLES}


def bronze_profile(
    spark: SparkSession,
    source: str,
    names: Sequence[str] = tuple(_BRONZE_TABLES_BY_NAME),
) -> DataFrame:
    """Profile every source column of the named tables (by default, the four bronze tables)."""

    def build_profile(name: str) -> DataFrame:
        df = Lake(spark, source).read(_BRONZE_TABLES_BY_NAME.get(name, Table(name)))
        order_by = [column for column in ROW_ORDER if column in df.columns]
        return profiles.profile_table(
            df, name, order_by, skip=("row_no", "received_at")
        )

    return union_all(map(build_profile, names))


def format_census(spark: SparkSession, source: str) -> DataFrame:
    """Report the distribution of formats in the raw dates, locations and email addresses."""
    lake = Lake(spark, source)
    return profiles.format_census(
        lake.read(tables.BRONZE_SALES), lake.read(tables.BRONZE_CUSTOMERS)
    )


def category_spellings(spark: SparkSession, source: str) -> DataFrame:
    """List every raw category spelling with its frequency and normalized category."""
    return profiles.category_spellings(Lake(spark, source).read(tables.BRONZE_PRODUCTS))


def duplicate_product_codes(spark: SparkSession, source: str) -> DataFrame:
    """List catalogue rows with duplicate codes and the fan-out each would cause in a sales join."""
    lake = Lake(spark, source)
    return profiles.duplicate_product_codes(
        lake.read(tables.BRONZE_PRODUCTS), lake.read(tables.BRONZE_SALES)
    )


def cost_history_stats(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the price histories: lengths, invalid entries and products with no cost."""
    layers = Layers(spark, source)
    return profiles.cost_history_stats(
        layers.lake.read(tables.BRONZE_COSTS),
        layers.costs,
        layers.lake.read(tables.BRONZE_PRODUCTS),
    )


def constraint_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check the ERP exports against the warehouse constraints before a load."""
    lake = Lake(spark, source)
    return constraints.audit_exports(
        lake.read(tables.ERP_ORDER_LINES),
        lake.read(tables.ERP_CUSTOMERS),
        lake.read(tables.ERP_PRODUCTS),
    )


def cleaning_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the rejected bronze rows with their raw values, and row counts per cleaning step."""
    bronze_dfs = _read_bronze_tables(spark, source)
    lake = Lake(spark, target)
    rejected_df = lake.write(CLEANING_REJECTS, _union_rejected_rows(bronze_dfs))
    lake.write(CLEANING_STEPS, rejects.cleaning_steps(bronze_dfs, rejected_df))
    return rejected_df.drop("raw")


def cleaning_steps(spark: SparkSession, source: str) -> DataFrame:
    """Count each bronze table's rows before and after each cleaning step."""
    bronze_dfs = _read_bronze_tables(spark, source)
    return rejects.cleaning_steps(bronze_dfs, _union_rejected_rows(bronze_dfs))


def _read_bronze_tables(spark: SparkSession, source: str) -> dict[Table, DataFrame]:
    return {table: Lake(spark, source).read(table) for table in tables.BRONZE_TABLES}


def _union_rejected_rows(bronze_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        rejects.rejected_rows(table, df) for table, df in bronze_dfs.items()
    )


def describe_measures(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for bronze and gold measures."""
    layers = Layers(spark, source)
    stats_df = statistics.describe(
        layers.lake.read(tables.BRONZE_SALES).select(*DESCRIBED_COLUMNS["bronze"]),
        layers.fact.select(*DESCRIBED_COLUMNS["gold"]),
    )
    measures_df = constant_rows(
        spark,
        (
            {"layer": layer, "measure": name}
            for layer, names in DESCRIBED_COLUMNS.items()
            for name in names
        ),
    )
    return measures_df.join(stats_df, "measure", "left").selectExpr(
        "layer", "measure", "coalesce(n, 0) AS n", *statistics.STATISTIC_NAMES
    )


def sales_histograms(
    spark: SparkSession, source: str, bins: Mapping[str, int] | None = None
) -> DataFrame:
    """Build equal-width histograms of the raw sales; `bins` maps each column to its bin count."""
    return statistics.histograms(
        Lake(spark, source).read(tables.BRONZE_SALES), bins or SALES_BINS
    )


def gold_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the stored gold fact table: schema, nulls, coverage and totals.

    If the fact table does not exist in `source`, it is first built under `target`.
    """
    lake = Lake(spark, source)
    if not lake.holds(FACT_SALES):
        lake = Lake(spark, target)
        gold_fact_sales(spark, source, lake.root)
    return validate_fact(lake.read_checked(FACT_SALES))
