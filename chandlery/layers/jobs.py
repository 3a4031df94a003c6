"""Jobs that write one silver or gold table under `target` and return its stored rows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from chandlery.layers import gold, lineage, silver, tables
from chandlery.layers.build import Bronze, write_fact, write_silver
from chandlery.layers.model import Layers
from chandlery.operators.reshape import sized_for
from chandlery.sources import tables as sources
from chandlery.sources.lake import Lake


def silver_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the sales feed, dropping duplicates and rows with unparseable dates."""
    bronze = Lake(spark, source).read(sources.BRONZE_SALES)
    with sized_for(spark, bronze.count()):
        return write_silver(
            Lake(spark, target), tables.SILVER_SALES, silver.clean_sales, bronze
        )


def silver_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the product feed: parse prices, normalize categories and deduplicate by code."""
    bronze = Lake(spark, source).read(sources.BRONZE_PRODUCTS)
    return write_silver(
        Lake(spark, target), tables.SILVER_PRODUCTS, silver.clean_products, bronze
    )


def silver_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the customer feed. `raw_location` is stored but not returned."""
    source_lake = Lake(spark, source)
    return write_silver(
        Lake(spark, target),
        tables.SILVER_CUSTOMERS,
        silver.clean_customers,
        source_lake.read(sources.BRONZE_CUSTOMERS),
        source_lake.read(sources.STATE_NAMES),
    ).drop("raw_location")


def silver_costs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    exchange_rate: Decimal = silver.EXCHANGE_RATE,
) -> DataFrame:
    """Reduce each product's price history to its latest import cost in BRL."""
    bronze = Lake(spark, source).read(sources.BRONZE_COSTS)
    return write_silver(
        Lake(spark, target),
        tables.SILVER_COSTS,
        silver.clean_costs,
        bronze,
        exchange_rate,
    )


def gold_fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the sales fact table from the silver tables, with channel, cost, profit and margin."""
    layers = Layers(spark, source)
    with sized_for(spark, layers.fact_source().count()):
        return write_fact(Lake(spark, target), layers.build_fact())


def gold_dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension, one row per customer."""
    return Lake(spark, target).write(
        tables.DIM_CUSTOMERS, Layers(spark, source).build_customers()
    )


def gold_dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension with list price, import cost and unit margin."""
    return Lake(spark, target).write(
        tables.DIM_PRODUCTS, Layers(spark, source).build_products()
    )


def dashboard_frame(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join the stored gold tables into the denormalized table used by dashboards.

    Gold tables missing from `source` are first written under `target`.
    """
    layers = Layers(spark, source)
    target_lake = Lake(spark, target)
    missing = [
        table for table in tables.STAR_PRIMARY_KEYS if not layers.lake.holds(table)
    ]
    layers.copy_to(target_lake, *missing)
    gold_dfs = (
        (target_lake if table in missing else layers.lake).read(table)
        for table in tables.STAR_PRIMARY_KEYS
    )
    return gold.dashboard_frame(*gold_dfs, stored=True)


def sale_lineage(
    spark: SparkSession, source: str, exchange_rate: Decimal = silver.EXCHANGE_RATE
) -> DataFrame:
    """Trace every gold sale to the bronze records and the cost entry it was derived from."""
    bronze_dfs = map(
        Lake(spark, source).read, (*sources.BRONZE_TABLES, sources.STATE_NAMES)
    )
    return lineage.build_sale_lineage(Bronze(*bronze_dfs), exchange_rate)
