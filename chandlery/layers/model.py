"""Access to a folder's silver and gold tables, whether or not they have been materialized."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from chandlery.layers import gold, silver, tables
from chandlery.operators.reshape import sized_for
from chandlery.session import run_concurrently
from chandlery.sources import tables as sources
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table


class Layers:
    """Input tables for reports. Stored tables are read as is; the rest are derived from bronze.

    Derived tables are lazy, so Spark prunes the columns and joins that a report does not need.
    All stored tables are read at the same `version`, by default the latest at construction time.
    """

    def __init__(self, spark: SparkSession, source: str, version: int | None = None):
        self.lake = Lake(spark, source).as_of(version)

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned sales. Prefers the stored fact table, since later loads update only that."""
        if self.lake.holds(tables.FACT_SALES):
            return self.fact.select(*tables.SILVER_SALES.columns)
        return self._silver_sales()

    @cached_property
    def catalogue(self) -> DataFrame:
        """The cleaned products, without costs."""
        return self.lake.read_or(
            tables.SILVER_PRODUCTS,
            lambda: silver.clean_products(self.lake.read(sources.BRONZE_PRODUCTS)),
        )

    @cached_property
    def costs(self) -> DataFrame:
        """The latest unit cost of each product."""
        return self.lake.read_or(
            tables.SILVER_COSTS,
            lambda: silver.clean_costs(self.lake.read(sources.BRONZE_COSTS)),
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self.lake.read_or(tables.DIM_CUSTOMERS, self.build_customers)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.lake.read_or(tables.DIM_PRODUCTS, self.build_products)

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact table."""
        return self.lake.read_or(
            tables.FACT_SALES,
            lambda: gold.build_fact_sales(
                self._silver_sales(), self.customers, self.costs
            ),
        )

    def copy_to(self, target_lake: Lake, *requested_tables: Table) -> None:
        """Write the requested tables to another lake and commit them as one version."""
        builders = {
            tables.FACT_SALES.name: lambda: self.lake.read_or(
                tables.FACT_SALES, self.build_fact
            ),
            tables.DIM_CUSTOMERS.name: lambda: self.customers,
            tables.DIM_PRODUCTS.name: lambda: self.products,
            tables.SILVER_PRODUCTS.name: lambda: self.catalogue,
            tables.SILVER_COSTS.name: lambda: self.costs,
        }
        n_sales = 0
        if tables.FACT_SALES in requested_tables:
            n_sales = self.lake.read_or(tables.FACT_SALES, self.fact_source).count()
        with target_lake.draft() as draft, sized_for(target_lake.spark, n_sales):
            write_tasks = (
                partial(draft.write, table, builders[table.name]())
                for table in requested_tables
            )
            run_concurrently(target_lake.spark, *write_tasks)

    def start(self, target_lake: Lake, *requested_tables: Table) -> None:
        """Like `copy_to`, but skip tables that already exist in the target lake."""
        self.copy_to(
            target_lake,
            *(table for table in requested_tables if not target_lake.holds(table))
        )

    def build_customers(self) -> DataFrame:
        """Rebuild the customer dimension from the silver table."""
        if self.lake.holds(tables.SILVER_CUSTOMERS):
            return gold.build_dim_customers(
                self.lake.read(tables.SILVER_CUSTOMERS), [*tables.LINEAGE_COLUMNS]
            )
        bronze_customers = self.lake.read(sources.BRONZE_CUSTOMERS)
        states = self.lake.read(sources.STATE_NAMES)
        return gold.build_dim_customers(
            silver.clean_customers(bronze_customers, states)
        )

    def build_products(self) -> DataFrame:
        """Rebuild the product dimension from the silver tables."""
        return gold.build_dim_products(self.catalogue, self.costs)

    def build_fact(self) -> DataFrame:
        """Rebuild the sales fact table from the silver tables, optimized for a full write."""
        return gold.build_full_fact_sales(
            self._silver_sales(), self.customers, self.costs
        )

    def fact_source(self) -> DataFrame:
        """Return the stored sales that `build_fact` reads: silver if present, otherwise bronze."""
        return self.lake.read_or(
            tables.SILVER_SALES, lambda: self.lake.read(sources.BRONZE_SALES)
        )

    def _silver_sales(self) -> DataFrame:
        return self.lake.read_or(
            tables.SILVER_SALES,
            lambda: silver.clean_sales(self.lake.read(sources.BRONZE_SALES)),
        )
