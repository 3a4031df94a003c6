"""Read access to the warehouse tables in a directory, whether or not they have been loaded."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators.joins import lookup
from chandlery.sources import tables as sources
from chandlery.sources.lake import Lake
from chandlery.warehouse import dimensions, tables
from chandlery.warehouse.lines import (
    repartition_by_order,
    build_priced_lines,
    add_partition_columns,
)


class WarehouseModel:
    """Report inputs, read from loaded tables if present and otherwise derived from the exports."""

    def __init__(self, spark: SparkSession, source: str):
        self.lake = Lake(spark, source)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self.lake.read_or(
            tables.DIM_CUSTOMERS,
            lambda: dimensions.customers(
                self.lake.read(sources.ERP_CUSTOMERS),
                self.lake.read(sources.STATE_NAMES),
            ),
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.lake.read_or(
            tables.DIM_PRODUCTS,
            lambda: dimensions.products(self.lake.read(sources.ERP_PRODUCTS)),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines of all statuses. Surrogate keys exist only if the fact table is loaded."""
        return self._monthly_lines.drop(*tables.LAYOUT_COLUMNS)

    @cached_property
    def wide(self) -> DataFrame:
        """The wide view: order lines joined with customer and product attributes."""
        customers_df = self.customers.select("customer_id", *tables.CUSTOMER_ATTRIBUTES)
        products_df = self.products.select("product_id", *tables.PRODUCT_ATTRIBUTES)
        lines_df = lookup(self._monthly_lines, customers_df, "customer_id")
        return lookup(lines_df, products_df, "product_id").selectExpr(
            *tables.WIDE_VIEW_COLUMNS
        )

    @cached_property
    def _monthly_lines(self) -> DataFrame:
        if self.lake.holds(tables.FACT_LINES):
            return self.lake.read(tables.FACT_LINES)
        raw_df = repartition_by_order(self.lake.read(sources.ERP_ORDER_LINES))
        return add_partition_columns(build_priced_lines(raw_df, self.products))
