"""A bucketed sales fact table in the SQL catalog, for deliveries of any size.

The standard load assumes that a delivery is small enough to broadcast. A larger one, such as a
year of sales from an acquired shop, would make it shuffle every stored id and both dimensions.
Here those tables are bucketed by their join keys, so only the delivery is shuffled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from chandlery.incremental.tables import FACT_SALES
from chandlery.ingest.feeds import DELIVERY_ORDER
from chandlery.layers import gold, silver, tables
from chandlery.layers.model import Layers
from chandlery.operators.buckets import find_hot_keys, salted_join_sql, add_salted_keys
from chandlery.session import run_concurrently
from chandlery.sources.catalog import Database
from chandlery.sources.scratch import materialize
from chandlery.sources.tables import Table

SALES = Table("bulk_fact_sales", FACT_SALES.columns, bucket_by="sale_id")
CUSTOMERS = Table(
    "bulk_customers", tables.DIM_CUSTOMERS.columns, bucket_by="customer_id"
)
COSTS = Table("bulk_costs", tables.SILVER_COSTS.columns, bucket_by="product_id")

_DIMENSION_KEYS = ("customer_id", "product_id")


class BucketedSalesStore(Database):
    """The sales fact bucketed by `sale_id`, with customers and costs bucketed by their keys."""

    def start(self, layers: Layers) -> None:
        """Create the three tables, populating any that have never been written from `layers`."""

        def initialize_table(table: Table, build_df: Callable[[], DataFrame]) -> None:
            self.create(table)
            if not self.lake.holds(table):
                self.insert(table, build_df(), overwrite=True, file_id="bigint(NULL)")

        run_concurrently(
            self.spark,
            partial(initialize_table, SALES, lambda: layers.fact),
            partial(initialize_table, CUSTOMERS, lambda: layers.customers),
            partial(initialize_table, COSTS, lambda: layers.costs),
        )

    def add(self, delivered: DataFrame) -> DataFrame:
        """Insert the delivered sales that are not stored yet, and return the full fact table."""
        return self.insert(SALES, self.enriched(materialize(self.unseen(delivered))))

    def unseen(self, delivered: DataFrame) -> DataFrame:
        """Clean the delivered sales and return those whose `sale_id` is not in the fact table."""
        # Materialize first, or the join would repartition the fact to match the cleaned sales.
        sales = materialize(
            silver.clean_sales(delivered, DELIVERY_ORDER, keep=["file_id"])
        )
        return sales.join(self.read(SALES), "sale_id", "left_anti")

    def enriched(self, sales: DataFrame) -> DataFrame:
        """Build fact rows by joining cleaned, materialized sales to customers and costs."""
        hot_keys = materialize(find_hot_keys(sales, _DIMENSION_KEYS, self.buckets))
        customers_table = self.name(CUSTOMERS)
        costs_table = self.name(COSTS)
        customer_join_sql = salted_join_sql(
            "{sales}", customers_table, "{hot}", "customer_id", ["state"]
        )
        cost_join_sql = salted_join_sql(
            f"({customer_join_sql})",
            costs_table,
            "{hot}",
            "product_id",
            ["unit_cost_brl"],
        )
        joined = self.spark.sql(
            cost_join_sql,
            sales=add_salted_keys(sales, _DIMENSION_KEYS, hot_keys),
            hot=hot_keys,
        )
        return gold.with_profit_from_unit_cost(joined).selectExpr(
            "*", f"{gold.SALE_CHANNEL} AS channel"
        )
