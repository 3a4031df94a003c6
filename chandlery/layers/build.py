"""Write the silver and gold tables, with audit metrics for dropped and flagged rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation

from chandlery.layers import gold, silver, tables
from chandlery.operators.reshape import sized_for
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table


@dataclass(frozen=True)
class Bronze:
    """The four bronze feeds, the valid states, and the columns that define each feed's row order."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame
    costs: DataFrame
    states: DataFrame
    order: Sequence[str] = silver.ROW_ORDER


def write_silver(
    lake: Lake, table: Table, clean_fn: Callable[..., DataFrame], *inputs: object
) -> DataFrame:
    """Apply `clean_fn` to the inputs and write the result together with its audit metrics."""
    audit = Observation()
    return lake.write(table, clean_fn(*inputs, audit=audit), audit)


def write_fact(lake: Lake, fact: DataFrame) -> DataFrame:
    """Write the sales fact table and report the total and loss-making sale counts."""
    metrics = {"sales": "count(*)", "loss_making_sales": "count_if(profit < 0)"}
    return lake.write(tables.FACT_SALES, fact, **metrics)


def write_layers(
    lake: Lake, bronze: Bronze, exchange_rate: Decimal = silver.EXCHANGE_RATE
) -> dict[Table, DataFrame]:
    """Write the four silver tables, build gold from them, and commit all seven as one version.

    This runs a count on the bronze sales, so they should already be materialized.
    """
    with lake.draft() as draft, sized_for(lake.spark, bronze.sales.count()):
        return _write_layers(draft, bronze, exchange_rate)


def _write_layers(
    lake: Lake, bronze: Bronze, exchange_rate: Decimal
) -> dict[Table, DataFrame]:
    order = bronze.order
    silver_dfs = {}

    def clean_and_write(
        table: Table, clean_fn: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        silver_dfs[table] = write_silver(lake, table, clean_fn, *inputs, order)
        return silver_dfs[table]

    def write_customer_tables() -> DataFrame:
        silver_customers = clean_and_write(
            tables.SILVER_CUSTOMERS,
            silver.clean_customers,
            bronze.customers,
            bronze.states,
        )
        return lake.write(
            tables.DIM_CUSTOMERS, gold.build_dim_customers(silver_customers, order)
        )

    sales, silver_products, costs, dim_customers = run_concurrently(
        lake.spark,
        lambda: clean_and_write(tables.SILVER_SALES, silver.clean_sales, bronze.sales),
        lambda: clean_and_write(
            tables.SILVER_PRODUCTS, silver.clean_products, bronze.products
        ),
        lambda: clean_and_write(
            tables.SILVER_COSTS, silver.clean_costs, bronze.costs, exchange_rate
        ),
        write_customer_tables,
    )
    fact, dim_products = run_concurrently(
        lake.spark,
        lambda: write_fact(
            lake, gold.build_full_fact_sales(sales, dim_customers, costs)
        ),
        lambda: lake.write(
            tables.DIM_PRODUCTS, gold.build_dim_products(silver_products, costs)
        ),
    )
    return silver_dfs | {
        tables.FACT_SALES: fact,
        tables.DIM_CUSTOMERS: dim_customers,
        tables.DIM_PRODUCTS: dim_products,
    }
