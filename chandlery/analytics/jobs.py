"""Business analytics jobs. `source` contains either the bronze tables or the built layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import customers, facets, products, report, revenue, sketches
from chandlery.layers.gold import dashboard_frame
from chandlery.layers.model import Layers
from chandlery.operators.statistics import histograms
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table
from chandlery.warehouse.model import WarehouseModel

ANALYSIS_REPORT = Table("analysis_report")
BUYER_SKETCHES = Table("buyer_sketches")

CUSTOMER_BINS = {"n_sales": 20, "sales_per_30_days": 15}

# Default dashboard filters: the top two categories in the 2024 high season.
DEFAULT_SELECTION = {
    "year": (2024,),
    "month": (1, 2, 7, 12),
    "category": ("Eletrônicos", "Propulsão"),
}


def analysis_report(
    spark: SparkSession, source: str, target: str | None = None, length: int = 5
) -> DataFrame:
    """Write the management report: totals, months, channels, weekdays, top performers and losses."""
    report_df = report.analysis_report(Layers(spark, source).fact, length)
    return Lake(spark, target).write(ANALYSIS_REPORT, report_df)


def executive_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the period's revenue, profit, margin, volume and average ticket sizes in one row."""
    return revenue.executive_summary(Layers(spark, source).fact)


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Show revenue, profit and margin per month, with revenue growth and the running total."""
    return revenue.monthly_revenue(Layers(spark, source).fact)


def yearly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compare the years by revenue, profit, volume and margin."""
    return revenue.yearly_revenue(Layers(spark, source).fact)


def month_year_matrix(
    spark: SparkSession, source: str, wide: bool = False
) -> DataFrame:
    """Show revenue by month and year in long format or, if `wide`, pivoted by year."""
    build_matrix = revenue.month_year_pivot if wide else revenue.month_year_cells
    return build_matrix(Layers(spark, source).sales)


def weekday_sales(spark: SparkSession, source: str) -> DataFrame:
    """Show sales and revenue per day of the week."""
    return revenue.weekday_sales(Layers(spark, source).sales)


def seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Show revenue per month of the year, with the high season flagged."""
    return revenue.seasonality(Layers(spark, source).sales)


def channel_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare store and online sales."""
    return revenue.channel_performance(Layers(spark, source).fact)


def state_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Rank the states by revenue."""
    layers = Layers(spark, source)
    return revenue.state_revenue(layers.sales, layers.customers)


def product_margins(spark: SparkSession, source: str) -> DataFrame:
    """List every product sold, ranked by revenue and by lowest margin."""
    layers = Layers(spark, source)
    return products.product_margins(layers.fact, layers.catalogue)


def loss_products(spark: SparkSession, source: str) -> DataFrame:
    """List the loss-making products, largest loss first."""
    layers = Layers(spark, source)
    return products.loss_products(layers.fact, layers.catalogue)


def price_review(spark: SparkSession, source: str) -> DataFrame:
    """Report the cause of the loss and the break-even list price for each loss-making product."""
    layers = Layers(spark, source)
    return products.price_review(layers.fact, layers.catalogue, layers.costs)


def product_rankings(
    spark: SparkSession,
    source: str,
    criteria: Sequence[str] = tuple(products.RANKING_CRITERIA),
    length: int = 10,
) -> DataFrame:
    """Rank the top products by revenue ('receita'), profit ('lucro') and 'volume'."""
    layers = Layers(spark, source)
    return products.product_rankings(layers.fact, layers.catalogue, criteria, length)


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare the product categories."""
    layers = Layers(spark, source)
    return products.category_performance(layers.fact, layers.catalogue)


def top_customers(spark: SparkSession, source: str, length: int = 10) -> DataFrame:
    """List the top customers by revenue, nationwide and in each state."""
    layers = Layers(spark, source)
    return customers.top_customers(layers.fact, layers.customers, length)


def customer_value_pareto(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's value and the Pareto curve of revenue."""
    layers = Layers(spark, source)
    return customers.customer_value_pareto(layers.fact, layers.customers)


def customer_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Compute active period and purchase frequency per customer; flag one-time and inactive ones."""
    layers = Layers(spark, source)
    return customers.customer_frequency(layers.sales, layers.customers).drop(
        "net", "email_valid"
    )


def customer_base_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the customer base's revenue concentration, churn and purchase frequency in one row."""
    layers = Layers(spark, source)
    frequency = customers.customer_frequency(layers.sales, layers.customers)
    return customers.customer_base_summary(frequency)


def customer_histograms(
    spark: SparkSession, source: str, bins: Mapping[str, int] | None = None
) -> DataFrame:
    """Build equal-width histograms of customers by purchase count and frequency."""
    layers = Layers(spark, source)
    frequency = customers.customer_frequency(layers.sales, layers.customers)
    return histograms(frequency, bins or CUSTOMER_BINS)


def unreachable_customers(spark: SparkSession, source: str) -> DataFrame:
    """List the customers with an invalid e-mail address, highest revenue first."""
    layers = Layers(spark, source)
    return customers.unreachable_customers(layers.fact, layers.customers)


def facet_filter(
    spark: SparkSession,
    source: str,
    selection: facets.Selection | None = None,
    enabled: Sequence[str] = facets.FACETS,
    rows: bool = False,
    warehouse: bool = False,
) -> DataFrame:
    """List each dashboard filter's available values or, if `rows`, the sales matching all filters.

    With `warehouse`, the filters run on the warehouse's wide view, the only source that has the
    segment facet.
    """
    if warehouse:
        df = WarehouseModel(spark, source).wide
    else:
        layers = Layers(spark, source)
        df = dashboard_frame(layers.fact, layers.customers, layers.products)
    query_fn = facets.filtered_rows if rows else facets.offered_values
    return query_fn(df, facets.opening(selection, DEFAULT_SELECTION, enabled), enabled)


def approx_distinct_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches per category and estimate distinct buyers per period."""
    layers = Layers(spark, source)
    monthly_sketches = sketches.buyer_sketches(layers.sales, layers.catalogue)
    return sketches.estimate_distinct_buyers(
        Lake(spark, target).write(BUYER_SKETCHES, monthly_sketches)
    )


def approx_ticket_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of sale amounts per state and year."""
    layers = Layers(spark, source)
    return sketches.estimate_ticket_quantiles(layers.sales, layers.customers)
