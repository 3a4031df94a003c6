"""Revenue forecasting and inventory planning jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from chandlery.costing.landed import compute_landed_costs
from chandlery.forecasting import demand, seasonal, stock, supply, trend
from chandlery.forecasting.series import build_monthly_series
from chandlery.layers.model import Layers
from chandlery.layers.tables import DIM_CUSTOMERS, SILVER_PRODUCTS
from chandlery.operators.joins import lookup
from chandlery.sources.lake import Lake, observe
from chandlery.sources.tables import (
    ERP_IMPORTS,
    ERP_LEAD_TIMES,
    ERP_PURCHASE_ORDERS,
    Table,
)
from chandlery.warehouse.lines import filter_completed
from chandlery.warehouse.model import WarehouseModel

FORECAST_REPORT = Table("forecast_report")
SEASONAL_FORECAST = Table("seasonal_forecast")
DEMAND_FORECAST = Table("demand_forecast")

PRODUCT_KEYS = ("product_id",)


def _load_monthly_series(
    spark: SparkSession, source: str, by: Sequence[str]
) -> DataFrame:
    """Load monthly series grouped by `by`, inner joining customers or products as needed."""
    layers = Layers(spark, source)
    sales = layers.sales
    missing_columns = set(by) - set(sales.columns)
    if missing_columns & set(DIM_CUSTOMERS.columns):
        sales = lookup(sales, layers.customers, "customer_id", "inner")
    if missing_columns & set(SILVER_PRODUCTS.columns):
        sales = lookup(sales, layers.catalogue, "product_id", "inner")
    return build_monthly_series(sales, by)


def forecast_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: int = trend.MOVING_AVERAGE_WINDOW,
    average_horizon: int = trend.MOVING_AVERAGE_HORIZON,
    trend_horizon: int = trend.TREND_HORIZON,
) -> DataFrame:
    """Write the company-wide moving average and linear trend revenue forecasts."""
    company_series = _load_monthly_series(spark, source, ())
    forecasts = trend.combine_forecasts(
        company_series, (), window, average_horizon, trend_horizon
    )
    return Lake(spark, target).write(FORECAST_REPORT, forecasts)


def forecast_moving_average(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = PRODUCT_KEYS,
    window: int = trend.MOVING_AVERAGE_WINDOW,
    horizon: int = trend.MOVING_AVERAGE_HORIZON,
) -> DataFrame:
    """Smooth each series' monthly revenue with a moving average and project it."""
    return trend.moving_average(
        _load_monthly_series(spark, source, by), by, window, horizon
    )


def forecast_linear_trend(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = PRODUCT_KEYS,
    horizon: int = trend.TREND_HORIZON,
) -> DataFrame:
    """Fit a linear trend to each series' monthly revenue and project it."""
    return trend.compute_linear_trend(
        _load_monthly_series(spark, source, by), by, horizon
    )


def forecast_model_metrics(
    spark: SparkSession, source: str, by: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Report each series' trend direction, goodness of fit and monthly volatility."""
    return trend.compute_model_metrics(_load_monthly_series(spark, source, by), by)


def forecast_band(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("state", "category"),
    horizon: int = trend.TREND_HORIZON,
) -> DataFrame:
    """Project each series' revenue with an uncertainty band."""
    return trend.compute_trend_band(
        _load_monthly_series(spark, source, by), by, horizon
    )


def forecast_backtest(
    spark: SparkSession, source: str, by: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Compare the out-of-sample errors of the linear trend and the moving average."""
    return trend.backtest(_load_monthly_series(spark, source, by), by)


def seasonal_decomposition(
    spark: SparkSession, source: str, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Decompose each series' monthly revenue into trend, seasonal and remainder components."""
    return seasonal.decompose(_load_monthly_series(spark, source, by), by)


def seasonal_forecast_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    by: Sequence[str] = ("state",),
) -> DataFrame:
    """Evaluate the seasonal model against a linear trend baseline on a six-month holdout."""
    observation = Observation()
    observed_df = observe(
        seasonal.evaluate_holdout(_load_monthly_series(spark, source, by), by),
        observation,
        model_error="sum(abs(forecast - actual))",
        baseline_error="sum(abs(baseline - actual))",
    )
    return Lake(spark, target).write(SEASONAL_FORECAST, observed_df, observation)


def product_demand_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    horizon: int = demand.HORIZON,
    hold_out: bool = True,
) -> DataFrame:
    """Forecast units per product for `horizon` months and report model and moving average errors.

    Set `hold_out=False` to forecast the months after the latest sale, for use in purchasing.
    """
    forecast = demand.demand_forecast(Layers(spark, source).sales, horizon, hold_out)
    observation = Observation()
    observed_df = observe(
        forecast,
        observation,
        model_error="sum(abs(forecast - actual))",
        baseline_error="sum(abs(baseline - actual))",
        model_squared_error="sum(pow(forecast - actual, 2))",
        baseline_squared_error="sum(pow(baseline - actual, 2))",
    )
    return Lake(spark, target).write(DEMAND_FORECAST, observed_df, observation)


def stock_cover(
    spark: SparkSession, source: str, months: int = stock.COVER_MONTHS
) -> DataFrame:
    """Compare each product's stock with its recent demand to identify shortfalls."""
    warehouse = WarehouseModel(spark, source)
    return stock.stock_cover(
        filter_completed(warehouse.lines), warehouse.products, months
    )


def supplier_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Report quoted and actual lead times, ordering costs and units on order per product."""
    lake = Lake(spark, source)
    return supply.compute_supply_terms(
        *map(lake.read_if_present, (ERP_PURCHASE_ORDERS, ERP_LEAD_TIMES))
    )


def stock_optimisation(
    spark: SparkSession, source: str, policy: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute each product's reorder point and order quantity.

    `policy` overrides `StockPolicy` defaults, such as the service level.
    """
    warehouse = WarehouseModel(spark, source)
    landed_costs = compute_landed_costs(
        warehouse.lake.read(ERP_IMPORTS), warehouse.products
    )
    supply_terms = supplier_lead_times(spark, source)
    stock_policy = stock.StockPolicy(**(policy or {}))
    return stock.build_reorder_plan(
        filter_completed(warehouse.lines),
        warehouse.products,
        landed_costs,
        supply_terms,
        stock_policy,
    )
