"""Inventory planning: stock cover, reorder points and order quantities."""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame

from chandlery.functions import dates, literal, aliased_columns
from chandlery.functions.measures import safe_divide, total
from chandlery.functions.money import to_money_total
from chandlery.sources.scratch import materialize

COVER_MONTHS = 3

_ON_HAND = "greatest(stock, 0)"
_DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class StockPolicy:
    """Planning assumptions. Lead times and ordering cost are fallbacks for products without data."""

    history_months: int = 12
    service_level: float = 0.95
    import_lead_months: float = 2.0
    domestic_lead_months: float = 0.5
    cost_per_order: float = 150.0
    yearly_holding_rate: float = 0.25


def _aggregate_monthly_units(lines: DataFrame) -> DataFrame:
    """Sum `units` per product and month; `age` counts months back from the latest sales line."""
    grouped = lines.groupBy(
        "product_id", *aliased_columns(month=dates.month_from_key("date_key"))
    )
    monthly_units = materialize(grouped.agg(*aliased_columns(units="sum(quantity)")))
    with_latest_month = monthly_units.withColumn(
        "latest", monthly_units.selectExpr("max(month)").scalar()
    )
    return with_latest_month.selectExpr(
        "product_id", "units", "int(months_between(latest, month)) AS age"
    )


def stock_cover(
    lines: DataFrame, products: DataFrame, months: int = COVER_MONTHS
) -> DataFrame:
    """Compute stock cover and shortfall per product from the last `months` of completed lines."""
    recent_units = _aggregate_monthly_units(lines).filter(f"age < {months}")
    units_sold = recent_units.groupBy("product_id").agg(
        *aliased_columns(units="sum(units)")
    )
    demand = f"greatest(units, 0) / {months}"
    shortfall = f"greatest(units - {_ON_HAND}, 0)"
    return products.join(units_sold, "product_id", "left").select(
        "product_id",
        "stock",
        *aliased_columns(
            recent_units="coalesce(units, 0)",
            monthly_demand=demand,
            months_of_cover=safe_divide(_ON_HAND, demand),
            shortfall=shortfall,
            purchase_cost=to_money_total(f"{shortfall} * unit_cost"),
        ),
    )


def _compute_demand_stats(lines: DataFrame, history_months: int) -> DataFrame:
    """Compute `mean` and `variance` of monthly units per product; months without sales count as 0."""
    recent_units = _aggregate_monthly_units(lines).filter(f"age < {history_months}")
    return (
        recent_units.groupBy("product_id")
        .agg(*aliased_columns(units=total("units"), squares="sum(pow(units, 2))"))
        .withColumn("n", recent_units.selectExpr("max(age) + 1").scalar())
        .selectExpr(
            "product_id",
            "units / n AS mean",
            "try_divide(squares - pow(units, 2) / n, n - 1) AS variance",
        )
    )


def build_reorder_plan(
    lines: DataFrame,
    products: DataFrame,
    landed_costs: DataFrame,
    supply_terms: DataFrame,
    policy: StockPolicy = StockPolicy(),
) -> DataFrame:
    """Compute each product's reorder point, order quantity and units to order now.

    The reorder point is lead time demand plus safety stock for demand and lead time variability.
    The order quantity is the economic order quantity (EOQ), which balances ordering and holding
    costs, capped at one year's demand. Without a unit cost it falls back to one month's demand.
    Products with shipments in `landed_costs` use their last landed cost. Lead time and ordering
    cost use the observed values in `supply_terms`, falling back to the quoted lead time and then
    to `policy`. Open orders count towards the inventory position.
    """
    default_lead_times = f"{policy.domestic_lead_months}, {policy.import_lead_months}"
    planning_inputs = (
        products.join(
            _compute_demand_stats(lines, policy.history_months), "product_id", "left"
        )
        .join(landed_costs, "product_id", "left")
        .join(supply_terms, "product_id", "left")
        .selectExpr(
            "product_id",
            "stock",
            "greatest(mean, 0) AS monthly_demand",
            "sqrt(greatest(variance, 0)) AS demand_std",
            "if(last_landed > 0, last_landed, if(unit_cost > 0, unit_cost, NULL)) AS unit_cost",
            f"coalesce(coalesce(lead_days, quoted_days) / {_DAYS_PER_MONTH}, "
            f"if(n_shipments IS NULL, {default_lead_times})) AS lead_months",
            f"coalesce(lead_days_std / {_DAYS_PER_MONTH}, 0) AS lead_months_std",
            f"coalesce(cost_per_order, {policy.cost_per_order}) AS cost_per_order",
            "coalesce(on_order, 0) AS on_order",
        )
    )
    z_score = max(NormalDist().inv_cdf(policy.service_level), 0.0)
    lead_time_demand_std = (
        "hypot(demand_std * sqrt(lead_months), monthly_demand * lead_months_std)"
    )
    safety_stock = (
        f"if(monthly_demand > 0, ceil({literal(z_score)} * {lead_time_demand_std}), 0)"
    )
    yearly_demand = "12 * monthly_demand"
    holding_cost = f"unit_cost * {policy.yearly_holding_rate}"
    eoq = f"sqrt(try_divide(2 * {yearly_demand} * cost_per_order, {holding_cost}))"
    inventory_position = f"({_ON_HAND} + on_order)"
    order_now = f"if({inventory_position} <= reorder_point, reorder_point + order_quantity - {inventory_position}, 0)"
    return (
        planning_inputs.selectExpr("*", f"{safety_stock} AS safety_stock")
        .selectExpr(
            "*",
            "ceil(monthly_demand * lead_months) + safety_stock AS reorder_point",
            f"ceil(least(coalesce({eoq}, monthly_demand), {yearly_demand})) AS order_quantity",
        )
        .selectExpr("*", f"{order_now} AS order_now")
        .selectExpr("*", f"{to_money_total('order_now * unit_cost')} AS order_cost")
    )
