"""Revenue in total, over time, by channel and by state.

The unpartitioned windows here only run over small aggregates: months, weekdays, channels or states.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, dates, aliased_columns
from chandlery.functions.measures import (
    SALES_AGGREGATES,
    mean,
    money_total,
    only_if,
    percent,
    percent_change,
    safe_divide,
    percent_of_total,
    total,
)
from chandlery.functions.money import to_money_total
from chandlery.sources.scratch import materialize

TOP_N_STATES = 8

# Sales aggregates that do not require cost data.
_REVENUE_AGGREGATES = {
    "net": money_total("gross"),
    "n_sales": "count(*)",
    "avg_ticket": mean("gross"),
}


def executive_summary(fact: DataFrame) -> DataFrame:
    """Return the period's totals, mean margin and average ticket sizes in one row."""
    money_totals = {name: money_total(name) for name in ("gross", "net", "profit")}
    customer_totals = fact.groupBy("customer_id").agg(
        *aliased_columns(
            **money_totals,
            quantity=total("quantity"),
            n_sales="count(*)",
            n_priced="count(net)",
            margins="sum(margin_pct)",
            n_margins="count(margin_pct)",
        )
    )
    return customer_totals.agg(
        *aliased_columns(
            **money_totals,
            avg_margin_pct=safe_divide("sum(margins)", "sum(n_margins)"),
            n_sales=total("n_sales"),
            quantity=total("quantity"),
            ticket_per_sale=safe_divide("sum(net)", "sum(n_priced)"),
            ticket_per_customer=mean(only_if("customer_id IS NOT NULL", "net")),
        )
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Return monthly totals, margin, change from the previous month with sales, and running total."""
    month_window = "OVER (ORDER BY year, month)"
    monthly_totals = fact.groupBy("year", "month").agg(
        *aliased_columns(**SALES_AGGREGATES)
    )
    return monthly_totals.select(
        "year",
        "month",
        *aliased_columns(year_month=dates.year_month("make_date(year, month, 1)")),
        "net",
        "profit",
        "n_sales",
        "quantity",
        *aliased_columns(
            margin_pct=percent("profit", "net"),
            change_pct=percent_change("net", f"lag(net) {month_window}"),
            cumulative_net=to_money_total(f"sum(net) {month_window}"),
        ),
    )


def yearly_revenue(fact: DataFrame) -> DataFrame:
    """Return yearly totals, margin and change from the previous year with sales."""
    change_pct = percent_change("net", "lag(net) OVER (ORDER BY year)")
    yearly_totals = fact.groupBy("year").agg(*aliased_columns(**SALES_AGGREGATES))
    return yearly_totals.withColumns(
        column_map(margin_pct=percent("profit", "net"), change_pct=change_pct)
    )


def month_year_cells(sales: DataFrame) -> DataFrame:
    """Return revenue for every combination of observed month and year, filling gaps with 0."""
    return (
        sales.groupBy("year", "month")
        .agg(*aliased_columns(**_REVENUE_AGGREGATES))
        .groupBy("year")
        .agg(
            *aliased_columns(
                cells="map_from_entries(collect_list((month, (net, n_sales))))"
            )
        )
        .selectExpr(
            "*",
            "array_distinct(flatten(collect_list(map_keys(cells)) OVER ())) AS months",
        )
        .selectExpr("*", "explode(months) AS month")
        .selectExpr(
            "month",
            "year",
            "coalesce(cells[month].net, 0) AS net",
            "coalesce(cells[month].n_sales, 0) AS n_sales",
        )
    )


def month_year_pivot(sales: DataFrame) -> DataFrame:
    """Pivot revenue to one row per month and one column per year."""
    long_df = materialize(month_year_cells(sales))
    return long_df.groupBy("month").pivot("year").agg(F.first("net"))


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Return revenue per day of the week, flagging days above the median sales count as `busy`."""
    return (
        sales.groupBy(*aliased_columns(weekday="weekday(sale_date)"))
        .agg(
            *aliased_columns(
                weekday_name=dates.weekday_name("min(sale_date)"), **_REVENUE_AGGREGATES
            )
        )
        .selectExpr("*", "n_sales > median(n_sales) OVER () AS busy")
    )


def seasonality(sales: DataFrame) -> DataFrame:
    """Return revenue per month of the year, aggregated across all years."""
    by_month = sales.groupBy("month", "quarter")
    return by_month.agg(
        *aliased_columns(
            **_REVENUE_AGGREGATES, high_season=dates.is_high_season("month")
        )
    )


def channel_performance(fact: DataFrame) -> DataFrame:
    """Return each channel's revenue, margin, share, average ticket and sales per customer."""
    metrics = aliased_columns(
        net=money_total("net"),
        profit=money_total("profit"),
        n_sales="count(*)",
        n_customers="count(DISTINCT customer_id)",
        avg_ticket=mean("net"),
    )
    ratios = column_map(
        margin_pct=percent("profit", "net"),
        share_pct=percent_of_total("net"),
        sales_per_customer=safe_divide("n_sales", "n_customers"),
    )
    return fact.groupBy("channel").agg(*metrics).withColumns(ratios)


def state_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue, sales count and buyer count per state, for known customers only."""
    rank = "row_number() OVER (ORDER BY net DESC, state)"
    return (
        sales.groupBy("customer_id")
        .agg(*aliased_columns(**_REVENUE_AGGREGATES))
        .join(customers, "customer_id")
        .groupBy("state")
        .agg(
            *aliased_columns(
                net=money_total("net"), n_sales="sum(n_sales)", n_customers="count(*)"
            )
        )
        .withColumns(column_map(share_pct=percent_of_total("net"), rank=rank))
        .selectExpr("*", f"rank <= {TOP_N_STATES} AS top_eight")
    )
