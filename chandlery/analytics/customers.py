"""Customer value and purchase behaviour. Sales are aggregated per customer before any join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import aliased_columns
from chandlery.functions.measures import (
    SALES_AGGREGATES,
    mean,
    money_total,
    percent,
    safe_divide,
)
from chandlery.operators.ranking import with_global_rank, top_k
from chandlery.operators.reshape import union_all
from chandlery.operators.statistics import describe
from chandlery.sources.scratch import materialize

INACTIVE_AFTER_DAYS = 90

_CUSTOMER_COLUMNS = ("customer_id", "full_name", "city", "state")


def _aggregate_by_customer(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        *aliased_columns(**SALES_AGGREGATES, avg_ticket=mean("net"))
    )


def top_customers(fact: DataFrame, customers: DataFrame, length: int = 10) -> DataFrame:
    """Return the top known customers by revenue per `scope`: overall ('all') and each state."""
    buyers = customers.join(_aggregate_by_customer(fact), "customer_id")
    scoped = buyers.selectExpr("*", "explode(array('all', state)) AS scope")
    return top_k(scoped, length, [F.desc("net"), "customer_id"], by=["scope"]).select(
        "scope", "rank", *_CUSTOMER_COLUMNS, "net", "profit", "n_sales", "quantity"
    )


def customer_value_pareto(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known buyer's totals, revenue rank and cumulative share of revenue."""
    buyers = customers.select(*_CUSTOMER_COLUMNS).join(
        _aggregate_by_customer(fact), "customer_id"
    )
    return with_global_rank(
        buyers, [F.desc("net"), "customer_id"], reached="net"
    ).selectExpr(
        *_CUSTOMER_COLUMNS,
        "net",
        "profit",
        "n_sales",
        "quantity",
        "avg_ticket",
        f"{percent('profit', 'net')} AS margin_pct",
        "rank",
        f"{percent('net', 'reached_all')} AS share_pct",
        f"{percent('reached', 'reached_all')} AS cumulative_pct",
    )


def unreachable_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customers without a valid e-mail address, ranked by revenue."""
    invalid = customers.filter("NOT email_valid").join(
        _aggregate_by_customer(fact), "customer_id", "left"
    )
    with_revenue = invalid.selectExpr(
        *_CUSTOMER_COLUMNS,
        "email",
        "coalesce(net, 0) AS net",
        "coalesce(n_sales, 0) AS n_sales",
    )
    return with_global_rank(with_revenue, [F.desc("net"), "customer_id"])


def compute_customer_activity(
    sales: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Compute each buyer's `n_sales`, `net`, first and last sale date and `idle_days`.

    `attributes`, if given, is left-joined on `customer_id`. Idle days are measured up to the latest
    sale in the dataset rather than today, so results on historical data are reproducible.
    """
    buyers = sales.groupBy("customer_id").agg(
        *aliased_columns(
            n_sales="count(*)",
            net=money_total("gross"),
            first_date="min(sale_date)",
            last_date="max(sale_date)",
        )
    )
    buyers = materialize(
        buyers if attributes is None else buyers.join(attributes, "customer_id", "left")
    )
    idle_days = F.datediff(buyers.selectExpr("max(last_date)").scalar(), "last_date")
    return buyers.filter("customer_id IS NOT NULL").withColumn("idle_days", idle_days)


def customer_frequency(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known buyer's active period and purchase frequency, with `net` and `email_valid`."""
    attributes = customers.selectExpr("customer_id", "email_valid", "true AS known")
    active_days = "datediff(last_date, first_date)"
    known_customers = compute_customer_activity(sales, attributes).filter("known")
    return known_customers.selectExpr(
        "customer_id",
        "n_sales",
        "first_date",
        "last_date",
        f"{active_days} AS active_days",
        f"{safe_divide('n_sales * 30', active_days)} AS sales_per_30_days",
        "n_sales = 1 AS one_time",
        "idle_days",
        f"idle_days > {INACTIVE_AFTER_DAYS} AS inactive",
        "net",
        "email_valid",
    )


def customer_base_summary(frequency: DataFrame) -> DataFrame:
    """Summarise `customer_frequency` in one row: revenue concentration, churn and medians."""
    totals = frequency.agg(
        *aliased_columns(
            n_customers="count(*)",
            all_net="sum(net)",
            n_one_time="count_if(one_time)",
            n_inactive="count_if(inactive)",
            mean_sales=mean("n_sales"),
        )
    )
    top_buyers = top_k(frequency.select("net"), 10, [F.desc("net")])
    medians = describe(frequency.select("n_sales", "active_days", "sales_per_30_days"))
    return union_all([totals, top_buyers, medians]).agg(
        *aliased_columns(
            n_customers="max(n_customers)",
            top5_pct=percent("sum(net) FILTER (WHERE rank <= 5)", "max(all_net)"),
            top10_pct=percent("sum(net)", "max(all_net)"),
            n_one_time="max(n_one_time)",
            one_time_pct=percent("max(n_one_time)", "max(n_customers)"),
            n_inactive="max(n_inactive)",
            mean_sales="max(mean_sales)",
            median_sales="max(p50) FILTER (WHERE measure = 'n_sales')",
            median_active_days="max(p50) FILTER (WHERE measure = 'active_days')",
            median_sales_per_30_days="max(p50) FILTER (WHERE measure = 'sales_per_30_days')",
        )
    )
