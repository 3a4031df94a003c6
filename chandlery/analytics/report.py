"""The management report: totals, recent months, channels, weekdays, top performers and losses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, dates, aliased_columns
from chandlery.functions.measures import (
    SALES_AGGREGATES,
    money_total,
    percent,
    safe_divide,
    total,
)
from chandlery.operators.ranking import with_global_rank, top_k
from chandlery.operators.reshape import (
    explode_variants,
    union_all,
    append_placeholder_row,
)
from chandlery.sources.scratch import materialize


def analysis_report(fact: DataFrame, length: int = 5) -> DataFrame:
    """Build the report, one row per `section` and `position`, in a single scan of the fact table.

    `length` is the number of recent months, top products and top customers to show.
    """
    grouping_sets = [["sale_date", "channel"], ["product_id"], ["customer_id"]]
    grouped = fact.groupingSets(
        grouping_sets, "sale_date", "channel", "product_id", "customer_id"
    )
    grouped = materialize(
        grouped.agg(*aliased_columns(**SALES_AGGREGATES, n_priced="count(net)"))
    )

    totals_by_id = grouped.selectExpr(
        "*",
        "if(product_id IS NULL, 'customer', 'product') AS section",
        "coalesce(product_id, customer_id) AS id",
    )
    top_ranked = top_k(
        totals_by_id.filter("id IS NOT NULL"),
        length,
        [F.desc("net"), "id"],
        by=["section"],
    )
    unprofitable = totals_by_id.filter("product_id IS NOT NULL AND profit < 0")
    losses = with_global_rank(
        unprofitable.withColumns(column_map(section="'loss'")), ["profit", "id"]
    )
    overview = _build_overview_sections(grouped.filter("sale_date IS NOT NULL"), length)
    return union_all([overview, top_ranked, losses]).selectExpr(
        "section",
        "rank AS position",
        "coalesce(label, string(id)) AS label",
        "n_sales",
        "quantity",
        "net",
        "profit",
        f"{safe_divide('net', 'n_priced')} AS avg_ticket",
        f"{percent('profit', 'net')} AS margin_pct",
    )


def _build_overview_sections(daily_totals: DataFrame, n_months: int) -> DataFrame:
    """Roll up the totals per day and channel into the low-cardinality report sections."""
    labels = {
        "summary": "'all'",
        "month": dates.year_month("sale_date"),
        "channel": "channel",
        "weekday": dates.weekday_name("sale_date"),
    }
    sections = explode_variants(
        {"section": f"'{name}'", "label": sql} for name, sql in labels.items()
    )
    aggregates = aliased_columns(
        **{name: total(name) for name in ("n_sales", "n_priced", "quantity")},
        **{name: money_total(name) for name in ("net", "profit")},
        place="if(section = 'weekday', string(weekday(min(sale_date))), label)",
    )
    return (
        append_placeholder_row(
            daily_totals.selectExpr("*", sections), section="summary", label="all"
        )
        .groupBy("section", "label")
        .agg(*aggregates)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY section ORDER BY place DESC) AS age"
        )
        .filter(f"section <> 'month' OR age <= {n_months}")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY section ORDER BY place) AS rank"
        )
    )
