"""Dashboard measures computed from order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions import (
    cleaning,
    column_map,
    dates,
    literal,
    aliased_columns,
    over,
    quoted,
)
from chandlery.functions.measures import (
    money_total,
    only_if,
    zero_if_null,
    percent,
    percent_change,
    safe_divide,
    total,
)
from chandlery.functions.money import to_money_total
from chandlery.operators.distinct import overlapping_distinct_counts
from chandlery.operators.reshape import merge_by_keys, union_all, append_placeholder_row
from chandlery.sources.scratch import materialize

SLICER_COLUMNS = ("year", "month", "channel", "category")
ALL_LABEL = "all"

_CHANNEL_MEASURES = {
    "store_net": cleaning.STORE,
    "online_net": cleaning.ONLINE,
    "representative_net": cleaning.REPRESENTATIVE,
}


def measure_catalog(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run `evaluate_measures` per `period`: each year, plus 'all'.

    Without `by`, the 'all' row is returned even for empty input.
    """
    periods_df = lines_df.selectExpr(
        "*", f"explode(array(string(year), {literal(ALL_LABEL)})) AS period"
    )
    return evaluate_measures(
        periods_df if by else append_placeholder_row(periods_df, period=ALL_LABEL),
        ["period", *by],
    )


def evaluate_measures(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute financial, customer and channel measures from the wide view, per `by` or overall.

    Lines are pre-aggregated by customer, which also yields the top customer. Ratios are 0 when
    the denominator is 0.
    """
    sum_exprs = {name: money_total(name) for name in ("gross", "net", "cost", "profit")}
    channel_sum_exprs = {
        name: f"sum(net) FILTER (WHERE channel = {literal(channel)})"
        for name, channel in _CHANNEL_MEASURES.items()
    }
    customer_totals_df = lines_df.groupBy(
        *dict.fromkeys([*by, "customer_id", "customer_name"])
    ).agg(
        *aliased_columns(
            **sum_exprs,
            **channel_sum_exprs,
            quantity=total("quantity"),
            n_priced="count(net)",
        )
    )
    order_counts_df = lines_df.groupBy(*by).agg(
        *aliased_columns(n_orders="count(DISTINCT order_id)")
    )

    customer_sort_key = only_if(
        "customer_id IS NOT NULL", "struct(-net, customer_id, customer_name)"
    )
    measures = aliased_columns(
        **sum_exprs,
        margin_pct=zero_if_null(percent("sum(profit)", "sum(net)")),
        avg_ticket=zero_if_null(safe_divide("sum(net)", "sum(n_priced)")),
        n_orders=total("n_orders"),
        quantity=total("quantity"),
        n_customers="count(customer_id)",
        net_per_customer=zero_if_null(safe_divide("sum(net)", "count(customer_id)")),
        orders_per_customer=zero_if_null(
            safe_divide("sum(n_orders)", "count(customer_id)")
        ),
        **{name: money_total(name) for name in _CHANNEL_MEASURES},
        top_customer_id=f"min({customer_sort_key}).customer_id",
        top_customer_name=f"min({customer_sort_key}).customer_name",
    )
    return union_all([customer_totals_df, order_counts_df]).groupBy(*by).agg(*measures)


def slicer_cube(
    lines_df: DataFrame, slicers: Sequence[str] = SLICER_COLUMNS
) -> DataFrame:
    """Compute the dashboard measures for every combination of slicers.

    `level` lists the active slicers, which distinguishes a null value from a rolled-up slicer. Sums
    roll up from the finest grain; distinct counts are not additive and are computed at every level.
    """
    active_conditions = {
        name: f"getbit(level, {bit}) = 1" for bit, name in enumerate(slicers)
    }
    group_columns = ["level", *slicers]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        levels_df = df.selectExpr(
            "*", f"explode(sequence(0, {2 ** len(slicers) - 1})) AS level"
        )
        slicer_exprs = {
            name: only_if(condition, quoted(name))
            for name, condition in active_conditions.items()
        }
        return levels_df.withColumns(column_map(**slicer_exprs))

    distinct_columns = {"n_orders": "order_id", "n_customers": "customer_id"}
    sum_exprs = {name: f"sum({name})" for name in ("net", "profit", "quantity")}
    lines_df = materialize(
        lines_df.select(
            *dict.fromkeys([*slicers, *distinct_columns.values(), *sum_exprs])
        )
    )
    counts_df = overlapping_distinct_counts(
        lines_df, slicers, expand_grouping_sets, group_columns, **distinct_columns
    )
    base_agg_df = lines_df.groupBy(*slicers).agg(
        *aliased_columns(**sum_exprs, n_priced="count(net)")
    )
    totals_df = (
        expand_grouping_sets(base_agg_df)
        .groupBy(*group_columns)
        .agg(*aliased_columns(**sum_exprs, n_priced="sum(n_priced)"))
    )
    active_names_sql = ", ".join(
        only_if(condition, literal(name))
        for name, condition in active_conditions.items()
    )
    return merge_by_keys(
        group_columns, append_placeholder_row(counts_df, level=0), totals_df
    ).select(
        *aliased_columns(
            level=f"if(level = 0, {literal(ALL_LABEL)}, concat_ws('+', {active_names_sql}))"
        ),
        *slicers,
        *aliased_columns(
            net=to_money_total(zero_if_null("net")),
            profit=to_money_total(zero_if_null("profit")),
            **{name: zero_if_null(name) for name in ("quantity", *distinct_columns)},
            margin_pct=zero_if_null(percent("profit", "net")),
            avg_ticket=zero_if_null(safe_divide("net", "n_priced")),
        ),
    )


def cancellation_stats(lines_df: DataFrame) -> DataFrame:
    """Compute counts and revenue of cancelled and returned orders, per month and overall.

    An order counts as cancelled or returned if any of its lines has that status.
    """
    is_cancelled = f"status = {literal(cleaning.CANCELLED)}"
    is_returned = f"status = {literal(cleaning.RETURNED)}"
    # A null month represents the grand total.
    month_sql = f"explode(array({dates.month_from_key('date_key')}, NULL)) AS month"
    periods_df = lines_df.selectExpr("*", month_sql)
    orders_df = periods_df.groupBy("month", "order_id").agg(
        *aliased_columns(
            cancelled=f"bool_or({is_cancelled})",
            returned=f"bool_or({is_returned})",
            cancelled_net=f"sum(net) FILTER (WHERE {is_cancelled})",
            returned_net=f"sum(net) FILTER (WHERE {is_returned})",
        )
    )
    measures = aliased_columns(
        period=f"coalesce({dates.year_month('month')}, {literal(ALL_LABEL)})",
        n_orders="count(order_id)",
        n_cancelled="count_if(cancelled)",
        cancelled_net=money_total("cancelled_net"),
        cancel_rate_pct=zero_if_null(percent("count_if(cancelled)", "count(order_id)")),
        n_returned="count_if(returned)",
        returned_net=money_total("returned_net"),
    )
    return (
        append_placeholder_row(orders_df, month=None)
        .groupBy("month")
        .agg(*measures)
        .drop("month")
    )


def time_intelligence(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute monthly revenue per group, with YTD totals and MoM and YoY changes.

    Lags use calendar months, so a month without data yields null rather than an earlier value.
    """

    def lagged_net_sql(months: int) -> str:
        frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"max(net) {over(by, 'index', frame)}"

    mom_change_sql = to_money_total("net - coalesce(prev_month_net, 0)")
    return (
        lines_df.dropna(subset=list(by))
        .groupBy(*by, *aliased_columns(month=dates.month_from_key("date_key")))
        .agg(*aliased_columns(net=money_total("net")))
        .selectExpr(
            "*", f"{dates.month_index('month')} AS index", "year(month) AS year"
        )
        .select(
            "*",
            *aliased_columns(
                prev_month_net=lagged_net_sql(1), prev_year_net=lagged_net_sql(12)
            ),
        )
        .select(
            *by,
            "month",
            "net",
            *aliased_columns(
                ytd_net=to_money_total(f"sum(net) {over([*by, 'year'], 'index')}"),
                prev_month_net="prev_month_net",
                mom_change=mom_change_sql,
                mom_pct=percent(mom_change_sql, "prev_month_net"),
                prev_year_net="prev_year_net",
                yoy_pct=percent_change("net", "prev_year_net"),
            ),
        )
    )
