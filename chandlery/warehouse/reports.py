"""The thirteen standard reports, computed from the completed order lines in the wide view."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, literal, aliased_columns
from chandlery.functions.dates import year_month
from chandlery.functions.measures import percent_change, safe_divide
from chandlery.functions.money import to_money_total
from chandlery.operators.distinct import (
    bounded_distinct_counts,
    overlapping_distinct_counts,
)
from chandlery.operators.ranking import top_k
from chandlery.operators.reshape import constant_rows, explode_variants, union_all
from chandlery.operators.shares import with_share
from chandlery.sources.scratch import materialize


@dataclass(frozen=True)
class Grouping:
    """SQL expressions for one or two group labels, and for the display name of an ID label."""

    label: str
    label2: str = "NULL"
    name: str = "NULL"

    def reads(self, column: str) -> bool:
        """Return whether any of the grouping's expressions references `column`."""
        return any(column in re.findall(r"\w+", sql) for sql in vars(self).values())


@dataclass(frozen=True)
class Report:
    """A grouping and the transformation applied to its groups after aggregation."""

    grouping: Grouping
    finish: Callable[[DataFrame], DataFrame] = lambda groups: groups


def _get_top_groups(groups: DataFrame, length: int) -> DataFrame:
    sort_order = [F.desc_nulls_last("net"), F.asc_nulls_last("label")]
    return top_k(groups, length, sort_order).drop("rank")


def _filter_loss_making(groups: DataFrame) -> DataFrame:
    return groups.filter("profit < 0")


def _add_monthly_change(months: DataFrame) -> DataFrame:
    return months.withColumns(
        column_map(pct=percent_change("net", "lag(net) OVER (ORDER BY label)"))
    )


def _add_revenue_share(groups: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    return with_share(groups, "net", "pct", within)


_GROUP_COLUMNS = ("number", "key")
_DISTINCT_COUNT_COLUMNS = {
    "n_orders": "order_id",
    "n_customers": "customer_id",
    "n_products": "product_id",
}

_AGGREGATE_EXPRS = {
    "quantity": "sum(quantity)",
    "net": "sum(net)",
    "profit": "sum(profit)",
    "margins": "sum(margin_pct)",
    "n_nets": "count(net)",
    "n_margins": "count(margin_pct)",
}

_TOTAL_GROUPING = Grouping("'all'")
_PRODUCT_GROUPING = Grouping("product_id", name="product_name")
_CUSTOMER_GROUPING = Grouping("customer_id", name="customer_name")

REPORTS = {
    "total": Report(_TOTAL_GROUPING),
    "month": Report(
        Grouping(year_month("make_date(year, month, 1)")), _add_monthly_change
    ),
    "year": Report(Grouping("year")),
    "best_products": Report(_PRODUCT_GROUPING, partial(_get_top_groups, length=15)),
    "losing_products": Report(_PRODUCT_GROUPING, _filter_loss_making),
    "category": Report(Grouping("category")),
    "mix": Report(
        Grouping("channel", "category"), partial(_add_revenue_share, within=("label",))
    ),
    "best_customers": Report(_CUSTOMER_GROUPING, partial(_get_top_groups, length=10)),
    "state": Report(Grouping("state")),
    "segment": Report(Grouping("segment")),
    "weekday": Report(Grouping("weekday_name")),
    "season": Report(Grouping("if(high_season, 'Alta Temporada', 'Baixa Temporada')")),
    "channel": Report(Grouping("channel"), _add_revenue_share),
}


def run_reports(
    lines_df: DataFrame, names: Iterable[str] = REPORTS
) -> dict[str, DataFrame]:
    """Compute the named reports from one shared aggregation, each with one row per group.

    As in SQL, null keys form their own group and a sum over no values is null.
    """
    names = list(dict.fromkeys(names))
    if not names or set(names) - set(REPORTS):
        raise ValueError(f"choose reports from {', '.join(REPORTS)}; got {names}")
    groupings = list(dict.fromkeys(REPORTS[name].grouping for name in names))
    groups = materialize(_aggregate_groupings(lines_df, groupings))

    def build_report(name: str) -> DataFrame:
        report_df = groups.filter(f"number = {groupings.index(REPORTS[name].grouping)}")
        return (
            REPORTS[name]
            .finish(report_df)
            .selectExpr(f"'{name}' AS report", "* EXCEPT (number)")
        )

    return {name: build_report(name) for name in names}


def _aggregate_groupings(lines_df: DataFrame, groupings: list[Grouping]) -> DataFrame:
    """Compute the measures for every group, with the index of its grouping in `number`.

    The input view is materialized once, pruned to the columns that the groupings need.
    """
    id_groupings = [
        grouping
        for grouping in groupings
        if grouping in (_PRODUCT_GROUPING, _CUSTOMER_GROUPING)
    ]
    attribute_groupings = [
        grouping for grouping in groupings if grouping not in id_groupings
    ]
    attribute_columns, id_and_name_columns = (
        [
            column
            for column in lines_df.columns
            if any(grouping.reads(column) for grouping in subset)
        ]
        for subset in (attribute_groupings, id_groupings)
    )
    required_columns = {
        *attribute_columns,
        *id_and_name_columns,
        *_DISTINCT_COUNT_COLUMNS.values(),
        "quantity",
        "net",
        "profit",
        "margin_pct",
    }
    lines_df = materialize(lines_df.select(*sorted(required_columns)))

    def group_key_sql(grouping: Grouping) -> str:
        """Return the group key: the ID itself, or a cheaper-to-compare hash of low-cardinality labels."""
        labels = (
            f"{grouping.label}, {grouping.label} IS NULL, string({grouping.label2})"
        )
        return grouping.label if grouping in id_groupings else f"xxhash64({labels})"

    def aggregate_totals(subset: list[Grouping], group_columns: list[str]) -> DataFrame:
        grouping_variants = (
            {
                "number": literal(groupings.index(grouping)),
                "key": f"string({group_key_sql(grouping)})",
            }
            | {field: f"string({sql})" for field, sql in vars(grouping).items()}
            for grouping in subset
        )
        partial_agg_df = (
            lines_df.groupBy(*group_columns)
            .agg(*aliased_columns(**_AGGREGATE_EXPRS))
            .selectExpr("*", explode_variants(grouping_variants))
        )
        totals = aliased_columns(**{name: f"sum({name})" for name in _AGGREGATE_EXPRS})
        return partial_agg_df.groupBy(*_GROUP_COLUMNS, "label", "label2", "name").agg(
            *totals
        )

    partial_dfs = []
    for id_grouping in id_groupings:
        distinct_columns = {
            name: column
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
            if column != id_grouping.label
        }
        key_count_exprs = {
            name: f"bigint({id_grouping.label} IS NOT NULL)"
            for name in _DISTINCT_COUNT_COLUMNS
            if name not in distinct_columns
        }
        key_columns = aliased_columns(
            number=literal(groupings.index(id_grouping)),
            key=id_grouping.label,
            **key_count_exprs,
        )
        partial_dfs.append(
            bounded_distinct_counts(
                lines_df, [id_grouping.label], **distinct_columns
            ).select(*key_columns, *distinct_columns)
        )
        partial_dfs.append(
            aggregate_totals([id_grouping], [id_grouping.label, id_grouping.name])
        )
    if attribute_groupings:
        key_exprs = {
            f"key{groupings.index(grouping)}": group_key_sql(grouping)
            for grouping in attribute_groupings
        }
        explode_sql = explode_variants(
            {"number": name.removeprefix("key"), "key": name} for name in key_exprs
        )
        keyed_df = lines_df.withColumns(column_map(**key_exprs))
        counts_df = overlapping_distinct_counts(
            keyed_df,
            list(key_exprs),
            lambda df: df.selectExpr("*", explode_sql),
            _GROUP_COLUMNS,
            **_DISTINCT_COUNT_COLUMNS,
        )
        partial_dfs += [
            counts_df.withColumns(column_map(key="string(key)")),
            aggregate_totals(attribute_groupings, attribute_columns),
        ]
    if _TOTAL_GROUPING in groupings:
        placeholder_row = {
            "number": groupings.index(_TOTAL_GROUPING),
            "label": "all",
        } | dict.fromkeys(_DISTINCT_COUNT_COLUMNS, 0)
        placeholder_df = constant_rows(lines_df.sparkSession, [placeholder_row])
        partial_dfs.append(
            placeholder_df.withColumns(
                column_map(key=f"string({group_key_sql(_TOTAL_GROUPING)})")
            )
        )

    measures = aliased_columns(
        **{
            name: f"max({name})"
            for name in ("label", "label2", *_DISTINCT_COUNT_COLUMNS, "name")
        },
        quantity="sum(quantity)",
        net=to_money_total("sum(net)"),
        profit=to_money_total("sum(profit)"),
        avg_ticket=safe_divide("sum(net)", "sum(n_nets)"),
        avg_margin_pct=safe_divide("sum(margins)", "sum(n_margins)"),
        pct="double(NULL)",
    )
    return union_all(partial_dfs).groupBy(*_GROUP_COLUMNS).agg(*measures).drop("key")
