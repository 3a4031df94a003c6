"""The dashboard's customer page: filter options and customer metrics for the selected filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.analytics.facets import Selection, build_cascading_filters
from chandlery.functions import column_map, literal, aliased_columns
from chandlery.functions.cleaning import COMPLETED
from chandlery.functions.measures import money_total, only_if, percent
from chandlery.operators.distinct import distinct_counts
from chandlery.operators.ranking import top_k
from chandlery.operators.reshape import (
    explode_variants,
    merge_by_keys,
    union_all,
    append_placeholder_row,
)
from chandlery.sources.scratch import materialize

# The page defaults to the three main segments in 2024.
DEFAULT_FILTERS = {"year": (2024,), "segment": ("passeio", "regata", "oficina")}

_GROUP_COLUMNS = ("section", "label")
_DISPLAYED_FACETS = ("segment", "state")


def customer_page(
    lines: DataFrame, selection: Selection, facets: Sequence[str], length: int = 10
) -> DataFrame:
    """Aggregate order lines in the wide view's format to one row per `section` and `label`.

    The `*_offered` sections list filter options and count lines of any status that match the
    preceding facets. The other sections count completed lines that match every filter. Sections
    whose column is missing from `lines` are omitted.
    """
    upstream_filters, combined_filter = build_cascading_filters(
        lines, selection, facets
    )
    metric_filter = f"{combined_filter} AND status = {literal(COMPLETED)}"
    displayed_facets = [facet for facet in _DISPLAYED_FACETS if facet in lines.columns]
    enabled_facets = [facet for facet in displayed_facets if facet in upstream_filters]
    label_exprs = {
        **{
            f"{facet}_offered": only_if(upstream_filters[facet], facet)
            for facet in enabled_facets
        },
        **{facet: only_if(metric_filter, facet) for facet in displayed_facets},
        "total": only_if(metric_filter, "'all'"),
        "top_customer": only_if(metric_filter, "customer_id"),
    }
    sections_expr = explode_variants(
        {"section": f"'{name}'", "label": sql} for name, sql in label_exprs.items()
    )
    exploded_df = materialize(
        lines.selectExpr(
            sections_expr, "order_id", "customer_id", "customer_name", "net"
        )
        .filter("label IS NOT NULL")
        .withColumns(
            column_map(
                customer_name=only_if("section = 'top_customer'", "customer_name")
            )
        )
    )
    exploded_df = append_placeholder_row(
        exploded_df.selectExpr("*", "1 AS line"), section="total", label="all"
    )
    sums_df = exploded_df.groupBy(*_GROUP_COLUMNS, "customer_name")
    sums_df = sums_df.agg(
        *aliased_columns(n_lines="count(line)", net=money_total("net"))
    )
    counts_df = distinct_counts(
        exploded_df, _GROUP_COLUMNS, n_orders="order_id", n_customers="customer_id"
    )
    metrics_df = materialize(merge_by_keys(_GROUP_COLUMNS, sums_df, counts_df))

    top_customers_df = top_k(
        metrics_df.filter("section = 'top_customer'"), length, [F.desc("net"), "label"]
    )
    share_expr = only_if(
        "NOT endswith(section, '_offered')", percent("net", "total_net")
    )
    return (
        union_all([metrics_df.filter("section <> 'top_customer'"), top_customers_df])
        .withColumn(
            "total_net", metrics_df.filter("section = 'total'").select("net").scalar()
        )
        .withColumns(column_map(share_pct=share_expr))
        .select(
            *_GROUP_COLUMNS,
            "customer_name",
            "n_lines",
            "n_orders",
            "n_customers",
            "net",
            "share_pct",
        )
    )
