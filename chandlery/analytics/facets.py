"""Cascading dashboard filters: each facet's options are restricted by the preceding facets.

A selection maps facets to their selected values. An omitted facet matches any non-null value; rows
with a null in an enabled facet are always excluded. Facets missing from the schema are skipped.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from chandlery.functions import literal, literal_list, aliased_columns, quoted
from chandlery.functions.measures import money_total, only_if, total
from chandlery.operators.reshape import explode_variants, append_placeholder_row

FACETS = ("year", "month", "channel", "category", "segment", "state")

Selection = Mapping[str, Collection[object]]


def filtered_rows(
    frame: DataFrame, selection: Selection, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Return the rows that match the filters of all enabled facets."""
    return frame.filter(build_cascading_filters(frame, selection, facets)[1])


def offered_values(
    frame: DataFrame, selection: Selection, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Return row count and revenue per available facet value, plus a fully filtered 'result' row."""
    upstream_filters, combined_filter = build_cascading_filters(
        frame, selection, facets
    )
    variants = [
        {
            "facet": literal(facet),
            "value": only_if(upstream_filter, f"string({quoted(facet)})"),
            "selected": _build_facet_filter(facet, selection),
        }
        for facet, upstream_filter in upstream_filters.items()
    ]
    variants.append(
        {
            "facet": "'result'",
            "value": only_if(combined_filter, "'all'"),
            "selected": "true",
        }
    )
    pre_aggregated = frame.groupBy(*upstream_filters).agg(
        *aliased_columns(n_rows="count(*)", net="sum(net)")
    )
    options = pre_aggregated.selectExpr(
        explode_variants(variants), "n_rows", "net"
    ).filter("value IS NOT NULL")
    return (
        append_placeholder_row(options, facet="result", value="all", selected=True)
        .groupBy("facet", "value", "selected")
        .agg(*aliased_columns(n_rows=total("n_rows"), net=money_total("net")))
    )


def _build_facet_filter(facet: str, selection: Selection) -> str:
    if facet not in selection:
        return f"{quoted(facet)} IS NOT NULL"
    return (
        f"{quoted(facet)} IN ({literal_list(selection[facet])})"
        if selection[facet]
        else "false"
    )


def opening(
    selection: Selection | None, default: Selection, facets: Sequence[str]
) -> Selection:
    """Return `selection` or, if it is None, `default` restricted to the enabled facets."""
    if selection is not None:
        return selection
    return {facet: values for facet, values in default.items() if facet in facets}


def build_cascading_filters(
    frame: DataFrame, selection: Selection, facets: Sequence[str]
) -> tuple[dict[str, str], str]:
    """Return each facet's SQL predicate for the facets before it, and the predicate for all facets."""
    if disabled := set(selection) - set(facets):
        raise ValueError(
            f"the selection names facets that are not enabled: {sorted(disabled)}"
        )
    available_facets = [facet for facet in facets if facet in frame.columns]
    predicates = (_build_facet_filter(facet, selection) for facet in available_facets)
    *upstream_filters, combined_filter = accumulate(
        predicates, "{} AND {}".format, initial="true"
    )
    return dict(zip(available_facets, upstream_filters)), combined_filter
