"""The executive dashboard, served from a cache that is refreshed when the gold layer changes."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.analytics.facets import Selection, filtered_rows
from chandlery.functions import literal, aliased_columns
from chandlery.functions.measures import (
    money_total,
    only_if,
    zero_if_null,
    percent,
    safe_divide,
    total,
)
from chandlery.layers import gold
from chandlery.layers.tables import STAR_PRIMARY_KEYS
from chandlery.operators.ranking import top_k
from chandlery.operators.reshape import (
    explode_variants,
    union_all,
    append_placeholder_row,
)
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize

FACETS = ("year", "month", "channel", "category")

_BREAKDOWNS = {
    "total": "'all'",
    "month": "year_month",
    "channel": "channel",
    "category": "category",
}
# `category` and `email_valid` are non-null exactly when the sale matched the respective dimension.
_RANKINGS = {
    "top_product": only_if("category IS NOT NULL", "product_id"),
    "top_customer": only_if("email_valid IS NOT NULL", "customer_id"),
}
_REQUIRED_COLUMNS = (
    *FACETS,
    "year_month",
    "product_id",
    "customer_id",
    "email_valid",
    "net",
    "profit",
)


def build_executive_dashboard(
    df: DataFrame, selection: Selection, length: int = 10
) -> DataFrame:
    """Aggregate the selected sales of a `dashboard_frame` by `section` and `label`.

    The sections are the `total`, each `month`, `channel` and `category`, and the top `length` known
    products and customers by revenue. The first four are rolled up from a small pre-aggregation by
    month, channel and category, which avoids exploding individual sales rows.
    """
    sales = filtered_rows(df, selection, FACETS)
    aggregates = aliased_columns(
        n_sales="count(*)", n_priced="count(net)", net="sum(net)", profit="sum(profit)"
    )
    breakdowns = (
        {"section": literal(name), "label": expr} for name, expr in _BREAKDOWNS.items()
    )
    pre_aggregated = sales.groupBy("year_month", "channel", "category").agg(*aggregates)
    section_dfs = [
        pre_aggregated.selectExpr("*", explode_variants(breakdowns)).dropna(
            subset="label"
        )
    ]
    for section, id_expr in _RANKINGS.items():
        totals_by_id = (
            sales.groupBy(*aliased_columns(id=id_expr))
            .agg(*aggregates)
            .dropna(subset="id")
        )
        top_ranked = top_k(
            totals_by_id, length, [F.expr("coalesce(net, 0)").desc(), "id"]
        )
        section_dfs.append(
            top_ranked.selectExpr(
                "*", f"{literal(section)} AS section", "string(id) AS label"
            )
        )
    metrics = aliased_columns(
        n_sales=total("n_sales"),
        net=money_total("net"),
        profit=money_total("profit"),
        margin_pct=zero_if_null(percent("sum(profit)", "sum(net)")),
        avg_ticket=zero_if_null(safe_divide("sum(net)", "sum(n_priced)")),
    )
    combined = append_placeholder_row(
        union_all(section_dfs), section="total", label="all"
    )
    return combined.groupBy("section", "label").agg(*metrics)


class DashboardSession:
    """Serves dashboard queries from a cached, denormalised view of the star schema.

    Each query checks the published version first and reloads the cache if the star schema has
    changed. Other users of the Spark session can query the cache under the name in `view`.
    If an executor is lost, Spark recomputes the missing partitions from the same version.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.lake = spark, Lake(spark, source)
        self.view = f"dashboard_{uuid.uuid4().hex}"
        self._loaded: list[list[str]] | None = None

    def __enter__(self) -> "DashboardSession":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def frame(self) -> DataFrame:
        """Return the cached sales of the latest version, reloading the cache if it is stale."""
        snapshot = self.lake.as_of()
        folders = [
            snapshot.version.folders.get(table.name) for table in STAR_PRIMARY_KEYS
        ]
        if not all(folders):
            raise ValueError(f"no gold star has been published in {snapshot.root}")
        if folders != self._loaded:
            self.close()
            attributes = [
                name for name in gold.DIMENSION_ATTRIBUTES if name in _REQUIRED_COLUMNS
            ]
            joined = gold.dashboard_frame(
                *map(snapshot.read, STAR_PRIMARY_KEYS), stored=True, labels=attributes
            )
            joined.select(*_REQUIRED_COLUMNS).createTempView(self.view)
            self.spark.catalog.cacheTable(self.view)
            self._loaded = folders
        return self.spark.table(self.view)

    def answer(self, selection: Selection, length: int = 10) -> DataFrame:
        """Return the current dashboard, materialized so that it remains valid after a cache reload."""
        return materialize(build_executive_dashboard(self.frame(), selection, length))

    def close(self) -> None:
        """Drop the cached view. The next query reloads it."""
        self.spark.catalog.dropTempView(self.view)
        self._loaded = None
