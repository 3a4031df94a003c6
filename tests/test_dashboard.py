"""Tests for the executive dashboard and the gold-layer load that serves it."""

from chandlery.analytics.dashboard import DashboardSession, build_executive_dashboard
from chandlery.layers.model import Layers
from chandlery.layers.tables import STAR_PRIMARY_KEYS
from chandlery.operators import joins
from chandlery.sources.lake import Lake
from tests import tables
from tests.compare import collect_sorted_rows
from tests.plans import get_final_plan, written_plans


def test_aggregates_sales_before_exploding_into_sections(spark):
    sales_df = spark.range(12).selectExpr(
        *(
            "2024 AS year",
            "1 AS month",
            "'2024-01' AS year_month",
            "'Casco' AS category",
        ),
        *("string(id % 2) AS channel", "id % 3 AS product_id", "id AS customer_id"),
        "if(id < 11, true, NULL) AS email_valid",
        "CAST(if(id % 3 = 0, NULL, -id) AS decimal(14,2)) AS net",
        "CAST(1 AS decimal(14,2)) AS profit",
    )
    dashboard_df = build_executive_dashboard(sales_df, {}, length=1)
    assert (
        "Aggregate"
        in get_final_plan(dashboard_df).partition("Generate")[2].partition("Range")[0]
    )
    assert collect_sorted_rows(dashboard_df, "section", "label", "n_sales", "net") == [
        ("category", "Casco", 12, -48),
        ("channel", "0", 6, -24),
        ("channel", "1", 6, -24),
        ("month", "2024-01", 12, -48),
        ("top_customer", "0", 1, 0),
        ("top_product", "0", 4, 0),
        ("total", "all", 12, -48),
    ]


def test_unused_dimension_labels_cause_no_extra_fact_scan(
    spark, make_source, target, monkeypatch
):
    keys = [(1, 1, 1), (1, 2, 2), (2, 2, None), (3, None, 2), (4, 99, 99)]
    source = make_source(
        bronze_sales=tables.sales(*((*ids, 1, 9.0, "2024-01-05") for ids in keys)),
        bronze_products=[
            (n, "Boia " * 40, "200", n % 3, "Ancoragem") for n in range(4)
        ],
        bronze_customers=[(n, "ana " * 40, "Vila/SC", n % 3, None) for n in range(4)],
    )
    Layers(spark, source).start(Lake(spark, target), *STAR_PRIMARY_KEYS)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 400)
    with DashboardSession(
        spark, target
    ) as session, written_plans() as intermediate_writes:
        df = session.frame()
        assert intermediate_writes == []
        assert "Union" not in get_final_plan(df)
        assert set(df.select("customer_id", "email_valid", "category").collect()) == {
            (1, False, "Ancoragem"),
            (2, False, None),
            (None, None, "Ancoragem"),
            (99, None, None),
        }
        assert df.count() == 4
