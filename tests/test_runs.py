"""Tests for end-to-end pipeline runs and the CLI."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chandlery import cli
from chandlery.analytics.jobs import monthly_revenue
from chandlery.layers import jobs as layers
from chandlery.layers.tables import FACT_SALES, SALE_SUMMARY_COLUMNS, SILVER_CUSTOMERS
from chandlery.plans.jobs import files_to_gold, staged_run
from chandlery.quality.jobs import gold_validation
from chandlery.registry import discover_jobs
from chandlery.sources.lake import Lake
from chandlery.sources.tables import SchemaMismatchError
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.stops import stopped_at
from tests.tables import (
    read_audit_metrics,
    parse_landing_files_as_bronze,
    history,
    sales,
)


@pytest.fixture
def shop(make_source):
    return make_source(
        bronze_sales=sales(
            (1, 1, 1, 1, 99.0, "sem data"),
            (1, 1, 1, 1, 40.0, "2024-01-05"),
            (1, 1, 1, 1, 99.0, "2024-01-06"),
            (2, 2, 2, 3, 10.0, "07-02-2024"),
        ),
        bronze_products=[
            (1, "Boia", "R$ 60,00", 1, "ancora"),
            (2, "Boia", None, 1, None),
        ],
        bronze_customers=[
            (1, "ana", "Vila/SC", 1, "ana#a.example"),
            (2, "rui", None, 2, "r@a.b"),
        ],
        bronze_costs=[
            (1, 1, None, None, history(("01/01/2023", 10.0))),
            (2, 2, None, None, []),
        ],
    )


def test_interrupted_run_restarts_and_reports_dropped_rows(spark, shop, target):
    with stopped_at(
        Lake, "write", lambda _, table, *args: table is FACT_SALES, after=True
    ):
        staged_run(spark, shop, target)
    assert_tables_equal(
        staged_run(spark, shop, target), run_reference_query("staged_run", shop)
    )

    expected_metrics = {"rows_read": 4, "unreadable_dates": 1, "repeats_removed": 1}
    assert read_audit_metrics(target, "silver_sales") == expected_metrics
    assert read_audit_metrics(target, "silver_products")["repeats_removed"] == 1
    assert read_audit_metrics(target, "silver_customers")["invalid_emails"] == 1
    assert read_audit_metrics(target, "silver_costs")["without_cost"] == 1
    assert read_audit_metrics(target, "gold_fact_sales") == {
        "sales": 2,
        "loss_making_sales": 1,
    }
    lake = Lake(spark, target)
    assert collect_sorted_rows(lake.read(SILVER_CUSTOMERS), "raw_location") == [
        (None,),
        ("Vila/SC",),
    ]
    assert collect_sorted_rows(
        lake.read(FACT_SALES), "channel", "net", "cost", "margin_pct"
    ) == [
        ("ecommerce", 10, None, None),
        ("loja_fisica", 40, 51, Decimal("-27.50")),
    ]


def test_single_stage_runs_with_its_dependencies_and_reports_read_stored_layers(
    spark, sample, target
):
    stages = {
        row.stage for row in staged_run(spark, sample, target, "forecast").collect()
    }
    assert stages == {"ingestion", "transformation", "forecast"}
    assert not Path(target, "analysis_report.parquet").exists()
    assert_tables_equal(
        monthly_revenue(spark, target), run_reference_query("monthly_revenue", sample)
    )
    assert_tables_equal(
        gold_validation(spark, target), run_reference_query("gold_validation", sample)
    )


def test_gold_can_be_built_from_stored_silver_alone(spark, awkward, target):
    for job in (layers.silver_sales, layers.silver_customers, layers.silver_costs):
        job(spark, awkward, target)
    assert_tables_equal(
        layers.gold_fact_sales(spark, target, target),
        run_reference_query("gold_fact_sales", awkward),
    )


def test_invalid_stage_or_schema_fails_before_any_write(spark, shop, target):
    with pytest.raises(ValueError, match="stage"):
        staged_run(spark, shop, target, "everything")
    path = Path(shop, "bronze_sales.parquet")
    pq.write_table(pq.read_table(path).drop_columns("total"), path)
    with pytest.raises(SchemaMismatchError, match="total should be double"):
        staged_run(spark, shop, target)
    assert not Path(target).exists()


def test_validation_rejects_fact_table_with_missing_columns(spark, target):
    key_columns = ", ".join(f"1L AS {name}" for name in FACT_SALES.cluster_by)
    Lake(spark, target).write(
        FACT_SALES, spark.sql(f"SELECT {key_columns}, 2024 AS year, 1 AS month")
    )
    with pytest.raises(SchemaMismatchError, match="net"):
        gold_validation(spark, target)


def test_exchange_rate_is_configurable(spark, shop):
    costs_df = layers.silver_costs(spark, shop, exchange_rate=4.0005)
    assert collect_sorted_rows(costs_df, "unit_cost_brl") == [
        (None,),
        (Decimal("40.01"),),
    ]


def test_files_to_gold_matches_gold_built_from_bronze(
    spark, awkward, make_source, target
):
    bronze = make_source(**parse_landing_files_as_bronze(awkward))
    labels = run_reference_query("dashboard_frame", bronze).select(
        ["sale_id", "state", "category"]
    )
    expected = (
        run_reference_query("gold_fact_sales", bronze)
        .select(SALE_SUMMARY_COLUMNS)
        .join(labels, "sale_id")
    )
    assert expected.num_rows > 100
    for _ in range(2):
        assert_tables_equal(files_to_gold(spark, awkward, target), expected)


def test_cli_passes_options_and_writes_output(spark, shop, target):
    options = ["--criteria", "volume", "--length", "1", "--output", target]
    cli.main(["product_rankings", shop, *options])
    assert collect_sorted_rows(
        spark.read.parquet(target), "criterion", "product_id"
    ) == [("volume", 2)]


def test_every_job_has_cli_command_and_readme_entry():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "somewhere"]).job is job
        assert f"`{name}`" in readme
