"""Tests for query plan properties that affect scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest

from chandlery.analytics.jobs import monthly_revenue, weekday_sales
from chandlery.costing.jobs import cost_as_of_sale
from chandlery.layers import gold
from chandlery.layers.jobs import gold_fact_sales
from chandlery.operators.dedup import first_per_key
from chandlery.operators.joins import broadcast_if_small
from chandlery.operators.ranking import top_k
from chandlery.registry import discover_jobs
from chandlery.sources.scratch import materialize, get_checkpoint_dir
from tests.compare import assert_tables_equal, run_reference_query
from tests.plans import NO_BROADCAST_CONF, get_final_plan, written_plans


def test_reports_prune_unused_columns(spark, sample):
    plan = get_final_plan(monthly_revenue(spark, sample))
    assert "location" not in plan and "id_client" not in plan
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(weekday_sales(spark, sample))
    )
    assert [re.sub(r"#\w+", "", scan) for scan in scans] == [
        "row_no,id,total,sale_date"
    ]


def test_year_filter_prunes_fact_partitions(spark, sample):
    plan = get_final_plan(gold_fact_sales(spark, sample).filter("year = 2024"))
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2024", plan)


def test_sales_are_shuffled_once_and_never_sorted(spark, sample):
    plan = get_final_plan(cost_as_of_sale(spark, sample))
    assert len(re.findall(r"Exchange hashpartitioning\(id#", plan)) == 1
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_report_pack_evaluates_view_once(spark, sample):
    with written_plans() as plans:
        discover_jobs()["warehouse_report_pack"](spark, sample)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*_venda#\d+,id_cliente", "".join(plans)
            )
        )
        == 1
    )


def test_staged_run_spark_job_count_is_bounded(spark, sample):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "staged")
    try:
        discover_jobs()["staged_run"](spark, sample).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("staged")) <= 55


def test_only_small_dataframes_are_broadcast(spark, configure):
    configure(NO_BROADCAST_CONF)
    for size, expected in ((1000, True), (1_000_000, False)):
        joined_df = spark.range(10).join(broadcast_if_small(spark.range(size)), "id")
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == expected


def test_large_top_k_spreads_skewed_key_across_tasks(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr("id", "int(id > 9) AS key")
    ranked_df = top_k(df, 1500, ["id"], by=["key"])
    assert re.search(r"hashpartitioning\(key#\d+, _task", get_final_plan(ranked_df))
    assert (
        ranked_df.filter("rank = id + 1 - 10 * key").count()
        == ranked_df.count()
        == 1510
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id", "id % 2 AS key")
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(top_k(df, 3, ["id"], by=["key"]))
    )


def test_skewed_customer_and_product_keys_use_skew_join_with_large_dimensions(
    spark, configure
):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    sales_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id % 5000) AS customer_id",
        "if(id % 3 = 1, 1, id % 4999) AS product_id",
        "1 AS quantity",
        "CAST(id AS decimal(14,2)) AS gross",
        "md5(string(id)) AS note",
    )
    duplicated_df = spark.range(10_000).selectExpr("id", "id % 5000 AS key")
    deduplicated_df = first_per_key(duplicated_df, "key", "id")
    customers_df = deduplicated_df.selectExpr(
        "key AS customer_id", "string(id) AS state"
    )
    costs_df = deduplicated_df.selectExpr(
        "key AS product_id", "CAST(id AS decimal(14,2)) AS unit_cost_brl"
    )
    fact_df = gold.with_profit(gold.with_channel(sales_df, customers_df), costs_df)
    plan = get_final_plan(
        fact_df.groupBy("product_id", "channel").agg({"profit": "sum", "note": "max"})
    )
    assert plan.count("SortMergeJoin(skew=true)") == 2


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_frame",
        "customer_value_pareto",
        "describe_measures",
        "warehouse_report_pack",
        "product_families",
        "stream_loss_alerts",
    ],
)
def test_results_do_not_depend_on_broadcasts_or_ansi_mode(
    spark, awkward, configure, name
):
    configure(NO_BROADCAST_CONF | {"spark.sql.ansi.enabled": "false"})
    assert_tables_equal(
        discover_jobs()[name](spark, awkward), run_reference_query(name, awkward)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
