"""Tests for repeated warehouse loads and warehouse report options."""

import re
from decimal import Decimal

import pytest

from chandlery.operators import reshape
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table
from chandlery.warehouse import jobs, tables
from chandlery.warehouse.load import WarehouseLoader
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.plans import NO_BROADCAST_CONF, get_final_plan
from tests.stops import stopped_at


def line(
    order_id,
    day="2024-03-09",
    quantity=1,
    price="10",
    channel="ecommerce",
    status="concluida",
):
    return (
        order_id,
        day,
        "C1",
        "P1",
        quantity,
        price and Decimal(price),
        None,
        channel,
        status,
    )


def test_later_loads_append_dates_and_channels_without_changing_existing_rows(
    spark, make_source, target
):
    jobs.warehouse_refresh(
        spark, make_source(erp_order_lines=[line("1", channel="Tele")]), target
    )
    later_source = make_source(
        erp_order_lines=[line("2", "1-1-2020", channel="Balcão")]
    )
    warehouse = WarehouseLoader(spark, later_source, target)
    warehouse.load()
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_CHANNEL), "channel_id", "channel", "preset"
    ) == [
        (1, "loja_fisica", True),
        (2, "ecommerce", True),
        (3, "tele", False),
        (4, "balcao", False),
    ]
    days_per_year = warehouse.read(tables.DIM_DATE).groupBy("year").count()
    assert collect_sorted_rows(days_per_year) == [(2020, 366), (2023, 365), (2024, 366)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT order_id, weekday_name FROM {warehouse.view}")
    ) == [("2", "Quarta")]


def test_failed_load_restarts_in_new_catalog(spark, awkward, target):
    with stopped_at(WarehouseLoader, "load_lines", after=True):
        jobs.warehouse_refresh(spark, awkward, target, "before_the_stop")
    inventory = jobs.warehouse_refresh(spark, awkward, target, "after_the_stop")
    assert_tables_equal(inventory, run_reference_query("warehouse_refresh", awkward))
    assert_tables_equal(
        jobs.measure_catalog(spark, target),
        run_reference_query("measure_catalog", awkward),
    )


def test_invalid_lines_are_quarantined_once_with_reason(spark, make_source, target):
    invalid_lines = [
        line("1", day="hoje"),
        line("2", quantity=None),
        line("3", price=None),
    ]
    invalid_lines.append(line("4", status="\t"))
    valid_lines = [line("5"), line("5"), line("5", channel="E-commerce")]
    source = make_source(erp_order_lines=invalid_lines * 2 + valid_lines)
    fact = jobs.warehouse_fact_lines(spark, source, target)
    assert len(set(collect_sorted_rows(fact, "fact_id"))) == fact.count() == 2
    assert collect_sorted_rows(
        Lake(spark, target).read(tables.QUARANTINE), "id_venda", "reason"
    ) == [
        ("1", "unreadable_date"),
        ("2", "missing_quantity"),
        ("3", "missing_unit_price"),
        ("4", "missing_status"),
    ]


def test_wide_view_can_be_queried_by_name(spark, make_source):
    jobs.warehouse_wide_view(
        spark, make_source(erp_order_lines=[line("1", quantity=3)])
    )
    assert collect_sorted_rows(
        spark.sql("SELECT month_name, net FROM warehouse_wide_view")
    ) == [("Março", 30)]


def test_report_runs_individually_and_is_written_with_product_names(
    spark, sample, target
):
    single_report = jobs.warehouse_report_pack(spark, sample, target, ["best_products"])
    all_reports = spark.createDataFrame(
        run_reference_query("warehouse_report_pack", sample)
    )
    assert_tables_equal(single_report, all_reports.filter("report = 'best_products'"))

    jobs.warehouse_report_pack(spark, sample, target, ["total"])
    reports_lake = Lake(spark, target).within("reports")
    assert collect_sorted_rows(reports_lake.read(Table("total")), "label") == [("all",)]
    products = run_reference_query("warehouse_dim_products", sample).to_pydict()
    written_rows = set(
        collect_sorted_rows(reports_lake.read(Table("best_products")), "label", "name")
    )
    assert len(written_rows) == 15 and written_rows < set(
        zip(products["product_id"], products["product_name"])
    )
    with pytest.raises(ValueError, match="choose reports"):
        jobs.warehouse_report_pack(spark, sample, target, ["worst_customers"])


def test_measures_are_aggregated_by_requested_columns(spark, awkward):
    cube = spark.createDataFrame(run_reference_query("slicer_cube", awkward))
    columns = ("channel", "net", "n_orders", "n_customers")
    by_channel = jobs.measure_catalog(spark, awkward, by=["channel"]).filter(
        "period = 'all'"
    )
    assert collect_sorted_rows(by_channel, *columns) == collect_sorted_rows(
        cube.filter("level = 'channel'"), *columns
    )
    by_status = jobs.measure_catalog(spark, awkward, by=["status"])
    assert set(collect_sorted_rows(by_status, "status")) == {("concluida",)}

    monthly_totals = jobs.time_intelligence(spark, awkward, by=[])
    assert collect_sorted_rows(monthly_totals, "net") == collect_sorted_rows(
        cube.filter("level = 'year+month'"), "net"
    )


def test_orders_are_shuffled_once_into_partitions_of_bounded_size(
    spark, make_source, configure, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(reshape, "TASK_ROWS", 8)
    source = make_source(erp_order_lines=[line(str(n % 70)) for n in range(200)])
    stats = jobs.cancellation_stats(spark, source)
    order_shuffle_pattern = (
        r"Exchange hashpartitioning\([^)]*(?:id_venda|order_id)[^)]* (\d+)\)"
    )
    assert re.findall(order_shuffle_pattern, get_final_plan(stats)) == ["100"]
    assert collect_sorted_rows(stats, "period", "n_orders") == [
        ("2024-03", 70),
        ("all", 70),
    ]
