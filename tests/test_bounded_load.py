"""Tests that the warehouse load scales task count, not task size, as the ERP export grows."""

import re

import pytest

from chandlery.operators import reshape
from chandlery.sources.tables import ERP_CUSTOMERS, ERP_ORDER_LINES, ERP_PRODUCTS
from chandlery.warehouse.load import WarehouseLoader
from tests.compare import assert_tables_equal, run_reference_query
from tests.plans import shuffle_widths, written_plans

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_order_line_deduplication_uses_bounded_partitions(
    spark, awkward, target, monkeypatch
):
    loader = WarehouseLoader(spark, awkward, target)
    n_lines = loader.exports.read(ERP_ORDER_LINES).count()
    monkeypatch.setattr(reshape, "TASK_ROWS", n_lines / 4)
    with written_plans() as plans:
        loader.load()
    assert re.search(
        r"hashpartitioning\(id_venda#.*status_venda#\d+, 16\)", "".join(plans)
    )
    assert_tables_equal(
        spark.table(loader.view), run_reference_query("warehouse_wide_view", awkward)
    )


def test_order_line_product_join_uses_bounded_partitions(
    spark, awkward, target, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loader = WarehouseLoader(spark, awkward, target)
    loader.load_channels()
    loader.load_products()
    monkeypatch.setattr(
        reshape, "TASK_ROWS", loader.exports.read(ERP_ORDER_LINES).count() / 16
    )
    with shuffle_widths(spark) as shuffles:
        fact_df = loader.load_lines()
    assert {
        n_partitions for keys, n_partitions in shuffles if keys == "product_id"
    } == {16}
    assert_tables_equal(
        fact_df.drop("fact_id"), run_reference_query("priced_order_lines", awkward)
    )


@pytest.mark.parametrize(
    "load, export, key",
    [
        (WarehouseLoader.load_customers, ERP_CUSTOMERS, "id_cliente"),
        (WarehouseLoader.load_products, ERP_PRODUCTS, "id_produto"),
    ],
)
def test_dimension_deduplication_uses_bounded_partitions(
    spark, awkward, target, monkeypatch, load, export, key
):
    loader = WarehouseLoader(spark, awkward, target)
    monkeypatch.setattr(reshape, "TASK_ROWS", loader.exports.read(export).count() / 16)
    with shuffle_widths(spark) as shuffles:
        load(loader)
    assert {n_partitions for keys, n_partitions in shuffles if keys == key} == {16}


def test_partition_count_only_increases_and_resets_after_outermost_context(spark):
    with pytest.raises(KeyError), reshape.sized_for(spark, 2 * reshape.TASK_ROWS):
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        with reshape.sized_for(spark, 50 * reshape.TASK_ROWS):
            with reshape.sized_for(spark, 20 * reshape.TASK_ROWS):
                assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "50"
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "50"
        raise KeyError
    assert spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None


def test_preserves_user_configured_partition_settings(spark):
    session = spark.newSession()
    session.conf.set(INITIAL_PARTITIONS_KEY, "7")
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    with reshape.sized_for(session, 50 * reshape.TASK_ROWS):
        assert (
            session.conf.get(INITIAL_PARTITIONS_KEY),
            session.conf.get(MAX_PARTITION_BYTES_KEY),
        ) == ("7", "1g")
    assert (
        session.conf.get(INITIAL_PARTITIONS_KEY),
        session.conf.get(MAX_PARTITION_BYTES_KEY),
    ) == ("7", "1g")
