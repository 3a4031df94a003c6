"""Tests that sales fact writes and lookups scale task count, not task size, as sales grow."""

import pytest

from chandlery.layers.build import Bronze, write_layers
from chandlery.layers.jobs import gold_fact_sales
from chandlery.layers.model import Layers
from chandlery.layers.tables import FACT_SALES
from chandlery.operators import reshape
from chandlery.sources.lake import Lake
from chandlery.sources.tables import BRONZE_SALES, BRONZE_TABLES, STATE_NAMES
from chandlery.warehouse.lookups import StoredFact
from tests.compare import assert_tables_equal, run_reference_query
from tests.plans import shuffle_widths


def store_alone(given, lake):
    gold_fact_sales(given.spark, given.root, lake.root)


def store_as_copy(given, lake):
    Layers(given.spark, given.root).copy_to(lake, FACT_SALES)


def store_with_all_layers(given, lake):
    write_layers(lake, Bronze(*map(given.read, (*BRONZE_TABLES, STATE_NAMES))))


@pytest.mark.parametrize("store", [store_alone, store_as_copy, store_with_all_layers])
def test_fact_write_uses_bounded_partitions(
    spark, awkward, target, monkeypatch, configure, store
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_lake = Lake(spark, awkward)
    target_lake = Lake(spark, target)
    monkeypatch.setattr(
        reshape, "TASK_ROWS", source_lake.read(BRONZE_SALES).count() / 16
    )
    with shuffle_widths(spark) as shuffles:
        store(source_lake, target_lake)
    for leading_key in ("id", "product_id", "year"):
        assert {
            n_partitions
            for keys, n_partitions in shuffles
            if keys.split()[0] == leading_key
        } == {16}
    assert_tables_equal(
        target_lake.read(FACT_SALES), run_reference_query("gold_fact_sales", awkward)
    )


def test_lookup_value_counts_use_bounded_partitions(
    spark, awkward, target, monkeypatch
):
    gold_fact_sales(spark, awkward, target)
    fact = StoredFact.gold(Lake(spark, target))
    baseline_extremes = fact.extremes()
    monkeypatch.setattr(reshape, "TASK_ROWS", fact.rows.count() / 4)
    with shuffle_widths(spark) as shuffles:
        assert sorted(fact.extremes()) == sorted(baseline_extremes)
    assert {
        n_partitions for keys, n_partitions in shuffles if keys == "kind, value"
    } == {16}
