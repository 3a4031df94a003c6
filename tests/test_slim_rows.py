"""The sales fact table is built, repartitioned and diffed with minimal shuffling."""

import pytest

from chandlery.functions import column_map
from chandlery.incremental.changes import diff_star_schema
from chandlery.incremental.tables import FACT_SALES, REFRESHED_TABLES
from chandlery.layers.model import Layers
from chandlery.operators import joins
from chandlery.sources import layout
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.plans import NO_BROADCAST_CONF, get_shuffle_stats
from tests.tables import frame, sales


def test_shuffle_omits_derived_columns_and_preserves_overrides(spark, awkward):
    overrides = column_map(
        net="if(sale_id % 3 = 0, -net, net)",
        weekday="if(sale_id % 5 = 0, NULL, weekday)",
    )
    fact = materialize(Layers(spark, awkward).fact.withColumns(overrides))
    repartitioned = layout.repartition_by_sort_order(fact, FACT_SALES)
    ((shuffle, _),) = get_shuffle_stats(repartitioned)
    assert "margin_pct" not in shuffle.partition("_exception")[0]
    assert_tables_equal(repartitioned, fact)


def test_diff_detects_change_to_derived_column_only(spark, make_source, target):
    source = make_source(
        bronze_sales=sales(*((n, 1, 1, 1, 9.0, "2024-01-05") for n in (1, 2)))
    )
    lake = Lake(spark, target)
    Layers(spark, source).start(lake, *REFRESHED_TABLES)
    before = lake.as_of()
    status_update = column_map(status="if(sale_id = 2, 'devolvida', status)")
    lake.write(FACT_SALES, lake.read(FACT_SALES).withColumns(status_update))
    changes = diff_star_schema(before, lake.as_of())
    assert not any(
        "weekday" in shuffle.partition("_exception")[0]
        for shuffle, _ in get_shuffle_stats(changes)
    )
    assert collect_sorted_rows(changes) == [
        ("gold_fact_sales", 2, "updated", "status", 0)
    ]


def test_build_fact_avoids_shuffle_by_customer(spark, awkward, configure):
    configure(NO_BROADCAST_CONF)
    fact = Layers(spark, awkward).build_fact()
    (sales_shuffle,) = [
        shuffle for shuffle, _ in get_shuffle_stats(fact) if "sale_id" in shuffle
    ]
    assert sales_shuffle.startswith("hashpartitioning(product_id")
    assert_tables_equal(fact, run_reference_query("gold_fact_sales", awkward))


@pytest.mark.parametrize("room", [0, 1 << 20])
def test_membership_is_exact_for_any_integer(spark, configure, monkeypatch, room):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    member_ids = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    non_member_ids = [None, -64, 1, 64, 127, 2**63 - 2]
    members = frame(spark, [(n,) for n in [*member_ids, 0, None]], "id bigint")
    facts = frame(spark, [(n,) for n in member_ids + non_member_ids], "id bigint")
    actual = collect_sorted_rows(
        joins.with_membership(facts, members, "id", "is_member")
    )
    assert len(actual) == 12 and dict(actual) == {
        n: n in member_ids for n in member_ids + non_member_ids
    }
