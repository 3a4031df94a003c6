"""Joining a dimension too large to broadcast shuffles only the fact rows with rare join keys."""

import pytest

from chandlery.operators import joins
from chandlery.operators.split_lookup import join_stored_dimensions
from tests.compare import assert_tables_equal
from tests.plans import NO_BROADCAST_CONF, get_shuffle_stats


@pytest.mark.parametrize(("room", "n_moved"), [(0, 2000), (300, 200), (1 << 20, 0)])
def test_shuffles_only_rare_keys_and_matches_left_join(
    spark, configure, monkeypatch, room, n_moved
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    facts = spark.range(1000).selectExpr(
        "id AS sale_id",
        "if(id < 900, id % 3, nullif(id, 905)) AS buyer",
        "if(id % 10 > 0, id % 4, nullif(id + 10, 20)) AS item",
    )
    buyers = spark.range(950).selectExpr(
        "nullif(id, 7) AS buyer", "nullif('b' || id, 'b1') name"
    )
    items = spark.range(500).selectExpr("id AS item", "2 * id AS price")
    joined = join_stored_dimensions(facts, buyer=buyers, item=items)
    assert (
        sum(
            n_rows
            for shuffle, n_rows in get_shuffle_stats(joined)
            if "sale_id" in shuffle
        )
        == n_moved
    )
    assert_tables_equal(
        joined, facts.join(buyers, "buyer", "left").join(items, "item", "left")
    )
