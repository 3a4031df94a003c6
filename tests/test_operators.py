"""Tests that compare the generic operators with brute-force results."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.operators.components import connected_components
from chandlery.operators.dedup import first_per_key, last_per_key
from chandlery.operators.joins import anti_join_keys
from chandlery.operators.ranking import with_global_rank, running_totals, top_k
from chandlery.operators.statistics import STATISTIC_NAMES, describe, histograms
from tests.awkward import INFINITY, NAN
from tests.compare import collect_sorted_rows
from tests.tables import frame


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable AQE coalescing so that tiny tables span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_deduplication_keeps_one_complete_row_per_key(spark):
    rows = [(1, 5, "later"), (1, 2, None), (1, None, "never"), (2, 9, "only")]
    df = frame(spark, rows, "key int, place int, text string")
    assert collect_sorted_rows(first_per_key(df, "key", "place", n="count(*)")) == [
        (1, 2, None, 3),
        (2, 9, "only", 1),
    ]
    assert collect_sorted_rows(last_per_key(df, "key", "place"), "text") == [
        ("later",),
        ("only",),
    ]


def test_anti_join_returns_only_unmatched_rows(spark):
    incoming_df = spark.range(8, 12)
    assert collect_sorted_rows(
        anti_join_keys(incoming_df, spark.range(10), "id", incoming_df)
    ) == [(10,), (11,)]


def test_global_rank_is_consecutive_across_partitions_with_ties(spark):
    scores = [(row_id, 7 if row_id % 3 else row_id % 50) for row_id in range(600)]
    result = with_global_rank(
        frame(spark, scores, "id int, score int"), [F.desc("score"), "id"]
    )
    sorted_scores = sorted(scores, key=lambda row: (-row[1], row[0]))
    assert collect_sorted_rows(result, "rank", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_scores, 1)
    ]


def test_running_totals_reset_per_group_and_handle_skewed_key(spark):
    rng = Random(1)
    rows = sorted((rng.choice("aaaabcd"), n, rng.randint(-9, 9)) for n in range(500))
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]
    df = frame(spark, rows, "key string, place int, amount int")
    result = running_totals(df, ["place"], by=["key"], sum="amount")
    assert (
        collect_sorted_rows(result, "key", "place", "amount", "sum", "sum_all")
        == expected
    )


def test_top_k_rejects_zero_k(spark):
    with pytest.raises(ValueError):
        top_k(spark.range(3), 0, ["id"])


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(2)
    columns = {
        "wide": rng.standard_cauchy(1000),
        "bunched": 1e6 + rng.random(1000),
        "tied": rng.choice([-1.0, 0.0, 0.0, 0.0, 250.0], 1000),
        "one value": np.array([NAN, INFINITY, -INFINITY] * 333 + [4.0]),
    }
    ddl = ", ".join(f"`{name}` double" for name in columns)
    df = frame(spark, zip(*columns.values()), ddl)
    result = {row.measure: row for row in describe(df).collect()}
    assert result.keys() == columns.keys()
    for name, values in columns.items():
        values = values[np.isfinite(values)]
        std = pytest.approx(values.std(ddof=1), rel=1e-8) if len(values) > 1 else None
        expected_stats = [values.mean(), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])]
        mean, *quantiles = (pytest.approx(stat, rel=1e-12) for stat in expected_stats)
        assert result[name].n == len(values)
        assert [result[name][stat_name] for stat_name in STATISTIC_NAMES] == [
            mean,
            std,
            *quantiles,
        ]


def test_histogram_bin_edges_are_exact(spark):
    df = frame(
        spark, [(0.0, 5), (0.1, 5), (0.3, 5), (None, None)], "x double, same int"
    )
    assert collect_sorted_rows(histograms(df, {"x": 3, "same": 2})) == [
        ("same", 1, 4.5, 5.0, 0),
        ("same", 2, 5.0, 5.5, 3),
        ("x", 1, 0.0, 0.1, 1),
        ("x", 2, 0.1, 0.2, 1),
        ("x", 3, 0.2, 0.3, 1),
    ]


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (-2, -1),
    ]
    expected = [
        *((node, -2, 2) for node in (-2, -1)),
        *((node, 0, 200) for node in range(200)),
        *((node, 500, 101) for node in [*range(500, 600), 999]),
    ]
    result = connected_components(frame(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(result, "node", "component", "size") == expected
