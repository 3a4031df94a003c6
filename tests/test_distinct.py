"""Tests that distinct counts over overlapping groups scale task count, not task size."""

import re

from chandlery.operators import reshape
from chandlery.operators.distinct import overlapping_distinct_counts
from tests.compare import collect_sorted_rows
from tests.plans import get_final_plan


def test_partition_count_scales_with_exploded_row_count(spark, monkeypatch):
    def explode_groups(input_df):
        return input_df.selectExpr("*", "explode(array(side, 2, 3, 4, 5)) AS cell")

    monkeypatch.setattr(reshape, "TASK_ROWS", 50)
    df = spark.range(1000).selectExpr("id % 2 AS side", "id % 300 AS buyer")
    counts_df = overlapping_distinct_counts(
        df, ["side"], explode_groups, ["cell"], n_buyers="buyer"
    )
    assert re.search(
        r"hashpartitioning\(kind#\d+, id#\d+L, 100\)", get_final_plan(counts_df)
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 150),
        (1, 150),
        (2, 300),
        (3, 300),
        (4, 300),
        (5, 300),
    ]


def test_partitions_stay_bounded_with_constant_grouping_column(spark, monkeypatch):
    monkeypatch.setattr(reshape, "TASK_ROWS", 50)
    df = spark.range(1000).selectExpr("7 AS everything", "id % 300 AS buyer")
    group_cols = ["everything"]
    counts_df = overlapping_distinct_counts(
        df, group_cols, lambda input_df: input_df, group_cols, n_buyers="buyer"
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), ", get_final_plan(counts_df)
    )
    assert [
        n_partitions for keys, n_partitions in shuffles if re.search("id#|_lot#", keys)
    ] == ["20", "20"]
    assert collect_sorted_rows(counts_df) == [(7, 300)]
