"""Tests for estimating the bucket count of a new database."""

import pytest

from chandlery.operators.reshape import TASK_ROWS
from chandlery.sources.catalog import estimate_bucket_count
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table

FEED_TABLE = Table("feed", {"quantity": "int"})


@pytest.mark.parametrize("n_rows, expected", [(10, 4), (6 * TASK_ROWS + 1, 7)])
def test_bucket_count_scales_with_row_count_regardless_of_compression(
    spark, target, n_rows, expected
):
    lake = Lake(spark, target)
    assert estimate_bucket_count(lake, FEED_TABLE) == 4
    lake.write(FEED_TABLE, spark.range(n_rows).selectExpr("1 AS quantity"))
    assert estimate_bucket_count(lake, FEED_TABLE) == expected
