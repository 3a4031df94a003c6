"""Tests for profiling multi-column tables."""

from chandlery.quality.profiles import profile_table
from tests.compare import collect_sorted_rows
from tests.plans import get_final_plan


def test_profile_computes_column_stats_without_expand(spark):
    columns = (
        "id",
        "nullif(id % 4, 0) AS rest",
        "array(id) AS nested",
        "int(NULL) AS blank",
    )
    profile_df = profile_table(
        spark.range(20).selectExpr(*columns), "numbers", order=["id"]
    )
    assert "Expand" not in get_final_plan(profile_df)
    assert collect_sorted_rows(
        profile_df, "column_name", "n_null", "n_distinct", "example"
    ) == [
        ("blank", 20, 0, None),
        ("id", 0, 20, "0"),
        ("nested", 0, None, "[0]"),
        ("rest", 5, 3, None),
    ]
