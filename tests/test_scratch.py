"""Tests for cleanup of intermediate results in the checkpoint directory."""

from chandlery.sources import files
from chandlery.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    short_lived_scratch,
)
from tests.compare import collect_sorted_rows


def test_cleanup_keeps_only_job_input_and_result(spark):
    input_df = materialize(spark.range(1, numPartitions=1))
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.append(materialize(input_df.selectExpr("id + 1 AS id")))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    def check_files_exist():
        return [
            files.exists(spark, df.inputFiles()[0])
            for df in (input_df, *intermediate_dfs, result_df)
        ]

    with short_lived_scratch(spark):
        result_df = materialize_and_clean_up(spark, run_job)
        assert collect_sorted_rows(result_df) == [(2,)] and check_files_exist() == [
            True,
            False,
            True,
        ]
    assert check_files_exist() == [True, False, False]
