"""Streams give the batch result for any batch size, and after a stop at any write."""

from pathlib import Path

import pytest

from chandlery.ingest import feeds
from chandlery.layers.model import Layers
from chandlery.sources import keyed_log
from chandlery.sources.lake import BatchTable, Lake
from chandlery.sources.scratch import get_checkpoint_dir
from chandlery.sources.tables import BRONZE_SALES, Table
from chandlery.streaming import jobs
from chandlery.streaming.sales import LossAlertStream
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.stops import stopped_at
from tests.tables import frame, history, sales


@pytest.mark.parametrize(
    "job, table_name, after",
    [
        (jobs.stream_gold_fact, "sales", True),
        (jobs.stream_gold_fact, "inbox", True),
        (jobs.stream_daily_revenue, "daily_revenue", True),
        (jobs.stream_loss_alerts, "balances", False),
        (jobs.stream_file_ingest, "load_report", False),
    ],
)
def test_a_stopped_stream_resumes(spark, awkward, target, job, table_name, after):
    def second_batch(table, number, rows):
        return table.table.name == table_name and number == 1

    with stopped_at(BatchTable, "write", second_batch, after):
        job(spark, awkward, target, batches=4)
    assert_tables_equal(
        job(spark, awkward, target, batches=1),
        run_reference_query(job.__name__, awkward),
    )


def test_a_second_replay_takes_in_new_and_late_files_once(
    spark, awkward, make_source, target
):
    earlier = make_source(
        landing_files=generate_edge_case_tables()["landing_files"][:100:2]
    )
    for source in (earlier, awkward, awkward):
        report = jobs.stream_file_ingest(spark, source, target, batches=1)
    assert_tables_equal(report, run_reference_query("stream_file_ingest", awkward))
    bronze = BatchTable(
        Lake(spark, target).within("stream_file_ingest"), feeds.SALES.table
    ).read()
    lines = bronze.withColumnRenamed("record_no", "line_no")
    assert_tables_equal(lines, run_reference_query("ingest_sales_csv", awkward))


def test_a_running_stream_alerts_as_sales_arrive(spark, make_source, tmp_path):
    source = make_source(
        bronze_costs=[(1, 1, None, None, history(("01/01/2023", 10.0)))]
    )
    rows = sales(
        (1, 1, 1, 1, 0.0, "ontem"),
        (1, 1, 1, 1, 50.0, "2024-01-01"),
        (2, 1, 1, 1, 49.0, "2024-01-01"),
        (1, 1, 1, 1, 900.0, "2024-01-01"),
        (3, 1, 1, 1, 54.0, "2020-01-01"),
        (4, 1, 1, 1, 46.0, "2024-01-01"),
    )
    folder = tmp_path / "arrivals"
    folder.mkdir()
    stream = LossAlertStream(
        Lake(spark, tmp_path / "alerts"), Layers(spark, source).costs
    )
    query = stream.start(str(folder))

    def alerts_after(arrivals):
        frame(spark, arrivals, BRONZE_SALES.ddl).coalesce(1).write.parquet(
            str(folder), "append"
        )
        query.processAllAvailable()
        return collect_sorted_rows(
            stream.alerts.read(), "sale_id", "alert_no", "balance"
        )

    try:
        assert alerts_after(rows[:1]) == []
        assert alerts_after(rows[1:3]) == [(1, 1, -1)]
        assert alerts_after(rows[3:]) == [(1, 1, -1), (4, 2, -5)]
    finally:
        query.stop()
    assert collect_sorted_rows(stream.undated.read(), "row_no", "reason") == [
        (1, "unreadable_date")
    ]


def test_alerts_survive_merged_runs_and_leave_no_scratch(
    spark, awkward, target, monkeypatch
):
    monkeypatch.setattr(keyed_log, "MERGED_AT_ONCE", 2)
    stream = LossAlertStream(Lake(spark, target), Layers(spark, awkward).costs)
    shared = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    before = set(shared.iterdir())
    stream.replay(Lake(spark, awkward).read(BRONZE_SALES), batches=5)
    assert set(shared.iterdir()) == before
    assert_tables_equal(
        stream.alerts.read(), run_reference_query("stream_loss_alerts", awkward)
    )


def test_a_small_late_batch_reads_only_part_of_the_store(spark, target):
    lake = Lake(spark, target)
    batches = BatchTable(lake, Table("ids", {"id": "bigint"}))
    log = keyed_log.KeyedLog(lake, batches, "id")
    for number in range(9):
        batches.write(
            number, spark.range(100_000 * number, 100_000 * (number + 1), 1, 1)
        )
        log.merge(number)
    found = log.read(9, spark.sql("VALUES (5L), (654321L), (7000000L) AS late(id)"))
    assert sorted(found.toArrow()["id"].to_pylist()) == [5, 654_321]
    assert len({Path(path).parent for path in found.inputFiles()}) == 2
    scans = found._jdf.queryExecution().executedPlan().collectLeaves()
    read = (
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
    assert sum(read) < 90_000
