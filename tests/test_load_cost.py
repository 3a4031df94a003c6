"""Tests that a load parses its files once and reuses the result for every output table."""

from decimal import Decimal

from chandlery.ingest.feeds import LOAD_REPORT, QUARANTINE
from chandlery.ingest.jobs import load_spreadsheets
from chandlery.ingest.spreadsheets import SHEETS
from chandlery.sources.lake import Lake
from tests.compare import collect_sorted_rows
from tests.tables import drop


def is_fully_cached(df):
    """Return whether the cached relation that the DataFrame reads is fully materialized."""
    cached_relation = df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    return cached_relation.cacheBuilder().isCachedColumnBuffersLoaded()


def test_quarantine_and_report_reuse_cached_spreadsheet_records(
    spark, tmp_path, target, monkeypatch
):
    # The malformed record, the duplicate id and the edge-case files are synthetic.
    header = ";".join(SHEETS.fields)
    folder = tmp_path / "sheets"
    records = ['1;2;1.234,50;Boia;"Ana\nVila"', "2;1;n/d;;", "1;;;;"]
    drop(folder, "sold.csv", "\r\n".join([header, *records]), 1)
    drop(folder, "bare.csv", header, 2)
    drop(folder, "empty.csv", "", 3)
    cached_at_write, original_write = {}, Lake.write

    def spy_write(lake, table, df):
        cached_at_write[table.name] = is_fully_cached(df)
        return original_write(lake, table, df)

    monkeypatch.setattr(Lake, "write", spy_write)
    loaded_df = load_spreadsheets(spark, str(folder), target)

    assert cached_at_write == {
        SHEETS.table.name: False,
        QUARANTINE.name: True,
        LOAD_REPORT.name: True,
    }
    assert collect_sorted_rows(loaded_df) == [
        ("sold", 1, 1, 2, Decimal("1234.50"), "Boia", "Ana\nVila"),
        ("sold", 3, 1, None, None, None, None),
    ]
    load_lake = Lake(spark, target).within(f"loads/{SHEETS.dataset}")
    assert collect_sorted_rows(load_lake.read(QUARANTINE), "reason") == [
        ("bad_number",),
        ("wrong_header",),
    ]
    report = collect_sorted_rows(
        load_lake.read(LOAD_REPORT), "status", "n_records", "n_good"
    )
    assert report == [("failed", 0, 0), ("loaded", 0, 0), ("loaded", 3, 2)]
