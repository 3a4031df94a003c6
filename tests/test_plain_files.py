"""Tests for listing, splitting and decoding raw files. All data, valid or not, is synthetic."""

import csv
import io
import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from chandlery.ingest import feeds, jobs, splitting
from chandlery.ingest.boundaries import JsonElements
from chandlery.ingest.csv_files import CsvFormat
from chandlery.ingest.spreadsheets import SHEETS
from chandlery.sources.lake import Lake
from chandlery.sources.listing import list_files
from tests.awkward import BOM
from tests.compare import collect_sorted_rows
from tests.tables import PRODUCTS_HEADER, SALES_HEADER, make_landing_file, drop
from tests.test_ingest import quarantine

SHEET_HEADER = ";".join(SHEETS.fields)
# The UTF-16 encodings of the last three tokens contain a line feed, quote or tab byte.
SPECIAL_TOKENS = [
    '"',
    '""',
    "\\",
    "\\\\",
    ",",
    ";",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "[",
    "]",
    "{",
    "}",
    "a",
    " ",
]
SPECIAL_TOKENS += ["ã", "\N{SAILBOAT}", "\N{SPEEDBOAT}", BOM, "ਊ", "∢", "उ"]


def tricky_text(random):
    return "".join(random.choices(SPECIAL_TOKENS, k=random.choice([1, 3, 12])))


@pytest.fixture
def small_blocks(monkeypatch):
    """Use blocks smaller than most records, so block boundaries fall in every parser state."""
    monkeypatch.setattr(splitting, "BLOCK_BYTES", 44)


def test_list_files_handles_nested_paths_and_special_names(spark, tmp_path):
    names = [
        "_a.csv",
        ".b",
        "year=2025/_01/.02/c d%20+[e]*.json",
        "x/y/z/w/ação._COPYING_",
    ]
    for mtime, name in enumerate(names):
        drop(tmp_path / "100% root", name, "x" * mtime, mtime)
    Path(tmp_path, "100% root", "bare").mkdir()
    files_df = list_files(spark, str(tmp_path / "100% root"))
    assert collect_sorted_rows(files_df) == sorted(
        (name, n, 1000 * n) for n, name in enumerate(names)
    )
    assert list_files(spark, str(tmp_path / "100% root"), "path <> 'x'").count() == 3
    assert list_files(spark, str(tmp_path / "absent")).isEmpty()


def test_archive_load_is_idempotent_and_leaves_source_unchanged(
    spark, tmp_path, target
):
    history = [
        {"start_date": "01/01/2020", "usd_price": 1.5},
        {"start_date": "x", "usd_price": 2},
    ]
    contents = {
        "sales/_b.csv": f"{SALES_HEADER}\n1,1,1,1,1,hoje\n\nx,1,1,1,1,y",
        "sales/2025-01-02/.b.csv": f"{SALES_HEADER}\r\n1,1,1,1,1,\r\n",
        "sales/2025-01-03/b.csv": SALES_HEADER,
        "sales/2025-01-03/b.parquet": "PAR1",
        "products/2025/01/03/b": f'{PRODUCTS_HEADER}\n" Boia, 2",1,7,x',
        "customers/_c.json": '{"code": 3, "full_name": "Zé"}',
        "customers/cut.json": '[{"code": 4}, {"co',
        "customers/nothing.json": "",
        "costs/history.json": json.dumps(
            [7, {"product_id": 5, "historic_data": history}]
        ),
        "notes.txt": "leia-me",
    }
    root = tmp_path / "archive"
    for mtime, (name, content) in enumerate(contents.items()):
        drop(root, name, content, mtime)
    mtimes_before = {path: path.stat().st_mtime_ns for path in root.rglob("*")}
    for _ in range(2):
        assert collect_sorted_rows(jobs.load_archive(spark, str(root), target)) == [
            ("costs/history.json", 1, "quarantined", None, None),
            ("costs/history.json", 2, "loaded", 5, "x"),
            ("customers/_c.json", 1, "loaded", 3, "Zé"),
            ("customers/cut.json", 0, "failed", None, None),
            ("customers/nothing.json", 0, "failed", None, None),
            ("notes.txt", 0, "failed", None, None),
            ("products/2025/01/03/b", 2, "loaded", 7, " Boia, 2"),
            ("sales/2025-01-02/.b.csv", 2, "loaded", 1, None),
            ("sales/2025-01-03/b.csv", 0, "empty", None, None),
            ("sales/2025-01-03/b.parquet", 0, "failed", None, None),
            ("sales/_b.csv", 2, "loaded", 1, "hoje"),
            ("sales/_b.csv", 4, "quarantined", None, None),
        ]
    costs_df = Lake(spark, target).read(feeds.COSTS.table)
    assert collect_sorted_rows(costs_df, "historic_data") == [
        ([("01/01/2020", 1.5), ("x", 2.0)],)
    ]
    assert {path: path.stat().st_mtime_ns for path in root.rglob("*")} == mtimes_before


@pytest.mark.parametrize("target", ["", "lake"])
def test_lake_inside_source_directory_is_not_ingested(spark, tmp_path, target):
    drop(tmp_path, "sales/a.csv", SALES_HEADER, 1)
    for _ in range(2):
        ledger_df = jobs.load_archive(spark, str(tmp_path), str(tmp_path / target))
    assert collect_sorted_rows(ledger_df, "path", "outcome") == [
        ("sales/a.csv", "empty")
    ]


def test_large_json_array_is_read_in_chunks_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(splitting, "BLOCK_BYTES", 1 << 20)
    drop(tmp_path, "large.json", json.dumps([{"code": n} for n in range(400_000)]), 1)
    chunks_df = splitting.read_file_chunks(
        str(tmp_path), list_files(spark, str(tmp_path)), JsonElements()
    )
    stats_df = chunks_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count(DISTINCT task) > 1",
        "max(length(content)) < 300000",
        "sum(n_records)",
        "every(first = get_json_object(content, '$[0].code'))",
    )
    assert collect_sorted_rows(stats_df) == [(True, True, 400_000, True)]


def test_chunked_json_matches_json_loads_and_malformed_files_fail_entirely(
    spark, tmp_path, small_blocks
):
    random, expected = Random(3), []
    for file_index in range(120):
        records = [
            {
                "code": n,
                "full_name": tricky_text(random),
                "more": [[{"a": [1, 2]}, "]"]] * (n % 3),
            }
            for n in range(random.randint(1, 12))
        ]
        records[0]["pad"] = "\\" * random.choice([0, 700])
        document = records[0] if file_index % 10 == 0 else records
        text = json.dumps(
            document, indent=random.choice([None, 1]), ensure_ascii=file_index % 2
        )
        offset = random.randrange(len(text))
        corrupted = [
            text[:offset],
            text + "]",
            text[:-1] + ",]",
            text.replace("},", "},,", 1),
            text * 2,
        ]
        text = random.choice(
            [
                text,
                text,
                text + "\n" * 99,
                text[:offset] + '"' + text[offset:],
                *corrupted,
            ]
        )
        path = f"customers/{file_index}.json"
        drop(tmp_path, path, text, file_index)
        try:
            parsed = json.loads(text)
        except json.JSONDecodeError:
            expected.append((path, 0, "failed", None, None))
            continue
        for position, record in enumerate(
            parsed if isinstance(parsed, list) else [parsed], 1
        ):
            expected.append(
                (path, position, "loaded", record["code"], record["full_name"])
            )
    assert {row[2] for row in expected} == {"loaded", "failed"}
    assert collect_sorted_rows(jobs.load_archive(spark, str(tmp_path))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "written, mark, declared",
    [
        ("utf-8", "", "utf-8"),
        ("utf-16-le", BOM, "utf-16"),
        ("utf-16-be", BOM, "utf-16"),
        ("utf-32-be", BOM, "utf-32"),
        ("gb18030", "", "gb18030"),
    ],
)
def test_spreadsheets_round_trip_across_encodings(
    spark, tmp_path, small_blocks, written, mark, declared
):
    random, buffer = Random(5), io.StringIO()
    rows = [
        (
            n,
            -n,
            Decimal(random.randint(-(10**9), 10**9)) / 100,
            *map(tricky_text, [random] * 2),
        )
        for n in range(1, 200)
    ]
    rows.append((200, 1, Decimal(1), '"' * 3000, "\n" * 300))
    writer = csv.writer(buffer, delimiter="\t")
    writer.writerow(SHEETS.fields)
    for *ids, gross, name, contact in rows:
        writer.writerow(
            [*ids, f"{gross:,.2f}".translate({44: ".", 46: ","}), name, contact]
        )
    drop(tmp_path, "2024/março.txt", (mark + buffer.getvalue()).encode(written), 1)
    loaded_df = jobs.load_spreadsheets(
        spark, str(tmp_path), separator="\t", encoding=declared
    )
    assert collect_sorted_rows(loaded_df) == [
        ("2024/março", row[0], *row) for row in rows
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_chunked_read_of_malformed_csv_matches_whole_file_read(
    spark, tmp_path, make_source, small_blocks, multiline
):
    random = Random(8)
    tokens = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "é",
        '\n"a\n""b",1,2,c\n',
        "\nd,3,4,e\n",
    ]
    texts = [
        PRODUCTS_HEADER + "\n" + "".join(random.choices(tokens, k=150))
        for _ in range(20)
    ]
    for mtime, text in enumerate(texts):
        drop(tmp_path / "plain", f"{mtime}.csv", text, mtime)
    landing_files = [
        make_landing_file(n * 10**9 + 1, "products", text)
        for n, text in enumerate(texts)
    ]

    def run_ingest(source, target):
        valid_df = jobs.ingest_products_csv(spark, source, target, multiline=multiline)
        return collect_sorted_rows(valid_df), quarantine(spark, target, "products")

    expected = run_ingest(
        make_source(landing_files=landing_files), str(tmp_path / "whole")
    )
    assert min(map(len, expected)) > 100
    assert run_ingest(str(tmp_path / "plain"), str(tmp_path / "split")) == expected


def test_invalid_spreadsheet_rows_are_quarantined_and_valid_rows_load(
    spark, tmp_path, target
):
    invalid_rows = {
        '1;1;n/d;a;"b\nc"': "bad_number",
        "2;1;1.23,4;a;b": "bad_number",
        "3;1;1.5;a;b": "bad_number",
        "4;1;0,125;a;b": "bad_number",
        "5;1,0;1;a;b": "bad_number",
        "6;1;1.000.000.000.000;a;b": "bad_number",
        '7;1;1;Cabo 3/4";b': "stray_quote",
        "8;1;1;a": "wrong_field_count",
    }
    lines = [
        SHEET_HEADER,
        *invalid_rows,
        '1.009;;-1234,500;"";" a\r\nb "',
        '10;1;1;"aberto\r\n11;1;1;a;b',
    ]
    drop(tmp_path, "in/a.csv", "\r\n".join(lines), 1)
    drop(
        tmp_path, "in/old.csv", f"{SHEET_HEADER}\n1;2;3.5;Âncora;\n".encode("cp1252"), 2
    )
    overrides = {
        "^old": {"encoding": "cp1252", "decimal_mark": ".", "thousands_mark": ""}
    }
    assert collect_sorted_rows(
        jobs.load_spreadsheets(
            spark, str(tmp_path / "in"), target, exceptions=overrides
        )
    ) == [
        ("a", 9, 1009, None, Decimal("-1234.50"), None, " a\r\nb "),
        ("old", 1, 1, 2, Decimal("3.50"), "Âncora", None),
    ]
    quarantined = [
        (raw, reason) for *_, reason, raw in quarantine(spark, target, SHEETS.dataset)
    ]
    assert quarantined == [*invalid_rows.items(), (lines[-1], "stray_quote")]


def test_oversized_record_is_rejected_without_full_buffering(
    spark, tmp_path, target, small_blocks, monkeypatch
):
    monkeypatch.setattr(splitting, "RECORD_BYTES", 500)
    lines = [SALES_HEADER, "1,1,1,1,1,a", "2,1,1,1,1," + "b" * 9000, "3,1,1,1,1,c"]
    drop(tmp_path, "in/sales/a.csv", "\n".join(lines), 1)
    drop(tmp_path, "in/customers/a.json", '[{"code": 1}, {"email": "' + "x" * 9000, 2)
    ledger_df = jobs.load_archive(spark, str(tmp_path / "in"), target)
    expected = [(0, "failed"), (2, "loaded"), (3, "quarantined"), (4, "loaded")]
    assert collect_sorted_rows(ledger_df, "position", "outcome") == expected
    quarantined_df = (
        Lake(spark, target)
        .read(feeds.QUARANTINE)
        .filter("dataset IN ('sales', 'customers')")
    )
    assert collect_sorted_rows(quarantined_df, "reason") == [
        ("invalid_json",),
        ("too_long",),
    ]


def test_reloaded_rows_persist_after_later_loads(spark, tmp_path, target):
    regional_csv = f'{SALES_HEADER.replace(",", ";")}\n3;1;1;1;1.200,5;x'
    drop(tmp_path, "in/sales/usual.csv", f"{SALES_HEADER}\n1,1,1,1,1,x", 1)
    drop(tmp_path, "in/sales/regional.csv", regional_csv.encode("utf-16"), 2)
    source = str(tmp_path / "in")
    lake = Lake(spark, target)
    assert collect_sorted_rows(jobs.ingest_sales_csv(spark, source, target), "id") == [
        (1,)
    ]
    options = {"encoding": "utf-16", "decimal_mark": ",", "thousands_mark": "."}
    jobs.reload_failed_csv(spark, source, target, **options)
    for ingest_job in (jobs.ingest_sales_csv, jobs.ingest_sources):
        ingest_job(spark, source, target)
        assert collect_sorted_rows(lake.read(feeds.SALES.table), "id", "total") == [
            (1, 1.0),
            (3, 1200.5),
        ]


@pytest.mark.parametrize(
    "options",
    [
        {"separator": '"'},
        {"separator": "\n"},
        {"thousands_mark": "."},
        {"decimal_mark": ""},
        {"decimal_mark": "1"},
        {"separator": "§", "multiline": True},
    ],
)
def test_csv_format_rejects_ambiguous_options(options):
    with pytest.raises(ValueError):
        CsvFormat(**options)
