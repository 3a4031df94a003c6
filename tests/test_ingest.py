"""Tests for landing file ingestion. All file contents, including corrupt ones, are synthetic."""

import json
from pathlib import Path

from chandlery.ingest import feeds, jobs
from chandlery.sources.lake import Lake
from tests.awkward import BOM
from tests.compare import collect_sorted_rows
from tests.tables import (
    PRODUCTS_HEADER,
    SALES_HEADER,
    make_landing_file,
    drop,
    make_sales_file,
)


def quarantine(spark, target, dataset):
    quarantine_df = (
        Lake(spark, target).within(f"loads/{dataset}").read(feeds.QUARANTINE)
    )
    return collect_sorted_rows(quarantine_df, "file_id", "record_no", "reason", "raw")


def test_malformed_lines_are_quarantined_with_raw_text(spark, make_source, target):
    reason_by_line = {
        "3,1,1,1,1.0": "wrong_field_count",
        '4,1,1,1,1.0,a"b': "stray_quote",
        '"5"x,1,1,1,1.0,a': "stray_quote",
        "6,1,1,2147483648,1.0,a": "bad_number",
        f"7,1,1,1,{'9' * 400},a": "bad_number",
        '"",1,1,1,1.0,a': "missing_key",
    }
    file = make_sales_file(
        1, '"1",,-3,"",2.50, 9-3-2024', "", "2,7,8,1,3,", *reason_by_line
    )
    result = jobs.ingest_sales_csv(spark, make_source(landing_files=[file]), target)
    assert collect_sorted_rows(result) == [
        (1, 2, 1, None, -3, None, 2.5, " 9-3-2024"),
        (1, 4, 2, 7, 8, 1, 3.0, None),
    ]
    assert quarantine(spark, target, "sales") == [
        (1, line_no, reason, line)
        for line_no, (line, reason) in enumerate(reason_by_line.items(), 5)
    ]


def test_product_text_is_preserved_verbatim(spark, make_source):
    name = ' Cabo 3/4", azul\r\0 ' + 'x"' * 50_000
    escaped = name.replace('"', '""')
    content = f'{BOM}{PRODUCTS_HEADER}\r\n"{escaped}","R$ 1,50",5,#\\\r\n'
    source = make_source(landing_files=[make_landing_file(1, "products", content)])
    assert collect_sorted_rows(jobs.ingest_products_csv(spark, source)) == [
        (1, 2, name, "R$ 1,50", 5, "#\\")
    ]


def test_invalid_json_element_does_not_affect_valid_elements(
    spark, make_source, target
):
    content = """[{"code": 1, "full_name": "", "email": 7}, null, {"code": "2"}, {"code": 3.0},
        {"Code": 4}, [{"code": 5}], {"email": "old", "code": 6, "email": "a\\tb"}]"""
    files = [
        make_landing_file(1, "customers", content),
        make_landing_file(2, "customers", {"code": 8}),
    ]
    assert collect_sorted_rows(
        jobs.ingest_customers_json(spark, make_source(landing_files=files), target)
    ) == [
        (1, 1, "", None, 1, None),
        (1, 7, None, None, 6, "a\tb"),
        (2, 1, None, None, 8, None),
    ]
    assert [row[1:3] for row in quarantine(spark, target, "customers")] == [
        (2, "not_an_object"),
        (3, "missing_key"),
        (4, "missing_key"),
        (5, "missing_key"),
        (6, "not_an_object"),
    ]


def test_cost_history_preserves_nesting_and_order(spark, make_source, target):
    entries = [
        {"usd_price": 2, "start_date": "b"},
        None,
        {"start_date": 1, "usd_price": "3"},
    ]
    record = {"product_id": 9, "historic_data": entries}
    jobs.ingest_costs_json(
        spark,
        make_source(landing_files=[make_landing_file(1, "costs", record)]),
        target,
    )
    stored_row = Lake(spark, target).read(feeds.COSTS.table).first()
    assert stored_row.historic_data == [("b", 2.0), None, (None, None)]


def test_only_well_formed_files_are_loaded(spark, make_source, target):
    malformed = [
        "",
        '[{"code": 1}',
        '[{"code": 1}] x',
        "[] []",
        "[],[]",
        "[]]",
        "{}{}",
        "7",
        "['a']",
    ]
    malformed += [
        "{},{}",
        "{}],[1",
        '[{"code": NaN}]',
        '[{"code": 1},]',
        '[{"code": 01}]',
        "null",
    ]
    files = [
        *(
            make_landing_file(file_id, "customers", content)
            for file_id, content in enumerate(malformed, 10)
        ),
        make_landing_file(1, "customers", " [ ]\n"),
        make_landing_file(2, "sales", SALES_HEADER),
        make_landing_file(3, "sales", None),
        make_landing_file(4, "sales", SALES_HEADER + ",extra\n1,1,1,1,1,a,b"),
        make_landing_file(5, "Sales", SALES_HEADER),
    ]
    report_df = jobs.ingest_sources(spark, make_source(landing_files=files), target)
    statuses = dict(collect_sorted_rows(report_df, "file_id", "status"))
    not_failed = {1: "loaded", 2: "loaded", 3: "missing"}
    assert statuses == {file[0]: "failed" for file in files} | not_failed
    reasons = dict(
        collect_sorted_rows(
            Lake(spark, target).read(feeds.QUARANTINE), "file_id", "reason"
        )
    )
    assert [reasons[file_id] for file_id in (3, 4, 5, 10)] == [
        "missing_file",
        "wrong_header",
        "unknown_dataset",
        "invalid_json",
    ]


def test_plain_files_load_in_arrival_order(spark, tmp_path):
    contents = {
        "sales/b.csv": f"{BOM}{SALES_HEADER}\r\n1,2,3,4,5.5,às três\r\n",
        "sales/a.csv": f"{SALES_HEADER}\n2,2,3,4,6.5,\n",
        "customers/c.json": json.dumps([{"code": 2, "full_name": "Zé"}], indent=2),
    }
    for arrival_time, (name, content) in enumerate(contents.items(), 1):
        drop(tmp_path, name, content, arrival_time)

    sales_df = jobs.ingest_sales_csv(spark, str(tmp_path / "sales"))
    assert collect_sorted_rows(sales_df, "file_id", "id", "sale_date") == [
        (1_000_000_001, 1, "às três"),
        (2_000_000_001, 2, None),
    ]
    assert collect_sorted_rows(
        jobs.ingest_sources(spark, str(tmp_path)), "dataset", "status", "n_records"
    ) == [
        ("costs", "missing", 0),
        ("customers", "loaded", 1),
        ("products", "missing", 0),
        ("sales", "loaded", 1),
        ("sales", "loaded", 1),
    ]


def test_line_numbers_are_correct_across_input_splits(
    spark, tmp_path, configure, target
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    lines = [
        "" if line_no % 7 == 0 else f"{line_no},1,1,1,1.0,x"
        for line_no in range(2, 1000)
    ]
    folder = tmp_path / "drop zone"
    folder.mkdir()
    Path(folder, "large 100%.csv").write_bytes(
        "\r\n".join([SALES_HEADER, *lines]).encode()
    )
    Path(folder, "late header.csv").write_bytes(
        "\n".join([*lines, SALES_HEADER, *lines]).encode()
    )

    sales_df = jobs.ingest_sales_csv(spark, str(folder), target)
    assert collect_sorted_rows(sales_df, "line_no", "id") == [
        (n, n) for n in range(2, 1000) if n % 7
    ]
    assert len(sales_df.inputFiles()) > 5
    assert [row[2] for row in quarantine(spark, target, "sales")] == ["wrong_header"]


def test_load_report_lists_every_data_file(spark, tmp_path):
    contents = {
        "sales/a.csv": f"{SALES_HEADER}\n1,1,1,1,1,x",
        "sales/B.CSV": f"{SALES_HEADER}\n2,1,1,1,1,x",
        "sales/empty.csv": "",
        "sales/ação+1.txt": f"{SALES_HEADER}\n3,1,1,1,1,x",
        "customers/empty.json": "",
        "customers/C 1.JSON": "[{}, {}]",
        "Costs/misplaced.json": "[]",
        "loose.csv": SALES_HEADER,
        "products/_SUCCESS": "",
    }
    for arrival_time, (name, content) in enumerate(contents.items()):
        drop(tmp_path, name, content, arrival_time)
    assert [
        row[1:]
        for row in collect_sorted_rows(jobs.ingest_sources(spark, str(tmp_path)))
    ] == [
        ("sales", "loaded", 1),
        ("sales", "loaded", 1),
        ("sales", "failed", 0),
        ("sales", "loaded", 1),
        ("customers", "failed", 0),
        ("customers", "loaded", 2),
        ("Costs", "failed", 0),
        ("", "failed", 0),
        ("costs", "missing", 0),
    ]


def test_empty_folder_loads_no_rows(spark, tmp_path):
    assert jobs.ingest_costs_json(spark, str(tmp_path)).isEmpty()


def test_loads_json_array_exceeding_variant_size_limit(spark, tmp_path):
    records = [{"code": code, "note": "x" * 4096} for code in range(135 * 256)]
    drop(tmp_path, "customers/large.json", json.dumps(records), 1)
    customers_df = jobs.ingest_customers_json(spark, str(tmp_path))
    assert customers_df.filter("position = code + 1").count() == len(records)


def test_reloading_failed_files_with_custom_csv_options_is_idempotent(
    spark, tmp_path, target
):
    header = PRODUCTS_HEADER.replace(",", ";")
    cp1252_csv = f"{header}\n'Âncora; 5 €';1,50;7;'d''água'\n\nsem;código;;x\n".encode(
        "cp1252"
    )
    drop(tmp_path, "in/products/export.csv", cp1252_csv, 1)
    drop(tmp_path, "in/products/usual.csv", f"{PRODUCTS_HEADER}\na,1,8,b", 2)
    drop(tmp_path, "in/sales/empty.csv", "", 3)
    source = str(tmp_path / "in")
    jobs.ingest_sources(spark, source, target)
    for _ in range(2):
        result = jobs.reload_failed_csv(
            spark, source, target, quote="'", encoding="cp1252"
        )
        assert collect_sorted_rows(
            result, "line_no", "outcome", "name", "price", "actual_category"
        ) == [
            (0, "failed", None, None, None),
            (2, "loaded", "Âncora; 5 €", "1,50", "d'água"),
            (4, "quarantined", None, None, None),
        ]
        assert collect_sorted_rows(
            Lake(spark, target).read(feeds.PRODUCTS.table), "code"
        ) == [(7,), (8,)]
    assert quarantine(spark, target, "reload")[0][1:] == (
        4,
        "missing_key",
        "sem;código;;x",
    )
    loaded_df = jobs.ingest_products_csv(spark, source, None, ";", "'", "latin-1")
    assert collect_sorted_rows(loaded_df, "actual_category") == [("d'água",)]
