"""Test every report on one small sample dataset against hand-calculated values.

The dataset covers ties, nulls, unknown IDs, a month with zero net revenue and products with no cost.
"""

import json
import math
from decimal import Decimal
from functools import partial

import pytest

from chandlery.forecasting.jobs import seasonal_decomposition
from chandlery.layers.jobs import gold_fact_sales, sale_lineage
from chandlery.quality.jobs import (
    CLEANING_REJECTS,
    cleaning_rejects,
    cleaning_steps,
    constraint_audit,
)
from chandlery.registry import discover_jobs
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.tables import history, sales, write_source_tables

_ = None


def line(
    order_id,
    day,
    customer_id,
    product_id,
    quantity,
    price,
    discount,
    channel,
    status="concluida",
):
    discount = discount and Decimal(discount)
    return (
        order_id,
        day,
        customer_id,
        product_id,
        quantity,
        Decimal(price),
        discount,
        channel,
        status,
    )


def shipment(import_id, product_id, *amounts):
    return (
        import_id,
        product_id,
        "2024-01-01",
        *(amount and Decimal(amount) for amount in amounts),
        _,
        _,
        _,
    )


SAMPLE_TABLES = {
    # Unit costs are 102 for product 1 and 51 for product 2, so the profits are -2, 49, -4 and -51.
    "bronze_sales": sales(
        (1, 1, 1, 1, 100.0, "2023-12-04"),
        (2, 1, 2, 1, 100.0, "2024-01-01"),
        (3, 2, 1, 2, 200.0, "2024-01-02"),
        (4, 2, 2, 1, 0.0, "2024-03-04"),
        (5, 3, 1, _, _, "2024-03-05"),
        (6, _, 3, 1, 100.0, "2024-07-03"),
        (7, 9, 9, 1, 300.0, "2024-07-01"),
        (8, 1, 4, 0, 0.0, "2024-07-01"),
        (1, 1, 1, 1, 999.0, "04-12-2023"),
        (9, 1, 1, 1, 5.0, "ontem"),
    ),
    "bronze_products": [
        (1, "Boia", "R$ 100", 1, "ancora"),
        (2, "Boia", _, 1, "ANCORA"),
        (3, "Cabo", "R$ 60,01", 2, "ancora"),
        (4, "Radar", _, 3, "eletro"),
        (5, "Elo", "1", 4, "ancora"),
    ],
    "bronze_customers": [
        (1, "ana", "Vila/SC", 1, "ana@a.example"),
        (2, "rui", "SP, Vila", 2, "rui#a.example"),
        (3, "eva", _, 3, _),
    ],
    "bronze_costs": [
        (1, 1, _, _, history(("01/03/2024", 20.0), ("01/01/2023", 10.0))),
        (2, 2, _, _, history(("01/01/2023", 10.0), ("01/06/2024", _), ("logo", 99.0))),
        (3, 3, _, _, _),
    ],
    "erp_products": [
        ("A", "Vela", "Velas", _, Decimal(10), _, -2, _, "S", _, _),
        ("B", "Remo", _, _, _, _, 9, _, "S", _, _),
    ],
    "erp_customers": [
        ("X", "xis", _, _, "SC", _, "passeio", _),
        ("Y", _, _, _, "Bahia", _, "regata", _),
        ("Z", "zed", _, _, _, _, "regata", _),
    ],
    "erp_order_lines": [
        line("O1", "2023-03-06", "X", "A", 1, 100, _, "loja_fisica"),
        line("O2", "2024-02-05", "Y", "A", 2, 100, 50, "ecommerce"),
        line("O2", "2024-02-05", "Y", "B", 1, 50, _, "ecommerce", "cancelada"),
        line("O3", "2024-03-04", _, "A", 1, 0, _, _),
        line("O4", "2024-03-04", _, "B", 3, 20, _, "ecommerce"),
        line("O4", "2024-03-04", _, "A", 1, 30, _, "ecommerce", "devolvida"),
    ],
    "erp_imports": [
        shipment("I1", "A", 10, 1, _, 2, 5),
        shipment("I2", "A", 10, _, _, _, _),
        shipment("I3", "C", _, 1, 1, 1, 1),
    ],
}

# Job name -> (job options, columns to compare, expected rows in ascending order).
CASES = {
    "executive_summary": (
        {},
        "net profit avg_margin_pct n_sales quantity ticket_per_sale ticket_per_customer",
        [(800, -8, 15, 8, 7, 800 / 7, 175)],
    ),
    "monthly_revenue": (
        {},
        "year_month net profit n_sales margin_pct change_pct cumulative_net",
        [
            ("2023-12", 100, -2, 1, -2, _, 100),
            ("2024-01", 300, 45, 2, 15, 200, 400),
            ("2024-03", 0, -51, 2, _, -100, 400),
            ("2024-07", 400, 0, 3, 0, _, 800),
        ],
    ),
    "yearly_revenue": (
        {},
        "year net profit change_pct",
        [(2023, 100, -2, _), (2024, 700, -6, 600)],
    ),
    "seasonality": (
        {},
        "month net avg_ticket high_season",
        [
            (1, 300, 150, True),
            (3, 0, 0, False),
            (7, 400, 400 / 3, True),
            (12, 100, 100, True),
        ],
    ),
    "weekday_sales": (
        {},
        "weekday weekday_name n_sales avg_ticket busy",
        [
            (0, "Segunda", 5, 100, True),
            (1, "Terça", 2, 200, False),
            (2, "Quarta", 1, 100, False),
        ],
    ),
    "channel_performance": (
        {},
        "channel net profit n_customers share_pct sales_per_customer",
        [("ecommerce", 600, -55, 3, 75, 5 / 3), ("loja_fisica", 200, 47, 1, 25, 3)],
    ),
    "state_revenue": (
        {},
        "rank state net n_sales share_pct",
        [(1, "SC", 200, 3, 50), (2, "SP", 200, 2, 50), (3, "NA", 0, 1, 0)],
    ),
    "product_margins": (
        {},
        "product_id net margin_pct revenue_rank margin_rank",
        [(1, 300, -2, 1, 1), (2, 100, -2, 2, 2), (3, 100, 0, 3, 3), (4, 0, _, 4, 4)],
    ),
    "loss_products": (
        {},
        "rank product_id profit avg_margin_pct total_loss",
        [(1, 1, -6, -2, -8), (2, 2, -2, 49, -8)],
    ),
    "price_review": (
        {},
        "product_id units n_below_cost avg_price increase_pct break_even_price cause",
        [
            (1, 3, 2, 100, 2, 102, "listed_below_cost"),
            (2, 1, 0, 100, -49, 30.61, "other"),
        ],
    ),
    "category_performance": (
        {},
        "category n_products net margin_pct avg_margin_pct share_pct",
        [("Ancoragem", 3, 400, -2, 15, 80), ("Eletrônicos", 1, 100, 0, _, 20)],
    ),
    "top_customers": (
        {"length": 1},
        "scope rank full_name net",
        [
            ("NA", 1, "Eva", 0),
            ("SC", 1, "Ana", 200),
            ("SP", 1, "Rui", 200),
            ("all", 1, "Ana", 200),
        ],
    ),
    "customer_value_pareto": (
        {},
        "rank customer_id avg_ticket margin_pct share_pct cumulative_pct",
        [
            (1, 1, 200 / 3, 23.5, 50, 50),
            (2, 2, 100, -27.5, 50, 100),
            (3, 3, _, _, 0, 100),
        ],
    ),
    "customer_frequency": (
        {},
        "customer_id active_days sales_per_30_days idle_days inactive",
        [
            (1, 210, 90 / 210, 2, False),
            (2, 62, 60 / 62, 121, True),
            (3, 0, _, 120, True),
        ],
    ),
    "customer_base_summary": (
        {},
        "n_customers top5_pct one_time_pct n_inactive median_active_days median_sales_per_30_days",
        [(3, 100, 100 / 3, 2, 62, (90 / 210 + 60 / 62) / 2)],
    ),
    "unreachable_customers": ({}, "rank customer_id net", [(1, 2, 200), (2, 3, 0)]),
    "analysis_report": (
        {"length": 2},
        "section position label net",
        [
            *[("channel", 1, "ecommerce", 600), ("channel", 2, "loja_fisica", 200)],
            *[("customer", 1, "9", 300), ("customer", 2, "1", 200)],
            *[("loss", 1, "1", 300), ("loss", 2, "2", 100)],
            *[("month", 1, "2024-03", 0), ("month", 2, "2024-07", 400)],
            *[("product", 1, "1", 300), ("product", 2, "9", 300)],
            ("summary", 1, "all", 800),
            *[("weekday", 1, "Segunda", 500), ("weekday", 2, "Terça", 200)],
            ("weekday", 3, "Quarta", 100),
        ],
    ),
    "popularity_ranking": (
        {},
        "rank product_id n_customers share_pct",
        [(1, 1, 3, 300 / 7), (2, 2, 2, 200 / 7), (3, 3, 0, 100 / 7), (4, 4, 1, 0)],
    ),
    "related_in_category": (
        {"length": 1},
        "product_id related_name net",
        [(1, "Cabo", 100), (2, "Boia", 300), (4, "Boia", 300)],
    ),
    "recommendation_report": (
        {"length": 2},
        "section rank product_a product_b n_customers support_pct",
        [
            ("pair", 1, 1, 2, 2, 50),
            ("popular", 1, 1, _, 3, _),
            ("popular", 2, 9, _, 1, _),
        ],
    ),
    "reactivation_offers": (
        {},
        "customer_id rank product_id score idle_days",
        [(2, 1, 4, 2, 121), (3, 1, 2, 2, 120), (3, 2, 4, 1, 120)],
    ),
    "frequent_kits": (
        {"min_customers": 1, "min_share": 0.25},
        "kit support_pct",
        [("1,2", 50), ("1,2,4", 25), ("1,4", 25), ("2,4", 25)],
    ),
    "association_rules": (
        {"min_customers": 1, "min_share": 0.26, "min_confidence": 0.7},
        "antecedent consequent support_pct confidence lift",
        [("2", 1, 50, 1, 4 / 3)],
    ),
    "cost_as_of_sale": (
        {},
        "sale_id unit_cost_brl profit profit_shift",
        [
            (1, 51, 49, 51),
            (2, 51, 49, 0),
            (3, 51, 98, 102),
            (4, 51, -51, 0),
            (5, 102, _, _),
        ]
        + [(6, _, _, _), (7, _, _, _), (8, _, _, _)],
    ),
    "forecast_model_metrics": (
        {},
        "product_id cv_pct slope intercept mae r2",
        [(1, 100, -50, 150, 200 / 3, 0.25), (2, 100 * math.sqrt(2), -100, 100, 0, 1)]
        + [(3, _, 0, 100, 0, 1), (4, _, 0, 0, 0, 1), (9, _, 0, 300, 0, 1)],
    ),
    "forecast_band": (
        {"by": [], "horizon": 1},
        "forecast lower_bound upper_bound",
        [(350, 350 - 1.5 * math.sqrt(20_500), 350 + 1.5 * math.sqrt(20_500))],
    ),
    "forecast_backtest": (
        {"by": []},
        "n_tests average_mae linear_mae linear_bias",
        [(1, 800 / 3, 1100 / 3, -1100 / 3)],
    ),
    "gold_validation": (
        {},
        "null_customer_ids null_net null_profit passed n_products negative_pct negative_profit",
        [(1, 1, 4, False, 5, 25, -6)],
    ),
    "format_census": (
        {},
        "pattern n_rows",
        [("comma", 1), ("dash", 0), ("day_first", 1), ("invalid", 2)]
        + [("iso", 8), ("other", 1), ("slash", 1), ("valid", 1)],
    ),
    "category_spellings": (
        {},
        "rank spelling n_rows n_spellings",
        [(1, "ancora", 3, 2), (2, "ANCORA", 1, 2), (3, "eletro", 1, 1)],
    ),
    "duplicate_product_codes": (
        {},
        "row_no kept extra_sales_rows",
        [(1, True, 0), (2, False, 5)],
    ),
    "cost_history_stats": (
        {},
        "n_records n_null_lists avg_entries n_unpriced n_undated n_without_cost n_without_record",
        [(3, 1, 2.5, 1, 1, 1, 1)],
    ),
    "cancellation_stats": (
        {},
        "period n_orders cancelled_net cancel_rate_pct returned_net",
        [("2023-03", 1, 0, 0, 0), ("2024-02", 1, 50, 100, 0), ("2024-03", 2, 0, 0, 30)]
        + [("all", 4, 50, 25, 30)],
    ),
    "time_intelligence": (
        {"by": []},
        "ytd_net prev_month_net mom_change mom_pct yoy_pct",
        [(100, _, 100, _, _), (100, _, 100, _, _), (160, 100, -40, -40, -40)],
    ),
    "measure_catalog": (
        {},
        "period gross net profit n_orders net_per_customer store_net top_customer_id",
        [
            ("2023", 100, 100, 90, 1, 100, 100, "X"),
            ("2024", 260, 160, 70, 3, 160, 0, "Y"),
        ]
        + [("all", 360, 260, 160, 4, 130, 100, "X")],
    ),
    "warehouse_report_pack": (
        {"reports": ["mix", "month"]},
        "label label2 net profit pct",
        [
            (_, "Velas", 0, -10, _),
            ("2023-03", _, 100, 90, _),
            ("2024-02", _, 100, 80, 0),
        ]
        + [("2024-03", _, 60, -10, -40), ("ecommerce", _, 60, _, 37.5)]
        + [
            ("ecommerce", "Velas", 100, 80, 62.5),
            ("loja_fisica", "Velas", 100, 90, 100),
        ],
    ),
    "customer_page": (
        {"enabled": ["segment", "state", "colour"], "selection": {"state": ["SC"]}},
        "section label customer_name net share_pct",
        [("segment", "passeio", _, 100, 100)]
        + [
            ("segment_offered", "passeio", _, 100, _),
            ("segment_offered", "regata", _, 150, _),
        ]
        + [("state", "SC", _, 100, 100)]
        + [("state_offered", "BA", _, 150, _), ("state_offered", "SC", _, 100, _)]
        + [("top_customer", "X", "Xis", 100, 100), ("total", "all", _, 100, 100)],
    ),
    "facet_filter": (
        {"enabled": ["segment"], "warehouse": True},
        "facet value n_rows",
        [("result", "all", 3), ("segment", "passeio", 1), ("segment", "regata", 2)],
    ),
    "profile_recommendations": (
        {},
        "customer_id rank product_id profile_buyers segment_buyers all_buyers",
        [("Z", 1, "A", 0, 1, 2)],
    ),
    "stock_cover": (
        {},
        "product_id stock monthly_demand months_of_cover shortfall purchase_cost",
        [("A", -2, 1, 0, 3, 30), ("B", 9, 1, 9, 0, _)],
    ),
    "landed_import_costs": (
        {},
        "product_id n_priced avg_landed last_landed gap",
        [("A", 2, 54, 51, 41), ("C", 0, _, _, _)],
    ),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.fixture(scope="module")
def results(spark, shop):
    def run_job(name):
        options, columns, _expected = CASES[name]
        return collect_sorted_rows(
            discover_jobs()[name](spark, shop, **options), *columns.split()
        )

    return dict(
        zip(CASES, run_concurrently(spark, *(partial(run_job, name) for name in CASES)))
    )


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_values(results, name):
    actual = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in results[name]
    ]
    assert actual == [pytest.approx(row) for row in CASES[name][2]]


def test_cube_distinguishes_null_value_from_rollup_total(spark, shop):
    cube_df = discover_jobs()["slicer_cube"](spark, shop).filter(
        "level IN ('all', 'channel')"
    )
    assert collect_sorted_rows(
        cube_df, "level", "channel", "net", "n_orders", "n_customers", "margin_pct"
    ) == [
        ("all", None, 260, 4, 2, pytest.approx(100 * 160 / 260)),
        ("channel", None, 0, 1, 0, 0),
        ("channel", "ecommerce", 160, 2, 1, 50),
        ("channel", "loja_fisica", 100, 1, 1, 90),
    ]


def test_rejected_rows_are_written_with_raw_values(spark, shop, target):
    assert collect_sorted_rows(cleaning_rejects(spark, shop, target)) == [
        ("bronze_products", 2, 1, "repeated_key", 1),
        ("bronze_sales", 9, 1, "repeated_key", 1),
        ("bronze_sales", 10, 9, "unreadable_date", None),
    ]
    rejected_rows = collect_sorted_rows(
        Lake(spark, target).read(CLEANING_REJECTS), "row_no", "raw"
    )
    duplicate_product, duplicate_sale, invalid_date_sale = (
        json.loads(raw) for _row_no, raw in rejected_rows
    )
    assert (duplicate_product["actual_category"], duplicate_sale["total"]) == (
        "ANCORA",
        999,
    )
    assert invalid_date_sale["sale_date"] == "ontem"


def test_linear_trend_with_december_peak_decomposes_exactly(spark, make_source):
    rows = (
        (n, 1, 1, 1, 10.0 * n + 12 * (n % 12 == 11), f"{2022 + n // 12}-{n % 12 + 1}-1")
        for n in range(24)
    )
    source = make_source(bronze_sales=sales(*rows))
    components = collect_sorted_rows(
        seasonal_decomposition(spark, source, by=[]), "month", "trend", "seasonal"
    )
    assert [row[1:] for row in components] == [
        (10 * n + 1 if 6 <= n < 18 else None, 11 if n % 12 == 11 else -1)
        for n in range(24)
    ]


def test_cleaning_steps_report_input_and_output_row_counts(spark, make_source):
    assert collect_sorted_rows(cleaning_steps(spark, make_source(**SAMPLE_TABLES))) == [
        ("bronze_costs", 1, "repeated_key", 3, 3),
        ("bronze_customers", 1, "repeated_key", 3, 3),
        ("bronze_products", 1, "repeated_key", 5, 4),
        ("bronze_sales", 1, "unreadable_date", 10, 9),
        ("bronze_sales", 2, "repeated_key", 9, 8),
    ]


def test_constraint_audit_counts_violations_per_constraint(spark, make_source):
    source = make_source(
        erp_customers=[
            *SAMPLE_TABLES["erp_customers"][:2],
            *[("Z", "", _, _, _, _, _, _)] * 3,
        ],
        erp_products=[
            ("A", "é" * 150, "Velas", _, _, _, _, _, "S", _, _),
            ("B", "é" * 151, _, _, _, _, _, _, "S", _, _),
            ("C", _, _, _, _, _, _, _, _, _, _),
        ],
        erp_order_lines=[
            ("1", "2024-12-31", "Z", "A", 1, Decimal(1), _, _, ""),
            ("1", "2025-01-01", "x", _, _, Decimal(1), _, _, _),
            ("2", "ontem", _, "D", _, _, _, _, "concluida"),
            ("3", _, "x", "A", _, Decimal(1), _, _, "concluida"),
        ],
    )
    failed_df = constraint_audit(spark, source).filter("NOT passed")
    assert collect_sorted_rows(
        failed_df, "column_name", "rule", "n_rows", "n_violations"
    ) == [
        ("categoria", "not_null", 3, 2),
        ("data_venda", "reference", 4, 2),
        ("id_cliente", "reference", 4, 2),
        ("id_cliente", "unique", 5, 2),
        ("id_produto", "reference", 4, 1),
        ("nome_completo", "not_null", 5, 1),
        ("nome_produto", "length", 3, 1),
        ("nome_produto", "not_null", 3, 1),
        ("preco_unitario", "not_null", 4, 1),
        ("quantidade", "not_null", 4, 3),
        ("sku", "unique", 3, 1),
        ("status_venda", "not_null", 4, 1),
    ]


def test_lineage_traces_sale_to_first_records_and_latest_valid_price(
    spark, make_source
):
    lineage_df = sale_lineage(spark, make_source(**SAMPLE_TABLES)).filter(
        "sale_id IN (1, 4, 6, 7)"
    )
    assert collect_sorted_rows(lineage_df.drop("channel", "net", "raw_total")) == [
        (1, 102, 1, "2023-12-04", 1, "Vila/SC", 1, 1, 1, 20.0),
        (4, 51, 4, "2024-03-04", 2, "SP, Vila", 3, 2, 1, 10.0),
        (6, _, 6, "2024-07-03", _, _, 4, 3, _, _),
        (7, _, 7, "2024-07-01", _, _, _, _, _, _),
    ]


def test_lineage_records_alone_reproduce_fact_table(spark, awkward, make_source):
    lineage = sale_lineage(spark, awkward).toArrow().to_pydict()
    source_tables = generate_edge_case_tables()
    for entity in ("sale", "customer", "product"):
        referenced_row_nos = set(lineage[f"{entity}_row_no"])
        source_tables[f"bronze_{entity}s"] = [
            row
            for row in source_tables[f"bronze_{entity}s"]
            if row[0] in referenced_row_nos
        ]
    entry_no_by_row_no = dict(zip(lineage["cost_row_no"], lineage["cost_entry_no"]))
    source_tables["bronze_costs"] = [
        (row_no, *fields, [prices[entry_no_by_row_no[row_no] - 1]])
        for row_no, *fields, prices in source_tables["bronze_costs"]
        if entry_no_by_row_no.get(row_no)
    ]
    assert_tables_equal(
        gold_fact_sales(spark, make_source(**source_tables)),
        run_reference_query("gold_fact_sales", awkward),
    )
