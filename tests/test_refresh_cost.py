"""Tests for the number of fact table scans a refresh needs to find the affected sales."""

from chandlery.incremental import jobs
from chandlery.operators.joins import MAX_PUSHDOWN_KEYS
from chandlery.sources.lake import Draft
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.plans import get_final_plan
from tests.tables import make_landing_file, history, sales


def test_bulk_customer_and_cost_updates_find_affected_sales_in_one_fact_scan(
    spark, make_source, configure, monkeypatch
):
    def make_cost_record(product_id, usd_price):
        return {
            "product_id": product_id,
            "historic_data": history(("01/01/2024", usd_price)),
        }

    # Customer 1 changes location and product 1's cost rises. IDs from 2 up are unchanged or new.
    changed = [
        (1, 1, 1, 1),
        (2, 1, None, 1),
        (3, None, 1, 1),
        (4, 1, 2, 1),
        (5, 2, 1, 1),
    ]
    unchanged = [
        (6, 2, 2, 1),
        (6, 1, 1, 1),
        (7, None, None, 1),
        (8, -1, -1, 1),
        (9, 2, 1, None),
    ]
    other_ids = range(2, MAX_PUSHDOWN_KEYS + 3)
    source = make_source(
        bronze_sales=sales(
            *((*sale, 90.0, "2024-01-05") for sale in changed + unchanged)
        ),
        bronze_customers=[(n, "ana", "Vila/SP", n, None) for n in (1, 2)],
        bronze_costs=[
            (n, n, None, None, history(("01/01/2023", 10.0))) for n in (1, 2)
        ],
        landing_files=[
            make_landing_file(
                1,
                "customers",
                [{"code": n, "location": "Vila/SP"} for n in (1, *other_ids)],
            ),
            make_landing_file(2, "customers", {"code": 1, "location": "Vila/SC"}),
            make_landing_file(
                3,
                "costs",
                [
                    make_cost_record(1, 20),
                    *(make_cost_record(n, 10) for n in other_ids),
                ],
            ),
        ],
    )
    captured_dfs = []
    original_places_of = Draft.places_of

    def spy_places_of(draft, table, df):
        captured_dfs.append(df)
        return original_places_of(draft, table, df)

    monkeypatch.setattr(Draft, "places_of", spy_places_of)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = jobs.incremental_gold_refresh(spark, source)

    (affected_df,) = captured_dfs
    plan = get_final_plan(affected_df)
    assert plan.count("FileScan parquet [sale_id") == 1
    assert "hashpartitioning" not in plan
    assert collect_sorted_rows(affected_df, "sale_id") == [sale[:1] for sale in changed]
    assert_tables_equal(
        result_df, run_reference_query("incremental_gold_refresh", source)
    )
