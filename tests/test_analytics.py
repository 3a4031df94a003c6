"""Tests for analytics job options and approximations. Exact results are checked against SQL."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from chandlery.analytics import jobs, sketches
from chandlery.quality.jobs import bronze_profile
from chandlery.quality.profiles import profile_table
from chandlery.recommend.jobs import popular_products
from tests.compare import collect_sorted_rows, run_reference_query
from tests.tables import frame, sales


@pytest.mark.parametrize("job", [jobs.product_rankings, popular_products])
def test_rejects_unknown_criterion(spark, empty, job):
    with pytest.raises(ValueError, match="choose criteria"):
        job(spark, empty, criteria=["cor"])


def test_wide_matrix_has_one_column_per_year(spark, make_source):
    sales_rows = sales((1, 1, 1, 1, 5.0, "2023-01-09"), (2, 1, 1, 1, 7.0, "2025-03-09"))
    matrix_df = jobs.month_year_matrix(
        spark, make_source(bronze_sales=sales_rows), wide=True
    )
    assert matrix_df.columns == ["month", "2023", "2025"]
    assert collect_sorted_rows(matrix_df) == [(1, 5, 0), (3, 0, 7)]


def test_facet_filter_rows_match_reported_count(spark, awkward):
    selection = {"category": ["Bombas D'Água", "Propulsão"]}
    enabled = ["state", "category"]
    expected = [
        (row["sale_id"],)
        for row in run_reference_query("dashboard_frame", awkward).to_pylist()
        if row["state"] is not None and row["category"] in selection["category"]
    ]
    filtered_df = jobs.facet_filter(spark, awkward, selection, enabled, rows=True)
    assert collect_sorted_rows(filtered_df, "sale_id") == sorted(expected) != []
    facet_counts_df = jobs.facet_filter(spark, awkward, selection, enabled)
    assert collect_sorted_rows(
        facet_counts_df.filter("facet = 'result'"), "n_rows"
    ) == [(len(expected),)]
    assert jobs.facet_filter(
        spark, awkward, {"state": []}, enabled, rows=True
    ).isEmpty()
    with pytest.raises(ValueError, match="not enabled"):
        jobs.facet_filter(spark, awkward, {"year": [2024]}, enabled)


def test_profiles_table_with_arbitrary_schema(spark):
    rows = [(2, "b", [1]), (1, None, []), (3, "b", None)]
    df = frame(spark, rows, "n int, `a.b` string, l array<int>")
    profile_df = profile_table(df, "odd", order=["n"], skip=["n"])
    assert collect_sorted_rows(
        profile_df, "column_name", "n_columns", "n_null", "n_distinct", "example"
    ) == [
        ("a.b", 2, 1, 1, None),
        ("l", 2, 1, None, "[]"),
    ]


def test_profiles_stored_table_by_name(spark, awkward):
    profile_df = bronze_profile(spark, awkward, ["state_names"])
    assert collect_sorted_rows(profile_df, "column_name", "n_distinct") == [
        ("state_name", 4),
        ("uf", 4),
    ]


def test_approx_distinct_customers_is_within_tolerance(spark, larger_sample):
    customer_ids = defaultdict(list)
    for sale in run_reference_query("dashboard_frame", larger_sample).to_pylist():
        if sale["customer_id"] is not None and sale["category"] is not None:
            for period in (sale["year_month"], str(sale["year"]), "all"):
                customer_ids[sale["category"], period].append(sale["customer_id"])
    estimates = collect_sorted_rows(
        jobs.approx_distinct_customers(spark, larger_sample)
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(ids)) for key, ids in customer_ids.items()
    )
    for category, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(customer_ids[category, period])), rel=0.03
        )


def test_buyer_sketches_are_compact_and_mergeable(spark):
    sales_df = spark.range(600_000).selectExpr(
        "id DIV 3 AS customer_id",
        "1 AS product_id",
        "make_date(2024, id % 2 + 1, 1) AS sale_date",
    )
    monthly_sketches_df = sketches.buyer_sketches(
        sales_df, spark.sql("SELECT 1 AS product_id, 'A' AS category")
    )
    assert max(len(row.buyers) for row in monthly_sketches_df.collect()) < 17_000
    for row in sketches.estimate_distinct_buyers(monthly_sketches_df).collect():
        assert row.n_customers == pytest.approx(200_000, rel=0.03)


def test_approx_quartiles_are_within_rank_tolerance(spark, larger_sample):
    amounts = defaultdict(list)
    for sale in run_reference_query("dashboard_frame", larger_sample).to_pylist():
        if sale["state"] is not None and sale["net"] is not None:
            amounts[sale["state"], sale["year"]].append(sale["net"])
    estimates = jobs.approx_ticket_quantiles(spark, larger_sample).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        values = sorted(amounts[row.state, row.year])
        assert (row.n_sales, row.minimum, row.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1
