"""Compare each job with its reference SQL query on generated, edge-case and empty tables."""

from functools import partial

import pytest

from chandlery.registry import discover_jobs
from chandlery.session import run_concurrently
from chandlery.sql_twins import twin_files
from tests.compare import assert_tables_equal, run_reference_query
from tests.plans import written_plans

JOBS = discover_jobs()

# Jobs with approximate, model-generated or free-form columns, mapped to the reference queries
# that cover their remaining columns.
PARTIAL_REFERENCE_QUERIES = {
    "approx_distinct_customers": "category_period_sales",
    "approx_ticket_quantiles": "ticket_extremes",
    "bronze_profile": "bronze_column_counts",
    "churn_scores": "churn_outcomes",
    "collaborative_recommendations": "personal_list_places",
    "customer_segments": "customer_activity",
    "product_demand_model": "held_out_product_units",
    "seasonal_forecast_model": "held_out_state_months",
    "warehouse_fact_lines": "priced_order_lines",
}

# Operators that must never appear in a plan: Cartesian and nested-loop joins, and Python UDFs.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=JOBS)
def outcomes(request, spark, sample, awkward, empty):
    """Run a job and return its name, its write plans, and (source, rows, plan) per dataset."""
    sources = {"sample": sample, "awkward": awkward, "empty": empty}

    def run_job(source):
        result = JOBS[request.param](spark, source)
        return (
            source,
            result.toArrow(),
            result._jdf.queryExecution().executedPlan().toString(),
        )

    with written_plans() as write_plans:
        runs = run_concurrently(
            spark, *(partial(run_job, source) for source in sources.values())
        )
    return request.param, "".join(write_plans), dict(zip(sources, runs))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_query(outcomes, tables):
    job_name, write_plans, runs = outcomes
    source, actual, plan = runs[tables]
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan + write_plans
    ]
    if job_name in twin_files():
        assert_tables_equal(actual, run_reference_query(job_name, source))
    elif job_name in PARTIAL_REFERENCE_QUERIES:
        expected = run_reference_query(PARTIAL_REFERENCE_QUERIES[job_name], source)
        assert_tables_equal(actual.select(expected.column_names), expected)
