"""Tests for model accuracy on holdout sales, absence of data leakage, and reorder planning."""

import math
import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chandlery.forecasting import jobs as forecasting
from chandlery.forecasting.seasonal import seasonal_forecast
from chandlery.layers.model import Layers
from chandlery.models import churn
from chandlery.models.jobs import SEGMENT_PROFILES, churn_scores, customer_segments
from chandlery.recommend.jobs import collaborative_recommendations
from chandlery.sources.lake import Lake
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.tables import read_audit_metrics, frame, sales


@pytest.fixture(scope="module")
def sold(larger_sample):
    return run_reference_query("dashboard_frame", larger_sample).to_pylist()


@pytest.fixture(scope="module")
def cutoff(sold):
    return max(sale["sale_date"] for sale in sold) - timedelta(days=90)


@pytest.fixture(scope="module")
def other_future(larger_sample, sold, cutoff, tmp_path_factory):
    """Copy the sample, giving every sale after the cutoff the same customer, product and amount."""
    folder = tmp_path_factory.mktemp("other_future")
    for name in ("bronze_customers", "state_names"):
        shutil.copyfile(
            Path(larger_sample, f"{name}.parquet"), folder / f"{name}.parquet"
        )
    holdout_ids = {sale["sale_id"] for sale in sold if sale["sale_date"] > cutoff}
    customer_id = next(sale["customer_id"] for sale in sold if sale["state"])
    overrides = {"id_client": customer_id, "id_product": -1, "total": 1.0}
    table = pq.read_table(Path(larger_sample, "bronze_sales.parquet"))
    rows = [
        row | overrides if row["id"] in holdout_ids else row
        for row in table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), folder / "bronze_sales.parquet"
    )
    return str(folder)


def compute_roc_auc(scores, labels):
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return ((np.sign(differences) + 1) / 2).mean()


def test_churn_scores_match_or_beat_baselines(
    spark, larger_sample, other_future, sold, cutoff, target
):
    sale_ages = defaultdict(list)
    for sale in sold:
        sale_ages[sale["customer_id"]].append((cutoff - sale["sale_date"]).days)
    expected = sorted(
        (customer, len(train_ages), min(train_ages), min(ages) >= 0)
        for customer, ages in sale_ages.items()
        if customer is not None and (train_ages := [age for age in ages if age >= 0])
    )
    rows = collect_sorted_rows(churn_scores(spark, larger_sample, target))
    assert [row[:4] for row in rows] == expected

    _, _, idle_days, churned, score = map(np.array, zip(*rows))
    metrics = {
        "model_auc": compute_roc_auc(score, churned),
        "idle_days_auc": compute_roc_auc(idle_days, churned),
        "model_squared_error": ((score - churned) ** 2).mean(),
        "constant_squared_error": churned.var(),
    }
    assert 0 <= score.min() and score.max() <= 1
    assert metrics["model_auc"] > metrics["idle_days_auc"] - 0.01
    assert metrics["model_squared_error"] < 0.7 * metrics["constant_squared_error"]
    assert read_audit_metrics(target, "churn_scores") == pytest.approx(metrics)

    perturbed_scores = collect_sorted_rows(
        churn_scores(spark, other_future), "customer_id", "score"
    )
    assert perturbed_scores == [(row[0], row[4]) for row in rows]


@pytest.mark.parametrize("first_day", [date(2024, 6, 25), date(2024, 9, 1)])
def test_churn_scores_beat_baselines_on_short_histories(
    spark, larger_sample, first_day
):
    sales_df = Layers(spark, str(Path(larger_sample).with_name("sf0.1"))).sales
    scores_df = churn.churn_scores(sales_df.filter(sales_df.sale_date >= first_day))
    metrics = churn.evaluate_model(scores_df).first()
    assert metrics.model_auc > metrics.idle_days_auc
    assert metrics.model_squared_error < metrics.constant_squared_error


def test_churn_scoring_without_holdout_includes_latest_sale(spark, sample):
    scores = churn_scores(spark, sample, hold_out=False).collect()
    assert min(row.idle_days for row in scores) == 0
    assert {row.churned for row in scores} == {None}


def test_segments_are_compact_and_deterministic(
    spark, larger_sample, configure, target
):
    rows = collect_sorted_rows(customer_segments(spark, larger_sample, target))
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row[4] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(1, 6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) + 1 == segments).mean() > 0.97
    assert (
        distances[np.arange(len(features)), segments - 1].sum()
        < 0.3 * (features**2).sum()
    )

    profiles_df = Lake(spark, target).read(SEGMENT_PROFILES)
    assert collect_sorted_rows(profiles_df, "segment", "n_customers") == sorted(
        Counter(segments).items()
    )
    reported = collect_sorted_rows(
        profiles_df, "segment", "centre_n_sales", "centre_net", "centre_idle_days"
    )
    assert np.array(reported)[:, 1:] == pytest.approx(centroids)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(customer_segments(spark, larger_sample)) == rows


def test_no_segment_is_empty_with_near_identical_customers(spark, make_source):
    amounts = [1000 + n / 100 for n in range(120)] + [1e9]
    rows = sales(
        *((n, n, 1, 1, amount, "2024-01-01") for n, amount in enumerate(amounts))
    )
    segments_df = customer_segments(spark, make_source(bronze_sales=rows))
    assert set(collect_sorted_rows(segments_df, "segment")) == {
        (n,) for n in range(1, 6)
    }


def assert_scores_use_all_links(baskets, products, recommendations):
    purchased = np.array(
        [[product in basket for product in products] for basket in baskets.values()]
    )
    buyer_counts = purchased.sum(0)
    cooccurrence = purchased.T.astype(float) @ purchased
    excess = (
        cooccurrence - np.outer(buyer_counts, buyer_counts) / len(purchased)
    ).clip(0) * (cooccurrence >= 2)
    scores = np.where(
        purchased,
        -1,
        purchased @ (excess / (buyer_counts[:, None] + 5))
        + buyer_counts / len(purchased),
    )
    for customer, top_scores in zip(baskets, -np.sort(-scores)[:, :10]):
        if customer in recommendations:
            assert [score for *_, score in recommendations[customer]] == pytest.approx(
                top_scores
            )


def test_recommendations_beat_popularity_baseline(
    spark, larger_sample, other_future, sold, cutoff, target
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for sale in sold:
        if sale["customer_id"] is not None and sale["product_id"] is not None:
            split = train if sale["sale_date"] <= cutoff else holdout
            split[sale["customer_id"]].add(sale["product_id"])
    buyer_counts = Counter(product for basket in train.values() for product in basket)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    rows = collect_sorted_rows(
        collaborative_recommendations(spark, larger_sample, target)
    )
    recommendations = defaultdict(list)
    for customer, *entry in rows:
        recommendations[customer].append(entry)
    assert recommendations.keys() == {
        customer for customer, basket in train.items() if len(basket) >= 3
    }
    hits = []
    for customer, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & buyer_counts.keys() - train[customer]) == 10
        baseline = [product for product in popular if product not in train[customer]][
            :10
        ]
        if new_products := holdout[customer] - train[customer]:
            hits.append(
                [bool(new_products & set(products)), bool(new_products & set(baseline))]
            )
    assert_scores_use_all_links(train, popular, recommendations)
    model, baseline = np.mean(hits, axis=0)
    assert model > 1.5 * baseline
    assert read_audit_metrics(target, "personal_recommendations") == pytest.approx(
        {
            "testable_customers": len(hits),
            "model_hit_rate": model,
            "baseline_hit_rate": baseline,
        }
    )
    assert (
        collect_sorted_rows(collaborative_recommendations(spark, other_future)) == rows
    )


def test_recommendations_without_holdout_train_on_all_sales(spark, make_source):
    baskets = {1: [1, 2, 3], 2: [1, 2, 9], 3: [1, 9], 4: [5], 5: [5], 6: [5]}
    purchases = [
        (customer, product)
        for customer, basket in baskets.items()
        for product in basket
    ]
    rows = sales(
        *((n, *purchase, 1, 1.0, "2024-01-01") for n, purchase in enumerate(purchases))
    )
    result = collaborative_recommendations(
        spark, make_source(bronze_sales=rows), hold_out_days=0
    )
    assert collect_sorted_rows(result, "customer_id", "rank", "product_id") == [
        (1, 1, 5),
        (1, 2, 9),
        (2, 1, 5),
        (2, 2, 3),
    ]
    copurchased_score = result.filter("product_id = 9").first().score
    assert copurchased_score == pytest.approx(2 / 6 + (2 - 3 * 2 / 6) / (3 + 5))


def test_oldest_month_influences_seasonal_forecast(spark):
    def forecast_next_month(first_actual):
        months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(48)]
        history_df = frame(
            spark, zip(months, [first_actual] + [100] * 47), "month date, actual int"
        )
        return seasonal_forecast(history_df, (), 1).first().forecast

    assert forecast_next_month(100) == pytest.approx(100)
    assert forecast_next_month(200) > 110


def test_demand_model_beats_moving_average(spark, larger_sample, other_future, target):
    result = forecasting.product_demand_model(spark, larger_sample, target)
    actual, baseline, forecast = np.array(
        collect_sorted_rows(result, "actual", "baseline", "forecast")
    ).T
    errors = {
        f"{name}_{metric}": (np.abs(predictions - actual) ** power).sum()
        for name, predictions in {"model": forecast, "baseline": baseline}.items()
        for metric, power in {"error": 1, "squared_error": 2}.items()
    }
    assert (
        forecast.min() >= 0 and errors["model_error"] < 0.95 * errors["baseline_error"]
    )
    assert errors["model_squared_error"] < errors["baseline_squared_error"]
    assert read_audit_metrics(target, "demand_forecast") == pytest.approx(errors)
    perturbed_result = forecasting.product_demand_model(spark, other_future)
    assert_tables_equal(perturbed_result.drop("actual"), result.drop("actual"))


def test_seasonal_model_beats_linear_trend(
    spark, larger_sample, other_future, sold, target
):
    series = defaultdict(Counter)
    for sale in sold:
        if sale["state"] is not None:
            series[sale["state"]][12 * sale["year"] + sale["month"]] += sale["net"] or 0
    first_test_month = max(max(monthly_net) for monthly_net in series.values()) - 5

    result = forecasting.seasonal_forecast_model(spark, larger_sample, target)
    rows = result.collect()
    assert len(rows) == 6 * len(series)
    for row in rows:
        monthly_net, month_index = (
            series[row.state],
            12 * row.month.year + row.month.month,
        )
        train_months = range(min(monthly_net), first_test_month)
        trend = np.polynomial.Polynomial.fit(
            train_months, [float(monthly_net[m]) for m in train_months], 1
        )
        assert row.actual == monthly_net[month_index] and row.forecast >= 0
        assert row.baseline == pytest.approx(trend(month_index))
    errors = {
        "model_error": sum(abs(row.forecast - float(row.actual)) for row in rows),
        "baseline_error": sum(abs(row.baseline - float(row.actual)) for row in rows),
    }
    assert errors["model_error"] < 0.8 * errors["baseline_error"]
    assert read_audit_metrics(target, "seasonal_forecast") == pytest.approx(errors)
    perturbed_result = forecasting.seasonal_forecast_model(spark, other_future)
    assert_tables_equal(perturbed_result.drop("actual"), result.drop("actual"))


def test_forecasts_respect_grouping_window_and_horizon(spark, make_source):
    days = ["2023-11-30", "2024-01-01", "2024-02-29"]
    rows = sales(*((n, None, n, 1, 10.0 * n, day) for n, day in enumerate(days, 1)))
    source = make_source(bronze_sales=rows)
    averages_df = forecasting.forecast_moving_average(
        spark, source, by=[], window=2, horizon=1
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            averages_df, "month", "moving_average", "forecast"
        )
    ] == [
        (None, None),
        (15, None),
        (25, None),
        (None, 25),
    ]
    trend_df = forecasting.forecast_linear_trend(spark, source, by=[], horizon=2)
    assert [
        (day.month, value)
        for day, value in collect_sorted_rows(trend_df, "month", "fitted")
    ] == [
        (11, 10),
        (1, 20),
        (2, 30),
        (3, 40),
        (4, 50),
    ]
    report_df = forecasting.forecast_report(spark, source, None, 1, 1, 1)
    assert collect_sorted_rows(report_df, "model", "forecast", "r2") == [
        ("linear", 40, 1),
        ("moving_average", 30, None),
    ]


def test_reorder_plan_matches_safety_stock_and_eoq_formulas(spark, make_source):
    def make_product(name, cost, stock):
        return (name, None, None, None, cost, None, stock, None, None, None, None)

    def make_order_line(name, month, units):
        return (
            name,
            f"2024-{month}-1",
            None,
            name,
            units,
            Decimal(1),
            None,
            None,
            "concluida",
        )

    import_cost_fields = [Decimal(10), None, None, None, Decimal(4), None]
    source = make_source(
        erp_products=[
            make_product("imported", Decimal(1), -3),
            make_product("stocked", Decimal(10), 500),
            make_product("uncosted", None, 0),
            make_product("unsold", Decimal(10), 0),
            make_product("watched", Decimal(10), 4),
        ],
        erp_order_lines=[
            make_order_line("imported", 1, 30),
            make_order_line("imported", 3, 60),
            *(
                make_order_line(name, month, 10)
                for name in ("stocked", "uncosted")
                for month in (1, 2, 3)
            ),
            *(make_order_line("watched", month, 10) for month in (1, 2, 3)),
        ],
        erp_imports=[("I1", "imported", "2024-01-01", *import_cost_fields, None, None)],
        # Lead times were 30, 60 and 90 days, and five units are still on order.
        erp_purchase_orders=[
            (n, "watched", 5, date(2024, 1, 1), day, Decimal("37.50"))
            for n, day in enumerate(
                [date(2024, 1, 31), date(2024, 3, 1), date(2024, 3, 31), None]
            )
        ],
    )
    safety_stock = math.ceil(1.6449 * 30 * math.sqrt(2))
    eoq = math.ceil(math.sqrt(2 * 360 * 150 / (0.25 * 40)))
    columns = (
        "product_id",
        "unit_cost",
        "reorder_point",
        "order_quantity",
        "order_now",
    )
    assert collect_sorted_rows(
        forecasting.stock_optimisation(spark, source), *columns
    ) == [
        ("imported", 40, 60 + safety_stock, eoq, 60 + safety_stock + eoq),
        ("stocked", 10, 5, 120, 0),
        ("uncosted", None, 5, 10, 15),
        ("unsold", 10, 0, 0, 0),
        ("watched", 10, 20 + 17, 60, 20 + 17 + 60 - 4 - 5),
    ]
