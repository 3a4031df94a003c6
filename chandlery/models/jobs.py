"""Jobs that train a customer model, write its results under `target` and report on it."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.customers import compute_customer_activity
from chandlery.layers.model import Layers
from chandlery.models import churn, segments
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table

CHURN_SCORES = Table("churn_scores")
CUSTOMER_SEGMENTS = Table("customer_segments")
SEGMENT_PROFILES = Table("segment_profiles")


def churn_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    horizon: int = churn.HORIZON_DAYS,
    hold_out: bool = True,
) -> DataFrame:
    """Score each customer's risk of making no purchase in the next `horizon` days (default 90).

    With `hold_out`, the last `horizon` days of sales are held out and evaluation metrics reported.
    """
    lake = Lake(spark, target)
    scores = churn.churn_scores(Layers(spark, source).sales, horizon, hold_out)
    scores = lake.write(CHURN_SCORES, scores)
    if hold_out:
        lake.report(CHURN_SCORES, churn.evaluate_model(scores).first().asDict())
    return scores


def customer_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    n_segments: int = segments.N_SEGMENTS,
) -> DataFrame:
    """Cluster customers by recency, frequency and value; write the segments and their profiles."""
    customers = compute_customer_activity(Layers(spark, source).sales).drop(
        "first_date", "last_date"
    )
    lake = Lake(spark, target)
    segmented = segments.segment_customers(customers, n_segments)
    lake.write(SEGMENT_PROFILES, segments.segment_profiles(segmented))
    return lake.write(CUSTOMER_SEGMENTS, segmented.drop(*segments.COORDINATES))
