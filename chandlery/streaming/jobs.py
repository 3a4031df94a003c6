"""Jobs that replay a table from `source` as a stream and return the final stored output.

Each stream keeps its tables and checkpoint in a directory named after it under `target`. When rerun
with the same target, a job resumes from its checkpoint and processes only new rows.
"""

from pyspark.sql import DataFrame, SparkSession

from chandlery.layers.model import Layers
from chandlery.layers.tables import SALE_SUMMARY_COLUMNS
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize
from chandlery.streaming.files import FileStream
from chandlery.streaming.runner import REPLAY_BATCHES
from chandlery.streaming.sales import DailyRevenueStream, FactStream, LossAlertStream


def _load_customers_and_costs(spark: SparkSession, source: str) -> list[DataFrame]:
    """Materialize the static sides of the fact joins to avoid recomputing them for every batch."""
    layers = Layers(spark, source)
    return run_concurrently(
        spark,
        lambda: materialize(layers.customers.select("customer_id", "state")),
        lambda: materialize(layers.costs),
    )


def stream_gold_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Clean, deduplicate and enrich sales as they arrive, storing each exactly once."""
    lake = Lake(spark, target).within("stream_gold_fact")
    stream = FactStream(lake, *_load_customers_and_costs(spark, source))
    stream.replay(Lake(spark, source).read(stream.source), batches)
    return stream.sales.read().select(*SALE_SUMMARY_COLUMNS, "row_no")


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally aggregate revenue and profit per day and channel, including all late sales."""
    lake = Lake(spark, target).within("stream_daily_revenue")
    stream = DailyRevenueStream(lake, *_load_customers_and_costs(spark, source))
    stream.replay(Lake(spark, source).read(stream.source), batches)
    return stream.current()


def stream_loss_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Emit an alert whenever an incoming sale turns a product's cumulative profit negative."""
    lake = Lake(spark, target).within("stream_loss_alerts")
    stream = LossAlertStream(lake, materialize(Layers(spark, source).costs))
    stream.replay(Lake(spark, source).read(stream.source), batches)
    return stream.alerts.read()


def stream_file_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Route landing files to bronze or quarantine, and return the daily load report."""
    stream = FileStream(Lake(spark, target).within("stream_file_ingest"))
    stream.replay(Lake(spark, source).read(stream.source), batches)
    return stream.daily_report()
