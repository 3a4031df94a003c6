"""End-to-end jobs that build the gold star schema and reports from `source` under `target`.

Outputs are always overwritten, never appended to, so an interrupted run can safely be rerun.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.jobs import analysis_report
from chandlery.forecasting.jobs import forecast_report
from chandlery.functions import aliased_columns
from chandlery.ingest import feeds
from chandlery.ingest.load import ingest_all
from chandlery.layers import gold, tables
from chandlery.layers.build import Bronze, write_layers
from chandlery.layers.silver import EXCHANGE_RATE
from chandlery.operators.reshape import constant_rows, union_all
from chandlery.recommend.jobs import recommendation_report
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from chandlery.sources.tables import BRONZE_TABLES, STATE_NAMES

REPORT_STAGES = {
    "analysis": analysis_report,
    "forecast": forecast_report,
    "recommendation": recommendation_report,
}
STAGES = ("all", "ingestion", "transformation", *REPORT_STAGES)


def staged_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stage: str = "all",
    exchange_rate: Decimal = EXCHANGE_RATE,
) -> DataFrame:
    """Run one stage or all stages from the bronze tables, and return each output's row count.

    Ingestion and transformation always run, because every report depends on their output.
    """
    if stage not in STAGES:
        raise ValueError(f"choose a stage from {', '.join(STAGES)}; got {stage!r}")
    source_lake = Lake(spark, source)
    read_tasks = (
        partial(source_lake.read_checked, table)
        for table in (*BRONZE_TABLES, STATE_NAMES)
    )
    *bronze, states = run_concurrently(spark, *read_tasks)

    lake = Lake(spark, target)
    layers = write_layers(lake, Bronze(*bronze, states), exchange_rate)

    report_jobs = {
        name: job for name, job in REPORT_STAGES.items() if stage in ("all", name)
    }
    reports = run_concurrently(
        spark,
        *(partial(job, spark, lake.root, lake.root) for job in report_jobs.values()),
    )

    outputs = [
        *(("ingestion", table.name, df) for table, df in zip(BRONZE_TABLES, bronze)),
        *(("transformation", table.name, df) for table, df in layers.items()),
        *(
            (name, job.__name__, df)
            for (name, job), df in zip(report_jobs.items(), reports)
        ),
    ]
    # Count all outputs in one aggregation, which reads only the Parquet footers.
    placeholders = constant_rows(
        spark, ({"stage": entry[0], "output": entry[1]} for entry in outputs)
    )
    tagged = (
        df.selectExpr(f"'{name}' AS stage", f"'{output}' AS output", "1 AS one")
        for name, output, df in outputs
    )
    return (
        union_all([*tagged, placeholders])
        .groupBy("stage", "output")
        .agg(*aliased_columns(n_rows="count(one)"))
    )


def files_to_gold(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    exchange_rate: Decimal = EXCHANGE_RATE,
) -> DataFrame:
    """Build silver and gold tables from raw files, and return sales joined to their dimensions."""
    lake = Lake(spark, target)
    ingested = ingest_all(source, lake)
    bronze = Bronze(
        sales=ingested[feeds.SALES.table],
        products=ingested[feeds.PRODUCTS.table],
        customers=ingested[feeds.CUSTOMERS.table],
        costs=ingested[feeds.COSTS.table],
        states=Lake(spark, source).read(STATE_NAMES),
        order=feeds.DELIVERY_ORDER,
    )
    layers = write_layers(lake, bronze, exchange_rate)
    customers = layers[tables.DIM_CUSTOMERS].select("customer_id", "state")
    products = layers[tables.DIM_PRODUCTS].select("product_id", "category")
    joined = gold.with_dimensions(
        layers[tables.FACT_SALES], customers, products, stored=True
    )
    return joined.select(*tables.SALE_SUMMARY_COLUMNS, "state", "category")
