"""Register lake tables in the Spark SQL catalog, the only place that stores bucketing metadata.

A table with `bucket_by` is stored hash-partitioned by that column. A join on the column does not
shuffle that table, and two tables in one database join with no shuffle. See `operators.buckets`.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions import column_map, literal, quoted
from chandlery.operators.reshape import estimate_task_count
from chandlery.sources import files, layout
from chandlery.sources.lake import Lake, unique_attempt_options
from chandlery.sources.tables import Table

_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 1 << 16


def estimate_bucket_count(lake: Lake, table: Table) -> int:
    """Estimate the bucket count for a fact table built from an unversioned source table.

    One task sorts a whole bucket, so the estimate uses the row count: compressed file size is a
    poor predictor of memory usage.
    """
    n_rows = lake.read_if_present(table).count()
    return min(max(estimate_task_count(n_rows), _FEWEST_BUCKETS), _MOST_BUCKETS)


class Database:
    """A SQL database whose tables are stored under `target`.

    The default name is a hash of `target`, so different targets do not collide. The number of
    `buckets` is fixed on first use and persisted with the data, so a new catalog reuses it.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        name: str | None = None,
        buckets: int = _FEWEST_BUCKETS,
    ):
        self.spark = spark
        # The catalog would resolve a relative path against its own warehouse directory.
        self.lake = Lake(spark, target and files.qualify_path(spark, str(target)))
        digest = hashlib.sha256(self.lake.root.encode()).hexdigest()
        self.database = quoted(name or f"warehouse_{digest[:12]}")
        location = literal(self.lake.root)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}")
        bucket_count_path = f"{self.lake.root}/_buckets"
        if not (
            files.exists(spark, bucket_count_path)
            and files.read_text(spark, bucket_count_path)
        ):
            files.write_text(spark, bucket_count_path, str(buckets))
        self.buckets = int(files.read_text(spark, bucket_count_path))

    def name(self, table: Table) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self.name(table))

    def create(self, table: Table) -> DataFrame:
        """Create a table with its declared layout if it does not exist, and return its contents."""
        clauses = [f"OPTIONS ({_format_options(layout.parquet_options(table))})"]
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
        if table.bucket_by:
            sort_columns = ", ".join(table.cluster_by or [table.bucket_by])
            clauses.append(
                f"CLUSTERED BY ({table.bucket_by}) SORTED BY ({sort_columns})"
            )
            clauses.append(f"INTO {self.buckets} BUCKETS")
        files.make_folder(self.spark, self.lake.path(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({table.ddl}) USING parquet "
            f"{' '.join(clauses)} LOCATION {literal(self.lake.path(table))}"
        )
        return self.read(table)

    def insert(
        self,
        table: Table,
        df: DataFrame,
        overwrite: bool = False,
        **generated_columns: str,
    ) -> DataFrame:
        """Append to or overwrite an existing table, and return its contents.

        One task writes each bucket. `generated_columns`, such as row IDs, are computed in that task.
        """
        if table.bucket_by:
            df = df.repartition(self.buckets, table.bucket_by)
        name = self.name(table)
        if not overwrite:
            self.spark.sql(
                f"ALTER TABLE {name} SET SERDEPROPERTIES ({_format_options(unique_attempt_options())})"
            )
            self.spark.catalog.refreshTable(name)
        df = df.withColumns(column_map(**generated_columns)).selectExpr(*table.columns)
        df.write.insertInto(name, overwrite)
        return self.read(table)


def _format_options(options: Mapping[str, str]) -> str:
    return ", ".join(
        f"{literal(name)} = {literal(value)}" for name, value in options.items()
    )
