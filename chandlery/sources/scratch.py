"""Intermediate results stored in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chandlery.session import switched_on
from chandlery.sources import files

_temporary_paths: ContextVar[list[str]] = ContextVar("short_lived")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chandlery-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/chandlery-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to reuse the result or truncate its lineage.

    The files go to the checkpoint directory, so they survive executor loss. Parquet also enables
    column pruning and gives Spark accurate sizes for choosing a join strategy. The upstream shuffle
    files are never read again, so Spark cleans them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    with switched_on(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"):
        df.write.parquet(path)
    files.remove_at_exit(spark, path)
    _temporary_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Coalesce and materialize a DataFrame that has only a few numeric columns.

    The shuffle partition count is tuned for wide tables and would produce many small files. The
    reduced count is still high enough to use every core.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_files = max(shuffle_partitions // 16, 2 * spark.sparkContext.defaultParallelism)
    return materialize(df.coalesce(n_files))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate files."""
    with short_lived_scratch(spark):
        result_df = materialize(compute())
        result_path = _temporary_paths.get().pop()
    _temporary_paths.get([]).append(result_path)
    return result_df


def stored_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `materialize`."""
    paths = materialized_df.inputFiles()
    directory = unquote(paths[0].rpartition("/")[0]) if paths else None
    return (
        files.folder_bytes(materialized_df.sparkSession, directory) if directory else 0
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the data this thread materializes in the block on exit, not at application shutdown.

    A long-running stream would otherwise accumulate directories with every micro-batch.
    """
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            files.remove_scratch(spark, path)
