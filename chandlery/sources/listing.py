"""Distributed recursive file listing, returned as a DataFrame.

Spark's built-in listing is collected on the driver and skips names that begin with `_` or `.`.
Here tasks list one directory level at a time, so an archive may have any depth and file count.
Tasks access files through PyArrow, which supports local mounts, HDFS, S3, GCS and Azure.
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from chandlery.operators.reshape import repartition_for_explode, union_all
from chandlery.sources import files
from chandlery.sources.scratch import materialize

# Pickle this module by value, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their PyArrow equivalents where they differ.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `files.qualify_path` to a PyArrow file system and path for use in tasks."""
    scheme, host, path = re.fullmatch(r"(?s)([^:]+):(?://([^/]*))?(.*)", uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def list_files(spark: SparkSession, root: str, path_filter: str = "true") -> DataFrame:
    """List the relative `path`, `size` and `modified_ms` of all files under `root`, even empty ones.

    `path_filter` is a SQL predicate on `path`; directories that fail it are skipped. The listing
    is materialized, so files that arrive later do not change it. A missing root yields no rows.
    """
    root = files.qualify_path(spark, root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(root)
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            selector = fs.FileSelector(
                f"{base_path}/{prefix}".rstrip("/"), allow_not_found=True
            )
            if entries := file_system.get_file_info(selector):
                columns = {
                    "path": [prefix + entry.base_name for entry in entries],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                    "size": [entry.size or 0 for entry in entries],
                    "modified_ms": [
                        (entry.mtime_ns or 0) // 1_000_000 for entry in entries
                    ],
                }
                yield pa.record_batch(columns)

    def list_children(folders: DataFrame) -> DataFrame:
        schema = "path string, is_folder boolean, size long, modified_ms long"
        return materialize(folders.mapInArrow(list_entries, schema).filter(path_filter))

    levels = [list_children(spark.sql("SELECT '' AS prefix"))]
    while not (folders := levels[-1].filter("is_folder")).isEmpty():
        levels.append(
            list_children(
                repartition_for_explode(
                    folders.selectExpr("path || '/' AS prefix"), "prefix"
                )
            )
        )
    return union_all(levels).filter("NOT is_folder").drop("is_folder")
