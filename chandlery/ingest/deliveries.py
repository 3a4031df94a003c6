"""Access to delivered files, stored either as table rows or as plain files in directories."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame

from chandlery.functions import column_map, literal, literal_list
from chandlery.functions.text import matches
from chandlery.ingest.boundaries import RecordSyntax
from chandlery.ingest.register import register_files
from chandlery.ingest.splitting import read_file_chunks
from chandlery.operators.reshape import constant_rows, union_all
from chandlery.sources import files
from chandlery.sources.lake import Lake
from chandlery.sources.listing import list_files
from chandlery.sources.scratch import materialize

# Columns that identify a row's source file.
FILE_COLUMNS = ("file_id", "dataset", "dropped_at")

# Paths to exclude when listing deliveries: Parquet tables in the source directory, and Hadoop
# checksum files and success markers.
_IS_TABLE = matches("path", r"^[^/]+\.parquet\z")
_IS_CHECKSUM = matches("path", r"(^|/)\.[^/]+\.crc\z")
_IS_SUCCESS_MARKER = (
    f"size = 0 AND substring_index(path, '/', -1) = '{files.SUCCESS_MARKER}'"
)
_IS_DELIVERY = (
    f"NOT {_IS_TABLE} AND (is_folder OR NOT ({_IS_CHECKSUM} OR {_IS_SUCCESS_MARKER}))"
)
_LAKE_FOLDERS = ("bronze", "deliveries", "loads", "reports", "versions")


@dataclass(frozen=True)
class Deliveries:
    """Delivered files stored as `rows` of `landing_files`, each with its full decoded content."""

    rows: DataFrame

    splits_files: ClassVar[bool] = False

    def pieces(self, dataset: str, syntax: RecordSyntax) -> DataFrame:
        """Return a dataset's file chunks (see `read_file_chunks`); null content if missing."""
        return self._of(dataset).selectExpr(
            *FILE_COLUMNS,
            "content AS opening",
            "0L AS first",
            "bigint(NULL) AS n_records",
            "false AS too_long",
            "content",
        )

    def strangers(self, datasets: Sequence[str]) -> DataFrame:
        """Return files that belong to none of `datasets`; `came` is false for missing files."""
        unknown_df = self.rows.filter(f"dataset NOT IN ({literal_list(datasets)})")
        return unknown_df.selectExpr(*FILE_COLUMNS, "content IS NOT NULL AS came")

    def among(self, file_ids_df: DataFrame) -> "Deliveries":
        """Keep only the files whose `file_id` is in `file_ids_df`."""
        return replace(self, rows=self.rows.join(file_ids_df, "file_id", "left_semi"))

    def without(self, file_ids_df: DataFrame) -> "Deliveries":
        """Exclude the files whose `file_id` is in `file_ids_df`."""
        return replace(self, rows=self.rows.join(file_ids_df, "file_id", "left_anti"))

    def _of(self, dataset: str) -> DataFrame:
        return self.rows.filter(f"dataset = {literal(dataset)}")


@dataclass(frozen=True)
class PlainFiles(Deliveries):
    """Delivered files under `root`. `rows` holds each file's relative `path` instead of content.

    The scan and the load report use the same listing, so they always cover the same files.
    """

    root: str

    splits_files: ClassVar[bool] = True

    @classmethod
    def of_dataset(cls, root: str, dataset: str, lake: Lake) -> "PlainFiles":
        """List files under `root` recursively, regardless of name, and register them in `lake`."""
        return cls._registered(root, literal(dataset), [], lake)

    @classmethod
    def by_folder(cls, root: str, datasets: Sequence[str], lake: Lake) -> "PlainFiles":
        """Like `of_dataset`, but take each file's dataset from its top-level directory name.

        Each of `datasets` that has no directory is reported as one missing file.
        """
        missing_datasets = [
            name for name in datasets if not files.exists(lake.spark, f"{root}/{name}")
        ]
        return cls._registered(
            root, "regexp_extract(path, '^([^/]*)/')", missing_datasets, lake
        )

    @classmethod
    def _registered(
        cls, root: str, dataset_expr: str, missing_datasets: list[str], lake: Lake
    ) -> "PlainFiles":
        root = files.qualify_path(lake.spark, root)
        now_ms = time.time_ns() // 1_000_000
        full_path = f"{literal(root)} || '/' || path"
        # Exclude the lake's own paths: it may be nested under `root` or share that directory.
        lake_root = files.qualify_path(lake.spark, lake.root)
        lake_paths = literal_list(
            [lake_root, *(f"{lake_root}/{name}" for name in _LAKE_FOLDERS)]
        )
        files_df = list_files(
            lake.spark, root, f"{_IS_DELIVERY} AND {full_path} NOT IN ({lake_paths})"
        )
        files_df = files_df.selectExpr(
            "*", f"{dataset_expr} AS dataset", "'' AS content"
        )
        if missing_datasets:
            placeholders = (
                dict(dataset=name, path=name, size=0, modified_ms=now_ms)
                for name in missing_datasets
            )
            files_df = union_all([files_df, constant_rows(lake.spark, placeholders)])
        files_df = register_files(
            lake, files_df.withColumns(column_map(below="path", path=full_path))
        )
        timestamped_df = files_df.selectExpr(
            "*", "timestamp_millis(modified_ms) AS dropped_at"
        )
        return cls(
            materialize(
                timestamped_df.selectExpr(
                    *FILE_COLUMNS, "below AS path", "size", "content"
                )
            ),
            root,
        )

    def pieces(self, dataset: str, syntax: RecordSyntax) -> DataFrame:
        received_df = self._of(dataset).filter("content IS NOT NULL")
        files_df = received_df.selectExpr(
            "file_id", "unix_millis(dropped_at) AS dropped_ms", "path", "size"
        )
        chunks_df = read_file_chunks(self.root, files_df, syntax).selectExpr(
            "*",
            f"{literal(dataset)} AS dataset",
            "timestamp_millis(dropped_ms) AS dropped_at",
        )
        missing_df = super().pieces(dataset, syntax).filter("content IS NULL")
        return chunks_df.select(*missing_df.columns).union(missing_df)
