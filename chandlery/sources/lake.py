"""A directory of Parquet tables, with write operations that are safe to interrupt.

An unversioned table is stored at `<name>.parquet` and overwritten in place. A versioned table is
stored under `versions/<name>` and changed by publishing a version; see `sources.versions`. A lake
supports only one writing job at a time.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import DataFrame, Observation, SparkSession

from chandlery.functions import literal_list, aliased_columns, quoted
from chandlery.sources import files, layout
from chandlery.sources.scratch import new_scratch_path
from chandlery.sources.tables import Table
from chandlery.sources.versions import VersionHistory, Version

log = logging.getLogger(__name__)

AUDIT_FILE = "_audit.json"
# Every read lists the table's retired (logically deleted) files in a filter, so above this limit
# whole directories are rewritten instead.
MAX_RETIRED = 20_000

# SQL expression for the data file of a row in a versioned table, relative to the table's base path.
_WRITE_PARTITION_EXPR = (
    "'written=' || substring_index(_metadata.file_path, '/written=', -1)"
)


def observe(
    rows: DataFrame, audit: Observation | None, **metric_exprs: str
) -> DataFrame:
    """Attach `audit`, if given, to collect metrics while the rows are written."""
    return (
        rows if audit is None else rows.observe(audit, *aliased_columns(**metric_exprs))
    )


def unique_attempt_options() -> dict[str, str]:
    """Return writer options that give an append a unique application attempt ID.

    With the default ID, Hadoop would also commit any files that a killed append left in the
    table's temporary directory.
    """
    return {"mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)}


def _save(
    rows: DataFrame, table: Table, path: str, mode: str, **options: str | int
) -> None:
    writer = layout.sort_within_partitions(rows, table).write.options(
        **layout.parquet_options(table), **options
    )
    writer.parquet(path, mode=mode, partitionBy=table.partition_by)


def _may_be_versioned(table: Table) -> bool:
    """Return whether a table is versioned or, having no declared schema, might be."""
    return table.versioned or not table.columns


def _empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


class Lake:
    """The tables stored under `root`, which defaults to a new scratch directory.

    Each read of a versioned table uses the latest version, unless the lake is pinned with `as_of`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        pinned: Version | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self.history = VersionHistory(spark, f"{self.root}/versions/_published")
        self._pinned = pinned

    @property
    def version(self) -> Version:
        """The version used for reads: the pinned one, or else the latest."""
        return self._pinned or self.history.version()

    def as_of(self, number: int | None = None) -> "Lake":
        """Return a snapshot of the lake pinned to a version, by default the current one."""
        version = self.version if number is None else self.history.version(number)
        return Lake(self.spark, self.root, version.copy(version.number))

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Open a transaction whose changes to versioned tables are published atomically on exit.

        Until then they are visible only to the draft. If the block raises or changes nothing, or
        the job is killed, the published version is unchanged.
        """
        base_version = self.version
        draft = Draft(self.spark, self.root, base_version.copy(base_version.number + 1))
        yield draft
        if draft.version.folders != base_version.folders:
            self.history.publish(draft.version)
            log.info("published version %d of %s", draft.version.number, self.root)

    def restore(self, number: int) -> None:
        """Roll back to a version by republishing it. No table data is read or written."""
        with self.draft() as draft:
            draft.reset(number)

    def within(self, folder: str) -> "Lake":
        """Return a lake rooted at a subdirectory."""
        return Lake(self.spark, f"{self.root}/{folder}")

    def path(self, table: Table) -> str:
        """Return a table's unversioned path. A versioned table is read from it until published."""
        return f"{self.root}/{table.name}.parquet"

    def holds(self, table: Table) -> bool:
        """Return whether this lake contains a completed write of the table."""
        marker_path = f"{self.path(table)}/{files.SUCCESS_MARKER}"
        return bool(self._folders(table)) or files.exists(self.spark, marker_path)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        lake = self.as_of() if _may_be_versioned(table) else self
        return lake._read(table, lake._folders(table))

    def read_checked(self, table: Table) -> DataFrame:
        """Like `read`, but raise `SchemaMismatchError` rather than read a missing column as null."""
        df = self.read(table)
        has_no_files = bool(table.partition_by) and df.isEmpty()
        if not has_no_files:
            table.check(self._read(Table(table.name), self._folders(table)).schema)
        return df

    def read_if_present(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame if an optional table does not exist."""
        table_exists = self._folders(table) or files.exists(
            self.spark, self.path(table)
        )
        return self.read(table) if table_exists else _empty_dataframe(self.spark, table)

    def read_or(self, table: Table, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it has been written, otherwise return the result of `fallback`."""
        return self.read(table) if self.holds(table) else fallback()

    def read_apart_from(self, other: "Lake", table: Table) -> DataFrame:
        """Read a versioned table, excluding the files that it shares with the `other` version."""
        partitions, other_partitions = (
            set(self._partitions(table, lake._folders(table))) for lake in (self, other)
        )
        retired_only_in_other = set(other._retired(table)) - set(self._retired(table))
        unshared_paths = (partitions - other_partitions) | {
            path for path in retired_only_in_other if dirname(path) in partitions
        }
        return self.read_places(table, sorted(unshared_paths))

    def read_places(self, table: Table, places: Sequence[str]) -> DataFrame:
        """Read the given files or directories of a versioned table; see `Draft.places_of`."""
        return (
            self._read(table, places) if places else _empty_dataframe(self.spark, table)
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        audit: Observation | None = None,
        **metric_exprs: str,
    ) -> DataFrame:
        """Overwrite a table and return the rows read back from storage.

        Metrics from `metric_exprs` if given, or else `audit`, are logged and saved with the table.
        """
        rows = layout.repartition_by_sort_order(rows, table)
        if metric_exprs:
            audit = Observation()
            rows = observe(rows, audit, **metric_exprs)
        with self._destination(table) as path:
            _save(rows, table, path, "overwrite")
            log.info("wrote %s", path)
        if audit is not None:
            self.report(table, audit.get)
        stored_df = self.spark.read.schema(rows.schema).parquet(path)
        return (
            stored_df.selectExpr(*map(quoted, rows.columns))
            if table.partition_by
            else stored_df
        )

    def append(
        self, table: Table, rows: DataFrame, replacing: Collection[tuple] = ()
    ) -> None:
        """Append rows to a table without rewriting existing files.

        For a versioned table, `replacing` lists partitions to overwrite, as tuples of integers.
        """
        if replacing and not table.versioned:
            raise ValueError(
                f"{table.name} is not versioned, so it can only be replaced whole"
            )
        if not table.versioned:
            _save(
                layout.repartition_by_sort_order(rows, table),
                table,
                self.path(table),
                "append",
                **unique_attempt_options(),
            )
            return
        partition_template = "/".join(f"{name}={{}}" for name in table.partition_by)
        replaced_partitions = {
            partition_template.format(*values) for values in replacing
        }
        with self.draft() as draft:
            all_partitions = (
                self._partitions(table, draft._taken_over(table))
                if replaced_partitions
                else ()
            )
            replaced_paths = [
                folder
                for folder in all_partitions
                if folder.partition("/")[2] in replaced_partitions
            ]
            draft.rewrite(table, replaced_paths, rows)

    def report(self, table: Table, metrics: Mapping[str, object]) -> None:
        """Log a table's metrics and save them to `_audit.json` in the table directory."""
        metrics_json = json.dumps(metrics, default=str)
        log.info("%s: %s", table.name, metrics_json)
        files.write_text(self.spark, self._audit_path(table), metrics_json)

    def audit(self, table: Table) -> dict[str, object]:
        """Return the metrics reported for the table's last full write."""
        return json.loads(files.read_text(self.spark, self._audit_path(table)))

    def writes_by_partition(self, table: Table) -> Counter[tuple[int, ...]]:
        """Count the separate writes that make up each partition of a versioned table."""
        folders = self._partitions(table, self._folders(table))
        partition_specs = (folder.split("/")[1:] for folder in folders)
        return Counter(
            tuple(int(segment.partition("=")[2]) for segment in spec)
            for spec in partition_specs
        )

    def superseded(self, table: Table, keep: int = 2) -> list[str]:
        """List a versioned table's directories and files unreferenced by the last `keep` versions.

        The library never deletes them. An operator may do so while no job is writing to the lake.
        """
        latest_number = self.history.latest_number()
        base_path = self._home(table)
        snapshots = [
            self.as_of(number)
            for number in range(max(latest_number - keep, 0) + 1, latest_number + 1)
        ]
        unreferenced = set(
            self._partitions(table, files.list_subfolders(self.spark, base_path, 1))
        )
        unreferenced.update(path for lake in snapshots for path in lake._retired(table))
        for lake in snapshots:
            live_folders = set(self._partitions(table, lake._folders(table)))
            files_in_live_folders = {
                path for path in unreferenced if dirname(path) in live_folders
            }
            unreferenced -= live_folders | files_in_live_folders.difference(
                lake._retired(table)
            )
        return [
            f"{base_path}/{relative_path}" for relative_path in sorted(unreferenced)
        ]

    def _home(self, table: Table) -> str:
        return f"{self.root}/versions/{table.name}"

    def _folders(self, table: Table) -> list[str]:
        """Return a table's published directories, relative to its base path."""
        return (
            self.version.folders.get(table.name, []) if _may_be_versioned(table) else []
        )

    def _retired(self, table: Table) -> list[str]:
        return self.version.retired.get(table.name, [])

    def _partitions(self, table: Table, folders: Collection[str]) -> Iterator[str]:
        """Yield `folders`, expanding each top-level write directory into its partitions."""
        for folder in folders:
            if table.partition_by and "/" not in folder:
                path = f"{self._home(table)}/{folder}"
                for name in files.list_subfolders(
                    self.spark, path, len(table.partition_by)
                ):
                    yield f"{folder}/{name}"
            else:
                yield folder

    def _audit_path(self, table: Table) -> str:
        return f"{self._home(table) if self._folders(table) else self.path(table)}/{AUDIT_FILE}"

    def _read(
        self, table: Table, places: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        reader = self.spark.read.schema(table.ddl) if table.columns else self.spark.read
        if not places:
            df = reader.parquet(self.path(table))
            return df.selectExpr(*table.columns) if table.partition_by else df
        paths = (f"{self._home(table)}/{relative_path}" for relative_path in places)
        df = reader.option("basePath", self._home(table)).parquet(*paths)
        if retired_files := self._retired(table):
            # Spark prunes its file list with this filter, so retired files are never opened. It
            # also reapplies it per row, where the name check short-circuits the costlier path check.
            file_name_filter = f"_metadata.file_name NOT IN ({literal_list(map(basename, retired_files))})"
            df = df.filter(
                f"{file_name_filter} OR {_WRITE_PARTITION_EXPR} NOT IN ({literal_list(retired_files)})"
            )
        return df.selectExpr(*(table.columns or ["* EXCEPT (written)"]), *extra_exprs)

    @contextmanager
    def _destination(self, table: Table, kept: Sequence[str] = ()) -> Iterator[str]:
        """Yield the output path. On exit, a versioned table consists of that path plus `kept`."""
        if not table.versioned:
            yield self.path(table)
            return
        with self.draft() as draft:
            folder = f"written=v{draft.version.number}-{uuid.uuid4().hex[:12]}"
            yield f"{self._home(table)}/{folder}"
            draft.version.folders[table.name] = [*kept, folder]
            draft.version.retired.pop(table.name, None)


class Draft(Lake):
    """A lake pinned to the unpublished version that is being written."""

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        yield self

    def discard(self) -> None:
        """Discard all pending changes. Their files remain unreferenced; `superseded` lists them."""
        self.reset(self.version.number - 1)

    def reset(self, number: int) -> None:
        """Reset all versioned tables to a published version."""
        self._pinned = self.history.version(number).copy(self.version.number)

    def located(self, table: Table) -> DataFrame:
        """Read a versioned table, adding each row's data file path as `stored_in`."""
        return self._read(
            table, self._taken_over(table), f"{_WRITE_PARTITION_EXPR} AS stored_in"
        )

    def places_of(self, table: Table, rows: DataFrame) -> list[str]:
        """List the files containing the given `located` rows.

        Lists their directories instead if retiring the files would exceed `MAX_RETIRED`.
        """
        max_files = max(MAX_RETIRED - len(self._retired(table)), 0)
        path_rows = rows.select("stored_in").distinct().take(max_files + 1)
        if len(path_rows) > max_files:
            path_rows = (
                rows.selectExpr("regexp_extract(stored_in, '(.*)/')")
                .distinct()
                .collect()
            )
        return sorted(path for (path,) in path_rows)

    def rewrite(self, table: Table, places: Collection[str], rows: DataFrame) -> None:
        """Replace the given files or directories of a versioned table with `rows`."""
        retained_folders = self._taken_over(table)
        removed_paths = {*self._retired(table), *places}
        if places:
            removed_counts = Counter(map(dirname, removed_paths))
            base_path = self._home(table)

            def has_live_files(folder: str) -> bool:
                n_files = (
                    files.count_files(self.spark, f"{base_path}/{folder}")
                    if removed_counts[folder]
                    else 1
                )
                return folder not in removed_paths and removed_counts[folder] < n_files

            retained_folders = list(
                filter(has_live_files, self._partitions(table, retained_folders))
            )
        with self._destination(table, retained_folders) as path:
            _save(
                layout.repartition_by_sort_order(rows, table),
                table,
                path,
                "errorifexists",
            )
        retained_set = set(retained_folders)
        if retired_files := sorted(
            path for path in removed_paths if dirname(path) in retained_set
        ):
            self.version.retired[table.name] = retired_files

    def _taken_over(self, table: Table) -> list[str]:
        """Return a versioned table's directories, first migrating its unversioned data if needed."""
        if self.holds(table) and not self._folders(table):
            self.write(table, self.read(table))
        return self._folders(table)


class BatchTable:
    """A table with one directory per numbered batch, so a retried batch overwrites its own rows.

    Batches are either increments of the table (`read`) or full snapshots of it (`batch`).
    """

    def __init__(self, lake: Lake, table: Table):
        self.spark = lake.spark
        self.table = table
        self.path = lake.path(table)

    def write(self, number: int, rows: DataFrame, **options: str | int) -> DataFrame:
        """Write a batch and return the rows read back from storage."""
        output_df = layout.repartition_by_sort_order(
            rows.selectExpr(*self.table.columns), self.table
        )
        _save(output_df, self.table, self._folder(number), "overwrite", **options)
        return self.batch(number)

    def batch(self, number: int) -> DataFrame:
        """Read one batch. Batch -1, which precedes the first, is empty."""
        if number < 0:
            return _empty_dataframe(self.spark, self.table)
        return self.spark.read.schema(self.table.ddl).parquet(self._folder(number))

    def last_number(self) -> int:
        """Return the number of the last committed batch, or -1 if there is none."""
        names = files.list_folders_with_marker(
            self.spark, self.path, files.SUCCESS_MARKER
        )
        return max((int(name.removeprefix("batch=")) for name in names), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those numbered below `before`."""
        before = self.last_number() + 1 if before is None else before
        if before == 0:
            return _empty_dataframe(self.spark, self.table)
        df = self.spark.read.schema(f"{self.table.ddl}, batch bigint").parquet(
            self.path
        )
        return df.filter(f"batch < {before}").drop("batch")

    def _folder(self, number: int) -> str:
        return f"{self.path}/batch={number}"
