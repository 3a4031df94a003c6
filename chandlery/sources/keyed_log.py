"""An append-only batch table with key lookups whose cost scales with the keys requested."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.sources.lake import BatchTable, Lake
from chandlery.sources.tables import Table

MERGED_AT_ONCE = 8
_KEYS_PER_RANGE = 1 << 14
_MAX_RANGES = 64
_ROW_GROUP_ROWS = 1 << 17


class KeyedLog:
    """An LSM-style index over a `BatchTable` by an integer `key`, aggregating the `sums` columns.

    Every eighth batch compacts the last eight into one run sorted by key, every 64th compacts the
    last eight runs, and so on. A lookup therefore opens a logarithmic number of directories, and
    Parquet min/max statistics let it skip row groups without its keys. Nothing is ever deleted.
    """

    def __init__(
        self, lake: Lake, batches: BatchTable, key: str, sums: Sequence[str] = ()
    ):
        self.batches = batches
        self.key = key
        self.sums = sums
        columns = {name: batches.table.columns[name] for name in (key, *sums)}
        self.runs = BatchTable(lake, Table(f"{batches.table.name}_by_key", columns))

    def read(self, before: int, keys_df: DataFrame) -> DataFrame:
        """Read partial aggregates of the batches below `before`, for at least the given keys."""
        df = self._covering(0, before)
        return df.filter(self._near(keys_df)) if before else df

    def merge(self, number: int) -> None:
        """Write the compacted run, if any, that ends at finished batch `number`. Idempotent."""
        width = _run_width(number + 1)
        if width == 1:
            return
        columns = self.runs.table.columns
        df = self._covering(number + 1 - width, number).union(self._run(number, 1))
        if self.sums:
            sum_exprs = {
                name: f"CAST(sum({name}) AS {columns[name]})" for name in self.sums
            }
            df = df.groupBy(self.key).agg(*aliased_columns(**sum_exprs))
        options = {"parquet.block.row.count.limit": _ROW_GROUP_ROWS}
        self.runs.write(number, df.orderBy(self.key), **options)

    def _covering(self, start: int, end: int) -> DataFrame:
        run_dfs = [self.runs.batch(-1)]
        while end > start:
            run_dfs.append(self._run(end - 1, _run_width(end)))
            end -= _run_width(end)
        return reduce(DataFrame.union, run_dfs)

    def _run(self, last: int, width: int) -> DataFrame:
        table = self.batches if width == 1 else self.runs
        return table.batch(last).select(*self.runs.table.columns)

    def _near(self, keys_df: DataFrame) -> str:
        """Build a Parquet pushdown predicate from a few narrow key ranges, or a single wide one."""
        bounds = aliased_columns(low=f"min({self.key})", high=f"max({self.key})")
        keys_df = keys_df.filter(f"{self.key} IS NOT NULL")
        keys_by_range = keys_df.groupBy(
            *aliased_columns(part=f"{self.key} DIV {_KEYS_PER_RANGE}")
        )
        ranges = keys_by_range.agg(*bounds).take(_MAX_RANGES + 1)
        if len(ranges) > _MAX_RANGES:
            ranges = keys_df.agg(*bounds).collect()
        predicates = (f"{self.key} BETWEEN {row.low} AND {row.high}" for row in ranges)
        return " OR ".join(predicates) or "false"


def _run_width(end: int) -> int:
    """Return the number of batches in the run that ends just before batch `end`."""
    return (
        1
        if end % MERGED_AT_ONCE
        else MERGED_AT_ONCE * _run_width(end // MERGED_AT_ONCE)
    )
