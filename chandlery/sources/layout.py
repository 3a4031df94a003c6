"""File layout for data skipping, so that a lookup of a few keys scans little of a table.

Three mechanisms replace database indexes. Partition pruning skips other months. Within a
partition, each file holds one sorted range of the `cluster_by` columns, so Parquet min/max
statistics skip other files and pages. For the `indexed` columns, which are unsorted, each row
group has a bloom filter.
"""

from pyspark.sql import DataFrame

from chandlery.functions import quoted
from chandlery.sources.slim import restore_derived_columns, drop_derived_columns
from chandlery.sources.tables import Table

ROW_GROUP_ROWS = 1 << 18
_BLOOM_FILTER_FPP = 0.001


def repartition_by_sort_order(rows: DataFrame, table: Table) -> DataFrame:
    """Range-partition rows evenly by the table's sort order; a hot key spans several partitions."""
    if not table.cluster_by:
        return rows
    repartitioned = drop_derived_columns(rows, table).repartitionByRange(
        *table.partition_by, *table.cluster_by
    )
    return restore_derived_columns(repartitioned, table).select(
        *map(quoted, rows.columns)
    )


def sort_within_partitions(rows: DataFrame, table: Table) -> DataFrame:
    """Sort each partition by the table's partition and clustering columns, if it is clustered."""
    if not table.cluster_by:
        return rows
    return rows.sortWithinPartitions(*table.partition_by, *table.cluster_by)


def parquet_options(table: Table) -> dict[str, str]:
    """Return the Parquet writer options for a table."""
    # Restarts rely on the success marker, which some clusters disable.
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    options["partitionOverwriteMode"] = "static"
    if table.compression:
        options["compression"] = table.compression
    if table.indexed:
        options["parquet.block.row.count.limit"] = str(ROW_GROUP_ROWS)
        options["parquet.bloom.filter.max.bytes"] = str(2 * ROW_GROUP_ROWS)
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
    for column in table.indexed:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.fpp#{column}"] = str(_BLOOM_FILTER_FPP)
    return options
