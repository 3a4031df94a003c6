"""Registry of plain file IDs that are stable across runs and ordered by delivery time."""

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.operators.joins import lookup
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table

_FILE_IDENTITY_COLUMNS = {
    "dataset": "string",
    "path": "string",
    "modified_ms": "bigint",
    "size": "bigint",
}
FILE_REGISTRY = Table("file_register", {"file_id": "bigint", **_FILE_IDENTITY_COLUMNS})

_IDS_PER_MILLISECOND = 1_000_000


def register_files(lake: Lake, files_df: DataFrame) -> DataFrame:
    """Assign a `file_id` to each file, identified by `dataset`, full `path`, `modified_ms`, `size`.

    An ID is the modification time in milliseconds followed by a sequence number, so later
    deliveries get higher IDs regardless of directory or load order. Assigned IDs are persisted in
    the lake's file registry.
    """
    registry_df = lake.read_if_present(FILE_REGISTRY)
    max_sequence = f"max(file_id) - modified_ms * {_IDS_PER_MILLISECOND}"
    max_sequence_df = registry_df.groupBy("modified_ms").agg(
        *aliased_columns(taken=max_sequence)
    )
    next_sequence = "coalesce(taken, 0) + row_number() OVER (PARTITION BY modified_ms ORDER BY path)"
    file_id = f"""if(
        serial < {_IDS_PER_MILLISECOND},
        modified_ms * {_IDS_PER_MILLISECOND} + serial,
        raise_error('too many files share the modification time ' || modified_ms)
    )"""
    new_files_df = lookup(
        files_df.join(registry_df, list(_FILE_IDENTITY_COLUMNS), "left_anti"),
        max_sequence_df,
        "modified_ms",
    )
    numbered_df = new_files_df.selectExpr("*", f"{next_sequence} AS serial")
    lake.append(
        FILE_REGISTRY,
        numbered_df.selectExpr(f"{file_id} AS file_id", *_FILE_IDENTITY_COLUMNS),
    )
    return files_df.join(lake.read(FILE_REGISTRY), list(_FILE_IDENTITY_COLUMNS))
