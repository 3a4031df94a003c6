"""Compaction of versioned tables that have been fragmented by appends.

Every append adds files that span the full key range of their partitions, so a lookup opens more
files with each delivery. Compaction rewrites each fragmented partition as a single sorted run and
leaves the others untouched.
"""

from chandlery.functions import literal_list
from chandlery.sources.lake import Lake
from chandlery.sources.tables import Table


def compact(lake: Lake, table: Table, max_writes: int = 1) -> list[tuple[int, ...]]:
    """Rewrite the partitions that span more than `max_writes` writes, and return their values.

    The data is unchanged. All rewritten partitions are published as one version; if there are
    none, nothing is published.
    """
    if max_writes < 1 or not (table.versioned and table.partition_by):
        raise ValueError(
            "compaction needs a versioned, partitioned table and at least one write"
        )
    with lake.draft() as draft:
        write_counts = draft.writes_by_partition(table)
        fragmented = sorted(
            partition for partition, n in write_counts.items() if n > max_writes
        )
        if fragmented:
            df = draft.read(table).filter(build_partition_filter(table, fragmented))
            draft.append(table, df, replacing=fragmented)
    return fragmented


def build_partition_filter(table: Table, partitions: list[tuple[int, ...]]) -> str:
    """Return a SQL predicate matching the given partitions; as a filter it prunes all others."""
    partition_list = literal_list("/".join(map(str, values)) for values in partitions)
    return (
        f"concat_ws('/', {', '.join(table.partition_by)}) IN ({partition_list})"
        if partition_list
        else "false"
    )
