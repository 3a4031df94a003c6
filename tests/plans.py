"""Helpers for inspecting the physical plans of queries and of a job's intermediate writes."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Run a shuffle-free query and return the number of rows decoded by its scans."""
    df.toArrow()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_shuffle_stats(df):
    """Run a query and return a (description, records written) pair for each shuffle."""
    df.toArrow()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            description = f"{node.outputPartitioning().toString()} {node.schema().catalogString()}"
            stats.append(
                (description, node.metrics().apply("shuffleRecordsWritten").value())
            )
    return stats


@contextmanager
def written_plans():
    """Capture the physical plan of every write in the block, including scratch tables."""
    plans = []

    def wrap_write(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "insertInto"):
            patch.setattr(
                DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
            )
        yield plans


@contextmanager
def shuffle_widths(spark):
    """Capture the partition keys and partition count of each shuffle planned in the block."""
    shuffles = []

    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plan = re.sub(
                r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()
            )
            matches = re.findall(r"Exchange \w+partitioning\((.*), (\d+)\), ", plan)
            shuffles.extend((keys, int(n_partitions)) for keys, n_partitions in matches)
            return action(instance, *args, **kwargs)

        return wrapper

    write_actions = {"parquet": DataFrameWriter, "insertInto": DataFrameWriter}
    with pytest.MonkeyPatch.context() as patch:
        for method, cls in {**write_actions, "collect": type(spark.range(0))}.items():
            patch.setattr(cls, method, wrap_action(getattr(cls, method)))
        yield shuffles
