"""SparkSession configuration and concurrent execution of independent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, not results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_settings_lock = threading.Lock()
_holders: Counter[tuple[int, str]] = Counter()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; `settings` extend or override the recommended defaults."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("chandlery").config(map=conf).getOrCreate()


def set_conf_if_unset(spark: SparkSession, setting: str, value: str = "true") -> None:
    """Set a Spark config that a step relies on, unless the user has already set it."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


@contextmanager
def switched_on(
    spark: SparkSession, setting: str, value: str = "true"
) -> Iterator[bool]:
    """Apply `set_conf_if_unset` temporarily, until the last thread using the setting exits.

    Yields True if the library manages the setting, or False if it was already set elsewhere.
    """
    key = (id(spark), setting)
    with _settings_lock:
        is_managed = _holders[key] > 0 or spark.conf.get(setting, None) is None
        _holders[key] += is_managed
        set_conf_if_unset(spark, setting, value)
    try:
        yield is_managed
    finally:
        with _settings_lock:
            _holders[key] -= is_managed
            if is_managed and not _holders[key]:
                spark.conf.unset(setting)


@contextmanager
def partitions_at_least(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to at least `n_partitions`.

    Overlapping contexts share the highest count. A user-set value is kept; see `switched_on`.
    """
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with switched_on(spark, _INITIAL_PARTITIONS_KEY, default_partitions) as is_managed:
        with _settings_lock:
            if is_managed and n_partitions > int(
                spark.conf.get(_INITIAL_PARTITIONS_KEY)
            ):
                spark.conf.set(_INITIAL_PARTITIONS_KEY, str(n_partitions))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. All actions inherit the
    caller's job group and have finished by the time this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
