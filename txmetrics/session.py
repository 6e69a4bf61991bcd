"""SparkSession setup. Results do not depend on these settings, so any session can be used."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Spark's default, INT96, has no min/max statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Streams and loops repeatedly run the same few plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Minimum fraction of a task's row capacity that justifies the overhead of launching it.
_MIN_TASK_FRACTION = 0.05


def build_session(
    app_name: str = "txmetrics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL `settings`, overriding any existing session values."""
    with default_settings(spark, settings):
        previous_settings = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to share the cluster, and return results in order."""
    # Apply the settings here so that one thread cannot unset them while another still needs them.
    with default_settings(spark, PARQUET_SETTINGS), ThreadPoolExecutor(
        len(actions) or 1
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode if unset.

    On a cluster it never depends on the executor count, since a checkpoint fixes it permanently.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if is_local_mode(spark) and spark.conf.get(conf_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count for `row_count` rows that averages at most `rows_per_task` per task.

    Smaller inputs are still spread over up to `get_shuffle_partitions` tasks, as long as each
    task gets enough rows to justify its overhead.
    """
    min_tasks = max(row_count, 1) / rows_per_task
    return math.ceil(
        max(
            min_tasks,
            min(min_tasks / _MIN_TASK_FRACTION, get_shuffle_partitions(spark)),
        )
    )
