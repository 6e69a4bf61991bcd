"""Sessionization of per-key activity by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.functions.times import shift_time


def sessionize(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add `session_start` and `session_end` to spans from `first_event_time` to `last_event_time`.

    A span begins a new session if it starts more than `gap` after all earlier spans ended.

    Events in the same time bucket of width `gap` always share a session. Callers therefore
    pre-aggregate them into one span per key and bucket, which bounds the rows per key by the
    number of buckets.
    """
    time_window = Window.partitionBy(*keys).orderBy(
        "first_event_time", "last_event_time"
    )
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = F.col("first_event_time")
    is_within_gap = start <= shift_time(
        F.max("last_event_time").over(preceding_window), gap
    )
    session_window = Window.partitionBy(*keys, "session_start")
    return (
        spans.withColumn("session_start", F.when(is_within_gap, None).otherwise(start))
        .withColumn("session_start", F.max("session_start").over(running_window))
        .withColumn("session_end", F.max("last_event_time").over(session_window))
    )
