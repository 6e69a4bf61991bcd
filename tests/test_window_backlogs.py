"""Tests for the output and efficiency of micro-batches that close many windows at once."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from txmetrics.sources.outputs import read_windows, window_output
from txmetrics.streaming.replay import Replay
from txmetrics.streaming.sinks import StreamSettings, start_foreach_batch


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(
        f"file://{tmp_path}/out 100%", str(tmp_path / "state"), trigger=None
    )


def make_periodic_legs(spark, interval, count=300):
    """Build evenly spaced legs before and after the epoch, some with a null user or counterparty."""
    return spark.range(count, numPartitions=2).selectExpr(
        "array('ann', 'zoë', '', NULL)[id % 4] AS user_id",
        "if(id % 3 = 0, 'sent', 'received') AS direction",
        "nullif(hex(id % 5), '0') AS counterparty",
        "0.1D + id AS amount",
        f"timestamp_seconds((id - 20) * {interval // timedelta(seconds=1)}) AS event_time",
        "id",
    )


def read_written_windows(spark, settings, horizon):
    windows = read_windows(spark, settings.output(window_output(horizon)))
    return windows.filter("processed_at IS NOT NULL").drop("processed_at")


def test_single_file_batch_is_split_across_partitions(spark, settings):
    text_expr = "concat(sha2(hex(id), 512), sha2(hex(id), 256)) AS text"
    df = spark.range(100_000, numPartitions=1).selectExpr(text_expr)
    partition_sizes = []

    def collect_partition_sizes(batch, _):
        partition_sizes.extend(
            size for _, size in batch.groupBy(F.spark_partition_id()).count().collect()
        )

    Replay(df, F.lit(0)).run(
        lambda stream: start_foreach_batch(
            stream, settings, "n", collect_partition_sizes
        )
    )

    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 60_000
