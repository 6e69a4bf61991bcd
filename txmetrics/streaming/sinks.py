"""Start, run and stop streaming queries, each with its own output directory and checkpoint."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txmetrics.functions.times import to_micros
from txmetrics.horizons import TRIGGER_INTERVAL, WATERMARK_DELAY
from txmetrics.session import (
    PARQUET_SETTINGS,
    default_settings,
    forced_settings,
    get_shuffle_partitions,
)
from txmetrics.sources.commits import commit, mark_streamed
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import empty

logger = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Use RocksDB for off-heap state unless the session sets a provider. Commits upload only the
# changelog, writes skip the lookup needed to count rows, and each join uses a single store.
_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# For checkpoints on a mounted file system. Hadoop already checksums files there, and Spark's
# default checkpoint file manager would spawn several shell commands per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Output, checkpoint, trigger and watermark settings for streaming queries.

    `trigger` is the micro-batch interval. If None, the query processes available data and stops.
    `partitions` is the number of shuffle and state partitions. It defaults to the session's value
    and is fixed once a checkpoint exists.
    """

    output_base: str
    checkpoint_base: str
    trigger: timedelta | None = TRIGGER_INTERVAL
    watermark_delay: timedelta = WATERMARK_DELAY
    partitions: int | None = None

    def output(self, name: str) -> str:
        return f"{self.output_base}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_base}/{name}"


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark's streaming APIs."""
    return f"{to_micros(duration)} microseconds"


def with_watermark(rows: DataFrame, settings: StreamSettings) -> DataFrame:
    """Add the watermark column `clock`: `event_time` clamped to be after the Unix epoch.

    Spark's watermark starts at the epoch, so it would drop older events even in the first batch.
    """
    clamped_df = rows.withColumn(
        "clock", F.greatest("event_time", F.timestamp_micros(F.lit(1)))
    )
    return clamped_df.withWatermark("clock", format_interval(settings.watermark_delay))


def start_append_sink(
    rows: DataFrame,
    settings: StreamSettings,
    name: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the rows to the Parquet output `name`. Its commit log makes this exactly-once."""
    writer = rows.writeStream.format("parquet").option("path", settings.output(name))
    return _start(rows.sparkSession, writer.partitionBy(*partition_by), settings, name)


def start_foreach_batch(
    rows: DataFrame,
    settings: StreamSettings,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each batch and its id. The last batch is retried after failure."""
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(rows.sparkSession, writer, settings, name)


def write_batch(rows: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write one micro-batch to `output_dir` atomically and idempotently."""
    partition_name = f"batch_id={batch_id}"
    if StoragePath(rows.sparkSession, f"{output_dir}/{partition_name}").exists():
        # Spark commits a stateful query's batch only if its rows are computed, even on a retry.
        rows.write.format("noop").mode("append").save()
    else:
        commit(rows, output_dir, partition_name)


def read_output(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """Read all output of `start_append_sink` or `write_batch`. Corrupt files raise an error."""
    if not StoragePath(spark, output_dir).exists():
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(output_dir).select(schema.names)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all queries when the block exits, or as soon as one fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Available-now queries stop once they have caught up."""
    with running(queries):
        for query in queries:
            query.awaitTermination()


def _start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings, name: str
) -> StreamingQuery:
    if settings.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(settings.trigger))
    output_dir = settings.output(name)
    checkpoint_dir = settings.checkpoint(name)
    _validate_output_matches_checkpoint(
        StoragePath(spark, output_dir), StoragePath(spark, checkpoint_dir)
    )
    mark_streamed(StoragePath(spark, output_dir))
    logger.info("starting %s, which writes to %s", name, output_dir)
    writer = writer.queryName(output_dir).option("checkpointLocation", checkpoint_dir)
    overrides = (
        {_SHUFFLE_PARTITIONS_KEY: str(settings.partitions)}
        if settings.partitions
        else {}
    )
    # A query copies the session configuration at startup.
    with default_settings(
        spark, _query_settings(spark, checkpoint_dir)
    ), forced_settings(spark, overrides):
        return writer.start()


def _validate_output_matches_checkpoint(
    output_dir: StoragePath, checkpoint_dir: StoragePath
) -> None:
    """Reject existing output for a new checkpoint, whose batch ids from 0 would look like retries."""
    output_glob = "{_spark_metadata/*,batch_id=*,processed_date=*,part-*}"
    if not checkpoint_dir.exists() and output_dir.last_match(output_glob):
        raise RuntimeError(
            f"{output_dir} is in use; a new checkpoint needs a new output folder"
        )


def _query_settings(spark: SparkSession, checkpoint_dir: str) -> Mapping[str, str]:
    conf = PARQUET_SETTINGS | {
        _SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
    }
    if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
        conf |= _STATE_SETTINGS
    if StoragePath(spark, checkpoint_dir).is_mounted():
        conf |= _MOUNTED_CHECKPOINT_SETTINGS
    return conf
