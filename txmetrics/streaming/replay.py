"""Replay a stored table through a streaming job, for backfills and test runs.

Rows are moved unchanged, one batch at a time, into the job's source directory.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txmetrics.sources.paths import StoragePath
from txmetrics.sources.scratch import new_scratch_path
from txmetrics.sources.tables import load, save
from txmetrics.streaming.sinks import StreamSettings, await_termination

_RETAINED_BATCHES = 4

# A batch often has only a few files. Small row groups let all cores read it in parallel.
_ROW_GROUP_BYTES = 4 << 20


class Replay:
    """A file stream that replays a table's rows in ascending order of an integer `batch_index`."""

    def __init__(self, rows: DataFrame, batch_index: Column) -> None:
        spark = rows.sparkSession
        base_dir = StoragePath(spark, new_scratch_path(spark, "replay"))
        self._waiting = base_dir / "waiting"
        self._delivered = base_dir / "delivered"
        indexed_df = rows.withColumn("instalment", batch_index.cast("long"))
        save(
            indexed_df,
            str(self._waiting),
            partition_by=["instalment"],
            row_group_bytes=_ROW_GROUP_BYTES,
        )
        self._delivered.make_folder()
        reader = spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        self.stream = reader.schema(rows.schema).parquet(str(self._delivered))

    def deliveries(self) -> Iterator[int]:
        """Move each batch into the source directory in turn and yield its index.

        Jobs must consume each batch before the iterator advances. Old batches are then deleted,
        because the file source lists the entire directory every time it polls for new files.
        """
        partition_names = self._waiting.matches("instalment=*")
        batch_indices = sorted(int(name.partition("=")[2]) for name in partition_names)
        for step, batch_index in enumerate(batch_indices):
            if step >= _RETAINED_BATCHES:
                (
                    self._delivered / str(batch_indices[step - _RETAINED_BATCHES])
                ).remove()
            (self._waiting / f"instalment={batch_index}").rename(
                self._delivered / str(batch_index)
            )
            yield batch_index

    def run(self, start: Callable[[DataFrame], StreamingQuery]) -> None:
        """Process each batch as one micro-batch, running the job to completion before the next."""
        for _ in self.deliveries():
            await_termination(start(self.stream))


def replay_in_time_order(
    rows: DataFrame, time_col: str, num_batches: int = 3
) -> Replay:
    """Replay rows in equal intervals of `time_col`. Rows with the same timestamp share a batch."""
    micros = F.unix_micros(time_col)
    min_ts, max_ts = rows.agg(F.min(micros), F.max(micros)).fillna(0).first()
    return Replay(
        rows, F.floor((micros - min_ts) / ((max_ts - min_ts) // num_batches + 1))
    )


def replay_topic(spark: SparkSession, data_dir: str) -> Replay:
    """Replay the archived topic in `data_dir` in several batches, ordered by Kafka timestamp."""
    return replay_in_time_order(load(spark, data_dir, "transfer_messages"), "kafka_ts")


def replay_settings(spark: SparkSession, live: bool = False) -> StreamSettings:
    """Return settings with new output and checkpoint paths and an available-now trigger.

    If `live`, use a short trigger interval so the job keeps running and picks up batches promptly.
    """
    base_dir = new_scratch_path(spark, "stream")
    trigger = timedelta(milliseconds=50) if live else None
    return StreamSettings(f"{base_dir}/output", f"{base_dir}/checkpoints", trigger)
