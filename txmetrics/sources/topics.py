"""Transfer message topics, backed by Kafka or a Parquet directory.

Both produce the columns of `schemas.TOPIC_RECORD_SCHEMA`, so every job runs on either.
"""

from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics.schemas import TOPIC_RECORD_SCHEMA
from txmetrics.sources.commits import commit
from txmetrics.sources.paths import StoragePath, escape_glob
from txmetrics.sources.tables import table_path


class Topic(Protocol):
    """Interface for publishing messages and reading them as a stream."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, starting from the earliest retained record."""

    def publish(self, messages: DataFrame, once_as: str | None = None) -> None:
        """Publish the `msg_value` of each row as an unkeyed record.

        `once_as` is an idempotency key: topics that support it skip already published batches.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package."""

    servers: str
    name: str
    max_records_per_batch: int | None = None

    def source_options(self) -> dict[str, str]:
        """Return options that start at the earliest offset and skip offsets lost to retention."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        # minPartitions lets Spark split a skewed Kafka partition across several tasks.
        reader = spark.readStream.format("kafka").options(
            **self.source_options(), minPartitions=spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, once_as: str | None = None) -> None:
        values = messages.select(F.col("msg_value").cast("binary").alias("value"))
        values.write.format("kafka").options(**self.sink_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet, for archives and deployments without a broker."""

    path: str
    max_files_per_batch: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, TOPIC_RECORD_SCHEMA, self.max_files_per_batch
        )

    def publish(self, messages: DataFrame, once_as: str | None = None) -> None:
        """Commit `messages` atomically as a new subdirectory. Concurrent publishers are unsupported.

        Each task writes a new topic partition starting at offset 0, so offsets are contiguous.
        """
        topic_dir = StoragePath(messages.sparkSession, self.path)
        if once_as and topic_dir.last_match(f"delivery=*-{escape_glob(once_as)}"):
            return
        last_delivery = topic_dir.last_match("delivery=*")
        delivery_number = (
            int(last_delivery.removeprefix("delivery=").partition("-")[0]) + 1
            if last_delivery
            else 1
        )
        # The lower 33 bits of this ID are the row index within the Spark partition.
        offset = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records = messages.select(
            (F.spark_partition_id().cast("long") + (delivery_number << 20)).alias(
                "msg_partition"
            ),
            offset.alias("msg_offset"),
            F.current_timestamp().alias("kafka_ts"),
            F.col("msg_value").cast("binary"),
        )
        commit(
            records,
            self.path,
            f"delivery={delivery_number:012d}-{once_as or uuid4().hex}",
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to `TOPIC_RECORD_SCHEMA`."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").alias("msg_value"),
    )


def stream_topic_as_single_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived topic in `data_dir` as one micro-batch, so that no record is late."""
    return FolderTopic(table_path(data_dir, "transfer_messages")).read_stream(spark)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or the existing and new files under a directory, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if StoragePath(spark, path).is_file():
        # The file source rejects a plain file path but accepts a glob matching only that file.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return reader.parquet(path)
