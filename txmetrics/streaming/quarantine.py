"""Dead-letter output for invalid messages, which all other streaming jobs silently drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from txmetrics.plans.ingest.parsing import get_rejected_records
from txmetrics.schemas import STRING, TOPIC_RECORD_SCHEMA
from txmetrics.sources.topics import stream_topic_as_single_batch
from txmetrics.streaming.replay import replay_settings
from txmetrics.streaming.sinks import (
    StreamSettings,
    await_termination,
    read_output,
    start_append_sink,
)

QUARANTINE_OUTPUT = "quarantine"
QUARANTINE_SCHEMA = StructType([*TOPIC_RECORD_SCHEMA, StructField("reason", STRING)])


def start_quarantine(records: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Append each invalid record with its rejection reason before topic retention deletes it."""
    return start_append_sink(get_rejected_records(records), settings, QUARANTINE_OUTPUT)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived topic and return the quarantined messages."""
    settings = replay_settings(spark)
    await_termination(
        start_quarantine(stream_topic_as_single_batch(spark, data_dir), settings)
    )
    return read_output(spark, settings.output(QUARANTINE_OUTPUT), QUARANTINE_SCHEMA)
