"""Detect returned transfers with a stream-stream self-join.

Transfers from the lower account id to the higher ("up") are joined with those in the opposite
direction ("down"), and each pair is then ordered by event time. A message is therefore stored in
only one side's state, until the watermark evicts it. A time bucket in the join key spreads the
transfers of two accounts that frequently repay each other across many tasks.

Duplicate messages share all of these key columns, and Spark cannot split a skewed key in a
streaming join. The key is therefore also salted on both sides: each message is hashed to one salt
for its own side and replicated across all salts of the other.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txmetrics.functions.times import shift_time, time_bucket_index
from txmetrics.plans.ingest.parsing import parse_valid_transfers
from txmetrics.schemas import MESSAGE_KEY, DOUBLE, STRING, TIMESTAMP, LONG, build_schema
from txmetrics.sources.topics import stream_topic_as_single_batch
from txmetrics.streaming.replay import replay_settings
from txmetrics.streaming.sinks import (
    StreamSettings,
    await_termination,
    read_output,
    start_append_sink,
    with_watermark,
)

RETURNS_OUTPUT = "returned_transfers"
RETURNED_TRANSFERS_SCHEMA = build_schema(
    msg_partition=LONG,
    msg_offset=LONG,
    return_partition=LONG,
    return_offset=LONG,
    send_id=STRING,
    receive_id=STRING,
    amount=DOUBLE,
    event_time=TIMESTAMP,
    return_time=TIMESTAMP,
)

# Bucket width as a multiple of the maximum return delay, so that few messages span two buckets.
_SPANS_PER_BUCKET = 8


def start_return_matching(
    transfers: DataFrame,
    settings: StreamSettings,
    max_delay: timedelta = timedelta(hours=3),
    num_salts: int = 4,
) -> StreamingQuery:
    """Append each pair of a transfer and a later return of the same amount within `max_delay`.

    Each message is replicated `num_salts` times in state, and duplicates are spread across
    `num_salts ** 2` tasks.
    """
    watermarked_df = with_watermark(transfers, settings)
    bucket_width = _SPANS_PER_BUCKET * max_delay
    bucket_bounds = [
        time_bucket_index(shift_time("event_time", offset), bucket_width)
        for offset in (-max_delay, max_delay)
    ]
    up_df = _build_join_side(
        watermarked_df, "up", "send_id", "receive_id", F.sequence(*bucket_bounds)
    )
    down_df = _build_join_side(
        watermarked_df,
        "down",
        "receive_id",
        "send_id",
        F.array(time_bucket_index("event_time", bucket_width)),
    )
    up_df = _add_salt(up_df, "up", "down", num_salts)
    down_df = _add_salt(down_df, "down", "up", num_salts)

    up_time = F.col("up_clock")
    down_time = F.col("down_clock")
    max_interval = F.make_interval(secs=F.lit(max_delay.total_seconds()))
    matched_df = up_df.join(
        down_df, ["low", "high", "amount", "slot", "up_salt", "down_salt"]
    ).filter(
        (down_time <= up_time + max_interval) & (up_time <= down_time + max_interval)
    )

    original_tx = F.least("up", "down")
    return_tx = F.greatest("up", "down")
    pairs_df = matched_df.select(
        original_tx["msg_partition"],
        original_tx["msg_offset"],
        return_tx["msg_partition"],
        return_tx["msg_offset"],
        original_tx["send_id"],
        return_tx["send_id"],
        "amount",
        original_tx["event_time"],
        return_tx["event_time"],
    ).toDF(*RETURNED_TRANSFERS_SCHEMA.names)
    sent_at = F.col("event_time")
    returned_at = F.col("return_time")
    is_within_delay = (returned_at > sent_at) & (
        returned_at <= shift_time(sent_at, max_delay)
    )
    return start_append_sink(pairs_df.filter(is_within_delay), settings, RETURNS_OUTPUT)


def _build_join_side(
    watermarked_df: DataFrame, side: str, low_col: str, high_col: str, buckets: Column
) -> DataFrame:
    """Return transfers where `low_col` < `high_col`, with one row per time bucket in `buckets`."""
    # A filter here would exclude the other side's event times from this side's watermark.
    bucket = F.explode(F.when(F.col(low_col) < F.col(high_col), buckets))
    return watermarked_df.select(
        F.col(low_col).alias("low"),
        F.col(high_col).alias("high"),
        "amount",
        bucket.alias("slot"),
        F.col("clock").alias(f"{side}_clock"),
        F.struct("event_time", *MESSAGE_KEY, "send_id").alias(side),
    )


def _add_salt(df: DataFrame, side: str, other_side: str, num_salts: int) -> DataFrame:
    """Hash each message to one salt for `side` and replicate it across all `other_side` salts."""
    salt = F.pmod(
        F.xxhash64(*[F.col(side)[column] for column in MESSAGE_KEY]), F.lit(num_salts)
    )
    other_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    return df.withColumn(f"{side}_salt", salt.cast("int")).withColumn(
        f"{other_side}_salt", other_salts
    )


def stream_returned_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers in the archived topic that were returned within three hours."""
    settings = replay_settings(spark)
    await_termination(
        start_return_matching(
            parse_valid_transfers(stream_topic_as_single_batch(spark, data_dir)),
            settings,
        )
    )
    return read_output(
        spark, settings.output(RETURNS_OUTPUT), RETURNED_TRANSFERS_SCHEMA
    )
