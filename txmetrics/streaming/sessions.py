"""Sessionize a transfer stream by sender, appending each session once when it closes.

Spark's `session_window` shuffles all of a sender's rows to one task, and an exact distinct count
would store every receiver in one state row. A continuously active sender's session never closes, so
that row would grow without bound. This job instead stores one row per open session and receiver,
in a state table inside its checkpoint directory. Each micro-batch shuffles only the rows of its own
senders and of the sessions it closes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txmetrics.functions.times import to_micros, time_bucket_index
from txmetrics.operators.joins import get_batch_keys, null_safe_join
from txmetrics.operators.sessions import sessionize
from txmetrics.plans.ingest.parsing import parse_valid_transfers
from txmetrics.schemas import DOUBLE, STRING, TIMESTAMP, LONG, build_schema
from txmetrics.session import get_shuffle_partitions
from txmetrics.sources.topics import stream_topic_as_single_batch
from txmetrics.sources.versioned import VersionedTable
from txmetrics.streaming.replay import replay_settings
from txmetrics.streaming.sinks import (
    StreamSettings,
    cached,
    await_termination,
    read_output,
    start_foreach_batch,
    write_batch,
)

SESSION_GAP = timedelta(minutes=10)

SESSIONS_OUTPUT = "sending_sessions"
SESSIONS_SCHEMA = build_schema(
    send_id=STRING,
    first_event_time=TIMESTAMP,
    last_event_time=TIMESTAMP,
    tx_count=LONG,
    total_amount=DOUBLE,
    distinct_receivers=LONG,
)

# Partial aggregates for one receiver within a sender's session.
_SESSION_STATE_SCHEMA = build_schema(
    send_id=STRING,
    receive_id=STRING,
    first_event_time=TIMESTAMP,
    last_event_time=TIMESTAMP,
    tx_count=LONG,
    total_amount=DOUBLE,
)


def start_sessions(
    transfers: DataFrame, settings: StreamSettings, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Append each sender's sessions, split on inactivity longer than `gap`.

    A session closes when its last transfer is at least `gap` behind the watermark (the maximum
    event time seen minus the watermark delay). Transfers that arrive that late are dropped.
    """
    state_table = open_session_state(transfers.sparkSession, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.holds_batch(batch_id):
            return
        with cached(batch_df):
            prev_watermark = state_table.current().notes.get("watermark")
            max_event_time = F.unix_micros(F.max("last_event_time"))
            watermark_expr = F.greatest(
                max_event_time - to_micros(settings.watermark_delay),
                F.lit(prev_watermark),
            )
            watermark = batch_df.agg(watermark_expr).first()[0]
            on_time_df = batch_df.filter(~_is_session_closed(gap, prev_watermark))
            state_df = state_table.read()
            senders_df = get_batch_keys(on_time_df, ["send_id"])
            active_df, idle_df = (
                null_safe_join(state_df, senders_df, ["send_id"], how)
                for how in ("semi", "anti")
            )
            with cached(
                _merge_partial_sessions(on_time_df.unionByName(active_df), gap)
            ) as merged_df:
                partials_df = merged_df.unionByName(idle_df)
                closed_df = _aggregate_sessions(
                    partials_df.filter(_is_session_closed(gap, watermark))
                )
                # Commit state last, so an earlier failure retries the batch from the old state.
                write_batch(closed_df, settings.output(SESSIONS_OUTPUT), batch_id)
                open_df = partials_df.filter(~_is_session_closed(gap, watermark))
                num_files = get_shuffle_partitions(batch_df.sparkSession)
                state_table.replace(
                    open_df.coalesce(num_files), batch_id, watermark=watermark
                )

    events_df = transfers.select(
        "send_id",
        "receive_id",
        "event_time",
        "event_time",
        F.lit(1).cast("long"),
        "amount",
    )
    return start_foreach_batch(
        events_df.toDF(*_SESSION_STATE_SCHEMA.names),
        settings,
        SESSIONS_OUTPUT,
        process_batch,
    )


def open_session_state(spark: SparkSession, settings: StreamSettings) -> VersionedTable:
    """Open the session state table, which has one row per open session and receiver."""
    state_dir = f"{settings.checkpoint(SESSIONS_OUTPUT)}/open"
    return VersionedTable(spark, state_dir, _SESSION_STATE_SCHEMA, grace=timedelta(0))


def _merge_partial_sessions(partials_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial aggregates per session and receiver, using the full session's time bounds."""
    bucketed_df = partials_df.withColumn(
        "slot", time_bucket_index("first_event_time", gap)
    )
    bucket_bounds_df = bucketed_df.groupBy("send_id", "slot").agg(
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
    )
    sessions_df = sessionize(bucket_bounds_df, ["send_id"], gap).drop(
        "first_event_time", "last_event_time"
    )
    return (
        null_safe_join(bucketed_df, sessions_df, ["send_id", "slot"])
        .groupBy("send_id", "receive_id", "session_start", "session_end")
        .agg(F.sum("tx_count"), F.sum("total_amount"))
        .toDF(*_SESSION_STATE_SCHEMA.names)
    )


def _aggregate_sessions(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("send_id", "first_event_time", "last_event_time").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("total_amount").alias("total_amount"),
        F.count("receive_id").alias("distinct_receivers"),
    )


def _is_session_closed(gap: timedelta, watermark: int | None) -> Column:
    if watermark is None:
        return F.lit(False)
    return F.unix_micros("last_event_time") <= watermark - to_micros(gap)


def stream_sending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's closed sessions in the archived topic, to detect account draining."""
    settings = replay_settings(spark)
    await_termination(
        start_sessions(
            parse_valid_transfers(stream_topic_as_single_batch(spark, data_dir)),
            settings,
        )
    )
    return read_output(spark, settings.output(SESSIONS_OUTPUT), SESSIONS_SCHEMA)
