"""Watermark delay tuning: a longer delay drops fewer late messages but finalises windows later."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.money import sum_where
from txmetrics.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    shift_time,
    time_bucket_index,
)
from txmetrics.horizons import TRIGGER_INTERVAL, WATERMARK_DELAY
from txmetrics.operators.joins import null_safe_join
from txmetrics.plans.ingest.parsing import parse_transactions
from txmetrics.sources.scratch import materialize

CANDIDATE_DELAYS = (
    timedelta(0),
    MINUTE,
    WATERMARK_DELAY,
    HOUR,
    6 * HOUR,
    DAY,
    7 * DAY,
    30 * DAY,
)


def compare_delays(
    transfers: DataFrame,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Return late-message metrics per delay, simulating a micro-batch every `trigger_interval`.

    A message is late if its event time is more than the delay behind the maximum event time of all
    earlier batches. One sender with a fast clock can therefore make other senders' on-time
    messages late, which a lag report does not show.
    """
    batch = floor_time("kafka_ts", trigger_interval).alias("batch")
    arrivals = materialize(transfers.select(batch, "event_time", "amount"), "arrivals")

    def build_delay_metrics(delay: timedelta) -> Column:
        is_late = F.col("event_time") < shift_time("newest_before", -delay)
        return F.struct(
            F.lit(delay.total_seconds()).alias("delay_seconds"),
            F.count("*").alias("message_count"),
            F.count_if(is_late).alias("late_count"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
            sum_where(is_late).alias("late_amount"),
        )

    return (
        null_safe_join(arrivals, _max_event_time_before_batch(arrivals), ["batch"])
        .agg(F.array(*map(build_delay_metrics, delays)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _max_event_time_before_batch(arrivals: DataFrame) -> DataFrame:
    """Return, for each batch, the maximum event time of all earlier batches.

    The running maximum is computed within each day and then across days, so the unpartitioned
    window has only one row per day.
    """
    batches = arrivals.groupBy(
        time_bucket_index("batch", DAY).alias("day"), "batch"
    ).agg(F.max("event_time").alias("newest"))
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    intraday_window = prior_days_window.partitionBy("day").orderBy("batch")
    prior_days_max = (
        batches.groupBy("day")
        .agg(F.max("newest").alias("newest"))
        .select("day", F.max("newest").over(prior_days_window).alias("before_today"))
    )
    running_max = F.greatest("before_today", F.max("newest").over(intraday_window))
    return batches.join(prior_days_max, "day").select(
        "batch", running_max.alias("newest_before")
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived topic's messages that would be late under each watermark delay."""
    return compare_delays(parse_transactions(spark, data_dir))
