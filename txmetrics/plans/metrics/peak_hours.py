"""Peak and off-peak traffic metrics for operator-configured schedules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_sent
from txmetrics.functions.money import sum_where
from txmetrics.functions.peak_hours import (
    DEFAULT_SCHEDULE,
    is_peak_hour,
    is_valid_schedule,
)
from txmetrics.functions.times import utc_hour
from txmetrics.sources.tables import load


def tag_peak_hours(transfers: DataFrame, schedule: str = DEFAULT_SCHEDULE) -> DataFrame:
    """Add `is_peak` based on the UTC hour of `event_time`. Supports streaming input."""
    return transfers.withColumn(
        "is_peak", is_peak_hour(utc_hour("event_time"), F.lit(schedule))
    )


def compare_schedules(schedules: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute peak and off-peak transfer counts and volumes for each schedule.

    Metrics are null for invalid schedules. The legs are scanned once and aggregated into at most
    24 hourly totals.
    """
    hourly_totals = (
        legs.filter(is_sent())
        .groupBy(utc_hour("event_time").alias("hour"))
        .agg(F.count("*").alias("transfers"), F.sum("amount").alias("volume"))
    )
    schedule = F.col("peak_hours")
    is_peak = F.col("is_peak")

    def null_if_invalid(value: Column, name: str) -> Column:
        return F.when(F.col("is_valid"), value).alias(name)

    return (
        schedules.withColumn("is_valid", is_valid_schedule(schedule))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("is_peak", is_peak_hour(F.col("hour"), schedule))
        .join(F.broadcast(hourly_totals), "hour", "left")
        .groupBy("schedule_id", "is_valid")
        .agg(
            null_if_invalid(F.count_if(is_peak), "peak_hour_count"),
            null_if_invalid(sum_where(is_peak, "transfers"), "peak_tx_count"),
            null_if_invalid(sum_where(is_peak, "volume"), "peak_volume"),
            null_if_invalid(sum_where(~is_peak, "transfers"), "offpeak_tx_count"),
            null_if_invalid(sum_where(~is_peak, "volume"), "offpeak_volume"),
        )
    )


def peak_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the activity log's peak and off-peak traffic for each configured schedule."""
    schedules = load(spark, data_dir, "peak_schedules")
    return compare_schedules(schedules, load(spark, data_dir, "activity_log"))
