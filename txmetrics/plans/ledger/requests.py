"""Duplicate detection for transfer requests before settlement."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.money import is_valid_amount
from txmetrics.functions.times import MINUTE, time_bucket_index
from txmetrics.operators.sessions import sessionize
from txmetrics.sources.tables import load

_DUPLICATE_REQUEST_KEY = ("send_id", "receive_id", "amount")


def find_double_submissions(requests: DataFrame, gap: timedelta = MINUTE) -> DataFrame:
    """Return one row per session of duplicate requests, each within `gap` of the previous one.

    The funds check and settlement treat each duplicate as a separate transfer. `extra_amount` is
    the total amount of all requests except the first, `first_request_id`.
    """
    time_buckets = (
        requests.filter(is_valid_amount(F.col("amount")))
        .dropna(subset=["send_id", "receive_id"])
        .groupBy(
            *_DUPLICATE_REQUEST_KEY,
            time_bucket_index("requested_at", gap).alias("slot")
        )
        .agg(
            F.min("requested_at").alias("first_event_time"),
            F.max("requested_at").alias("last_event_time"),
            F.min(F.struct("requested_at", "request_id")).alias("first"),
            F.count("*").alias("submissions"),
        )
    )
    return (
        sessionize(time_buckets, _DUPLICATE_REQUEST_KEY, gap)
        .groupBy(
            *_DUPLICATE_REQUEST_KEY, F.col("session_start").alias("first_requested_at")
        )
        .agg(
            F.max("last_event_time").alias("last_requested_at"),
            F.min("first")["request_id"].alias("first_request_id"),
            F.sum("submissions").alias("submissions"),
        )
        .filter(F.col("submissions") > 1)
        .withColumn("extra_amount", F.col("amount") * (F.col("submissions") - 1))
    )


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests resubmitted within a minute, which would cause duplicate payments."""
    return find_double_submissions(load(spark, data_dir, "transfer_requests"))
