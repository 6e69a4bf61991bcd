"""Topic delivery reports: duplicate messages, ingestion lag and missing offsets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.money import sum_where
from txmetrics.functions.times import SECOND, floor_div, to_micros, utc_date
from txmetrics.horizons import WATERMARK_DELAY
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.running import with_running_sums
from txmetrics.plans.ingest.parsing import parse_transactions
from txmetrics.schemas import MESSAGE_KEY
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load

# Messages that match on tx_id and these columns are duplicate deliveries of the same transfer.
TRANSFER_DETAIL_COLUMNS = ("send_id", "receive_id", "amount", "event_time")


def find_duplicate_ids(transfers: DataFrame) -> DataFrame:
    """Return one row for each `tx_id` that was delivered more than once.

    `variants` > 1 means that different transfers share the ID. `extra_amount` sums all deliveries
    after the first, which is the amount by which duplicates inflate the metrics.
    """
    arrival = F.struct("kafka_ts", *MESSAGE_KEY, "amount")
    variants = (
        transfers.filter(F.col("tx_id").isNotNull())
        .groupBy("tx_id", *TRANSFER_DETAIL_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(arrival).alias("first"),
            F.max("kafka_ts").alias("last_arrival"),
        )
    )
    variants = materialize(variants, "variants")
    duplicate_ids = (
        variants.groupBy("tx_id")
        .agg(F.sum("copies").alias("deliveries"), F.min("first").alias("very_first"))
        .filter(F.col("deliveries") > 1)
    )
    # Exclude the first delivery from the count. Subtracting its amount from the total would lose
    # floating-point precision when amounts differ greatly in magnitude.
    duplicate_count = F.col("copies") - (F.col("first") == F.col("very_first")).cast(
        "long"
    )
    return (
        null_safe_join(variants, duplicate_ids, ["tx_id"], "inner")
        .groupBy("tx_id", "deliveries")
        .agg(
            F.count("*").alias("variants"),
            F.min("first")["kafka_ts"].alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum(F.col("amount") * duplicate_count).alias("extra_amount"),
        )
    )


def measure_lag(
    transfers: DataFrame, late_threshold: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute event-to-arrival lag statistics in seconds, by arrival date and sending bank.

    The median and p99 are exact. They are derived from cumulative counts over a lag histogram,
    because Spark's exact percentile would collect all of a group's lags in a single task.
    """
    group_cols = ("arrival_date", "send_entity")
    lag = F.col("lag")
    message_count = F.col("messages")
    histogram = transfers.groupBy(
        utc_date("kafka_ts").alias("arrival_date"),
        "send_entity",
        (F.unix_micros("kafka_ts") - F.unix_micros("event_time")).alias("lag"),
    ).agg(F.count("*").alias("messages"))
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum(message_count).alias("size"))
    cumulative_counts = with_running_sums(
        histogram,
        group_cols,
        ["lag"],
        {"rank": message_count},
        chunk=floor_div(lag, to_micros(SECOND)),
    )

    def lag_percentile(percent: int) -> Column:
        reaches_percentile = F.col("rank") * 100 >= F.col("size") * percent
        return F.min(F.when(reaches_percentile, lag)) / to_micros(SECOND)

    return (
        null_safe_join(cumulative_counts, group_sizes, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(message_count).alias("message_count"),
            sum_where(lag < 0, message_count).alias("early_count"),
            sum_where(lag > to_micros(late_threshold), message_count).alias(
                "late_count"
            ),
            lag_percentile(50).alias("median_lag"),
            lag_percentile(99).alias("p99_lag"),
            (F.max(lag) / to_micros(SECOND)).alias("max_lag"),
        )
    )


def find_offset_gaps(records: DataFrame, block_size: int = 2**16) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records in a partition.

    Topics have few partitions, so sorting each one in full would limit parallelism. Offsets are
    instead sorted in blocks of `block_size`, and gaps between blocks are found from each block's
    min and max offsets.
    """
    ranges = records.select(
        "msg_partition",
        floor_div(F.col("msg_offset"), block_size).alias("block"),
        F.col("msg_offset").alias("low"),
        F.col("msg_offset").alias("high"),
        F.col("kafka_ts").alias("low_arrival"),
        F.col("kafka_ts").alias("high_arrival"),
    )
    blocks = ranges.groupBy("msg_partition", "block").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min_by("low_arrival", "low").alias("low_arrival"),
        F.max_by("high_arrival", "high").alias("high_arrival"),
    )
    gaps_within_blocks = _find_gaps_between_ranges(ranges, "msg_partition", "block")
    return gaps_within_blocks.unionByName(
        _find_gaps_between_ranges(blocks, "msg_partition")
    )


def _find_gaps_between_ranges(ranges: DataFrame, *partition_cols: str) -> DataFrame:
    offset_window = Window.partitionBy(*partition_cols).orderBy("low")
    prev_offset = F.lag("high").over(offset_window)
    return ranges.select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (F.col("low") - 1).alias("last_missing"),
        (F.col("low") - prev_offset - 1).alias("missing_count"),
        F.lag("high_arrival").over(offset_window).alias("previous_arrival"),
        F.col("low_arrival").alias("next_arrival"),
    ).filter(F.col("missing_count") > 0)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs in the archived topic."""
    return find_duplicate_ids(parse_transactions(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag per bank, for comparison with the watermark delay."""
    return measure_lag(parse_transactions(spark, data_dir))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges missing from the archived topic, which the processor silently skips."""
    return find_offset_gaps(load(spark, data_dir, "transfer_messages"))
