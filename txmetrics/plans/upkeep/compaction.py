"""Compact the log's small files into a table partitioned by ingestion date."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.times import DAY, utc_date
from txmetrics.schemas import PARTITIONED_LOG_SCHEMA
from txmetrics.sources.scratch import new_scratch_path
from txmetrics.sources.tables import load, save


def compact(log: DataFrame, folder: str, only_date: date | None = None) -> None:
    """Write the log, or one UTC date of it, overwriting the matching partitions in `folder`.

    Other partitions are left untouched. Rebalancing produces one file for a low-volume date and
    splits a high-volume date across as many tasks and well-sized files as needed.
    """
    if only_date is not None:
        day_start = datetime.combine(only_date, time.min, UTC)
        ingested_at = F.col("ingested_at")
        log = log.filter((ingested_at >= day_start) & (ingested_at < day_start + DAY))
        if "ingest_date" in log.columns:
            log = log.filter(F.col("ingest_date") == only_date)
    rebalanced = (
        log.withColumn("ingest_date", utc_date("ingested_at"))
        .hint("rebalance", "ingest_date")
        .sortWithinPartitions("ingest_date", "ingested_at")
    )
    save(rebalanced, folder, "overwrite", partition_by=["ingest_date"])


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the compacted log. Filtering on `ingest_date` enables partition pruning."""
    return spark.read.schema(PARTITIONED_LOG_SCHEMA).parquet(folder)


def compute_control_totals(compacted: DataFrame) -> DataFrame:
    """Compute per-date control totals for reconciling a compacted log with its source."""
    occurrences = F.col("count")
    return (
        compacted.groupBy(PARTITIONED_LOG_SCHEMA.names)
        .count()
        .groupBy("ingest_date")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.count("*").alias("distinct_row_count"),
            F.sum(occurrences * F.col("amount")).alias("total_amount"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def compact_activity_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the whole log and return its control totals.

    The latest date is compacted a second time, since new rows may have arrived during the run.
    """
    folder = output or new_scratch_path(spark, "compacted-log")
    log = load(spark, data_dir, "activity_log")
    compact(log, folder)
    latest_date = log.agg(utc_date(F.max("ingested_at"))).first()[0]
    if latest_date is not None:
        compact(load(spark, data_dir, "activity_log"), folder, latest_date)
    return compute_control_totals(read_compacted(spark, folder))
