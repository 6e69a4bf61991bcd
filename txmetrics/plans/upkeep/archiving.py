"""Limit output size by moving expired rows to an archive with the same layout.

The log and window outputs are partitioned by date, so their partition directories are renamed
without reading any rows. This requires the archive to be on the same file system. Expired lifetime
rows are copied, then the live table is atomically replaced with the remaining rows. Each step is
atomic and idempotent, so a rerun neither loses nor duplicates data.
"""

from collections.abc import Iterator
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.times import utc_date
from txmetrics.horizons import THREE_MONTHS
from txmetrics.operators.joins import null_safe_join
from txmetrics.schemas import LIFETIME_SNAPSHOT_SCHEMA, USER_KEY
from txmetrics.sources.commits import commit, is_streamed
from txmetrics.sources.folders import REBUILT_DIR
from txmetrics.sources.outputs import (
    LIFETIME_OUTPUT,
    LOG_OUTPUT,
    WINDOWS_OUTPUT,
    read_lifetime,
    read_log,
    read_windows,
)
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.versioned import VersionedTable


def archive_outputs(
    spark: SparkSession,
    output_base: str,
    archive_base: str,
    retention_days: int = THREE_MONTHS.length.days,
) -> None:
    """Archive rows written more than `retention_days` before the latest row across all outputs.

    The latest lifetime rows per user and direction are always retained, as they are baselines.
    """
    live_root = StoragePath(spark, output_base)
    archive_root = StoragePath(spark, archive_base)
    partitions = dict(_list_date_partitions(live_root))
    snapshots = read_lifetime(spark, str(live_root / LIFETIME_OUTPUT))
    dates = {
        *partitions.values(),
        snapshots.agg(utc_date(F.max("processed_at"))).first()[0],
    } - {None}
    if not dates:
        return
    cutoff_date = max(dates) - timedelta(days=retention_days)
    for rel_path, partition_date in partitions.items():
        if partition_date < cutoff_date:
            _move_folder(live_root, archive_root, rel_path)
    # A snapshot written by a stream contains only baselines, so there is nothing to archive.
    if not is_streamed(live_root / LIFETIME_OUTPUT):
        _archive_snapshots(
            spark,
            live_root / LIFETIME_OUTPUT,
            archive_root / LIFETIME_OUTPUT,
            cutoff_date,
        )


def summarise_storage_tiers(
    spark: SparkSession, output_base: str, archive_base: str
) -> DataFrame:
    """Count rows and keys and sum amounts per output, `tier` ('live'/'archive') and write date."""
    outputs = [
        (LOG_OUTPUT, read_log, "ingested_at", "amount"),
        (LIFETIME_OUTPUT, read_lifetime, "processed_at", "lifetime_total_amount"),
        (WINDOWS_OUTPUT, read_windows, "processed_at", "total_amount"),
    ]
    group_cols = ["output_name", "tier", "stored_date"]
    dfs = [
        read_fn(spark, f"{base}/{name}")
        .select(
            F.lit(name), F.lit(tier), utc_date(timestamp_col), *USER_KEY, amount_col
        )
        .toDF(*group_cols, *USER_KEY, "amount")
        for tier, base in (("live", output_base), ("archive", archive_base))
        for name, read_fn, timestamp_col, amount_col in outputs
    ]
    grouped_by_key = reduce(DataFrame.union, dfs).groupBy(*group_cols, *USER_KEY)
    return (
        grouped_by_key.agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("key_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def _list_date_partitions(base: StoragePath) -> Iterator[tuple[str, date]]:
    horizons = [
        name for name in (base / WINDOWS_OUTPUT).matches("[^_.]*") if "=" not in name
    ]
    parents = [LOG_OUTPUT, f"{LOG_OUTPUT}/{REBUILT_DIR}", WINDOWS_OUTPUT]
    for parent in parents + [f"{WINDOWS_OUTPUT}/{name}" for name in horizons]:
        for name in (base / parent).matches("*_date=????-??-??"):
            yield f"{parent}/{name}", date.fromisoformat(name.partition("=")[2])


def _move_folder(source: StoragePath, target: StoragePath, rel_path: str) -> None:
    """Move a directory by renaming it, or merge it recursively if the destination exists."""
    if not (target / rel_path).exists():
        (target / rel_path.rpartition("/")[0]).make_folder()
        (source / rel_path).rename(target / rel_path)
    elif (source / rel_path).is_file():
        raise FileExistsError(f"{target / rel_path} is already archived")
    else:
        for child in (source / rel_path).matches("[^_.]*"):
            _move_folder(source, target, f"{rel_path}/{child}")


def _archive_snapshots(
    spark: SparkSession,
    live_path: StoragePath,
    archive_path: StoragePath,
    cutoff_date: date,
) -> None:
    table = VersionedTable(spark, str(live_path), LIFETIME_SNAPSHOT_SCHEMA)
    # A batch archived from the current version means a run failed midway. Apply its cutoff first.
    pending_batch = archive_path.last_match(f"v{table.current().number}-before-*")
    for cutoff in (
        [date.fromisoformat(pending_batch[-10:])] if pending_batch else []
    ) + [cutoff_date]:
        snapshots = table.read()
        batch_name = f"v{table.current().number}-before-{cutoff}"
        latest_times = snapshots.groupBy(*USER_KEY).agg(
            F.max("processed_at").alias("newest")
        )
        joined = null_safe_join(snapshots, latest_times, USER_KEY)
        is_expired = (utc_date("processed_at") < cutoff) & (
            F.col("processed_at") < F.col("newest")
        )
        if not joined.filter(is_expired).isEmpty():
            if not (archive_path / batch_name).exists():
                commit(
                    joined.filter(is_expired).drop("newest"),
                    str(archive_path),
                    batch_name,
                )
            table.replace(joined.filter(~is_expired))
