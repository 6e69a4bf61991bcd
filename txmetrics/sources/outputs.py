"""Names, layouts, readers and writers for the processor's output directories.

Streaming, backfill and rebuild jobs all partition a horizon's windows as
`processed_date=<d>/batch_id=<n>`. Batch directories are committed atomically and are immutable;
repairs are merged on read.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics.horizons import SLIDING_WINDOWS, SlidingWindow
from txmetrics.schemas import (
    ACTIVITY_LOG_SCHEMA,
    PARTITIONED_LOG_SCHEMA,
    LIFETIME_SNAPSHOT_SCHEMA,
    STORED_WINDOWS_SCHEMA,
    TIMESTAMP,
    WINDOW_METRICS_SCHEMA,
    build_schema,
)
from txmetrics.sources.commits import Writer, commit, ensure_not_streamed
from txmetrics.sources.folders import (
    is_partitioned_by_date,
    read_folder,
    read_paths,
    apply_repairs,
)
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import empty, save
from txmetrics.sources.versioned import VersionedTable, is_versioned

# Directory names relative to the output base.
LOG_OUTPUT = "recent_transactions"
LIFETIME_OUTPUT = "lifetime"
WINDOWS_OUTPUT = "windowed"

# Batch ID for historical results computed before any stream started.
HISTORY_BATCH = -1

# Nested window bounds: `time_window` in archives, and `window` from Spark's window().
_NESTED_BOUNDS_SCHEMA = build_schema(
    time_window=STORED_WINDOWS_SCHEMA["time_window"].dataType,
    window=build_schema(start=TIMESTAMP, end=TIMESTAMP),
)


def window_output(horizon: SlidingWindow) -> str:
    """Return the directory for a horizon's windows, relative to the output base."""
    return f"{WINDOWS_OUTPUT}/{horizon.name}"


def read_log(
    spark: SparkSession, folder: str, newest_files: int | None = None
) -> DataFrame:
    """Read the activity log. A full read of a date-partitioned log also includes `ingest_date`."""
    is_partitioned = newest_files is None and is_partitioned_by_date(
        StoragePath(spark, folder)
    )
    return read_folder(
        spark,
        folder,
        PARTITIONED_LOG_SCHEMA if is_partitioned else ACTIVITY_LOG_SCHEMA,
        newest_files,
    )


def read_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Read the processor's complete current snapshot, or an unversioned directory of snapshots."""
    root = StoragePath(spark, folder)
    if not root.exists():
        return empty(spark, LIFETIME_SNAPSHOT_SCHEMA)
    if is_versioned(root):
        return VersionedTable(spark, folder, LIFETIME_SNAPSHOT_SCHEMA).read()
    return read_folder(spark, folder, LIFETIME_SNAPSHOT_SCHEMA)


def read_windows(
    spark: SparkSession, folder: str, newest_files: int | None = None
) -> DataFrame:
    """Read window metrics in any supported schema and flatten their bounds.

    `folder` can be a table, a single horizon's output, or the parent directory of all horizons.
    """
    combined_schema = StructType([*WINDOW_METRICS_SCHEMA, *_NESTED_BOUNDS_SCHEMA])
    folders = list_horizon_folders(spark, folder) or [folder]
    dfs = [read_folder(spark, path, combined_schema, newest_files) for path in folders]
    return flatten_bounds(reduce(DataFrame.union, dfs))


def list_horizon_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subdirectories of `folder` if it holds horizon outputs, else an empty list."""
    root = StoragePath(spark, folder)
    if not any((root / horizon.name).exists() for horizon in SLIDING_WINDOWS):
        return []
    return [f"{folder}/{name}" for name in root.matches("[^_.]*")]


def append_windows(
    windows: DataFrame, folder: str, batch_id: int, write_fn: Writer = save
) -> bool:
    """Idempotently append a batch of a horizon's windows, setting `processed_at`.

    Return True if the batch was written, or False if it already exists.
    """
    root = StoragePath(windows.sparkSession, folder)
    if root.last_match(f"processed_date=*/batch_id={batch_id}"):
        return False
    now = datetime.now(UTC)
    output_df = windows.withColumn("processed_at", F.lit(now))
    commit(
        output_df, folder, f"processed_date={now.date()}/batch_id={batch_id}", write_fn
    )
    return True


def replace_windows(windows: DataFrame, folder: str) -> None:
    """Overwrite a horizon's entire output with `windows`. Raise if a stream owns the directory."""
    ensure_not_streamed(StoragePath(windows.sparkSession, folder))
    now = datetime.now(UTC)
    partition_cols = {
        "processed_date": F.lit(now.date()),
        "batch_id": F.lit(HISTORY_BATCH),
    }
    output_df = windows.withColumns({"processed_at": F.lit(now), **partition_cols})
    save(output_df, folder, "overwrite", list(partition_cols), spare_partitions=False)


def iter_latest_windows(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield progressively larger sets of a horizon's latest batches until all are included.

    Older partitions are listed lazily. Each result includes all repairs, flagged by `is_repair`.
    """
    root = StoragePath(spark, folder)
    batch_paths = (
        f"{folder}/{date_dir}/{batch_dir}"
        for date_dir in reversed(root.matches("processed_date=*"))
        for batch_dir in sorted(
            (root / date_dir).matches("batch_id=*"), key=lambda n: -int(n.split("=")[1])
        )
    )
    paths = list(islice(batch_paths, 4))
    while True:
        df = read_paths(spark, paths, WINDOW_METRICS_SCHEMA).withColumn(
            "file_uri", F.lit(None)
        )
        df = apply_repairs(df, folder, WINDOW_METRICS_SCHEMA)
        yield df.withColumn("is_repair", F.col("file_uri").isNotNull()).drop("file_uri")
        if not (next_paths := list(islice(batch_paths, 7 * len(paths)))):
            return
        paths += next_paths


def flatten_bounds(windows: DataFrame) -> DataFrame:
    """Flatten nested window bounds into `window_start` and `window_end`.

    Missing bounds remain null. Input that is already flat is returned unchanged.
    """
    nested_fields = [
        field for field in _NESTED_BOUNDS_SCHEMA if field.name in windows.columns
    ]
    if not nested_fields:
        return windows
    bounds = {}
    for index, name in enumerate(("window_start", "window_end")):
        flat_cols = [F.col(name)] if name in windows.columns else []
        nested_cols = [
            F.col(field.name)[field.dataType.names[index]] for field in nested_fields
        ]
        bounds[name] = F.coalesce(*flat_cols, *nested_cols)
    output_cols = []
    for column in windows.columns:
        output_cols += bounds if column in _NESTED_BOUNDS_SCHEMA.names else [column]
    return windows.withColumns(bounds).select(*dict.fromkeys(output_cols))
