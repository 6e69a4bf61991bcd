"""Helpers for reading and writing Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics import schemas
from txmetrics.session import PARQUET_SETTINGS, default_settings, compute_task_count

# The tables in a data directory. Each is stored as `<name>.parquet`, a file or a directory.
TABLE_SCHEMAS = {
    "transfer_messages": schemas.TOPIC_RECORD_SCHEMA,
    "activity_log": schemas.ACTIVITY_LOG_SCHEMA,
    "lifetime_snapshots": schemas.LIFETIME_SNAPSHOT_SCHEMA,
    "stored_windows": schemas.STORED_WINDOWS_SCHEMA,
    "accounts": schemas.ACCOUNTS_SCHEMA,
    "transfer_requests": schemas.TRANSFER_REQUESTS_SCHEMA,
    "fraud_labels": schemas.FRAUD_LABELS_SCHEMA,
    "output_files": schemas.FILE_LISTING_SCHEMA,
    "peak_schedules": schemas.PEAK_SCHEDULES_SCHEMA,
}

# A key's window bounds advance by a fixed slide interval, so Parquet's delta encoding stores them
# very compactly. With the default dictionary encoding they would take up most of the file.
_WINDOW_ENCODING = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#window_start": "false",
    "parquet.enable.dictionary#window_end": "false",
    "parquet.size.statistics.enabled": "false",
}

_ROWS_PER_FILE = 500_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema of its files, which may predate the declared schema."""
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of `schema`."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns)


def coalesce_for_write(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame based on its `row_count` to avoid writing small files."""
    return rows.coalesce(
        compute_task_count(rows.sparkSession, row_count, _ROWS_PER_FILE)
    )


def save(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    spare_partitions: bool = True,
    row_group_bytes: int | None = None,
) -> None:
    """Write `rows` as Parquet, using dynamic partition overwrite if `spare_partitions` is set.

    `row_group_bytes` sets the approximate row group size, the unit by which readers split a file.
    """
    with default_settings(rows.sparkSession, PARQUET_SETTINGS):
        writer = rows.write.mode(mode)
        if "window_start" in rows.columns:
            writer = writer.options(**_WINDOW_ENCODING)
        if row_group_bytes:
            writer = writer.option("parquet.block.size", row_group_bytes)
        if partition_by:
            overwrite_mode = "dynamic" if spare_partitions else "static"
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", overwrite_mode
            )
        writer.parquet(path)


def write_and_read_back(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `rows` to `path` and return the written table."""
    save(rows, path, mode, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
