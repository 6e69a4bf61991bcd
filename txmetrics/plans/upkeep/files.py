"""File selection and integrity audits for the output directories."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics.horizons import SLIDING_WINDOWS
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.running import with_running_sums
from txmetrics.schemas import FILE_LISTING_SCHEMA
from txmetrics.sources.folders import (
    COMMIT_LOG_DIR,
    MIN_FILE_BYTES,
    list_data_files,
    read_all_files,
    read_with_file_uri,
    infer_stored_schema,
)
from txmetrics.sources.outputs import (
    LIFETIME_OUTPUT,
    LOG_OUTPUT,
    WINDOWS_OUTPUT,
    window_output,
)
from txmetrics.sources.paths import StoragePath, count_input_files
from txmetrics.sources.tables import load

PROCESSOR_OUTPUTS = (LOG_OUTPUT, LIFETIME_OUTPUT, *map(window_output, SLIDING_WINDOWS))

# A zero-row Parquet file contains little more than its schema.
_MAX_EMPTY_FILE_BYTES = 16 * 1024


def rank_files(listing: DataFrame) -> DataFrame:
    """Rank each directory's usable data files newest first and flag those selected for reading.

    Uses the top-level `part-*.parquet` files. Only if a directory has none, of any size, does it
    fall back to Parquet files at any depth, excluding temporary and checksum files.
    """
    path = F.col("rel_path")
    is_top_level = path.startswith("part-") & ~path.contains("/")
    is_data_file = ~(
        F.col("folder").contains("_temporary")
        | path.contains("_temporary")
        | F.substring_index(path, "/", -1).contains(".crc")
    )
    parquet_files = listing.filter(path.endswith(".parquet"))
    layouts = parquet_files.groupBy("folder").agg(
        F.bool_or(is_top_level).alias("is_flat")
    )
    usable_files = (
        null_safe_join(parquet_files, layouts, ["folder"], "inner")
        .filter(F.when(F.col("is_flat"), is_top_level).otherwise(is_data_file))
        .filter(F.col("size_bytes") >= MIN_FILE_BYTES)
        .select(FILE_LISTING_SCHEMA.names)
    )
    ranked = with_running_sums(
        usable_files,
        ["folder"],
        [F.desc("modified_at"), "rel_path"],
        {"recency_rank": F.lit(1)},
    )
    return ranked.withColumn(
        "selected", F.col("recency_rank") <= _file_limit(F.col("folder"))
    )


def _file_limit(folder: Column) -> Column:
    """Return the number of most recent files to read when previewing each output."""
    return (
        F.when(folder == LOG_OUTPUT, 50)
        .when(folder == LIFETIME_OUTPUT, 10)
        .when(folder.startswith(f"{WINDOWS_OUTPUT}/"), 15)
        .otherwise(30)
    )


def audit_outputs(
    spark: SparkSession,
    output_base: str,
    output_names: Sequence[str] = PROCESSOR_OUTPUTS,
) -> DataFrame:
    """Return one row per output directory with its status, row counts and file counts.

    `status` is 'OK' if any file exists, otherwise 'WAIT'. A data file counts as bad unless all its
    rows can be decoded. `row_count` excludes rows superseded by an upsert or a repair.
    The audit is read-only and does not fail on any directory contents.
    """
    reports = [
        _audit_folder(spark, f"{output_base}/{name}", name) for name in output_names
    ]
    return reduce(DataFrame.unionByName, reports)


def _audit_folder(spark: SparkSession, folder: str, output_name: str) -> DataFrame:
    files = list_data_files(spark, folder)
    schema = _infer_audit_schema(spark, folder)
    # With an empty schema, Spark counts rows from the footers. Hashing forces a full decode.
    footer_counts = (
        read_all_files(spark, folder, StructType()).groupBy("file_uri").count()
    )
    decoded_counts = (
        read_all_files(spark, folder, schema)
        .groupBy("file_uri")
        .agg(
            F.count("*").alias("count"),
            F.max(F.hash("file_uri", *schema.names)).alias("sum"),
        )
        .dropna()
    )
    current_counts = (
        read_with_file_uri(spark, folder, schema).groupBy("file_uri").count()
    )
    valid_files = (
        footer_counts.join(decoded_counts, footer_counts.columns, "left_semi")
        .union(_find_empty_files(files.join(footer_counts, "file_uri", "left_anti")))
        .join(current_counts.toDF("file_uri", "current"), "file_uri", "left")
    )
    readable_count = F.count("count")
    # A commit log still lists files that have since been archived, and never lists an empty one.
    has_commit_log = StoragePath(spark, f"{folder}/{COMMIT_LOG_DIR}").exists()
    listed_count = F.count("*") if has_commit_log else count_input_files(files)
    recency_key = F.when(F.col("count").isNotNull(), F.struct("modified_at", "path"))
    newest_file_rows = F.max_by("count", recency_key)
    return files.join(valid_files, "file_uri", "left").agg(
        F.lit(output_name).alias("output_name"),
        F.lit("OK" if StoragePath(spark, folder).holds_files() else "WAIT").alias(
            "status"
        ),
        F.coalesce(F.sum("current"), F.lit(0)).alias("row_count"),
        (listed_count - readable_count).alias("bad_file_count"),
        readable_count.alias("file_count"),
        F.coalesce(newest_file_rows, F.lit(0)).alias("newest_file_rows"),
    )


def _infer_audit_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the merged schema, or an empty one on a type conflict so only footers are checked."""
    try:
        return infer_stored_schema(spark, folder)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return StructType()


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Return `file_uri` and a count of 0 for each small file whose footer reports zero rows."""

    @F.udf("boolean", useArrow=False)
    def is_empty_parquet(content):
        try:
            return pq.read_metadata(pa.BufferReader(content)).num_rows == 0
        except (OSError, pa.ArrowException):
            return False

    small_files = files.filter(
        F.col("size_bytes").between(MIN_FILE_BYTES, _MAX_EMPTY_FILE_BYTES)
    )
    return small_files.filter(is_empty_parquet("content")).select("file_uri", F.lit(0))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of files to read per output from a storage listing, ranked newest first."""
    return rank_files(load(spark, data_dir, "output_files"))
