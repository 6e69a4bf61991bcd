"""Fault-tolerant readers for output directories that a stream may still be writing to.

If the writer tracks its commits, only committed files count as data files. Otherwise the readers
use the top-level `part-*.parquet` files or, only if there are none, `*.parquet` files at any depth
outside hidden directories such as `_temporary`. Corrupt, incomplete or missing files yield no
rows, as does a missing directory.

Two hidden subdirectories are also read: `REBUILT_DIR` holds rows from before the stream started,
and `REPAIRS_DIR` is a table of corrections that are upserted by key on read.

Files are listed eagerly, so every action on a returned DataFrame sees the same set of files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics.operators.joins import split_by_range
from txmetrics.schemas import BINARY, STRING, TIMESTAMP, LONG, build_schema
from txmetrics.sources.paths import StoragePath, escape_glob
from txmetrics.sources.tables import empty
from txmetrics.sources.versioned import (
    is_versioned,
    get_latest_version,
    merge_layers_by_key,
)

# Lower bound on the size of a Parquet file that contains rows.
MIN_FILE_BYTES = 64

COMMIT_LOG_DIR = "_spark_metadata"
REBUILT_DIR = "_rebuilt/rows"
REPAIRS_DIR = "_repairs"

_PART_FILE_GLOB = "part-*.parquet"
_DATE_PARTITION_GLOB = "ingest_date=*"

_LISTING_SCHEMA = build_schema(
    path=STRING, size_bytes=LONG, modified_at=TIMESTAMP, content=BINARY, file_uri=STRING
)


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    newest_files: int | None = None,
) -> DataFrame:
    """Read a directory or file with the given `schema`, skipping unreadable data.

    If `newest_files` is set, only that many of the most recently modified files are opened,
    ignoring files too small to contain rows.
    """
    return read_with_file_uri(spark, folder, schema, newest_files).drop("file_uri")


def read_with_file_uri(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    newest_files: int | None = None,
) -> DataFrame:
    """Like `read_folder`, but include each row's source `file_uri`."""
    root = StoragePath(spark, folder)
    if newest_files is not None:
        df = read_paths(spark, _list_latest_paths(spark, folder, newest_files), schema)
    elif is_versioned(root) and (version := get_latest_version(root)).keys:
        df = merge_layers_by_key(
            _read_parts(spark, folder, version.parts, schema), version.keys
        )
    else:
        df = _read_files(spark, [folder, f"{folder}/{REBUILT_DIR}"], schema)
    return apply_repairs(df, folder, schema)


def read_all_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Like `read_with_file_uri`, but include superseded rows."""
    return _read_files(spark, _include_hidden_dirs(folder), schema)


def read_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files or flat directories with a `file_uri` column, skipping unreadable data."""
    reader = (
        _tolerant_reader(spark, "parquet")
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    scans = [reader.load([escape_glob(path) for path in paths])] if paths else []
    return _union_with_file_uri(spark, scans, schema)


def apply_repairs(df: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Upsert all repairs for `folder` into `df`, which must have a `file_uri` column.

    Only rows close to a repair on the last key column are shuffled for comparison.
    """
    spark = df.sparkSession
    repairs_path = StoragePath(spark, f"{folder}/{REPAIRS_DIR}")
    if (
        not is_versioned(repairs_path)
        or not (version := get_latest_version(repairs_path)).parts
    ):
        return df
    repair_layers = _read_parts(spark, str(repairs_path), version.parts, schema)
    join_keys = version.keys[:-1]
    range_col = F.col(version.keys[-1])
    repair_ranges = reduce(DataFrame.union, repair_layers).withColumns(
        {"first": range_col, "last": range_col}
    )
    candidates, unaffected = split_by_range(df, repair_ranges, join_keys, range_col)
    return unaffected.unionByName(
        merge_layers_by_key([candidates, *repair_layers], version.keys)
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Union the readable rows of several directories, adding each row's `source_file` name."""
    df = reduce(
        DataFrame.unionByName, (read_with_file_uri(spark, f, schema) for f in folders)
    )
    return df.select(
        *schema.names, F.substring_index("file_uri", "/", -1).alias("source_file")
    )


def read_with_merged_schema(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files with evolving schemas, keeping the columns of `schema` present in any file.

    Columns are matched by name and are null for files that lack them. Executors infer the columns
    from the Parquet footers. If no file is readable, the result has the full `schema`.
    """
    stored_cols = {
        name for folder in folders for name in infer_stored_schema(spark, folder).names
    }
    read_schema = (
        StructType([field for field in schema if field.name in stored_cols]) or schema
    )
    return read_folders(spark, folders, read_schema).drop("source_file")


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty data files with `path`, `size_bytes`, `modified_at`, `content` and `file_uri`.

    Files are opened only if `content` is used. The result's `inputFiles()` includes empty files.
    """
    listings = [
        files.select(
            "path", "length", "modificationTime", "content", "_metadata.file_path"
        )
        for source in _include_hidden_dirs(folder)
        if (
            files := _load_data_files(
                spark, _tolerant_reader(spark, "binaryFile"), source
            )
        )
    ]
    return reduce(DataFrame.union, listings, empty(spark, _LISTING_SCHEMA))


def infer_stored_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer the merged schema of the readable files. Footers are read on the executors."""
    for source in _include_hidden_dirs(folder):
        reader = _tolerant_reader(spark, "parquet").option("mergeSchema", True)
        try:
            if df := _load_data_files(spark, reader, source):
                return df.schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return StructType()


def is_partitioned_by_date(folder: StoragePath) -> bool:
    """Return whether `folder` is partitioned by `ingest_date`, which allows partition pruning."""
    return bool(folder.last_match(_DATE_PARTITION_GLOB)) and not folder.last_match(
        _PART_FILE_GLOB
    )


def _list_latest_paths(spark: SparkSession, folder: str, limit: int) -> list[str]:
    latest_files = (
        list_data_files(spark, folder)
        .filter(F.col("size_bytes") >= MIN_FILE_BYTES)
        .orderBy(F.desc("modified_at"), "path")
        .select("path")
        .take(limit)
    )
    return [file.path for file in latest_files]


def _include_hidden_dirs(folder: str) -> list[str]:
    return [folder, f"{folder}/{REBUILT_DIR}", f"{folder}/{REPAIRS_DIR}"]


def _read_parts(
    spark: SparkSession, folder: str, parts: Sequence[str], schema: StructType
) -> list[DataFrame]:
    return [read_paths(spark, [f"{folder}/{part}"], schema) for part in parts]


def _read_files(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    scans = [
        _load_data_files(
            spark, _tolerant_reader(spark, "parquet").schema(schema), folder
        )
        for folder in folders
    ]
    return _union_with_file_uri(
        spark, [scan for scan in scans if scan is not None], schema
    )


def _union_with_file_uri(
    spark: SparkSession, scans: list[DataFrame], schema: StructType
) -> DataFrame:
    file_uri = F.col("_metadata.file_path").alias("file_uri")
    fallback = (
        []
        if scans
        else [empty(spark, StructType([*schema, _LISTING_SCHEMA["file_uri"]]))]
    )
    return reduce(
        DataFrame.union,
        [scan.select(*schema.names, file_uri) for scan in scans] + fallback,
    )


def _tolerant_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    return spark.read.format(file_format).options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )


def _load_data_files(
    spark: SparkSession, reader: DataFrameReader, folder: str
) -> DataFrame | None:
    root = StoragePath(spark, folder)
    escaped_path = escape_glob(folder)
    if not root.exists():
        return None
    if root.is_file() or (root / COMMIT_LOG_DIR).exists():
        return reader.load(escaped_path)
    if is_versioned(root):
        part_paths = [
            f"{escaped_path}/{part}" for part in get_latest_version(root).parts
        ]
        return reader.load(part_paths) if part_paths else None
    if root.last_match(_PART_FILE_GLOB):
        # Spark does an extra lookup per glob match, so only use a glob to exclude subdirectories.
        path = (
            f"{escaped_path}/{_PART_FILE_GLOB}"
            if root.last_match("[^_.]*/*")
            else escaped_path
        )
        return reader.option("pathGlobFilter", _PART_FILE_GLOB).load(path)
    reader = reader.option("pathGlobFilter", "*.parquet")
    if is_partitioned_by_date(root):
        return reader.option("basePath", folder).load(
            f"{escaped_path}/{_DATE_PARTITION_GLOB}"
        )
    return reader.option("recursiveFileLookup", True).load(escaped_path)
