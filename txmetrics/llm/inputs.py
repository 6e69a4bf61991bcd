"""Read text tables from a data directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import table_path

# Minimum input size per task, and the typical Parquet row group size.
_MIN_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `benchmark`, `labels` or `conversations` with its stored schema.

    A single file that fits in one row group is repartitioned, since it would otherwise be
    processed by one task.
    """
    path = StoragePath(spark, table_path(data_dir, name))
    df = spark.read.parquet(str(path))
    file_size = path.file_size() if path.is_file() else 0
    n_partitions = min(
        file_size // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and file_size <= _ROW_GROUP_BYTES
        else df
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the file `name` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
