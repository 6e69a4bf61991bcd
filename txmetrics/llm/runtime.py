"""Helpers to run vectorized text functions on executors and materialize intermediate stages."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.llm.expressions import sanitize_text
from txmetrics.llm.words import SLICE_BYTES, iter_text_slices
from txmetrics.session import default_settings
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.scratch import materialize, shared_folder

# A materialized stage's shuffle files are never read again, so free their disk space immediately.
STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without having it installed.

    Also lowers the session's Arrow batch size unless it is already configured, because a worker
    uses several times the batch size in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 7 // 8)
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    # Executors that start later also fetch the archive, so it must outlive temporary scratch data.
    archive_path = f"{shared_folder(spark)}/library-{uuid4().hex}.zip"
    StoragePath(spark, archive_path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_contexts.add(spark.sparkContext)


def map_texts(
    docs: DataFrame,
    func: Callable[..., dict[str, pa.Array]],
    schema: str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to whole texts and add its output columns, as declared in the DDL `schema`.

    `func` receives about `slice_bytes` of UTF-8 texts per call, followed by the corresponding rows
    of `extra_cols`. Only these are sent to Python; other columns stay in the JVM, and nothing is
    shuffled.
    """

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = []
        for offset, chunk in iter_text_slices(texts, slice_bytes):
            outputs = func(
                chunk, *(array.slice(offset, len(chunk)) for array in extra_arrays)
            )
            results.append(pa.StructArray.from_arrays(outputs.values(), list(outputs)))
        return pa.concat_arrays(results)

    ship_library(docs.sparkSession)
    # Mark as nondeterministic so the optimizer does not run it twice when its output is filtered.
    batch_udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    result_col = unique_column_name(docs, "computed")
    return (
        docs.withColumn(result_col, batch_udf(sanitize_text(), *extra_cols))
        .withColumns(
            {name: F.col(result_col)[name] for name in batch_udf.returnType.names}
        )
        .drop(result_col)
    )


def materialize_stage(df: DataFrame, stage_name: str) -> DataFrame:
    """Materialize `df` as a compressed table in the shared folder and delete its shuffle files."""
    with default_settings(df.sparkSession, STAGE_SPARK_CONF):
        return materialize(df, stage_name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
