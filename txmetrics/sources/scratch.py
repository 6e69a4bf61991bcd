"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from txmetrics.session import is_local_mode
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import write_and_read_back

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the folder that `spark.checkpoint.dir` names."""
    parent = _enclosing_folder.get() or shared_folder(spark)
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory that is deleted on exit.

    Results may read from scratch tables, so they must be consumed within the block.
    """
    scratch_dir = new_scratch_path(spark, "run")
    token = _enclosing_folder.set(scratch_dir)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        StoragePath(spark, scratch_dir).remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage in iterative jobs. It also lets the planner choose joins from the
    table's actual size, whereas a checkpoint propagates estimates that grow with every iteration.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    materialized_df = write_and_read_back(df, path)
    _table_folders[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the scratch files backing `tables`, ignoring any not returned by `materialize`."""
    for table in tables:
        if path := _table_folders.pop(table, None):
            StoragePath(table.sparkSession, path).remove()


def materialize_and_release(
    previous_df: DataFrame, df: DataFrame, prefix: str
) -> DataFrame:
    """Materialize `df`, then release `previous_df`, so a loop stores only its latest iteration."""
    materialized_df = materialize(df, prefix)
    release(previous_df)
    return materialized_df


def shared_folder(spark: SparkSession) -> str:
    """What `spark.checkpoint.dir` names; a single machine without it gets a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="txmetrics-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()
