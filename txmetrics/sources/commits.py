"""Atomic batch commits to a directory, so that readers never see a partial batch.

Each batch is written to a hidden staging directory and then renamed. This requires storage with
atomic renames, such as HDFS or a mounted file system.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import save

# Writes a DataFrame to a new directory at the given path.
Writer = Callable[[DataFrame, str], None]

# Empty marker directory indicating that a stream owns the output, even if it is not running.
_STREAMED_MARKER = "_streamed"


def commit(df: DataFrame, folder: str, rel_path: str, write_fn: Writer = save) -> None:
    """Atomically write `df` to the new subdirectory `rel_path`, which may be nested."""
    root = StoragePath(df.sparkSession, folder)
    if (root / rel_path).exists():
        raise FileExistsError(f"{root / rel_path} has been written before")
    staging_dir = root / f".draft-{uuid4().hex}"
    try:
        write_fn(df, str(staging_dir))
        (root / rel_path.rpartition("/")[0]).make_folder()
        staging_dir.rename(root / rel_path)
    finally:
        staging_dir.remove()


def mark_streamed(output: StoragePath) -> None:
    (output / _STREAMED_MARKER).make_folder()


def is_streamed(output: StoragePath) -> bool:
    return (output / _STREAMED_MARKER).exists()


def ensure_not_streamed(output: StoragePath) -> None:
    """Raise if a stream owns `output`.

    The stream would resume from its checkpoint and duplicate rows written by a batch job.
    """
    if is_streamed(output):
        raise RuntimeError(
            f"{output} is written by a stream; rebuild into a new output folder"
        )
