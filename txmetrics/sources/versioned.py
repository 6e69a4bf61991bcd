"""Versioned Parquet tables with atomic commits, for snapshots and upserts.

Overwriting a directory in place exposes partial writes and loses data if the writer fails.
Instead, each change is written to a new subdirectory (a part), and then a JSON manifest in
`_versions` lists the parts that make up the table. Readers use the latest manifest. Concurrent
writers are not supported.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.ranking import first_per_key
from txmetrics.sources.paths import StoragePath, escape_glob
from txmetrics.sources.tables import empty, save

_VERSIONS_DIR = "_versions"

# How long superseded files are retained, so that in-flight reads can finish.
READER_GRACE_PERIOD = timedelta(minutes=2)

_tables_in_use: ContextVar[list | None] = ContextVar("tables_in_use", default=None)


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: its parts, oldest first, and the writer's metadata.

    If `keys` is set, a row replaces rows with the same key in earlier parts.
    """

    number: int = 0
    parts: Sequence[str] = ()
    batch_id: int | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    keys: Sequence[str] = ()


def is_versioned(folder: StoragePath) -> bool:
    """Return whether `folder` contains a versioned table, even one with no commits yet."""
    return (folder / _VERSIONS_DIR).exists()


def get_latest_version(folder: StoragePath) -> Version:
    """Return the latest committed version in `folder`, or an empty version 0 if there is none."""
    manifest_name = (folder / _VERSIONS_DIR).last_match("*.json")
    if manifest_name is None:
        return Version()
    return Version(
        **json.loads((folder / f"{_VERSIONS_DIR}/{manifest_name}").read_bytes())
    )


def merge_layers_by_key(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the last layer that contains it. The first layer may be large."""
    base, *deltas = layers
    if not deltas:
        return base
    indexed_deltas = [
        layer.withColumn("_order", F.lit(order)) for order, layer in enumerate(deltas)
    ]
    changes = reduce(DataFrame.unionByName, indexed_deltas)
    if len(deltas) > 1:
        changes = first_per_key(changes, keys, [F.desc("_order")])
    unchanged = null_safe_join(base, changes.select(*keys), keys, "left_anti")
    return unchanged.unionByName(changes.select(base.columns))


@contextmanager
def tidy_versions() -> Iterator[None]:
    """On exit, delete versions written and superseded in the block, ignoring the grace period."""
    token = _tables_in_use.set(tables := [])
    try:
        yield
    finally:
        _tables_in_use.reset(token)
        for table in tables:
            table.remove_superseded(timedelta(0))


class VersionedTable:
    """A table that is replaced or appended to atomically.

    Superseded files are deleted only by the instance that wrote them. Stale files from earlier
    runs are ignored, never deleted.
    """

    _keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        grace: timedelta = READER_GRACE_PERIOD,
    ) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._schema = schema
        self._grace = grace
        self._written: list[str] = []
        self._superseded_at: dict[str, float] = {}
        if (tables := _tables_in_use.get()) is not None:
            tables.append(self)

    def current(self) -> Version:
        return get_latest_version(self._folder)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, as on a retry after a failure."""
        last_batch_id = self.current().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._folder} is at batch {last_batch_id} but the stream is at {batch_id}; "
                "a new checkpoint needs a new output folder"
            )
        return batch_id == last_batch_id

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the result."""
        return self.read_parts(self.current().parts)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of a version."""
        if not parts:
            return empty(self._spark, self._schema)
        paths = [f"{escape_glob(str(self._folder))}/{part}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        keep_parts: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Overwrite the table with `rows`, retaining any current parts listed in `keep_parts`."""
        (self._folder / _VERSIONS_DIR).make_folder()
        version_number = self.current().number + 1
        part = f"v{version_number}-{uuid4().hex[:12]}"
        save(rows.select(self._schema.names), f"{self._folder}/{part}")
        version = Version(
            version_number, [*keep_parts, part], batch_id, notes, self._keys
        )
        manifest_path = f"{_VERSIONS_DIR}/{version_number:012d}.json"
        (self._folder / manifest_path).write_bytes(json.dumps(asdict(version)).encode())
        self._superseded_at |= dict.fromkeys(
            set(self._written) - set(keep_parts), time.monotonic()
        )
        self._written = [
            *(name for name in self._written if name in keep_parts),
            manifest_path,
            part,
        ]
        self.remove_superseded(self._grace)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, **notes: Any
    ) -> None:
        """Append `rows` without rewriting existing parts."""
        self.replace(rows, batch_id, self.current().parts, **notes)

    def remove_superseded(self, grace: timedelta) -> None:
        """Delete the files that this instance wrote and superseded at least `grace` ago."""
        for name, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= grace.total_seconds():
                (self._folder / name).remove()
                del self._superseded_at[name]


class KeyedTable(VersionedTable):
    """A versioned table with one row per key, including null keys.

    An upsert writes only the changed rows, which are merged on read. After `max_upserts` upserts
    the table is compacted into a single part, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        max_upserts: int = 16,
    ) -> None:
        super().__init__(spark, folder, schema)
        self._keys = keys
        self._max_upserts = max_upserts

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the latest row for each key, applying `key_filter` before any shuffle.

        All upserts are read and filtered in one scan, so the plan does not grow with their number.
        """
        parts = self.current().parts
        base = key_filter(self.read_parts(parts[:1]))
        if len(parts) < 2:
            return base
        # Parse the version that added each file from its parent directory, `v<number>-<id>`.
        version_prefix = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "-", 1
        )
        version_number = F.substring_index(version_prefix, "v", -1).cast("long")
        changes = key_filter(
            self.read_parts(parts[1:]).withColumn("_version", version_number)
        )
        if len(parts) > 2:
            changes = first_per_key(changes, self._keys, [F.desc("_version")])
        return merge_layers_by_key([base, changes.drop("_version")], self._keys)

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, **notes: Any
    ) -> None:
        """Insert `rows`, replacing stored rows with matching keys. Keys in `rows` must be unique."""
        if len(self.current().parts) > self._max_upserts:
            merged = merge_layers_by_key([self.read(), rows], self._keys)
            self.replace(merged.hint("rebalance"), batch_id, **notes)
        else:
            self.append(rows, batch_id, **notes)
