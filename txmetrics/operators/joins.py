"""Many-to-one lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.functions.times import floor_div
from txmetrics.sources.scratch import materialize

# Maximum number of distinct batch keys to broadcast.
MAX_BROADCAST_KEYS = 100_000

# Number of hash buckets in `split_by_range`, which caps the rows it broadcasts.
_RANGE_BUCKETS = 2**19


def null_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `df` to `lookup` using null-safe equality on `keys`, plus `condition` if given.

    No broadcast is forced: Spark broadcasts the lookup table only if its size is under the
    threshold. Otherwise each side gets its own shuffle, because null-safe keys never match an
    aggregate's partitioning. That plan shape lets adaptive query execution (AQE) split a hot
    key's rows across tasks.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    on = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if condition is not None:
        on &= condition
    return df.join(lookup.withColumnsRenamed(aliases), on, how).drop(*aliases.values())


def get_batch_keys(
    batch: DataFrame, keys: Sequence[str], max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the batch's distinct `keys`, with a broadcast hint if there are at most `max_keys`."""
    distinct_keys = batch.select(*keys).distinct()
    collected_keys = distinct_keys.limit(max_keys + 1).toArrow()
    if collected_keys.num_rows > max_keys:
        return distinct_keys
    return F.broadcast(batch.sparkSession.createDataFrame(collected_keys))


def make_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join filter on the batch's `keys`. Small key sets avoid a shuffle."""
    batch_keys = get_batch_keys(batch, keys)
    return lambda df: null_safe_join(df, batch_keys, keys, "left_semi")


def split_by_range(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], position: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `position` may be in a range for their key, and all other rows.

    `ranges` has the `keys`, `first` and `last` columns. `df` is not shuffled: keys are hashed into
    a fixed number of buckets, and each bucket's min/max bounds are broadcast. Hash collisions only
    add false positives to the first result.
    """
    bucket = F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(_RANGE_BUCKETS))
    bounds = ranges.groupBy(bucket.alias("_bucket")).agg(
        F.min("first").alias("_first"), F.max("last").alias("_last")
    )
    in_range = F.coalesce(
        position.between(F.col("_first"), F.col("_last")), F.lit(True)
    )
    on = (bucket == F.col("_bucket")) & in_range
    bounds = F.broadcast(bounds)
    return df.join(bounds, on, "left_semi"), df.join(bounds, on, "left_anti")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    valid_from: str,
    value: str,
    series: Sequence[str] = (),
    changes_per_slot: int = 128,
) -> DataFrame:
    """Add the `value` in effect for each row's key at `row_time`, along with its `valid_from`.

    Ties on `valid_from` resolve to the greatest value. Rows that precede their key's history get
    nulls. If `series` names columns that distinguish multiple histories per key, each row is
    repeated for every series that has started.

    `df` is read once and never grouped by key: each row is joined to its validity interval. Long
    histories are split into slots of `changes_per_slot` changes, which caps the intervals compared
    per row and series. A row's slot is found by a recursive as-of join on the slot start times.
    """
    # Materialize the intervals so the planner knows their size before it shuffles `df`.
    intervals = materialize(
        _build_validity_intervals(
            history, keys, series, valid_from, value, changes_per_slot
        ),
        "spans",
    )
    start_col = f"_{valid_from}_start"
    slot_col = f"_{value}_slot"
    slot_starts = (
        intervals.filter("_opens_slot")
        .select(*keys, valid_from, "_slot")
        .toDF(*keys, start_col, slot_col)
    )
    if slot_starts.isEmpty():
        slotted = df.withColumn("_slot", F.lit(0))
    else:
        slotted = as_of_join(
            df,
            slot_starts,
            keys,
            row_time=row_time,
            valid_from=start_col,
            value=slot_col,
            changes_per_slot=changes_per_slot,
        ).select(*df.columns, F.coalesce(slot_col, F.lit(0)).alias("_slot"))

    time, valid_to = F.col(row_time), F.col("_until")
    in_interval = (time >= F.col(valid_from)) & (valid_to.isNull() | (time < valid_to))
    return null_safe_join(
        slotted, intervals, [*keys, "_slot"], "left", in_interval
    ).select(*df.columns, *series, valid_from, value)


def _build_validity_intervals(
    history: DataFrame,
    keys: Sequence[str],
    series: Sequence[str],
    valid_from: str,
    value: str,
    changes_per_slot: int,
) -> DataFrame:
    """Return each value with its exclusive end time `_until`, once per `_slot` it overlaps."""
    if changes_per_slot < 2:
        raise ValueError("a slot must hold at least two changes")
    key_window = Window.partitionBy(*keys)
    series_window = Window.partitionBy(*keys, *series).orderBy(valid_from)
    rank = F.col("_rank")
    last_rank = F.coalesce(
        F.lead(rank).over(series_window) - 1, F.max(rank).over(key_window)
    )
    slot_bounds = [
        floor_div(F.col(name), changes_per_slot) for name in ("_rank", "_last_rank")
    ]
    return (
        history.filter(F.col(valid_from).isNotNull())
        .groupBy(*keys, *series, valid_from)
        .agg(F.max(value).alias(value))
        .withColumn("_rank", F.dense_rank().over(key_window.orderBy(valid_from)) - 1)
        .withColumns(
            {"_until": F.lead(valid_from).over(series_window), "_last_rank": last_rank}
        )
        .withColumn("_slot", F.explode(F.sequence(*slot_bounds)))
        .withColumn(
            "_opens_slot", (rank > 0) & (rank == F.col("_slot") * changes_per_slot)
        )
        .drop("_rank", "_last_rank")
    )
