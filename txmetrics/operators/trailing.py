"""Per-key sums over trailing time windows.

Non-skewed keys use running sums, which sort a whole key in one task. Hot keys are summed in time
chunks instead. Both strategies are linear in the rows per key, whereas Spark recomputes a bounded
window frame for every row. Neither subtracts floating-point amounts, so a very large value causes
no precision loss outside the windows that contain it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from txmetrics.functions.times import DAY, HOUR, MINUTE, floor_div, to_micros
from txmetrics.operators.joins import null_safe_join
from txmetrics.operators.skew import isolate_hot_keys
from txmetrics.session import compute_task_count

# Keys with more rows than this are treated as hot.
_HOT_KEY_THRESHOLD = 50_000

# Target values (rows * sums) per task. A task holds about one sorted copy of its rows per sum.
_VALUES_PER_TASK = 500_000


@dataclass(frozen=True, eq=False)
class TrailingSum:
    """A sum of `value` over the trailing window `[time - span, time)` of each row.

    Without a `span`, the lookback is unbounded. Rows with the same timestamp, including the
    current row, are counted only if `inclusive` is set.
    """

    value: Column
    span: timedelta | None = None
    inclusive: bool = False


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, TrailingSum],
    quiet_rows: int = _HOT_KEY_THRESHOLD,
    max_chunk: timedelta | None = None,
) -> DataFrame:
    """Add a per-key trailing sum column for each of `sums`. Empty windows sum to 0.

    Keys with more than `quiet_rows` rows are distributed across tasks in time chunks of up to
    `max_chunk`, which by default is derived from the longest span.
    """
    max_span = max(spec.span or timedelta(0) for spec in sums.values())
    if max_chunk is None:
        # Smaller chunks distribute a key better, but a span should cover at most a few hundred.
        max_chunk = 10 * MINUTE if max_span <= 5 * DAY else 3 * HOUR
    tasks = compute_task_count(
        rows.sparkSession, rows.count() * len(sums), _VALUES_PER_TASK
    )
    summed = isolate_hot_keys(
        rows.withColumn("_at", F.unix_micros(time_col)),
        keys,
        quiet_rows,
        quiet=lambda df: _sum_by_window_frames(
            df.repartition(tasks, *keys), keys, sums
        ),
        busy=partial(
            _sum_by_chunks, keys=keys, sums=sums, max_chunk=max_chunk, tasks=tasks
        ),
    )
    return summed.drop("_at")


def _sum_by_window_frames(
    rows: DataFrame, keys: Sequence[str], sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums using cumulative window frames.

    Integer sums are differences of running sums. For other types, time is split into blocks of one
    span. The result is a prefix sum of the current block plus a suffix sum of the previous block,
    starting at the earliest row in the window.
    """
    start = Window.unboundedPreceding
    key_window = Window.partitionBy(*keys)
    value_schema = rows.select([spec.value for spec in sums.values()]).schema
    suffix_sums, totals = {}, {}
    for (name, spec), field in zip(sums.items(), value_schema, strict=True):
        sum_expr, end = F.sum(spec.value), 0 if spec.inclusive else -1
        span = to_micros(spec.span or timedelta(0))
        if not span or isinstance(field.dataType, IntegralType):
            running_sum, expired_sum = (
                _null_safe_sum(
                    sum_expr.over(key_window.orderBy("_at").rangeBetween(start, bound))
                )
                for bound in (end, -span - 1)
            )
            totals[name] = running_sum - expired_sum if span else running_sum
            continue
        block = floor_div(F.col("_at"), span)
        block_window = Window.partitionBy(*keys, block)
        suffix_sum = sum_expr.over(
            block_window.orderBy(F.desc("_at")).rangeBetween(start, 0)
        )
        suffix_sums[f"_{name}"] = F.struct(
            block.alias("block"), suffix_sum.alias("sum")
        )
        earliest = F.last(f"_{name}").over(
            key_window.orderBy(F.desc("_at")).rangeBetween(start, span)
        )
        prefix_sum = sum_expr.over(block_window.orderBy("_at").rangeBetween(start, end))
        totals[name] = _null_safe_sum(
            prefix_sum, F.when(earliest["block"] < block, earliest["sum"])
        )
    return rows.withColumns(suffix_sums).withColumns(totals).drop(*suffix_sums)


def _sum_by_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, TrailingSum],
    max_chunk: timedelta,
    tasks: int,
) -> DataFrame:
    """Compute trailing sums per distinct timestamp to collapse duplicates, then join back to `rows`.

    The chunk width divides every span, so a window consists of a suffix of its first chunk, zero or
    more full chunks, and a prefix of the current chunk. The first two are carried into the current
    chunk as extra rows, each placed at the last timestamp it contributes to.
    """
    spans = {name: to_micros(spec.span) for name, spec in sums.items() if spec.span}
    chunk_width = math.gcd(to_micros(max_chunk), *spans.values())
    timestamp_sums = rows.groupBy(*keys, "_at").agg(
        *[F.sum(spec.value).alias(name) for name, spec in sums.items()]
    )
    entries = _add_expiry_rows(timestamp_sums, keys, list(sums), spans).unionByName(
        _sum_full_chunks(timestamp_sums, keys, list(sums), spans, chunk_width)
    )

    chunk_window = Window.partitionBy(*keys, "_chunk")
    suffix_window = chunk_window.orderBy(F.desc("_at"), "_own").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carry_in = {
        f"_{name}": F.sum(F.when(~F.col("_own"), F.col(name))).over(suffix_window)
        for name in sums
    }

    def build_total(name: str) -> Column:
        end = 0 if sums[name].inclusive else -1
        prefix_window = chunk_window.orderBy("_at").rowsBetween(
            Window.unboundedPreceding, end
        )
        return _null_safe_sum(F.col(f"_{name}"), F.sum(name).over(prefix_window)).alias(
            name
        )

    totals = (
        entries.withColumn("_chunk", floor_div(F.col("_at"), chunk_width))
        .repartition(tasks, *keys, "_chunk")
        .withColumns(carry_in)
        .filter("_own")
        .select(*keys, "_at", *map(build_total, sums))
    )
    # Spark can split heavily duplicated join keys across tasks in a sort-merge join, but not once
    # it has shuffled them and then switched to a broadcast join.
    return null_safe_join(rows, totals.hint("merge"), [*keys, "_at"])


def _add_expiry_rows(
    timestamp_sums: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    spans: Mapping[str, int],
) -> DataFrame:
    """Emit each timestamp's `_own` row, plus a copy per span at the last time it is in the window."""

    def build_entry(offset: int) -> Column:
        values = [
            F.when(F.lit(offset in (0, spans.get(n))), F.col(n)).alias(n) for n in names
        ]
        timestamp = F.col("_at") + offset
        return F.struct(
            timestamp.alias("_at"), F.lit(offset == 0).alias("_own"), *values
        )

    return timestamp_sums.select(
        *keys, F.inline(F.array(*map(build_entry, sorted({0, *spans.values()}))))
    )


def _sum_full_chunks(
    timestamp_sums: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    spans: Mapping[str, int],
    chunk_width: int,
) -> DataFrame:
    """Emit a row at the end of each chunk that sums the earlier chunks inside all its rows' windows."""
    time_window = Window.partitionBy(*keys).orderBy("_chunk")

    def sum_preceding(name: str) -> Column:
        start = (
            1 - spans[name] // chunk_width
            if name in spans
            else Window.unboundedPreceding
        )
        total = (
            F.sum(name).over(time_window.rangeBetween(start, -1))
            if start
            else F.lit(None)
        )
        return total.alias(name)

    chunk_end = (F.col("_chunk") + 1) * chunk_width - 1
    return (
        timestamp_sums.groupBy(
            *keys, floor_div(F.col("_at"), chunk_width).alias("_chunk")
        )
        .agg(*[F.sum(name).alias(name) for name in names])
        .select(
            *keys,
            chunk_end.alias("_at"),
            F.lit(False).alias("_own"),
            *map(sum_preceding, names),
        )
        .dropna(how="all", subset=names)
    )


def _null_safe_sum(*columns: Column) -> Column:
    return sum(F.coalesce(column, F.lit(0)) for column in columns)
