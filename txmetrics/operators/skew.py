"""Skew handling: route hot keys to a separate plan so that other keys can use a simple one."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.operators.joins import null_safe_join

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of hot keys to broadcast.
MAX_HOT_KEYS = 100_000


def isolate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_key_threshold: int,
    quiet: Transform,
    busy: Transform,
    max_busy_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Apply `busy` to keys with more than `hot_key_threshold` rows, and `quiet` to the rest.

    Both transforms must give the same result. `quiet` may process all of a key's rows in one task,
    while `busy` must distribute them. If there are too many hot keys to broadcast, `busy` is
    applied to all rows.

    Keys are counted eagerly, so `df` should be cheap to read more than once.
    """
    hot_key_counts = (
        df.groupBy(*keys).count().filter(F.col("count") > hot_key_threshold)
    )
    collected_keys = hot_key_counts.drop("count").limit(max_busy_keys + 1).toArrow()
    if collected_keys.num_rows == 0:
        return quiet(df)
    if collected_keys.num_rows > max_busy_keys:
        return busy(df)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(collected_keys))
    return quiet(null_safe_join(df, hot_keys, keys, "left_anti")).unionByName(
        busy(null_safe_join(df, hot_keys, keys, "left_semi"))
    )
