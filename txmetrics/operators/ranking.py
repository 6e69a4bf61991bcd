"""Top-k selection. Each task computes a local top-k first to minimise the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows sorted by `order`, numbered from 1 in `line_no`."""
    line_no = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(limit).select(line_no.alias("line_no"), "*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows per key sorted by `order`, numbered from 1 in `line_no`."""
    line_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.select(line_no.alias("line_no"), "*")
        .filter(F.col("line_no") <= limit)
        .withColumn("line_no", F.col("line_no").cast("long"))
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key when sorted by `order`."""
    return top_n_per_key(df, keys, order, 1).drop("line_no")


def get_max_timestamp(df: DataFrame, time_col: str) -> Column:
    """Return the maximum of a timestamp column, or null if `df` is empty.

    The value is computed eagerly and returned as a literal to allow predicate pushdown.
    """
    max_micros = df.agg(F.unix_micros(F.max(time_col))).first()[0]
    return F.timestamp_micros(F.lit(max_micros).cast("long"))
