"""Running sums per key, without sorting all of a key's rows in a single task.

Each key's rows are split into consecutive chunks. Each chunk is summed independently, with one
extra carry-in row holding the total of the preceding chunks. Only the chunk totals are shuffled
to a single partition per key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.operators.ranking import SortOrder
from txmetrics.sources.scratch import materialize


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, Column],
    chunk: Column | None = None,
) -> DataFrame:
    """Add a per-key running total for each of `sums`, in `order` and including the current row.

    `order` must be unique within a key. `chunk` must be non-decreasing in that order, and should
    give a bounded number of rows per key and chunk. Without `chunk`, the rows are range-partitioned
    and eagerly materialized, which gives evenly sized chunks regardless of skew.
    """
    if chunk is None:
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_chunk", F.spark_partition_id()
        )
        # Range bounds are sampled, so materialize to give both passes below the same chunks.
        chunked = materialize(partitioned, "chunks")
    else:
        chunked = df.withColumn("_chunk", chunk)
    addends = chunked.withColumns({**sums, "_own": F.lit(True)})

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        addends.groupBy(*keys, "_chunk")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .withColumns({name: F.sum(name).over(preceding_window) for name in sums})
        .dropna(how="all", subset=list(sums))
        .withColumn("_own", F.lit(False))
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        addends.unionByName(carry_in, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in sums})
        .filter("_own")
        .drop("_chunk", "_own")
    )
