"""Multi-hop transfer analysis: cycle detection and fund tracing from confirmed fraud."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_payment
from txmetrics.functions.times import shift_time, time_bucket_index, utc_date
from txmetrics.operators.graphs import directed_triangles
from txmetrics.operators.joins import null_safe_join
from txmetrics.plans.network.structure import build_payment_edges
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load

_TRANSFER_KEY = ("user_id", "counterparty", "event_time")


def find_cycles(legs: DataFrame) -> DataFrame:
    """Find payment cycles a -> b -> c -> a per UTC date, where a has the smallest account ID.

    `circulated_amount` is the minimum daily amount across the three edges.
    """
    edges = build_payment_edges(legs, utc_date("event_time").alias("event_date"))
    cycle = [F.col("cycle")[i] for i in range(3)]
    account_a = F.least(*[edge["src"] for edge in cycle])
    account_b = F.coalesce(
        *[F.when(edge["src"] == account_a, edge["dst"]) for edge in cycle]
    )
    account_c = F.coalesce(
        *[F.when(edge["dst"] == account_a, edge["src"]) for edge in cycle]
    )
    return directed_triangles(edges, ["event_date"]).select(
        "event_date",
        account_a.alias("account_a"),
        account_b.alias("account_b"),
        account_c.alias("account_c"),
        F.least(*[edge["amount"] for edge in cycle]).alias("circulated_amount"),
        sum(edge["payments"] for edge in cycle).alias("tx_count"),
    )


def trace_downstream_transfers(
    legs: DataFrame,
    labels: DataFrame,
    max_hops: int = 5,
    max_gap: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return the transfers reachable from confirmed fraud, with the minimum `hops` to each.

    A transfer is a distinct (payer, payee, time). Fraudulent transfers have 0 hops. A next hop
    is a transfer made by the previous payee strictly later, and at most `max_gap` later.
    """
    payments = legs.filter(is_payment())
    transfers = materialize(payments.select(*_TRANSFER_KEY).distinct(), "moves")
    frontiers = [
        payments.join(labels.filter("is_fraud"), "tx_id", "left_semi").select(
            *_TRANSFER_KEY
        )
    ]
    for _ in range(max_hops):
        frontiers.append(
            materialize(_find_next_hops(transfers, frontiers[-1], max_gap), "trail")
        )
    hop_dfs = [df.withColumn("hops", F.lit(hops)) for hops, df in enumerate(frontiers)]
    return (
        reduce(DataFrame.unionByName, hop_dfs)
        .groupBy(*_TRANSFER_KEY)
        .agg(F.min("hops").alias("hops"))
    )


def _find_next_hops(
    transfers: DataFrame, incoming: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the transfers one hop downstream of `incoming`, avoiding a pairwise range join.

    With time buckets of length `max_gap`, an account's transfers in a bucket only need comparing
    with two incoming transfers: the first in that bucket and the last in the previous bucket.
    """
    event_time = F.col("event_time")
    bucket = time_bucket_index("event_time", max_gap)
    bucket_bounds = (
        incoming.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            F.col("counterparty").alias("user_id"),
            (bucket + F.col("ahead")).alias("slot"),
        )
        .agg(
            F.min(F.when(F.col("ahead") == 0, event_time)).alias("first_here"),
            F.max(F.when(F.col("ahead") == 1, event_time)).alias("last_before"),
        )
    )
    is_next_hop = (event_time > F.col("first_here")) | (
        event_time <= shift_time("last_before", max_gap)
    )
    bucketed = transfers.withColumn("slot", bucket)
    return null_safe_join(
        bucketed, bucket_bounds, ["user_id", "slot"], "left_semi", is_next_hop
    ).drop("slot")


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day payment cycles among three accounts, a pattern used to inflate turnover."""
    return find_cycles(load(spark, data_dir, "activity_log"))


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace where funds from confirmed fraud may have gone, up to five hops downstream."""
    log = load(spark, data_dir, "activity_log")
    return trace_downstream_transfers(log, load(spark, data_dir, "fraud_labels"))
