"""Payment graph structure: ring detection, community detection and PageRank."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_payment
from txmetrics.functions.money import sum_where
from txmetrics.functions.scores import HIGH
from txmetrics.operators.graphs import communities, connected_components, page_rank
from txmetrics.operators.joins import null_safe_join
from txmetrics.plans.alerts.scoring import load_scored_log
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load


def build_payment_edges(legs: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate `payments` and `amount` per payer `src` and payee `dst`, excluding self-loops."""
    return (
        legs.filter(is_payment())
        .groupBy(
            *group_cols,
            F.col("user_id").alias("src"),
            F.col("counterparty").alias("dst")
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )


def find_rings(scored_legs: DataFrame) -> DataFrame:
    """Assign accounts to rings, the connected components of the high-severity payment graph.

    `ring_id` is the ring's smallest account id; `ring_amount` sums its high-severity payments.
    """
    edges = materialize(
        build_payment_edges(scored_legs.filter(F.col("severity") == HIGH)), "links"
    )
    outgoing_totals = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("amount").alias("amount")
    )
    members = materialize(
        connected_components(edges).join(outgoing_totals, "node", "left"), "members"
    )
    ring_stats = members.groupBy("label").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("amount").alias("ring_amount"),
    )
    return null_safe_join(members, ring_stats, ["label"]).select(
        F.col("node").alias("account_id"), "ring_id", "ring_size", "ring_amount"
    )


def compute_pagerank(legs: DataFrame) -> DataFrame:
    """Compute each account's amount-weighted PageRank, in-degree and out-degree."""
    edges = materialize(build_payment_edges(legs), "links")
    endpoints = F.array(
        F.struct(F.col("src").alias("node"), F.lit(True).alias("pays")),
        F.struct(F.col("dst").alias("node"), F.lit(False).alias("pays")),
    )
    degrees = (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(
            F.count_if(~F.col("pays")).alias("payer_count"),
            F.count_if("pays").alias("payee_count"),
        )
    )
    ranks = page_rank(edges.withColumnRenamed("amount", "weight"))
    return ranks.join(degrees, "node").withColumnsRenamed(
        {"node": "account_id", "rank": "flow_rank"}
    )


def find_communities(legs: DataFrame) -> DataFrame:
    """Assign each account to a community and measure its outgoing cross-community payments.

    `community_id` is the community's smallest account id. Edges are weighted by log payment count,
    so that neither one large amount nor one standing order dominates.
    """
    edges = materialize(build_payment_edges(legs), "links")
    members = materialize(
        communities(edges.withColumn("weight", F.log1p("payments"))), "members"
    )
    community_stats = members.groupBy("label").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    labelled_edges = null_safe_join(edges, members.toDF("dst", "payee_label"), ["dst"])
    labelled_edges = null_safe_join(
        labelled_edges, members.toDF("src", "payer_label"), ["src"]
    )
    is_cross_community = F.col("payer_label") != F.col("payee_label")
    outgoing_totals = labelled_edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("payments").alias("payment_count"),
        F.sum("amount").alias("paid_amount"),
        sum_where(is_cross_community, "payments").alias("outside_count"),
        sum_where(is_cross_community).alias("outside_amount"),
    )
    return (
        null_safe_join(members, community_stats, ["label"])
        .join(outgoing_totals, "node", "left")
        .fillna(0)
        .withColumn("outside_share", F.try_divide("outside_amount", "paid_amount"))
        .withColumnRenamed("node", "account_id")
        .drop("label")
    )


def flagged_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts connected by high-severity transfers, for joint investigation."""
    return find_rings(load_scored_log(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the activity log's accounts by money flow using amount-weighted PageRank."""
    return compute_pagerank(load(spark, data_dir, "activity_log"))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts that mostly pay each other, to highlight cross-community payments."""
    return find_communities(load(spark, data_dir, "activity_log"))
