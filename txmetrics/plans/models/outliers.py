"""Unsupervised outlier scoring for transfers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_sent
from txmetrics.functions.times import utc_hour
from txmetrics.operators.joins import null_safe_join
from txmetrics.plans.models.habits import Habits, amount_excess
from txmetrics.schemas import TRANSFER_COLUMNS
from txmetrics.sources.scratch import materialize, new_scratch_path
from txmetrics.sources.tables import load


def score_outliers(activity_log: DataFrame) -> DataFrame:
    """Return each sent leg with an `outlier_score` for how unlikely it is given the rest of the log.

    The score is the sum of the negative log-likelihoods of:

    - the amount, modelled with an exponential tail above the sender's mean log amount;
    - the hour of day, based on that hour's share of all transfers;
    - the payee, whose likelihood grows with payments from this sender and from all senders.
    """
    sent_legs = activity_log.filter(is_sent()).select(*TRANSFER_COLUMNS)
    habits = Habits.learn(
        sent_legs, new_scratch_path(activity_log.sparkSession, "habits")
    )
    payee_counts = habits.pairs.groupBy("counterparty").agg(
        F.sum("pair_count").alias("payee_count")
    )
    features = null_safe_join(
        habits.describe(sent_legs, were_learned=True), payee_counts, ["counterparty"]
    )
    features = features.withColumns(
        {
            "hour": utc_hour("event_time"),
            "excess": F.greatest(amount_excess(), F.lit(0.0)),
        }
    )
    features = materialize(features, "transfers")

    hourly_totals = features.groupBy("hour").agg(
        F.count("*").alias("transfers"), F.sum("excess").alias("excess")
    )
    total_transfers = F.sum("transfers").over(Window.partitionBy())
    # About half of all amounts exceed the sender's mean, so the tail mean is twice the mean excess.
    # The floor stops a one-cent difference from blowing up the score when amounts are constant.
    tail_mean = 2 * F.sum("excess").over(Window.partitionBy()) / total_transfers
    model_params = hourly_totals.select(
        "hour",
        (F.col("transfers") / total_transfers).alias("hour_share"),
        F.greatest(tail_mean, F.lit(0.05)).alias("tail_mean"),
        total_transfers.alias("all_transfers"),
    )

    payee_share = (F.col("payee_count") - 1) / F.col("all_transfers")
    expected_pair_count = F.col("sender_count") * payee_share
    payee_affinity = F.col("pair_count") + expected_pair_count
    outlier_score = (
        F.col("excess") / F.col("tail_mean")
        - F.log("hour_share")
        - F.log((payee_affinity + 0.5) / (payee_affinity + 2))
    )
    # At most 24 rows are broadcast.
    return features.join(F.broadcast(model_params), "hour").select(
        *TRANSFER_COLUMNS, outlier_score.alias("outlier_score")
    )


def unsupervised_transfer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each logged transfer to detect new fraud patterns."""
    return score_outliers(load(spark, data_dir, "activity_log"))
