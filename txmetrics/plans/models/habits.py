"""Sender and payee history features for the fraud models.

Three columns summarise the history that a transfer is compared with: `sender_count` is the
sender's transfer count, `sender_log_total` is the sum of ln(1 + amount) over those transfers, and
`is_new_payee` is true if none of them went to this payee.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.operators.joins import make_key_filter, null_safe_join
from txmetrics.operators.trailing import TrailingSum, with_trailing_sums
from txmetrics.schemas import DOUBLE, STRING, LONG, build_schema
from txmetrics.sources.tables import save, write_and_read_back

_PAIR_KEY = ("user_id", "counterparty")
_PAIR_STATS_SCHEMA = build_schema(user_id=STRING, counterparty=STRING, pair_count=LONG)
_SENDER_STATS_SCHEMA = build_schema(
    user_id=STRING, sender_count=LONG, sender_log_total=DOUBLE
)


@dataclass(frozen=True)
class Habits:
    """Stored aggregates of historical transfers, per sender-payee pair and per sender."""

    pairs: DataFrame
    senders: DataFrame

    @classmethod
    def learn(cls, sent_legs: DataFrame, path: str) -> "Habits":
        """Aggregate the sent legs in a single scan and write the results under `path`."""
        pair_totals = sent_legs.groupBy(*_PAIR_KEY).agg(
            F.count("*").alias("pair_count"), F.sum(log_amount()).alias("log_total")
        )
        pairs = write_and_read_back(pair_totals, f"{path}/pairs")
        senders = pairs.groupBy("user_id").agg(
            F.sum("pair_count").alias("sender_count"),
            F.sum("log_total").alias("sender_log_total"),
        )
        save(senders, f"{path}/senders")
        return cls.load(sent_legs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Habits":
        return cls(
            pairs=spark.read.schema(_PAIR_STATS_SCHEMA).parquet(f"{path}/pairs"),
            senders=spark.read.schema(_SENDER_STATS_SCHEMA).parquet(f"{path}/senders"),
        )

    def of(self, sent_legs: DataFrame) -> "Habits":
        """Filter the aggregates to the keys in a small batch, to avoid shuffling unrelated rows."""
        filter_pairs = make_key_filter(sent_legs, _PAIR_KEY)
        filter_senders = make_key_filter(sent_legs, ["user_id"])
        return Habits(filter_pairs(self.pairs), filter_senders(self.senders))

    def describe(self, sent_legs: DataFrame, were_learned: bool = False) -> DataFrame:
        """Add the history features and `pair_count` from the stored aggregates.

        Set `were_learned` if the aggregates already include these transfers, so that each
        transfer's own contribution is subtracted (leave-one-out).
        """
        contributions = {**_sender_contributions(), "pair_count": F.lit(1)}
        totals = {
            name: (
                F.col(name) - contribution
                if were_learned
                else F.coalesce(name, F.lit(0))
            )
            for name, contribution in contributions.items()
        }
        return (
            null_safe_join(
                null_safe_join(sent_legs, self.pairs, _PAIR_KEY),
                self.senders,
                ["user_id"],
            )
            .withColumns(totals)
            .withColumn("is_new_payee", F.col("pair_count") == 0)
        )


def add_history_features(sent_legs: DataFrame) -> DataFrame:
    """Add history features from strictly earlier transfers only, to prevent data leakage."""
    trailing_sums = {
        name: TrailingSum(contribution)
        for name, contribution in _sender_contributions().items()
    }
    first_payments = sent_legs.groupBy(*_PAIR_KEY).agg(
        F.min("event_time").alias("first_paid")
    )
    return (
        null_safe_join(
            with_trailing_sums(sent_legs, ["user_id"], "event_time", trailing_sums),
            first_payments,
            _PAIR_KEY,
        )
        .withColumn("is_new_payee", F.col("event_time") == F.col("first_paid"))
        .drop("first_paid")
    )


def log_amount() -> Column:
    return F.log1p("amount")


def amount_excess() -> Column:
    """Return the log amount minus the sender's mean log amount. Requires the history features.

    The mean includes the current transfer, so a short history shrinks the result towards 0.
    """
    return log_amount() - (F.col("sender_log_total") + log_amount()) / (
        F.col("sender_count") + 1
    )


def _sender_contributions() -> dict[str, Column]:
    """Return one transfer's contribution to each sender aggregate."""
    return {"sender_count": F.lit(1), "sender_log_total": log_amount()}
