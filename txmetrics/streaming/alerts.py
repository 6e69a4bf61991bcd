"""Streaming alerts on transfer legs, scored against stored or running averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txmetrics.functions.scores import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    is_flagged,
    score,
    severity,
)
from txmetrics.operators.joins import make_key_filter, null_safe_join
from txmetrics.operators.trailing import TrailingSum, with_trailing_sums
from txmetrics.plans.alerts.scoring import add_score_and_severity, get_latest_averages
from txmetrics.plans.ingest.parsing import parse_message_legs
from txmetrics.schemas import (
    ALERTS_SCHEMA,
    DOUBLE,
    STRING,
    TIMESTAMP,
    USER_KEY,
    LONG,
    build_schema,
)
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load
from txmetrics.sources.topics import stream_topic_as_single_batch
from txmetrics.sources.versioned import KeyedTable
from txmetrics.streaming.replay import replay_in_time_order, replay_settings
from txmetrics.streaming.sinks import (
    StreamSettings,
    cached,
    await_termination,
    read_output,
    start_foreach_batch,
    write_batch,
)

ALERTS_OUTPUT = "alerts"
RUNNING_ALERTS_OUTPUT = "running_alerts"
RUNNING_ALERTS_SCHEMA = build_schema(
    user_id=STRING,
    direction=STRING,
    amount=DOUBLE,
    tx_id=STRING,
    ingested_at=TIMESTAMP,
    running_count=LONG,
    running_avg=DOUBLE,
    score=DOUBLE,
    severity=STRING,
)
_TOTALS_SCHEMA = build_schema(
    user_id=STRING, direction=STRING, earlier_count=LONG, earlier_total=DOUBLE
)


def start_baseline_alerts(
    legs: DataFrame,
    snapshots: DataFrame,
    settings: StreamSettings,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Start a stateless query that appends legs flagged against the user's latest stored average.

    The averages are materialized once at query start rather than for every micro-batch.
    """
    baselines = materialize(get_latest_averages(snapshots), "baselines")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_baselines = make_key_filter(batch, USER_KEY)(baselines)
            alerts = add_score_and_severity(
                null_safe_join(batch, batch_baselines, USER_KEY), thresholds
            ).filter(is_flagged())
            write_batch(
                alerts.select(ALERTS_SCHEMA.names),
                settings.output(ALERTS_OUTPUT),
                batch_id,
            )

    projected_legs = legs.select(
        [name for name in legs.columns if name in ALERTS_SCHEMA.names]
    )
    return start_foreach_batch(projected_legs, settings, ALERTS_OUTPUT, process_batch)


def start_running_alerts(
    log: DataFrame,
    settings: StreamSettings,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Start a query that appends log rows flagged against their key's running average.

    Rows must arrive in `ingested_at` order, with equal timestamps in the same micro-batch. Totals
    are stored between batches in a table rather than in per-key state, because a stateful function
    would process all rows of a hot key in one task.
    """
    totals_dir = f"{settings.checkpoint(RUNNING_ALERTS_OUTPUT)}/totals"
    totals = KeyedTable(log.sparkSession, totals_dir, _TOTALS_SCHEMA, USER_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if totals.holds_batch(batch_id):
            return
        with cached(batch), cached(
            totals.read(make_key_filter(batch, USER_KEY))
        ) as prior_totals:
            alerts = _score_against_running_average(
                batch, prior_totals, thresholds
            ).filter(is_flagged())
            # Commit the totals last, so that a failed batch is retried from the prior totals.
            write_batch(alerts, settings.output(RUNNING_ALERTS_OUTPUT), batch_id)
            batch_totals = batch.groupBy(*USER_KEY).agg(
                F.count("*").alias("running_count"),
                F.sum("amount").alias("running_total"),
            )
            totals.upsert(
                _add_prior_totals(batch_totals, prior_totals).toDF(
                    *_TOTALS_SCHEMA.names
                ),
                batch_id,
            )

    projected_log = log.select(*USER_KEY, "amount", "tx_id", "ingested_at")
    return start_foreach_batch(
        projected_log, settings, RUNNING_ALERTS_OUTPUT, process_batch
    )


def _score_against_running_average(
    batch: DataFrame, prior_totals: DataFrame, thresholds: Thresholds
) -> DataFrame:
    running_sums = {
        "running_count": TrailingSum(F.lit(1), inclusive=True),
        "running_total": TrailingSum(F.col("amount"), inclusive=True),
    }
    return (
        _add_prior_totals(
            with_trailing_sums(batch, USER_KEY, "ingested_at", running_sums),
            prior_totals,
        )
        .withColumn("running_avg", F.col("running_total") / F.col("running_count"))
        .withColumn("score", score(F.col("amount"), F.col("running_avg")))
        .withColumn("severity", severity(F.col("score"), thresholds))
        .select(RUNNING_ALERTS_SCHEMA.names)
    )


def _add_prior_totals(batch_totals: DataFrame, prior_totals: DataFrame) -> DataFrame:
    sums = {
        f"running_{name}": F.col(f"running_{name}")
        + F.coalesce(f"earlier_{name}", F.lit(0))
        for name in ("count", "total")
    }
    return (
        null_safe_join(batch_totals, prior_totals, USER_KEY)
        .withColumns(sums)
        .select(batch_totals.columns)
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived topic and return the alerts raised against the stored baselines."""
    settings = replay_settings(spark)
    legs = parse_message_legs(stream_topic_as_single_batch(spark, data_dir))
    await_termination(
        start_baseline_alerts(
            legs, load(spark, data_dir, "lifetime_snapshots"), settings
        )
    )
    return read_output(spark, settings.output(ALERTS_OUTPUT), ALERTS_SCHEMA)


def stream_running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the activity log and return the alerts that a live dashboard would have shown."""
    settings = replay_settings(spark)
    replay = replay_in_time_order(load(spark, data_dir, "activity_log"), "ingested_at")
    replay.run(lambda log: start_running_alerts(log, settings))
    return read_output(
        spark, settings.output(RUNNING_ALERTS_OUTPUT), RUNNING_ALERTS_SCHEMA
    )
