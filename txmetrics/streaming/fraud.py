"""Score incoming transfers with a saved fraud model."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txmetrics.functions.legs import is_sent
from txmetrics.plans.models.fraud import TRAINING_CUTOFF, fit_model, predict_fraud
from txmetrics.plans.models.habits import Habits
from txmetrics.schemas import (
    ACTIVITY_LOG_SCHEMA,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from txmetrics.sources.scratch import materialize, new_scratch_path
from txmetrics.sources.tables import load, table_path
from txmetrics.sources.topics import stream_parquet
from txmetrics.streaming.replay import replay_settings
from txmetrics.streaming.sinks import (
    StreamSettings,
    cached,
    await_termination,
    read_output,
    start_foreach_batch,
    write_batch,
)

FRAUD_SCORES_OUTPUT = "fraud_scores"
FRAUD_SCORES_SCHEMA = build_schema(
    user_id=STRING,
    counterparty=STRING,
    amount=DOUBLE,
    event_time=TIMESTAMP,
    tx_id=STRING,
    fraud_probability=DOUBLE,
)


def train_scorer(history: DataFrame, labels: DataFrame, model_dir: str) -> None:
    """Fit user profiles and a fraud model on the sent legs in `history`; save both to `model_dir`."""
    sent_legs = history.filter(is_sent())
    profiles = Habits.learn(sent_legs, f"{model_dir}/habits")
    examples = profiles.describe(sent_legs.join(labels, "tx_id"), were_learned=True)
    fit_model(materialize(examples, "examples")).save(f"{model_dir}/model")


def start_fraud_scoring(
    legs: DataFrame, model_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Append a fraud probability for each sent leg, using the `train_scorer` output in `model_dir`.

    The profiles and model are static, so a leg's probability does not depend on when it arrives.
    """
    profiles = Habits.load(legs.sparkSession, f"{model_dir}/habits")
    model = LogisticRegressionModel.load(f"{model_dir}/model")

    def process_batch(sent_legs: DataFrame, batch_id: int) -> None:
        with cached(sent_legs):
            scores = predict_fraud(model, profiles.of(sent_legs).describe(sent_legs))
            output_path = settings.output(FRAUD_SCORES_OUTPUT)
            write_batch(scores.select(FRAUD_SCORES_SCHEMA.names), output_path, batch_id)

    return start_foreach_batch(
        legs.filter(is_sent()), settings, FRAUD_SCORES_OUTPUT, process_batch
    )


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on log rows ingested before `cutoff` and score the remaining rows as a stream."""
    is_before_cutoff = F.col("ingested_at") < cutoff
    model_dir = new_scratch_path(spark, "scorer")
    history = load(spark, data_dir, "activity_log").filter(is_before_cutoff)
    train_scorer(history, load(spark, data_dir, "fraud_labels"), model_dir)

    settings = replay_settings(spark)
    log = stream_parquet(
        spark, table_path(data_dir, "activity_log"), ACTIVITY_LOG_SCHEMA
    )
    await_termination(
        start_fraud_scoring(log.filter(~is_before_cutoff), model_dir, settings)
    )
    return read_output(spark, settings.output(FRAUD_SCORES_OUTPUT), FRAUD_SCORES_SCHEMA)
