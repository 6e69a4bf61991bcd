"""A logistic regression fraud classifier trained on analyst labels."""

import logging
import math
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.legs import is_sent
from txmetrics.functions.times import utc_hour
from txmetrics.operators.ranking import first_per_key
from txmetrics.plans.models.habits import (
    amount_excess,
    add_history_features,
    log_amount,
)
from txmetrics.sources.scratch import materialize, new_scratch_path
from txmetrics.sources.tables import load, write_and_read_back

logger = logging.getLogger(__name__)

# Models are trained on events before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def build_fraud_features() -> list[Column]:
    """Build the model's feature expressions. Requires the three history features from `habits`."""
    excess = amount_excess()
    is_new_payee = F.col("is_new_payee").cast("double")
    hour_angle = utc_hour("event_time") * (2 * math.pi / 24)
    return [
        log_amount(),
        excess,
        # Hinge features let a linear model ignore modest amounts and rise steeply above them.
        F.greatest(excess - 0.5, F.lit(0.0)),
        F.greatest(excess - 1.25, F.lit(0.0)),
        (F.col("amount") % 10 == 0).cast("double"),
        is_new_payee,
        is_new_payee * excess,
        F.log1p("sender_count"),
        *[
            trig_fn(hour_angle * harmonic)
            for harmonic in (1, 2, 3)
            for trig_fn in (F.sin, F.cos)
        ],
    ]


def fit_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on transfers with history features and an `is_fraud` label.

    One low-weight example with all-zero features is added per class as a prior. This keeps the
    model defined when the training set is empty or contains only one class.
    """
    feature_exprs = build_fraud_features()
    examples = labelled.select(
        F.array(*feature_exprs).alias("signals"),
        F.col("is_fraud").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    prior = labelled.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(feature_exprs)),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    training_set = examples.union(prior).withColumn(
        "features", array_to_vector("signals")
    )
    model = LogisticRegression(weightCol="weight", regParam=0.003, tol=1e-5).fit(
        training_set
    )
    # Save and reload the model to drop its training summary. The summary references the
    # SparkSession, which cannot be serialised for tasks once it has observed a query's metrics.
    model_path = new_scratch_path(labelled.sparkSession, "model")
    model.save(model_path)
    return LogisticRegressionModel.load(model_path)


def predict_fraud(model: LogisticRegressionModel, transfers: DataFrame) -> DataFrame:
    """Add `fraud_probability` to transfers with history features. Supports streaming input."""
    features = transfers.withColumn(
        "features", array_to_vector(F.array(*build_fraud_features()))
    )
    probability = vector_to_array("probability")[1].alias("fraud_probability")
    return model.transform(features).select(*transfers.columns, probability)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for `fraud_probability` against `is_fraud`.

    The area under the ROC curve is null unless both classes are present.
    """
    label = F.col("label")
    labelled = predictions.withColumn("label", F.col("is_fraud").cast("double"))
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability"
    ).evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("transfers"),
        F.count_if(label == 1).alias("fraudulent"),
        F.when(F.min(label) < F.max(label), roc_auc).alias("roc_area"),
        F.avg((F.col("fraud_probability") - label) ** 2).alias("brier_score"),
    )


def classify_transfers(
    activity_log: DataFrame,
    labels: DataFrame,
    output_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on labelled transfers before `cutoff` and predict a fraud probability per `tx_id`.

    Features use only a transfer's earliest sent leg and the legs before it. The model is saved as
    `model` in `output_dir`, and its test metrics (labels from `cutoff` onwards) as `quality`.
    """
    sent_legs = activity_log.filter(is_sent()).select(
        "tx_id", "event_time", "user_id", "counterparty", "amount"
    )
    legs_with_tx_id = add_history_features(sent_legs).filter(F.col("tx_id").isNotNull())
    data_split = (
        F.when(F.col("is_fraud").isNull(), "unlabelled")
        .when(F.col("event_time") < cutoff, "train")
        .otherwise("test")
    )
    earliest_legs = first_per_key(legs_with_tx_id, ["tx_id"], sent_legs.columns[1:])
    transfers = materialize(
        earliest_legs.join(labels, "tx_id", "left").withColumn(
            "data_split", data_split
        ),
        "transfers",
    )

    model = fit_model(transfers.filter(F.col("data_split") == "train"))
    model.save(f"{output_dir}/model")
    predictions = predict_fraud(model, transfers).select(
        "tx_id", "event_time", "is_fraud", "data_split", "fraud_probability"
    )
    test_metrics = evaluate_predictions(
        predictions.filter(F.col("data_split") == "test")
    )
    logger.info(
        "quality on the test split: %s",
        write_and_read_back(test_metrics, f"{output_dir}/quality").first(),
    )
    return predictions


def fraud_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fraud classifier on labelled transfers and evaluate it on later ones."""
    return classify_transfers(
        load(spark, data_dir, "activity_log"),
        load(spark, data_dir, "fraud_labels"),
        output or new_scratch_path(spark, "classifier"),
    )
