"""Tests for the ML models, including evaluation on held-out data."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.building import at, make_leg, create_activity_log_df, values
from tests.comparing import assert_same_rows, run_sql
from txmetrics.functions.legs import is_sent
from txmetrics.plans.models.fraud import (
    TRAINING_CUTOFF,
    classify_transfers,
    fit_model,
    fraud_classifier,
    predict_fraud,
)
from txmetrics.plans.models.habits import add_history_features
from txmetrics.plans.models.outliers import (
    score_outliers,
    unsupervised_transfer_outliers,
)
from txmetrics.plans.models.segments import account_segments, segment_users
from txmetrics.schemas import TRANSFER_COLUMNS
from txmetrics.sources.tables import load
from txmetrics.streaming.fraud import (
    FRAUD_SCORES_SCHEMA,
    FRAUD_SCORES_OUTPUT,
    start_fraud_scoring,
    stream_fraud_scoring,
    train_scorer,
)
from txmetrics.streaming.replay import replay_in_time_order, replay_settings
from txmetrics.streaming.sinks import await_termination, read_output


def roc_area(rows):
    """Compute ROC AUC from (score, is_fraud) pairs."""
    fraud_scores = np.array([score for score, is_fraud in rows if is_fraud])[:, None]
    non_fraud_scores = np.array([score for score, is_fraud in rows if not is_fraud])
    assert min(fraud_scores.size, non_fraud_scores.size) >= 50
    return (fraud_scores > non_fraud_scores).mean() + (
        fraud_scores == non_fraud_scores
    ).mean() / 2


def collect_scores_with_labels(spark, data_dir, scores_df, score_col):
    return values(
        scores_df.join(load(spark, data_dir, "fraud_labels"), "tx_id"),
        score_col,
        "is_fraud",
    )


def assert_one_finite_score_per_row(scores_df, score_col, sent_df):
    assert_same_rows(scores_df.drop(score_col), sent_df.select(*TRANSFER_COLUMNS))
    assert scores_df.distinct().count() == scores_df.drop(score_col).distinct().count()
    assert all(math.isfinite(score) for (score,) in values(scores_df, score_col))


def test_classifier_detects_held_out_fraud_and_saves_artifacts(
    spark, medium_data, tmp_path
):
    predictions_df = fraud_classifier(spark, medium_data, str(tmp_path))

    auc = roc_area(
        values(
            predictions_df.filter("data_split = 'test'"),
            "fraud_probability",
            "is_fraud",
        )
    )
    assert auc >= 0.8
    saved_metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert saved_metrics.roc_area == pytest.approx(auc, abs=0.005)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def test_classifier_has_no_leakage_from_test_labels_or_future_data(
    spark, awkward_data, tmp_path
):
    log_df = load(spark, awkward_data, "activity_log")
    labels_df = load(spark, awkward_data, "fraud_labels")
    baseline_df = classify_transfers(log_df, labels_df, str(tmp_path / "first"))
    test_tx_ids = [
        tx_id for (tx_id,) in values(baseline_df.filter("data_split = 'test'"), "tx_id")
    ]
    flipped_labels_df = labels_df.withColumn(
        "is_fraud", F.col("is_fraud") != F.col("tx_id").isin(test_tx_ids)
    )
    future_df = create_activity_log_df(
        spark, *[make_leg("hot", 5e4, at(days=60), counterparty="ann")] * 30
    )

    perturbed_df = classify_transfers(
        log_df.union(future_df), flipped_labels_df, str(tmp_path / "second")
    )

    assert test_tx_ids
    assert_same_rows(perturbed_df.drop("is_fraud"), baseline_df.drop("is_fraud"))
    expected_transfers = run_sql(
        """SELECT tx_id, min(event_time) AS event_time, is_fraud,
            CASE WHEN is_fraud IS NULL THEN 'unlabelled'
                WHEN min(event_time) < '2025-04-01' THEN 'train' ELSE 'test' END AS data_split
        FROM activity_log LEFT JOIN fraud_labels USING (tx_id)
        WHERE direction = 'sent' AND tx_id IS NOT NULL GROUP BY tx_id, is_fraud""",
        awkward_data,
    )
    assert_same_rows(baseline_df.drop("fraud_probability"), expected_transfers)


def test_model_trained_on_only_negative_labels_returns_low_probabilities(spark):
    features_df = add_history_features(
        create_activity_log_df(
            spark, make_leg(), make_leg(None, 1e300, counterparty=None)
        )
    )

    model = fit_model(features_df.withColumn("is_fraud", F.lit(False)))

    predictions = values(predict_fraud(model, features_df), "fraud_probability")
    assert all(0 <= probability < 0.5 for (probability,) in predictions)


def test_model_predicts_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    features_df = add_history_features(create_activity_log_df(spark, make_leg()))

    model = fit_model(features_df.withColumn("is_fraud", F.lit(True)))

    [(probability,)] = values(predict_fraud(model, features_df), "fraud_probability")
    assert 0.5 < probability <= 1


def test_streaming_model_detects_fraud_after_training_cutoff(spark, medium_data):
    scores_df = stream_fraud_scoring(spark, medium_data)

    assert (
        roc_area(
            collect_scores_with_labels(
                spark, medium_data, scores_df, "fraud_probability"
            )
        )
        >= 0.75
    )
    held_out_df = load(spark, medium_data, "activity_log").filter(
        F.col("ingested_at") >= TRAINING_CUTOFF
    )
    assert_one_finite_score_per_row(
        scores_df, "fraud_probability", held_out_df.filter(is_sent())
    )


def test_streaming_scores_are_independent_of_batch_boundaries_and_restarts(
    spark, awkward_data, tmp_path
):
    log_df = load(spark, awkward_data, "activity_log")
    train_scorer(
        log_df.limit(200), load(spark, awkward_data, "fraud_labels"), str(tmp_path)
    )

    def score_in_batches(num_batches):
        settings = replay_settings(spark)
        replay = replay_in_time_order(log_df, "ingested_at", num_batches)
        for _ in replay.deliveries():
            await_termination(
                start_fraud_scoring(replay.stream, str(tmp_path), settings)
            )
        return read_output(
            spark, settings.output(FRAUD_SCORES_OUTPUT), FRAUD_SCORES_SCHEMA
        )

    single_batch_df = score_in_batches(1)
    assert_same_rows(score_in_batches(2), single_batch_df)
    assert_one_finite_score_per_row(
        single_batch_df, "fraud_probability", log_df.filter(is_sent())
    )


def test_outlier_scores_detect_fraud_without_labels(spark, medium_data):
    scores_df = unsupervised_transfer_outliers(spark, medium_data)
    assert (
        roc_area(
            collect_scores_with_labels(spark, medium_data, scores_df, "outlier_score")
        )
        >= 0.7
    )


def test_unusual_amount_hour_or_counterparty_increases_outlier_score(spark):
    normal_legs = [
        make_leg(amount=9.0 + n % 3, time=at(days=n), tx_id="usual") for n in range(30)
    ]
    outlier_legs = [
        make_leg(amount=90.0),
        make_leg(time=at(hours=-9)),
        make_leg(counterparty="stranger"),
    ]
    log_df = create_activity_log_df(
        spark, *normal_legs, *outlier_legs, make_leg(None, counterparty=None)
    )

    scores_df = score_outliers(log_df)

    assert [tx_id for _, tx_id in values(scores_df, "outlier_score", "tx_id")][-4:] == [
        None
    ] * 4
    assert_one_finite_score_per_row(scores_df, "outlier_score", log_df)


def test_segments_have_expected_features_and_form_compact_clusters(spark, medium_data):
    segments_df = account_segments(spark, medium_data)

    aggregates_sql = ", ".join(
        f"""count(*) FILTER (direction = '{direction}') AS {direction}_count,
        coalesce(sum(amount) FILTER (direction = '{direction}'), 0) AS {direction}_amount,
        count(DISTINCT counterparty) FILTER (direction = '{direction}') AS {direction}_counterparties"""
        for direction in ("sent", "received")
    )
    sql = f"SELECT user_id, {aggregates_sql} FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id"
    assert_same_rows(segments_df.drop("segment"), run_sql(sql, medium_data))
    matrix = np.array(values(segments_df.drop("user_id")))
    features, segments = np.log1p(matrix[:, :-1]), matrix[:, -1].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_users_with_identical_features_share_a_segment(spark):
    log_df = create_activity_log_df(
        spark, make_leg("ann"), make_leg("bob"), make_leg(None)
    )
    assert values(segment_users(log_df), "user_id", "segment") == [
        ("ann", 0),
        ("bob", 0),
    ]
