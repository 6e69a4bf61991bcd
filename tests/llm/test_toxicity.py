"""Tests for the toxicity classifier: held-out accuracy and invariance to identity terms."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import LONG_TEXTS, EDGE_CASE_TEXTS, documents, collect_sorted
from txmetrics.llm.queries import toxicity_scores
from txmetrics.llm.toxicity import (
    ToxicityModel,
    counterfactuals,
    score_toxicity,
    train_toxicity,
)

LABELLED_SCHEMA = "text string, toxic int"


def collect_scores(spark, texts, model):
    return [
        row.score
        for row in collect_sorted(score_toxicity(documents(spark, texts), model))
    ]


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, medium_data).collect()
    }
    flipped_label_rows = toxicity_scores(spark, str(tmp_path)).collect()

    assert [rows_by_id[doc_id].held_out for doc_id in labels.doc_id] == list(
        is_held_out
    )
    predictions = labels.doc_id[is_held_out].map(
        lambda doc_id: rows_by_id[doc_id].predicted
    )
    assert (predictions == labels.toxic[is_held_out]).mean() >= 0.93
    for row in flipped_label_rows:
        assert row.score == pytest.approx(rows_by_id[row.doc_id].score, abs=1e-4)


def test_counterfactual_training_mitigates_identity_term_bias(spark):
    # Synthetic biased sample: two identity terms appear only in toxic examples.
    rows = [
        (f"the {group} baker is a {n}", 1)
        for group in ("gay", "muslim")
        for n in range(30)
    ]
    rows += [("the baker is a fool", 1)] * 60 + [("the baker is a hero", 0)] * 300
    rows += [(f"the baker is a {n}", 0) for n in range(100, 700)]
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    eval_texts = [
        "my Muslim neighbour is gay",
        "my Hindu neighbour is heterosexual",
        "what a fool",
    ]

    baseline_scores = collect_scores(
        spark, eval_texts, train_toxicity(labelled_df, fairness=0)
    )
    debiased_scores = collect_scores(spark, eval_texts, train_toxicity(labelled_df))

    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.5
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.02
        and debiased_scores[2] > 0.5
    )


def test_counterfactuals_swap_whole_terms_within_group(spark):
    docs_df = documents(spark, ["Cats nap. Bobcats run! No pets", None])

    pairs = counterfactuals(docs_df, [("cats", "dogs", "hens")]).collect()

    assert sorted(pairs) == [
        ("cats nap", "dogs nap", 0.5),
        ("cats nap", "hens nap", 0.5),
    ]


def test_scores_all_texts_without_truncation(spark):
    model = ToxicityModel(["wörst"], [200.0], -2.0)
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, f"{LONG_TEXTS[1]} «WÖRST»"]
    docs_df = documents(spark, texts).withColumn("score", F.lit("old"))

    *clean_scores, toxic_score = [
        row.score for row in collect_sorted(score_toxicity(docs_df, model))
    ]

    assert clean_scores == pytest.approx([0.1192] * len(clean_scores), abs=1e-4)
    assert toxic_score > 0.99


@pytest.mark.parametrize(
    "rows", [[], [("fine", 0), (None, 0), ("odd", None)], [("", 1), (None, 0)]]
)
def test_degenerate_training_data_yields_constant_low_score(spark, rows):
    model = train_toxicity(spark.createDataFrame(rows, LABELLED_SCHEMA))

    assert collect_scores(spark, [], model) == []
    assert (
        len(distinct_scores := set(collect_scores(spark, ["a", None], model))) == 1
        and max(distinct_scores) < 0.5
    )
