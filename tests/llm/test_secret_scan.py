"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re
import string
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    read_table_column,
)
from txmetrics.llm import char_network
from txmetrics.llm.queries import secret_findings
from txmetrics.llm.secret_labels import bootstrap_findings
from txmetrics.llm.secret_scan import find_secrets, masked_text, train_secret_model

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def pattern_spans(text):
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def prose(small_data):
    return read_table_column(small_data, "documents", "text")


@pytest.fixture(scope="module")
def model(spark, prose):
    return train_secret_model(bootstrap_findings(documents(spark, prose[:100])))


def test_model_does_not_affect_regex_findings(spark, model):
    fragments = [
        "TOKEN",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        "AKIA",
        "ABCD1234",
        "abcdefabcdef",
    ]
    texts = EDGE_CASE_TEXTS + make_random_texts(
        [*fragments, "x", " ", "\U0001f600"], 1500, 14
    )
    texts += [f"{text} passwd=abcdef" for text in LONG_TEXTS]
    docs = documents(spark, texts).withColumn("secrets", F.lit("old"))

    rows = collect_sorted(find_secrets(docs, model))

    regex_spans = [
        [span for span in row.secrets if span.kind != "learned"] for row in rows
    ]
    assert regex_spans == list(map(pattern_spans, texts))


def test_recall_and_calibration_on_held_out_findings(spark, prose, model):
    rows = bootstrap_findings(documents(spark, prose[100:])).collect()
    is_secret = np.array([row.is_secret for row in rows])

    probabilities = model.probabilities([tuple(row)[:3] for row in rows])

    assert (probabilities[is_secret] >= model.threshold).mean() >= 0.97
    assert (probabilities[~is_secret] >= model.threshold).mean() <= 0.02
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.02)


def test_lowers_threshold_to_maintain_recall(spark):
    # The rows differ only outside the network's context window, and 20% are labelled as secrets.
    rows = [(f"{n:<40}", "x" * 12, None, n % 5 == 0) for n in range(400)] + [
        ("", "y", "", None)
    ]
    schema = "before string, candidate string, after string, is_secret boolean"

    low_confidence_model = train_secret_model(spark.createDataFrame(rows, schema))

    [probability] = low_confidence_model.probabilities([(" " * 30, "x" * 12, "")])
    assert low_confidence_model.threshold < 0.5 and probability == pytest.approx(
        low_confidence_model.threshold, abs=1e-4
    )


def test_model_detects_keys_missed_by_regexes(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=k))
        for k in (28, 50, 300)
    ]
    non_secrets = [
        "4000123412341234",
        "readBufferedStream",
        "2024-05-17T10",
        "release-notes-2024",
    ]
    texts = [f"send it with {candidate} and wait" for candidate in keys + non_secrets]

    rows = collect_sorted(find_secrets(documents(spark, texts), model))

    assert [row.secrets for row in rows[:3]] == [
        [("learned", 13, 13 + len(key))] for key in keys
    ]
    assert [row.secrets for row in rows[3:]] == [[]] * len(non_secrets)


def test_overlapping_secrets_get_one_mask(spark):
    texts = [f"é token=x.{'ab' * 12}.y and {'0' * 24}", f"{'f' * 24}!", "clean", None]

    masked_df = find_secrets(documents(spark, texts), None).withColumn(
        "text", masked_text("#")
    )

    assert [row.text for row in collect_sorted(masked_df)] == [
        "é token=# and #",
        "#!",
        "clean",
        None,
    ]


def test_job_reports_spans_without_flagging_prose(spark, small_data, prose):
    expected_spans = [
        ",".join(":".join(map(str, span)) for span in pattern_spans(text))
        for text in prose
    ]

    rows = collect_sorted(secret_findings(spark, small_data))

    assert [row.spans for row in rows] == expected_spans
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans]
    assert [row.base_sha256 for row in rows] == digests
    assert [row.n_hex for row in rows] == [
        spans.count("hex") for spans in expected_spans
    ]


def test_job_reports_assignment_spans_starting_at_keyword(spark, tmp_path):
    texts = [f'é Token = "{"ab" * 12}"', f"passwd=short apikey:AKIA{'Z' * 16}"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_sorted(secret_findings(spark, str(tmp_path)))

    expected_spans = ["assign:2:35,hex:11:35", "assign:13:40,access:20:40"]
    assert [row.spans for row in rows] == expected_spans
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans]
    assert [row.base_sha256 for row in rows] == digests


def test_empty_input_returns_no_model_and_no_rows(spark):
    assert train_secret_model(bootstrap_findings(documents(spark, []))) is None
    assert find_secrets(documents(spark, []), None).collect() == []


def test_gradients_match_finite_differences():
    findings = [("key=", "aB3dE5", " x"), ("", "plain", "")]
    labels = np.array([1.0, 0.0])
    fitted_network = char_network.fit_network(findings, labels, steps=2)
    weights = [weight.astype(float) for weight in astuple(fitted_network)]
    network = char_network.CharNetwork(*weights)

    def compute_loss():
        return np.logaddexp(0, network.logits(findings) * (1 - 2 * labels)).mean()

    gradients = network.gradients(*char_network.encode_findings(findings), labels)
    for weight, gradient in zip(weights, gradients, strict=True):
        loss_before = compute_loss()
        weight += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )
