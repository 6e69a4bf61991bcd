"""Tests comparing the quality rules with a Python reference and with labelled documents."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import executed_plan
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
)
from txmetrics.llm.quality import (
    LanguageReference,
    QualityRules,
    evaluate_quality,
    fit_language_references,
)
from txmetrics.llm.queries import quality_verdicts

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
REFERENCES = [
    LanguageReference(
        "en", [0.9, 0.05, 0.0, 0.05, 0.0], ["the", "of"], [0.3, 0.2, 0.5]
    ),
    LanguageReference(
        "de", [0.9, 0.05, 0.0, 0.05, 0.0], ["der", "und"], [0.3, 0.2, 0.5]
    ),
]


def base_measures(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    ]


def reference_js_distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / sum(p)) / 2 for p in pairs for x in p if x)
    )


def test_base_metrics_match_python_reference(spark):
    texts = (
        EDGE_CASE_TEXTS
        + LONG_TEXTS
        + ["a a a a", "x\n\n \n \nx\nx \n\nx", "la " * 5000]
    )
    texts += make_random_texts([*"abcde|", "\n", "\n", "\xa0", "\t"], 200, 120, " ")
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit("en"), "measures": F.lit(3)}
    )

    rows = collect_sorted(
        evaluate_quality(
            docs.withColumn("kept", F.lit("old")), fit_language_references(docs)
        )
    )

    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == list(
        map(base_measures, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        rows[0].class_distance is None
        and rows[0].kept is False
        and rows[0].measures == 3
    )


def test_distances_use_document_language_or_fall_back_to_nearest(spark):
    text = "Der Hund und der 7. Ball#"
    docs = spark.createDataFrame(
        [(n, text, lang) for n, lang in enumerate(["de", "en", None, "xx"])],
        "doc_id long, text string, lang string",
    )

    rows = collect_sorted(
        evaluate_quality(docs, REFERENCES, QualityRules(1, 50, 0.3, 0.3, 0))
    )

    assert [row.reference_lang for row in rows] == ["de", "en", "de", "de"]
    assert [row.kept for row in rows] == [True, False, True, True]
    expected_class_distance = reference_js_distance(
        [14, 3, 1, 1, 1], REFERENCES[1].class_shares
    )
    assert rows[0].class_distance == pytest.approx(expected_class_distance)
    assert rows[0].word_distance == pytest.approx(
        reference_js_distance([2, 1, 3], [0.3, 0.2, 0.5])
    )
    assert rows[1].word_distance == pytest.approx(
        reference_js_distance([0, 0, 6], [0.3, 0.2, 0.5])
    )


def test_references_count_all_words_and_are_robust_to_outliers(spark):
    rows = [("en", "The cat the cat the dog.")] * 2
    rows += [("en", "#### $$$$"), ("en", None), ("x", "a")]
    docs = spark.createDataFrame(rows, "lang string, text string")

    [english] = fit_language_references(docs, common_words=2, min_documents=2)

    assert (english.lang, english.words) == ("en", ["the", "cat"])
    assert english.word_shares == pytest.approx([6 / 14, 4 / 14, 4 / 14])
    assert english.class_shares == pytest.approx(
        [17 / 19, 1 / 19, 0, 1 / 19, 0], abs=0.002
    )


def test_verdicts_match_labels_without_python_udfs_or_a_shuffle(spark, medium_data):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    verdicts_df = quality_verdicts(spark, medium_data)
    rows_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].kept)
        for label in labels
        if not rows_by_id[label["doc_id"]].base_failed
    )

    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    assert not re.search("Python|Arrow|Exchange", executed_plan(verdicts_df))


def test_applies_only_base_rules_without_references(spark):
    docs = documents(spark, [" ".join(map(str, range(50))), "a"]).withColumn(
        "lang", F.lit(None)
    )

    assert fit_language_references(docs.limit(0)) == []
    assert evaluate_quality(docs.limit(0), []).collect() == []
    assert [row.kept for row in collect_sorted(evaluate_quality(docs, []))] == [
        True,
        False,
    ]
