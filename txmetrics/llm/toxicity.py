"""A toxicity classifier trained to be insensitive to identity terms.

Abusive text often names its target, so a naive classifier learns that words like "gay" or "muslim"
are themselves toxic. To counter this, each labelled sentence with an identity term is paired with
counterfactuals that name other groups, and any score difference between them is penalised (Garg et
al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a logistic regression over the words and word prefixes associated with toxic labels.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.expressions import sanitize_text
from txmetrics.llm.runtime import map_texts, ship_library, materialize_stage
from txmetrics.llm.words import (
    SLICE_BYTES,
    EncodedWords,
    make_translation_table,
    expand_codes,
    find_words,
    make_list_array,
    iter_text_slices,
)

# Terms for groups of people. Terms in the same tuple are interchangeable within a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "heterosexual"),
    ("black", "white", "asian", "african", "arab", "latino", "indigenous", "european"),
    ("american", "chinese", "indian", "mexican", "nigerian", "polish", "canadian"),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_ASCII_WORDS = make_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower_case=True
)
# Smoothing added to the word count, so a single word cannot dominate a very short text.
_LENGTH_PRIOR = 100
# Prefix lengths used as stems, so a few labels generalize to all inflections of a word.
_STEM_LENGTHS = (3, 5, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is `bias + sum(weight * sqrt(normalized term frequency))`."""

    terms: Sequence[str]
    weights: Sequence[float]
    bias: float


def train_toxicity(
    labelled_df: DataFrame,
    fairness: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_terms: int = 50_000,
    reg_param: float = 1e-6,
) -> ToxicityModel:
    """Fit a model on the `text` and `toxic` (0 or 1) columns. Unlabelled rows are ignored.

    `fairness` is the weight of a sentence's counterfactuals relative to one labelled example; 0
    disables them. The model has at most `max_terms` terms. If either class is missing, it predicts
    a constant score.
    """
    label = F.col("toxic").cast("int").alias("label")
    df = labelled_df.select(sanitize_text().alias("text"), label).dropna()
    n_rows, n_toxic = df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    terms = (
        _select_toxic_terms(df, n_toxic, n_rows - n_toxic, max_terms)
        if 0 < n_toxic < n_rows
        else []
    )
    if not terms:
        return ToxicityModel([], [], math.log((n_toxic + 0.5) / (n_rows - n_toxic + 1)))

    examples = _with_features(df, terms).drop("text").withColumn("weight", F.lit(1.0))
    if fairness:
        examples = examples.unionByName(
            _build_counterfactual_examples(df, terms, identity_terms, fairness)
        )
    size = len(terms) + 1
    to_vector = F.udf(
        lambda *args: _sum_to_sparse_vector(size, *args), VectorUDT(), useArrow=False
    )
    examples = materialize_stage(examples, "examples").withColumn(
        "features", to_vector("indices", "values")
    )
    model = LogisticRegression(
        weightCol="weight",
        standardization=False,
        regParam=reg_param,
        maxIter=30,
        tol=1e-4,
    ).fit(examples)
    return ToxicityModel(
        terms, model.coefficients.toArray()[:-1].tolist(), model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a 0-1 `score` based only on the full text. Null or empty text is scored by the bias."""

    def score(texts: pa.LargeBinaryArray) -> dict[str, pa.Array]:
        text_idx, term_idx, tf = _extract_features(texts, model.terms)
        logits = model.bias + np.bincount(
            text_idx, np.take(model.weights, term_idx) * tf, len(texts)
        )
        return {"score": (1 + np.tanh(logits / 2)) / 2}

    return map_texts(docs, score, "score double")


def counterfactuals(
    df: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lowercased `sentence` that has an identity term with its `swapped` variants.

    There is one variant per other term in the group. `share` sums to 1 per sentence and term.
    """
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    substitute_map = F.create_map(
        [F.lit(part) for entry in substitutes.items() for part in entry]
    )
    pattern = "|".join(rf"\Q{term}\E" for term in substitutes)
    matched_terms = F.regexp_extract_all("sentence", F.lit(rf"(?U)\b({pattern})\b"))
    term_pattern = F.format_string(r"(?U)\b\Q%s\E\b", "term")

    def flag_mentions(texts: pa.LargeBinaryArray) -> dict[str, pa.Array]:
        return {
            "mentions": pc.match_substring_regex(
                pc.utf8_lower(texts.cast("string")), pattern
            )
        }

    return (
        map_texts(df.select("text"), flag_mentions, "mentions boolean")
        .filter("mentions")
        .select(F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
        .withColumn("term", F.explode(F.array_distinct(matched_terms)))
        .withColumn("others", substitute_map[F.col("term")])
        .withColumn("other", F.explode("others"))
        .select(
            "sentence",
            F.regexp_replace("sentence", term_pattern, F.col("other")).alias("swapped"),
            (1 / F.size("others")).alias("share"),
        )
    )


def _build_counterfactual_examples(
    df: DataFrame,
    terms: Sequence[str],
    identity_terms: Sequence[Sequence[str]],
    fairness: float,
) -> DataFrame:
    """Build examples that penalise the logit gap `d` between a sentence and its counterfactual.

    Each example is the pair's feature difference, emitted with both labels. The two log losses sum
    to `2 log(2 cosh(d / 2))`, a smooth approximation of `|d|`, so Spark's built-in solver can fit
    the whole model. An extra indicator feature marks these examples. Because both signs are
    emitted, its weight cancels the bias.
    """
    pairs_df = counterfactuals(df, identity_terms).withColumnRenamed("sentence", "text")
    original_df = _with_features(
        materialize_stage(pairs_df, "counterfactuals"), terms
    ).select(
        "share",
        F.col("swapped").alias("text"),
        F.struct("indices", "values").alias("before"),
    )
    feature_diff = F.concat(
        "before.values", F.transform("values", lambda value: -value)
    )
    signed_diff = F.transform(feature_diff, lambda value: value * F.col("sign"))
    return (
        _with_features(original_df, terms)
        .withColumn("sign", F.explode(F.lit([-1, 1])))
        .select(
            F.explode(F.lit([0, 1])).alias("label"),
            (fairness * F.col("share")).alias("weight"),
            F.concat("before.indices", "indices", F.lit([len(terms)])).alias("indices"),
            F.array_append(signed_diff, 1.0).alias("values"),
        )
    )


def _select_toxic_terms(
    df: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Select terms that are overrepresented in toxic texts, using a likelihood-ratio test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_text_slices(batch["text"], 4 * SLICE_BYTES):
                words = find_words(texts, _ASCII_WORDS)
                word_terms = _extract_terms(words.vocabulary)
                encoded = word_terms.values.dictionary_encode()
                text_idx, term_idx, _ = _count_terms(
                    words, make_list_array(word_terms.offsets, encoded.indices)
                )
                is_toxic = batch["label"].to_numpy()[row_offset + text_idx] == 1
                size = len(encoded.dictionary)
                counts = [
                    np.bincount(term_idx[mask], minlength=size)
                    for mask in (is_toxic, ~is_toxic)
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["term", "toxic", "clean"]
                )

    ship_library(df.sparkSession)
    counts_df = (
        df.mapInArrow(count_doc_frequencies, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    rate = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    llr = sum(
        F.when(
            F.col(label) > 0, F.col(label) * F.log(F.col(label) / (size * rate))
        ).otherwise(0.0)
        for label, size in (("toxic", n_toxic), ("clean", n_clean))
    )
    # Larger corpora yield more false positives, so the log-likelihood ratio threshold grows with
    # corpus size, as in the Schwarz criterion (BIC).
    is_significant = (F.col("toxic") > n_toxic * rate) & (
        llr > 0.75 * math.log(n_toxic + n_clean)
    )
    top_terms_df = (
        counts_df.filter(is_significant).orderBy(llr.desc(), "term").limit(max_terms)
    )
    return [row.term for row in top_terms_df.collect()]


def _with_features(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    def featurize(texts: pa.LargeBinaryArray) -> dict[str, pa.Array]:
        text_idx, term_idx, tf = _extract_features(texts, terms)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return {
            "indices": make_list_array(offsets, term_idx),
            "values": make_list_array(offsets, tf),
        }

    return map_texts(df, featurize, "indices array<int>, values array<double>")


def _extract_features(
    texts: pa.LargeBinaryArray, terms: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return the text index, term index and scaled term frequency of every nonzero feature."""
    words = find_words(texts, _ASCII_WORDS)
    word_terms = _extract_terms(words.vocabulary)
    matches = pc.index_in(word_terms.values, pa.array(terms, pa.string()))
    offsets = np.searchsorted(np.flatnonzero(matches.is_valid()), word_terms.offsets)
    text_idx, term_idx, counts = _count_terms(
        words, make_list_array(offsets, matches.drop_null())
    )
    smoothed_lengths = np.diff(words.bounds)[text_idx] + _LENGTH_PRIOR
    return text_idx, term_idx, np.sqrt(counts * _LENGTH_PRIOR / smoothed_lengths)


def _extract_terms(vocabulary: pa.LargeBinaryArray) -> pa.ListArray:
    """Return the lowercased alphanumeric tokens of each distinct word, plus their stems."""
    lowercased = pc.utf8_lower(vocabulary.cast(pa.string()))
    cleaned = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
    tokens = token_lists.flatten()
    word_idx = token_lists.value_parent_indices().to_numpy()
    terms, word_idx_chunks = [tokens], [word_idx]
    for length in _STEM_LENGTHS:
        is_longer = pc.utf8_length(tokens).to_numpy() > length
        terms.append(
            pc.utf8_replace_slice(tokens.filter(is_longer), length, 2**31, "-")
        )
        word_idx_chunks.append(word_idx[is_longer])
    word_idx = np.concatenate(word_idx_chunks)
    offsets = np.cumulative_sum(np.bincount(word_idx), include_initial=True)
    return make_list_array(
        offsets, pa.concat_arrays(terms).take(np.argsort(word_idx, kind="stable"))
    )


def _count_terms(
    words: EncodedWords, word_terms: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return the text index, term index and count of each (text, term) pair that occurs."""
    text_terms = expand_codes(words.by_text(), word_terms)
    pairs = (
        text_terms.value_parent_indices().to_numpy() << 32
        | text_terms.values.to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _sum_to_sparse_vector(
    size: int, indices: list[int], values: list[float]
) -> SparseVector:
    sums = dict.fromkeys(indices, 0.0)
    for index, value in zip(indices, values, strict=True):
        sums[index] += value
    return SparseVector(size, sums)
