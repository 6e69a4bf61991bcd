"""Quality filters based on how far a document's distributions deviate from its language's.

Low-quality text such as menus, all-caps text, symbol noise and word lists differs from prose in its
proportions of letters, punctuation and function words. Each document's character class and common
word histograms are compared with reference distributions fitted on the corpus, using Jensen-Shannon
distance. Only built-in Spark functions are used, and evaluating a document requires no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.expressions import (
    let,
    normalize_whitespace,
    sanitize_text,
    split_on_whitespace,
)
from txmetrics.llm.runtime import unique_column_name
from txmetrics.operators.ranking import top_n_per_key

# Character classes, in order: plain (lowercase or uncased) letters, uppercase letters, digits,
# prose punctuation and everything else. Whitespace is not counted in any class.
_PLAIN_LETTERS_AND_SPACE = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_EXTRA_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[-.,;:?'"()\p{Pi}\p{Pf}\u3001\u3002]+""",
)
_REFERENCE_SCHEMA = (
    "lang string, classes array<double>, words array<string>, shares array<double>"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions. The last word share covers words not in `words`."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    Short texts deviate from any reference because of sampling noise. Texts under `min_words` always
    fail. For the rest, the squared distance thresholds are increased by `chance_factor` times the
    divergence expected from that noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.25
    chance_factor: float = 2.0


def fit_language_references(
    docs: DataFrame,
    common_words: int = 16,
    max_word_length: int = 4,
    min_documents: int = 10,
    max_languages: int = 200,
) -> list[LanguageReference]:
    """Fit a reference on all documents of each `lang` that has at least `min_documents` texts.

    Class shares are medians across documents, so they are robust to a minority of low-quality
    texts. Common words are the most frequent words of up to `max_word_length` letters, which are
    largely topic-independent. A null `lang` is treated as a separate language. Only the
    `max_languages` largest languages get a reference, which bounds the data collected to the
    driver; other documents are evaluated against the nearest reference.
    """
    text = F.col("text")
    texts = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    # Round to limit the number of distinct values that the exact median has to track.
    shares = let(
        let(
            _strip_letters_and_whitespace(text),
            lambda chars: _count_char_classes(text, chars),
        ),
        lambda counts: F.transform(
            counts, lambda count: F.round(count / _array_sum(counts), 3)
        ),
    )
    class_ids = range(len(_EXTRA_CHAR_CLASSES) + 2)
    languages = (
        texts.filter(text.rlike(r"\S"))
        .select("lang", F.explode(F.array(shares)).alias("shares"))
        .groupBy("lang")
        .agg(
            F.count("*").alias("size"),
            F.array([F.median(F.col("shares")[i]) for i in class_ids]),
        )
        .filter(F.col("size") >= min_documents)
        .orderBy(F.desc("size"), "lang")
        .limit(max_languages)
        .collect()
    )

    lang_names = F.array([F.array(F.lit(language.lang)) for language in languages])
    lang_index = (
        F.array_position(lang_names.cast("array<array<string>>"), F.array("lang")) - 1
    )
    # Also count every word under the empty string, so that row holds the total and ranks first.
    word = F.col("word")
    short_word = F.when(F.length(word) <= max_word_length, F.lower(word)).otherwise("")
    word_keys = F.array_compact(
        F.array(F.lit(""), F.when(word.rlike(r"^[\p{L}\p{M}]+\z"), word))
    )
    word_counts = (
        texts.select(lang_index.alias("number"), "text")
        .filter("number >= 0")
        .select("number", F.explode(split_on_whitespace(text)).alias("word"))
        .groupBy("number", short_word.alias("word"))
        .count()
        .withColumn("word", F.explode(word_keys))
        .groupBy("number", "word")
        .agg(F.sum("count").alias("size"))
    )
    top_words = top_n_per_key(
        word_counts, ["number"], [F.desc("size"), "word"], common_words + 1
    )
    rows = sorted(top_words.collect())

    references = []
    for lang_index, (lang, _, medians) in enumerate(languages):
        total, *word_rows = [row for row in rows if row.number == lang_index]
        frequencies = [row.size for row in word_rows]
        references.append(
            LanguageReference(
                lang,
                [median / (sum(medians) or 1) for median in medians],
                [row.word for row in word_rows],
                [
                    count / total.size
                    for count in (*frequencies, total.size - sum(frequencies))
                ],
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules | None = None,
) -> DataFrame:
    """Add quality metrics for each document's `text`, and a `kept` flag for passing all `rules`.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars`, `n_symbols` (any
    of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words`
    (words in a repeated trigram) and `base_failed` (too short or too repetitive).

    `class_distance` and `word_distance` are measured against the reference for `reference_lang`:
    the document's `lang`, or the nearest language if `lang` is null or has no reference. Both are
    null for null or empty text, which fails as too short, and when there are no references, in
    which case only the base rules apply.
    """
    rules = rules or QualityRules()
    steps = ("whole", "words", "rest", "keys", "measures")
    temp_cols = {step: unique_column_name(docs, step) for step in steps}
    text, words, stripped_text, trigram_keys, metrics = map(F.col, temp_cols.values())
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size(words),
        "word_chars": _count_word_chars(text),
        "n_symbols": F.length(F.regexp_replace(stripped_text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words, trigram_keys),
    }
    metrics_struct = F.struct(
        *[count.cast("long").alias(name) for name, count in counts.items()],
        _nearest_reference(
            _count_char_classes(text, stripped_text), words, references, rules
        ).alias("nearest"),
    )
    metrics_df = (
        docs.withColumn(temp_cols["whole"], sanitize_text())
        .withColumns(
            {
                temp_cols["words"]: split_on_whitespace(text),
                temp_cols["rest"]: _strip_letters_and_whitespace(text),
            }
        )
        .withColumn(temp_cols["keys"], _trigram_keys(words))
        # A generator runs once per row, whereas a filter on `kept` would duplicate an expression.
        .withColumn(temp_cols["measures"], F.explode(F.array(metrics_struct)))
    )
    nearest = metrics["nearest"]
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    return metrics_df.withColumns(
        {
            **{name: metrics[name] for name in counts},
            "base_failed": base_failed,
            "kept": ~base_failed & F.coalesce(nearest["excess"] <= 1, F.lit(True)),
            "reference_lang": nearest["lang"],
            "class_distance": nearest["class_distance"],
            "word_distance": nearest["word_distance"],
        }
    ).drop(*temp_cols.values())


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance (0 to 1) from a histogram to `shares`, or null for an empty histogram."""

    def divergence(p: Column, q: Column) -> Column:
        return sum(
            F.when(x > 0, x * F.log2(2 * x / (p + q)) / 2).otherwise(0.0)
            for x in (p, q)
        )

    def distance(total: Column) -> Column:
        probs = F.transform(counts, lambda count: count / total)
        return F.when(
            total > 0, F.sqrt(F.abs(_array_sum(F.zip_with(probs, shares, divergence))))
        )

    return let(_array_sum(counts), distance)


def _nearest_reference(
    class_counts: Column,
    words: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """Return the distances to the best reference, and `excess`: the max distance/threshold ratio."""
    all_references = F.array(
        [
            F.struct(
                *map(F.lit, (r.lang, [*r.class_shares], [*r.words], [*r.word_shares]))
            )
            for r in references
        ]
    ).cast(f"array<struct<{_REFERENCE_SCHEMA}>>")
    candidates = let(
        F.filter(
            all_references, lambda ref: ref["lang"] == F.col("lang").cast("string")
        ),
        lambda matches: F.when(F.size(matches) > 0, matches).otherwise(all_references),
    )

    def score_histogram(counts: Column, shares: Column, max_distance: float) -> Column:
        # Expected divergence from sampling noise. Characters are also sampled a word at a time.
        noise = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * F.size(words))
        threshold = F.sqrt(max_distance**2 + rules.chance_factor * noise)
        return let(
            jensen_shannon_distance(counts, shares), lambda d: F.array(d, d / threshold)
        )

    def score_reference(
        reference: Column, class_histogram: Column, vocab_text: Column
    ) -> Column:
        def count_occurrences(word: Column) -> Column:
            delimited = F.concat(F.lit("\n"), word, F.lit(" "))
            removed_bytes = F.octet_length(vocab_text) - F.octet_length(
                F.replace(vocab_text, delimited)
            )
            return removed_bytes / F.octet_length(delimited)

        class_score = score_histogram(
            class_histogram, reference["classes"], rules.max_class_distance
        )
        word_score = let(
            F.transform(reference["words"], count_occurrences),
            lambda counts: score_histogram(
                F.array_append(counts, F.size(words) - _array_sum(counts)),
                reference["shares"],
                rules.max_word_distance,
            ),
        )
        return let(
            F.array(class_score, word_score),
            lambda scores: F.struct(
                F.greatest(scores[0][1], scores[1][1]).alias("excess"),
                reference["lang"].alias("lang"),
                scores[0][0].alias("class_distance"),
                scores[1][0].alias("word_distance"),
            ),
        )

    # Filter with one hash lookup per word, then count each common word in the much shorter result.
    vocabulary = sorted({word for reference in references for word in reference.words})
    vocab_words = F.filter(words, lambda word: F.lower(word).isin(vocabulary))
    vocab_text = F.lower(
        F.concat(F.lit("\n"), F.array_join(vocab_words, " \n"), F.lit(" "))
    )
    nearest = let(
        F.struct(class_counts.alias("classes"), vocab_text.alias("common")),
        lambda doc: F.array_min(
            F.transform(
                candidates,
                lambda ref: score_reference(ref, doc["classes"], doc["common"]),
            )
        ),
    )
    return F.when(F.size(words) > 0, nearest)


def _count_word_chars(text: Column) -> Column:
    return F.length(F.replace(normalize_whitespace(text), F.lit(" ")))


def _strip_letters_and_whitespace(text: Column) -> Column:
    """Remove plain letters and whitespace, which typically leaves few characters."""
    return F.regexp_replace(text, _PLAIN_LETTERS_AND_SPACE, "")


def _count_char_classes(text: Column, stripped_text: Column) -> Column:
    n_remaining = F.length(stripped_text)
    extra_counts = [
        n_remaining - F.length(F.regexp_replace(stripped_text, pattern, ""))
        for pattern in _EXTRA_CHAR_CLASSES
    ]
    return let(
        F.array(extra_counts),
        lambda counts: F.concat(
            F.array(_count_word_chars(text) - n_remaining),
            counts,
            F.array(n_remaining - _array_sum(counts)),
        ),
    )


def _trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys, with the hash in the high 32 bits and the position in the low."""

    def pack_key(first_word: Column, pos: Column) -> Column:
        trigram_hash = F.xxhash64(first_word, words[pos + 1], words[pos + 2])
        return F.shiftleft(trigram_hash, 32).bitwiseOR(pos)

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, pack_key))


def _count_repeated_trigram_words(words: Column, keys: Column) -> Column:
    """Count the words in repeated trigrams, comparing exact text only for duplicate hashes."""

    def find_duplicates(
        sorted_items: Column, key_fn: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key_fn(x).isin(
                key_fn(F.get(sorted_items, i - 1)), key_fn(F.get(sorted_items, i + 1))
            ),
        )

    def get_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("text"), pos.alias("at"))

    candidates = F.transform(
        find_duplicates(keys, lambda key: F.shiftright(key, 32)), get_trigram
    )
    repeated = let(
        F.sort_array(candidates), lambda arr: find_duplicates(arr, lambda x: x["text"])
    )
    positions = F.transform(repeated["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    return F.size(F.array_distinct(F.flatten(positions)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
