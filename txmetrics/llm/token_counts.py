"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text at a token boundary does not preserve its tokens, because the partial word is
encoded differently. Each prefix therefore gets its own count, which turns truncation and budget
checks into lookups in a stored array.

A token sequence is a valid byte-pair encoding (BPE) if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The last token of a prefix is thus the unique token ending there that is compatible with the
last token of the preceding text, and the prefix has one more token than that shorter prefix.
"""

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txmetrics.llm.expressions import sanitize_text
from txmetrics.llm.runtime import map_texts
from txmetrics.llm.word_cache import WordCache
from txmetrics.llm.words import (
    WHITESPACE,
    split_at_boundaries,
    expand_codes,
    make_list_array,
)

# Pre-tokenizer pattern of the supported tokenizers, and the contractions it treats as words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = frozenset(("'s", "'t", "'re", "'ve", "'m", "'ll", "'d"))

# DP table cell for a word prefix, with one entry per candidate start of the next token:
# (symbols since that position, previous token, token count up to that position).
_Cell = tuple[tuple[str, str, int], ...]
# State after a text prefix: (token count, character class that would continue the last word,
# that word's cell, any pending contraction with the token count before it).
_State = tuple[int, str | None, _Cell, tuple[str, int] | None]


def with_prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `prefix_counts`, whose element `n` is the token count of the first `n` code points.

    Counts match the `tokenizers` library with `add_special_tokens=False`; a special token that
    appears in the text counts as one token. Null or empty text yields `[0]`. The tokenizer must be
    a BPE tokenizer that uses an end-of-word suffix and drops whitespace.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))

    def count_prefix_tokens(texts: pa.LargeBinaryArray) -> dict[str, pa.Array]:
        counter = _get_token_counter(definition)
        words = split_at_boundaries(texts, counter.may_cut)
        deltas = expand_codes(words.by_text(), counter.steps.lists(words.vocabulary))
        offsets = deltas.offsets.to_numpy()
        counts = np.cumsum(
            np.insert(deltas.values.to_numpy(), offsets[:-1], 0), dtype=np.int32
        )
        offsets = offsets + np.arange(len(offsets))
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        return {"prefix_counts": make_list_array(offsets, counts)}

    return map_texts(docs, count_prefix_tokens, "prefix_counts array<int>")


def total_token_count() -> Column:
    """Return the token count of the full text from `prefix_counts`."""
    return F.element_at("prefix_counts", -1).cast("long")


def prefix_token_count(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` code points, or of the full text if shorter."""
    last_idx = F.size("prefix_counts") - 1
    return F.get("prefix_counts", F.least(F.lit(n_chars), last_idx).cast("int")).cast(
        "long"
    )


def chars_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens.

    `budget` must be non-negative. Counts can decrease as a word grows, so this finds the last
    prefix within budget instead of stopping at the first one that exceeds it.
    """
    lengths = F.transform(
        "prefix_counts", lambda count, n: F.when(count <= F.lit(budget), n)
    )
    return F.array_max(lengths)


def truncate_to_budget(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate `text` and `prefix_counts` to the longest prefix within `budget` tokens."""
    n_chars = chars_within_budget(budget)
    return docs.withColumns(
        {
            "text": F.left(sanitize_text(), n_chars),
            "prefix_counts": F.slice("prefix_counts", 1, n_chars + 1),
        }
    )


def _check_supported(definition: dict) -> None:
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    normalizers = (definition["normalizer"] or {}).get("normalizers", [])
    if not (
        definition["model"].get("end_of_word_suffix")
        and [step.get("pattern") for step in pre_tokenizers]
        == [{"Regex": _WORD_PATTERN}, None]
        and [step["type"] for step in normalizers] == ["NFC", "Replace", "Lowercase"]
    ):
        raise ValueError(
            "prefix counts need a lower-casing byte-pair encoding with word ends"
        )


class _PrefixTokenCounter:
    """Computes the token count delta at each code point of a word. One instance per worker."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        model = json.loads(tokenizer.to_str())["model"]
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._end = model["end_of_word_suffix"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._tokens = frozenset(model["vocab"])
        stems = {token.removesuffix(self._end) for token in self._tokens}
        self._beginnings = {stem[: n + 1] for stem in stems for n in range(len(stem))}
        specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = regex.compile(r"(\L<names>)", names=specials or [""])
        self._fits = lru_cache(1 << 18)(self._stay_apart)
        self._describe = lru_cache(None)(self._kind_and_symbols)

        self.steps = WordCache(
            lambda words: pa.array(
                map(self._steps, words.to_pylist()), pa.list_(pa.int32())
            ),
            max_bytes=96 << 20,
        )
        self.may_cut = np.zeros((256, 256), bool)
        self.may_cut[list(WHITESPACE), :] = self.may_cut[:, list(WHITESPACE)] = True
        self.may_cut[ord("a") : ord("z") + 1, list(b'.,;:!?")')] = True
        for pair in (
            pair for special in specials for pair in pairwise(special.encode())
        ):
            self.may_cut[pair] = False

    def _steps(self, word: bytes) -> list[int]:
        """Return the count delta per code point. A special token counts as one once complete."""
        counts = [0]
        parts = self._specials.split(word.decode())
        for plain, special in zip(parts[::2], [*parts[1::2], ""], strict=True):
            plain_end = len(counts) - 1 + len(plain)
            counts += [
                state[0] for state in self._states(plain + special[:-1], counts[-1])
            ]
            if special:
                counts.append(counts[plain_end] + 1)
        return [curr - prev for prev, curr in pairwise(counts)]

    def _states(self, text: str, initial_count: int) -> Iterator[_State]:
        """Yield the state after each code point.

        A code point such as a combining accent can change how earlier ones normalize. In that
        case, backtrack to the state before the current cluster.
        """
        state = checkpoint = (initial_count, None, (), None)
        if text.isascii():
            yield from islice(
                accumulate(text.lower(), self._advance, initial=state), 1, None
            )
            return
        cluster = normalized = ""
        for char in text:
            normalized_char = self._normalize(char)
            combined = self._normalize(cluster + char)
            is_combining = unicodedata.combining(unicodedata.normalize("NFD", char)[0])
            if not is_combining and combined == normalized + normalized_char:
                checkpoint = state
                cluster = ""
                normalized = ""
                combined = normalized_char
            elif not combined.startswith(normalized):
                state, normalized = checkpoint, ""
            state = reduce(self._advance, combined[len(normalized) :], state)
            cluster, normalized = cluster + char, combined
            yield state

    def _advance(self, state: _State, char: str) -> _State:
        """Advance the state by one normalized character, which may start a new word."""
        count, word_class, cell, contraction = state
        char_class, symbols = self._describe(char)
        if contraction and contraction[0] + char in _CONTRACTIONS:
            char_class = None
            symbols = contraction[0] + char
            count = contraction[1]
        follows_apostrophe = contraction and contraction[0] == "'" and char_class
        contraction = ("'" + char, contraction[1]) if follows_apostrophe else None
        if not symbols:
            return count, None, (), None
        if char_class is None or char_class != word_class:
            cell = (("", "", count),)
            contraction = (char, count) if char == "'" else contraction
        for symbol in symbols:
            count, cell = self._extend(cell, symbol)
        return count, char_class, cell, contraction

    def _extend(self, cell: _Cell, symbol: str) -> tuple[int, _Cell]:
        """Run one DP step. Return the count if the word ends after `symbol`, and the next cell."""
        next_cell = []
        for prefix, prev_token, count in cell:
            token = prefix + symbol
            if token in self._beginnings:
                next_cell.append((token, prev_token, count))
                if token in self._tokens and self._fits(prev_token, token, ""):
                    next_cell.append(("", token, count + 1))
                if token + self._end in self._tokens and self._fits(
                    prev_token, token, self._end
                ):
                    word_end_count = count + 1
        return word_end_count, tuple(next_cell)

    def _stay_apart(self, left: str, right: str, suffix: str) -> bool:
        """Check that BPE re-encodes a token pair as the same tokens. `left` may be empty."""
        parts = [*left, *right[:-1], right[-1] + suffix]
        ranks = self._ranks
        while merges := [
            (ranks[p], i) for i, p in enumerate(pairwise(parts)) if p in ranks
        ]:
            pos = min(merges)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([left, right + suffix] if left else [right + suffix])

    def _kind_and_symbols(self, char: str) -> tuple[str | None, str]:
        """Return the class of word that `char` can continue, if any, and its byte-level symbols."""
        symbols = "".join(word for word, _ in self._split(char))
        char_classes = (
            probe for probe in "a!" if symbols and len(self._split(probe + char)) == 1
        )
        return next(char_classes, None), symbols


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _PrefixTokenCounter:
    return _PrefixTokenCounter(definition)
