"""Detect and mask credentials in text.

Three regex rules detect the simple cases. Any other key-like string is a candidate, which a
character-level network classifies along with its context. The network's scores are calibrated, and
its threshold is chosen to meet a target recall on held-out findings.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.char_network import (
    CharNetwork,
    Finding,
    fit_network,
    extract_with_context,
    sigmoid,
)
from txmetrics.llm.runtime import map_texts

# Maps each kind to its regex, whose first group captures the secret, and the minimum secret length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "learned"

# A candidate is a long run of key characters with a digit or a lowercase-to-uppercase transition.
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_KEY_LIKE_PATTERN = r"[0-9]|[a-z][A-Z]"
_PREFILTER_PATTERN = "|".join(
    [_KEY_LIKE_PATTERN, *(pattern for pattern, _ in RULES.values())]
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretModel:
    """A character-level network with its Platt scaling coefficients and decision threshold."""

    network: CharNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(findings) + self.intercept)


def train_secret_model(
    findings: DataFrame, min_recall: float = 0.98, max_findings: int = 20_000
) -> SecretModel | None:
    """Fit a model to rows of `before`, `candidate`, `after` and the label `is_secret`.

    Samples at most `max_findings` distinct rows by hash. A quarter is held out to calibrate the
    scores and to lower the threshold from 0.5 until held-out recall reaches `min_recall`. Null
    strings are treated as empty and unlabelled rows are ignored. Returns None unless both classes
    appear in both splits.
    """
    df = findings.select(
        "before", "candidate", "after", F.col("is_secret").cast("boolean")
    )
    df = df.fillna("").dropna().distinct()
    sample = (
        df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_findings).collect()
    )
    examples = [tuple(row)[:3] for row in sample]
    labels = np.array([row.is_secret for row in sample], bool)
    n_holdout = len(sample) // 4
    if len(set(labels[:n_holdout])) < 2 or len(set(labels[n_holdout:])) < 2:
        return None

    network = fit_network(examples[n_holdout:], labels[n_holdout:])
    logits = network.logits(examples[:n_holdout])
    holdout_labels = labels[:n_holdout]
    slope, intercept = _calibrate(logits, holdout_labels)
    secret_probs = np.sort(sigmoid(slope * logits[holdout_labels] + intercept))[::-1]
    n_required = max(math.ceil(min_recall * len(secret_probs)), 1)
    return SecretModel(
        network, slope, intercept, min(0.5, float(secret_probs[n_required - 1]))
    )


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each detected secret.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by kind in
    `RULES` order, and spans of different kinds may overlap. The model only adds `LEARNED_KIND`
    spans for candidates that the rules do not cover; without a model, only the rules apply. Null
    or empty text has no secrets.

    `matches` holds the same findings in the same format, but spans the full regex match. For
    example, an assignment starts at its keyword in `matches` and at its value in `secrets`.
    """

    def scan_batch(texts: pa.LargeBinaryArray) -> dict[str, pa.Array]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        matches: list[list[Span]] = [[] for _ in range(len(texts))]
        locations, findings = [], []
        for row_index, text in prefilter_texts(texts):
            for kind, match in find_rule_matches(text):
                spans[row_index].append((kind, *match.span(1)))
                matches[row_index].append((kind, *match.span()))
            for start, end in (
                find_uncovered_candidates(text, spans[row_index]) if model else ()
            ):
                locations.append((row_index, start, end))
                findings.append(extract_with_context(text, start, end))
        if findings:
            for i in np.flatnonzero(model.probabilities(findings) >= model.threshold):
                row_index, start, end = locations[i]
                spans[row_index].append((LEARNED_KIND, start, end))
                matches[row_index].append((LEARNED_KIND, start, end))
        return {
            "secrets": _to_sorted_span_array(spans),
            "matches": _to_sorted_span_array(matches),
        }

    spans_type = "array<struct<kind: string, start: int, end: int>>"
    return map_texts(docs, scan_batch, f"secrets {spans_type}, matches {spans_type}")


def masked_text(mask: str = "<secret>") -> Column:
    """Replace each run of overlapping `secrets` in `text` with `mask`. Nulls are preserved."""
    text, spans = F.col("text"), F.col("secrets")
    # With starts and ends sorted independently, unmasked text runs from each end to the next start.
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.sort_array(spans["end"])),
        F.concat(spans["start"], F.array(F.length(text))),
        lambda end, start: F.when(end <= start, text.substr(end + 1, start - end)),
    )
    return F.when(F.size(spans) > 0, F.array_join(gaps, mask)).otherwise(text)


def prefilter_texts(texts: pa.LargeBinaryArray) -> Iterator[tuple[int, str]]:
    """Yield (index, text) pairs, skipping texts that cannot contain a rule match or candidate."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        yield row_index, texts[row_index].as_py().decode()


def find_rule_matches(text: str) -> list[tuple[str, re.Match]]:
    """Return each rule's leftmost non-overlapping matches that meet its minimum length."""
    return [
        (kind, match)
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def find_uncovered_candidates(
    text: str, known_spans: Sequence[Span]
) -> list[tuple[int, int]]:
    """Return the start and end of each candidate that is not fully covered by `known_spans`."""
    covered = np.zeros(len(text), bool)
    for _, start, end in known_spans:
        covered[start:end] = True
    return [
        match.span()
        for match in _CANDIDATE_PATTERN.finditer(text)
        if re.search(_KEY_LIKE_PATTERN, match[0])
        and not covered[match.start() : match.end()].all()
    ]


def _to_sorted_span_array(spans: Sequence[Sequence[Span]]) -> pa.Array:
    return pa.array(
        [sorted(row, key=lambda span: span[1]) for row in spans], pa.list_(_SPAN_TYPE)
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Label smoothing keeps it finite on separable data."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])
