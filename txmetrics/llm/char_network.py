"""A small byte-level convolutional network that scores a candidate secret in its context.

A single convolutional layer runs over byte embeddings, each tagged as before, inside or after the
candidate. Its activations, max-pooled globally and mean-pooled over the candidate, feed a logistic
output unit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# (left context, candidate, right context)
Finding = tuple[str, str, str]

CONTEXT_CHARS = 24
_CANDIDATE_BYTES = 64
_SEQUENCE_LENGTH = 2 * CONTEXT_CHARS + _CANDIDATE_BYTES
_EMBEDDING, _WIDTH, _FILTERS = 12, 5, 48

# Character class features supplement the embedding, so the model generalizes to rare bytes.
_CHAR_CLASSES = np.array(
    [
        [
            predicate(bytes([byte]))
            for predicate in (bytes.islower, bytes.isupper, bytes.isdigit)
        ]
        for byte in range(256)
    ],
    np.float32,
)


@dataclass(frozen=True)
class CharNetwork:
    """The network weights, in forward-pass order."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return each finding's maximum logit over its chunks. Higher means a likelier secret."""
        chunks = [
            (i, chunk)
            for i, finding in enumerate(findings)
            for chunk in _chunk_candidate(*finding)
        ]
        logits = np.full(len(findings), -np.inf)
        for start in range(0, len(chunks), 256):
            indices, batch = zip(*chunks[start : start + 256], strict=True)
            np.maximum.at(
                logits, list(indices), self._forward(*encode_findings(batch))[0]
            )
        return logits

    def gradients(
        self, codes: np.ndarray, segment_ids: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return the gradient of the mean log loss with respect to each weight array."""
        logits, windows, activations, pool_weights, pooled = self._forward(
            codes, segment_ids
        )
        d_logits = (sigmoid(logits) - labels).astype(pooled.dtype) / len(labels)
        d_max_pool, d_mean_pool = np.split(d_logits[:, None] * self.output, 2, axis=1)
        d_activations = pool_weights[:, :, None] * d_mean_pool[:, None, :]
        rows, filters = np.indices(d_max_pool.shape)
        d_activations[rows, activations.argmax(axis=1), filters] += d_max_pool
        d_activations = (d_activations * (activations > 0)).reshape(-1, _FILTERS)

        d_windows = (d_activations @ self.filters.T).reshape(
            len(codes), _SEQUENCE_LENGTH, _WIDTH, -1
        )
        d_embedded = np.zeros((*codes.shape, _EMBEDDING))
        for shift in range(_WIDTH):
            d_embedded[:, shift : shift + _SEQUENCE_LENGTH] += d_windows[
                :, :, shift, :_EMBEDDING
            ]
        byte_grads = [
            np.bincount(codes.ravel(), d, 256)
            for d in d_embedded.reshape(-1, _EMBEDDING).T
        ]
        return [
            np.stack(byte_grads, axis=1),
            windows.T @ d_activations,
            d_activations.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]

    def _forward(
        self, codes: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the logits, followed by the intermediate values needed for backpropagation."""
        one_hot = segment_ids[:, :, None] == np.arange(1, 4)
        features = np.concatenate(
            [self.embedding[codes], _CHAR_CLASSES[codes], one_hot], axis=2
        )
        shifted = [
            features[:, shift : shift + _SEQUENCE_LENGTH] for shift in range(_WIDTH)
        ]
        windows = np.concatenate(shifted, axis=2).reshape(-1, len(self.filters))
        activations = np.maximum(windows @ self.filters + self.offsets, 0)
        activations = activations.reshape(len(codes), _SEQUENCE_LENGTH, _FILTERS)
        candidate_mask = one_hot[
            :, _WIDTH // 2 : _WIDTH // 2 + _SEQUENCE_LENGTH, 1
        ].astype(np.float32)
        pool_weights = candidate_mask / np.maximum(
            candidate_mask.sum(axis=1, keepdims=True), 1
        )
        pooled = np.hstack(
            [activations.max(axis=1), (pool_weights[:, None] @ activations)[:, 0]]
        )
        return (
            pooled @ self.output + self.bias,
            windows,
            activations,
            pool_weights,
            pooled,
        )


def fit_network(
    findings: Sequence[Finding],
    labels: np.ndarray,
    steps: int = 400,
    batch_size: int = 48,
) -> CharNetwork:
    """Train a network with Adam. Deterministic for the same findings in the same order."""
    rng = np.random.default_rng(0)
    input_dim = _WIDTH * (_EMBEDDING + _CHAR_CLASSES.shape[1] + 3)
    shapes = [(256, _EMBEDDING), (input_dim, _FILTERS), _FILTERS, 2 * _FILTERS, 1]
    weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    first_moments, second_moments = (
        [np.zeros(shape) for shape in shapes] for _ in range(2)
    )
    network, (codes, segment_ids) = CharNetwork(*weights), encode_findings(findings)
    for step in range(1, steps + 1):
        indices = rng.integers(len(labels), size=batch_size)
        grads = network.gradients(codes[indices], segment_ids[indices], labels[indices])
        learning_rate = (
            0.03 * (1 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grads, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def extract_with_context(text: str, start: int, end: int) -> Finding:
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    return before, text[start:end], text[end : end + CONTEXT_CHARS]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _chunk_candidate(before: str, candidate: str, after: str) -> Iterator[Finding]:
    """Split a candidate into chunks with context. The last chunk may overlap to stay full-size."""
    full_text = before + candidate + after
    chunk_size = min(len(candidate), _CANDIDATE_BYTES)
    last_start = len(before) + len(candidate) - chunk_size
    for start in (*range(len(before), last_start, _CANDIDATE_BYTES), last_start):
        yield extract_with_context(full_text, start, start + chunk_size)


def encode_findings(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte rows and segment ids: 1 before, 2 inside and 3 after the candidate."""
    codes, segment_ids = np.zeros(
        (2, len(findings), _SEQUENCE_LENGTH + _WIDTH - 1), np.uint8
    )
    for row, (before, candidate, after) in enumerate(findings):
        parts = (
            before.encode()[-CONTEXT_CHARS:],
            candidate.encode()[:_CANDIDATE_BYTES],
            after.encode()[:CONTEXT_CHARS],
        )
        content_slice = slice(_WIDTH // 2, _WIDTH // 2 + sum(map(len, parts)))
        codes[row, content_slice] = np.frombuffer(b"".join(parts), np.uint8)
        segment_ids[row, content_slice] = np.repeat([1, 2, 3], list(map(len, parts)))
    return codes, segment_ids
