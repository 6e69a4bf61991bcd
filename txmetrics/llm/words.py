"""Tokenize batches of text into dictionary-encoded words without a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target slice size. Working memory is a multiple of this, unless a single text is longer.
SLICE_BYTES = 4 << 20

WHITESPACE = b" \t\n\v\f\r"

# Spark SQL type for an array of half-open ranges.
SPANS_TYPE = "array<struct<start: int, end: int>>"


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts. Text `i` has the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.

    The vocabulary is ordered by first occurrence.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_text(self) -> pa.ListArray:
        """Return the word codes grouped by text."""
        return make_list_array(self.bounds, self.codes)


def iter_text_slices(
    texts: pa.Array, max_bytes: int
) -> Iterator[tuple[int, pa.LargeBinaryArray]]:
    """Yield `(start index, slice)` for evenly sized slices of whole texts, up to about `max_bytes`."""
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).to_numpy()
    end_offsets = np.cumsum(sizes)
    total_bytes = int(sizes.sum())
    split_offsets = np.linspace(0, total_bytes, total_bytes // max_bytes + 2)[1:-1]
    starts = np.unique(
        np.append(0, np.searchsorted(end_offsets, split_offsets))
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield start, texts.slice(start, end - start)


def make_translation_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a `find_words` table that maps `separators` to spaces and optionally lowercases ASCII."""
    table = bytes(range(256)).translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    return table.lower() if lower_case else table


def find_words(texts: pa.LargeBinaryArray, table: bytes) -> EncodedWords:
    """Translate the texts with `table`, split them on spaces and dictionary-encode the words."""
    raw, offsets = content(texts)
    data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
    in_word = data != ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    return _dictionary_encode_words(
        _binary_array_from_offsets(data, boundaries).filter(is_word),
        boundaries[:-1][is_word],
        offsets,
    )


def split_at_boundaries(
    texts: pa.LargeBinaryArray, can_split: np.ndarray
) -> EncodedWords:
    """Split texts between adjacent bytes `a` and `b` where `can_split[a, b]`, keeping every byte."""
    data, offsets = content(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(
        _binary_array_from_offsets(data, boundaries), boundaries[:-1], offsets
    )


def merge_vocabulary(
    existing: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's index once new words are appended to `existing`, and those new words."""
    matches = pc.index_in(existing, vocabulary)
    indices = np.full(len(vocabulary), -1, np.int32)
    indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
    new_words = vocabulary.filter(indices < 0)
    indices[indices < 0] = len(existing) + np.arange(len(new_words))
    return indices, new_words


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_codes(codes: pa.ListArray, expansions: pa.ListArray) -> pa.ListArray:
    """Flat-map each list in `codes`, replacing every code with its elements in `expansions`."""
    offsets = codes.offsets.to_numpy()
    expanded = expansions.take(codes.flatten())
    return make_list_array(
        expanded.offsets.to_numpy()[offsets - offsets[0]], expanded.values
    )


def pack_codes(bounds: np.ndarray, codes: np.ndarray) -> pa.BinaryArray:
    """Encode each text's codes as unsigned LEB128 varints. All codes must be below 2^28."""
    shifted = codes[:, None] >> np.arange(0, 28, 7, dtype=codes.dtype)
    is_used = (shifted > 0) | (np.arange(4) == 0)
    varint_bytes = shifted.astype(np.uint8) & 127 | (shifted > 127).view(np.uint8) << 7
    byte_offsets = np.cumulative_sum(is_used.sum(axis=1), include_initial=True)
    return _binary_array_from_offsets(varint_bytes[is_used], byte_offsets[bounds]).cast(
        pa.binary()
    )


def unpack_codes(packed: pa.BinaryArray) -> pa.ListArray:
    """Decode the varints written by `pack_codes` into lists of codes."""
    data, offsets = content(packed.cast(pa.large_binary()))
    last_byte_indices = np.flatnonzero(data < 128)
    codes = data[last_byte_indices].astype(np.int32)
    lengths = np.diff(last_byte_indices, prepend=-1)
    for i in range(1, 4):
        pending = np.flatnonzero(lengths > i)
        codes[pending] = (
            codes[pending] << 7 | data[last_byte_indices[pending] - i] & 127
        )
    return make_list_array(np.searchsorted(last_byte_indices, offsets), codes)


def merge_word_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent `[start, end)` word spans within each text.

    `starts` and `ends` are word indices across all texts; returned spans are relative to their text.
    """
    order = np.argsort(starts, kind="stable")
    starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    base = bounds[text_ids[is_start]]
    ends = [
        (pos - base).astype(np.int32)
        for pos in (starts[is_start], max_ends[np.roll(is_start, -1)])
    ]
    spans = pa.StructArray.from_arrays(ends, ["start", "end"])
    return make_list_array(
        np.searchsorted(text_ids[is_start], np.arange(len(bounds))), spans
    )


def content(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their zero-based offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _binary_array_from_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _dictionary_encode_words(
    words: pa.LargeBinaryArray, starts: np.ndarray, offsets: np.ndarray
) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
