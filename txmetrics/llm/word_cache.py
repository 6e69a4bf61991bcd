"""Cache a list of integers per word, so each worker computes most words only once."""

from collections.abc import Callable

import pyarrow as pa

from txmetrics.llm.words import merge_vocabulary

_COMPUTE_BATCH_SIZE = 8192


class WordCache:
    """Memoizes `compute`, which maps each word in a batch to a list of 32-bit integers.

    Entries are stored in Arrow arrays, using a fifth of the memory of Python objects. When the
    cache exceeds `max_bytes`, the newer half is evicted, since frequent words tend to appear early.
    Eviction does not affect results.
    """

    def __init__(
        self,
        compute: Callable[[pa.LargeBinaryArray], pa.ListArray],
        max_bytes: int = 40 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._lists = pa.array([], pa.list_(pa.int32()))

    def lists(self, vocabulary: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the integer list for each word, computing cache misses. Words must be distinct."""
        if self._words.nbytes + self._lists.nbytes > self._max_bytes:
            midpoint = len(self._words) // 2
            self._words, self._lists = self._words[:midpoint], self._lists[:midpoint]
        indices, misses = merge_vocabulary(self._words, vocabulary)
        batches = [
            misses.slice(i, _COMPUTE_BATCH_SIZE)
            for i in range(0, len(misses), _COMPUTE_BATCH_SIZE)
        ]
        self._lists = pa.concat_arrays([self._lists, *map(self._compute, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._lists.take(indices)
