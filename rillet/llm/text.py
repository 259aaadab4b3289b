"""Words of UTF-8 text as numpy arrays, and 64-bit hashes of runs of words.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = " \t\n\v\f\r"
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[list(BLANKS.encode())] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, by doubling; kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.ones(1, dtype=np.uint64)
        while len(table) < n:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """Hashes of any run of values in O(1) each, from prefix sums of a polynomial hash."""

    def __init__(self, values: np.ndarray) -> None:
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, n), out=self._sums[1:])
        self._inverse = _power_table(pow(_BASE, -1, 1 << 64), n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        run = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(run + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Words:
    """The words of several texts: byte spans, and each text's range of words.

    ``first[i]:first[i + 1]`` are the words of text ``i``; null texts have none.
    """

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
        held = texts.buffers()[2]
        low, high = int(offsets[0]), int(offsets[-1])
        self.data = np.frombuffer(held, dtype=np.uint8)[low:high] if held and high > low else np.zeros(0, np.uint8)
        offsets = offsets - low
        size = len(self.data)
        solid = np.zeros(size + 2, dtype=bool)
        np.logical_not(_IS_BLANK[self.data], out=solid[1:-1])
        opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        bounds = offsets[(offsets > 0) & (offsets < size)]
        opens[bounds] = solid[1:-1][bounds]
        closes[bounds - 1] = solid[1:-1][bounds - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return RunHashes(self.data.astype(np.uint64) + np.uint64(1))(self.start, self.end)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``most`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)
