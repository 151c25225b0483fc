"""Vectorised word and word-run hashing over Arrow string columns.

Texts stay in their Arrow buffers: a polynomial prefix hash over the bytes
gives every word a 64-bit hash, and the same hash over words gives every run
of words one, so a block of texts is handled by a few numpy passes instead of
a Python loop over words. Equal words and runs hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 19

#: Rows that Spark hands to Python at once; texts take kilobytes, so its usual 10,000 take much memory.
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that belong to words: all but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words: ASCII letters and digits, and all of non-ASCII characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = max(size, 2 * len(_powers[0]))
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class RunHash:
    """Hashes of arbitrary runs of a sequence of 64-bit values, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _power_tables(len(values) + 1)
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each pair of bounds."""
        return mix((self._prefix[end] - self._prefix[start]) * self._inverse[start])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each length in ``counts``, joined."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


class Words:
    """The words of a block of texts.

    ``hashes`` has one 64-bit hash per word (A-Z lower-cased), ``bounds[i]`` to
    ``bounds[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are
    byte positions in the block, ``first_byte[i]`` is where text ``i`` begins.
    A null text counts as empty.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        # A blank after each text keeps the words of neighbours apart.
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        parted = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), blank, nothing)
        offsets = np.frombuffer(parted.buffers()[1], np.int64)[parted.offset : parted.offset + len(parted) + 1]
        self.data = np.frombuffer(parted.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.first_byte = offsets - offsets[0]
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = word_bytes[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.byte_runs = RunHash(_BYTES[LOWER[self.data]])
        self.hashes = self.byte_runs.of(self.start, self.end)
        self.bounds = np.searchsorted(self.start, self.first_byte)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and how many each text has.

        A text of fewer words has one run, its whole sequence; one of no words has none.
        """
        counts = np.where(self.counts >= size, self.counts - size + 1, np.minimum(self.counts, 1))
        start = ranges(self.bounds[:-1], counts)
        end = np.minimum(start + size, np.repeat(self.bounds[1:], counts))
        return RunHash(self.hashes).of(start, end), counts


def limit_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python in batches of ``BATCH_ROWS``, unless its own are smaller."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row slices that hold about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
