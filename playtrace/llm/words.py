"""Words of whole texts as NumPy arrays, read straight from Arrow buffers.

A word is a run of bytes other than space and the control characters 0x09-0x0D.  Its hash is a 64-bit polynomial
over its bytes, so equal words have equal hashes in every task.  Two different words, or windows of words, share a
hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are worked out at a time; a longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.Generator(np.random.PCG64(20))
BYTE = _random.integers(0, 2**64, 256, np.uint64)
_LOWER = BYTE.copy()
_LOWER[ord("A"):ord("Z") + 1] = BYTE[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 2**64))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        size = max(n, 1 << 16)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 2 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: np.uint64 = _STEP) -> np.ndarray:
    """Hash of each slice values[start:end] of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(step, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_inverse(step), len(values) + 1)[starts])


@dataclass
class TextBlock:
    """Some whole texts: bytes, byte bounds of each text, and their words in order."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.starts, self.bounds)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Hash of each word; with fold_case, A-Z count as a-z."""
        return span_hashes((_LOWER if fold_case else BYTE)[self.data], self.starts, self.ends)

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words, whichever texts they are in."""
    at = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, at, at + size, _WORD_STEP)


def window_starts(word_bounds: np.ndarray, size: int) -> np.ndarray:
    """True for each word at which a window of `size` words of the same text starts."""
    starts = np.zeros(int(word_bounds[-1]) + 1, np.int32)
    long = np.diff(word_bounds) >= size
    np.add.at(starts, word_bounds[:-1][long], 1)
    np.add.at(starts, word_bounds[1:][long] - size + 1, -1)
    return np.cumsum(starts[:-1]) > 0


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """True for each of n words inside a window of `size` words that begins at one of `starts`."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, np.minimum(starts + size, n), -1)
    return np.cumsum(marks[:-1]) > 0


def block_of(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE) -> TextBlock:
    """Texts that follow each other in `data`, with their words; `gaps` says which bytes part them."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    return TextBlock(data, bounds, np.flatnonzero(first), np.flatnonzero(last) + 1)


def text_blocks(batch: pa.RecordBatch, column: str = "text", gaps: np.ndarray = SPACE,
                size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """The batch in slices of about `size` bytes of text, each with the words of its texts; null counts as empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at), block_of(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], gaps)
        at = to
    # Python workers outlive their tasks, so what they hold would be missing in later steps.
    _powers.clear()
    pa.default_memory_pool().release_unused()


def text_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `size` bytes of a column; a longer text is taken alone or with few others."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(ends)]):
        yield batch.slice(a, b - a)
