"""Vectorised word and line arithmetic over Arrow text columns.

Tasks receive texts as Arrow arrays.  These helpers view a batch of texts as
one flat byte array and find and hash words, lines and word windows with
NumPy, so no Python object is made per word.  Long batches are cut into
slices of half a megabyte of text; a text longer than that is a slice of its
own, so memory follows the longest single text, never the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses modulo 2**64
_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _powers(step: int, n: int) -> np.ndarray:
    factors = np.full(n, step, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = (_powers(step, SLICE_BYTES + 1) for step in (_STEP, _INVERSE))


class Texts:
    """A slice of texts as flat bytes; ``starts`` and ``ends`` bound each text.  Null texts count as empty."""

    def __init__(self, column: pa.Array) -> None:
        column = column.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        body = column.buffers()[2]
        flat = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
        self.data = flat[offsets[0]:offsets[-1]]
        self.starts, self.ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.n = len(column)

    def lowered(self) -> Texts:
        """The same texts with the letters A to Z in lower case."""
        upper = (self.data >= 65) & (self.data <= 90)
        self.data = self.data + (upper.astype(np.uint8) << 5)
        return self

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every run of bytes other than space, tab and line breaks."""
        if not len(self.data):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        word = ~_SPACE[self.data]
        cut = np.zeros(len(word) + 1, dtype=bool)  # no word reaches from one text into the next
        cut[self.starts] = True
        cut[-1] = True
        begin, end = word.copy(), word.copy()
        begin[1:] &= ~word[:-1] | cut[1:-1]
        end[:-1] &= ~word[1:] | cut[1:-1]
        return np.flatnonzero(begin), np.flatnonzero(end) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every line, split at line feeds."""
        feeds = np.flatnonzero(self.data == 0x0A)
        begin = np.sort(np.concatenate((self.starts, feeds + 1)))
        end = np.sort(np.concatenate((self.ends, feeds)))
        return begin, end

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
        size = len(self.data)
        # Only a single text is longer than a slice; its powers are not kept.
        up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(step, size + 1) for step in (_STEP, _INVERSE))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[:size], out=sums[1:])
        return mix((sums[end] - sums[begin]) * down[begin])


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` holding about ``SLICE_BYTES`` of text each, at least one row."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    reach, first = np.cumsum(lengths, dtype=np.int64), 0
    while first < len(column):
        before = reach[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(reach, before + SLICE_BYTES, side="right")))
        yield first, last
        first = last


def windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + hashes[k:k + n]
    first = np.flatnonzero(owner[:n] == owner[width - 1:])
    return mix(total[first]), first
