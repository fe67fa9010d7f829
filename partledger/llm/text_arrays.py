"""Words of many texts at once, as numpy arrays over an Arrow text column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15


def word_bytes() -> np.ndarray:
    """Table from byte to folded byte: a-z for A-Z, 0 for what separates words.

    Words consist of ASCII letters and digits and of all characters beyond ASCII.
    """
    table = np.zeros(256, np.uint8)
    for a, b in (("0", "9"), ("a", "z"), ("\x80", "\xff")):
        table[ord(a):ord(b) + 1] = np.arange(ord(a), ord(b) + 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


@dataclass
class Words:
    """Folded bytes of consecutive texts and the words in them.

    ``first`` and ``last`` are the index of the first row and one past the last; ``start``
    and ``end`` are byte positions in ``folded``; ``offsets`` are those of the rows' texts,
    which have a separator before, between and after them.
    """

    first: int
    last: int
    folded: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def row_bounds(self) -> np.ndarray:
        """Index of each row's first word, and the number of words."""
        return np.searchsorted(self.start, self.offsets)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; a null has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def pieces(column: pa.Array, table: np.ndarray, piece_bytes: int = PIECE_BYTES) -> Iterator[Words]:
    """Split a column into runs of whole rows of about ``piece_bytes``, with their words."""
    data, offsets = text_buffer(column)
    first, n = 0, len(column)
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1)
        sizes = np.diff(offsets[first:last + 1])
        own = np.r_[1, np.cumsum(sizes + 1) + 1]
        folded = np.zeros(own[-1], np.uint8)
        for to, begin, size in zip(own, offsets[first:last], sizes, strict=False):
            folded[to:to + size] = table[data[begin:begin + size]]
        inside = folded != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        yield Words(first, last, folded, own, edges[::2], edges[1::2])
        first = last


def _powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a factor, modulo 2**64."""
    powers = np.full(n, factor, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64, out=powers)


def prefix_hashes(folded: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` gets the hash of any span."""
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(folded)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes: the same for the same bytes, wherever they are."""
    inverse = _powers(pow(_FACTOR, -1, 1 << 64), len(sums))
    mixed = (sums[end] - sums[start]) * inverse[start]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))
