"""Whole Arrow batches of texts as flat arrays: words, hashes and windows.

A batch is cut into slices of a few megabytes, so the arrays stay small
whatever the batch holds; a longer text is a slice of its own.  All hashes are
polynomials modulo 2**64, evaluated as differences of one running sum, so any
span costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

ASCII = np.arange(256)
SPACE = (ASCII == 0x20) | ((ASCII >= 0x09) & (ASCII <= 0x0D))
NOT_SPACE = ~SPACE
LETTER_OR_DIGIT = (ASCII >= 0x80) | ((ASCII >= 0x30) & (ASCII <= 0x39)) \
    | ((ASCII >= 0x41) & (ASCII <= 0x5A)) | ((ASCII >= 0x61) & (ASCII <= 0x7A))
LOWER = np.where((ASCII >= 0x41) & (ASCII <= 0x5A), ASCII + 32, ASCII).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used alone."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]))


def powers(n: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The first n or more powers of a base and of its inverse, modulo 2**64."""
    if which not in _powers or len(_powers[which][0]) < n:
        size = max(n, SLICE_BYTES + 64)
        pair = []
        for base in (_BASES[which], pow(_BASES[which], -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            pair.append(np.cumprod(p, dtype=np.uint64))
        _powers[which] = (pair[0], pair[1])
    return _powers[which]


def running_sum(codes: np.ndarray, which: int = 0) -> np.ndarray:
    """Prefix sums of codes times powers; ``span_hash`` reads spans from them."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes) + 1, which)[0][:len(codes)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of each span; equal spans have equal hashes wherever they stand."""
    return (sums[end] - sums[start]) * powers(len(sums), which)[1][start]


class Texts(NamedTuple):
    """Texts of some rows: their bytes one after the other, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in slices of about ``size`` bytes; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Words of some texts in order: byte spans, 64-bit hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, width: int) -> np.ndarray:
        """Starts of the spans of ``width`` words that lie within one text."""
        last = np.repeat(self.first[1:], self.counts())
        return np.flatnonzero(np.arange(len(last)) + width <= last)


def words(texts: Texts, kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of the bytes that ``kind`` allows; ``lower`` folds A-Z."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = kind[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    sums = running_sum(codes[data])
    return Words(start, end, mix(span_hash(sums, start, end)), np.searchsorted(start, offsets))


def window_hash(code: np.ndarray, start: np.ndarray, width, which: int = 0) -> np.ndarray:
    """Hashes of the spans of ``width`` codes that begin at ``start``."""
    return mix(span_hash(running_sum(code, which), start, start + width, which))


def covered(n: int, start: np.ndarray, width) -> np.ndarray:
    """Which of n places lie in any span that begins at ``start`` and is ``width`` long."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + width, -1)
    return np.cumsum(edge[:-1]) > 0


def kept_words(texts: Texts, found: Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    start, end, row = found.start[keep], found.end[keep], found.row()[keep]
    edge = np.zeros(len(texts.data) + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    gap = end[:-1][row[:-1] == row[1:]]  # the byte behind a word that another one of its text follows
    inside[gap] = True
    data = texts.data.copy()
    data[gap] = 0x20
    data = data[inside].tobytes()
    size = np.bincount(row, end - start + 1, len(texts.offsets) - 1).astype(np.int64)
    size -= size > 0
    stop = np.cumsum(size)
    return [data[b - n:b] for n, b in zip(size.tolist(), stop.tolist())]


def first_of_slice(keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find equal keys before a shuffle, so that only one place of each needs to meet others.

    For places given by their keys and document, says which stands for its key (one in
    the smallest document), which have a key that several documents of this slice
    share, and which have a key that a smaller document has."""
    order = np.lexsort([doc, *keys[::-1]])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    begin = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    smallest = doc[order[begin]]
    largest = doc[order[np.append(begin[1:], len(order))[:len(begin)] - 1]]
    out = np.zeros((3, len(order)), bool)
    out[:, order] = new, (smallest < largest)[group], doc[order] > smallest[group]
    return out[0], out[1], out[2]
