"""Vectorised word, shingle and window hashes over whole Arrow text columns.

A batch of texts is one array of UTF-8 bytes with offsets, so numpy works on all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
#: Bytes that numpy handles at once; a single longer text is handled alone.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
#: Blank, tab, newline, vertical tab, form feed and carriage return part words.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = x ^ (x >> U(32))
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(32)
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(32)
    return x


_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODE.copy()
_FOLDED[65:91] = _CODE[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def _room(n: int) -> int:
    return max(SLICE + 1, 1 << n.bit_length())


def text_slices(column: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows with about ``limit`` bytes: first row, end row, bytes, offsets.

    NULL counts as empty text.  Texts are never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` turns two places of it into the hash of the bytes between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODE)[data] * _powers(_room(len(data)))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``[starts, ends)``; equal strings have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(_room(len(sums) - 1))[1][starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (with the total at the end)."""
    word = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = word
    after[offsets] = False
    starts = np.flatnonzero(word & ~before[:-1])
    ends = np.flatnonzero(word & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with each text's first word; A-Z count as a-z if ``fold_case``."""
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(prefix_sums(data, fold_case), starts, ends), firsts


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    for first, end, data, offsets in text_slices(column):
        words, firsts = word_hashes(data, offsets)
        n = len(words)
        joined = np.full(max(0, n - width + 1), width, np.uint64)
        for k in range(width):
            joined = mix(joined * U(_BASE) + words[k : k + len(joined)])
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b == a:
                yield words[:0]
            else:
                whole = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    whole = mix(whole * U(_BASE) + words[k : k + 1])
                yield whole
