"""Word and phrase hashes of whole Arrow text batches, computed with numpy.

Texts stay in Arrow's UTF-8 buffer.  All separators are ASCII, so splitting the
bytes gives the same words as splitting the characters.  ``text_chunks`` bounds
the memory of one step: it hands out a few megabytes of text at a time (a longer
text comes alone), whatever the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_MUL = np.uint64(0x9E3779B97F4A7C15)
_MUL2 = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Byte classes: 0 separates words; a change between other classes starts a new word.
SPACED = np.ones(256, dtype=np.uint8)
SPACED[[9, 10, 11, 12, 13, 32]] = 0

ALNUM = np.zeros(256, dtype=np.uint8)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = 1

WORDS_AND_MARKS = np.where(ALNUM == 1, 1, 2 * SPACED).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MUL
    return (h ^ (h >> np.uint64(29))) * _MUL2


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(start, stop)`` that hold at most ``limit`` bytes, or one row."""
    offsets = text_bytes(texts)[1]
    start, rows = 0, len(texts)
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offset of each row; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a chunk of texts: hashes, byte ranges, and the words of row i at first[i]:first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each position, and whether they lie in one text."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        h = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            h = h * _MUL + self.hashes[k : n - size + 1 + k]
        last = np.repeat(self.first[1:], np.diff(self.first))[: n - size + 1]
        return mix(h), np.arange(n - size + 1) + size <= last


def read_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Split texts into words by byte class and hash each word."""
    n = len(data)
    if lower:
        data = LOWER[data]
    kind = classes[data]
    edge = np.empty(n + 1, bool)
    edge[0] = edge[n] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    inside = kind[starts] != 0
    starts, ends = starts[inside], ends[inside]
    sizes = ends - starts
    eight = np.ndarray((n + 1,), "<u8", buffer=np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    hashes = mix(sizes.astype(np.uint64) + _MUL)
    left, at = np.arange(len(starts)), 0
    while len(left):
        rest = sizes[left] - at
        part = eight[starts[left] + at] & _LOW_BYTES[np.minimum(rest, 8)]
        hashes[left] = mix(hashes[left] ^ part)
        left, at = left[rest > 8], at + 8
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def hash_phrase(phrase: str, classes: np.ndarray = SPACED, lower: bool = False) -> np.ndarray:
    """Word hashes of one short string."""
    data = np.frombuffer(phrase.encode(), np.uint8)
    return read_words(data, np.array([0, len(data)]), classes, lower).hashes
