"""Words of whole texts, found and hashed in bulk on Arrow's byte buffers.

A batch of texts is one run of UTF-8 bytes with offsets, so a word is a pair of
positions and a word's hash comes from running sums over the bytes. No Python
string is made for a word, which keeps a pass over a corpus close to the speed
of reading it. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 19
#: Odd, and 3 modulo 8, so that its powers differ from one another in their low bits.
BASE = 0x9E3779B97F4A7C13


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes within any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that end at a space, a tab or a line break.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of letters, digits and all that is not ASCII.
LETTER_OR_DIGIT = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all the others; one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number for each byte; A-Z have those of a-z.
VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[LOWER]


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, made as far as they are needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def until(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << max(n - 1, CHUNK).bit_length()
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class Texts(NamedTuple):
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte positions of words; those of text i are bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a text column and where each row starts in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets)


def blocks(texts: Texts, size: int = 4 << 20) -> Iterator[tuple[int, Texts]]:
    """Runs of whole texts of about ``size`` bytes, each with the row it starts at; bounds working memory."""
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(texts.offsets, texts.offsets[first] + size, "right")) - 1)
        yield first, Texts(texts.data, texts.offsets[first : last + 1])
        first = last


def find_words(texts: Texts, word_byte: np.ndarray) -> Words:
    """Longest runs of word bytes; none reaches over the end of its text."""
    low, high = int(texts.offsets[0]), int(texts.offsets[-1])
    inside = word_byte[texts.data[low:high]]
    if not inside.any():
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(len(texts.offsets), np.int64))
    edges = texts.offsets - low
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first, last = edges[:-1][edges[:-1] < high - low], edges[1:][edges[1:] > 0] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    starts = np.flatnonzero(begins) + low
    return Words(starts, np.flatnonzero(ends) + 1 + low, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, *beginnings: int) -> np.ndarray:
    """64-bit hashes of byte spans in ascending order, A-Z taken as a-z.

    With ``beginnings``, a row of hashes for the first so many bytes of each
    span follows for each of them.
    """
    out = np.empty((1 + len(beginnings), len(starts)), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK)))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _Powers.until(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(VALUE[data[low:high]] * up[: high - low], out=total[1:])
        at = starts[i:j] - low
        for row, most in zip(out, (None, *beginnings), strict=True):
            stop = ends[i:j] if most is None else np.minimum(ends[i:j], starts[i:j] + most)
            row[i:j] = (total[stop - low] - total[at]) * down[at]
        i = j
    return mix(out) if beginnings else mix(out[0])


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as Arrow strings, A-Z lower-cased."""
    sizes = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[at]])])


def shingle_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words end at white space and A-Z count as a-z. A text of fewer words, but
    not none, has its whole sequence as its one run.
    """
    for _, block in blocks(texts):
        found = find_words(block, NOT_SPACE)
        hashes = hash_spans(block.data, found.starts, found.ends)
        runs = _runs(hashes, words)
        for low, high in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            if high - low >= words:
                yield np.unique(runs[low : high - words + 1])
            else:
                yield _runs(hashes[low:high], int(high - low))


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    if not words or len(hashes) < words:
        return np.zeros(0, np.uint64)
    total = np.full(len(hashes) - words + 1, words, np.uint64)
    for k in range(words):
        total = total * np.uint64(BASE) + hashes[k : len(hashes) - words + 1 + k]
    return mix(total)
