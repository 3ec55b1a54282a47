"""Vectorised word splitting and hashing of Arrow text columns.

Texts stay in Arrow's byte buffer: words are found and hashed with whole-array NumPy steps instead
of a Python loop over words, which keeps a pass over a corpus at a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers (so that they have inverses modulo 2**64) of the byte and the word polynomial.
BYTE_BASE = 0x9E3779B97F4A7C15 | 1
WORD_BASE = 0xD6E8FEB86659FD93 | 1
SLICE_BYTES = 2_000_000

SPACE, WORD, MARK = 0, 1, 2


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _classes(marks: int) -> np.ndarray:
    table = np.full(256, WORD, np.uint8)
    table[:33] = SPACE
    for byte in range(33, 128):
        if not chr(byte).isalnum():
            table[byte] = marks
    return table


# Byte classes: white space and control bytes split words; letters, digits and all bytes of
# non-ASCII characters form words; ASCII punctuation forms runs of its own, or belongs to words.
PROSE = _classes(MARK)
TOKENS = _classes(WORD)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


class _Powers:
    """Powers of a base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, (self.base,)  # tasks grow their own tables

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(BYTE_BASE), _Powers(WORD_BASE)


class Words(NamedTuple):
    """The words of some texts: row of the text, hash, byte span in ``data``, class, and the bytes."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets (from 0) of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``SLICE_BYTES`` of text, whole rows always."""
    _, offsets = utf8(batch.column(column))
    at, n = 0, batch.num_rows
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), n)
        yield batch.slice(at, to - at)
        at = to


def prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def _spaceless(data: np.ndarray) -> np.ndarray:
    """First bytes and ends of all characters of scripts that set no spaces between words."""
    lead = np.flatnonzero(data >= 0xE0)
    a, b = data[lead], data[lead + 1]
    on = (((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xF0) & (b >= 0xA0) & (b <= 0xAF))  # Chinese, Japanese
          | ((a == 0xE0) & (b >= 0xB8) & (b <= 0xBB))  # Thai, Lao
          | ((a == 0xE1) & (((b >= 0x80) & (b <= 0x82)) | (b == 0x9E) | (b == 0x9F))))  # Burmese, Khmer
    return np.r_[lead[on], lead[on] + np.where(a[on] == 0xF0, 4, 3)]


def split_words(texts: pa.Array, classes: np.ndarray = PROSE, spaceless: bool = False) -> Words:
    """Maximal runs of bytes of one class, hashed without regard to ASCII case.

    With ``spaceless``, each character of a script without spaces between words is a word.
    """
    data, offsets = utf8(texts)
    n = len(data)
    kind = classes[data]
    edge = np.ones(n + 1, bool)
    edge[1:n] = kind[1:] != kind[:-1]
    edge[offsets] = True
    if spaceless:
        edge[_spaceless(data)] = True
    cut = np.flatnonzero(edge)
    start, end = cut[:-1], cut[1:]
    keep = kind[start] != SPACE if n else np.zeros(0, bool)
    start, end = start[keep], end[keep]
    up, down = _BYTES.upto(n + 1)
    sums = prefix_sums(_BYTE_VALUES[_LOWER[data]] * up[:n])
    hashes = mix((sums[end] - sums[start]) * down[start])
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, hashes, start, end, kind[start] if n else np.zeros(0, np.uint8), data, offsets, sums)


def prefix_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words of at least ``size`` bytes, and hashes of their first ``size`` bytes."""
    which = np.flatnonzero(words.end - words.start >= size)
    start = words.start[which]
    down = _BYTES.upto(len(words.data) + 1)[1]
    return which, mix((words.sums[start + size] - words.sums[start]) * down[start])


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order-sensitive hashes of the word runs [start, end)."""
    up, down = _WORDS.upto(len(hashes) + 1)
    sums = prefix_sums(hashes * up[:len(hashes)])
    return mix((sums[end] - sums[start]) * down[start])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word index and hash of every run of ``size`` words inside one text."""
    last = len(words.row) - size + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.row[:last] == words.row[size - 1:])
    return first, span_hashes(words.hash, first, first + size)
