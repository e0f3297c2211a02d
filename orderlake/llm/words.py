"""Words of whole Arrow columns as 64-bit hashes, computed in numpy.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  All functions take the words of many texts at
once, so the cost per text is small, and none loops over words in Python.

Hashes are polynomials over random byte values modulo 2**64, followed by a
bit mixer.  Two different word sequences share a hash with odds of about
2**-60, so equal hashes are taken as equal sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different seeds give unrelated orders."""
    x = x + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mixed(np.arange(256, dtype=np.uint64), 7)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII punctuation but the apostrophe and hyphen within words, and white space.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[*range(33, 39), *range(40, 45), 46, 47, *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to n - 1 at least, and their inverses."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _stretches(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair of bounds, wherever it lies."""
    power, inverse = _powers_to(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start])


class Words(NamedTuple):
    """Words of many texts: those of text i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text begins; NULL is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last; a text's end ends a word."""
    solid = ~between[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    opens[filled] = solid[filled]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    closes[last] = solid[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hashed_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Hashes of all words of the texts; `lower` folds A-Z first, `between` marks the bytes that part words."""
    data, bounds = text_bytes(texts)
    start, end = word_bounds(data, bounds, between)
    values = _BYTE_VALUE[_LOWER[data] if lower else data]
    return Words(_stretches(values, start, end), np.searchsorted(start, bounds))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive words within a text, and their first words' positions."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(len(words.hashes)) + width <= ends)
    return _stretches(words.hashes, start, start + width), start


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every shingle with its text's number.

    A text with fewer than `width` words is one shingle; without words, none.
    """
    windows, start = window_hashes(words, width)
    owner = np.searchsorted(words.first, start, side="right") - 1
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < width))
    whole = _stretches(words.hashes, words.first[short], words.first[short + 1])
    return np.concatenate([windows, whole]), np.concatenate([owner, short])


def in_chunks(batch: pa.RecordBatch | pa.Table, text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most `size` bytes of text, or one longer row."""
    lengths = np.diff(text_bytes(batch.column(text))[1])
    begin, held = 0, 0
    for i, length in enumerate(lengths):
        if held + length > size and i > begin:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += length
    if begin < len(lengths):
        yield batch.slice(begin)
