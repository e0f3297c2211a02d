"""A minimal perfect hash of 64-bit keys: every key gets its own place, with no place left over.

Keys are hashed into a row of slots a little longer than their number.  A slot
that only one key hits is that key's; keys that collide go on to the next,
shorter row.  A key's place is the number of taken slots before its own, which
one bit a slot and a running count a byte give.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from orderlake.llm.words import mixed


class PairIndex(NamedTuple):
    """`taken` marks the slots of all rows, `before` counts the taken ones up to each byte, `ends` bounds the rows."""

    taken: np.ndarray
    before: np.ndarray
    ends: np.ndarray


def _slots(keys: np.ndarray, row: int, size: int) -> np.ndarray:
    return (mixed(keys.astype(np.uint64), 11 + row) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray, spare: float = 1.5) -> PairIndex:
    """Index distinct keys; `spare` slots a key trade size for fewer rows."""
    rows, ends = [], [0]
    while len(keys):
        size = -(-int(spare * len(keys)) // 8) * 8 + 8
        slot = _slots(keys, len(rows), size)
        alone = np.bincount(slot, minlength=size) == 1
        rows.append(np.packbits(alone, bitorder="little"))
        ends.append(ends[-1] + size)
        keys = keys[~alone[slot]]
    taken = np.concatenate([np.zeros(0, np.uint8), *rows])
    return PairIndex(taken, np.concatenate([[0], np.cumsum(np.bitwise_count(taken), dtype=np.int64)]), np.array(ends))


def places(index: PairIndex, keys: np.ndarray) -> np.ndarray:
    """Each key's place from 0.  Keys that were not indexed get any place, or -1: compare the key kept there."""
    found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for row, (start, end) in enumerate(zip(index.ends, index.ends[1:])):
        slot = start + _slots(keys[left], row, end - start)
        byte, bit = index.taken[slot >> 3], (slot & 7).astype(np.uint8)
        hit = (byte >> bit) & 1 == 1
        below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
        found[left[hit]] = (index.before[slot >> 3] + below)[hit]
        left = left[~hit]
    return found
