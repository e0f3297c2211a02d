"""Work on whole texts in blocks: bounded groups of rows that meet again later.

Comparing every text's pieces with all others needs two trips: pieces go out
to be counted, and the findings come back to the texts.  Rows are dealt to
blocks by a hash of their id.  Each block sends a piece once however many of
its texts hold it, so a piece that a third of all texts share costs one entry
for each block, and no task gathers all its holders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows (block, id, text) and the number of blocks, each of about `block_bytes` of text.

    Rows without an id are left out: nothing could refer to them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    return rows.select(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block"), "id", "text"), count


def bucket_of(keys: np.ndarray, count: int) -> np.ndarray:
    """Even ranges of 64-bit keys, numbered in the keys' order."""
    high = keys >> np.uint64(32)
    return (high * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def packed(arrays: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def unpacked(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column together, and each one's row number."""
    return _joined([np.frombuffer(x.as_buffer(), dtype) for x in column], dtype)


def packed_ascending(arrays: list[np.ndarray]) -> pa.Array:
    """As `packed`, for ascending 32-bit keys.

    Steps between neighbours are small, so their high bytes are mostly zero;
    kept apart from the low ones, they all but vanish in a compressed shuffle.
    """
    return packed([np.diff(a, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T for a in arrays])


def unpacked_ascending(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """As `unpacked`, for values of `packed_ascending`."""
    steps = [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel() for x in column]
    return _joined([np.cumsum(s, dtype=np.uint32) for s in steps], np.uint32)


def _joined(parts: list[np.ndarray], dtype) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
