"""Remove passages that an earlier text already holds.

Every window of `width` words is hashed with a rolling (Rabin-Karp) hash and
looked up among the windows of all texts.  Of each repeated window the text
with the smallest id keeps its copy; in all others its words go.  Windows that
overlap or touch merge into maximal removed intervals.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.blocks import bucket_of, in_blocks, packed, runs, unpacked
from orderlake.llm.words import hashed_words, in_chunks, window_hashes

_SCHEMA = "id long, text string, words long, removed long, intervals array<struct<start:long,end:long>>"


def _windows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text's row number and first word of every window, and the word count of each text."""
    hashes, owners, starts, counts, base, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, 0
    for batch in table.to_batches():
        for chunk in in_chunks(batch, "text"):
            words = hashed_words(chunk.column("text"))
            hashed, start = window_hashes(words, width)
            hashes.append(hashed)
            owners.append(np.searchsorted(words.first, start, side="right") - 1 + base)
            starts.append(start + seen)
            counts.append(np.diff(words.first))
            base += len(chunk)
            seen += len(words.hashes)
    return np.concatenate(hashes), np.concatenate(owners), np.concatenate(starts), np.concatenate(counts)


def _send(count: int, width: int):
    """A block's distinct windows, each with the smallest id that holds it, dealt to buckets."""

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        window, owner, _, _ = _windows(table, width)
        window, at = np.unique(window, return_index=True)
        bucket = bucket_of(window, count)
        # In the ids' order within a bucket, so that the ids compress well.
        order = np.lexsort((at, bucket))
        cut = runs(bucket[order])
        split = lambda values: packed(np.split(values[order], cut[1:]) if len(cut) else [])
        return pa.table(
            {
                "bucket": pa.array(bucket[order][cut], pa.int64()),
                "block": pa.array(np.full(len(cut), key[0].as_py()), pa.int64()),
                "windows": split(window),
                "ids": split(ids[owner[at]]),
            }
        )

    return send


def _meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For each block the windows that a smaller id in another block holds."""
    window, row = unpacked(table.column("windows"), np.uint64)
    ids, _ = unpacked(table.column("ids"), np.int64)
    order = np.argsort(window, kind="stable")
    first = runs(window[order])
    least = np.empty(len(ids), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(ids))))
    later = np.flatnonzero(ids > least)
    cut = np.searchsorted(row[later], np.arange(1, table.num_rows))
    return pa.table({"block": table.column("block"), "windows": packed(np.split(window[later], cut))})


def _cut(width: int):
    """Drop the covered words of a block's texts."""

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, later: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        window, owner, start, counts = _windows(table, width)
        elsewhere = np.isin(window, unpacked(later.column("windows"), np.uint64)[0])
        _, at, same = np.unique(window, return_index=True, return_inverse=True)
        begins = start[elsewhere | (ids[owner] > ids[owner[at]][same])]
        first = np.concatenate([[0], np.cumsum(counts)])
        cover = np.zeros(first[-1] + width + 1, np.int64)
        np.add.at(cover, begins, 1)
        np.add.at(cover, begins + width, -1)
        keep = np.cumsum(cover)[: first[-1]] == 0
        texts, gone, intervals = [], [], []
        for i, text in enumerate(table.column("text")):
            own = keep[first[i] : first[i + 1]]
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            gone.append(len(own) - int(own.sum()))
            if gone[-1]:
                edges = np.flatnonzero(np.diff(np.concatenate([[True], own, [True]]).astype(np.int8)))
                intervals.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                words = compress(words, own)
            else:
                intervals.append([])
            texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pa.table(
            {
                "id": pa.array(ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
                "words": pa.array(counts, pa.int64()),
                "removed": pa.array(gone, pa.int64()),
                "intervals": pa.array(intervals, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            }
        )

    return cut


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13) -> DataFrame:
    """Rows (id, text, words, removed, intervals), one for each text with an id.

    Words are runs of characters other than ASCII white space.  `text` joins
    the kept words with single spaces, `intervals` are the removed stretches
    by word position, end exclusive.  Windows are judged on the input, not on
    what is left.  Repeats within one text stay.  A NULL, empty or blank text
    gives an empty one with 0 words.  Rows that share an id count as equally
    early, so neither removes from the other.  Other columns are ignored.
    """
    rows, count = in_blocks(docs, id_col, text_col)
    sent = rows.groupBy("block").applyInArrow(_send(count, width), "bucket long, block long, windows binary, ids binary")
    later = sent.groupBy("bucket").applyInArrow(_meet, "block long, windows binary")
    return rows.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(_cut(width), _SCHEMA)
