"""Find stretches of text that repeat the same words over and over, and shorten them to one period.

A run repeats its first `period` words at least four times in all.  Periods are
taken in octaves.  For each octave a text is laid out in overlapping tiles
around boundaries that lie one shortest period apart, so every run of the
octave holds a boundary with half of the run's length to spare.  A tile is
solved by itself: for each period, how far the words after and before the
boundary agree with those one period on.  What tiles find of one run are
fragments of it; they meet by text and period, and join where they touch.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.words import hashed_words, in_chunks

REPEATS = 4
LEAST_WORDS = 6
#: Comparisons of one block of tiles, which bounds the memory that a long text takes.
BLOCK = 1 << 20
_BASE = np.uint64(0xD1342543DE82EF95)


class _Words:
    """Words of many texts, of which any two equally long stretches compare at once."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        self.first = first
        self.power = np.ones(len(hashes) + 1, np.uint64)
        np.multiply.accumulate(np.full(len(hashes), _BASE), out=self.power[1:])
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.power[:-1])])

    def agree(self, at: np.ndarray, period: np.ndarray, length: int) -> np.ndarray:
        """Whether `length` words from `at` on equal those one period later."""
        own, later = self.total[at + length] - self.total[at], self.total[at + period + length] - self.total[at + period]
        return own * self.power[period] == later


def _tiles(words: _Words, octave: int) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (boundary, period, text begin, text end) whose words agree for two shortest periods from the boundary on."""
    step = 1 << octave
    count = np.maximum(0, (np.diff(words.first) - 3 * step) // step + 1)
    text = np.repeat(np.arange(len(count)), count)
    boundary = words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * step
    periods = np.arange(step, 2 * step)
    rows = max(1, BLOCK // step)
    for start in range(0, len(boundary), rows):
        at, end = boundary[start : start + rows, None], words.first[text[start : start + rows] + 1][:, None]
        inside = at + periods + 2 * step <= end
        row, column = np.nonzero(inside)
        at, period = at[row, 0], periods[column]
        found = words.agree(at, period, 2 * step)
        own = text[start : start + rows][row[found]]
        yield at[found], period[found], words.first[own], words.first[own + 1]


def _reach(words: _Words, octave: int, at: np.ndarray, period: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each agreement goes back and on, up to the neighbouring boundaries' own tiles."""
    low, high = at.copy(), at + (2 << octave)
    for length in (1 << k for k in range(octave, -1, -1)):
        back = np.flatnonzero(low - length >= begin)
        back = back[words.agree(low[back] - length, period[back], length)]
        low[back] -= length
        on = np.flatnonzero(high + period + length <= end)
        on = on[words.agree(high[on], period[on], length)]
        high[on] += length
    return low, high


def _joined(begin: np.ndarray, period: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragments of one text and period that touch, as one."""
    order = np.lexsort((low, period, begin))
    begin, period, low, high = (x[order] for x in (begin, period, low, high))
    group = np.cumsum((np.diff(begin, prepend=-1) != 0) | (np.diff(period, prepend=-1) != 0)) * (high.max(initial=0) + 1)
    reached = np.maximum.accumulate(high + group)
    new = np.flatnonzero(np.concatenate([[True], (low + group)[1:] > reached[:-1]])[: len(low)])
    return begin[new], period[new], low[new], np.maximum.reduceat(high, new) if len(new) else high


def _fragments(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    for batch in batches:
        for chunk in in_chunks(batch, "text"):
            hashed = hashed_words(chunk.column("text"))
            words, longest = _Words(*hashed), np.diff(hashed.first).max(initial=0)
            octave = 0
            while REPEATS << octave <= longest:
                for at, period, begin, end in _tiles(words, octave):
                    begin, period, low, high = _joined(begin, period, *_reach(words, octave, at, period, begin, end))
                    if len(low):
                        # Texts without words begin where the next one does; the last one that begins there has the words.
                        row = pa.array(np.searchsorted(hashed.first, begin, side="right") - 1)
                        yield pa.record_batch({"id": chunk.column("id").take(row), "mark": chunk.column("mark").take(row), "period": period, "low": low - begin, "high": high - begin})
                octave += 1


def _kept_words(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text's words but those that a run repeats, joined by single spaces; NULL for texts without runs."""
    kept = []
    for text, found in zip(texts, runs):
        if not found.is_valid:
            kept.append(None)
            continue
        words = text.as_py().encode("utf-8", "surrogatepass").split()
        start, length, period = (found.values.field(name).to_numpy() for name in ("start", "length", "period"))
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        kept.append(b" ".join(compress(words, np.cumsum(cover)[:-1] == 0)).decode("utf-8", "surrogatepass"))
    return pa.array(kept, pa.string())


def without_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, words, runs, text), one for each row with an id.

    `runs` lists every run as (start, length, period) in words, by start, then
    period: a stretch of at least LEAST_WORDS words and REPEATS times its
    smallest period, as long as it can be.  `text` has the words that no run
    repeats, joined by single spaces; a run's first period stays.  Words are
    runs of characters other than ASCII white space.  NULL, empty and blank
    texts have no words and no runs.  Rows that share an id are judged apart;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    rows = rows.withColumn("mark", F.xxhash64("text"))
    found = rows.mapInArrow(_fragments, "id long, mark long, period long, low long, high long")
    same = Window.partitionBy("id", "mark", "period").orderBy("low", "high")
    apart = F.col("low") > F.max("high").over(same.rowsBetween(Window.unboundedPreceding, -1))
    whole = found.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long")).withColumn("stretch", F.sum("apart").over(same.rowsBetween(Window.unboundedPreceding, 0))).groupBy("id", "mark", "period", "stretch").agg(
        F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length")
    ).where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= REPEATS * F.col("period")))
    # Multiples of a run's period give the same stretch again.
    runs = whole.groupBy("id", "mark", "start", "length").agg(F.min("period").alias("period"))
    listed = runs.groupBy("id", "mark").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    listed = listed.withColumn("runs", F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))))
    shortened = F.arrow_udf(_kept_words, "string")
    joined = rows.join(listed, ["id", "mark"], "left").withColumn("shortened", shortened(F.when(F.col("runs").isNotNull(), F.col("text")), "runs"))
    split = F.filter(F.split(F.coalesce("text", F.lit("")), "[ \t-\r]+"), lambda w: w != "")
    return joined.withColumn("split", split).select(
        "id", F.size("split").cast("long").alias("words"), F.coalesce("runs", F.array().cast(listed.schema["runs"].dataType)).alias("runs"),
        F.coalesce("shortened", F.array_join("split", " ")).alias("text"),
    )
