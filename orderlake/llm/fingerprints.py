"""MinHash fingerprints of texts, and near copies found through them.

A fingerprint holds, for each of `HASHES` random universal hash functions, 16
bits of the smallest value over the text's word shingles.  The share of equal
places estimates the Jaccard similarity of two texts' shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.blocks import packed, unpacked
from orderlake.llm.components import components
from orderlake.llm.storage import kept
from orderlake.llm.words import hashed_words, in_chunks, mixed, shingles

HASHES, WIDTH = 64, 5
#: About how many shingles one task compares with as many others.
PART_GRAMS = 1 << 18
_FACTOR = mixed(np.arange(HASHES, dtype=np.uint64), 21) | np.uint64(1)
_SHIFT = mixed(np.arange(HASHES, dtype=np.uint64), 22)


def signatures(texts: pa.Array, width: int = WIDTH) -> np.ndarray:
    """One row of `HASHES` 16-bit values for each text; texts without words get the same row."""
    out = [np.zeros((0, HASHES), np.uint16)]
    for chunk in in_chunks(pa.record_batch({"text": texts}), "text"):
        gram, owner = shingles(hashed_words(chunk.column("text"), lower=True), width)
        order = np.argsort(owner, kind="stable")
        gram, owner = gram[order], owner[order]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        own = np.full((len(chunk), HASHES), 0xFFFF, np.uint16)
        if len(first):
            for k in range(HASHES):
                own[owner[first], k] = np.minimum.reduceat(gram * _FACTOR[k] + _SHIFT[k], first) >> np.uint64(40)
        out.append(own)
    return np.concatenate(out)


def as_binary(signature: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in signature], pa.binary())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places, row by row."""
    return (a == b).mean(axis=1)


def following(docs: DataFrame) -> DataFrame:
    """Rows (id, follower): the next id in ascending order; after the last comes the first.

    Ids are ordered in ranges, and only each range's first id is looked up
    beyond it, so no task sees all ids.
    """
    ranged = kept(docs.select("id").distinct().repartitionByRange("id").withColumn("range", F.spark_partition_id()))
    heads = ranged.groupBy("range").agg(F.min("id").alias("head"))
    beyond = heads.select("range", F.lead("head").over(Window.orderBy("range")).alias("beyond"), F.min("head").over(Window.partitionBy()).alias("start"))
    inner = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return ranged.select("id", "range", inner.alias("inner")).join(beyond, "range").select("id", F.coalesce("inner", "beyond", "start").alias("follower"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare it with that and with its neighbour.

    The edit replaces the last quarter of the text's characters, rounded down,
    by as many from the beginning of the next text in id order (or all it
    has).  Rows: id, chars, edited (the edited text), fingerprint and
    edited_fingerprint (binary), near_edited and near_next (0 to 1).  A NULL
    text counts as empty.  Rows without an id are left out.  Rows that repeat an
    id give a result each; if the next id has several texts, the one whose
    beginning sorts first is taken.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("id IS NOT NULL")
    taken = rows.groupBy("id").agg(F.floor(F.max(F.length("text")) / 4).alias("taken"))
    follow = following(rows).join(taken, "id").select(F.col("id").alias("before"), F.col("follower").alias("id"), "taken")

    def lend(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            mark = as_binary(signatures(batch.column("text")))
            yield pa.record_batch({"id": batch.column("before"), "head": batch.column("head"), "next_mark": mark})

    heads = rows.join(follow, "id").select("before", "text", F.expr("substring(text, 1, int(taken))").alias("head"))
    lent = heads.mapInArrow(lend, "id long, head string, next_mark binary").groupBy("id").agg(F.min(F.struct("head", "next_mark")).alias("lent")).select("id", "lent.*")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            own, edited = signatures(batch.column("text")), signatures(batch.column("edited"))
            after = np.frombuffer(b"".join(batch.column("next_mark").to_pylist()), np.uint16).reshape(-1, HASHES)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "chars": batch.column("chars"),
                    "edited": batch.column("edited"),
                    "fingerprint": as_binary(own),
                    "edited_fingerprint": as_binary(edited),
                    "near_edited": pa.array(likeness(own, edited)),
                    "near_next": pa.array(likeness(own, after)),
                }
            )

    chars = F.length("text").cast("long")
    stays = F.expr("substring(text, 1, length(text) - int(floor(length(text) / 4)))")
    both = rows.join(lent, "id").select("id", "text", chars.alias("chars"), F.concat(stays, F.expr("substring(head, 1, int(floor(length(text) / 4)))")).alias("edited"), "next_mark")
    return both.mapInArrow(compare, "id long, chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")


def _band_keys(bands: int):
    """Cut each text's signature into bands, hashed together with the band's number."""
    factor = mixed(np.arange(HASHES // bands, dtype=np.uint64), 23) | np.uint64(1)
    seed = mixed(np.arange(bands, dtype=np.uint64), 24)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            parts = signatures(batch.column("text")).reshape(-1, bands, HASHES // bands).astype(np.uint64)
            keys = mixed((parts * factor).sum(axis=2, dtype=np.uint64) + seed)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * bands
            yield pa.record_batch({"id": batch.column("id"), "same": batch.column("same"), "bands": pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())})

    return cut


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """The distinct shingles of each text as one binary value."""
    for batch in batches:
        for chunk in in_chunks(batch, "text"):
            gram, owner = shingles(hashed_words(chunk.column("text"), lower=True), WIDTH)
            order = np.argsort(owner, kind="stable")
            own = [np.unique(part) for part in np.split(gram[order], np.searchsorted(owner[order], np.arange(1, len(chunk))))]
            yield pa.record_batch({"id": chunk.column("id"), "size": pa.array([len(x) for x in own], pa.int64()), "grams": packed(own)})


def _linked(percent: int):
    """Links (a, b) between components whose texts are alike; only rows marked `asks` are compared with the others."""

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        gram, row = unpacked(table.column("grams"), np.uint64)
        size = table.column("size").to_numpy()
        first = np.searchsorted(row, np.arange(len(size) + 1))
        distinct, gram = np.unique(gram, return_inverse=True)
        name, root = np.unique(table.column("component").to_numpy(), return_inverse=True)
        held, a, b = np.zeros(len(distinct), bool), [], []
        for i in np.flatnonzero(table.column("asks").to_numpy(zero_copy_only=False)):
            if (root == root[i]).all():
                break
            own = gram[first[i] : first[i + 1]]
            held[own] = True
            both = np.bincount(row[held[gram]], minlength=len(size))
            held[own] = False
            alike = 100 * both >= percent * (size + size[i] - both)
            joined = np.unique(root[alike & (root != root[i])])
            a += [name[root[i]]] * len(joined)
            b += name[joined].tolist()
            root[np.isin(root, joined)] = root[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each family's asking members with all of it, in tasks of bounded size.

    `families` has rows (leader, id, component, asks).  The asking members are
    dealt to blocks and all members to parts, and every block meets every part.
    """
    sized = families.join(sets.groupBy("id").agg(F.sum("size").alias("size")), "id")
    asked_size = F.sum(F.when(F.col("asks"), F.col("size")))
    tiles = sized.groupBy("leader").agg(F.ceil(F.sum("size") / PART_GRAMS).alias("parts"), F.ceil(asked_size / PART_GRAMS).alias("blocks"))
    dealt = sized.drop("size").join(tiles, "leader")
    one = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asking = dealt.where("asks").withColumn("block", one("blocks")).withColumn("part", each("parts"))
    # The members of a block are compared with each other, too.
    asked = dealt.where("NOT asks OR blocks > 1").withColumn("asks", F.lit(False)).withColumn("part", one("parts")).withColumn("block", each("blocks"))
    met = asking.unionByName(asked).join(sets, "id")
    return kept(met.groupBy("leader", "block", "part").applyInArrow(_linked(percent), "a long, b long"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: int = 16, percent: int = 80) -> DataFrame:
    """Rows (id, group), one for each id: the smallest id that links between near copies reach.

    Two texts link when they agree on a whole band of their signatures and
    their sets of five-word shingles are at least `percent` alike.  With 16
    bands, a pair that is 0.8 alike goes unseen about twice in 10,000 times.

    Equal texts are compared once.  Texts that share a band form a family
    around the smallest id in it.  Each text first meets the smallest of its
    leaders.  In families that this leaves in several components, the members
    outside the largest one then meet all others.

    A text that is NULL, empty or without words links with nothing.  Rows that
    repeat an id count as one document, linked through any of its texts.  Rows
    without an id are left out, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    worded = rows.where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    marked = kept(worded.withColumn("same", F.unhex(F.md5("text"))).mapInArrow(_band_keys(bands), "id long, same binary, bands array<long>"))
    first = marked.groupBy("same").agg(F.min(F.struct("id", "bands")).alias("first")).select("same", "first.*")
    copies = marked.select(F.col("id").alias("a"), "same").join(first.select("same", F.col("id").alias("b")), "same").where("a <> b").select("a", "b")

    banded = first.select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    members = kept(banded.join(leaders, "band").select("leader", "id").distinct())
    sets = kept(worded.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(_shingle_sets, "id long, size long, grams binary"))

    nearest = members.groupBy("id").agg(F.min("leader").alias("leader")).where("leader < id").select("leader", "id")
    stars = nearest.unionByName(nearest.select("leader", F.col("leader").alias("id")).distinct())
    links = _family_links(stars.select("*", F.col("id").alias("component"), (F.col("id") == F.col("leader")).alias("asks")), sets, percent)

    placed = members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("leader", "component").count()
    apart = sizes.groupBy("leader").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("found")).where("found > 1")
    others = placed.join(apart, "leader").select("leader", "id", "component", (F.col("component") != F.col("main")).alias("asks"))
    links = links.unionByName(_family_links(others, sets, percent)).unionByName(copies)
    return rows.select("id").distinct().join(components(links), "id", "left").select("id", F.coalesce("component", "id").alias("group"))
