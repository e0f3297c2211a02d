"""Exact Jaccard join of texts on their word n-grams, as linked groups.

Two texts link when the shared part of their n-gram sets is at least
`percent` of the union.  The join filters with global token orders: rare
n-grams first, ties broken differently in each order.  Linked sets share one
of their first n-grams under every such order, so only texts that do are
compared, and each comparison is exact.

1. Blocks of texts send their n-grams out to be counted.  A text of which too
   few n-grams occur anywhere else links with nothing and leaves here.
2. Equal sets become one representative.
3. Representatives that share a leading n-gram form a family around the
   smallest id among them.  Families are compared in bounded parts, each with
   the family's leader, so a large group of near copies links as a star.  A
   set first meets its smallest leader; its other families only matter while
   their members are not all connected.
4. Of families in several parts, only members that the star left in another
   component meet the other parts.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.blocks import bucket_of, in_blocks, packed, packed_ascending, runs, unpacked, unpacked_ascending
from orderlake.llm.components import components
from orderlake.llm.storage import kept
from orderlake.llm.words import hashed_words, in_chunks, mixed, shingles

PART_GRAMS = 1 << 18
_LOW = np.uint64(0xFFFFFFFF)


def _sets(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row's text with the row's number, ordered by n-gram."""
    grams, owners, base = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for batch in table.to_batches():
        for chunk in in_chunks(batch, "text"):
            gram, owner = shingles(hashed_words(chunk.column("text"), lower=True), width)
            grams.append(gram)
            owners.append(owner + base)
            base += len(chunk)
    gram, owner = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram[new], owner[new]


def _prefix(size: int, percent: int) -> int:
    """How many leading n-grams of a set must hold one of any linked set's."""
    return size - -(-size * percent // 100) + 1


def _place(gram: np.ndarray, count: int) -> np.ndarray:
    """Each n-gram's bucket in the high half, and its key within the bucket in the low half."""
    return (bucket_of(gram, count).astype(np.uint64) << np.uint64(32)) | (gram & _LOW)


def _count_shared(rows: DataFrame, count: int, width: int) -> DataFrame:
    """Rows (block, bucket, keys, holders): each block's n-grams that several texts hold.

    Keys are 32 bits within a bucket, and counts end at the largest small
    integer.  Both only change how frequent an n-gram looks, to every text
    alike, which the filters allow.
    """

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        gram, _ = _sets(table, width)
        first = runs(gram)
        holders = np.minimum(np.diff(np.append(first, len(gram))), 255).astype(np.uint8)
        place = _place(gram[first], count)
        order = np.argsort(place)
        place, holders = place[order], holders[order]
        bucket, low = (place >> np.uint64(32)).astype(np.int64), (place & _LOW).astype(np.uint32)
        cut = runs(bucket)
        return pa.table(
            {
                "bucket": pa.array(bucket[cut], pa.int64()),
                "block": pa.array(np.full(len(cut), key[0].as_py()), pa.int64()),
                "keys": packed_ascending(np.split(low, cut[1:]) if len(cut) else []),
                "holders": packed(np.split(holders, cut[1:]) if len(cut) else []),
            }
        )

    def meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, row = unpacked_ascending(table.column("keys"))
        holders, _ = unpacked(table.column("holders"), np.uint8)
        order = np.argsort(keys, kind="stable")
        first = runs(keys[order])
        total = np.add.reduceat(holders[order].astype(np.int64), first)
        found = np.empty(len(keys), np.int64)
        found[order] = np.repeat(total, np.diff(np.append(first, len(keys))))
        back = np.flatnonzero(found > 1)
        cut = np.searchsorted(row[back], np.arange(1, table.num_rows))
        return pa.table(
            {
                "block": table.column("block"),
                "bucket": table.column("bucket"),
                "keys": packed_ascending(np.split(keys[back], cut)),
                "holders": packed(np.split(np.minimum(found[back], 65535).astype(np.uint16), cut)),
            }
        )

    sent = rows.groupBy("block").applyInArrow(send, "bucket long, block long, keys binary, holders binary")
    return sent.groupBy("bucket").applyInArrow(meet, "block long, bucket long, keys binary, holders binary")


def _candidates(rows: DataFrame, count: int, width: int, percent: int) -> DataFrame:
    """Per text its set's size and, where enough n-grams occur elsewhere, the set itself.

    `grams` lists the set in the first order; `second` and `third` are its
    leading n-grams under the other orders; `same` identifies equal sets.
    """
    schema = "id long, size long, same binary, grams binary, second binary, third binary"

    def judge(key: tuple[pa.Scalar, ...], table: pa.Table, shared: pa.Table) -> pa.Table:
        gram, owner = _sets(table, width)
        keys, row = unpacked_ascending(shared.column("keys"))
        holders, _ = unpacked(shared.column("holders"), np.uint16)
        full = (shared.column("bucket").to_numpy().astype(np.uint64)[row] << np.uint64(32)) | keys
        order = np.argsort(full)
        full, holders = np.append(full[order], np.uint64(2**64 - 1)), np.append(holders[order], 0)
        mine = _place(gram, count)
        at = np.searchsorted(full[:-1], mine)
        frequent = np.where(full[at] == mine, holders[at], 1)
        size = np.bincount(owner, minlength=table.num_rows)
        common = np.bincount(owner[frequent > 1], minlength=table.num_rows)
        keep = (size > 0) & (100 * common >= percent * size)
        chosen = keep[owner]
        gram, owner, frequent = gram[chosen], owner[chosen], frequent[chosen]
        columns = {name: [None] * table.num_rows for name in ("same", "grams", "second", "third")}
        by_text = np.argsort(owner, kind="stable")
        gram, frequent = gram[by_text], frequent[by_text]
        start = 0
        for i in np.flatnonzero(keep):
            end = start + size[i]
            own, often, lead = gram[start:end], frequent[start:end], _prefix(int(size[i]), percent)
            orders = [own[np.lexsort((mixed(own, seed), often))] for seed in (1, 2, 3)]
            columns["same"][i] = blake2b(own.tobytes(), digest_size=16).digest()
            columns["grams"][i] = orders[0].tobytes()
            columns["second"][i], columns["third"][i] = (o[:lead].tobytes() for o in orders[1:])
            start = end
        return pa.table({"id": table.column("id"), "size": pa.array(size, pa.int64())} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})

    shared = _count_shared(rows, count, width)
    return rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(judge, schema)


def _leading(percent: int):
    """Explode each set into its leading n-grams under the first order."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            leads = [np.frombuffer(g.as_buffer(), np.int64)[: _prefix(n.as_py(), percent)] for g, n in zip(batch.column("grams"), batch.column("size"))]
            if leads:
                ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in leads])
                yield pa.record_batch({"gram": pa.array(np.concatenate(leads)), "id": pa.array(ids)})

    return explode


class _Part:
    """Sets of one part of a family, ready to be compared with a single set."""

    def __init__(self, table: pa.Table):
        table = table.take(np.unique(table.column("id").to_numpy(), return_index=True)[1])
        self.id = table.column("id").to_numpy()
        self.size = table.column("size").to_numpy()
        self.sets = {name: unpacked(table.column(name), np.uint64) for name in ("grams", "second", "third")}
        self.bounds = {name: np.searchsorted(row, np.arange(len(self.id) + 1)) for name, (_, row) in self.sets.items()}

    def own(self, name: str, i: int) -> np.ndarray:
        return self.sets[name][0][self.bounds[name][i] : self.bounds[name][i + 1]]

    def linked(self, other: _Part, i: int, percent: int) -> np.ndarray:
        """Which of these sets link with set i of another part."""
        likely = (100 * self.size >= percent * other.size[i]) & (100 * other.size[i] >= percent * self.size)
        for name in ("second", "third"):
            value, row = self.sets[name]
            likely &= np.bincount(row[np.isin(value, other.own(name, i))], minlength=len(self.id)) > 0
        value, row = self.sets["grams"]
        if not likely.all():
            chosen = likely[row]
            value, row = value[chosen], row[chosen]
        both = np.bincount(row[np.isin(value, other.own("grams", i))], minlength=len(self.id))
        return likely & (100 * both >= percent * (self.size + other.size[i] - both))


def _within(percent: int):
    """Star links (a, b) that connect every linked group inside one part."""

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        part = _Part(table)
        root = np.arange(len(part.id))
        for i in range(len(root)):
            # Two texts of the first one's group are connected already.
            if i and root[i] == 0:
                continue
            joined = np.unique(root[part.linked(part, i, percent)])
            root[np.isin(root, joined)] = joined.min(initial=root[i])
        return pa.table({"a": pa.array(part.id), "b": pa.array(part.id[root])})

    return link


def _across(percent: int):
    """Links between the strays and one part of a family; `stray` marks the rows of the former."""

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        stray = table.column("stray").to_numpy(zero_copy_only=False)
        strays, part = _Part(table.filter(pa.array(stray))), _Part(table.filter(pa.array(~stray)))
        found = [(strays.id[i], part.id[part.linked(strays, i, percent)]) for i in range(len(strays.id))]
        a = np.repeat(np.array([x for x, _ in found], np.int64), [len(y) for _, y in found])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(np.concatenate([np.zeros(0, np.int64), *(y for _, y in found)]), pa.int64())})

    return link


def _spread(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of each family's members, dealt to parts of bounded size; the leader goes to all of them."""
    parts = members.join(sets.select("id", "size"), "id").groupBy("leader").agg(F.ceil(F.sum("size") / PART_GRAMS).alias("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    part = F.when(F.col("id") == F.col("leader"), every).otherwise(F.array(F.pmod(F.xxhash64("id"), F.col("parts"))))
    return members.join(parts, "leader").withColumn("part", F.explode(part)).join(sets, "id")


def _stars(spread: DataFrame, percent: int) -> DataFrame:
    return kept(spread.groupBy("leader", "part").applyInArrow(_within(percent), "a long, b long").where("a <> b").distinct())


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add the component that the links so far put each member in."""
    return members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _family_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) whose components are those of all linked representatives.

    Near copies share many leading n-grams, each with a leader of its own, so
    they are in many families together.  First each set meets the smallest of
    its leaders only.  Of the other families, those whose members are all
    connected by then have nothing to add, and their sets are not sent again.
    """
    leads = sets.select("id", "size", "grams").mapInArrow(_leading(percent), "gram long, id long")
    leaders = leads.groupBy("gram").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    members = kept(leads.join(leaders, "gram").select("leader", "id").distinct())
    nearest = members.groupBy("id").agg(F.min("leader").alias("leader")).where("leader < id")
    first = nearest.select("leader", "id").unionByName(nearest.select("leader", F.col("leader").alias("id")).distinct())
    stars = _stars(_spread(first, sets), percent)

    label = _labelled(members, stars)
    apart = label.groupBy("leader").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("leader")
    members = kept(members.join(apart, "leader"))
    if members.isEmpty():
        return stars
    spread = _spread(members, sets)
    stars = kept(stars.unionByName(_stars(spread, percent)))

    large = spread.where("parts > 1")
    placed = _labelled(large, stars)
    main = placed.where("id = leader").select("leader", F.col("component").alias("main")).distinct()
    placed = placed.join(main, "leader")
    strays = placed.where("component <> main").select("leader", "parts", "id", "size", "grams", "second", "third", F.col("part").alias("own"))
    meeting = strays.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = ["leader", "own", "part", "id", "size", "grams", "second", "third"]
    groups = meeting.select("leader", "own", "part").distinct()
    others = placed.select("leader", "part", "id", "size", "grams", "second", "third").join(groups, ["leader", "part"])
    pairs = meeting.select(*columns, F.lit(True).alias("stray")).unionByName(others.select(*columns, F.lit(False).alias("stray")))
    return stars.unionByName(pairs.groupBy("leader", "own", "part").applyInArrow(_across(percent), "a long, b long").where("a <> b"))


def linked_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (id, size, component), one for each text with an id.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  `size` counts the distinct n-grams of `width` words; a text
    with fewer words is one n-gram.  `component` is the smallest id that links
    reach.  Texts that are NULL, empty or without words have size 0 and link
    with nothing.  Other columns are ignored; rows that repeat an id give
    repeated result rows.
    """
    rows, count = in_blocks(docs, id_col, text_col)
    found = kept(_candidates(rows, count, width, percent))
    sets = found.where("grams IS NOT NULL")
    first = sets.groupBy("same").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = sets.select("id", "same").join(first.where("first < last"), "same").select(F.col("id").alias("a"), F.col("first").alias("b"))
    chosen = first.select(F.col("first").alias("id")).distinct()
    once = sets.join(chosen, "id", "left_semi").drop("same")
    links = _family_links(once, percent).unionByName(copies)
    return found.select("id", "size").join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
