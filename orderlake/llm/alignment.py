"""Align the tokens of two public tokenizers, and tell how often each pair of tokens meets in a corpus.

Where tokens of both end at the same byte, they are cut into groups; tokens
whose bytes overlap are linked.  A first pass over the texts counts linked
pairs within each task.  Their distinct keys get a minimal perfect hash, so
that counts become plain vectors, which are summed as a tree.  A second pass
aligns the texts again and looks the counts up; every key is compared with the
one kept at its place.

Both tokenizers begin anew at a space that follows a visible character.  So
texts are cut there, and each distinct stretch is encoded and aligned once for
all texts of a chunk.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pair_index import PairIndex, build, places
from orderlake.llm.storage import kept, shared_folder
from orderlake.llm.words import in_chunks, text_bytes

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 4 << 20
#: Pairs are dealt to this many buckets by their second token, so a bucket holds a known share of all possible pairs at most.
BUCKETS = 256
#: Most pairs that are sent to all executors at once; further ones follow in further parts.
PART_PAIRS = 1 << 23
#: Vectors that one task of the tree sums at most.
FAN_IN = 16
SHIFT = np.int64(32)


class Files(NamedTuple):
    """The two vocabulary files, as bytes, so that executors need not reach their folder."""

    bytewise: bytes
    pieces: bytes


def vocabularies(folder: str | None = None) -> Files:
    """Read both vocabularies from `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return Files(*contents)


class _Tokenizers:
    """Both tokenizers, and the bytes of each token."""

    def __init__(self, files: Files):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files.bytewise.splitlines())}
        self.first = tiktoken.Encoding("bytewise", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.space = self.second.piece_to_id("▁")
        #: Each id as text, followed by each of the marks.
        self.marked = {mark: np.array([f"{i}{mark}" for i in range(max(len(ranks) + 1, len(names)))], object) for mark in ",|;"}
        self.lengths = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]

    def encoded(self, stretches: list[str]) -> tuple[list[int], list[int]] | None:
        """Tokens of stretches that follow each other; None if the second tokenizer does not keep all bytes."""
        text = "".join(stretches)
        pieces = self.second.encode(text[1:]) or [self.space]
        if b"".join(map(self.second_bytes.__getitem__, pieces)) != text.encode():
            return None
        return self.first.encode_ordinary(text), pieces


@cache
def _tokenizers(files: Files) -> _Tokenizers:
    return _Tokenizers(files)


class _Aligned(NamedTuple):
    """Texts as stretches, of which each distinct one is aligned once.

    Text i has the stretches which[first[i]:first[i + 1]]; those of texts
    without tokens are left out.  `sizes` has for each distinct stretch its
    tokens of both kinds, groups and links.
    """

    first: np.ndarray
    which: np.ndarray
    sizes: np.ndarray
    links: np.ndarray
    link_first: np.ndarray
    groups: np.ndarray | None


def _stretches(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Cut a space and each text before every space that follows a visible ASCII character."""
    spaced = pc.binary_join_element_wise(*(x.cast(pa.large_string()) for x in (pa.scalar(""), pc.fill_null(texts, ""), pa.scalar(" "))))
    data, bounds = text_bytes(spaced)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    cut[bounds] = True
    at = np.flatnonzero(cut)
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data.tobytes()))
    return np.searchsorted(at, bounds), parts


def _tokens(tools: _Tokenizers, distinct: list[str]) -> tuple[list[int], list[int], np.ndarray]:
    """Tokens of all stretches one after another, and which stretches have none because bytes were lost."""
    first: list[int] = []
    second: list[int] = []
    lost = np.zeros(len(distinct), bool)
    # Stretches that end in white space would change at their neighbour, so they stand alone.
    start = 0
    while start < len(distinct):
        end = start + 1
        while end < len(distinct) and end < start + 256 and not distinct[end - 1][-1].isspace():
            end += 1
        found = tools.encoded(distinct[start:end])
        if found is None:
            for i in range(start, end):
                alone = tools.encoded(distinct[i : i + 1])
                lost[i] = alone is None
                first += alone[0] if alone else []
                second += alone[1] if alone else []
        else:
            first += found[0]
            second += found[1]
        start = end
    return first, second, lost


def _aligned(texts: pa.Array, tools: _Tokenizers, spelled: bool) -> _Aligned:
    owner_first, parts = _stretches(texts)
    coded = parts.dictionary_encode()
    which, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    first, second, lost = _tokens(tools, distinct.to_pylist())
    a, b = np.array(first, np.int64), np.array(second, np.int64)
    # Ends of all tokens by byte, and the stretch in which each lies.
    ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(tools.lengths, (a, b)))
    sizes = np.where(lost, 0, pc.binary_length(distinct.cast(pa.large_binary())).to_numpy())
    ends = np.cumsum(sizes)
    both = np.intersect1d(ends_a, ends_b, assume_unique=True)
    every = np.union1d(ends_a, ends_b)
    at_a, at_b = np.searchsorted(ends_a, every), np.searchsorted(ends_b, every)
    links = a[at_a] << SHIFT | b[at_b]
    count = lambda marks: np.diff(np.searchsorted(marks, ends, side="right"), prepend=0)
    groups = None
    if spelled:
        in_a, in_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        place_a = np.arange(len(a)) + np.searchsorted(in_b, in_a)
        place_b = np.arange(len(b)) + np.searchsorted(in_a, in_b, side="right")
        text = np.empty(len(a) + len(b), object)
        for place, ids, group, mark in ((place_a, a, in_a, "|"), (place_b, b, in_b, ";")):
            last = np.diff(group, append=-1) != 0
            text[place] = np.where(last, tools.marked[mark][ids], tools.marked[","][ids])
        cuts = np.concatenate([[0], np.cumsum(count(ends_a) + count(ends_b))])
        tokens = text.tolist()
        groups = np.array(["".join(tokens[i:j]) for i, j in zip(cuts, cuts[1:])], object)
    # A text without characters has one stretch, the space put before it, and counts as having none.
    empty = pc.binary_length(pc.fill_null(texts, "")).to_numpy() == 0
    owner = np.repeat(np.arange(len(texts)), np.diff(owner_first))
    without = np.bincount(owner, lost[which], minlength=len(texts)) > 0
    stays = ~(without | empty)[owner]
    return _Aligned(
        np.concatenate([[0], np.cumsum(np.bincount(owner[stays], minlength=len(texts)))]), which[stays],
        np.stack([count(ends_a), count(ends_b), count(both), count(every)]), links, np.concatenate([[0], np.cumsum(count(every))]), groups,
    )


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their counts."""
    key, at = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_inverse=True)
    return key, np.bincount(at, np.concatenate([np.zeros(0), *counts]), len(key)).astype(np.int64)


def _counted(files):
    """Linked pairs of a task's texts with their counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        tools = _tokenizers(files.value)
        keys, counts = [], []
        for batch in batches:
            for chunk in in_chunks(batch, "text", CHUNK_BYTES):
                found = _aligned(chunk.column("text"), tools, False)
                times = np.bincount(found.which, minlength=found.sizes.shape[1])
                held = np.repeat(times, np.diff(found.link_first))
                key, n = _summed([found.links[held > 0]], [held[held > 0]])
                keys.append(key)
                counts.append(n)
                if sum(map(len, keys)) > PART_PAIRS // 4:
                    key, n = _summed(keys, counts)
                    keys, counts = [key], [n]
                    if len(key) > PART_PAIRS // 8:
                        yield pa.record_batch({"pair": key, "n": n})
                        keys, counts = [], []
        key, n = _summed(keys, counts)
        yield pa.record_batch({"pair": key, "n": n})

    return count


def _indexed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The perfect hash of one bucket's pairs, and the pairs in its order."""
    pairs = table.column("pair").to_numpy()
    index = build(pairs)
    ordered = np.empty(len(pairs), np.int64)
    ordered[places(index, pairs)] = pairs
    columns = {"taken": index.taken, "before": index.before, "ends": index.ends, "pairs": ordered}
    return pa.table({"bucket": [key[0].as_py()], "size": pa.array([len(pairs)], pa.int64())} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()})


class _Part(NamedTuple):
    """Some buckets' perfect hashes, each with the place of its first pair; all pairs in that order."""

    buckets: dict[int, tuple[PairIndex, int]]
    pairs: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, -1 for keys of other parts."""
        if not len(self.pairs):
            return np.full(len(keys), -1, np.int64)
        bucket = (keys & np.int64(0xFFFFFFFF)) % BUCKETS
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
        found = np.full(len(keys), -1, np.int64)
        for number, (index, start) in self.buckets.items():
            own = order[bounds[number] : bounds[number + 1]]
            place = places(index, keys[own])
            found[own] = np.where(place < 0, -1, place + start)
        return np.where((found >= 0) & (self.pairs[found] == keys), found, -1)


def _parts(indexes: DataFrame) -> Iterable[_Part]:
    """The buckets in groups of at most PART_PAIRS pairs, or one larger bucket."""
    groups, held = [[]], 0
    for row in indexes.select("bucket", "size").orderBy("bucket").collect():
        if groups[-1] and held + row["size"] > PART_PAIRS:
            groups.append([])
            held = 0
        groups[-1].append(row["bucket"])
        held += row["size"]
    for group in groups:
        buckets, pairs, start = {}, [np.zeros(0, np.int64)], 0
        for row in indexes.where(F.col("bucket").isin(group)).collect():
            buckets[row["bucket"]] = (PairIndex(*(np.frombuffer(row[c], t) for c, t in (("taken", np.uint8), ("before", np.int64), ("ends", np.int64)))), start)
            pairs.append(np.frombuffer(row["pairs"], np.int64))
            start += row["size"]
        yield _Part(buckets, np.concatenate(pairs))


def _count_vector(counted: DataFrame, part, leaves: int) -> np.ndarray:
    """How often each pair of a part occurs, summed as a tree of dense vectors."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = np.zeros(len(part.value.pairs), np.int64)
        for batch in batches:
            place = part.value.places(batch.column("pair").to_numpy())
            known = place >= 0
            total += np.bincount(place[known], batch.column("n").to_numpy()[known], len(total)).astype(np.int64)
        pieces = np.array_split(total, len(total) // (1 << 20) + 1)
        yield pa.record_batch({"piece": pa.array(range(len(pieces)), pa.int64()), "counts": pa.array([p.tobytes() for p in pieces], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts")], axis=0)
        return pa.table({"piece": table.column("piece")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    vectors = counted.coalesce(leaves).mapInArrow(fill, "piece long, counts binary")
    while leaves > 1:
        leaves = -(-leaves // FAN_IN)
        vectors = vectors.withColumn("node", F.spark_partition_id() % leaves).groupBy("piece", "node").applyInArrow(add, "piece long, counts binary")
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["counts"], np.int64) for r in vectors.orderBy("piece").collect())])


_STATISTICS = ["first_tokens", "second_tokens", "groups", "links", "best_links", "count_sum"]
_SCHEMA = "id long, text string, " + ", ".join(f"{c} long" for c in _STATISTICS) + ", alignment string"


def _looked_up(files, part, counts):
    """Align texts again, and add what the counts of one part say about their links."""

    def look(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        tools, count = _tokenizers(files.value), counts.value
        second = part.value.pairs & np.int64(0xFFFFFFFF)
        most = np.zeros(len(tools.second_bytes), np.int64)
        np.maximum.at(most, second, count)
        best = count == most[second]
        for batch in batches:
            for chunk in in_chunks(batch, "text", CHUNK_BYTES):
                found = _aligned(chunk.column("text"), tools, True)
                place = part.value.places(found.links)
                known = place >= 0
                per_link = np.zeros((2, len(place)), np.int64)
                per_link[:, known] = best[place[known]], count[place[known]]
                running = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(per_link, axis=1)], axis=1)
                sizes = np.concatenate([found.sizes, np.diff(running[:, found.link_first], axis=1)])
                total = np.concatenate([np.zeros((6, 1), np.int64), np.cumsum(sizes[:, found.which], axis=1)], axis=1)
                sums = np.diff(total[:, found.first], axis=1)
                for i, name in ((4, "best_links"), (5, "count_sum")):
                    sums[i] += chunk.column(name).to_numpy()
                spelled = found.groups[found.which].tolist()
                alignment = ["".join(spelled[i:j])[:-1] for i, j in zip(found.first, found.first[1:])]
                columns = [chunk.column("id"), chunk.column("text"), *map(pa.array, sums), pa.array(alignment, pa.string())]
                yield pa.record_batch(columns, ["id", "text", *_STATISTICS, "alignment"])

    return look


def aligned_tokens(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, first_tokens, second_tokens, groups, links, best_links, count_sum, alignment), one for each row with an id.

    The first tokenizer is the byte-level one, the second the one of pieces;
    both read the text behind a space.  `alignment` lists the ids of each group
    as `a1,a2|b1;a3|b2,b3`.  `count_sum` adds up how often the texts' linked
    pairs are linked in all texts; `best_links` counts links whose pair is the
    commonest of its second token, ties included.  Texts that are NULL or
    empty, or that the tokenizers do not give back byte by byte, have no
    tokens: zeros and an empty alignment.  Repeated rows count each time;
    other columns are ignored.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(vocabularies(folder))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    path = shared_folder(spark, "pairs")
    rows.select("text").mapInArrow(_counted(files), "pair long, n long").write.parquet(path)
    counted = spark.read.parquet(path)
    bucket = (F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)) % BUCKETS)
    distinct = counted.select("pair").distinct()
    indexes = kept(distinct.groupBy(bucket.alias("bucket")).applyInArrow(_indexed, "bucket long, size long, taken binary, before binary, ends binary, pairs binary"))
    entries, size = counted.count(), indexes.agg(F.sum("size")).first()[0] or 0
    # Each vector should sum up several times as many entries as it has places.
    leaves = entries // (4 * size + 1) + 1
    found = rows.withColumns({c: F.lit(0).cast("long") for c in _STATISTICS} | {"alignment": F.lit("")})
    for part in map(spark.sparkContext.broadcast, _parts(indexes)):
        counts = spark.sparkContext.broadcast(_count_vector(counted, part, leaves))
        found = found.mapInArrow(_looked_up(files, part, counts), _SCHEMA)
    return found.drop("text")
