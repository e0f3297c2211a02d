"""Nearest vectors by a permutation index.

A vector is described by the order in which it sees a fixed set of pivot
vectors, nearest first.  It is posted in the inverted files of its nearest
pivots.  A query visits the files of the pivots near to it, ranks their
vectors by footrule distance (how far the pivots' places differ between the
two orders), and measures the true distance of the best ranked ones.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, FILES, VISITED, RERANKED = 256, 2, 0.6, 0.2
FILE_ROWS, QUERY_ROWS = 20_000, 5_000
#: Bytes of postings that go from Python to Spark at once.
POSTED_BYTES = 8 << 20


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) fit for distances: finite, not zero, and of the most common length."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        "id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def _ranks(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pivots' numbers from nearest to farthest, and each pivot's place in that order."""
    order = np.argsort((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1, kind="stable")
    place = np.empty(order.shape, np.uint8)
    np.put_along_axis(place, order, np.arange(order.shape[1], dtype=np.uint8)[None], axis=1)
    return order, place


def _matrix(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), dtype) for x in column])


def _post(pivots: np.ndarray, files: int):
    """Postings of batches of vectors, in batches of about `POSTED_BYTES`: a query goes to most files."""

    def post(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                order, place = _ranks(vectors, pivots)
                step = max(1, POSTED_BYTES // (files * (vectors[0].nbytes + place[0].nbytes)))
                for start in range(0, batch.num_rows, step):
                    rows = slice(start, start + step)
                    each = pa.array(np.repeat(np.arange(len(order[rows])), files))
                    binary = lambda m: pa.array([x.tobytes() for x in m[rows]], pa.binary()).take(each)
                    yield pa.record_batch({"pivot": pa.array(order[rows, :files].ravel()), "id": batch.column("id")[rows].take(each), "vector": binary(vectors), "place": binary(place)})

    return post


def _posted(rows: DataFrame, pivots: np.ndarray, files: int) -> DataFrame:
    """Rows (pivot, id, vector, place) for the `files` nearest pivots of each vector."""
    return rows.mapInArrow(_post(pivots, files), "pivot long, id long, vector binary, place binary")


def _search(k: int, reranked: float):
    def search(key: tuple[pa.Scalar, ...], file: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if file.num_rows and queries.num_rows:
            ids, vectors, places = file.column("id").to_numpy(), _matrix(file.column("vector"), np.float64), _matrix(file.column("place"), np.uint8).astype(np.int16)
            checked = min(len(ids), max(k + 1, int(np.ceil(reranked * len(ids)))))
            for query, vector, place in zip(queries.column("id").to_pylist(), _matrix(queries.column("vector"), np.float64), _matrix(queries.column("place"), np.uint8).astype(np.int16)):
                footrule = np.abs(places - place).sum(axis=1, dtype=np.int32)
                best = np.argpartition(footrule, checked - 1)[:checked]
                best = best[ids[best] != query]
                distance = np.sqrt(((vectors[best] - vector) ** 2).sum(axis=1))
                nearest = np.lexsort((ids[best], distance))[:k]
                found.append((np.full(len(nearest), query), ids[best][nearest], distance[nearest]))
        query, near, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()), "score": pa.array(distance, pa.float64())})

    return search


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k nearest found for each query row, itself excluded.

    `queries` is a condition on `id` that chooses the query rows; all rows are
    candidates.  `score` is the Euclidean distance in double precision; ties
    go to the smaller id.  Vectors that are NULL, zero, or hold NULL or
    non-finite components take no part, nor do those whose length differs from
    the most common one.  With k candidates or fewer, all are returned.
    Repeated rows count once.

    The index holds every vector.  Only its `PIVOTS` pivots are a sample.  Of
    equal vectors only the k + 1 smallest ids can be among k nearest, so no
    more are posted.
    """
    rows = _usable(vectors, id_col, vector_col)
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = np.array([r["vector"] for r in sample], float)
    visited = max(int(np.ceil(VISITED * len(pivots))), min(len(pivots), 2 * k))
    among_equals = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    posted = _posted(rows.distinct().withColumn("nth", among_equals).where(F.col("nth") <= k + 1).select("id", "vector"), pivots, min(FILES, len(pivots)))
    asked = rows.where(queries).distinct()
    query_parts = asked.count() // QUERY_ROWS + 1
    parts = posted.groupBy("pivot").agg(F.ceil(F.count("*") / FILE_ROWS).alias("parts"))

    files = posted.join(parts, "pivot").select("pivot", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"), "id", "vector", "place")
    visits = _posted(asked, pivots, visited).join(parts, "pivot").select(
        "pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int").alias("query_part"), "id", "vector", "place"
    )
    keys = ["pivot", "part", "query_part"]
    found = files.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(_search(k, RERANKED), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
