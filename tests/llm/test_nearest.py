"""The permutation index against distances to all vectors."""

import math

import numpy as np
import pyarrow as pa
from orderlake.llm.nearest import POSTED_BYTES, _post, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, every, k=10):
    usable = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in usable if i % every == 0):
        others = sorted((math.dist(usable[q], v), i) for i, v in usable.items() if i != q)
        out[q] = others[:k]
    return out


def test_recall_scores_and_equal_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)).tolist()
    vectors[1000:1400] = [vectors[0]] * 400
    odd = [None, [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), "id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    true = brute(rows, 50)
    assert found.keys() == true.keys()
    assert [i for _, i in found[0]] == list(range(1000, 1010))
    assert np.mean([len({i for _, i in found[q]} & {i for _, i in true[q]}) / 10 for q in true]) >= 0.9
    assert all(len(x) == 10 and x == sorted(x) for x in found.values())


def test_few_vectors_are_all_returned(spark):
    rows = [(i, [1.0, float(i)], None) for i in range(6)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "id = 0").orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, i, float(i)) for i in range(1, 6)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), "id = 0").count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0, 0.0])] * 12 + [(5, [1.0, 0.0]), (7, [3.0, 0.0]), (7, [3.0, 0.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id = 0")
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 5, 0.0), (0, 2, 7, 2.0)]


def test_many_queries_are_posted_in_small_batches():
    vectors = np.random.default_rng(2).normal(size=(2000, 64))
    batch = pa.record_batch({"id": pa.array(range(2000)), "vector": pa.array(vectors.tolist())})
    posted = list(_post(vectors[:256], 150)([batch]))
    assert max(b.nbytes for b in posted) < 1.2 * POSTED_BYTES
    found = pa.Table.from_batches(posted)
    assert found.column("id").to_pylist() == [i for i in range(2000) for _ in range(150)]
    assert found.column("vector")[-1].as_py() == vectors[-1].tobytes()
