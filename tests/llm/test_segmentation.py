"""Sampled segmentations: exact round trips, distinctness, and the distribution they are drawn from."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from made_up import texts
from orderlake.llm.language import log_likelihoods
from orderlake.llm.lattice import Vocabulary, vocabulary_file
from orderlake.llm.segmentation import CHUNK, decoded, rank_probabilities, sampled, sampled_segmentations
from orderlake.llm.words import in_chunks


def test_every_sample_spells_the_text(spark):
    rows = [*texts(150, 4), (9000, "e" * 500 + " 日本 \x00 é"), (9001, "  def f():\r\n\tif x:\n\n        return  ▁1 \x0b"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pieces string")
    encoded = sampled_segmentations(docs, k=4)
    found = encoded.collect()
    expected = {i: t or "" for i, t in rows if i is not None}
    assert {r.id: r.text for r in decoded(encoded.where("sample = 1")).collect()} == expected
    assert all(r.text == expected[r.id] for r in decoded(encoded.where("sample > 1")).collect())
    assert len({(r.id, tuple(r.pieces)) for r in found}) == len(found)
    samples = Counter(r.id for r in found)
    assert all(samples[i] == (4 if t else 1) for i, t in expected.items() if not t or len(t.strip()) > 1)
    again = sampled_segmentations(docs.repartition(7), k=4).collect()
    assert {(r.id, r.sample, tuple(r.pieces)) for r in again} == {(r.id, r.sample, tuple(r.pieces)) for r in found}


@pytest.mark.parametrize("k", [2, 3])
def test_distribution_equals_sampling_without_replacement(k):
    vocabulary, rows = Vocabulary(vocabulary_file()), 20_000
    probability, drawn, weighted, logs = rank_probabilities(vocabulary), {}, Counter(), {}
    for nth, alive, pieces, first, weight, inclusion in sampled(pa.array(["ab it"] * rows), np.arange(rows), vocabulary, probability, k):
        for i in alive:
            way = tuple(pieces[first[i] : first[i + 1]].tolist())
            drawn.setdefault(i, []).append(way)
            weighted[way] += np.exp(weight[i]) / inclusion[i] / rows
            logs[way] = weight[i]
    first, second = Counter(ways[0] for ways in drawn.values()), Counter(tuple(ways[:2]) for ways in drawn.values())
    share = {way: np.exp(log) for way, log in logs.items()}
    assert sum(share.values()) == pytest.approx(1, abs=0.01)
    for way, p in share.items():
        assert first[way] / rows == pytest.approx(p, abs=0.015)
        assert weighted[way] == pytest.approx(p, abs=0.02 + 0.1 * p)
    for (a, b), n in second.items():
        assert n / rows == pytest.approx(share[a] * share[b] / (1 - share[a]), abs=0.015)


def test_long_words_stay_whole():
    vocabulary = Vocabulary(vocabulary_file())
    probability = rank_probabilities(vocabulary)
    unspaced = pa.array(["日本人中国" * 40])
    _, _, pieces, *_ = next(sampled(unspaced, np.arange(1), vocabulary, probability, 1))
    assert pieces.min() >= vocabulary.first_merge

    word = "https://example.org/" + "становништво/abc" * 60
    known = {vocabulary.text[i]: math.log(probability[i]) for i in sorted(vocabulary.text)}
    spelled = b" " + word.encode()
    sums = [0.0]
    for end in range(1, len(spelled) + 1):
        ways = [sums[start] + known[spelled[start:end]] for start in range(max(0, end - 32), end) if spelled[start:end] in known]
        sums.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)))
    assert log_likelihoods(pa.array([word]), vocabulary, probability[:, None])[0, 0] == pytest.approx(sums[-1])


def test_large_batches_are_searched_in_little_memory():
    vocabulary = Vocabulary(vocabulary_file())
    probability, words = rank_probabilities(vocabulary), np.random.default_rng(3).integers(0, 5000, (1500, 200))
    batch = pa.record_batch({"text": pa.array([" ".join(f"w{w}" for w in row) for row in words.tolist()])})
    tracemalloc.start()
    for chunk in in_chunks(batch, "text", CHUNK):
        for _ in sampled(chunk.column("text"), np.arange(len(chunk)), vocabulary, probability, 2):
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20
