"""Piece models: the forward sum against all segmentations, and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from orderlake.llm.language import fit, identified, log_likelihoods
from orderlake.llm.lattice import Vocabulary, vocabulary_file
from sentencepiece import SentencePieceProcessor


def test_forward_sums_all_segmentations():
    vocabulary, model = Vocabulary(vocabulary_file()), SentencePieceProcessor(model_file=vocabulary_file())
    probability = np.random.default_rng(5).random((vocabulary.size, 2)) / vocabulary.size
    known = {}
    for i in range(vocabulary.size):
        if model.is_byte(i):
            known[bytes([int(model.id_to_piece(i)[3:5], 16)])] = i
    for i in range(3, vocabulary.size):
        if not model.is_byte(i):
            known[model.id_to_piece(i).replace("▁", " ").encode()] = i

    def total(rest: bytes, column: int) -> float:
        ways = (probability[known[rest[:n]], column] * total(rest[n:], column) for n in range(1, min(16, len(rest)) + 1) if rest[:n] in known)
        return sum(ways) if rest else 1.0

    texts = ["the banana", "", None, " können\tzz "]
    found = log_likelihoods(pa.array(texts), vocabulary, probability)
    for text, row in zip(texts, found):
        for column in (0, 1):
            assert row[column] == pytest.approx(sum(math.log(total(b" " + w, column)) for w in (text or "").encode().split()))


def test_held_out_accuracy_and_odd_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = fit(docs.where("doc_id % 2 = 0"))
    held_out = identified(docs.where("doc_id % 2 = 1"), model)
    right, rows = held_out.selectExpr("count_if(language = lang)", "count(*)").first()
    assert right > 0.97 * rows
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !?", 3), ("the " * 30000, 4), ("x" * 50000, 5)], "text string, confidence int")
    found = {r.text and r.text[:3]: (r.language, r.confidence) for r in identified(odd, model).collect()}
    assert found[None] == found[""] == found["12 "] == ("und", 0.0)
    assert found["the"][0] == "en" and 0 <= found["xxx"][1] <= 1
    assert [r.language for r in identified(odd, fit(docs.limit(0))).collect()] == ["und"] * 5
