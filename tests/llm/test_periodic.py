"""Runs of repeated words against a search of every period at every word."""

import hashlib
import re
from fractions import Fraction
from random import Random

import pytest
from made_up import texts
from orderlake.llm import periodic
from orderlake.llm.queries import periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    found = sorted((s, p, n) for (s, n), p in runs.items())
    gone = {i for s, p, n in found for i in range(s + p, s + n)}
    best = min(found, key=lambda r: (-Fraction(r[2], r[1]), r[0], r[1]), default=None)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    return (
        len(found), *((best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4),
        digest("".join(f"{s},{n},{p}\n" for s, p, n in found)), digest(" ".join(w for i, w in enumerate(words) if i not in gone)),
    )


def repeating(rng: Random) -> str:
    """A made-up text of few different words, in which runs overlap, touch and nest."""
    words: list[str] = []
    while len(words) < 150:
        unit = [rng.choice("abc") for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 13, 21)))]
        words += (unit * rng.randrange(1, 8))[: rng.randrange(1, 90)]
    return rng.choice((" ", "\n ")).join(words)


@pytest.mark.parametrize("block", [1 << 20, 16])
def test_equals_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(periodic, "BLOCK", block)
    rng = Random(block)
    rows = [(i, t) for i, t in texts(60, 3)] + [(10_000 + i, repeating(rng)) for i in range(150)] + [(20_000, " ".join("ab" * 700)), (20_001, "no run here")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows if not t or len(t) < 5000], SCHEMA)
    found = {r[0]: tuple(r[1:]) for r in periodic_runs(docs).collect()}
    assert found == {i: expected(t) for i, t in rows if not t or len(t) < 5000}


def test_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(1, "a " * 9, None), (1, "a " * 9, None), (1, "b", None), (None, "c " * 9, None)], SCHEMA)
    found = periodic.without_periodic_runs(docs)
    assert sorted((r.id, r.words, len(r.runs), r.text) for r in found.collect()) == [(1, 1, 0, "b"), (1, 9, 1, "a"), (1, 9, 1, "a")]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_long_text(spark):
    found = periodic.without_periodic_runs(spark.createDataFrame([(1, "x y " * 200_000, None)], SCHEMA)).first()
    assert (found.words, [tuple(r) for r in found.runs], found.text) == (400_000, [(0, 400_000, 2)], "x y")
