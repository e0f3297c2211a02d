"""Repeated passages against a plain search over all windows."""

import re

from made_up import texts
from orderlake.llm import blocks
from orderlake.llm.passages import without_repeated_passages

SCHEMA = "doc_id long, text string, words string"


def expected(rows, width):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k : k + width]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - width + 1):
            if first[tuple(own[k : k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return out


def test_equals_plain_search_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (3000,))
    rows = texts(300, 1)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA)
    found = without_repeated_passages(docs).collect()
    assert {r.id: (r.text, r.words, r.removed) for r in found} == expected(rows, 13)
    assert all(sum(x.end - x.start for x in r.intervals) == r.removed for r in found)


def test_empty_table_and_rows_without_id(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert without_repeated_passages(spark.createDataFrame([(None, "a b", None)], SCHEMA)).count() == 0
