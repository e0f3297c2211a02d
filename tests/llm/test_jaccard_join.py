"""Linked groups against a comparison of all pairs."""

import re

import pytest
from made_up import texts
from orderlake.llm import blocks, jaccard_join
from orderlake.llm.jaccard_join import linked_texts

SCHEMA = "doc_id long, text string, size string"


def expected(rows):
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("part_grams", [1 << 18, 150])
def test_equals_comparing_all_pairs(spark, monkeypatch, part_grams):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (3000,))
    monkeypatch.setattr(jaccard_join, "PART_GRAMS", part_grams)
    rows = texts(400, part_grams)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA)
    found = linked_texts(docs).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.size, r.component) for r in found} == expected(rows)


def test_empty_table(spark):
    assert linked_texts(spark.createDataFrame([], SCHEMA)).count() == 0
