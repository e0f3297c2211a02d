"""Fingerprints: the edit rule, exact equality of copies, and closeness to true similarity."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from made_up import texts
from orderlake.llm import fingerprints
from orderlake.llm.fingerprints import edited_fingerprints, likeness, near_copy_groups, signatures


def test_edited_texts_and_equal_fingerprints(spark):
    rows = texts(200, 3)
    found = {r.id: r for r in edited_fingerprints(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, chars int")).collect()}
    ids, text = sorted(i for i, _ in rows), {i: t or "" for i, t in rows}
    assert sorted(found) == ids
    for i, follower in zip(ids, ids[1:] + ids[:1]):
        taken = len(text[i]) // 4
        assert found[i].edited == text[i][: len(text[i]) - taken] + text[follower][:taken]
        assert found[i].chars == len(text[i])
        assert (found[i].near_next == 1) >= (text[i] == text[follower])
    marks = {}
    for i in ids:
        assert marks.setdefault(text[i], found[i].fingerprint) == found[i].fingerprint


def test_single_document_follows_itself(spark):
    one = edited_fingerprints(spark.createDataFrame([(5, "abcdefgh"), (None, "x")], "doc_id long, text string")).collect()
    assert [(r.id, r.edited, r.near_next) for r in one] == [(5, "abcdefab", 1.0)]
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_give_a_result_each(spark):
    rows = [(1, "abcdefgh"), (1, "abcdefgh"), (1, "mnop"), (2, "wxyz"), (2, "wxyz"), (2, "stuv")]
    found = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.edited) for r in found) == [(1, "abcdefst"), (1, "abcdefst"), (1, "mnos"), (2, "stua"), (2, "wxya"), (2, "wxya")]


def test_likeness_estimates_jaccard():
    words = [f"w{i}" for i in range(2000)]
    a, b = signatures(pa.array([" ".join(words)])), signatures(pa.array([" ".join(words[:1500] + ["other"] * 5 + words[3000:])]))
    assert likeness(a, b)[0] == pytest.approx(0.75, abs=0.2)


def groups_by_search(rows):
    """The smallest id that links reach, from comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def from_template(count, seed):
    """Texts with one to three changed words each, so that many pairs lie near the threshold."""
    rng = random.Random(seed)
    made = []
    for i in range(count):
        words = [f"w{k}" for k in range(90)]
        for at in rng.sample(range(90), rng.choice((1, 2, 3))):
            words[at] = f"new{i}x{at}"
        made.append((5000 + i, " ".join(words)))
    return made


@pytest.mark.parametrize("part", [1 << 18, 300])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(fingerprints, "PART_GRAMS", part)
    rows = texts(150, 4) + from_template(80, 5)
    found = near_copy_groups(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string"))
    assert {r.id: r.group for r in found.collect()} == groups_by_search(rows)


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(4, text), (4, text), (9, text), (2, None), (3, ""), (5, " \n"), (None, text), (7, "one"), (7, text + " more")]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.group) for r in found) == [(2, 2), (3, 3), (4, 4), (5, 5), (7, 4), (9, 4)]
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
