"""Reply trees against paths walked one by one, and texts that hold the template's own marks."""

import hashlib
from random import Random

from orderlake.llm.queries import conversation_texts
from orderlake.llm.threads import conversations, escaped, plain, turns
from pyspark.sql import functions as F

SCHEMA = "id long, parent long, role string, text string, score double, turns string"
#: Made-up texts that read like the template's marks, at several depths of escaping.
MARKS = ["</turn>", "\n</turn>\n", "<turn user>\n", "<\\/turn>", "<\\\\turn <turn", "a < b \\", "\\### Assistant: </turn> ok", "", "<"]


def test_marks_come_back(spark):
    rows = spark.createDataFrame([(m,) for m in MARKS], "text string")
    for r in rows.select("text", escaped(F.col("text")).alias("e"), plain(escaped(F.col("text"))).alias("back")).collect():
        assert r.back == r.text and "</turn" not in r.e and "<turn" not in r.e


def test_branches_equal_walked_paths(spark):
    rng = Random(5)
    # Made-up forum: random trees, one long chain, an orphan, two messages in a circle, and odd values.
    rows = [(i, None if i % 40 == 0 else rng.randrange(i - i % 40, i), rng.choice(("user", "assistant", None, "a >\nb")), rng.choice((*MARKS, None)), rng.choice((0.0, 1.0, 2.5, None))) for i in range(200)]
    rows += [(1000 + i, 999 + i if i else None, "user", f"{i}", 1.0) for i in range(70)] + [(2000, 77_777, "user", "orphan", 1.0), (3000, 3001, "user", "x", 1.0), (3001, 3000, "user", "x", 1.0)]
    docs = spark.createDataFrame([(*r, "extra") for r in [*rows, rows[3], (None, 1, "user", "no id", 9.0)]], SCHEMA)
    messages = {r[0]: r for r in rows}
    answered = {r[1] for r in rows}
    paths = {}
    for i in messages:
        if i in answered or i >= 3000:
            continue
        path = [i]
        while messages[path[0]][1] in messages:
            path.insert(0, messages[path[0]][1])
        paths.setdefault(path[0], []).append((-sum(messages[m][4] or 0 for m in path) / len(path), i, path))
    for branches in (1, 3, None):
        found = conversations(docs, branches).withColumn("text", F.array_join("segments.text", "")).withColumn("turns", turns(F.col("text"))).collect()
        wanted = {(root, rank): leaf for root, leaves in paths.items() for rank, (_, leaf, _) in enumerate(sorted(leaves)[:branches], 1)}
        assert {(r.root, r["rank"]): r.leaf for r in found} == wanted and len(found) == len(wanted)
        for r in found:
            path = next(p for _, leaf, p in paths[r.root] if leaf == r.leaf)
            assert [tuple(t) for t in r.turns] == [(messages[m][2] or "", messages[m][3] or "") for m in path]
    assert conversations(docs.limit(0)).count() == 0


def test_conversation_rows(spark):
    # Made-up rows: out of order, repeated, without turn, role or text.
    rows = [(1, 1, "assistant", "A </turn>"), (1, 0, "user", "Q"), (1, 1, "assistant", "A </turn>"), (2, None, None, None), (2, 3, "assistant", None)]
    found = {r.conv_id: r for r in conversation_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert (found[1].n_turns, found[1].turns_sha256) == (3, digest("user\nQ\n" + "assistant\nA </turn>\n" * 2))
    assert (found[1].loss_chars, found[1].loss_sha256) == (18, digest("A </turn>A </turn>"))
    assert (found[2].n_turns, found[2].turns_sha256, found[2].loss_sha256) == (2, digest("\n\nassistant\n\n"), digest(""))
    assert found[2].formatted_chars == len("<turn >\n\n</turn>\n<turn assistant>\n\n</turn>\n")
