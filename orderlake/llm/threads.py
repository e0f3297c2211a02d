"""Trees of replies, turned into single conversations to train on.

Every message names the one it answers.  Joining the table with itself doubles
the distance that each message sees towards its root, so a thread a thousand
replies deep takes ten joins.  Only keys and scores take part in them; texts
meet their conversation once it is chosen.

In a formatted conversation each turn reads

    <turn ROLE>
    TEXT
    </turn>

with the role URL-encoded.  A text that holds such a mark itself gets a
backslash behind its `<`, and `turns` takes it out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import kept

LEARNED_ROLE = "assistant"
END = "\n</turn>\n"


def escaped(text: Column) -> Column:
    """The text with one more backslash behind the `<` of everything that reads like a mark."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def plain(text: Column) -> Column:
    """The text before `escaped`."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def _together(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _towards_roots(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Steps of doubling length, and every message's way to its root.

    Both have rows (id, up, steps, total, root): `up` is the message that many
    steps above, NULL beyond the root; `total` sums the scores on the way.  A
    message that has reached its root is joined no more.  Messages that answer
    each other in a circle never do, and are left out of the second table.
    """
    above = messages.select(F.col("id").alias("up"))
    start = kept(messages.join(above, F.col("parent") == F.col("up"), "left").select(
        "id", "up", F.lit(1).cast("long").alias("steps"), F.col("score").alias("total"), F.when(F.col("up").isNull(), F.col("id")).alias("root")
    ))
    done, under_way, before = [start.where("up IS NULL")], [start.where("up IS NOT NULL")], None
    while (left := under_way[-1].count()) not in (0, before):
        before = left
        a, b = under_way[-1].alias("a"), _together([*done, under_way[-1]]).alias("b")
        further = kept(a.join(b, F.col("a.up") == F.col("b.id")).select(
            "a.id", "b.up", (F.col("a.steps") + F.col("b.steps")).alias("steps"), (F.col("a.total") + F.col("b.total")).alias("total"), "b.root"
        ))
        done.append(further.where("up IS NULL"))
        under_way.append(further.where("up IS NOT NULL"))
    return under_way, _together(done)


def ranked_branches(ways: DataFrame, messages: DataFrame, branches: int | None) -> DataFrame:
    """The `branches` best leaves of every root as (leaf, root, rank, score); all of them if it is None.

    A branch scores the mean of its messages; ties go to the smaller leaf.
    """
    answered = messages.select(F.col("parent").alias("id")).where("id IS NOT NULL").distinct()
    leaves = ways.join(answered, "id", "left_anti").select(F.col("id").alias("leaf"), "root", (F.col("total") / F.col("steps")).alias("score"))
    best = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    ranked = leaves.withColumn("rank", F.row_number().over(best))
    return ranked if branches is None else ranked.where(F.col("rank") <= branches)


def conversations(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row for each chosen branch: (root, leaf, rank, score, segments).

    `messages` has id, parent, role, text and score.  `segments` spell the
    conversation one after another as (text, learned); `learned` marks what a
    model should learn to write, the texts of LEARNED_ROLE.  A message whose
    parent is NULL or missing is a root.  Of rows with one id the least counts,
    rows without an id and circles of replies are left out.  A NULL role or
    text is empty, a NULL score 0.
    """
    values = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    once = messages.where("id IS NOT NULL").groupBy("id").agg(F.min(values).alias("m")).select("id", "m.*")
    keys = kept(once.select("id", "parent", "score"))
    levels, ways = _towards_roots(keys)
    chosen = kept(ranked_branches(ways, keys, branches))
    members = [chosen.select("leaf", F.col("leaf").alias("id"), F.lit(0).cast("long").alias("back"))]
    # From the longest step to the shortest, each adds what lies that far above the messages known so far.
    for level in reversed(levels):
        found = _together(members).join(level.select("id", "up", "steps"), "id")
        members.append(kept(found.select("leaf", F.col("up").alias("id"), (F.col("back") + F.col("steps")).alias("back"))))
    turn = F.struct((-F.col("back")).alias("place"), "role", "text")
    whole = _together(members).join(once.select("id", "role", "text"), "id").groupBy("leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    spelled = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")), F.lit(False)),
        segment(escaped(t["text"]), t["role"] == LEARNED_ROLE),
        segment(F.lit(END), F.lit(False)),
    )))
    return chosen.join(whole, "leaf").select("root", "leaf", "rank", "score", spelled.alias("segments"))


def turns(text: Column) -> Column:
    """The turns of a formatted conversation as (role, text), as they were before."""
    parts = F.split(text, END)
    head = lambda part: F.substring_index(part, "\n", 1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.regexp_extract(head(part), "^<turn (.*)>$", 1)).alias("role"), plain(F.substr(part, F.length(head(part)) + 2)).alias("text")
    ))
