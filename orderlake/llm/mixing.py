"""Mix a corpus to target token weights of domains that each text belongs to in part.

A classifier learned from a labelled table gives every text a share in each
domain.  Then every text gets a rate, how often it should occur in the mix,
so that the expected tokens of each domain meet their targets.  The rates are
fitted by projected gradient steps on the squared misses, with a small pull of
each rate towards 1: without it, a few pure texts would stand for all others.
All steps together are one small vector for all texts, so one pass over
(tokens, shares) per step is all that runs on the cluster, and no rate has to
be stored between steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import kept
from orderlake.llm.words import PUNCTUATION, hashed_words, in_chunks, mixed, text_bytes, word_bounds

BUCKETS = 1 << 18
#: Labelled texts to learn from, at most about.
SAMPLE = 12_000
#: How much a rate's distance from 1 counts beside a domain's miss, both as shares of all tokens.
PULL = 0.002
#: Few labelled texts make shares uncertain: the pull grows by this over their number.
DOUBT = 5.0


class DomainModel(NamedTuple):
    """Per-word evidence for each domain, a linear layer over a text's summary of it, and how many texts taught both."""

    domains: list[str]
    evidence: np.ndarray
    layer: np.ndarray
    learned_from: int = 0


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words with the text's number; word counts; share of punctuation."""
    words = hashed_words(texts, lower=True, between=PUNCTUATION)
    owner = words.text_of_word()
    _, at = np.unique(mixed(words.hashes ^ mixed(owner.astype(np.uint64), 1)), return_index=True)
    at.sort()
    data, bounds = text_bytes(texts)
    signs = np.concatenate([[0], np.cumsum(PUNCTUATION[data] & (data > 32))])
    share = (signs[bounds[1:]] - signs[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
    return (words.hashes[at] % np.uint64(BUCKETS)).astype(np.int64), owner[at], np.diff(np.searchsorted(word_bounds(data, bounds)[0], bounds)), share


def _summary(texts: pa.Array, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text, and its number of words."""
    bucket, owner, count, signs = _distinct_words(texts)
    distinct = np.bincount(owner, minlength=len(count))
    columns = [np.ones(len(count)), distinct / np.maximum(count, 1), np.minimum(signs * 10, 3), np.log1p(count) / 10]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    for weight in evidence[bucket].T:
        most = np.zeros(len(count))
        if len(first):
            most[owner[first]] = np.maximum.reduceat(weight, first)
        strong = np.bincount(owner, np.where(weight > 2, weight, 0), minlength=len(count))
        columns += [most / 4, np.minimum(strong, 20) / 10, np.bincount(owner, weight, minlength=len(count)) / np.maximum(distinct, 1) * 4]
    return np.stack(columns, axis=1), count


def _shares(summary: np.ndarray, layer: np.ndarray) -> np.ndarray:
    score = summary @ layer
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def drawn_evenly(labels: DataFrame, id_col: str, domain_col: str = "domain", sample: int = SAMPLE) -> tuple[DataFrame, dict[str, int]]:
    """About `sample` distinct (id, domain) rows, as many of each domain, and how many ids each domain has in all.

    Drawn from ids alone, so that only their texts need to be fetched.
    """
    rows = labels.select(id_col, domain_col).where(F.col(id_col).isNotNull() & F.col(domain_col).isNotNull()).distinct()
    sizes = {r[0]: r[1] for r in rows.groupBy(domain_col).count().collect()}
    if not sizes:
        return rows, sizes
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample / len(sizes) / n))))
    return rows.where(F.pmod(F.xxhash64(id_col, F.lit(4)), F.lit(1 << 20)) < share[F.col(domain_col)] * (1 << 20)), sizes


def fit_domains(
    labelled: DataFrame, text_col: str = "text", domain_col: str = "domain", sample: int = SAMPLE, common: dict[str, int] | None = None
) -> DomainModel:
    """Learn domains from at most about `sample` labelled texts, drawn evenly over the domains by a hash.

    Half of the texts give each word's evidence, the other half fits the layer
    above it.  `common` tells how many texts each domain has in all, where
    `labelled` is a draw itself.  Rows without text or domain are ignored.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(domain_col).cast("string").alias("domain")).where("text IS NOT NULL AND domain IS NOT NULL")
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if not domains:
        return DomainModel([], np.zeros((BUCKETS, 0)), np.zeros((4, 0)))
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample / len(sizes) / n))))
    place = F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                bucket, owner, _, _ = _distinct_words(chunk.column("text"))
                domain = np.array([domains.index(x) for x in chunk.column("domain").to_pylist()], np.int64)
                key, n = np.unique(domain[owner] * BUCKETS + bucket, return_counts=True)
                yield pa.record_batch({"key": pa.array(key), "n": pa.array(n)})

    drawn = kept(rows.where(place < share[F.col("domain")] * (1 << 20)).withColumn("half", F.pmod(F.xxhash64("text", F.lit(3)), F.lit(2))))
    found = drawn.where("half = 0").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    counts = np.zeros((len(domains), BUCKETS))
    counts.ravel()[found["key"].to_numpy(np.int64)] = found["n"].to_numpy()
    texts = {r["domain"]: r["count"] for r in drawn.where("half = 0").groupBy("domain").count().collect()}
    rate = (counts + 0.5) / (np.array([[texts.get(d, 0)] for d in domains]) + 1)
    others = (rate.sum(axis=0) - rate) / max(len(domains) - 1, 1)
    evidence = np.where(counts.sum(axis=0) >= 5, np.log(rate / np.maximum(others, 1e-9)), 0).T if len(domains) > 1 else np.zeros((BUCKETS, 1))

    held = drawn.sparkSession.sparkContext.broadcast(evidence)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                summary, _ = _summary(chunk.column("text"), held.value)
                yield pa.record_batch({"domain": chunk.column("domain"), "summary": pa.array(summary.tolist(), pa.list_(pa.float64()))})

    learned = drawn.where("half = 1").mapInArrow(summarise, "domain string, summary array<double>").orderBy("domain", "summary").collect()
    layer = np.zeros((4 + 3 * len(domains), len(domains)))
    if learned:
        x, y = np.array([r["summary"] for r in learned]), np.array([[r["domain"] == d for d in domains] for r in learned], float)
        # The sample is even over the domains; shares must follow how common they are.
        sizes = {d: (common or sizes).get(d, sizes[d]) for d in domains}
        often = np.array([sizes[d] for d in domains]) / np.maximum(y.sum(axis=0), 1)
        weight = (y * often).sum(axis=1, keepdims=True) * len(y) / sum(sizes.values())
        curvature = np.linalg.inv(x.T @ (weight * x) / len(x) / 2 + 1e-4 * np.eye(x.shape[1]))
        for _ in range(300):
            layer += curvature @ (x.T @ (weight * (y - _shares(x, layer))) / len(x) - 1e-4 * layer)
    return DomainModel(domains, evidence, layer, len(learned) + sum(texts.values()))


def with_domains(docs: DataFrame, model: DomainModel, text_col: str = "text") -> DataFrame:
    """Add `tokens` (words) and `shares` (one for each domain, adding up to 1) to every row."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        _, evidence, layer, _ = held.value
        tokens, shares = [np.zeros(0, np.int64)], [np.zeros((0, layer.shape[1]))]
        for chunk in in_chunks(pa.record_batch({"text": texts}), "text"):
            summary, count = _summary(chunk.column("text"), evidence)
            tokens.append(count)
            shares.append(_shares(summary, layer))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(tokens), pa.int64()), pa.array(np.concatenate(shares).tolist(), pa.list_(pa.float64()))], ["tokens", "shares"])

    # Declared so that Spark predicts once for each row, however often the result is used.
    shared = F.arrow_udf(predict, "tokens long, shares array<double>").asNondeterministic()
    rows = docs.drop("tokens", "shares", "_domains").withColumn("_domains", shared(F.col(text_col).cast("string")))
    return rows.withColumns({"tokens": F.col("_domains.tokens"), "shares": F.col("_domains.shares")}).drop("_domains")


def _rate(steps: np.ndarray) -> Column:
    """A text's rate: 1, moved by the text's shares of all steps, and never below 0."""
    return F.greatest(F.lit(0.0), sum((F.col("shares")[k] * float(x) for k, x in enumerate(steps)), F.lit(1.0)))


def fit_rates(shared: DataFrame, targets: np.ndarray, pull: float = PULL, passes: int = 100, close: float = 1e-4) -> np.ndarray:
    """The steps whose rates bring each domain's expected tokens near its target.

    Minimises the sum over domains of (expected - target)^2 / present, plus
    `pull` times the sum over texts of tokens * (rate - 1)^2.  The first part
    counts a domain by its size and its miss by the share of it, however small
    it is.  A text's best rate follows from its shares and the misses alone,
    so the gradient needs no more than one number a domain.  It is scaled by
    the domains' overlap in the texts that are still in the mix, and halved
    where it would lead uphill.  The search ends once a step moves no rate by
    more than `close`; `passes` only guards against a search without end.
    """
    size = len(targets)

    def summed(steps: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Distance of the rates from 1, expected tokens, and overlap of the domains."""

        def add(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            for batch in batches:
                shares = batch.column("shares").flatten().to_numpy().reshape(-1, size)
                count = batch.column("tokens").to_numpy()
                tokens, rate = count[:, None] * shares, np.maximum(0, 1 + shares @ steps)
                overlap = tokens[rate > 0].T @ shares[rate > 0]
                sums = np.concatenate([[count @ (rate - 1) ** 2], rate @ tokens, overlap.ravel()])
                yield pa.record_batch({f"s{i}": pa.array([x]) for i, x in enumerate(sums)})

        names = [f"s{i}" for i in range(1 + size * (size + 1))]
        found = shared.select("tokens", "shares").mapInArrow(add, ", ".join(f"{n} double" for n in names)).agg(*map(F.sum, names)).first()
        far, now, overlap = np.split(np.array([x or 0.0 for x in found]), [1, 1 + size])
        return far[0], now, overlap.reshape(size, size)

    steps = np.zeros(size)
    far, now, overlap = summed(steps)
    scale = 1 / np.maximum(now, 1e-9)
    cost = scale @ (now - targets) ** 2
    move, held = None, steps
    for _ in range(passes):
        if move is None:
            held = steps
            move = -np.linalg.solve(np.eye(size) + (scale / pull)[:, None] * overlap, steps + scale / pull * (now - targets))
        if np.abs(move).max(initial=0) <= close:
            break
        steps = held + move
        far, now, overlap = summed(steps)
        reached = scale @ (now - targets) ** 2 + pull * far
        if reached > cost * (1 + 1e-9):
            move, steps = move / 2, held
        else:
            cost, move = reached, None
    return steps


def steps_to_targets(shared: DataFrame, model: DomainModel, weights: dict[str, float]) -> np.ndarray:
    """Steps that bring rows with `tokens` and `shares` to `weights`; the rows are read once for each."""
    now = shared.agg(*(F.sum(F.col("tokens") * F.col("shares")[k]) for k in range(len(model.domains)))).first()
    targets = np.array([(x or 0.0) * weights.get(d, 1.0) for x, d in zip(now, model.domains)])
    return fit_rates(shared, targets, PULL + DOUBT / max(model.learned_from, 1))


def mixed_to_targets(docs: DataFrame, model: DomainModel, weights: dict[str, float], text_col: str = "text", with_text: bool = True) -> tuple[DataFrame, list[str]]:
    """All rows with `tokens`, `shares` and `rate`, and the domains' names in the order of `shares`.

    Without `with_text` the text column is left out, which saves reading all texts twice.

    `weights` gives for each domain the wanted multiple of its present tokens:
    1 keeps them, 0 removes them; domains without a weight keep theirs.  A
    NULL or empty text has no tokens, so its rate only follows its shares.
    Columns named tokens, shares or rate are replaced; repeated rows count
    each time.
    """
    if not model.domains:
        empty = {"tokens": F.lit(0).cast("long"), "shares": F.array().cast("array<double>"), "rate": F.lit(1.0)}
        return docs.withColumns(empty), []
    known = with_domains(docs, model, text_col)
    # Rows without their text are small enough to keep; those with it are classified again.
    columns = [c for c in known.columns if c != text_col]
    small = kept(known.select(*columns))
    rate = _rate(steps_to_targets(small, model, weights))
    return (known if with_text else small).withColumn("rate", rate), model.domains


def copies(rate: Column, *seed: str) -> Column:
    """A whole number of copies that keeps the rate on average, drawn by a hash of `seed`.

    Fractions within 0.1 of a whole number are rounded to it, so texts that
    clearly belong stay, and texts that clearly do not go.
    """
    part = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (rate - F.floor(rate) - 0.1) / 0.8))
    draw = F.pmod(F.xxhash64(*seed, F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (draw < part).cast("int")).cast("int")
