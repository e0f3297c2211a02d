"""Mixing: held-out accuracy of the domains, and token totals that meet their targets."""

import numpy as np
import pytest
from orderlake.llm.mixing import _rate, copies, fit_domains, fit_rates, mixed_to_targets, with_domains
from orderlake.llm.queries import mixing_rates
from pyspark.sql import functions as F

DOMAIN = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'junk' ELSE 'clean' END"


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = data_root / "sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", f"{DOMAIN} AS domain")
    return spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id")


def test_domains_and_totals(spark, labelled):
    model = fit_domains(labelled.where("doc_id % 2 = 0"))
    held_out = labelled.where("doc_id % 2 = 1")
    best = F.element_at(F.array(*map(F.lit, model.domains)), F.array_position("shares", F.array_max("shares")).cast("int"))
    recall = {r.domain: r.share for r in with_domains(held_out, model).groupBy("domain").agg(F.avg((best == F.col("domain")).cast("int")).alias("share")).collect()}
    # About an eighth of the toxic texts hold no telling word.
    assert recall["clean"] > 0.95 and recall["junk"] > 0.9 and recall["toxic"] > 0.7, recall

    weights = {"clean": 1.2, "junk": 0.3, "toxic": 0.0}
    mixed, domains = mixed_to_targets(held_out, model, weights)
    totals = mixed.agg(*(F.sum(F.col("tokens") * F.col("shares")[k] * w) for k in range(3) for w in (F.lit(1), F.col("rate"))), F.min("rate")).first()
    for k, domain in enumerate(domains):
        assert totals[2 * k + 1] == pytest.approx(weights[domain] * totals[2 * k], abs=0.02 * sum(totals[:6:2]))
    assert totals[6] >= 0


def test_small_domains_meet_their_own_targets(spark):
    # Made-up shares: of all tokens 0.15 percent are junk and 0.1 percent toxic.
    kinds = [("clean", 3990, [0.998, 0.001, 0.001]), ("junk", 6, [0.05, 0.95, 0.0]), ("toxic", 4, [0.05, 0.0, 0.95])]
    rows = [(kind, 100, shares) for kind, count, shares in kinds for _ in range(count)]
    shared = spark.createDataFrame(rows, "kind string, tokens long, shares array<double>")
    present = np.sum([[n * x for x in shares] for _, n, shares in rows], axis=0)
    rated = shared.withColumn("rate", _rate(fit_rates(shared, present * [1.0, 0.7, 0.8])))
    totals = rated.agg(*(F.sum(F.col("tokens") * F.col("shares")[k] * F.col("rate")) for k in range(3))).first()
    assert np.array(totals) / present == pytest.approx([1.0, 0.7, 0.8], abs=0.002)
    gone = shared.withColumn("rate", _rate(fit_rates(shared, present * [1.0, 0.1, 0.0])))
    means = {r.kind: r.rate for r in gone.groupBy("kind").agg(F.avg("rate").alias("rate")).collect()}
    assert means["toxic"] == 0 and means["junk"] < 0.1 and means["clean"] == pytest.approx(1, abs=0.01), means


def test_odd_rows(spark, labelled):
    model = fit_domains(labelled.limit(200))
    rows = spark.createDataFrame([(None, 1.0), ("", 2.0), (" \n", 3.0), ("x " * 50_000, 4.0), ("same", 5.0), ("same", 5.0)], "text string, rate double")
    found = mixed_to_targets(rows, model, {})[0].collect()
    assert sorted(r.tokens for r in found) == [0, 0, 0, 1, 1, 50_000]
    assert all(np.isclose(sum(r.shares), 1) and r.rate == pytest.approx(1) for r in found)
    assert mixed_to_targets(rows.limit(0), model, {"clean": 2})[0].count() == 0
    assert [r.rate for r in mixed_to_targets(rows, fit_domains(labelled.limit(0)), {})[0].collect()] == [1.0] * 6


def test_copies_keep_the_rate(spark):
    for rate, mean in ((0.05, 0), (0.5, 0.5), (0.95, 1), (1.0, 1), (2.3, 2.25)):
        assert spark.range(20_000).agg(F.avg(copies(F.lit(rate), "id"))).first()[0] == pytest.approx(mean, abs=0.02)


def test_rates_are_the_least_squares_solution(spark):
    # Made-up shares of 60 texts in three domains.  The plain solution moves one rate at a time to its best value, again and again.
    rng = np.random.default_rng(4)
    shares, tokens = rng.dirichlet([0.5, 0.3, 0.2], 60), rng.integers(1, 200, 60)
    present = tokens @ shares
    for weights, pull in (([1.0, 0.1, 0.0], 0.002), ([1.2, 0.3, 0.0], 0.05), ([0.0, 0.0, 0.0], 0.01), ([3.0, 1.0, 1.0], 0.01)):
        targets, rates = present * weights, np.ones(60)
        for _ in range(4000):
            for i in range(60):
                own = tokens[i] * shares[i]
                miss = rates @ (tokens[:, None] * shares) - rates[i] * own - targets
                rates[i] = max(0.0, (pull * tokens[i] - (own * miss / present).sum()) / (pull * tokens[i] + (own * own / present).sum()))
        shared = spark.createDataFrame([(i, int(t), [float(x) for x in s]) for i, (t, s) in enumerate(zip(tokens, shares))], "id long, tokens long, shares array<double>")
        found = shared.withColumn("rate", _rate(fit_rates(shared, targets, pull))).orderBy("id").toPandas().rate
        assert found.to_numpy() == pytest.approx(rates, abs=0.01)


def test_most_clean_texts_stay(spark, data_root, labelled):
    folder = data_root / "sf0.1"
    clean = labelled.select("doc_id", "domain")
    rates = mixing_rates(spark, str(folder)).join(clean, "doc_id").groupBy("domain").agg(F.avg("rate").alias("mean"), F.avg((F.col("rate") > 0.5).cast("int")).alias("kept"))
    found = {r.domain: r for r in rates.collect()}
    assert found["clean"].kept >= 0.9 and found["toxic"]["mean"] < 0.1, found
