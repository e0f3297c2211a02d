import numpy as np
import pytest

from orderlake.plans import imputation as I
from orderlake.plans import profiles as P

from compare import assert_same_rows, duck_rows

CASES = [
    (P.null_audit, P.NULL_AUDIT_SQL),
    (P.duplicate_counts, P.DUPLICATE_COUNTS_SQL),
    (P.duplicate_summary, P.DUPLICATE_SUMMARY_SQL),
    (P.describe_orders, P.DESCRIBE_ORDERS_SQL),
    (P.type_failure_audit, P.TYPE_FAILURE_AUDIT_SQL),
    (P.mean_delivery_cost, P.MEAN_DELIVERY_COST_SQL),
    (P.median_delivery_cost, P.MEDIAN_DELIVERY_COST_SQL),
    (P.ntile_amount, P.NTILE_AMOUNT_SQL),
    (P.quartile_profile, P.QUARTILE_PROFILE_SQL),
    (I.impute_constant, I.IMPUTE_CONSTANT_SQL),
    (I.impute_mean, I.IMPUTE_MEAN_SQL),
    (I.impute_mean_guarded, I.IMPUTE_MEAN_GUARDED_SQL),
    (I.impute_median, I.IMPUTE_MEDIAN_SQL),
    (I.impute_mode, I.IMPUTE_MODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _amounts(data_dir):
    from orderlake.plans import duck

    _, rows = duck_rows(f"SELECT CAST({duck.num('order_amount')} AS DOUBLE) FROM raw_orders", data_dir)
    return np.array([r[0] for r in rows if r[0] is not None])


def _iqr_brute(values):
    v = np.sort(values)
    rounds = 0
    while True:
        q1, q3 = np.quantile(v, [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        kept = v[(v >= lo) & (v <= hi)]
        if len(kept) == len(v):
            return rounds, len(v), lo, hi, v.max()
        rounds += 1
        v = kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_iterative_iqr_trim_matches_brute_force(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = P.iterative_iqr_trim(spark, data_dir).first()
    rounds, kept, lo, hi, mx = _iqr_brute(_amounts(data_dir))
    assert (got["rounds"], got["kept"]) == (rounds, kept)
    assert got["lower_fence"] == pytest.approx(lo) and got["upper_fence"] == pytest.approx(hi)
    assert got["max_kept"] == pytest.approx(mx)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_statistics_within_stated_error(spark, data_root, folder):
    data_dir = str(data_root / folder)
    amounts = np.sort(_amounts(data_dir))
    n = len(amounts)
    for row in P.approx_quartile_bounds(spark, data_dir).collect():
        below = np.sum(amounts < row["value"])
        above = np.sum(amounts > row["value"])
        assert below <= row["quantile"] * n + 0.01 * n
        assert above <= (1 - row["quantile"]) * n + 0.01 * n
    _, counts = duck_rows("SELECT store_id, count(DISTINCT order_id) FROM raw_orders GROUP BY 1", data_dir)
    exact = dict(counts)
    approx = {r["store_id"]: r["approx_orders"] for r in P.approx_distinct_orders_by_store(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(0.1 * v, 3)
    _, shares = duck_rows("SELECT store_id, count(*) / sum(count(*)) OVER () FROM raw_orders GROUP BY 1", data_dir)
    heavy = {r["store_id"]: r["share"] for r in P.approx_heavy_stores(spark, data_dir).collect()}
    for sid, share in shares:
        if share >= 0.05:
            assert sid in heavy and abs(heavy[sid] - share) <= 0.005
        if share < 0.04:
            assert sid not in heavy


def test_ntile_handles_fewer_rows_than_tiles_and_hot_keys(spark):
    from pyspark.sql import functions as F

    from orderlake.operators.quantiles import global_ntile

    small = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    got = sorted((r["x"], r["ntile"]) for r in global_ntile(small, [F.col("x")], 4).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]
    # One value held by most rows still splits evenly.
    hot = spark.range(1000).select(F.when(F.col("id") < 700, F.lit(5)).otherwise(F.col("id")).alias("x"))
    tiles = global_ntile(hot.repartition(7), [F.col("x")], 4).groupBy("ntile").count().collect()
    assert sorted(r["count"] for r in tiles) == [250, 250, 250, 250]


def test_rank_index_across_many_buckets_matches_numpy(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from orderlake.operators import quantiles as Q

    rng = np.random.default_rng(3)
    # Made-up amounts: many repeats, one very common value and a long tail.
    values = np.concatenate([rng.integers(0, 500, 3000), np.full(2500, 42), rng.integers(10_000, 90_000, 40)])
    df = spark.createDataFrame([(int(v),) for v in values], "x long").repartition(5)
    counts = Q.value_counts(df, F.col("x").cast("decimal(18,2)"))
    n, (q1, med, q3) = Q.interpolated_quantiles(counts, [0.25, 0.5, 0.75])
    assert n == len(values)
    expected = np.quantile(values, [0.25, 0.5, 0.75])
    assert [float(q) for q in (q1, med, q3)] == pytest.approx(list(expected))
    index = Q.RankIndex(counts)
    try:
        ordered = np.sort(values)
        got = index.values_at([0, 1, 2999, len(values) - 1])
        assert [int(Decimal(got[r])) for r in (0, 1, 2999, len(values) - 1)] == [
            ordered[0], ordered[1], ordered[2999], ordered[-1]
        ]
    finally:
        index.close()


def test_statistics_of_an_all_null_column(spark):
    from pyspark.sql import functions as F

    from orderlake.operators.quantiles import exact_median
    from orderlake.plans.profiles import describe_numbers, quantile_bounds

    # Made-up amount texts, none of which is a plain number.
    df = spark.createDataFrame([("n/a",), (None,), ("",), ("R$ 1,00",)], "order_amount string")
    rows = quantile_bounds(df, F.lit(None).cast("double"), [0.25, 0.5, 0.75]).collect()
    assert [(r["quantile"], r["value"]) for r in rows] == [(0.25, None), (0.5, None), (0.75, None)]
    assert exact_median(df, F.col("order_amount").try_cast("double")) is None
    d = describe_numbers(df, ["order_amount"]).first()
    assert d["count"] == 0 and d["mean"] is None and d["stddev"] is None and d["max"] is None
