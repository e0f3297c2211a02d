import pytest

from orderlake.plans import operations as O

from compare import assert_same_rows

CASES = [
    (O.hub_delivery_sla, O.HUB_DELIVERY_SLA_SQL),
    (O.channel_type_monthly_share, O.CHANNEL_TYPE_MONTHLY_SHARE_SQL),
    (O.payment_method_mix, O.PAYMENT_METHOD_MIX_SQL),
    (O.driver_modal_distances, O.DRIVER_MODAL_DISTANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_channel_shares_sum_to_one(spark, sf01):
    from pyspark.sql import functions as F

    sums = O.channel_type_monthly_share(spark, sf01).groupBy("month").agg(F.sum("revenue_share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_hub_delivery_percentiles_within_rank_error(spark, data_root):
    from collections import defaultdict

    from compare import duck_rows

    from orderlake.plans import duck

    d = str(data_root / "odd")
    sql = f"""
    WITH o AS (SELECT {duck.whole('store_id')} AS store_id, {duck.moment('order_moment_created')} AS c,
                      {duck.moment('order_moment_delivered')} AS d FROM {duck.one_order_per_id()}),
    sh AS (SELECT DISTINCT {duck.whole('store_id')} AS store_id, {duck.whole('hub_id')} AS hub_id FROM raw_stores
           WHERE {duck.whole('store_id')} IS NOT NULL AND {duck.whole('hub_id')} IS NOT NULL)
    SELECT sh.hub_id, CAST(date_trunc('month', o.c) AS DATE), (epoch(o.d) - epoch(o.c)) / 60.0
    FROM o JOIN sh ON o.store_id = sh.store_id JOIN hubs h ON h.hub_id = sh.hub_id
    WHERE o.c IS NOT NULL AND o.d IS NOT NULL
    """
    groups = defaultdict(list)
    for hub, month, m in duck_rows(sql, d)[1]:
        groups[(hub, month)].append(m)
    got = O.hub_delivery_percentiles(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["hub_id"], r["month"])])
        n = len(values)
        assert r["delivered_orders"] == n
        for p, v in ((0.5, r["median_minutes"]), (0.9, r["p90_minutes"])):
            below = sum(x < v - 1e-9 for x in values)
            above = sum(x > v + 1e-9 for x in values)
            assert below <= p * n + 0.01 * n + 1 and above <= (1 - p) * n + 0.01 * n + 1
