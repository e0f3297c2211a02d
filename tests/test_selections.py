import pytest

from orderlake.plans import selections as S

from compare import assert_same_rows

CASES = [
    (S.orders_above_100, S.ORDERS_ABOVE_100_SQL),
    (S.app_orders_above_100, S.APP_ORDERS_ABOVE_100_SQL),
    (S.outlier_rows, S.OUTLIER_ROWS_SQL),
    (S.orders_outside_main_channels, S.ORDERS_OUTSIDE_MAIN_CHANNELS_SQL),
    (S.orders_nonzero_fee, S.ORDERS_NONZERO_FEE_SQL),
    (S.orders_missing_cost, S.ORDERS_MISSING_COST_SQL),
    (S.channel_orders, S.CHANNEL_ORDERS_SQL),
    (S.channel_label_by_range, S.CHANNEL_LABEL_BY_RANGE_SQL),
    (S.channel_label_by_set, S.CHANNEL_LABEL_BY_SET_SQL),
    (S.orders_with_store_name, S.ORDERS_WITH_STORE_NAME_SQL),
    (S.late_season_order_dates, S.LATE_SEASON_ORDER_DATES_SQL),
    (S.sql_store_orders, S.SQL_STORE_ORDERS_SQL),
    (S.amount_as_float, S.AMOUNT_AS_FLOAT_SQL),
    (S.delivery_cost_all, S.DELIVERY_COST_ALL_SQL),
    (S.delivery_cost_charged, S.DELIVERY_COST_CHARGED_SQL),
    (S.store_total, S.STORE_TOTAL_SQL),
    (S.store_totals_sorted, S.STORE_TOTALS_SORTED_SQL),
    (S.grand_total, S.GRAND_TOTAL_SQL),
    (S.store_count, S.STORE_COUNT_SQL),
    (S.distinct_channels, S.DISTINCT_CHANNELS_SQL),
    (S.normalize_dates, S.NORMALIZE_DATES_SQL),
    (S.normalize_currency, S.NORMALIZE_CURRENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_store_totals_sorted_order(spark, data_root):
    rows = S.store_totals_sorted(spark, str(data_root / "odd")).collect()
    keys = [int(r["store_id"].strip()) for r in rows if r["store_id"] is not None]
    assert keys == sorted(keys)


def test_preview_rows_are_rows_of_the_table(spark, sf01):
    rows = S.preview_rows(spark, sf01).collect()
    assert len(rows) == 5
    table = spark.read.parquet(f"{sf01}/raw_orders.parquet")
    for r in rows:
        cond = None
        for c in table.columns:
            eq = table[c].eqNullSafe(r[c])
            cond = eq if cond is None else cond & eq
        assert table.where(cond).count() >= 1


def test_sample_orders_size_within_bound(spark, sf01):
    n_all = spark.read.parquet(f"{sf01}/raw_orders.parquet").count()
    n = S.sample_orders(spark, sf01).count()
    f = 0.01
    assert abs(n - f * n_all) <= 4 * (n_all * f * (1 - f)) ** 0.5 + 1


def test_currency_examples(spark):
    from orderlake.functions.text import currency

    # Made-up price texts covering each accepted and rejected shape.
    texts = ["R$ 19,95", "R$ 1.234,56", "-R$ 5,00", "49.9", "abc", "", None, "12,5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(currency("t")).collect()]
    assert [None if g is None else float(g) for g in got] == [19.95, 1234.56, -5.0, 49.9, None, None, None, None]
