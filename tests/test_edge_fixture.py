"""A small hand-written order set with every kind of defect, and the results
each job must give on it."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.conform import store_names
from orderlake.operators.dedup import keep_one_order
from orderlake.operators.quantiles import global_ntile
from orderlake.plans.imputation import impute_cost
from orderlake.plans.revenue import daily_name_revenue, daily_store_revenue

COLUMNS = [
    "order_id", "store_id", "channel_id", "order_status", "order_amount", "order_delivery_fee",
    "order_delivery_cost", "order_created_day", "order_created_month", "order_moment_created",
]
# Made-up orders: repeats, a cancellation of a finished order, zero and
# capped amounts, an outlier, an unknown store, missing and impossible dates,
# text that is not a number.
ORDERS = """\
1,1,1,FINISHED,99.90,5.00,4.00,5,3,3/5/2020 9:15:00 AM
1,1,1,FINISHED,99.90,5.00,4.00,5,3,3/5/2020 9:15:00 AM
1,1,1,FINISHED,99.90,5.00,4.00,5,3,3/5/2020 9:15:00 AM
2,1,10,FINISHED,100.50,0.50,6.00,5,3,3/5/2020 1:00:00 PM
2,1,10,CANCELED,100.50,0.50,6.00,5,3,3/5/2020 1:00:00 PM
3,2,11,FINISHED,20.00,0,,5,3,3/5/2020 2:00:00 PM
4,10,7,CANCELED,0,0,,15,3,3/15/2020 8:00:00 PM
5,10,,FINISHED,10000.00,9.90,11.00,15,3,3/15/2020 9:00:00 PM
6,1,1,FINISHED,1234567.89,9.90,20.00,1,10,10/1/2020 7:00:00 PM
7,1,1,FINISHED,30.00,2.00,7.00,23,11,11/23/2020 6:00:00 PM
8,99,1,FINISHED,40.00,2.00,8.00,5,3,3/5/2020 3:00:00 PM
9,1,1,FINISHED,50.00,2.00,,,,
10,1,1,FINISHED,n/a,2.00,9.00,5,3,3/5/2020 4:00:00 PM
11,1,1,FINISHED,60.00,2.00,10.00,30,2,2/30/2020 5:00:00 PM
"""
# Made-up stores: two ids share a name, one id is listed twice.
STORES = [("1", "ALFA"), ("2", "ALFA"), ("10", "BETA"), ("10", "BETA"), ("20", "GAMA")]


@pytest.fixture(scope="module")
def orders(spark):
    rows = [tuple(v if v != "" else None for v in line.split(",")) for line in ORDERS.splitlines()]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame(STORES, "store_id string, store_name string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_counts(orders):
    assert orders.count() == 14
    assert orders.distinct().count() == 12
    assert keep_one_order(orders).count() == 11


def test_keyed_dedup_prefers_cancellation(orders):
    kept = {r["order_id"]: r["order_status"] for r in keep_one_order(orders).collect()}
    assert kept["2"] == "CANCELED" and kept["1"] == "FINISHED"


def test_daily_revenue_by_name(orders, stores):
    got = {(r[0].isoformat() if r[0] else None, r[1]): r[2] for r in daily_name_revenue(orders, stores).collect()}
    assert got == {
        ("2020-03-05", "ALFA"): 520.70,
        ("2020-03-15", "BETA"): 20000.00,
        ("2020-11-23", "ALFA"): 30.00,
        (None, "ALFA"): 60.00,
    }


def test_daily_revenue_by_store(orders, stores):
    got = {(r[0].isoformat(), r[1], r[2]): round(r[3], 2) for r in daily_store_revenue(orders, stores).collect()}
    assert got == {
        ("2020-03-05", 1, "ALFA"): 200.40,
        ("2020-03-05", 2, "ALFA"): 20.00,
        ("2020-03-15", 10, "BETA"): 0.00,
        ("2020-11-23", 1, "ALFA"): 30.00,
    }


def test_joins_on_text_ids(orders, stores):
    assert orders.join(stores, "store_id").count() == 15
    assert orders.join(stores, "store_id", "left").count() == 16


def test_cost_audit_and_statistics(orders):
    cost = T.money("order_delivery_cost")
    assert orders.where(cost.isNull()).count() == 3
    mean = {r["order_id"]: r["order_delivery_cost"] for r in impute_cost(orders, "mean").collect()}
    assert mean["3"] == mean["4"] == mean["9"] == Decimal("8.09")
    median = {r["order_id"]: r["order_delivery_cost"] for r in impute_cost(orders, "median", guarded=True).collect()}
    assert median["3"] == median["9"] == Decimal("7.00") and median["4"] is None
    guarded = {r["order_id"]: r["order_delivery_cost"] for r in impute_cost(orders, "mean", guarded=True).collect()}
    assert guarded["3"] == Decimal("8.09") and guarded["4"] is None
    mode = {r["order_id"]: r["order_delivery_cost"] for r in impute_cost(orders, "mode").collect()}
    assert mode["3"] == mode["4"] == mode["9"] == Decimal("4.00")


def test_outliers_and_dates(orders):
    above = [r["order_id"] for r in orders.where(T.decimal_number("order_amount") > 100000).collect()]
    assert above == ["6"]
    dates = {r["order_id"]: r["d"] for r in orders.select("order_id", T.order_date("order_moment_created").alias("d")).collect()}
    assert dates["7"].isoformat() == "2020-11-23" and dates["9"] is None and dates["11"] is None


def test_quartile_tiles(orders):
    amount = T.decimal_number("order_amount").alias("amount")
    tiled = global_ntile(
        orders.select("order_id", amount), [F.col("amount").asc_nulls_first(), F.col("order_id").asc_nulls_first()], 4
    )
    sizes = sorted((r["ntile"], r["count"]) for r in tiled.groupBy("ntile").count().collect())
    assert sizes == [(1, 4), (2, 4), (3, 3), (4, 3)]
    first = tiled.where("ntile = 1").where(F.col("amount").isNull()).collect()
    assert [r["order_id"] for r in first] == ["10"]


def test_quartile_profile(spark, orders, tmp_path):
    from orderlake.plans.profiles import quartile_profile

    orders.write.parquet(str(tmp_path / "raw_orders.parquet"))
    got = {r[0]: tuple(r[1:]) for r in quartile_profile(spark, str(tmp_path)).collect()}
    assert {t: (low, high, round(mean, 4), n) for t, (low, high, mean, n) in got.items()} == {
        1: (0.0, 30.0, 16.6667, 4),
        2: (40.0, 99.9, 62.475, 4),
        3: (99.9, 100.5, 100.1, 3),
        4: (100.5, 1234567.89, 414889.4633, 3),
    }


def test_duplicate_summary(orders):
    from orderlake.plans.profiles import duplicate_counts_of

    repeated = duplicate_counts_of(orders, ["order_id", "store_id", "order_amount"]).where("row_count > 1")
    assert repeated.count() == 2
    assert repeated.agg(F.sum(F.col("row_count") - 1)).first()[0] == 3


def test_store_names_are_distinct_pairs(stores):
    assert sorted(map(tuple, store_names(stores).collect())) == [(1, "ALFA"), (2, "ALFA"), (10, "BETA"), (20, "GAMA")]
