"""The text readers on made-up edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.functions import text as T


def _one(spark, fn, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_whole_numbers(spark):
    got = _one(spark, T.whole_number, ["123", " 0123 ", "-7", "1.0", "12a", "", None, "+5"])
    assert got == [123, 123, -7, None, None, None, None, None]


def test_plain_decimals_and_money(spark):
    values = ["12", "12.5", "-3.40", " 7.005 ", "R$ 12,50", "12,5", "n/a", "", None, "1e3", ".5"]
    assert _one(spark, T.decimal_number, values) == [
        Decimal("12"), Decimal("12.5"), Decimal("-3.40"), Decimal("7.005"), None, None, None, None, None, None, None
    ]
    assert _one(spark, T.money, ["7.005", "7.004", "-2.345", "10"]) == [
        Decimal("7.01"), Decimal("7.00"), Decimal("-2.35"), Decimal("10.00")
    ]


def test_float32_is_the_nearest_float(spark):
    assert _one(spark, T.float32, ["1234567.89"]) == [pytest.approx(1234567.875, abs=0)]


def test_order_dates(spark):
    values = ["3/5/2022 1:30:00 PM", "03/05/2022 1:30:00 PM", "2/29/2024 x", "2/29/2022 1:00:00 AM",
              "13/1/2022 1:00:00 PM", "2022-01-03 17:25:31", "3/5/22 1:00:00 PM", "3/5/20222 1:00:00 PM", "", None]
    assert _one(spark, T.order_date, values) == [
        dt.date(2022, 3, 5), dt.date(2022, 3, 5), dt.date(2024, 2, 29), None, None, None, None, None, None, None
    ]


def test_moments(spark):
    values = ["3/5/2022 1:30:00 PM", "3/5/2022 12:05:07 AM", "3/5/2022 12:05:07 PM", "3/5/2022 0:30:00 AM",
              "3/5/2022 13:30:00 PM", "3/5/2022 1:30:00 pm", "2/30/2022 1:00:00 PM", "2022-03-05 13:30:00"]
    assert _one(spark, T.moment, values) == [
        dt.datetime(2022, 3, 5, 13, 30), dt.datetime(2022, 3, 5, 0, 5, 7), dt.datetime(2022, 3, 5, 12, 5, 7),
        None, None, None, None, None,
    ]


def test_status_and_cancellation(spark):
    assert _one(spark, T.status, [" canceled ", "FINISHED", None]) == ["CANCELED", "FINISHED", None]
    assert _one(spark, T.is_canceled, [" canceled ", "FINISHED", None]) == [True, False, False]
