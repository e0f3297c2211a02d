"""Typing the raw exports.

The typed projections here are single `select`s of Spark expressions, so
Catalyst prunes the raw columns they do not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.outliers import keep_up_to

REVENUE_CAP = 10000


def revenue_orders(orders: DataFrame, cap: float = REVENUE_CAP) -> DataFrame:
    """Orders as distinct (order_id, store_id, order_amount, order_date).

    Ids are integers, the amount an exact number and the date parsed from
    the creation moment.  Rows at or above `cap`, without an amount or
    without a date are left out; rows equal in all four values count once,
    so re-sent rows do not count twice.
    """
    typed = orders.select(
        T.whole_number("order_id").alias("order_id"),
        T.whole_number("store_id").alias("store_id"),
        T.decimal_number("order_amount").alias("order_amount"),
        T.order_date("order_moment_created").alias("order_date"),
    )
    kept = keep_up_to(typed, F.col("order_amount"), cap, inclusive=False).where(F.col("order_date").isNotNull())
    return kept.distinct()


def store_names(stores: DataFrame) -> DataFrame:
    """Distinct (integer store_id, store_name) pairs; names as stored."""
    return stores.select(
        T.whole_number("store_id").alias("store_id"),
        F.col("store_name"),
    ).distinct()


def store_hubs(stores: DataFrame) -> DataFrame:
    """Distinct (integer store_id, integer hub_id) pairs with both present."""
    return (
        stores.select(
            T.whole_number("store_id").alias("store_id"),
            T.whole_number("hub_id").alias("hub_id"),
        )
        .where(F.col("store_id").isNotNull() & F.col("hub_id").isNotNull())
        .distinct()
    )


def conform_stores(stores: DataFrame) -> DataFrame:
    """Typed, trimmed store records; exact repeats count once.

    Names are trimmed at both ends with inner runs of spaces kept; plan
    prices accept Brazilian currency text or plain decimals.
    """
    typed = stores.select(
        T.whole_number("store_id").alias("store_id"),
        T.whole_number("hub_id").alias("hub_id"),
        F.trim(F.col("store_name")).alias("store_name"),
        F.col("store_segment"),
        T.currency("store_plan_price").alias("plan_price"),
        T.double_number("store_latitude").alias("store_latitude"),
        T.double_number("store_longitude").alias("store_longitude"),
    )
    return typed.where(F.col("store_id").isNotNull()).distinct()
