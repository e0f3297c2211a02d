"""Filling missing delivery costs: with zero, the mean, the median or the mode.

The cost is read as a number and rounded half up to cents.  The fill
statistic covers every row of the table, repeated rows included, and is
itself rounded half up to cents.  A guard can restrict filling to orders with
a positive amount; rows failing it keep their NULL, as does everything when
no cost is present at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions import text as T
from orderlake.operators.impute import fill, round_half_up, statistic
from orderlake.plans import duck
from orderlake.sources.files import read_table


def impute_cost(orders: DataFrame, how: str | None, guarded: bool = False, constant=0) -> DataFrame:
    """order_id, order_amount and the delivery cost after filling."""
    cost = T.money("order_delivery_cost")
    value = constant if how is None else round_half_up(statistic(orders, cost, how))
    guard = (T.decimal_number("order_amount") > 0) if guarded else None
    return orders.select("order_id", "order_amount", fill(cost, value, guard).alias("order_delivery_cost"))


def impute_constant(spark: SparkSession, data_dir: str, value=0) -> DataFrame:
    """Missing delivery costs become `value` (0 by default)."""
    return impute_cost(read_table(spark, data_dir, "raw_orders"), None, constant=value)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing delivery cost becomes the rounded mean cost."""
    return impute_cost(read_table(spark, data_dir, "raw_orders"), "mean")


def impute_mean_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing costs of orders with a positive amount become the rounded mean."""
    return impute_cost(read_table(spark, data_dir, "raw_orders"), "mean", guarded=True)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing costs of orders with a positive amount become the rounded median."""
    return impute_cost(read_table(spark, data_dir, "raw_orders"), "median", guarded=True)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing delivery cost becomes the most common cost."""
    return impute_cost(read_table(spark, data_dir, "raw_orders"), "mode")


_COST = duck.money("order_delivery_cost")
_POSITIVE = f"{duck.num('order_amount')} > 0"

IMPUTE_CONSTANT_SQL = (
    f"SELECT order_id, order_amount, CAST(coalesce({_COST}, 0) AS DECIMAL(18,2)) AS order_delivery_cost FROM raw_orders"
)


def _fill_sql(stat: str, guarded: bool) -> str:
    cond = f"{_COST} IS NULL" + (f" AND coalesce({_POSITIVE}, false)" if guarded else "")
    return (
        f"SELECT order_id, order_amount, CAST(CASE WHEN {cond} THEN "
        f"(SELECT CAST(round({stat}, 2) AS DECIMAL(18,2)) FROM (SELECT {_COST} AS c FROM raw_orders)) "
        f"ELSE {_COST} END AS DECIMAL(18,2)) AS order_delivery_cost FROM raw_orders"
    )


IMPUTE_MEAN_SQL = _fill_sql("avg(c)", False)
IMPUTE_MEAN_GUARDED_SQL = _fill_sql("avg(c)", True)
IMPUTE_MEDIAN_SQL = _fill_sql("quantile_cont(c, 0.5)", True)
IMPUTE_MODE_SQL = (
    f"SELECT order_id, order_amount, CAST(coalesce({_COST}, (SELECT c FROM (SELECT {_COST} AS c, count(*) AS k "
    "FROM raw_orders WHERE c IS NOT NULL GROUP BY c) ORDER BY k DESC, c ASC LIMIT 1)) AS DECIMAL(18,2)) "
    "AS order_delivery_cost FROM raw_orders"
)
