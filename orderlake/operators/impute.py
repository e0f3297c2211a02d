"""Filling missing values with a constant or a statistic of the column.

The statistic is computed once over the whole column by a distributed
aggregate and then applied as a literal, so filling is a narrow projection
that leaves present values untouched.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.quantiles import exact_median

CENT = Decimal("0.01")


def round_half_up(value: Decimal | None, unit: Decimal = CENT) -> Decimal | None:
    """Round an exact decimal half up to `unit` (cents by default)."""
    return None if value is None else Decimal(value).quantize(unit, rounding=ROUND_HALF_UP)


def mean_value(df: DataFrame, value: Column) -> Decimal | None:
    """Exact mean of the non-NULL values (exact sum divided by the count)."""
    row = df.agg(F.sum(value).alias("s"), F.count(value).alias("n")).first()
    if not row["n"]:
        return None
    return Decimal(row["s"]) / Decimal(row["n"])


def mode_value(df: DataFrame, value: Column) -> Decimal | None:
    """The most frequent non-NULL value; the smallest one on a tie.

    Counting is a map-side combined aggregation and the pick is a top-1,
    so no task holds more than its share of the distinct values.
    """
    counts = df.select(value.alias("v")).where(F.col("v").isNotNull()).groupBy("v").count()
    top = counts.orderBy(F.col("count").desc(), F.col("v").asc()).limit(1).collect()
    return top[0]["v"] if top else None


def statistic(df: DataFrame, value: Column, how: str) -> Decimal | None:
    """The fill value: 'mean', 'median' or 'mode' of the column."""
    if how == "mean":
        return mean_value(df, value)
    if how == "median":
        return exact_median(df, value)
    if how == "mode":
        return mode_value(df, value)
    raise ValueError(f"unknown statistic: {how}")


def fill(value: Column, fill_value, guard: Column | None = None, dtype: str = "decimal(18,2)") -> Column:
    """`value`, or `fill_value` where it is NULL (and `guard` holds)."""
    if fill_value is None:
        return value
    literal = F.lit(str(fill_value)).cast(dtype)
    if guard is None:
        return F.coalesce(value, literal)
    return F.when(value.isNull() & F.coalesce(guard, F.lit(False)), literal).otherwise(value)
