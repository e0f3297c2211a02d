"""Removing repeated rows.

Both operators are aggregations, so Spark combines repeats inside each map
task before the shuffle.  A key that holds a large share of the rows is
therefore reduced to one row per task before it reaches a reducer, instead of
sending every copy to one task the way a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import is_canceled, whole_number


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every column (or in `subset`) count once; NULL equals NULL."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def keep_one_per_key(
    df: DataFrame,
    key: str,
    prefer: Column | None = None,
) -> DataFrame:
    """Keep exactly one row per value of `key` (NULL is a key of its own).

    Rows for which `prefer` is true win; among the candidates the least row
    wins, comparing all columns as text in table order with NULL lowest.  The
    rule is total, so the result does not depend on how rows are partitioned,
    and applying it to its own output changes nothing.
    """
    fields = df.schema.fields
    rank = F.lit(0) if prefer is None else F.when(prefer, F.lit(0)).otherwise(F.lit(1))
    # Text columns order themselves; other columns are ordered by their text
    # and carried alongside unchanged.
    is_text = [f.dataType.simpleString() == "string" for f in fields]
    ordered = F.struct(
        rank.alias("__rank"),
        *[F.col(f"`{f.name}`").cast("string").alias(f"__c{i}") for i, f in enumerate(fields)],
        *[F.col(f"`{f.name}`").alias(f"__v{i}") for i, f in enumerate(fields) if not is_text[i]],
    )
    best = df.groupBy(F.col(f"`{key}`").alias("__key")).agg(F.min(ordered).alias("__best"))
    return best.select(
        *[
            F.col(f"__best.__c{i}" if is_text[i] else f"__best.__v{i}").alias(f.name)
            for i, f in enumerate(fields)
        ]
    )


def keep_one_order(df: DataFrame, key: str = "order_id", status: str = "order_status") -> DataFrame:
    """One order row per order id: a cancellation overrides a finished row,
    then the least row (all columns as text, NULL lowest) wins."""
    return keep_one_per_key(df, key, prefer=is_canceled(status))


def keep_one_order_per_number(df: DataFrame, key: str = "order_id") -> DataFrame:
    """As `keep_one_order`, for ids read as whole numbers: '7' and '07' are one
    order.  The key comes back as BIGINT; rows without a readable one go."""
    numbered = df.select(whole_number(key).alias("__number"), *[F.col(f"`{c}`") for c in df.columns]).where("__number IS NOT NULL")
    return keep_one_order(numbered, "__number").drop(key).withColumnRenamed("__number", key)
