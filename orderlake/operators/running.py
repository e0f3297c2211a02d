"""Running maxima over a whole table without moving it into one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.files import checkpoint_root


def with_max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add `name`: the greatest `value` among rows that come earlier by `order`,
    NULL without any.  `order` must be unique.

    Rows are range-partitioned by `order` and kept once, so that each range has
    a fixed greatest value.  Only that value is carried into the ranges behind
    it; within a range a window does the rest.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(count, order).withColumn("__range", F.spark_partition_id()).checkpoint()
    tops = ranged.groupBy("__range").agg(F.max(value).alias("top")).orderBy("__range").collect()
    greatest = accumulate((r["top"] for r in tops), lambda a, b: b if a is None else a if b is None else max(a, b))
    # One row per range: bounded by the number of shuffle partitions.
    carried = spark.createDataFrame(
        [(after["__range"], top) for after, top in zip(tops[1:], greatest)],
        f"__range int, __carried {df.schema[value].dataType.simpleString()}",
    )
    earlier = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(carried), "__range", "left")
        .withColumn(name, F.greatest("__carried", F.max(value).over(earlier)))
        .drop("__range", "__carried")
    )
