"""Time intervals of one owner, merged into longer stretches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import seconds_between


def _merged(rows: DataFrame, keys: Sequence[str], gap: Column) -> DataFrame:
    """One row per stretch; `busy_seconds` leaves out its gaps and counts overlaps once."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    latest = rows.withColumn("__before", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    begins = F.coalesce(F.col("start") > F.col("__before") + gap, F.lit(True)).cast("long")
    busy = F.greatest(F.lit(0), seconds_between(F.greatest("start", "__before"), "end"))
    numbered = latest.withColumns({"__run": F.sum(begins).over(in_order.rowsBetween(Window.unboundedPreceding, 0)), "busy_seconds": busy})
    sums = [F.sum(c).alias(c) for c in rows.columns if c not in (*keys, "start", "end")]
    return numbered.groupBy(*keys, "__run").agg(F.min("start").alias("start"), F.max("end").alias("end"), *sums, F.sum("busy_seconds").alias("busy_seconds")).drop("__run")


def merged_intervals(rows: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge intervals (`start`, `end`) of one `key` that lie at most `gap_seconds` apart.

    Other columns are summed.  Intervals that overlap merge within each
    calendar date first, so a key with very many of them brings few rows to
    the task that goes through all its dates.
    """
    by_date = rows.withColumn("__date", F.to_date("start"))
    solid = _merged(by_date, [key, "__date"], F.expr("INTERVAL '0' SECOND")).drop("__date", "busy_seconds")
    return _merged(solid, [key], F.make_dt_interval(secs=F.lit(gap_seconds)))


def most_at_once(rows: DataFrame, key: str) -> DataFrame:
    """Per `key` and calendar date the most intervals (`start` included, `end` excluded)
    that hold one moment, as `most`, and the first such moment, as `first_at`.

    Only dates with any open interval are listed, also where none starts or
    ends.  Starts and ends are counted per moment first.  Then each date adds
    up its own moments, on top of the count that the dates before it leave.
    """
    change = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    moments = rows.where(F.col("start") < F.col("end")).select(key, change).groupBy(key, "at").agg(F.sum("change").alias("change"))
    dates = Window.partitionBy(key).orderBy("date")
    left = F.sum("change").over(dates.rowsBetween(Window.unboundedPreceding, 0))
    daily = moments.groupBy(key, F.to_date("at").alias("date")).agg(F.sum("change").alias("change")).select(
        key, "date", (left - F.col("change")).alias("carried"), left.alias("open"), F.lead("date").over(dates).alias("next")
    )
    midnight = F.col("date").cast("timestamp_ntz")
    # Every date starts with what is carried into it, at midnight.
    steps = moments.select(key, F.to_date("at").alias("date"), "at", "change").unionByName(daily.select(key, "date", midnight.alias("at"), F.col("carried").alias("change")))
    # The default frame takes all rows of one moment together.
    running = steps.withColumn("open", F.sum("change").over(Window.partitionBy(key, "date").orderBy("at")))
    peaks = running.groupBy(key, "date").agg(F.max("open").alias("most"), F.min(F.struct(-F.col("open"), "at")).alias("peak"))
    quiet = daily.where((F.col("open") > 0) & (F.date_diff("next", "date") > 1)).select(
        key, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"), F.col("open").alias("most")
    )
    return peaks.where("most > 0").select(key, "date", "most", F.col("peak.at").alias("first_at")).unionByName(
        quiet.select(key, "date", "most", midnight.alias("first_at"))
    )
