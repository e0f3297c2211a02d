"""How long a new order will take until delivery, learned from past orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.conform import store_hubs
from orderlake.operators.dedup import keep_one_order
from orderlake.sources.files import checkpoint_root, read_table

#: What is known of an order when it is created, from the broadest groups to the finest.
KNOWN = ["hour", "weekday", "channel_id", "amount_band", "fee_band", "hub_id", "store_id"]


def timed_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Minutes until delivery and the columns in KNOWN, one row for each order delivered after its creation."""
    band = lambda c: F.floor(F.log2(F.greatest(T.double_number(c), F.lit(0.0)) + 1)).cast("long")
    start, end = T.local_moment("order_moment_created"), T.local_moment("order_moment_delivered")
    timed = keep_one_order(orders).select(
        "order_id", start.alias("start"), (T.seconds_between(start, end).cast("double") / 60).alias("minutes"),
        T.whole_number("store_id").alias("store_id"), T.whole_number("channel_id").alias("channel_id"),
        band("order_amount").alias("amount_band"), band("order_delivery_fee").alias("fee_band"),
    ).where("minutes > 0")
    # A store that belongs to several hubs counts for the first.
    hubs = store_hubs(stores).groupBy("store_id").agg(F.min("hub_id").alias("hub_id"))
    return timed.join(hubs, "store_id", "left").select(
        "order_id", "minutes", F.trunc(F.to_date("start"), "month").alias("month"),
        F.extract(F.lit("HOUR"), "start").cast("long").alias("hour"), F.weekday("start").cast("long").alias("weekday"), *KNOWN[2:],
    )


def predicted_minutes(orders: DataFrame, learn: str, prior: float = 100.0) -> DataFrame:
    """Add `predicted_minutes` to every row of `orders`, learned from the rows that meet `learn`.

    The estimate starts from the median.  Each column in KNOWN then adds the
    median of what the columns before it leave unexplained among its equals.
    Groups of few orders add little: `prior` orders without any effect are
    counted in.  A store, hub or channel never seen before adds nothing.
    Medians keep single absurd durations from moving the estimate.  Without
    rows to learn from there is no estimate and the result is empty.
    """
    checkpoint_root(orders.sparkSession)
    middle = orders.where(learn).agg(F.percentile_approx("minutes", 0.5, 10_000)).first()[0]
    if middle is None:
        return orders.limit(0).withColumn("predicted_minutes", F.lit(0.0))
    rows = orders.withColumn("predicted_minutes", F.lit(middle))
    for column in KNOWN:
        unexplained = F.percentile_approx(F.col("minutes") - F.col("predicted_minutes"), 0.5, 1000)
        count = F.count(F.lit(1))
        effects = rows.where(learn).groupBy(column).agg((unexplained * count / (count + prior)).alias("effect"))
        # Written once: the next column's groups would otherwise repeat all earlier ones.
        effects = effects.where(F.col(column).isNotNull()).checkpoint()
        rows = rows.join(effects, column, "left").withColumn("predicted_minutes", F.col("predicted_minutes") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return rows.withColumn("predicted_minutes", F.greatest(F.lit(0.0), "predicted_minutes"))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest month's delivery times from all earlier months, beside the true ones."""
    checkpoint_root(spark)
    orders = timed_orders(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_stores")).checkpoint()
    latest = orders.agg(F.date_format(F.max("month"), "yyyy-MM-dd")).first()[0] or "0001-01-01"
    found = predicted_minutes(orders, f"month < DATE '{latest}'").where(f"month = DATE '{latest}'")
    return found.select("order_id", F.col("minutes").alias("actual_minutes"), "predicted_minutes")
