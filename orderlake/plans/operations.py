"""Operations reports: hub delivery service levels, the revenue split
between own channels and marketplaces, and the payment method mix.

Like the other reports, each collapses orders per store (or per payment
group) before joining dimensions, so skewed stores or channels cost one row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.conform import store_hubs
from orderlake.operators.dedup import keep_one_order
from orderlake.plans import duck
from orderlake.sources.files import read_table

SLA_MINUTES = 60


def hub_delivery_sla(spark: SparkSession, data_dir: str, sla_minutes: int = SLA_MINUTES) -> DataFrame:
    """Per hub and month of creation: delivered orders, mean minutes from
    creation to delivery, and the share delivered within `sla_minutes`.

    Orders are one row per order id (a cancellation wins) with both moments
    readable; an order counts for every hub its store is paired with.
    """
    orders = keep_one_order(read_table(spark, data_dir, "raw_orders")).select(
        T.whole_number("store_id").alias("store_id"),
        T.moment("order_moment_created").alias("created"),
        T.moment("order_moment_delivered").alias("delivered"),
    )
    # Whole seconds sum exactly as integers; minutes are derived once.
    seconds = F.unix_seconds("delivered") - F.unix_seconds("created")
    per_store = (
        orders.where(F.col("store_id").isNotNull() & F.col("created").isNotNull() & F.col("delivered").isNotNull())
        .groupBy("store_id", F.trunc(F.to_date("created"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum(seconds).alias("seconds"),
            F.count_if(seconds <= F.lit(sla_minutes * 60)).alias("on_time"),
        )
    )
    per_hub = (
        per_store.join(store_hubs(read_table(spark, data_dir, "raw_stores")), "store_id")
        .groupBy("hub_id", "month")
        .agg(*[F.sum(c).alias(c) for c in ("delivered_orders", "seconds", "on_time")])
    )
    hubs = read_table(spark, data_dir, "hubs").select("hub_id", "hub_name")
    return per_hub.join(hubs, "hub_id").select(
        "hub_id", "hub_name", "month",
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        (F.col("seconds") / F.col("delivered_orders") / F.lit(60.0)).alias("mean_minutes"),
        (F.col("on_time") / F.col("delivered_orders")).alias("within_sla_share"),
    )


HUB_DELIVERY_SLA_SQL = f"""
WITH o AS (SELECT {duck.whole('store_id')} AS store_id, {duck.moment('order_moment_created')} AS c,
                  {duck.moment('order_moment_delivered')} AS d FROM {duck.one_order_per_id()}),
sh AS (SELECT DISTINCT {duck.whole('store_id')} AS store_id, {duck.whole('hub_id')} AS hub_id FROM raw_stores
       WHERE {duck.whole('store_id')} IS NOT NULL AND {duck.whole('hub_id')} IS NOT NULL),
x AS (SELECT sh.hub_id, CAST(date_trunc('month', o.c) AS DATE) AS month, (epoch(o.d) - epoch(o.c)) / 60.0 AS m
      FROM o JOIN sh ON o.store_id = sh.store_id WHERE o.c IS NOT NULL AND o.d IS NOT NULL)
SELECT h.hub_id, h.hub_name, x.month, count(*) AS delivered_orders, avg(x.m) AS mean_minutes,
       count(*) FILTER (WHERE x.m <= 60) / count(*) AS within_sla_share
FROM x JOIN hubs h ON h.hub_id = x.hub_id GROUP BY 1, 2, 3
"""


def channel_type_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and channel type (own channel or marketplace): orders,
    revenue and the type's share of the month's revenue.

    Orders are one row per order id (a cancellation wins) with a readable
    creation date and a channel listed in the channels table.  The share
    window is partitioned by month over at most one row per channel type.
    """
    orders = keep_one_order(read_table(spark, data_dir, "raw_orders")).select(
        T.whole_number("channel_id").alias("channel_id"),
        F.trunc(T.order_date("order_moment_created"), "month").alias("month"),
        T.decimal_number("order_amount").alias("amount"),
    )
    per_channel = (
        orders.where(F.col("month").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("month", "channel_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    )
    channels = read_table(spark, data_dir, "channels").select("channel_id", "channel_type")
    per_type = per_channel.join(channels, "channel_id").groupBy("month", "channel_type").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_type.select(
        "month", "channel_type", "orders",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.try_divide("revenue", month_total).cast("double").alias("revenue_share"),
    )


CHANNEL_TYPE_MONTHLY_SHARE_SQL = f"""
WITH o AS (SELECT {duck.whole('channel_id')} AS channel_id,
                  CAST(date_trunc('month', {duck.day('order_moment_created')}) AS DATE) AS month,
                  {duck.num('order_amount')} AS amount FROM {duck.one_order_per_id()}),
t AS (SELECT o.month, c.channel_type, count(*) AS orders, sum(o.amount) AS revenue
      FROM o JOIN channels c ON c.channel_id = o.channel_id WHERE o.month IS NOT NULL GROUP BY 1, 2)
SELECT month, channel_type, orders, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
       CAST(revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS DOUBLE) AS revenue_share
FROM t
"""


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment method and status: payments, amount and the share of all
    payment amounts.  The grand total is one aggregate computed first."""
    payments = read_table(spark, data_dir, "payments")
    # Exact decimal sums make the totals independent of partitioning.
    amount = F.col("payment_amount").cast("decimal(38,10)")
    total = payments.agg(F.sum(amount).cast("double")).first()[0]
    mix = payments.groupBy("payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(amount).cast("double").alias("amount")
    )
    share = F.col("amount") / F.lit(total) if total else F.lit(None).cast("double")
    return mix.select("payment_method", "payment_status", "payments", "amount", share.alias("amount_share"))


PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, payment_status, count(*) AS payments, sum(payment_amount) AS amount,
       sum(payment_amount) / (SELECT sum(payment_amount) FROM payments) AS amount_share
FROM payments GROUP BY 1, 2
"""


def hub_delivery_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per hub and month of creation: the median and 90th percentile of
    minutes from creation to delivery, approximate within a rank error of
    1/accuracy of the group's orders.

    The percentile sketch merges partial results per task, so a hub holding
    a large share of all orders is never gathered into one task.  Orders are
    one row per order id (a cancellation wins) with both moments readable;
    an order counts for every hub its store is paired with.
    """
    orders = keep_one_order(read_table(spark, data_dir, "raw_orders")).select(
        T.whole_number("store_id").alias("store_id"),
        T.moment("order_moment_created").alias("created"),
        T.moment("order_moment_delivered").alias("delivered"),
    )
    minutes = ((F.unix_seconds("delivered") - F.unix_seconds("created")) / F.lit(60.0)).alias("minutes")
    timed = orders.where(
        F.col("store_id").isNotNull() & F.col("created").isNotNull() & F.col("delivered").isNotNull()
    ).select("store_id", F.trunc(F.to_date("created"), "month").alias("month"), minutes)
    per_hub = timed.join(store_hubs(read_table(spark, data_dir, "raw_stores")), "store_id").groupBy("hub_id", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("p"),
    )
    hubs = read_table(spark, data_dir, "hubs").select("hub_id", "hub_name")
    return per_hub.join(hubs, "hub_id").select(
        "hub_id", "hub_name", "month", "delivered_orders",
        F.col("p")[0].alias("median_minutes"), F.col("p")[1].alias("p90_minutes"),
    )


def driver_modal_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver modal and delivery status: deliveries, drivers involved,
    and mean and maximum delivery distance in meters.

    Each delivery counts once.  Deliveries are totalled per driver first, so
    the join to the drivers table carries one row per driver and status.
    """
    from orderlake.plans.relations import distinct_deliveries

    per_driver = (
        distinct_deliveries(read_table(spark, data_dir, "deliveries"))
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", "delivery_status")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("delivery_distance_meters").alias("meters"),
            F.count("delivery_distance_meters").alias("measured"),
            F.max("delivery_distance_meters").alias("longest"),
        )
    )
    drivers = read_table(spark, data_dir, "drivers").select("driver_id", "driver_modal")
    return (
        per_driver.join(drivers, "driver_id")
        .groupBy("driver_modal", "delivery_status")
        .agg(
            F.sum("deliveries").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("drivers"),
            (F.sum("meters") / F.sum("measured")).alias("mean_distance_meters"),
            F.max("longest").alias("max_distance_meters"),
        )
    )


DRIVER_MODAL_DISTANCES_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries WHERE driver_id IS NOT NULL)
SELECT r.driver_modal, d.delivery_status, count(*) AS deliveries, count(DISTINCT d.driver_id) AS drivers,
       avg(d.delivery_distance_meters) AS mean_distance_meters, max(d.delivery_distance_meters) AS max_distance_meters
FROM d JOIN drivers r ON r.driver_id = d.driver_id
GROUP BY 1, 2
"""
