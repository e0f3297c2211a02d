"""Jobs that relate orders to channels, stores, hubs, drivers, deliveries
and payments.

Shape of every plan: reduce the fact side to one row per join key first
(orders per store and day, deliveries and payments per order), then join.
Joins on order ids pair inputs that each hold at most one row per id, and
dimension tables are joined after the facts have been collapsed, so a hot
store or channel costs one row per task rather than one per order.  Spark's
adaptive execution broadcasts a side only when its measured size is under
the session's threshold and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.conform import store_hubs
from orderlake.operators.dedup import keep_one_order, keep_one_order_per_number, keep_one_per_key
from orderlake.plans import duck
from orderlake.sources.catalog import write_table
from orderlake.sources.files import read_table


def _one_order_each(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_one_order(read_table(spark, data_dir, "raw_orders"))


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and total amount per sales channel, named from the channels table."""
    orders = _one_order_each(spark, data_dir).select(
        T.whole_number("channel_id").alias("channel_id"), T.decimal_number("order_amount").alias("amount")
    )
    per_channel = (
        orders.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total"))
    )
    channels = read_table(spark, data_dir, "channels")
    return channels.join(per_channel, "channel_id", "left").select(
        "channel_id", "channel_name", "channel_type",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("total_amount"),
    )


CHANNEL_REVENUE_SQL = f"""
WITH o AS (SELECT {duck.whole('order_id')} AS oid, {duck.whole('channel_id')} AS channel_id,
                  {duck.num('order_amount')} AS amount FROM {duck.one_order_per_id()})
SELECT c.channel_id, c.channel_name, c.channel_type, count(o.channel_id) AS orders,
       coalesce(CAST(sum(o.amount) AS DOUBLE), 0.0) AS total_amount
FROM channels c LEFT JOIN o ON o.channel_id = c.channel_id
GROUP BY 1, 2, 3
"""


def hub_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and total amount per distribution hub and order date."""
    orders = _one_order_each(spark, data_dir).select(
        T.whole_number("store_id").alias("store_id"),
        T.order_date("order_moment_created").alias("order_date"),
        T.decimal_number("order_amount").alias("amount"),
    )
    per_store_day = (
        orders.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("store_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total"))
    )
    hubs = read_table(spark, data_dir, "hubs").select("hub_id", "hub_name")
    per_hub = (
        per_store_day.join(store_hubs(read_table(spark, data_dir, "raw_stores")), "store_id")
        .groupBy("hub_id", "order_date")
        .agg(F.sum("orders").alias("orders"), F.sum("total").alias("total"))
    )
    return per_hub.join(hubs, "hub_id").select(
        "hub_id", "order_date", "hub_name",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("total").cast("double").alias("total_amount"),
    )


HUB_DAILY_ORDERS_SQL = f"""
WITH o AS (SELECT {duck.whole('store_id')} AS store_id, {duck.day('order_moment_created')} AS order_date,
                  {duck.num('order_amount')} AS amount FROM {duck.one_order_per_id()}),
sh AS (SELECT DISTINCT {duck.whole('store_id')} AS store_id, {duck.whole('hub_id')} AS hub_id FROM raw_stores)
SELECT h.hub_id, o.order_date, h.hub_name, count(*) AS orders, CAST(sum(o.amount) AS DOUBLE) AS total_amount
FROM o JOIN sh ON o.store_id = sh.store_id JOIN hubs h ON h.hub_id = sh.hub_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def hub_delivery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery fee and cost of distinct order rows per hub."""
    orders = read_table(spark, data_dir, "raw_orders").distinct().select(
        T.whole_number("store_id").alias("store_id"),
        T.decimal_number("order_delivery_fee").alias("fee"),
        T.decimal_number("order_delivery_cost").alias("cost"),
    )
    per_store = orders.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("fee").alias("fee_sum"), F.count("fee").alias("fee_n"),
        F.sum("cost").alias("cost_sum"), F.count("cost").alias("cost_n"),
        F.count_if(F.col("cost").isNull()).alias("missing_cost"),
    )
    per_hub = per_store.join(store_hubs(read_table(spark, data_dir, "raw_stores")), "store_id").groupBy("hub_id").agg(
        *[F.sum(c).alias(c) for c in ("orders", "fee_sum", "fee_n", "cost_sum", "cost_n", "missing_cost")]
    )
    hubs = read_table(spark, data_dir, "hubs").select("hub_id", "hub_name")
    return hubs.join(per_hub, "hub_id", "left").select(
        "hub_id", "hub_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        (F.col("fee_sum").cast("double") / F.col("fee_n")).alias("mean_fee"),
        (F.col("cost_sum").cast("double") / F.col("cost_n")).alias("mean_cost"),
        F.coalesce("missing_cost", F.lit(0)).cast("bigint").alias("missing_cost"),
    )


HUB_DELIVERY_COST_SQL = f"""
WITH o AS (SELECT {duck.whole('store_id')} AS store_id, {duck.num('order_delivery_fee')} AS fee,
                  {duck.num('order_delivery_cost')} AS cost FROM (SELECT DISTINCT * FROM raw_orders)),
sh AS (SELECT DISTINCT {duck.whole('store_id')} AS store_id, {duck.whole('hub_id')} AS hub_id FROM raw_stores
       WHERE {duck.whole('hub_id')} IS NOT NULL),
x AS (SELECT sh.hub_id, o.* FROM o JOIN sh ON o.store_id = sh.store_id)
SELECT h.hub_id, h.hub_name, count(x.hub_id) AS orders, CAST(avg(x.fee) AS DOUBLE) AS mean_fee,
       CAST(avg(x.cost) AS DOUBLE) AS mean_cost, count(x.hub_id) FILTER (WHERE x.cost IS NULL) AS missing_cost
FROM hubs h LEFT JOIN x ON x.hub_id = h.hub_id
GROUP BY 1, 2
"""


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery once.  Rows sharing a delivery_id are copies, so keeping
    one row per id equals keeping distinct rows, and costs a hash
    aggregation on one key instead of on every column."""
    return deliveries.dropDuplicates(["delivery_id"])


def driver_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, completed deliveries and distance per driver."""
    deliveries = distinct_deliveries(read_table(spark, data_dir, "deliveries"))
    per_driver = deliveries.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delivery_status") == "DELIVERED").alias("delivered"),
        F.sum("delivery_distance_meters").alias("distance"),
    )
    drivers = read_table(spark, data_dir, "drivers")
    return drivers.join(per_driver, "driver_id", "left").select(
        "driver_id", "driver_modal", "driver_type",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce("distance", F.lit(0)).cast("bigint").alias("total_distance_meters"),
    )


DRIVER_DELIVERY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT r.driver_id, r.driver_modal, r.driver_type, count(DISTINCT d.delivery_id) AS deliveries,
       count(DISTINCT d.delivery_id) FILTER (WHERE d.delivery_status = 'DELIVERED') AS delivered,
       CAST(coalesce(sum(d.delivery_distance_meters), 0) AS BIGINT) AS total_distance_meters
FROM drivers r LEFT JOIN d ON d.driver_id = r.driver_id
GROUP BY 1, 2, 3
"""


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Per order id: total of PAID payments (0 without) and payment rows."""
    # Amounts are summed as exact decimals, so totals do not depend on the
    # order in which partial sums meet.
    paid = F.when(F.col("payment_status") == "PAID", F.col("payment_amount").cast("decimal(38,10)"))
    return payments.groupBy(F.col("payment_order_id").alias("order_id")).agg(
        F.coalesce(F.sum(paid).cast("double"), F.lit(0.0)).alias("paid_total"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's amount plus delivery fee with what was paid."""
    orders = _one_order_each(spark, data_dir).select(
        T.whole_number("order_id").alias("order_id"),
        (T.money("order_amount") + T.money("order_delivery_fee")).cast("decimal(18,2)").alias("order_total"),
    ).where(F.col("order_id").isNotNull())
    paid = payments_per_order(read_table(spark, data_dir, "payments"))
    joined = orders.join(paid, "order_id", "left").select(
        "order_id", "order_total",
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
        F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
    )
    result = (
        F.when(F.col("payment_rows") == 0, F.lit("UNPAID"))
        .when(
            F.col("order_total").isNotNull()
            & (F.abs(F.col("order_total").cast("double") - F.col("paid_total")) < F.lit(0.005)),
            F.lit("MATCH"),
        )
        .otherwise(F.lit("MISMATCH"))
    )
    return joined.withColumn("result", result)


PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT {duck.whole('order_id')} AS order_id,
                  CAST({duck.money('order_amount')} + {duck.money('order_delivery_fee')} AS DECIMAL(18,2)) AS order_total
           FROM {duck.one_order_per_id()}),
p AS (SELECT payment_order_id AS order_id, coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'PAID'), 0.0) AS paid_total,
             count(*) AS payment_rows FROM payments GROUP BY 1)
SELECT o.order_id, o.order_total, coalesce(p.paid_total, 0.0) AS paid_total, coalesce(p.payment_rows, 0) AS payment_rows,
       CASE WHEN coalesce(p.payment_rows, 0) = 0 THEN 'UNPAID'
            WHEN o.order_total IS NOT NULL AND abs(CAST(o.order_total AS DOUBLE) - coalesce(p.paid_total, 0.0)) < 0.005 THEN 'MATCH'
            ELSE 'MISMATCH' END AS result
FROM o LEFT JOIN p ON o.order_id = p.order_id
WHERE o.order_id IS NOT NULL
"""


def deliveries_per_order(deliveries: DataFrame) -> DataFrame:
    """Per order id: distinct deliveries and the sum of their distances."""
    return distinct_deliveries(deliveries).groupBy(F.col("delivery_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("delivery_distance_meters").alias("distance_meters"),
    )


def store_attributes(stores: DataFrame) -> DataFrame:
    """Per integer store id, the name and hub of its least raw row (text order)."""
    keyed = stores.withColumn("__sid", T.whole_number("store_id")).where(F.col("__sid").isNotNull())
    least = keep_one_per_key(keyed.select("__sid", *stores.columns), "__sid")
    return least.select(
        F.col("__sid").alias("store_id"), "store_name", T.whole_number("hub_id").alias("store_hub_id")
    )


def build_order_facts(
    orders: DataFrame,
    stores: DataFrame,
    hubs: DataFrame,
    channels: DataFrame,
    deliveries: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """One row per whole-number order id with store, hub, channel, delivery
    and payment figures."""
    facts = keep_one_order_per_number(orders).select(
        "order_id",
        T.whole_number("store_id").alias("store_id"),
        T.whole_number("channel_id").alias("order_channel_id"),
    )
    facts = facts.join(deliveries_per_order(deliveries), "order_id", "left")
    facts = facts.join(payments_per_order(payments).select("order_id", "paid_total"), "order_id", "left")
    facts = facts.join(store_attributes(stores), "store_id", "left")
    facts = facts.join(
        hubs.select(F.col("hub_id"), "hub_name"), F.col("store_hub_id") == F.col("hub_id"), "left"
    )
    facts = facts.join(
        channels.select("channel_id", "channel_name"), F.col("order_channel_id") == F.col("channel_id"), "left"
    )
    return facts.select(
        "order_id", "store_id", "store_name", "hub_id", "hub_name", "channel_id", "channel_name",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.col("distance_meters").cast("bigint").alias("distance_meters"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
    )


def order_facts(spark: SparkSession, data_dir: str, layer: str = "gold", table: str = "order_facts") -> DataFrame:
    """Publish the wide order fact table to the gold layer."""
    facts = build_order_facts(
        *[read_table(spark, data_dir, t) for t in ("raw_orders", "raw_stores", "hubs", "channels", "deliveries", "payments")]
    )
    return write_table(facts, f"{layer}.{table}")


ORDER_FACTS_SQL = f"""
WITH o AS (SELECT {duck.whole('order_id')} AS order_id, {duck.whole('store_id')} AS store_id,
                  {duck.whole('channel_id')} AS channel_id FROM {duck.one_order_per_number()}),
s AS (SELECT * EXCLUDE (__rn) FROM (
        SELECT {duck.whole('store_id')} AS sid, store_name, {duck.whole('hub_id')} AS hub_id,
               row_number() OVER (PARTITION BY {duck.whole('store_id')} ORDER BY store_id NULLS FIRST, hub_id NULLS FIRST,
                 store_name NULLS FIRST, store_segment NULLS FIRST, store_plan_price NULLS FIRST,
                 store_latitude NULLS FIRST, store_longitude NULLS FIRST) AS __rn
        FROM raw_stores WHERE {duck.whole('store_id')} IS NOT NULL) WHERE __rn = 1),
d AS (SELECT delivery_order_id AS order_id, count(DISTINCT delivery_id) AS deliveries,
             sum(delivery_distance_meters) AS distance_meters FROM (SELECT DISTINCT * FROM deliveries) GROUP BY 1),
p AS (SELECT payment_order_id AS order_id, sum(payment_amount) FILTER (WHERE payment_status = 'PAID') AS paid FROM payments GROUP BY 1)
SELECT o.order_id, o.store_id, s.store_name, h.hub_id, h.hub_name, c.channel_id, c.channel_name,
       coalesce(d.deliveries, 0) AS deliveries, CAST(d.distance_meters AS BIGINT) AS distance_meters,
       coalesce(p.paid, 0.0) AS paid_total
FROM o LEFT JOIN s ON s.sid = o.store_id LEFT JOIN hubs h ON h.hub_id = s.hub_id
LEFT JOIN channels c ON c.channel_id = o.channel_id LEFT JOIN d ON d.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id
WHERE o.order_id IS NOT NULL
"""


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: orders, mean and max minutes from creation to delivery."""
    orders = _one_order_each(spark, data_dir).select(
        T.whole_number("store_id").alias("store_id"),
        T.moment("order_moment_created").alias("created"),
        T.moment("order_moment_delivered").alias("delivered"),
    )
    # Whole seconds sum exactly as integers; minutes are derived once.
    seconds = F.unix_seconds("delivered") - F.unix_seconds("created")
    kept = orders.where(F.col("store_id").isNotNull() & F.col("created").isNotNull() & F.col("delivered").isNotNull())
    per_store = kept.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(seconds).alias("seconds"), F.max(seconds).alias("longest")
    )
    return per_store.select(
        "store_id", "orders",
        (F.col("seconds") / F.col("orders") / F.lit(60.0)).alias("mean_minutes"),
        (F.col("longest") / F.lit(60.0)).alias("max_minutes"),
    )


ORDER_STAGE_DURATIONS_SQL = f"""
WITH o AS (SELECT {duck.whole('store_id')} AS store_id, {duck.moment('order_moment_created')} AS c,
                  {duck.moment('order_moment_delivered')} AS d FROM {duck.one_order_per_id()})
SELECT store_id, count(*) AS orders, avg(epoch(d) - epoch(c)) / 60.0 AS mean_minutes,
       max(epoch(d) - epoch(c)) / 60.0 AS max_minutes
FROM o WHERE store_id IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL GROUP BY store_id
"""

ROW_COUNT_TABLES = ["raw_orders", "raw_stores", "deliveries", "payments", "drivers"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each landed table, repeated rows counted each time."""
    counts = [
        read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in ROW_COUNT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ROW_COUNT_TABLES
)


def top_orders_for_store(
    spark: SparkSession, data_dir: str, store_name: str = "MERCADO CENTRAL", k: int = 10
) -> DataFrame:
    """The k largest raw orders of the stores bearing one name.

    The limit sits right after the sort, so Spark keeps only the best k rows
    per task and merges those, never sorting every order.
    """
    stores = read_table(spark, data_dir, "raw_stores").where(F.col("store_name") == F.lit(store_name))
    orders = read_table(spark, data_dir, "raw_orders").select(
        "order_id", "store_id", T.decimal_number("order_amount").cast("double").alias("order_amount")
    )
    pairs = orders.where(F.col("order_amount").isNotNull()).join(stores.select("store_id", "store_name"), "store_id")
    top = pairs.orderBy(F.col("order_amount").desc(), F.col("order_id").asc()).limit(k)
    ranked = top.select(
        F.posexplode(F.sort_array(F.collect_list(F.struct(
            (-F.col("order_amount")).alias("neg"), "order_id", "store_id", "store_name", "order_amount"
        )))).alias("pos", "r")
    )
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"), "r.order_id", "r.store_id", "r.store_name", "r.order_amount"
    )


TOP_ORDERS_FOR_STORE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a DESC, o.order_id ASC) AS INTEGER) AS rank, o.order_id, o.store_id,
       s.store_name, a AS order_amount
FROM (SELECT *, CAST({duck.num('order_amount')} AS DOUBLE) AS a FROM raw_orders) o
JOIN raw_stores s ON o.store_id = s.store_id
WHERE s.store_name = 'MERCADO CENTRAL' AND a IS NOT NULL
ORDER BY a DESC, o.order_id ASC LIMIT 10
"""
