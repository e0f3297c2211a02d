"""Validation jobs: conflicting store records, orders without a known store,
payment or delivery, and cancellation rates.

Referential checks are anti-joins on integer ids against distinct ids.  Where
only order ids are asked for, the orders' side is distinct too, so the shuffle
carries one row per id rather than one per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.plans import duck
from orderlake.sources.catalog import write_table
from orderlake.sources.files import read_table


def store_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ids carrying more than one distinct (trimmed name, hub) pair."""
    stores = read_table(spark, data_dir, "raw_stores").select(
        T.whole_number("store_id").alias("store_id"),
        F.trim("store_name").alias("name"),
        T.whole_number("hub_id").alias("hub_id"),
    )
    # Distinct (store, name, hub) triples first, combined map-side; the
    # distinct counts then run over those few rows instead of every record.
    triples = stores.where(F.col("store_id").isNotNull()).groupBy("store_id", "name", "hub_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_store = triples.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("hub_id").alias("hubs"),
        F.sum("rows").cast("bigint").alias("store_rows"),
    )
    return per_store.where(F.col("pairs") > 1).select("store_id", "names", "hubs", "store_rows")


STORE_NAME_CONFLICTS_SQL = f"""
SELECT store_id, count(DISTINCT name) AS names, count(DISTINCT hub_id) AS hubs, count(*) AS store_rows
FROM (SELECT {duck.whole('store_id')} AS store_id, trim(store_name) AS name, {duck.whole('hub_id')} AS hub_id FROM raw_stores)
WHERE store_id IS NOT NULL GROUP BY store_id
HAVING count(DISTINCT (coalesce(name, chr(0)) || '|' || coalesce(CAST(hub_id AS VARCHAR), 'NULL'))) > 1
"""


def unknown_store_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Order rows whose integer store id is NULL or matches no store.

    One anti-join to the distinct store ids, which also keeps NULL ids, so
    orders are read once.  Spark broadcasts the store ids when their measured
    size allows; otherwise adaptive execution splits a hot store's orders.
    """
    known = stores.select(T.whole_number("store_id").alias("sid")).where(F.col("sid").isNotNull()).distinct()
    typed = orders.select("order_id", "store_id", T.whole_number("store_id").alias("sid"))
    return typed.join(known, "sid", "left_anti").select(
        "order_id", "store_id",
        F.when(F.col("sid").isNull(), F.lit("NO_STORE_ID")).otherwise(F.lit("UNKNOWN_STORE")).alias("reason"),
    )


def orders_unknown_store(
    spark: SparkSession, data_dir: str, layer: str = "silver", table: str = "orders_unknown_store"
) -> DataFrame:
    """Quarantine order rows whose store id matches no store record."""
    rejected = unknown_store_orders(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_stores"))
    return write_table(rejected, f"{layer}.{table}")


ORDERS_UNKNOWN_STORE_SQL = f"""
SELECT order_id, store_id, CASE WHEN {duck.whole('store_id')} IS NULL THEN 'NO_STORE_ID' ELSE 'UNKNOWN_STORE' END AS reason
FROM raw_orders o
WHERE {duck.whole('o.store_id')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM raw_stores s WHERE {duck.whole('s.store_id')} = {duck.whole('o.store_id')})
"""


def cancellation_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each store's distinct orders that were canceled at least once."""
    orders = read_table(spark, data_dir, "raw_orders").select(
        T.whole_number("store_id").alias("store_id"),
        T.whole_number("order_id").alias("order_id"),
        T.is_canceled("order_status").cast("int").alias("canceled"),
    )
    per_order = (
        orders.where(F.col("store_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("store_id", "order_id")
        .agg(F.max("canceled").alias("canceled"))
    )
    per_store = per_order.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("canceled").cast("bigint").alias("canceled")
    )
    return per_store.withColumn("cancel_rate", F.col("canceled") / F.col("orders"))


CANCELLATION_RATE_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS orders, CAST(sum(c) AS BIGINT) AS canceled, sum(c) / count(*) AS cancel_rate
FROM (SELECT {duck.whole('store_id')} AS store_id, {duck.whole('order_id')} AS order_id,
             max(CASE WHEN upper(trim(order_status)) = 'CANCELED' THEN 1 ELSE 0 END) AS c
      FROM raw_orders GROUP BY 1, 2)
WHERE store_id IS NOT NULL AND order_id IS NOT NULL GROUP BY store_id
"""


def order_ids(orders: DataFrame, finished_only: bool = False) -> DataFrame:
    """Distinct non-NULL integer order ids, optionally only those with a
    finished row."""
    ids = orders
    if finished_only:
        ids = ids.where(T.status("order_status") == F.lit("FINISHED"))
    return ids.select(T.whole_number("order_id").alias("order_id")).where(F.col("order_id").isNotNull()).distinct()


def orders_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that have no payment record at all."""
    paid = read_table(spark, data_dir, "payments").select(F.col("payment_order_id").alias("order_id")).distinct()
    return order_ids(read_table(spark, data_dir, "raw_orders")).join(paid, "order_id", "left_anti")


ORDERS_WITHOUT_PAYMENT_SQL = f"""
SELECT DISTINCT {duck.whole('order_id')} AS order_id FROM raw_orders
WHERE {duck.whole('order_id')} IS NOT NULL
  AND {duck.whole('order_id')} NOT IN (SELECT payment_order_id FROM payments)
"""


def orders_without_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished order ids that have no delivery record."""
    delivered = read_table(spark, data_dir, "deliveries").select(F.col("delivery_order_id").alias("order_id")).distinct()
    finished = order_ids(read_table(spark, data_dir, "raw_orders"), finished_only=True)
    return finished.join(delivered, "order_id", "left_anti")


ORDERS_WITHOUT_DELIVERY_SQL = f"""
SELECT DISTINCT {duck.whole('order_id')} AS order_id FROM raw_orders
WHERE {duck.whole('order_id')} IS NOT NULL AND upper(trim(order_status)) = 'FINISHED'
  AND {duck.whole('order_id')} NOT IN (SELECT delivery_order_id FROM deliveries)
"""
