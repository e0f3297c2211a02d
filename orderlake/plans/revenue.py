"""Published revenue tables: per day and store, per day and store name, and
per month and store.

Each job aggregates order rows by (date, store) before joining the store
table.  The join then sees one row per store and day instead of one per
order, which removes both the bulk of the join's shuffle and the skew of a
store that holds a large share of all orders.  Sums are exact decimals, so
pre-aggregation cannot change a total; Spark broadcasts the store side only
when its measured size is under the session's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.conform import REVENUE_CAP, revenue_orders, store_names
from orderlake.operators.outliers import keep_up_to
from orderlake.plans import duck
from orderlake.sources import catalog
from orderlake.sources.catalog import write_table
from orderlake.sources.files import read_table


def daily_store_revenue(orders: DataFrame, stores: DataFrame, cap: float = REVENUE_CAP) -> DataFrame:
    """Total amount per (order date, integer store id, store name).

    Orders are typed, kept below `cap` with a date, and made distinct on
    (order_id, store_id, amount, date); stores are distinct (id, name) pairs,
    and an id listed under two names feeds both.
    """
    daily = (
        revenue_orders(orders, cap)
        .groupBy("order_date", "store_id")
        .agg(F.sum("order_amount").alias("total_amount"))
    )
    return daily.join(store_names(stores), "store_id").select(
        F.col("order_date").alias("order_moment_created"),
        "store_id",
        "store_name",
        F.col("total_amount").cast("double").alias("total_amount"),
    )


def daily_revenue_by_store(
    spark: SparkSession,
    data_dir: str,
    layer: str = "silver",
    table: str = "orders_store_total_amount",
) -> DataFrame:
    """Type, trim and deduplicate orders and stores, then publish total
    amount per order date and store as `<layer>.<table>`."""
    result = daily_store_revenue(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_stores"))
    return write_table(result, f"{layer}.{table}")


DAILY_REVENUE_BY_STORE_SQL = f"""
WITH o AS (
  SELECT DISTINCT {duck.whole('order_id')} AS order_id, {duck.whole('store_id')} AS store_id,
         {duck.num('order_amount')} AS amount, {duck.day('order_moment_created')} AS d
  FROM raw_orders
), k AS (SELECT * FROM o WHERE amount < 10000 AND d IS NOT NULL),
s AS (SELECT DISTINCT {duck.whole('store_id')} AS store_id, store_name FROM raw_stores)
SELECT k.d AS order_moment_created, k.store_id, s.store_name,
       CAST(sum(k.amount) AS DOUBLE) AS total_amount
FROM k JOIN s ON k.store_id = s.store_id
GROUP BY 1, 2, 3
"""


def daily_name_revenue(orders: DataFrame, stores: DataFrame, cap: float = REVENUE_CAP) -> DataFrame:
    """Total amount per (order date, store name) over raw order rows.

    Every order row pairs with every store row whose id text is exactly
    equal, so repeated rows on either side count again.  Rows without a
    creation moment or above `cap` are left out; an unreadable date forms its
    own NULL group.  Totals are exact sums rounded half up to cents.
    """
    amount = T.decimal_number("order_amount")
    daily = (
        keep_up_to(orders.where(F.col("order_moment_created").isNotNull()), amount, cap, inclusive=True)
        .groupBy(T.order_date("order_moment_created").alias("order_moment_date"), F.col("store_id"))
        .agg(F.sum(amount).alias("total"))
    )
    joined = daily.join(stores.select("store_id", "store_name"), "store_id")
    return joined.groupBy("order_moment_date", "store_name").agg(
        F.round(F.sum("total"), 2).cast("double").alias("total")
    )


def daily_revenue_by_name(
    spark: SparkSession,
    data_dir: str,
    layer: str = "silver",
    table: str = "orders_amount_store",
) -> DataFrame:
    """Publish total amount per order date and store name from the raw
    rows, amounts up to 10,000, as `<layer>.<table>`."""
    result = daily_name_revenue(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_stores"))
    return write_table(result, f"{layer}.{table}")


DAILY_REVENUE_BY_NAME_SQL = f"""
SELECT {duck.day('o.order_moment_created')} AS order_moment_date, s.store_name,
       CAST(round(sum({duck.num('o.order_amount')}), 2) AS DOUBLE) AS total
FROM raw_orders o JOIN raw_stores s ON o.store_id = s.store_id
WHERE o.order_moment_created IS NOT NULL AND {duck.num('o.order_amount')} <= 10000
GROUP BY 1, 2
"""


def monthly_revenue(orders: DataFrame, stores: DataFrame, cap: float = REVENUE_CAP) -> DataFrame:
    """Total amount and order rows per (month, integer store id, store name)."""
    monthly = (
        revenue_orders(orders, cap)
        .groupBy(F.trunc("order_date", "month").alias("month"), "store_id")
        .agg(F.sum("order_amount").alias("total_amount"), F.count(F.lit(1)).alias("orders"))
    )
    return monthly.join(store_names(stores), "store_id").select(
        "month",
        "store_id",
        "store_name",
        F.col("total_amount").cast("double").alias("total_amount"),
        "orders",
    )


def publish_by_month(result: DataFrame, name: str) -> DataFrame:
    """Write a month-partitioned table, replacing only the months present;
    other months keep their earlier content."""
    return catalog.replace_partitions(result, name, "month")


def monthly_store_revenue(
    spark: SparkSession,
    data_dir: str,
    layer: str = "gold",
    table: str = "monthly_store_revenue",
) -> DataFrame:
    """Publish revenue per calendar month and store, replacing only the
    months this run recomputes."""
    name = f"{layer}.{table}"
    # The aggregate holds one row per month and store; keeping it lets the
    # write and the list of months share one computation.
    result = monthly_revenue(
        read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_stores")
    ).persist()
    try:
        publish_by_month(result, name)
        months = [r["month"] for r in result.select("month").distinct().collect()]
    finally:
        result.unpersist()
    # Report the months this run wrote; other months keep their own content.
    return (
        spark.table(name)
        .where(F.col("month").isin(months))
        .select("month", "store_id", "store_name", "total_amount", "orders")
    )


MONTHLY_STORE_REVENUE_SQL = f"""
WITH o AS (
  SELECT DISTINCT {duck.whole('order_id')} AS order_id, {duck.whole('store_id')} AS store_id,
         {duck.num('order_amount')} AS amount, {duck.day('order_moment_created')} AS d
  FROM raw_orders
), k AS (SELECT * FROM o WHERE amount < 10000 AND d IS NOT NULL),
s AS (SELECT DISTINCT {duck.whole('store_id')} AS store_id, store_name FROM raw_stores)
SELECT CAST(date_trunc('month', k.d) AS DATE) AS month, k.store_id, s.store_name,
       CAST(sum(k.amount) AS DOUBLE) AS total_amount, count(*) AS orders
FROM k JOIN s ON k.store_id = s.store_id
GROUP BY 1, 2, 3
"""


def top_stores_by_month(orders: DataFrame, k: int = 5, cap: float = REVENUE_CAP) -> DataFrame:
    """The `k` stores with the largest total amount in each month.

    Ties rank by store id.  The window runs over one row per (month, store),
    already aggregated, so each month's partition holds at most the number
    of stores, never order rows.
    """
    monthly = (
        revenue_orders(orders, cap)
        .where(F.col("store_id").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"), "store_id")
        .agg(F.sum("order_amount").alias("total_amount"))
    )
    w = Window.partitionBy("month").orderBy(F.col("total_amount").desc(), F.col("store_id").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "store_id",
        F.col("total_amount").cast("double").alias("total_amount"),
    )


def top_stores_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five best-selling stores in each month."""
    return top_stores_by_month(read_table(spark, data_dir, "raw_orders"), k)


TOP_STORES_PER_MONTH_SQL = f"""
WITH o AS (
  SELECT DISTINCT {duck.whole('order_id')} AS order_id, {duck.whole('store_id')} AS store_id,
         {duck.num('order_amount')} AS amount, {duck.day('order_moment_created')} AS d
  FROM raw_orders
), m AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, store_id, sum(amount) AS total_amount
  FROM o WHERE amount < 10000 AND d IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, store_id) AS rank FROM m
)
SELECT month, CAST(rank AS INTEGER) AS rank, store_id, CAST(total_amount AS DOUBLE) AS total_amount
FROM r WHERE rank <= 5
"""
