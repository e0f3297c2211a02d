"""Row selections and per-row derivations over the raw orders and stores.

These are narrow transformations: filters and projections that Spark runs
inside one scan stage with no shuffle.  Comparisons run on typed values, so
'99.9' never ranks above '1000' and a fee of 0.50 counts as above zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.functions.labels import label_by_range, label_by_set, label_by_value
from orderlake.plans import duck
from orderlake.schema import MOMENT_COLUMNS
from orderlake.sources.files import read_table

MAIN_CHANNELS = {"1": "APP", "10": "SITE", "11": "MARKET PLACE"}
OUTLIER_THRESHOLD = 100000


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def amount_above(orders: DataFrame, threshold: float) -> DataFrame:
    """Order rows whose amount, read as a number, is above `threshold`."""
    return orders.where(T.decimal_number("order_amount") > F.lit(threshold))


def orders_above_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows with an amount above 100."""
    return amount_above(_orders(spark, data_dir), 100)


ORDERS_ABOVE_100_SQL = f"SELECT * FROM raw_orders WHERE {duck.num('order_amount')} > 100"


def app_orders_above_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows above 100 sold on channel 1, the own app."""
    orders = amount_above(_orders(spark, data_dir), 100)
    return orders.where(T.whole_number("channel_id") == F.lit(1))


APP_ORDERS_ABOVE_100_SQL = (
    f"SELECT * FROM raw_orders WHERE {duck.num('order_amount')} > 100 AND {duck.whole('channel_id')} = 1"
)


def outlier_rows(spark: SparkSession, data_dir: str, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Raw order rows whose amount exceeds the threshold, 100,000 by default."""
    return amount_above(_orders(spark, data_dir), threshold)


OUTLIER_ROWS_SQL = f"SELECT * FROM raw_orders WHERE {duck.num('order_amount')} > 100000"


def orders_outside_main_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows sold outside channels 1, 10 and 11; rows without a
    readable channel are dropped too."""
    channel = T.whole_number("channel_id")
    return _orders(spark, data_dir).where(~channel.isin(1, 10, 11))


ORDERS_OUTSIDE_MAIN_CHANNELS_SQL = (
    f"SELECT * FROM raw_orders WHERE {duck.whole('channel_id')} NOT IN (1, 10, 11)"
)


def orders_nonzero_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows whose delivery fee is a number other than zero."""
    return _orders(spark, data_dir).where(T.decimal_number("order_delivery_fee") != F.lit(0))


ORDERS_NONZERO_FEE_SQL = f"SELECT * FROM raw_orders WHERE {duck.num('order_delivery_fee')} <> 0"


def orders_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows with no delivery cost (NULL, not empty text)."""
    return _orders(spark, data_dir).where(F.col("order_delivery_cost").isNull())


ORDERS_MISSING_COST_SQL = "SELECT * FROM raw_orders WHERE order_delivery_cost IS NULL"


def channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sold on channels 1, 10 and 11, labelled APP, SITE and MARKET PLACE."""
    orders = _orders(spark, data_dir).where(F.col("channel_id").isin(*MAIN_CHANNELS))
    return orders.select(
        "order_id", "store_id", "order_amount", "channel_id",
        label_by_value(F.col("channel_id"), MAIN_CHANNELS).alias("channel_name"),
    )


CHANNEL_ORDERS_SQL = """
SELECT order_id, store_id, order_amount, channel_id,
       CASE channel_id WHEN '1' THEN 'APP' WHEN '10' THEN 'SITE' ELSE 'MARKET PLACE' END AS channel_name
FROM raw_orders WHERE channel_id IN ('1', '10', '11')
"""


def channel_label_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label orders by channel range: 1 to 10 are APP, others MARKET PLACE."""
    channel = T.whole_number("channel_id")
    return _orders(spark, data_dir).select(
        "order_id", "channel_id",
        label_by_range(channel, [(1, 10, "APP")], "MARKET PLACE").alias("channel_label"),
    )


CHANNEL_LABEL_BY_RANGE_SQL = f"""
SELECT order_id, channel_id,
       CASE WHEN {duck.whole('channel_id')} BETWEEN 1 AND 10 THEN 'APP' ELSE 'MARKET PLACE' END AS channel_label
FROM raw_orders
"""


def channel_label_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label orders by channel set: 1, 4 and 7 are APP, others MARKET PLACE."""
    channel = T.whole_number("channel_id")
    return _orders(spark, data_dir).select(
        "order_id", "channel_id",
        label_by_set(channel, [((1, 4, 7), "APP")], "MARKET PLACE").alias("channel_label"),
    )


CHANNEL_LABEL_BY_SET_SQL = f"""
SELECT order_id, channel_id,
       CASE WHEN {duck.whole('channel_id')} IN (1, 4, 7) THEN 'APP' ELSE 'MARKET PLACE' END AS channel_label
FROM raw_orders
"""


def orders_with_store_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows with their store's name; unmatched orders keep NULL.

    The join key is the exact id text, so '0123' does not match '123'.
    """
    orders = _orders(spark, data_dir).select("store_id", "order_id", "order_amount")
    stores = read_table(spark, data_dir, "raw_stores").select("store_id", "store_name")
    return orders.join(stores, "store_id", "left").select("store_id", "order_id", "order_amount", "store_name")


ORDERS_WITH_STORE_NAME_SQL = """
SELECT o.store_id, o.order_id, o.order_amount, s.store_name
FROM raw_orders o LEFT JOIN raw_stores s ON o.store_id = s.store_id
"""


def late_season_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates for orders created after day 10 in months after February."""
    day = T.whole_int("order_created_day")
    month = T.whole_int("order_created_month")
    orders = _orders(spark, data_dir)
    return orders.select(
        day.alias("order_created_day"),
        month.alias("order_created_month"),
        "order_moment_created",
        T.order_date("order_moment_created").alias("order_moment_date"),
    ).where((F.col("order_created_day") > 10) & (F.col("order_created_month") > 2))


LATE_SEASON_ORDER_DATES_SQL = f"""
SELECT CAST({duck.whole('order_created_day')} AS INTEGER) AS order_created_day,
       CAST({duck.whole('order_created_month')} AS INTEGER) AS order_created_month,
       order_moment_created, {duck.day('order_moment_created')} AS order_moment_date
FROM raw_orders
WHERE {duck.whole('order_created_day')} > 10 AND {duck.whole('order_created_month')} > 2
"""


def sql_store_orders(spark: SparkSession, data_dir: str, store: str = "123") -> DataFrame:
    """The raw orders of one store, selected by SQL text with a bound parameter.

    The store value is passed as a named parameter, never pasted into the
    text, and the result continues as an ordinary DataFrame.
    """
    return spark.sql(
        "SELECT * FROM {orders} WHERE store_id = :store",
        args={"store": store},
        orders=_orders(spark, data_dir),
    )


SQL_STORE_ORDERS_SQL = "SELECT * FROM raw_orders WHERE store_id = '123'"


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any five raw order rows, as a quick preview."""
    return _orders(spark, data_dir).limit(n)


def sample_orders(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A random sample: every row kept independently with `fraction` odds."""
    return _orders(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def amount_as_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amounts as 32-bit floats, the nearest float to each number."""
    return _orders(spark, data_dir).select("order_id", T.float32("order_amount").alias("order_amount_float"))


AMOUNT_AS_FLOAT_SQL = f"SELECT order_id, CAST({duck.num('order_amount')} AS FLOAT) AS order_amount_float FROM raw_orders"


def delivery_costs(orders: DataFrame) -> DataFrame:
    """Fee, cost and their sum per order row, all rounded to cents."""
    fee = T.money("order_delivery_fee")
    cost = T.money("order_delivery_cost")
    return orders.select(
        "order_id", "store_id",
        fee.alias("order_delivery_fee"),
        cost.alias("order_delivery_cost"),
        F.round(fee + cost, 2).cast("decimal(18,2)").alias("total_delivery_cost"),
    )


def delivery_cost_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery fee plus cost for every raw order row; NULL if either is missing."""
    return delivery_costs(_orders(spark, data_dir))


DELIVERY_COST_ALL_SQL = f"""
SELECT order_id, store_id, {duck.money('order_delivery_fee')} AS order_delivery_fee,
       {duck.money('order_delivery_cost')} AS order_delivery_cost,
       CAST({duck.money('order_delivery_fee')} + {duck.money('order_delivery_cost')} AS DECIMAL(18,2)) AS total_delivery_cost
FROM raw_orders
"""


def delivery_cost_charged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee plus cost for rows with a positive fee and a known cost."""
    costs = delivery_costs(_orders(spark, data_dir))
    return costs.where((F.col("order_delivery_fee") > 0) & F.col("order_delivery_cost").isNotNull())


DELIVERY_COST_CHARGED_SQL = f"""
SELECT * FROM ({DELIVERY_COST_ALL_SQL})
WHERE order_delivery_fee > 0 AND order_delivery_cost IS NOT NULL
"""


def store_total(spark: SparkSession, data_dir: str, store: str = "123") -> DataFrame:
    """Total order amount of one store id text; no row when it has no orders."""
    orders = _orders(spark, data_dir).where(F.col("store_id") == F.lit(store))
    return orders.groupBy("store_id").agg(
        F.sum(T.decimal_number("order_amount")).cast("double").alias("total")
    )


STORE_TOTAL_SQL = f"""
SELECT store_id, CAST(sum({duck.num('order_amount')}) AS DOUBLE) AS total
FROM raw_orders WHERE store_id = '123' GROUP BY store_id
"""


def store_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order amount per store id text, sorted by the id as a number.

    NULL comes first, then whole-number ids in numeric order, then other text;
    ties between equal numbers ('0123', '123') go by the text.
    """
    totals = _orders(spark, data_dir).groupBy("store_id").agg(
        F.sum(T.decimal_number("order_amount")).cast("double").alias("total")
    )
    as_number = T.whole_number("store_id")
    return totals.orderBy(
        F.col("store_id").isNotNull().asc(),
        as_number.asc_nulls_last(),
        F.col("store_id").asc(),
    )


STORE_TOTALS_SORTED_SQL = f"""
SELECT store_id, CAST(sum({duck.num('order_amount')}) AS DOUBLE) AS total
FROM raw_orders GROUP BY store_id
ORDER BY store_id IS NOT NULL, {duck.whole('store_id')} ASC NULLS LAST, store_id
"""


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all order amounts that are numbers, and how many rows counted."""
    amount = T.decimal_number("order_amount")
    return _orders(spark, data_dir).agg(
        F.sum(amount).cast("double").alias("total"),
        F.count(amount).alias("counted_rows"),
    )


GRAND_TOTAL_SQL = f"""
SELECT CAST(sum({duck.num('order_amount')}) AS DOUBLE) AS total, count({duck.num('order_amount')}) AS counted_rows
FROM raw_orders
"""


def store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct store id texts in the raw stores table."""
    return read_table(spark, data_dir, "raw_stores").agg(F.count_distinct("store_id").alias("store_count"))


STORE_COUNT_SQL = "SELECT count(DISTINCT store_id) AS store_count FROM raw_stores"


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct channel id texts of raw orders, NULL included."""
    return _orders(spark, data_dir).select("channel_id").distinct()


DISTINCT_CHANNELS_SQL = "SELECT DISTINCT channel_id FROM raw_orders"

def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dates from every order moment column, one `<column>_date` each."""
    return _orders(spark, data_dir).select(
        "order_id", *[T.order_date(c).alias(f"{c}_date") for c in MOMENT_COLUMNS]
    )


NORMALIZE_DATES_SQL = "SELECT order_id, " + ", ".join(
    f"{duck.day(c)} AS {c}_date" for c in MOMENT_COLUMNS
) + " FROM raw_orders"


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store plan prices from Brazilian currency or plain decimal text."""
    stores = read_table(spark, data_dir, "raw_stores")
    return stores.select("store_id", "store_plan_price", T.currency("store_plan_price").alias("plan_price"))


NORMALIZE_CURRENCY_SQL = (
    f"SELECT store_id, store_plan_price, {duck.currency('store_plan_price')} AS plan_price FROM raw_stores"
)
