"""Accounts that must add up: landed against arrived records, and payments against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.plans import duck
from orderlake.plans.arrivals import EXACT, created_before_arrival
from orderlake.sources.catalog import write_table
from orderlake.sources.files import read_table

RECORD = ["order_id", "store_id", "order_status", "order_amount"]


def unequal_records(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Records that the two tables do not hold equally often, with the number of rows in each.

    Both tables go through one aggregation, so equal records meet in the map
    tasks already and no join is needed.  NULL equals NULL.
    """
    amount = F.trim("order_amount")
    landed = raw.select(
        T.whole_number("order_id").alias("order_id"), T.whole_number("store_id").alias("store_id"), T.status("order_status").alias("order_status"),
        F.when(amount.rlike(T.PLAIN_DECIMAL), amount.try_cast("double")).alias("order_amount"), F.lit(1).alias("raw"), F.lit(0).alias("arrived"),
    )
    sent = arrivals.select("order_id", "store_id", T.status("order_status").alias("order_status"), "order_amount", F.lit(0).alias("raw"), F.lit(1).alias("arrived"))
    counts = landed.unionByName(sent).groupBy(*RECORD).agg(F.sum("raw").alias("raw_rows"), F.sum("arrived").alias("arrived_rows"))
    return counts.where("raw_rows <> arrived_rows")


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order record that the raw table has lost, added or altered since it arrived."""
    return unequal_records(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "order_arrivals"))


LANDING_RECONCILIATION_SQL = f"""
WITH r AS (SELECT {duck.whole('order_id')} AS order_id, {duck.whole('store_id')} AS store_id, upper(trim(order_status)) AS order_status,
                  CASE WHEN regexp_full_match(trim(order_amount), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(order_amount) AS DOUBLE) END AS order_amount,
                  1 AS raw, 0 AS arrived FROM raw_orders
           UNION ALL SELECT order_id, store_id, upper(trim(order_status)), order_amount, 0, 1 FROM order_arrivals)
SELECT order_id, store_id, order_status, order_amount, CAST(sum(raw) AS BIGINT) AS raw_rows, CAST(sum(arrived) AS BIGINT) AS arrived_rows
FROM r GROUP BY 1, 2, 3, 4 HAVING sum(raw) <> sum(arrived)
"""


def _cents(column: str):
    """A number rounded half up to cents; NULL stays."""
    return F.round(F.col(column).try_cast(EXACT), 2)


def statements(arrivals: DataFrame, payments: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly statements of stores, and the payments that no statement holds.

    An order belongs to the month and store of its latest record with a
    believable creation time.  Payments count when they are PAID and their
    order is known: as refunds if it is canceled, else as received.
    """
    record = F.max(F.struct("arrived_at", "arrival_id", "store_id", F.trunc(F.to_date("created_at"), "month").alias("month"), T.is_canceled("order_status").alias("canceled")))
    orders = arrivals.where(created_before_arrival()).groupBy("order_id").agg(record.alias("r")).select("order_id", "r.store_id", "r.month", "r.canceled")
    paid = payments.where("payment_status = 'PAID'")
    per_order = paid.groupBy(F.col("payment_order_id").alias("order_id")).agg(F.sum(_cents("payment_amount")).alias("paid"), F.sum(_cents("payment_fee")).alias("fee"))
    of_orders = lambda canceled, column: F.coalesce(F.sum(F.when(F.col("canceled") == canceled, F.col(column))), F.lit(0)).cast(T.MONEY_TYPE)
    months = orders.join(per_order, "order_id", "left").groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), of_orders(False, "paid").alias("received"), of_orders(True, "paid").alias("refunds"), of_orders(False, "fee").alias("fees")
    )
    prices = stores.groupBy(T.whole_number("store_id").alias("store_id")).agg(F.max(T.currency("store_plan_price")).alias("price"))
    plan_price = F.coalesce("price", F.lit(0)).cast(T.MONEY_TYPE)
    settled = months.join(prices, "store_id", "left").select(
        "store_id", "month", "orders", "received", "refunds", "fees", plan_price.alias("plan_price"),
        (F.col("received") - F.col("fees") - plan_price).cast(T.MONEY_TYPE).alias("balance"),
    )
    known = orders.select(F.col("order_id").alias("payment_order_id"))
    unpaid = payments.where(~F.coalesce(F.col("payment_status") == "PAID", F.lit(False)))
    return settled, unpaid.unionByName(paid.join(known, "payment_order_id", "left_anti").select(*payments.columns))


def store_monthly_statement(spark: SparkSession, data_dir: str, layer: str = "gold", table: str = "store_statements", open_table: str = "open_payments") -> DataFrame:
    """Settle each month with every store, and publish the payments that are still open."""
    settled, still_open = statements(*[read_table(spark, data_dir, t) for t in ("order_arrivals", "payments", "raw_stores")])
    write_table(still_open, f"{layer}.{open_table}")
    return write_table(settled, f"{layer}.{table}")


STORE_MONTHLY_STATEMENT_SQL = f"""
WITH o AS (SELECT order_id, store_id, CAST(date_trunc('month', created_at) AS DATE) AS month, coalesce(upper(trim(order_status)) = 'CANCELED', false) AS canceled
           FROM order_arrivals WHERE created_at <= arrived_at QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, arrival_id DESC) = 1),
p AS (SELECT payment_order_id AS order_id, sum(round(CAST(payment_amount AS DECIMAL(38,10)), 2)) AS paid, sum(round(CAST(payment_fee AS DECIMAL(38,10)), 2)) AS fee
      FROM payments WHERE payment_status = 'PAID' GROUP BY 1),
s AS (SELECT {duck.whole('store_id')} AS store_id, max({duck.currency('store_plan_price')}) AS price FROM raw_stores GROUP BY 1),
m AS (SELECT o.store_id, o.month, count(*) AS orders, coalesce(sum(p.paid) FILTER (WHERE NOT canceled), 0) AS received,
             coalesce(sum(p.paid) FILTER (WHERE canceled), 0) AS refunds, coalesce(sum(p.fee) FILTER (WHERE NOT canceled), 0) AS fees
      FROM o LEFT JOIN p USING (order_id) GROUP BY 1, 2)
SELECT m.store_id, month, orders, received, refunds, fees, coalesce(price, 0) AS plan_price, received - fees - coalesce(price, 0) AS balance
FROM m LEFT JOIN s ON s.store_id = m.store_id
"""
