"""Reports for planning hubs and drivers: open orders, working shifts and delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.conform import store_hubs
from orderlake.operators.dedup import keep_one_order, keep_one_order_per_number
from orderlake.operators.intervals import merged_intervals, most_at_once
from orderlake.operators.quantiles import grouped_quantiles
from orderlake.plans import duck
from orderlake.sources.files import read_table

SHIFT_GAP_HOURS = 4


def _hub_orders(orders: DataFrame, stores: DataFrame, hubs: DataFrame) -> DataFrame:
    """Creation and delivery of each order, once for every known hub that its store belongs to."""
    timed = keep_one_order(orders).select(
        T.whole_number("store_id").alias("store_id"), T.local_moment("order_moment_created").alias("start"), T.local_moment("order_moment_delivered").alias("end")
    ).where("start IS NOT NULL AND end IS NOT NULL")
    return timed.join(store_hubs(stores).join(hubs.select("hub_id", "hub_name"), "hub_id"), "store_id")


def hub_peak_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most orders open at one time per hub and day, and when that was first reached."""
    orders = _hub_orders(*[read_table(spark, data_dir, t) for t in ("raw_orders", "raw_stores", "hubs")])
    return most_at_once(orders, "hub_id").select("hub_id", F.col("date").alias("open_date"), F.col("most").alias("peak_orders"), F.col("first_at").alias("peak_at"))


_HUB_ORDERS_SQL = f"""
o AS (SELECT {duck.whole('store_id')} AS store_id, {duck.moment('order_moment_created')} AS c, {duck.moment('order_moment_delivered')} AS d
      FROM {duck.one_order_per_id()}),
sh AS (SELECT DISTINCT {duck.whole('store_id')} AS store_id, {duck.whole('hub_id')} AS hub_id FROM raw_stores),
x AS (SELECT h.hub_id, h.hub_name, o.c, o.d FROM o JOIN sh USING (store_id) JOIN hubs h ON h.hub_id = sh.hub_id WHERE c IS NOT NULL AND d IS NOT NULL)
"""

HUB_PEAK_OPEN_ORDERS_SQL = f"""
WITH {_HUB_ORDERS_SQL},
open AS (SELECT * FROM x WHERE d > c),
days AS (SELECT DISTINCT hub_id, unnest(generate_series(date_trunc('day', c), d - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS moment FROM open),
moments AS (SELECT hub_id, moment FROM days UNION SELECT hub_id, c FROM open),
counts AS (SELECT m.hub_id, m.moment, count(*) AS n FROM moments m JOIN open o ON o.hub_id = m.hub_id AND o.c <= m.moment AND m.moment < o.d GROUP BY 1, 2)
SELECT hub_id, CAST(moment AS DATE) AS open_date, n AS peak_orders, moment AS peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY hub_id, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


def hub_delivery_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub and month of creation: the exact median and 90th percentile of minutes from creation to delivery."""
    orders = _hub_orders(*[read_table(spark, data_dir, t) for t in ("raw_orders", "raw_stores", "hubs")])
    timed = orders.select("hub_id", "hub_name", F.trunc(F.to_date("start"), "month").alias("month"), T.seconds_between("start", "end").cast("long").alias("seconds"))
    found = grouped_quantiles(timed, ["hub_id", "month", "hub_name"], "seconds", {"median": 500, "p90": 900})
    return found.select(
        "hub_id", "month", "hub_name", F.col("rows").alias("orders"), (F.col("median") / 60).alias("median_minutes"), (F.col("p90") / 60).alias("p90_minutes")
    )


HUB_DELIVERY_PERCENTILES_EXACT_SQL = f"""
WITH {_HUB_ORDERS_SQL}
SELECT hub_id, CAST(date_trunc('month', c) AS DATE) AS month, hub_name, count(*) AS orders,
       quantile_cont(epoch(d) - epoch(c), 0.5) / 60 AS median_minutes, quantile_cont(epoch(d) - epoch(c), 0.9) / 60 AS p90_minutes
FROM x GROUP BY 1, 2, 3
"""


def shifts(deliveries: DataFrame, orders: DataFrame, gap_hours: float = SHIFT_GAP_HOURS) -> DataFrame:
    """Working shifts of drivers: a shift ends when no delivery runs for more than `gap_hours`.

    A delivery runs from the moment its order was collected until it was
    delivered.  Repeated delivery rows count once.
    """
    done = deliveries.where("driver_id IS NOT NULL AND delivery_status = 'DELIVERED'").distinct().select(
        F.col("delivery_order_id").alias("order_id"), "driver_id", "delivery_distance_meters"
    )
    timed = keep_one_order_per_number(orders).select(
        "order_id", T.local_moment("order_moment_collected").alias("start"), T.local_moment("order_moment_delivered").alias("end")
    ).where("start <= end")
    runs = done.join(timed, "order_id").select("driver_id", "start", "end", F.lit(1).alias("deliveries"), F.col("delivery_distance_meters").alias("distance_meters"))
    return merged_intervals(runs, "driver_id", round(gap_hours * 3600)).select(
        "driver_id", F.col("start").alias("shift_start"), F.col("end").alias("shift_end"), "deliveries", (F.col("busy_seconds").cast("double") / 60).alias("busy_minutes"), "distance_meters"
    )


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's deliveries grouped into shifts, with the time spent on the road."""
    return shifts(read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "raw_orders"))


DRIVER_SHIFTS_SQL = f"""
WITH o AS (SELECT {duck.whole('order_id')} AS order_id, {duck.moment('order_moment_collected')} AS s, {duck.moment('order_moment_delivered')} AS e
           FROM {duck.one_order_per_number()}),
r AS (SELECT driver_id, s, e, delivery_distance_meters AS m FROM (SELECT DISTINCT * FROM deliveries) d JOIN o ON o.order_id = d.delivery_order_id
      WHERE driver_id IS NOT NULL AND delivery_status = 'DELIVERED' AND s <= e),
b AS (SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR s > before + INTERVAL 4 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS shift FROM b)
SELECT driver_id, min(s) AS shift_start, max(e) AS shift_end, count(*) AS deliveries,
       sum(greatest(0, epoch(e) - epoch(greatest(s, coalesce(before, s))))) / 60 AS busy_minutes, CAST(sum(m) AS BIGINT) AS distance_meters
FROM n GROUP BY driver_id, shift
"""
