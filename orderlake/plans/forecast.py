"""Orders per hub and hour for the coming two weeks, and how well the same forecast did on the latest two."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.conform import store_hubs
from orderlake.plans.arrivals import created_before_arrival
from orderlake.sources.catalog import write_table
from orderlake.sources.files import checkpoint_root, read_table

HORIZON = 14
HOURS = 24


def hourly_orders(arrivals: DataFrame, stores: DataFrame, hubs: DataFrame) -> DataFrame:
    """Orders per hub, date and hour of creation; an order counts for every known hub of its store."""
    last = F.max(F.struct("arrived_at", "arrival_id", "store_id", "created_at"))
    orders = arrivals.where(created_before_arrival()).groupBy("order_id").agg(last.alias("r"))
    created = F.col("r.created_at")
    per_store = orders.groupBy(F.col("r.store_id").alias("store_id"), F.to_date(created).alias("order_date"), F.extract(F.lit("HOUR"), created).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    known = store_hubs(stores).join(hubs.select("hub_id"), "hub_id")
    return per_store.join(known, "store_id").groupBy("hub_id", "order_date", "hour").agg(F.sum("orders").alias("orders"))


def forecast(hourly: DataFrame, hubs: DataFrame, first: date, start: date, days: int = HORIZON, prior: float = 200.0) -> DataFrame:
    """Expected orders of every hub for each hour of `days` dates from `start` on, learned from `first` to the date before.

    The mean of the hub's hour, times how busy the hub is on that weekday.  A
    weekday's factor starts at 1 with the weight of `prior` orders, so hubs with
    few orders keep their plain means; hubs without any expect none.
    """
    known = (start - first).days
    past = hourly.where(F.col("order_date") < F.lit(start))
    by_hour = past.groupBy("hub_id", "hour").agg((F.sum("orders") / known).alias("mean"))
    weekdays = [sum((first + timedelta(d)).weekday() == w for d in range(known)) for w in range(7)]
    share = F.element_at(F.array(*[F.lit(n / known) for n in weekdays]), F.weekday("order_date") + 1)
    by_weekday = past.groupBy("hub_id", F.weekday("order_date").alias("weekday"), share.alias("share")).agg(F.sum("orders").alias("orders"))
    total = past.groupBy("hub_id").agg(F.sum("orders").alias("total"))
    factor = by_weekday.join(total, "hub_id").select("hub_id", "weekday", ((F.col("orders") + prior) / (F.col("total") * F.col("share") + prior)).alias("factor"))
    # A fixed number of dates and hours for each hub.
    rows = hubs.select("hub_id").distinct().select("hub_id", F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))).alias("order_date"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour")).withColumn("weekday", F.weekday("order_date"))
    expected = F.coalesce(F.col("mean") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return rows.join(by_hour, ["hub_id", "hour"], "left").join(factor, ["hub_id", "weekday"], "left").select("hub_id", "order_date", "hour", expected.alias("predicted_orders"))


def hub_demand_forecast(spark: SparkSession, data_dir: str, layer: str = "gold", table: str = "hub_demand_forecast") -> DataFrame:
    """Publish the forecast for the two weeks to come; return that of the latest two weeks beside what was ordered."""
    checkpoint_root(spark)
    arrivals, stores, hubs = (read_table(spark, data_dir, t) for t in ("order_arrivals", "raw_stores", "hubs"))
    hourly = hourly_orders(arrivals, stores, hubs).checkpoint()
    first, latest = hourly.agg(F.min("order_date"), F.max("order_date")).first()
    schema = "hub_id bigint, order_date date, hour int, actual_orders bigint, predicted_orders double"
    if latest is None or first > (held_out := latest - timedelta(HORIZON - 1)) - timedelta(1):
        return spark.createDataFrame([], schema)
    write_table(forecast(hourly, hubs, first, latest + timedelta(1)), f"{layer}.{table}")
    tested = forecast(hourly, hubs, first, held_out).join(hourly, ["hub_id", "order_date", "hour"], "left")
    return tested.select("hub_id", "order_date", "hour", F.coalesce("orders", F.lit(0)).alias("actual_orders"), "predicted_orders")
