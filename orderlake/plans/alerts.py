"""What needs attention: stores whose revenue leaves its usual range, and the stages that make orders late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.dedup import keep_one_order
from orderlake.operators.quantiles import grouped_quantiles
from orderlake.plans import duck
from orderlake.plans.arrivals import EXACT, created_before_arrival
from orderlake.sources.files import checkpoint_root, read_table

#: Dates before a date that tell what is usual for a store.
USUAL_DATES = 28
LATE_MINUTES = 60
#: The stages of an order in time, each ended by the moment of its name.
STAGES = ["accepted", "ready", "collected", "in_expedition", "delivering", "delivered"]


def revenue_alerts(arrivals: DataFrame, dates: int = USUAL_DATES, width: float = 1.5, least: float = 0.001) -> DataFrame:
    """Dates on which a store's revenue lies outside its quartiles of the `dates` before by more than `width` times their distance.

    Orders are summed per store and date first.  Dates without orders are
    filled in from the store's first date to the last of any store, so a
    window holds one row for each of the store's dates.
    """
    last = F.max(F.struct("arrived_at", "arrival_id", "store_id", F.to_date("created_at").alias("order_date"), F.col("order_amount").try_cast(EXACT).alias("amount")))
    orders = arrivals.where(created_before_arrival() & F.col("order_amount").isNotNull()).groupBy("order_id").agg(last.alias("r")).select("r.store_id", "r.order_date", "r.amount")
    daily = orders.groupBy("store_id", "order_date").agg(F.sum("amount").alias("revenue"))
    latest = arrivals.sparkSession.createDataFrame([tuple(daily.agg(F.max("order_date")).first())], "latest date")
    every = daily.groupBy("store_id").agg(F.min("order_date").alias("first")).join(F.broadcast(latest)).select(
        "store_id", F.explode(F.sequence("first", "latest")).alias("order_date")
    )
    filled = every.join(daily, ["store_id", "order_date"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(EXACT)))
    before = Window.partitionBy("store_id").orderBy("order_date").rowsBetween(-dates, -1)

    def at(eighths: int):
        """The sorted revenues at `eighths` / 4 * (dates - 1), linearly between neighbours."""
        place, part = divmod(eighths * (dates - 1), 4)
        low, high = F.col("usual")[place], F.col("usual")[min(place + 1, dates - 1)]
        return low + (high - low) * F.lit(part).cast("decimal(2,0)") / F.lit(4).cast("decimal(2,0)")

    judged = filled.withColumn("usual", F.sort_array(F.collect_list("revenue").over(before))).where(F.size("usual") == dates)
    judged = judged.select("store_id", "order_date", "revenue", at(1).alias("lower"), at(3).alias("upper")).where("lower > 0")
    distance = (F.col("upper") - F.col("lower")).cast("double") * width
    below = (F.col("lower") - F.col("revenue")).cast("double") - distance
    above = (F.col("revenue") - F.col("upper")).cast("double") - distance
    return judged.withColumn("alert", F.when(below >= least, "LOW").when(above >= least, "HIGH")).where("alert IS NOT NULL").select(
        "store_id", "order_date", "alert", F.col("revenue").cast("double").alias("revenue"),
        F.col("lower").cast("double").alias("lower_quartile"), F.col("upper").cast("double").alias("upper_quartile"),
    )


def store_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a store's revenue departs strongly from its own recent level."""
    return revenue_alerts(read_table(spark, data_dir, "order_arrivals"))


STORE_REVENUE_ALERTS_SQL = """
WITH o AS (SELECT store_id, CAST(created_at AS DATE) AS d, CAST(order_amount AS DECIMAL(38,10)) AS amount FROM order_arrivals
           WHERE created_at <= arrived_at AND order_amount IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, arrival_id DESC) = 1),
daily AS (SELECT store_id, d, sum(amount) AS revenue FROM o GROUP BY 1, 2),
days AS (SELECT store_id, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM o), INTERVAL 1 DAY)) AS DATE) AS d FROM daily GROUP BY 1),
f AS (SELECT store_id, d, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue FROM days LEFT JOIN daily USING (store_id, d)),
q AS (SELECT *, count(*) OVER w AS n, quantile_cont(revenue, 0.25) OVER w AS lo, quantile_cont(revenue, 0.75) OVER w AS hi
      FROM f WINDOW w AS (PARTITION BY store_id ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT store_id, d AS order_date, CASE WHEN revenue < lo THEN 'LOW' ELSE 'HIGH' END AS alert, revenue, lo AS lower_quartile, hi AS upper_quartile
FROM q WHERE n = 28 AND lo > 0 AND greatest(lo - revenue, revenue - hi) - 1.5 * (hi - lo) >= 0.001
"""


def late_causes(orders: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Per store and stage the late orders that this stage made late, and the minutes it took above its usual time.

    A stage's usual time is its exact median over all orders whose moments are
    complete and in order.  The stage furthest above it is the cause.
    """
    checkpoint_root(orders.sparkSession)
    moments = keep_one_order(orders).select(T.whole_number("store_id").alias("store_id"), *[T.local_moment(f"order_moment_{s}").alias(s) for s in ("created", *STAGES)])
    # Reading a moment is dear, and the steps below name each several times; kept, its text is read once.
    moments = moments.checkpoint()
    in_order = " AND ".join(f"{a} <= {b}" for a, b in zip(["created", *STAGES], STAGES))
    kept = moments.where(in_order)
    took = [T.seconds_between(a, b).cast("long").alias(b) for a, b in zip(["created", *STAGES], STAGES)]
    stages = kept.select("store_id", T.seconds_between("created", "delivered").alias("total"), *took)
    each = stages.select(F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("seconds")) for s in STAGES])))
    usual = {r["stage"]: r["median"] for r in grouped_quantiles(each, ["stage"], "seconds", {"median": 500}).collect()}
    # Of equal excesses the earlier stage, which has the greater place, counts.
    excess = [F.struct((F.col(s) - F.lit(usual.get(s, 0.0))).alias("excess"), F.lit(-i).alias("place"), F.lit(s).alias("stage")) for i, s in enumerate(STAGES)]
    late = stages.where(F.col("total") > F.lit(late_minutes * 60)).select("store_id", F.greatest(*excess).alias("cause"))
    return late.groupBy("store_id", F.col("cause.stage").alias("stage")).agg(F.count(F.lit(1)).alias("late_orders"), (F.sum("cause.excess") / 60).alias("excess_minutes"))


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stage makes orders late at each store: the kitchen, the hub or the drivers."""
    return late_causes(read_table(spark, data_dir, "raw_orders"))


_MOMENTS = ", ".join(f"{duck.moment(f'order_moment_{s}')} AS {s}" for s in ("created", *STAGES))
_IN_ORDER = " AND ".join(f"{a} <= {b}" for a, b in zip(["created", *STAGES], STAGES))
_TOOK = ", ".join(f"epoch({b}) - epoch({a}) AS s{i}" for i, (a, b) in enumerate(zip(["created", *STAGES], STAGES)))
_EXCESS = ", ".join(f"s{i} - (SELECT quantile_cont(s{i}, 0.5) FROM k) AS e{i}" for i in range(len(STAGES)))
_CAUSE = " ".join(f"WHEN e{i} = most THEN '{s}'" for i, s in enumerate(STAGES))

LATE_DELIVERY_CAUSES_SQL = f"""
WITH o AS (SELECT {duck.whole('store_id')} AS store_id, {_MOMENTS} FROM {duck.one_order_per_id()}),
k AS (SELECT store_id, epoch(delivered) - epoch(created) AS total, {_TOOK} FROM o WHERE {_IN_ORDER}),
e AS (SELECT store_id, {_EXCESS} FROM k WHERE total > 3600),
c AS (SELECT *, greatest({', '.join(f'e{i}' for i in range(len(STAGES)))}) AS most FROM e)
SELECT store_id, CASE {_CAUSE} END AS stage, count(*) AS late_orders, sum(most) / 60 AS excess_minutes FROM c GROUP BY 1, 2
"""
