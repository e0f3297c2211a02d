"""Jobs on order records as they arrived: history, restatements and lateness.

An order's records are reduced to the last one of each arrival moment before
anything is compared, an aggregation that combines re-sent records in the map
tasks.  What is left per order is one record per arrival moment at most, so a
window over one order stays small however often the order was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.text import seconds_between
from orderlake.operators.conform import REVENUE_CAP
from orderlake.operators.running import with_max_before
from orderlake.sources.catalog import write_table
from orderlake.sources.files import read_table

#: Amounts are added as exact decimals, so that the order of adding never shows.
EXACT = "decimal(38,10)"


def created_before_arrival() -> Column:
    """True for records whose creation time is known and not after their own arrival."""
    return F.coalesce(F.col("created_at") <= F.col("arrived_at"), F.lit(False))


def usable(cap: float = REVENUE_CAP) -> Column:
    """True for records that revenue may count: a believable creation time, and an amount below `cap`."""
    return created_before_arrival() & F.coalesce(F.col("order_amount") < F.lit(cap), F.lit(False))


def last_of_each_arrival(records: DataFrame, *columns: str) -> DataFrame:
    """Per order and arrival moment the given columns of the record with the greatest arrival id."""
    last = F.max(F.struct("arrival_id", *columns)).alias("last")
    return records.groupBy("order_id", "arrived_at").agg(last).select("order_id", "arrived_at", *[F.col(f"last.{c}") for c in columns])


def version_history(arrivals: DataFrame) -> DataFrame:
    """Versions of every order's store, status and amount, with the time each was valid.

    A record that repeats the one before it starts no version; values that
    return later do.  `valid_to` is the start of the next version, NULL for the
    one that still holds.
    """
    values = ["store_id", "order_status", "order_amount"]
    by_arrival = Window.partitionBy("order_id").orderBy("arrived_at")
    now = F.struct(*values)
    records = last_of_each_arrival(arrivals, *values)
    starts = records.withColumn("before", F.lag(now).over(by_arrival)).where(~now.eqNullSafe(F.col("before")))
    return starts.select(
        "order_id",
        F.row_number().over(by_arrival).cast("bigint").alias("version"),
        *values,
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(by_arrival).alias("valid_to"),
    )


def order_version_history(spark: SparkSession, data_dir: str, layer: str = "silver", table: str = "order_history") -> DataFrame:
    """Publish every version of every order with the time it was valid, so past reports can be reproduced."""
    return write_table(version_history(read_table(spark, data_dir, "order_arrivals")), f"{layer}.{table}")


ORDER_VERSION_HISTORY_SQL = """
WITH last AS (SELECT * FROM order_arrivals QUALIFY row_number() OVER (PARTITION BY order_id, arrived_at ORDER BY arrival_id DESC) = 1),
b AS (SELECT *, row_number() OVER w AS n, lag(store_id) OVER w AS s, lag(order_status) OVER w AS t, lag(order_amount) OVER w AS a
      FROM last WINDOW w AS (PARTITION BY order_id ORDER BY arrived_at)),
v AS (SELECT * FROM b WHERE n = 1 OR s IS DISTINCT FROM store_id OR t IS DISTINCT FROM order_status OR a IS DISTINCT FROM order_amount)
SELECT order_id, row_number() OVER w AS version, store_id, order_status, order_amount, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY arrived_at)
"""


def restatements(arrivals: DataFrame, cap: float = REVENUE_CAP, least: float = 0.005) -> DataFrame:
    """Per order date its revenue when first published and in the end, and how often it moved by `least` or more.

    A record that takes over from another adds its amount to its own date and
    takes the other's amount from the other's date.  These changes are summed
    per date and arrival moment, in the map tasks first, so a busy date is
    spread over all of them.  No running total is needed: revenue moves exactly
    when the changes of a moment do not cancel out.
    """
    records = arrivals.where(usable(cap)).select(
        "order_id", "arrival_id", "arrived_at", F.to_date("created_at").alias("order_date"), F.col("order_amount").try_cast(EXACT).alias("amount")
    )
    by_arrival = Window.partitionBy("order_id").orderBy("arrived_at")
    in_force = last_of_each_arrival(records, "order_date", "amount").withColumns(
        {"old_date": F.lag("order_date").over(by_arrival), "old_amount": F.lag("amount").over(by_arrival)}
    )
    # Most records are an order's first: they have no old date and make one row, not two.
    change = F.inline(F.filter(F.array(
        F.struct("order_date", F.col("amount").alias("change")),
        F.struct(F.col("old_date").alias("order_date"), (-F.col("old_amount")).alias("change")),
    ), lambda c: c["order_date"].isNotNull()))
    changes = in_force.select("arrived_at", change)
    # A record that another of the same moment replaced was never in force, but its date was published.
    first = records.groupBy("order_date").agg(F.min("arrived_at").alias("arrived_at")).withColumn("change", F.lit(0).cast(EXACT))
    moments = changes.unionByName(first).groupBy("order_date", "arrived_at").agg(F.sum("change").alias("change"))
    moved = F.abs("change") >= F.lit(least).cast(EXACT)
    per_date = moments.groupBy("order_date").agg(
        F.min("arrived_at").alias("first_published_at"),
        F.min_by("change", "arrived_at").alias("first"),
        F.sum("change").alias("final"),
        F.count_if(moved).alias("moves"),
        F.max(F.when(moved, F.col("arrived_at"))).alias("last_moved_at"),
    )
    return per_date.select(
        "order_date",
        "first_published_at",
        F.col("first").cast("double").alias("first_amount"),
        F.col("final").cast("double").alias("final_amount"),
        (F.col("moves") - (F.abs("first") >= F.lit(least).cast(EXACT)).cast("bigint")).alias("restatements"),
        F.when(F.col("last_moved_at") > F.col("first_published_at"), F.col("last_moved_at")).alias("last_restated_at"),
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's revenue moved after it was first published, as late and corrected orders arrived."""
    return restatements(read_table(spark, data_dir, "order_arrivals"))


REVENUE_RESTATEMENTS_SQL = f"""
WITH r AS (SELECT *, CAST(created_at AS DATE) AS order_date, CAST(order_amount AS DECIMAL(38,10)) AS amount FROM order_arrivals
           WHERE created_at <= arrived_at AND order_amount < {REVENUE_CAP}),
held AS (SELECT *, lead(arrived_at) OVER (PARTITION BY order_id ORDER BY arrived_at, arrival_id) AS until FROM r),
moments AS (SELECT DISTINCT order_date, arrived_at AS moment FROM held
            UNION SELECT DISTINCT order_date, until FROM held WHERE until IS NOT NULL),
total AS (SELECT m.order_date, m.moment, coalesce(sum(h.amount), 0) AS revenue FROM moments m LEFT JOIN held h
          ON h.order_date = m.order_date AND h.arrived_at <= m.moment AND (h.until IS NULL OR h.until > m.moment) GROUP BY 1, 2),
moved AS (SELECT *, abs(revenue - lag(revenue) OVER (PARTITION BY order_date ORDER BY moment)) >= 0.005 AS changed FROM total)
SELECT order_date, min(moment) AS first_published_at, CAST(min_by(revenue, moment) AS DOUBLE) AS first_amount,
       CAST(max_by(revenue, moment) AS DOUBLE) AS final_amount, count(*) FILTER (WHERE changed) AS restatements,
       max(moment) FILTER (WHERE changed) AS last_restated_at
FROM moved GROUP BY 1
"""


def lateness_by_file(arrivals: DataFrame, late_hours: float = 24) -> DataFrame:
    """Per arrival file its records, how many came more than `late_hours` behind, and the longest delay.

    A record's delay is how far its creation lies before the latest creation
    that had arrived earlier.  Records without a believable creation time are
    counted apart and delay nothing.
    """
    dated = created_before_arrival()
    rows = arrivals.select("file_name", "arrived_at", F.when(dated, F.col("created_at")).alias("created_at"))
    moments = rows.groupBy("arrived_at").agg(F.max("created_at").alias("latest"))
    seen = with_max_before(moments, "arrived_at", "latest", "seen").select("arrived_at", "seen")
    delay = F.when(F.col("created_at").isNotNull(), F.greatest(F.lit(0), F.coalesce(seconds_between("created_at", "seen"), F.lit(0))))
    return rows.join(seen, "arrived_at").withColumn("delay", delay).groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("created_at").isNull()).alias("undated"),
        F.count_if(F.col("delay") > F.lit(late_hours * 3600)).alias("late_rows"),
        (F.max("delay").cast("double") / F.lit(3600.0)).alias("max_delay_hours"),
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival file, records that come more than a day behind what had already arrived."""
    return lateness_by_file(read_table(spark, data_dir, "order_arrivals"))


LATE_ARRIVAL_AUDIT_SQL = """
WITH r AS (SELECT file_name, arrived_at, CASE WHEN created_at <= arrived_at THEN created_at END AS c FROM order_arrivals),
s AS (SELECT *, max(c) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen FROM r),
d AS (SELECT *, CASE WHEN c IS NOT NULL THEN greatest(0, coalesce(epoch_us(seen) - epoch_us(c), 0)) / 3600e6 END AS hours FROM s)
SELECT file_name, min(arrived_at) AS first_arrived_at, count(*) AS arrivals, count(*) FILTER (WHERE c IS NULL) AS undated,
       count(*) FILTER (WHERE hours > 24) AS late_rows, max(hours) AS max_delay_hours
FROM d GROUP BY 1
"""
