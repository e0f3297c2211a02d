"""Nightly upkeep of daily store revenue from order files as they arrive.

Five tables in one layer carry the state from night to night:

- `order_files`: the files taken in, with the number of the run that took them
  and whether it finished;
- `orders_now`: each order's current record;
- `orders_unusable`: quarantined records, by run;
- `order_changes`: what the latest run changes, written before anything else;
- `daily_revenue`: the published result.

A run first notes its files and then its changes.  If it stops anywhere after
that, the next run finds the unfinished files and repeats the same steps with
the same changes; each step replaces rows instead of adding to them, so
repeating it does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import is_canceled
from orderlake.operators.conform import REVENUE_CAP
from orderlake.plans.arrivals import EXACT, usable
from orderlake.sources import catalog
from orderlake.sources.files import read_table

FILES = "file_name string, run int, finished boolean"
#: A current record: what revenue needs, and what decides whether another record takes over.
RECORD = ["order_date", "store_id", "canceled", "amount", "arrived_at", "arrival_id"]
REVENUE = "order_date date, store_id bigint, orders bigint, canceled_orders bigint, total_amount double, last_arrival timestamp_ntz"
ORDERS = "order_id bigint, order_date date, store_id bigint, canceled boolean, amount decimal(38,10), arrived_at timestamp_ntz, arrival_id bigint"


def create_state(spark: SparkSession, layer: str, buckets: int = catalog.DEFAULT_BUCKETS) -> None:
    """Create the tables that are missing, empty.  `buckets` suits a few GB of orders each."""
    for table, schema, keys in (("orders_now", ORDERS, ["order_id"]), ("daily_revenue", REVENUE, ["order_date", "store_id"])):
        if not spark.catalog.tableExists(f"{layer}.{table}"):
            catalog.create_keyed_table(spark.createDataFrame([], schema), f"{layer}.{table}", keys, buckets)
    if not spark.catalog.tableExists(f"{layer}.order_files"):
        catalog.write_table(spark.createDataFrame([], FILES), f"{layer}.order_files")


def _next_run(spark: SparkSession, arrivals: DataFrame, layer: str) -> int | None:
    """The run to carry out: the unfinished one, or a new one with all files not taken in yet."""
    files = spark.table(f"{layer}.order_files")
    last = files.agg(F.max("run").alias("run"), F.min("finished").alias("finished")).first()
    names = arrivals.select("file_name").distinct()
    if last["finished"] is False:
        if not files.where("NOT finished").join(names, "file_name", "left_anti").isEmpty():
            raise ValueError(f"an unfinished run needs its files again; see {layer}.order_files")
        return last["run"]
    run = (last["run"] or 0) + 1
    new = names.join(files, "file_name", "left_anti")
    noted = files.unionByName(new.select("file_name", F.lit(run).alias("run"), F.lit(False).alias("finished"))).persist()
    try:
        if noted.where(F.col("run") == run).isEmpty():
            return None
        catalog.write_table(noted, f"{layer}.order_files")
        return run
    finally:
        noted.unpersist()


def _changes(spark: SparkSession, records: DataFrame, layer: str, run: int, cap: float) -> DataFrame:
    """The orders whose current record changes in this run, with the old record's date and store."""
    name = f"{layer}.order_changes"
    if spark.catalog.tableExists(name) and not spark.table(name).where(F.col("run") == run).isEmpty():
        return spark.table(name)
    typed = records.where(usable(cap)).select(
        "order_id", "store_id", "arrived_at", "arrival_id",
        F.to_date("created_at").alias("order_date"), is_canceled("order_status").alias("canceled"), F.col("order_amount").try_cast(EXACT).alias("amount"),
    )
    latest = typed.groupBy("order_id").agg(F.max(F.struct("arrived_at", "arrival_id", *RECORD[:4])).alias("new")).select("order_id", *[F.col(f"new.{c}") for c in RECORD])
    now = spark.table(f"{layer}.orders_now")
    old = now.select("order_id", F.struct("arrived_at", "arrival_id").alias("old"), F.col("order_date").alias("old_date"), F.col("store_id").alias("old_store"))
    later = F.col("old").isNull() | (F.struct("arrived_at", "arrival_id") > F.col("old"))
    changed = latest.join(old, "order_id", "left").where(later).drop("old")
    return catalog.write_table(changed.withColumn("run", F.lit(run)), name)


def _revenue_rows(spark: SparkSession, changes: DataFrame, layer: str) -> DataFrame:
    """Revenue of every date and store that the changes touch; `orders` is 0 where none are left."""
    keys = changes.select("order_date", "store_id").unionByName(changes.select(F.col("old_date").alias("order_date"), F.col("old_store").alias("store_id"))).where("order_date IS NOT NULL").distinct()
    now = spark.table(f"{layer}.orders_now").join(keys, ["order_date", "store_id"], "left_semi")
    sums = now.groupBy("order_date", "store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("canceled").alias("canceled_orders"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return keys.join(sums, ["order_date", "store_id"], "left").fillna(0, ["orders"])


def refresh_daily_revenue(arrivals: DataFrame, layer: str, cap: float = REVENUE_CAP) -> DataFrame:
    """Take in the files of `arrivals` that no earlier run has, and return the revenue table.

    Only the newest usable record of an order counts, wherever its file comes
    in the row of runs.  `arrivals` may hold earlier files too, and must hold
    those of a run that was stopped; that run is completed first.  Revenue is computed anew for the dates and stores that
    an order came to or left, and for no others.
    """
    spark = arrivals.sparkSession
    create_state(spark, layer)
    while (run := _next_run(spark, arrivals, layer)) is not None:
        files = spark.table(f"{layer}.order_files")
        records = arrivals.join(files.where(F.col("run") == run), "file_name", "left_semi")
        changes = _changes(spark, records, layer, run, cap)
        catalog.replace_partitions(records.where(~usable(cap)).withColumn("run", F.lit(run)), f"{layer}.orders_unusable", "run")
        catalog.merge_into_buckets(changes.select("order_id", *RECORD), f"{layer}.orders_now")
        catalog.merge_into_buckets(_revenue_rows(spark, changes, layer), f"{layer}.daily_revenue", keep="orders > 0")
        catalog.write_table(files.withColumn("finished", F.lit(True)), f"{layer}.order_files")
    return spark.table(f"{layer}.daily_revenue").drop(catalog.BUCKET_COLUMN)


def nightly_order_refresh(spark: SparkSession, data_dir: str, layer: str = "nightly") -> DataFrame:
    """Take in newly arrived order files once and update published daily store revenue where it changed."""
    return refresh_daily_revenue(read_table(spark, data_dir, "order_arrivals"), layer)


NIGHTLY_ORDER_REFRESH_SQL = f"""
WITH now AS (SELECT * FROM order_arrivals WHERE created_at <= arrived_at AND order_amount < {REVENUE_CAP}
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, arrival_id DESC) = 1)
SELECT CAST(created_at AS DATE) AS order_date, store_id, count(*) AS orders,
       count(*) FILTER (WHERE upper(trim(order_status)) = 'CANCELED') AS canceled_orders,
       sum(order_amount) AS total_amount, max(arrived_at) AS last_arrival
FROM now GROUP BY 1, 2
"""
