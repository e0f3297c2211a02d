"""Cleaning jobs: keyed and whole-row deduplication, typing with quarantine,
and conformed store records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.conform import conform_stores
from orderlake.operators.dedup import distinct_rows, keep_one_order
from orderlake.plans import duck
from orderlake.sources.catalog import write_split, write_table
from orderlake.sources.files import read_table


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw order row per order id: a cancellation overrides, then the
    least row (all columns as text, NULL lowest) wins."""
    return keep_one_order(read_table(spark, data_dir, "raw_orders"))


DEDUP_BY_KEY_SQL = f"SELECT * FROM {duck.one_order_per_id()}"


def publish_distinct(raw: DataFrame, name: str) -> DataFrame:
    """Write the distinct rows of `raw` to table `name`; report row counts
    before and after as one row (rows_before, rows_after)."""
    spark = raw.sparkSession
    before = raw.count()
    written = write_table(distinct_rows(raw), name)
    after = written.count()
    return spark.range(1).select(
        F.lit(before).cast("bigint").alias("rows_before"), F.lit(after).cast("bigint").alias("rows_after")
    )


def silver_orders(spark: SparkSession, data_dir: str, layer: str = "silver", table: str = "orders") -> DataFrame:
    """Publish the raw orders without repeated rows as the silver orders table."""
    return publish_distinct(read_table(spark, data_dir, "raw_orders"), f"{layer}.{table}")


SILVER_ORDERS_SQL = (
    "SELECT (SELECT count(*) FROM raw_orders) AS rows_before, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS rows_after"
)

# Columns of the typed orders table and how each one is read.
TYPED_ORDER_COLUMNS = {
    "order_id": (T.whole_number, "bigint"),
    "store_id": (T.whole_number, "bigint"),
    "channel_id": (T.whole_number, "bigint"),
    "order_status": (None, "string"),
    "order_amount": (T.money, "decimal(18,2)"),
    "order_delivery_fee": (T.money, "decimal(18,2)"),
    "order_delivery_cost": (T.money, "decimal(18,2)"),
    "order_moment_created": (T.moment, "timestamp"),
    "order_moment_delivered": (T.moment, "timestamp"),
    "order_metric_cycle_time": (T.double_number, "double"),
}


def type_orders(orders: DataFrame) -> DataFrame:
    """Typed order columns plus `failed_columns`: the listed columns whose
    present (non-empty after trimming) text could not be typed.

    Values are parsed in one projection and checked in the next, so every
    column is parsed once per row.
    """
    typed, present, checks = [], [], []
    for name, (parse, dtype) in TYPED_ORDER_COLUMNS.items():
        text = F.trim(F.col(name))
        has_text = text.isNotNull() & (text != F.lit(""))
        value = F.when(has_text, F.upper(text) if parse is None else parse(text))
        typed.append(value.cast(dtype).alias(name))
        if parse is not None:
            present.append(has_text.alias(f"__has_{name}"))
            checks.append(F.when(F.col(f"__has_{name}") & F.col(name).isNull(), F.lit(name)))
    parsed = orders.select(*typed, *present, F.struct(*[F.col(c) for c in orders.columns]).alias("raw"))
    failed = F.array_compact(F.array(*checks)).alias("failed_columns")
    return parsed.select(*TYPED_ORDER_COLUMNS, failed, "raw")


def conform_orders(orders: DataFrame, typed_table: str, quarantine_table: str) -> DataFrame:
    """Write rows that type cleanly to `typed_table` and the others, with
    their raw text and failed column names, to `quarantine_table`.

    The raw table is read and parsed once for both.
    """
    failed = F.size("failed_columns") > 0
    tagged = type_orders(orders).withColumns({"failed": failed, "raw": F.when(failed, F.col("raw"))})
    columns = (list(TYPED_ORDER_COLUMNS), ["raw.*", "failed_columns"])
    return write_split(tagged, "failed", (typed_table, quarantine_table), columns)[0]


def conform_types(
    spark: SparkSession,
    data_dir: str,
    layer: str = "silver",
    typed: str = "orders_typed",
    quarantine: str = "orders_quarantine",
) -> DataFrame:
    """Type the raw orders column by column, quarantining untypeable rows."""
    return conform_orders(read_table(spark, data_dir, "raw_orders"), f"{layer}.{typed}", f"{layer}.{quarantine}")


def _conform_types_sql() -> str:
    exprs, fails = [], []
    for name in TYPED_ORDER_COLUMNS:
        present = f"nullif(trim({name}), '') IS NOT NULL"
        if name in ("order_id", "store_id", "channel_id"):
            v = duck.whole(name)
        elif name in ("order_amount", "order_delivery_fee", "order_delivery_cost"):
            v = duck.money(name)
        elif name.startswith("order_moment_"):
            v = duck.moment(name)
        elif name == "order_metric_cycle_time":
            v = f"CAST({duck.num(name)} AS DOUBLE)"
        else:
            exprs.append(f"upper(nullif(trim({name}), '')) AS {name}")
            continue
        exprs.append(f"{v} AS {name}")
        fails.append(f"({present} AND {v} IS NULL)")
    return f"SELECT {', '.join(exprs)} FROM raw_orders WHERE NOT ({' OR '.join(fails)})"


CONFORM_TYPES_SQL = _conform_types_sql()


def stores_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed store records without exact repeats."""
    return conform_stores(read_table(spark, data_dir, "raw_stores"))


STORES_CONFORM_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {duck.whole('store_id')} AS store_id, {duck.whole('hub_id')} AS hub_id, trim(store_name) AS store_name,
         store_segment, __PRICE__ AS plan_price,
         CAST({duck.num('store_latitude')} AS DOUBLE) AS store_latitude,
         CAST({duck.num('store_longitude')} AS DOUBLE) AS store_longitude
  FROM raw_stores) WHERE store_id IS NOT NULL
"""


def _stores_conform_sql() -> str:
    return STORES_CONFORM_SQL.replace("__PRICE__", duck.currency("store_plan_price"))


STORES_CONFORM_SQL = _stores_conform_sql()
