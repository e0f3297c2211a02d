"""Profiling the raw orders: missing values, repeats, summary statistics,
type failures, quantiles, tiles and outlier trimming.

Every profile is one aggregation pass (partial aggregates per task, then a
small merge), so its cost grows with the scan and not with a sort.  Per
column results are produced as one wide aggregate row and then exploded
into one row per column, instead of one job per column.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.quantiles import RankIndex, global_ntile, interpolated_quantiles, value_counts
from orderlake.plans import duck
from orderlake.schema import RAW_ORDER_COLUMNS
from orderlake.sources.files import read_table

MONEY_COLUMNS = ["order_amount", "order_delivery_fee", "order_delivery_cost"]
DUPLICATE_KEY = ["order_id", "store_id", "order_amount"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def _rows_per_column(df: DataFrame, per_column: dict[str, list[Column]], names: list[str], ddl: str) -> DataFrame:
    """One aggregate pass; then one output row per column from a struct each."""
    aggs = []
    for i, (col, exprs) in enumerate(per_column.items()):
        aggs.append(F.struct(F.lit(col).alias(names[0]), *[e.alias(n) for e, n in zip(exprs, names[1:])]).alias(f"c{i}"))
    wide = df.agg(*aggs)
    exploded = wide.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(per_column))])).alias("r"))
    return exploded.select("r.*").selectExpr(*[f"CAST(`{n}` AS {t})" + f" AS `{n}`" for n, t in zip(names, ddl.split(","))])


def null_audit_of(df: DataFrame) -> DataFrame:
    """Missing and present counts for every column, in one pass."""
    per = {c: [F.count_if(F.col(f"`{c}`").isNull()), F.count(F.col(f"`{c}`"))] for c in df.columns}
    return _rows_per_column(df, per, ["column_name", "missing", "present"], "string,bigint,bigint")


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present value counts for every raw orders column."""
    return null_audit_of(_orders(spark, data_dir))


def _null_audit_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, count({c}) AS present FROM raw_orders"
        for c in RAW_ORDER_COLUMNS
    )


NULL_AUDIT_SQL = _null_audit_sql()


def duplicate_counts_of(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per distinct key combination, NULL matching NULL."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per (order_id, store_id, order_amount) text triple."""
    return duplicate_counts_of(_orders(spark, data_dir), DUPLICATE_KEY)


DUPLICATE_COUNTS_SQL = (
    "SELECT order_id, store_id, order_amount, count(*) AS row_count FROM raw_orders GROUP BY ALL"
)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many key triples repeat, and how many extra rows they add."""
    counts = duplicate_counts_of(_orders(spark, data_dir), DUPLICATE_KEY).where(F.col("row_count") > 1)
    return counts.agg(
        F.count(F.lit(1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


DUPLICATE_SUMMARY_SQL = """
SELECT count(*) AS repeated_keys, CAST(coalesce(sum(row_count - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS row_count FROM raw_orders GROUP BY order_id, store_id, order_amount) WHERE row_count > 1
"""


def describe_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column's
    numbers (plain decimal text), one row per column."""
    per = {}
    for c in columns:
        x = T.decimal_number(c)
        n = F.count(x)
        per[c] = [
            n,
            (F.sum(x).cast("double") / n),
            F.stddev_samp(x.cast("double")),
            F.min(x).cast("double"),
            F.max(x).cast("double"),
        ]
    return _rows_per_column(
        df, per, ["column_name", "count", "mean", "stddev", "min", "max"], "string,bigint,double,double,double,double"
    )


def describe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the money columns of raw orders."""
    return describe_numbers(_orders(spark, data_dir), MONEY_COLUMNS)


DESCRIBE_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({duck.num(c)}) AS count, CAST(avg({duck.num(c)}) AS DOUBLE) AS mean, "
    f"stddev_samp(CAST({duck.num(c)} AS DOUBLE)) AS stddev, CAST(min({duck.num(c)}) AS DOUBLE) AS min, "
    f"CAST(max({duck.num(c)}) AS DOUBLE) AS max FROM raw_orders"
    for c in MONEY_COLUMNS
)


def _valid(column: str) -> Column:
    """Whether a present value has its column's intended type."""
    if column in ("order_id", "store_id", "channel_id") or column.startswith("order_created_"):
        return T.whole_number(column).isNotNull()
    if column in ("order_amount", "order_delivery_fee", "order_delivery_cost", "order_metric_cycle_time"):
        return T.decimal_number(column).isNotNull()
    if column.startswith("order_moment_"):
        return T.moment(column).isNotNull()
    if column == "order_status":
        return T.status(column).isin("FINISHED", "CANCELED")
    return F.lit(True)


def type_failure_audit_of(df: DataFrame) -> DataFrame:
    """Per column: present values checked and those failing their type."""
    per = {}
    for c in df.columns:
        checked = F.col(f"`{c}`").isNotNull() & (F.trim(F.col(f"`{c}`")) != F.lit(""))
        per[c] = [F.count_if(checked), F.count_if(checked & ~F.coalesce(_valid(c), F.lit(False)))]
    return _rows_per_column(df, per, ["column_name", "checked", "failed"], "string,bigint,bigint")


def type_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw orders: per column, present values that fail their type."""
    return type_failure_audit_of(_orders(spark, data_dir))


def _type_failure_sql() -> str:
    parts = []
    for c in RAW_ORDER_COLUMNS:
        if c in ("order_id", "store_id", "channel_id") or c.startswith("order_created_"):
            ok = f"{duck.whole(c)} IS NOT NULL"
        elif c in ("order_amount", "order_delivery_fee", "order_delivery_cost", "order_metric_cycle_time"):
            ok = f"{duck.num(c)} IS NOT NULL"
        elif c.startswith("order_moment_"):
            ok = f"{duck.moment(c)} IS NOT NULL"
        else:
            ok = f"upper(trim({c})) IN ('FINISHED', 'CANCELED')"
        checked = f"{c} IS NOT NULL AND trim({c}) <> ''"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {checked}) AS checked, "
            f"count(*) FILTER (WHERE {checked} AND NOT coalesce({ok}, false)) AS failed FROM raw_orders"
        )
    return " UNION ALL ".join(parts)


TYPE_FAILURE_AUDIT_SQL = _type_failure_sql()


def mean_delivery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery cost over all rows, plain and rounded half up to cents."""
    cost = T.decimal_number("order_delivery_cost")
    stats = _orders(spark, data_dir).agg(F.sum(cost).alias("s"), F.count(cost).alias("n"))
    return stats.select(
        (F.col("s").cast("double") / F.col("n")).alias("mean_delivery_cost"),
        F.round(F.col("s") / F.col("n"), 2).cast("decimal(18,2)").alias("mean_delivery_cost_rounded"),
        F.col("n").alias("cost_count"),
    )


MEAN_DELIVERY_COST_SQL = f"""
SELECT CAST(avg({duck.num('order_delivery_cost')}) AS DOUBLE) AS mean_delivery_cost,
       CAST(round(avg({duck.num('order_delivery_cost')}), 2) AS DECIMAL(18,2)) AS mean_delivery_cost_rounded,
       count({duck.num('order_delivery_cost')}) AS cost_count
FROM raw_orders
"""


def _one_value(spark: SparkSession, name: str, value, ddl: str = "double") -> DataFrame:
    """A one-row result holding a statistic computed by Spark."""
    literal = F.lit(None) if value is None else F.lit(str(value))
    return spark.range(1).select(literal.cast(ddl).alias(name))


def median_delivery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median delivery cost, computed without a single-task merge."""
    counts = value_counts(_orders(spark, data_dir), T.decimal_number("order_delivery_cost"))
    _, (median,) = interpolated_quantiles(counts, [0.5])
    return _one_value(spark, "median_delivery_cost", median)


MEDIAN_DELIVERY_COST_SQL = (
    f"SELECT quantile_cont(CAST({duck.num('order_delivery_cost')} AS DOUBLE), 0.5) AS median_delivery_cost FROM raw_orders"
)


def approx_median_delivery_cost(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median delivery cost; rank error at most 1/accuracy."""
    cost = T.decimal_number("order_delivery_cost").cast("double")
    return _orders(spark, data_dir).agg(F.percentile_approx(cost, 0.5, accuracy).alias("approx_median"))


def approx_quartile_bounds(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile cut points of order amount, one row per quantile."""
    probs = [0.25, 0.5, 0.75]
    amount = T.decimal_number("order_amount").cast("double")
    return quantile_bounds(_orders(spark, data_dir), amount, probs, accuracy)


def quantile_bounds(df: DataFrame, value: Column, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability: (quantile, value), the value NULL when the
    column has no values at all."""
    cuts = df.agg(F.percentile_approx(value, probs, accuracy).alias("v"))
    values = F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("double") for _ in probs]))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), values.alias("value"))
    return cuts.select(F.explode(pairs).alias("q")).select(
        F.col("q.quantile").cast("double").alias("quantile"), F.col("q.value").cast("double").alias("value")
    )


def approx_distinct_orders_by_store(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct order ids per store id text (HyperLogLog++).

    A relative standard deviation of 1% puts a 10% error ten standard
    deviations away, so even across millions of stores no estimate strays
    that far; small counts are estimated by linear counting, nearly exactly.
    Each store's partial sketch is about 20 KB, merged map-side.
    """
    return _orders(spark, data_dir).groupBy("store_id").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders")
    )


def approx_heavy_stores(spark: SparkSession, data_dir: str, share: float = 0.05, slack: float = 0.01) -> DataFrame:
    """Stores holding at least `share` of all order rows.

    A one-pass frequent-items sketch with support `share - slack` proposes a
    short candidate list (at most 1/support ids); only the candidates are
    then counted exactly, so no aggregation over every store id is needed.
    """
    orders = _orders(spark, data_dir)
    support = share - slack
    candidates = orders.stat.freqItems(["store_id"], support).first()[0]
    candidates = [c for c in candidates if c is not None]
    # One pass counts every candidate and, in one more group, all other rows;
    # the result has at most one row per candidate plus one.
    group = F.when(F.col("store_id").isin(candidates), F.col("store_id"))
    counted = (
        orders.groupBy(F.col("store_id").isin(candidates).alias("candidate"), group.alias("store_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    total = sum(r["rows"] for r in counted)
    heavy = [
        (r["store_id"], r["rows"] / total) for r in counted if r["candidate"] and r["rows"] / total >= share
    ]
    return spark.createDataFrame(heavy, "store_id string, share double")


def ntile_amount(spark: SparkSession, data_dir: str, tiles: int = 4) -> DataFrame:
    """All order rows split by amount into four equal-count tiles."""
    rows = _orders(spark, data_dir).select("order_id", T.decimal_number("order_amount").cast("double").alias("order_amount"))
    tiled = global_ntile(rows, [F.col("order_amount").asc_nulls_first(), F.col("order_id").asc_nulls_first()], tiles)
    return tiled.select("order_id", "order_amount", "ntile")


NTILE_AMOUNT_SQL = f"""
SELECT order_id, CAST({duck.num('order_amount')} AS DOUBLE) AS order_amount,
       CAST(ntile(4) OVER (ORDER BY {duck.num('order_amount')} ASC NULLS FIRST, order_id ASC NULLS FIRST) AS INTEGER) AS ntile
FROM raw_orders
"""


def quartile_profile(spark: SparkSession, data_dir: str, tiles: int = 4) -> DataFrame:
    """Min, max, mean and order count of amount per quartile tile.

    Only distinct amounts with their counts are sorted.  Of rows with equal
    amounts, those without an order id come last.
    """
    amounts = _orders(spark, data_dir).groupBy(T.decimal_number("order_amount").alias("v"))
    index = RankIndex(amounts.agg(F.count(F.lit(1)).alias("n"), F.count("order_id").alias("named")))
    try:
        named = F.greatest(F.lit(0), F.least("high", F.col("start") + F.col("named")) - F.col("low"))
        rows = F.when(F.col("v").isNotNull(), F.col("high") - F.col("low"))
        found = index.tiles(tiles).groupBy("ntile").agg(
            F.min("v").cast("double"),
            F.max("v").cast("double"),
            F.sum(F.col("v").cast("double") * rows) / F.sum(rows),
            F.sum(named),
        ).collect()
    finally:
        index.close()
    return spark.createDataFrame(
        found, "ntile int, lower_bound double, upper_bound double, mean_amount double, orders long"
    )


QUARTILE_PROFILE_SQL = f"""
SELECT CAST(t AS INTEGER) AS ntile, CAST(min(a) AS DOUBLE) AS lower_bound, CAST(max(a) AS DOUBLE) AS upper_bound,
       CAST(avg(a) AS DOUBLE) AS mean_amount, count(order_id) AS orders
FROM (SELECT order_id, {duck.num('order_amount')} AS a,
             ntile(4) OVER (ORDER BY {duck.num('order_amount')} ASC NULLS FIRST) AS t FROM raw_orders)
GROUP BY t
"""


def iqr_trim(df: DataFrame, value: Column, k: float = 1.5) -> dict:
    """Trim values outside k interquartile ranges, repeatedly, until a round
    removes nothing.

    Each round's survivors are the original values inside the intersection
    of all fences so far, so every round asks the same rank index about one
    value range: one lookup for the quartiles and one aggregate for the range
    that they leave.  Lineage does not grow with the number of rounds.
    """
    index = RankIndex(value_counts(df, value))
    try:
        lo = hi = None
        rounds = 0
        factor = Decimal(str(k))
        n, first = index.total, 0
        while True:
            _, (q1, q3) = index.quantiles([0.25, 0.75], n, first)
            if n == 0:
                return {"rounds": rounds, "kept": 0, "lower_fence": None, "upper_fence": None, "max_kept": None}
            iqr = q3 - q1
            low_fence, high_fence = q1 - factor * iqr, q3 + factor * iqr
            new_lo = low_fence if lo is None else max(lo, low_fence)
            new_hi = high_fence if hi is None else min(hi, high_fence)
            kept, start, top = index.range_stats(new_lo, new_hi)
            if kept == n:
                return {"rounds": rounds, "kept": n, "lower_fence": low_fence, "upper_fence": high_fence, "max_kept": top}
            rounds += 1
            lo, hi, n, first = new_lo, new_hi, kept, start
    finally:
        index.close()


def iterative_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 1.5-IQR trimming of order amounts until nothing is removed."""
    r = iqr_trim(_orders(spark, data_dir), T.decimal_number("order_amount"))
    cells = [
        F.lit(r["rounds"]).cast("int").alias("rounds"),
        F.lit(r["kept"]).cast("bigint").alias("kept"),
    ] + [
        (F.lit(None) if r[c] is None else F.lit(str(r[c]))).cast("double").alias(c)
        for c in ("lower_fence", "upper_fence", "max_kept")
    ]
    return spark.range(1).select(*cells)
