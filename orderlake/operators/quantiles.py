"""Exact order statistics and equal-count tiles without a single-task sort.

Spark's exact `percentile`/`median` aggregate merges every distinct value
into one task, and an unpartitioned `ntile` window moves every row into one
partition.  Both stop scaling long before the data does.  The operators here
keep the work distributed:

* `RankIndex` first reduces the column to (value, count) pairs, a map-side
  combined aggregation.  It buckets those pairs by approximate quantile
  bounds and orders values only inside each bucket, adding the bucket's
  offset from a one-row-per-bucket table.  No task ever sees more than one
  bucket, and a value repeated by a third of all rows is still one pair.

* `global_ntile` range-partitions rows on the sort key plus a random
  tie-breaker, so even one hot key spreads over many tasks.  Each row's
  position inside its partition comes from the sorted order; partition
  sizes give the offsets, and the tile follows arithmetically from the
  global position.  The positioned rows are checkpointed once so that the
  sizes and the positions come from the same partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.files import checkpoint_root

POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def value_counts(df: DataFrame, value: Column) -> DataFrame:
    """(v, n): each distinct non-NULL value and how many rows hold it."""
    return df.select(value.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))


def _bucketed(counts: DataFrame) -> DataFrame:
    """Attach a bucket number that orders buckets like their values.  There
    are as many buckets as the session has shuffle partitions."""
    buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / buckets for i in range(1, buckets)]
    error = min(0.001, 0.1 / buckets)
    splits = sorted(set(counts.withColumn("x", F.col("v").cast("double")).approxQuantile("x", probs, error)))
    # Bucket = number of split points at or below the value; splits are few
    # (one per bucket) and shipped inside the expression.
    arr = F.array(*[F.lit(float(s)) for s in splits]).cast("array<double>")
    bucket = F.size(F.filter(arr, lambda s: s <= F.col("v").cast("double")))
    return counts.withColumn("b", bucket)


class RankIndex:
    """Sorted (value, count) pairs with each value's first 0-based position.

    Built once from `value_counts`: buckets come from approximate quantiles,
    positions inside a bucket come from a running sum over that bucket only,
    and the bucket's offset is added from a table with one row per bucket.
    The index is kept (persisted) until `close`, so every later question --
    the value at a rank, or how many values fall in a range -- is a single
    filter or aggregate over it.  A NULL value comes first; further columns of
    the pairs stay.
    """

    def __init__(self, counts: DataFrame):
        spark = counts.sparkSession
        # Keep the pairs while the index is built, so the input is read once.
        counts = counts.persist()
        self.total = counts.agg(F.sum("n")).first()[0] or 0
        bucketed = _bucketed(counts)
        w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = bucketed.withColumn("start", F.sum("n").over(w) - F.col("n"))
        sizes = bucketed.groupBy("b").agg(F.sum("n").alias("size")).orderBy("b").collect()
        offsets, start = [], 0
        for row in sizes:
            offsets.append((row["b"], start))
            start += row["size"]
        # One row per bucket: bounded by the bucket count.
        offset_df = spark.createDataFrame(offsets, "b int, offset long")
        indexed = local.join(F.broadcast(offset_df), "b").select(
            *counts.columns, (F.col("start") + F.col("offset")).alias("start")
        )
        self.index = indexed.persist()
        self.index.count()
        counts.unpersist()

    def values_at(self, ranks: list[int]) -> dict[int, object]:
        """The value at each 0-based rank; None outside the data."""
        wanted = sorted({r for r in ranks if 0 <= r < self.total})
        out: dict[int, object] = {r: None for r in ranks}
        if not wanted:
            return out
        cond = None
        for r in wanted:
            hit = (F.col("start") <= F.lit(r)) & (F.lit(r) < F.col("start") + F.col("n"))
            cond = hit if cond is None else cond | hit
        rows = self.index.where(cond).select("v", "start", "n").collect()
        for r in wanted:
            for row in rows:
                if row["start"] <= r < row["start"] + row["n"]:
                    out[r] = row["v"]
        return out

    def range_stats(self, low, high) -> tuple[int, int, object]:
        """(count, first rank, largest value) of the values in [low, high]."""
        inside = self.index
        if low is not None:
            inside = inside.where((F.col("v") >= F.lit(low)) & (F.col("v") <= F.lit(high)))
        row = inside.agg(F.sum("n").alias("n"), F.min("start").alias("first"), F.max("v").alias("top")).first()
        return row["n"] or 0, row["first"] or 0, row["top"]

    def quantiles(self, probs: list[float], n: int | None = None, first: int = 0) -> tuple[int, list[Decimal | None]]:
        """Exact quantiles of the `n` values from rank `first` on (of all by
        default) at 0-based position p*(n-1), interpolating between neighbours."""
        n = self.total if n is None else n
        if n == 0:
            return 0, [None for _ in probs]
        positions = [Decimal(str(p)) * (n - 1) for p in probs]
        ranks = set()
        for h in positions:
            ranks.update({first + int(h), first + min(int(h) + 1, n - 1)})
        values = self.values_at(sorted(ranks))
        out = []
        for h in positions:
            lo = int(h)
            a = Decimal(values[first + lo])
            b = Decimal(values[first + min(lo + 1, n - 1)])
            out.append(a + (h - lo) * (b - a))
        return n, out

    def tiles(self, tiles: int) -> DataFrame:
        """The pairs with `ntile`, of equal-count tiles, and the places `low` to
        `high` (exclusive) that they take in it.  Pairs across an edge come
        once for each tile."""
        size, larger = divmod(self.total, tiles)
        edges = [t * size + min(t, larger) for t in range(tiles + 1)]
        end = F.col("start") + F.col("n")
        places = [
            F.struct(F.lit(t + 1).alias("ntile"), F.greatest("start", F.lit(a)).alias("low"), F.least(end, F.lit(b)).alias("high"))
            for t, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
        return self.index.select("*", F.inline(F.array(*places))).where("low < high")

    def close(self) -> None:
        """Release the kept index."""
        self.index.unpersist()


def interpolated_quantiles(counts: DataFrame, probs: list[float]) -> tuple[int, list[Decimal | None]]:
    """Exact quantiles at 0-based position p*(n-1), interpolating linearly
    between neighbours, as exact decimals.  Returns (n, quantiles)."""
    index = RankIndex(counts)
    try:
        return index.quantiles(probs)
    finally:
        index.close()


def exact_median(df: DataFrame, value: Column) -> Decimal | None:
    """Exact median of the non-NULL values: the middle value, or the mean of
    the two middle values for an even count."""
    return interpolated_quantiles(value_counts(df, value), [0.5])[1][0]


def _tile(position: Column, total: int, tiles: int) -> Column:
    """Tile of a 1-based position when `total` rows split into `tiles`
    equal-count tiles and the first `total % tiles` tiles take one more."""
    q, r = divmod(total, tiles)
    big = r * (q + 1)
    small = F.floor((position - 1 - r) / F.lit(q)) + 1 if q > 0 else F.lit(None)
    return F.when(position <= big, F.floor((position - 1) / F.lit(q + 1)) + 1).otherwise(small).cast("int")


def _range_partitions(df: DataFrame) -> int:
    """Range partitions for ordering `df`: as many as its input splits, so a
    partition holds about one split's rows, and at least the session's
    shuffle partition count."""
    try:
        floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        floor = 200
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access
        splits = 0
    return max(floor, splits, 1)


def global_ntile(df: DataFrame, order: list[Column], tiles: int, partitions: int | None = None, seed: int = 7) -> DataFrame:
    """Append `ntile`: rows sorted by `order` split into `tiles` equal-count tiles.

    Rows equal in every sort key are interchangeable.  The result is
    checkpointed to the session's shared checkpoint folder.
    """
    if tiles < 1:
        raise ValueError("tiles must be at least 1")
    spark = df.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = _range_partitions(df)
    salted = df.withColumn("__salt", F.rand(seed))
    keys = order + [F.col("__salt")]
    positioned = (
        salted.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__id"), POSITION_BITS)
    sizes = positioned.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size")).orderBy("__part").collect()
    offsets, start = [], 0
    for row in sizes:
        offsets.append((row["__part"], start))
        start += row["__size"]
    total = start
    # One row per partition: its size is bounded by the partition count.
    offset_df = spark.createDataFrame(offsets, "__part long, __offset long")
    local = F.col("__id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    with_pos = positioned.join(F.broadcast(offset_df), part == F.col("__part")).withColumn(
        "__pos", F.col("__offset") + local + 1
    )
    return with_pos.withColumn("ntile", _tile(F.col("__pos"), total, tiles)).drop(
        "__salt", "__id", "__part", "__offset", "__pos"
    )


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, per_mille: dict[str, int], cell: int = 4096) -> DataFrame:
    """Exact quantiles of the whole-number column `value` in every group at once.

    One row per group with its `rows` and a DOUBLE for each name in
    `per_mille`, read at 0-based position p*(n-1), linearly between neighbours.
    Equal values count as one pair.  Each group is split into cells of `cell`
    neighbouring values; sizes of cells tell where a wanted position lies, and
    only those cells are put in order, each by itself.  So a group of any size
    spreads over many tasks, and no task orders more than `cell` values.
    """
    pairs = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    pairs = pairs.withColumn("__cell", F.floor(F.col("__v") / F.lit(cell)))
    in_group = Window.partitionBy(*keys)
    running = in_group.orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = pairs.groupBy(*keys, "__cell").agg(F.sum("__n").alias("__size")).withColumns(
        {"__first": F.coalesce(F.sum("__size").over(running), F.lit(0)), "rows": F.sum("__size").over(in_group)}
    )
    below = {name: F.floor((F.col("rows") - 1) * p / 1000) for name, p in per_mille.items()}
    ranks = [r for low in below.values() for r in (low, F.least(low + 1, F.col("rows") - 1))]
    cells = cells.withColumn("__ranks", F.filter(F.array(*ranks), lambda r: (r >= F.col("__first")) & (r < F.col("__first") + F.col("__size")))).where(F.size("__ranks") > 0)
    in_cell = Window.partitionBy(*keys, "__cell").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in (*keys, "__cell")]
    placed = pairs.alias("p").join(cells.alias("c"), same).select("p.*", "c.__first", "c.rows").withColumn(
        "__at", F.col("__first") + F.coalesce(F.sum("__n").over(in_cell), F.lit(0))
    )
    holds = lambda rank: (F.col("__at") <= rank) & (rank < F.col("__at") + F.col("__n"))
    at = lambda rank: F.max(F.when(holds(rank), F.col("__v")))
    found = placed.groupBy(*keys, "rows").agg(
        *[c for name, low in below.items() for c in (at(low).alias(f"__{name}_low"), at(F.least(low + 1, F.col("rows") - 1)).alias(f"__{name}_high"))]
    )
    part = {name: ((F.col("rows") - 1) * p % 1000) / 1000 for name, p in per_mille.items()}
    return found.select(*keys, "rows", *[
        (F.col(f"__{name}_low") + part[name] * (F.col(f"__{name}_high") - F.col(f"__{name}_low"))).cast("double").alias(name) for name in per_mille
    ])
