"""Replacing and merging tables never loses rows, whatever changes."""

import pytest
from orderlake.functions import text as T
from orderlake.plans.cleaning import TYPED_ORDER_COLUMNS, conform_orders
from orderlake.plans.geography import store_zones
from orderlake.sources.catalog import append_table, create_keyed_table, merge_by_key, merge_into_buckets, table_location, write_split, write_table
from pyspark.sql import functions as F


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_table_is_rewritten_from_itself_with_a_new_column(spark):
    write_table(spark.range(5), "writes.widened")
    found = write_table(spark.table("writes.widened").withColumn("twice", F.col("id") * 2), "writes.widened")
    assert _rows(found) == [(i, 2 * i) for i in range(5)]
    assert spark.catalog.getTable("writes.widened").tableType == "MANAGED"


def test_a_partitioned_table_is_rewritten_from_itself(spark):
    start = spark.range(6).select("id", F.when(F.col("id") > 0, F.col("id") % 2).alias("side"))
    write_table(start, "writes.sides", partition_by=["side"])
    for _ in range(2):
        found = write_table(spark.table("writes.sides").where("id <> 3"), "writes.sides", partition_by=["side"])
    assert {tuple(r) for r in found.collect()} == {(0, None), (1, 1), (2, 0), (4, 0), (5, 1)}


def test_another_format_replaces_the_table(spark):
    write_table(spark.range(3), "writes.formats")
    assert _rows(write_table(spark.range(4), "writes.formats", "orc")) == [(i,) for i in range(4)]
    assert _rows(append_table(spark.range(4, 5), "writes.formats", "orc")) == [(i,) for i in range(5)]


def test_merging_into_a_partitioned_table_keeps_the_merged_rows(spark):
    write_table(spark.range(4).withColumn("side", F.col("id") % 2).withColumn("v", F.lit("old")), "writes.merged", partition_by=["side"])
    updates = spark.createDataFrame([(3, 1, "new"), (9, 7, "new")], "id long, side long, v string")
    for _ in range(2):
        found = merge_by_key(updates, "writes.merged", "id").select("id", "side", "v")
    assert _rows(found) == [(0, 0, "old"), (1, 1, "old"), (2, 0, "old"), (3, 1, "new"), (9, 7, "new")]


def test_a_failed_write_leaves_the_old_rows(spark):
    write_table(spark.range(3), "writes.kept")
    place = table_location(spark, "writes.kept")
    broken = spark.range(2).select("id", F.raise_error(F.lit("made up for the test")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made up for the test"):
        write_table(broken, "writes.kept")
    assert _rows(spark.table("writes.kept")) == [(0,), (1,), (2,)] and table_location(spark, "writes.kept") == place


def test_a_keyed_table_has_its_keys_from_the_start(spark):
    rows = spark.range(40).withColumn("v", F.lit(1))
    for _ in range(2):
        create_keyed_table(rows, "writes.keyed", ["id"])
    assert _rows(merge_into_buckets(spark.createDataFrame([(3, 2)], "id long, v int"), "writes.keyed").where("v = 2")) == [(3, 2)]
    assert spark.table("writes.keyed").count() == 40


def test_numbers_beyond_the_money_type_are_null(spark):
    row = spark.createDataFrame([("12345678901234567", "R$ 12.345.678.901.234.567,00")], "m string, c string")
    assert tuple(row.select(T.money("m"), T.currency("c")).first()) == (None, None)


def test_one_store_is_one_zone(spark):
    one = spark.createDataFrame([(1, -23.5, -46.6)], "store_id long, store_latitude double, store_longitude double")
    assert [r.zone for r in store_zones(one).collect()] == [0]


def test_one_pass_fills_two_tables(spark):
    names, columns = ("silver.split_good", "silver.split_bad"), (["a"], ["b", "a + 1 AS c"])
    for rows in ([(1, "x", False), (2, "y", True), (2, "y", True)], [(3, "z", False)], [(4, "w", True)], []):
        df = spark.createDataFrame(rows, "a int, b string, bad boolean")
        good, bad = write_split(df, "bad", names, columns)
        assert [tuple(r) for r in good.collect()] == [(a,) for a, _, flag in rows if not flag]
        assert [tuple(r) for r in bad.collect()] == [(b, a + 1) for a, b, flag in rows if flag]
        assert spark.table(names[0]).count() == len([r for r in rows if not r[2]])


def test_conforming_reads_the_raw_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(str(i), "7", "1", "done", "x" if i == 3 else "5", None, None, None, None, None) for i in range(9)], ", ".join(f"{c} string" for c in TYPED_ORDER_COLUMNS))
    typed = conform_orders(rows.mapInArrow(count, rows.schema), "silver.once_typed", "silver.once_failed")
    assert (typed.count(), seen.value) == (8, 9)
    failed = spark.table("silver.once_failed").collect()
    assert [(r.order_id, r.order_amount, r.failed_columns) for r in failed] == [("3", "x", ["order_amount"])]
