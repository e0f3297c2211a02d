import pytest


def test_write_table_may_read_its_own_table(spark):
    from orderlake.sources.catalog import merge_by_key, write_table

    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "bronze.kv")
    write_table(spark.table("bronze.kv").selectExpr("k", "upper(v) AS v"), "bronze.kv")
    merged = merge_by_key(spark.createDataFrame([(2, "z"), (3, "c")], "k int, v string"), "bronze.kv", "k")
    assert sorted(map(tuple, merged.collect())) == [(1, "A"), (2, "z"), (3, "c")]
    again = merge_by_key(spark.createDataFrame([(2, "z"), (3, "c")], "k int, v string"), "bronze.kv", "k")
    assert sorted(map(tuple, again.collect())) == [(1, "A"), (2, "z"), (3, "c")]


def test_bucketed_merge_rewrites_only_touched_buckets(spark):
    from orderlake.sources.catalog import BUCKET_COLUMN, create_keyed_table, merge_into_buckets

    rows = [(str(i), f"v{i}") for i in range(40)] + [(None, "none")]
    create_keyed_table(spark.createDataFrame(rows, "k string, v string"), "silver.keyed_kv", ["k"], buckets=8)

    def locations():
        parts = spark.sql("SHOW PARTITIONS silver.keyed_kv").collect()
        return {
            p[0]: spark.sql(f"DESCRIBE FORMATTED silver.keyed_kv PARTITION ({p[0]})")
            .where("col_name = 'Location'").first()[1]
            for p in parts
        }

    before = locations()
    # Made-up changes: one existing key, the NULL key and a new key.
    changes = spark.createDataFrame([("3", "new3"), (None, "new-none"), ("99", "v99")], "k string, v string")
    merged = merge_into_buckets(changes, "silver.keyed_kv")
    expected = {r[0]: r[1] for r in rows}
    expected.update({"3": "new3", None: "new-none", "99": "v99"})
    assert {r["k"]: r["v"] for r in merged.collect()} == expected and merged.count() == len(expected)
    touched = {
        r[0] for r in changes.selectExpr(f"pmod(xxhash64(k), 8) AS b").collect()
    }
    after = locations()
    for part, loc in before.items():
        b = int(part.split("=")[1])
        assert (after[part] != loc) == (b in touched)
    again = merge_into_buckets(changes, "silver.keyed_kv")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    assert BUCKET_COLUMN not in merged.columns


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from orderlake.__main__ import main

    out = tmp_path / "describe"
    main(["plans.profiles.describe_orders", sf001, "--out", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert sorted(r["column_name"] for r in rows) == ["order_amount", "order_delivery_cost", "order_delivery_fee"]


def test_bucketed_merge_adds_missing_buckets(spark):
    from orderlake.sources.catalog import create_keyed_table, merge_into_buckets

    # Made-up rows: one key to start, so most buckets have no partition yet.
    create_keyed_table(spark.createDataFrame([("a", 1)], "k string, v int"), "silver.keyed_sparse", ["k"], buckets=16)
    assert spark.sql("SHOW PARTITIONS silver.keyed_sparse").count() == 1
    changes = spark.createDataFrame([(str(i), i) for i in range(30)], "k string, v int")
    merged = merge_into_buckets(changes, "silver.keyed_sparse")
    assert sorted(map(tuple, merged.collect())) == sorted([("a", 1)] + [(str(i), i) for i in range(30)])
    assert spark.sql("SHOW PARTITIONS silver.keyed_sparse").count() > 1


def test_write_table_stays_managed_through_replacements(spark):
    from orderlake.sources.catalog import table_location, write_table

    # Made-up rows written three times with the same columns.
    locations = []
    for i in range(3):
        write_table(spark.createDataFrame([(i, "x")], "id long, v string"), "bronze.managed_kv")
        assert spark.catalog.getTable("bronze.managed_kv").tableType == "MANAGED"
        locations.append(table_location(spark, "bronze.managed_kv"))
        assert [tuple(r) for r in spark.table("bronze.managed_kv").collect()] == [(i, "x")]
    assert len(set(locations)) == 3


def test_append_widening_fills_columns_the_batch_lacks(spark):
    from orderlake.sources.catalog import append_widening, write_table

    # Made-up rows: the batch brings a new column but lacks an existing one.
    write_table(spark.createDataFrame([(1, "a", 10.0)], "id long, name string, score double"), "silver_t.partial")
    out = append_widening(spark.createDataFrame([("b", 2, "new")], "name string, id long, tag string"), "silver_t.partial")
    assert out.columns == ["id", "name", "score", "tag"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a", 10.0, None), (2, "b", None, "new")]
