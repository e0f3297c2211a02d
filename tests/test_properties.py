"""Properties that must hold for any input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.dedup import keep_one_order
from orderlake.operators.quantiles import global_ntile
from orderlake.plans.imputation import impute_cost
from orderlake.plans.revenue import daily_store_revenue

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up order rows drawn from small domains so repeats and ties are common.
order_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "3", "4", None]),
        st.sampled_from(["10", "11", " 10 "]),
        st.sampled_from(["FINISHED", "CANCELED", " canceled ", None]),
        st.sampled_from(["5.5", "12", "n/a", "", None, "9999.99", "10000", "-3.40"]),
        st.sampled_from(["1.00", None, "2.5", "x"]),
        st.sampled_from(["3/5/2022 1:00:00 PM", "2/30/2022 1:00:00 PM", None, "12/31/2022 11:59:59 PM"]),
    ),
    min_size=0,
    max_size=40,
)
SCHEMA = "order_id string, store_id string, order_status string, order_amount string, order_delivery_cost string, order_moment_created string"


@SETTINGS
@given(rows=order_rows, tiles=st.integers(1, 6))
def test_distributed_ntile_equals_window_ntile(spark, rows, tiles):
    df = spark.createDataFrame(rows, SCHEMA).select("order_id", F.col("order_amount").try_cast("double").alias("a"))
    order = [F.col("a").asc_nulls_first(), F.col("order_id").asc_nulls_first()]
    ours = [(r["order_id"], r["a"], r["ntile"]) for r in global_ntile(df.repartition(3), order, tiles).collect()]
    theirs = [
        (r["order_id"], r["a"], r["t"]) for r in df.withColumn("t", F.ntile(tiles).over(Window.orderBy(*order))).collect()
    ]
    key = lambda x: (x[0] is not None, x[0] or "", x[1] is not None, x[1] or 0.0, x[2])
    assert sorted(ours, key=key) == sorted(theirs, key=key)


@SETTINGS
@given(rows=order_rows)
def test_keyed_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = keep_one_order(df)
    assert sorted(map(tuple, keep_one_order(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    assert once.count() == df.select("order_id").distinct().count()


@SETTINGS
@given(rows=order_rows)
def test_flagship_ignores_resent_rows_and_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    stores = spark.createDataFrame([("10", "A"), ("11", "B"), ("10", "C")], "store_id string, store_name string")
    base = sorted(map(tuple, daily_store_revenue(df, stores).collect()), key=str)
    again = sorted(map(tuple, daily_store_revenue(df.unionByName(df).repartition(4), stores).collect()), key=str)
    assert base == again


@SETTINGS
@given(rows=order_rows, how=st.sampled_from(["mean", "median", "mode"]), guarded=st.booleans())
def test_imputation_leaves_present_costs_alone(spark, rows, how, guarded):
    from orderlake.functions.text import money

    df = spark.createDataFrame(rows, SCHEMA)
    before = [r[0] for r in df.select(money("order_delivery_cost")).collect()]
    after = [r["order_delivery_cost"] for r in impute_cost(df, how, guarded=guarded).collect()]
    assert len(before) == len(after)
    for b, a in zip(before, after):
        if b is not None:
            assert a == b
