"""Delivery time estimates: planted effects are found, and held-out error stays near that of the median or below."""

import pytest
from pyspark.sql import functions as F

from orderlake.plans.delivery_time import KNOWN, delivery_time_model, predicted_minutes


def test_finds_planted_effects(spark):
    # Made-up orders: store 2 takes 30 minutes longer, hour 20 takes 10 longer; one order lasts absurdly long.
    rows = spark.range(4000).select(
        F.col("id"), (F.col("id") % 2 + 1).alias("store_id"), F.when(F.col("id") % 3 == 0, 20).otherwise(9).cast("long").alias("hour"),
        *[F.lit(1).cast("long").alias(c) for c in KNOWN if c not in ("store_id", "hour")],
    ).withColumn("minutes", F.expr("40D + IF(store_id = 2, 30, 0) + IF(hour = 20, 10, 0) + IF(id = 5, 1e9, 0)"))
    new = spark.createDataFrame([(-1, 99, 9, 1, 1, 1, 1, 1, 40.0)], "id long, store_id long, hour long, weekday long, channel_id long, amount_band long, fee_band long, hub_id long, minutes double")
    found = predicted_minutes(rows.unionByName(new), "id >= 0")
    assert found.where("id BETWEEN 100 AND 200").agg(F.max(F.abs(F.col("minutes") - F.col("predicted_minutes")))).first()[0] < 6
    assert 30 < found.where("id = -1").first().predicted_minutes < 80


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_held_out_month(spark, data_root, tables):
    found = delivery_time_model(spark, str(data_root / tables)).toPandas()
    assert len(found) > 100 and found.order_id.is_unique and (found.predicted_minutes >= 0).all()
    error = (found.actual_minutes - found.predicted_minutes).abs().mean()
    assert error <= 1.1 * (found.actual_minutes - found.actual_minutes.median()).abs().mean()
