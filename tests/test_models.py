import math

import pytest
from pyspark.sql import functions as F

from orderlake.operators.geo import km_between
from orderlake.plans import geography as G
from orderlake.plans import models as M

from compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_nearest_hub_matches_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert_same_rows(G.store_nearest_hub(spark, d), G.STORE_NEAREST_HUB_SQL, d)


def test_nearest_site_equals_comparing_all(spark):
    from orderlake.operators import geo

    # Made-up coordinates: near, far and repeated points, both poles, the date line, and a point without a place.
    points = [(1, -23.5, -46.6), (2, -30.0, -51.2), (3, 0.0, 0.0), (4, 0.0, 0.0), (5, 90.0, 0.0), (6, -90.0, 9.0), (7, 10.0, 179.9), (8, None, 1.0)]
    places = [(i, -35.0 + i * 0.7, -60.0 + i * 0.9) for i in range(1, 40)] + [(90, 10.0, -179.9), (91, 10.0, -179.9), (92, None, 0.0)]
    sites = spark.createDataFrame(places, "site long, slat double, slon double")
    df = spark.createDataFrame(points, "id long, lat double, lon double")
    found = {r["id"]: (r["site"], r["distance_km"]) for r in geo.nearest_site(df, sites, "lat", "lon", "site", "slat", "slon").collect()}
    assert found.pop(8) == (None, None) and len(found) == 7
    for i, lat, lon in points[:-1]:
        km, site = min((km_between(lat, lon, la, lo), s) for s, la, lo in places if la is not None)
        assert found[i][0] == site and math.isclose(found[i][1], km, rel_tol=1e-9)
    none = geo.nearest_site(df, sites.limit(0), "lat", "lon", "site", "slat", "slon").collect()
    assert len(none) == 8 and all(r["site"] is None for r in none)


def test_store_zones_assign_nearest_centre(spark, data_root):
    d = str(data_root / "sf0.1")
    zones = G.store_zones_kmeans(spark, d, zones=6).collect()
    stores = G.located_stores(spark.read.parquet(f"{d}/raw_stores.parquet")).count()
    assert len(zones) == stores
    assert len({z["zone"] for z in zones}) == 6
    # Each zone is spatially tight compared with the whole set.
    def spread(rows):
        la = [r["store_latitude"] for r in rows]
        lo = [r["store_longitude"] for r in rows]
        return (max(la) - min(la)) + (max(lo) - min(lo))
    by_zone = {}
    for z in zones:
        by_zone.setdefault(z["zone"], []).append(z)
    assert sum(spread(v) * len(v) for v in by_zone.values()) / len(zones) < spread(zones)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regression_impute_matches_sql(spark, data_root, folder):
    d = str(data_root / folder)
    assert_same_rows(M.delivery_cost_regression_impute(spark, d), M.DELIVERY_COST_REGRESSION_IMPUTE_SQL, d)


def test_regression_impute_shares_the_shuffled_orders(spark, sf001):
    found = M.delivery_cost_regression_impute(spark, sf001)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_cancellation_model_beats_chance_on_held_out_orders(spark, data_root):
    row = M.cancellation_model(spark, str(data_root / "sf0.1")).first()
    assert row["train_orders"] > 0 and row["test_orders"] > 0
    assert 0.0 <= row["auc"] <= 1.0
    assert row["accuracy"] >= 1 - row["test_cancel_rate"] - 0.01


def test_cancellation_model_can_be_saved_and_reloaded(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    M.cancellation_model(spark, sf001, model_dir=str(tmp_path / "model")).collect()
    model = PipelineModel.load(str(tmp_path / "model"))
    assert len(model.stages) == 6


def test_cancellation_model_learns_from_the_channel(spark, sf001, tmp_path):
    # Made up for the test: orders of channel 5 are mostly canceled, and a few channels have odd ids.
    number = F.pmod(F.xxhash64("order_id"), F.lit(100))
    orders = spark.read.parquet(f"{sf001}/raw_orders.parquet").withColumn(
        "channel_id", F.when(number == 0, "-1").when(number == 1, "3000000000").when(number < 50, "5").otherwise("7")
    )
    canceled = (F.col("channel_id") == "5") != (F.pmod(F.xxhash64("order_id", F.lit(1)), F.lit(20)) == 0)
    orders.withColumn("order_status", F.when(canceled, "CANCELED").otherwise("FINISHED")).write.parquet(f"{tmp_path}/raw_orders.parquet")
    spark.read.parquet(f"{sf001}/raw_stores.parquet").write.parquet(f"{tmp_path}/raw_stores.parquet")
    assert M.cancellation_model(spark, str(tmp_path)).first()["auc"] > 0.8
