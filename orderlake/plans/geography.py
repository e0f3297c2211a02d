"""Store locations: nearest distribution hub and delivery zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.geo import degrees_to_unit_sphere, nearest_site
from orderlake.plans import duck
from orderlake.sources.files import read_table


def located_stores(stores: DataFrame) -> DataFrame:
    """Distinct (integer store_id, latitude, longitude) with all three present."""
    return (
        stores.select(
            T.whole_number("store_id").alias("store_id"),
            T.double_number("store_latitude").alias("store_latitude"),
            T.double_number("store_longitude").alias("store_longitude"),
        )
        .dropna()
        .distinct()
    )


def store_nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located store's nearest hub by great-circle distance."""
    stores = located_stores(read_table(spark, data_dir, "raw_stores"))
    hubs = read_table(spark, data_dir, "hubs")
    return nearest_site(stores, hubs, "store_latitude", "store_longitude", "hub_id", "hub_latitude", "hub_longitude")


STORE_NEAREST_HUB_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM (SELECT {duck.whole('store_id')} AS store_id,
             CAST({duck.num('store_latitude')} AS DOUBLE) AS store_latitude,
             CAST({duck.num('store_longitude')} AS DOUBLE) AS store_longitude FROM raw_stores)
           WHERE store_id IS NOT NULL AND store_latitude IS NOT NULL AND store_longitude IS NOT NULL),
d AS (SELECT s.*, h.hub_id,
        2 * 6371.0 * asin(sqrt(pow(sin((radians(h.hub_latitude) - radians(s.store_latitude)) / 2), 2)
          + cos(radians(s.store_latitude)) * cos(radians(h.hub_latitude))
          * pow(sin((radians(h.hub_longitude) - radians(s.store_longitude)) / 2), 2))) AS distance_km
      FROM s, hubs h)
SELECT store_id, store_latitude, store_longitude, hub_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, store_latitude, store_longitude ORDER BY distance_km, hub_id) AS rn FROM d)
WHERE rn = 1
"""


def store_zones(stores: DataFrame, zones: int = 8, seed: int = 11) -> DataFrame:
    """Cluster located stores into `zones` delivery zones with k-means.

    Coordinates are mapped to unit vectors on the sphere first, so distances
    follow the globe rather than raw degrees.  Training and assignment are
    distributed Spark ML jobs.
    """
    xyz = degrees_to_unit_sphere(F.col("store_latitude"), F.col("store_longitude"))
    points = stores.select("*", *[c.alias(n) for c, n in zip(xyz, ("x", "y", "z"))])
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    k = min(zones, features.select("x", "y", "z").distinct().count())
    if k < 2:  # k-means needs two places; one place is one zone
        return stores.select("store_id", "store_latitude", "store_longitude", F.lit(0).alias("zone"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(features)
    return model.transform(features).select(
        "store_id", "store_latitude", "store_longitude", F.col("zone").cast("int").alias("zone")
    )


def store_zones_kmeans(spark: SparkSession, data_dir: str, zones: int = 8) -> DataFrame:
    """Group located stores into delivery zones by their coordinates."""
    return store_zones(located_stores(read_table(spark, data_dir, "raw_stores")), zones)
