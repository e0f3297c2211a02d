"""Great-circle distances and nearest-site assignment.

The nearest site is found through cubes on the unit sphere.  A place meets
only the sites in its own cube and the 26 around it.  If the best of them is
nearer than a cube is wide, no site outside can be nearer still.  The other
places go on with wider cubes, until one cube holds the whole globe.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.files import checkpoint_root

EARTH_RADIUS_KM = 6371.0
#: Width of the first cubes as a share of the earth's radius (13 km), and the step to the next.
FIRST_CUBE, WIDENING = 0.002, 4
_CUBE, _PLACE = ["cube_x", "cube_y", "cube_z"], ["place_lat", "place_lon"]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def _in_cubes(df: DataFrame, lat: str, lon: str, width: float) -> DataFrame:
    """Add the numbers of the cube that each row lies in."""
    sides = degrees_to_unit_sphere(F.col(lat), F.col(lon))
    return df.withColumns({name: F.floor((side + 1) / width) for name, side in zip(_CUBE, sides)})


def _nearest_around(places: DataFrame, sites: DataFrame, width: float) -> DataFrame:
    """Each place with (km, site) of the nearest site in its cube and the
    cubes around, NULL if there is none.  Ties go to the smaller site id."""
    around = _in_cubes(places, *_PLACE, width)
    for side in _CUBE:
        around = around.withColumn(side, F.explode(F.array(*[F.col(side) + step for step in (-1, 0, 1)])))
    met = around.join(_in_cubes(sites, "site_lat", "site_lon", width), _CUBE, "left")
    km = haversine_km(F.col("place_lat"), F.col("place_lon"), F.col("site_lat"), F.col("site_lon"))
    best = F.min(F.when(F.col("site").isNotNull(), F.struct(km.alias("km"), "site")))
    return met.groupBy(*_PLACE).agg(best.alias("best"))


def nearest_site(
    points: DataFrame, sites: DataFrame, lat: str, lon: str, site_id: str, site_lat: str, site_lon: str
) -> DataFrame:
    """Append `site_id` and `distance_km` of the nearest site to each point.

    Both are NULL for points without coordinates and where no site has any.
    Each round's places are checkpointed to the session's shared folder.
    """
    checkpoint_root(points.sparkSession)
    located = sites.select(
        F.col(site_id).cast("bigint").alias("site"),
        F.col(site_lat).cast("double").alias("site_lat"),
        F.col(site_lon).cast("double").alias("site_lon"),
    ).dropna()
    here = [F.col(lat).cast("double"), F.col(lon).cast("double")]
    open_places = points.select(*[c.alias(n) for c, n in zip(here, _PLACE)]).dropna().distinct()
    found, width, more = [], FIRST_CUBE, True
    while more:
        judged = _nearest_around(open_places, located, width).checkpoint()
        if width >= 2:  # one cube holds the globe
            found.append(judged)
            break
        # A little less than a cube's width, so that rounding cannot hide a nearer site.
        reach = 2 * EARTH_RADIUS_KM * math.asin(width / 2) * (1 - 1e-6)
        settled = F.coalesce(F.col("best.km") < reach, F.lit(False))
        found.append(judged.where(settled))
        open_places = judged.where(~settled).select(*_PLACE)
        more = not open_places.isEmpty()
        width *= WIDENING
    nearest = reduce(DataFrame.unionByName, found)
    same_place = (here[0] == F.col("place_lat")) & (here[1] == F.col("place_lon"))
    return points.join(nearest, same_place, "left").select(
        *[points[c] for c in points.columns], F.col("best.site").alias(site_id), F.col("best.km").alias("distance_km")
    )


def degrees_to_unit_sphere(lat: Column, lon: Column) -> list[Column]:
    """3-D unit vector of a point, so Euclidean k-means respects the globe."""
    p, l = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def km_between(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Haversine distance of two points in plain Python, for small checks."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(a))
