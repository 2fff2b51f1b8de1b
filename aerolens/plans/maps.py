"""Air quality between the places that report it."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions.geo import EARTH_RADIUS_KM, distance_km, grid_cell, near_cells
from aerolens.plans.fallback import SCORED_PLACES_SQL, scored_places


def pollution_map(spark: SparkSession, base_dir: str, cell_degrees: float = 5.0, neighbours: int = 8) -> DataFrame:
    """An estimate of the air-quality score for every cell of a world grid and
    every sweep that has a score.

    A cell takes the mean of the ``neighbours`` nearest scores to its centre,
    weighted by the inverse square of their distance; scores at the very centre
    replace all others.
    """
    scored = scored_places(spark, base_dir).where(F.col("aqi").isNotNull()).checkpoint()
    columns = round(360 / cell_degrees)
    cell = F.explode(F.sequence(F.lit(0), F.lit(round(180 / cell_degrees) * columns - 1)))
    cells = scored.select("sweep_id").distinct().withColumn("cell", cell).select(
        "sweep_id",
        ((F.floor(F.col("cell") / columns) + 0.5) * cell_degrees - 90.0).alias("lat"),
        ((F.pmod("cell", F.lit(columns)) + 0.5) * cell_degrees - 180.0).alias("lon"),
    )
    # At first each cell looks at places in about its own area.
    near = nearest_scores(cells.checkpoint(), scored, neighbours, first_radius_km=55.0 * cell_degrees)
    here = F.col("distance_km") == 0
    weight = 1 / (F.col("distance_km") * F.col("distance_km"))
    spread = F.sum(F.when(~here, F.col("aqi") * weight)) / F.sum(F.when(~here, weight))
    return near.groupBy("sweep_id", "lat", "lon").agg(
        F.coalesce(F.avg(F.when(here, F.col("aqi"))), spread).alias("aqi"), F.min("distance_km").alias("nearest_km")
    )


def nearest_scores(cells: DataFrame, scored: DataFrame, k: int, first_radius_km: float) -> DataFrame:
    """The ``k`` rows of ``scored`` (sweep_id, location_id, lat, lon, aqi)
    nearest to each of ``cells`` (sweep_id, lat, lon), of equally near ones
    those with the smaller ``location_id``; all rows of a sweep that has fewer.

    Places are looked for within a radius, through a grid whose cells are as
    wide. A cell that finds fewer than ``k`` looks again within four times the
    radius, so wide searches are left to where places are few.
    """
    cell = ["sweep_id", "lat", "lon"]
    here, best = Window.partitionBy(*cell).orderBy("location_id"), Window.partitionBy(*cell).orderBy("distance_km", "location_id")
    # No more than k of one spot can be among the nearest.
    sources = scored.withColumn("place", F.row_number().over(here)).where(F.col("place") <= k).select(
        "sweep_id", "location_id", "aqi", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")
    ).checkpoint()
    found, left, radius = [], cells, first_radius_km
    everywhere = False
    while not everywhere:
        everywhere = radius > EARTH_RADIUS_KM
        radius = math.pi * EARTH_RADIUS_KM if everywhere else radius
        around = left.withColumn("cell", F.explode(near_cells("lat", "lon", radius)))
        near = around.join(sources.withColumn("cell", grid_cell("s_lat", "s_lon", radius)), ["sweep_id", "cell"])
        near = near.withColumn("distance_km", distance_km("lat", "lon", "s_lat", "s_lon"))
        if not everywhere:
            near = near.where(F.col("distance_km") <= radius)
        nearest = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
        enough = F.lit(everywhere) | (F.count(F.lit(1)).over(Window.partitionBy(*cell)) == k)
        found.append(nearest.withColumn("enough", enough).where("enough").select(*cell, "location_id", "distance_km", "aqi").checkpoint())
        left = left.join(found[-1], cell, "left_anti")
        radius *= 4
    return reduce(DataFrame.unionByName, found)


# The map from the distances of all places to all cells, in DuckDB SQL.
POLLUTION_MAP_SQL = f"""
WITH places AS (SELECT * FROM ({SCORED_PLACES_SQL}) WHERE aqi IS NOT NULL),
cells AS (SELECT r.i * 5 - 87.5 AS lat, c.i * 5 - 177.5 AS lon FROM range(36) r(i), range(72) c(i)),
pairs AS (
  SELECT sweep_id, cells.lat, cells.lon, location_id, aqi,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin((p.lat - radians(cells.lat)) / 2), 2)
           + cos(radians(cells.lat)) * cos(p.lat) * pow(sin((p.lon - radians(cells.lon)) / 2), 2)))) AS km
  FROM places p, cells),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY sweep_id, lat, lon ORDER BY km, location_id) <= 8)
SELECT sweep_id, lat, lon,
       coalesce(avg(aqi) FILTER (WHERE km = 0),
                sum(aqi / (km * km)) FILTER (WHERE km > 0) / sum(1 / (km * km)) FILTER (WHERE km > 0)) AS aqi,
       min(km) AS nearest_km
FROM near GROUP BY sweep_id, lat, lon
"""
