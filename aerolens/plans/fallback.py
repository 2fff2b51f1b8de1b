"""Air-quality scores for places whose own lookup gave none."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.aqi import aqi_score, sql_aqi_score
from aerolens.functions.geo import EARTH_RADIUS_KM, distance_km, grid_cell, near_cells
from aerolens.functions.payload import Doc
from aerolens.operators.plan import fence, with_json
from aerolens.operators.summarize import SCORED
from aerolens.plans.collect import latest_responses
from aerolens.sources.catalog import read_catalog
from aerolens.sources.tables import read_table


def air_fallback_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each place without a score in a sweep, the score of the nearest
    place that has one, so that maps show no holes.

    Places need a catalog row with coordinates on the globe. Where nobody in
    the sweep has a score, source, distance and score are NULL.
    """
    places = scored_places(spark, base_dir).checkpoint()
    holes = places.where(F.col("aqi").isNull()).drop("aqi")
    sources = nearest_sources(holes, places.where(F.col("aqi").isNotNull()))
    return holes.join(sources, ["sweep_id", "lat", "lon"], "left").select(
        "sweep_id", "location_id", "source_location_id", "distance_km", "aqi"
    )


def scored_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place that a sweep asked about and whose coordinates lie on the
    globe, with the score of its latest air reply, or NULL."""
    catalog = read_catalog(spark, base_dir).select(
        "location_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    ).where(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))
    air = read_table(spark, base_dir, "air_responses")
    asked = read_table(spark, base_dir, "weather_responses").select("sweep_id", "location_id").unionByName(
        air.select("sweep_id", "location_id")
    ).distinct()
    replies = with_json(latest_responses(air).where(F.col("status") == 200), "body")
    doc = Doc(F.col("doc"), F.col("body"))
    inputs = fence(replies.select(
        "sweep_id", "location_id", *[doc.number(f"$.list[0].components.{p}").alias(p) for p in SCORED]
    ))
    scores = inputs.select("sweep_id", "location_id", aqi_score(*[F.col(p) for p in SCORED]).alias("aqi"))
    return asked.join(catalog, "location_id").join(scores, ["sweep_id", "location_id"], "left")


def nearest_sources(holes: DataFrame, scored: DataFrame, first_radius_km: float = 100.0) -> DataFrame:
    """The nearest row of ``scored`` for each ``sweep_id``, ``lat`` and ``lon``
    of ``holes``, of equally near ones that with the smallest ``location_id``.

    Sources are looked for within a radius, through a grid whose cells are as
    wide. What finds none looks again within twice the radius, up to half way
    round the globe, so far searches are left to places with few sources near.
    """
    here = F.min_by(F.struct("location_id", "aqi"), "location_id").alias("source")
    sources = scored.groupBy("sweep_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")).agg(here).checkpoint()
    left = holes.select("sweep_id", "lat", "lon").distinct().join(
        sources.select("sweep_id").distinct(), "sweep_id", "left_semi"
    ).checkpoint()
    found = []
    radius = first_radius_km
    while not left.isEmpty():
        cells = sources.withColumn("cell", grid_cell("s_lat", "s_lon", radius))
        near = left.withColumn("cell", F.explode(near_cells("lat", "lon", radius))).join(cells, ["sweep_id", "cell"])
        near = near.withColumn("distance_km", distance_km("lat", "lon", "s_lat", "s_lon"))
        if radius < math.pi * EARTH_RADIUS_KM:
            near = near.where(F.col("distance_km") <= radius)
        nearest = near.groupBy("sweep_id", "lat", "lon").agg(
            F.min(F.struct("distance_km", "source.location_id", "source.aqi")).alias("nearest")
        ).checkpoint()
        found.append(nearest)
        left = left.join(nearest, ["sweep_id", "lat", "lon"], "left_anti").checkpoint()
        radius *= 2
    rows = found[0] if found else left.withColumn(
        "nearest", F.lit(None).cast("struct<distance_km: double, location_id: bigint, aqi: double>")
    )
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.select(
        "sweep_id", "lat", "lon", F.col("nearest.location_id").alias("source_location_id"),
        "nearest.distance_km", "nearest.aqi",
    )


def _sql_number(pollutant: str) -> str:
    path = f"'$.list[0].components.{pollutant}'"
    return (
        f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string(body, {path}) AS DOUBLE) END AS {pollutant}"
    )


# The score of every place in every sweep that asked about it, with coordinates in radians, in DuckDB SQL.
SCORED_PLACES_SQL = f"""
WITH latest AS (
  SELECT sweep_id, location_id, status, body FROM air_responses
  QUALIFY row_number() OVER (PARTITION BY sweep_id, location_id ORDER BY requested_at DESC, response_id DESC) = 1),
inputs AS (
  SELECT sweep_id, location_id, {", ".join(_sql_number(p) for p in SCORED)}
  FROM latest WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
scores AS (SELECT sweep_id, location_id, {sql_aqi_score(*SCORED)} AS aqi FROM inputs),
asked AS (SELECT sweep_id, location_id FROM weather_responses UNION SELECT sweep_id, location_id FROM air_responses)
SELECT a.sweep_id, a.location_id, radians(l.latitude) AS lat, radians(l.longitude) AS lon, s.aqi
  FROM asked a JOIN locations l USING (location_id) LEFT JOIN scores s USING (sweep_id, location_id)
  WHERE l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180
"""

# The nearest score for each place without one, comparing all places of a sweep, in DuckDB SQL.
NEAREST_SCORES_SQL = f"""
WITH places AS ({SCORED_PLACES_SQL}),
pairs AS (
  SELECT h.sweep_id, h.location_id, s.location_id AS source_location_id, s.aqi,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin((s.lat - h.lat) / 2), 2)
           + cos(h.lat) * cos(s.lat) * pow(sin((s.lon - h.lon) / 2), 2)))) AS distance_km
  FROM places h LEFT JOIN places s ON s.sweep_id = h.sweep_id AND s.aqi IS NOT NULL
  WHERE h.aqi IS NULL)
SELECT sweep_id, location_id, source_location_id, distance_km, aqi FROM pairs
QUALIFY row_number() OVER (PARTITION BY sweep_id, location_id ORDER BY distance_km, source_location_id) = 1
"""
