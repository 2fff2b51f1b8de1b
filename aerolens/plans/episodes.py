"""Regional pollution episodes: high scores of neighbouring cities that
follow one another in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions.geo import block, distance_km, grid_cell, near_cells
from aerolens.operators import serving
from aerolens.operators.components import connected_components
from aerolens.plans import air

MICROS_PER_HOUR = 3_600_000_000
# Stretches are compared within time slots of this many gaps.
SLOT_GAPS = 8


def pollution_episodes(
    spark: SparkSession,
    base_dir: str,
    threshold: float = 100.0,
    gap_hours: float = 3.0,
    radius_km: float = 200.0,
) -> DataFrame:
    """Group scored windows above ``threshold`` into episodes.

    Two windows belong together when they start at most ``gap_hours`` apart
    and their cities lie at most ``radius_km`` apart; an episode holds all
    that such links chain together.
    """
    windows = serving.air_window_serving(air.air_summary(spark, base_dir))
    return episodes(windows.where(F.col("aqi") > threshold), gap_hours, radius_km)


def episodes(windows: DataFrame, gap_hours: float, radius_km: float) -> DataFrame:
    """Episodes of ``windows``, which need ``city``, ``lat``, ``lon``,
    ``window_start``, ``window_end`` and ``aqi``. Rows without a city or with
    coordinates off the globe are left out.

    Windows are never compared pair by pair. A block is an area so small that
    all its places are near each other, so its windows without a longer pause
    than the gap belong together: they are one wave. Waves of different
    blocks are linked through their places. The windows of a place are joined
    into stretches without a longer pause than the gap; two stretches of near
    places are linked when no more than the gap lies between them, which is
    when some two of their windows are.
    """
    gap = max(int(gap_hours * MICROS_PER_HOUR), 1)
    placed = windows.where(
        F.col("city").isNotNull() & F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)
    )
    at = F.unix_micros("window_start")
    parts = placed.groupBy("lat", "lon", F.floor(at / F.lit(gap)).alias("bucket"), "city").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"), F.max("aqi").alias("peak_aqi"),
    ).withColumn("block", block("lat", "lon", radius_km)).checkpoint()

    waves = _without_pause(parts, ["block"], gap).withColumn(
        "wave", F.when(F.col("opens").isNotNull(), F.monotonically_increasing_id())
    )
    so_far = Window.partitionBy("block").orderBy("bucket")
    waves = waves.select("block", "bucket", F.last("wave", ignorenulls=True).over(so_far).alias("wave")).checkpoint()

    labels = connected_components(_links(parts, waves, gap, radius_km))
    members = (
        parts.join(waves, ["block", "bucket"])
        .join(labels.withColumnRenamed("id", "wave"), "wave", "left")
        .withColumn("episode", F.coalesce("label", "wave"))
    )
    cities = members.groupBy("episode", "city").agg(
        F.min("first").alias("first"), F.max("episode_end").alias("episode_end"),
        F.sum("windows").alias("windows"), F.max("peak_aqi").alias("peak_aqi"),
    )
    return cities.groupBy("episode").agg(
        F.timestamp_micros(F.min("first")).alias("episode_start"),
        F.min_by("city", F.struct("first", "city")).alias("first_city"),
        F.max("episode_end").alias("episode_end"),
        F.sum("windows").alias("windows"),
        F.count(F.lit(1)).alias("cities"),
        F.max("peak_aqi").alias("peak_aqi"),
    ).drop("episode")


def _without_pause(parts: DataFrame, where: list[str], gap: int) -> DataFrame:
    """First and last window of each bucket of ``where``; ``opens`` is set to
    the first one where a pause longer than the gap lies before it."""
    in_time = Window.partitionBy(*where).orderBy("bucket")
    pause = F.col("first") - F.lag("last").over(in_time)
    buckets = parts.groupBy(*where, "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return buckets.withColumn("opens", F.when(pause.isNull() | (pause > gap), F.col("first")))


def _links(parts: DataFrame, waves: DataFrame, gap: int, radius_km: float) -> DataFrame:
    """Pairs of waves of different blocks that have near places which meet in time."""
    places = parts.select("lat", "lon", "block").distinct()
    left = places.select(F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.col("block").alias("a_block"),
                         F.explode(near_cells("lat", "lon", radius_km)).alias("cell"))
    right = places.select(F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), F.col("block").alias("b_block"),
                          grid_cell("lat", "lon", radius_km).alias("cell"))
    near = left.join(right, "cell").where(
        (F.col("a_block") < F.col("b_block")) & (distance_km("a_lat", "a_lon", "b_lat", "b_lon") <= radius_km)
    ).select("a_lat", "a_lon", "b_lat", "b_lon")

    so_far = Window.partitionBy("lat", "lon", "block").orderBy("bucket")
    stretches = _without_pause(parts, ["lat", "lon", "block"], gap).withColumn(
        "since", F.last("opens", ignorenulls=True).over(so_far)
    ).groupBy("lat", "lon", "block", "since").agg(
        F.min("bucket").alias("bucket"), (F.max("last") + F.lit(gap)).alias("until")
    )
    slot = gap * SLOT_GAPS
    spans = stretches.join(waves, ["block", "bucket"]).select(
        "lat", "lon", "wave", "since", "until",
        F.explode(F.sequence(F.floor(F.col("since") / slot), F.floor(F.col("until") / slot))).alias("slot"),
    ).checkpoint()
    a = spans.select(F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), "slot", F.col("wave").alias("src"),
                     F.col("since").alias("a_since"), F.col("until").alias("a_until"))
    b = spans.select(F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "slot", F.col("wave").alias("dst"),
                     F.col("since").alias("b_since"), F.col("until").alias("b_until"))
    met = near.join(a, ["a_lat", "a_lon"]).join(b, ["b_lat", "b_lon", "slot"])
    return met.where(
        (F.col("a_since") <= F.col("b_until")) & (F.col("b_since") <= F.col("a_until"))
    ).select("src", "dst").distinct()
