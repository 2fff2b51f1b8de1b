"""How PM2.5 levels move: from city to city, and for good within one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions.clock import MICROS_PER_SECOND
from aerolens.functions.geo import EARTH_RADIUS_KM, distance_km, grid_cell, near_cells
from aerolens.functions.numeric import correlation
from aerolens.plans import air, weather

BLOCK_HOURS = 6


def pm25_follows_neighbour(
    spark: SparkSession, base_dir: str, radius_km: float = 300.0, lags: int = 4, least_blocks: int = 6
) -> DataFrame:
    """For each city, the neighbour whose PM2.5 it follows most closely, and
    the delay.

    Cities are compared by their means over quarters of a day. A lag counts if
    at least ``least_blocks`` quarters can be compared, both sides vary and the
    correlation is positive; of equal ones, the shorter lag and then the first
    name win. A city's place is that of its latest window with coordinates.
    """
    windows = air.air_summary(spark, base_dir).where(F.col("city").isNotNull()).select("city", "window_start", "pm2_5", "lat", "lon")
    on_globe = F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)
    block = F.floor(F.unix_micros("window_start") / (BLOCK_HOURS * 3600 * MICROS_PER_SECOND))
    blocks = windows.groupBy("city", block.alias("block")).agg(
        F.avg("pm2_5").alias("level"), F.max(F.when(on_globe, F.struct("window_start", "lat", "lon"))).alias("seen")
    ).checkpoint()
    places = blocks.groupBy("city").agg(F.max("seen").alias("seen")).where(F.col("seen").isNotNull()).select("city", "seen.lat", "seen.lon")
    return closest_leads(blocks, neighbours(places, radius_km), lags, least_blocks)


def closest_leads(blocks: DataFrame, pairs: DataFrame, lags: int, least_blocks: int) -> DataFrame:
    """For each city the one of its neighbours (``pairs``: city, neighbour)
    whose ``blocks`` (city, block, level) its own follow most closely."""
    own = blocks.select("city", "block", F.col("level").alias("later"))
    other = blocks.select(
        F.col("city").alias("neighbour"), F.col("level").alias("earlier"),
        F.explode(F.sequence(F.lit(1), F.lit(lags))).alias("lag"), (F.col("block") + F.col("lag")).alias("block"),
    )
    both = pairs.join(own, "city").join(other, ["neighbour", "block"])
    varies = (F.min("later") < F.max("later")) & (F.min("earlier") < F.max("earlier"))
    found = both.groupBy("city", "neighbour", "lag").agg(
        F.count(F.lit(1)).alias("blocks"), F.when(varies, correlation("earlier", "later")).alias("correlation")
    ).where((F.col("blocks") >= least_blocks) & (F.col("correlation") > 0))
    # Rounded, as the last digits of a correlation depend on the order of its terms.
    closest = F.min_by(F.struct("neighbour", "lag", "correlation", "blocks"), F.struct(-F.round("correlation", 12), "lag", "neighbour"))
    return found.groupBy("city").agg(closest.alias("best")).select(
        "city", "best.neighbour", (F.col("best.lag") * BLOCK_HOURS).cast("int").alias("lag_hours"), "best.correlation", "best.blocks"
    )


def neighbours(places: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (city, neighbour) of different ``places`` (city, lat, lon) at most
    ``radius_km`` apart, found through a grid."""
    around = places.withColumn("cell", F.explode(near_cells("lat", "lon", radius_km)))
    others = places.select(F.col("city").alias("neighbour"), F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
                           grid_cell("lat", "lon", radius_km).alias("cell"))
    near = around.join(others, "cell").where(F.col("city") != F.col("neighbour"))
    return near.where(distance_km("lat", "lon", "n_lat", "n_lon") <= radius_km).select("city", "neighbour")


def pm25_level_shifts(spark: SparkSession, base_dir: str, least_rows: int = 10) -> DataFrame:
    """Lasting shifts in a city's PM2.5 level, as when a sensor drifts or is
    replaced.

    A city's windows are cut into segments of at least ``least_rows`` around
    whose mean the logarithm of the level varies least. Each cut has to save
    more than the logarithm of the number of windows, times their variance. The
    result has a row for each segment but the first.
    """
    series = air.air_summary(spark, base_dir).where(F.col("city").isNotNull()).select("city", "window_start", "pm2_5")
    # The work lies in the cuts, not in the bytes, so the cities keep all partitions.
    spread = series.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "city")
    return spread.groupBy("city").applyInPandas(
        segmenter(least_rows), "city string, shift_at timestamp, level_before double, level_after double"
    )


def segmenter(least_rows: int):
    """The function that cuts one city's windows. It is a local one, so that it
    travels to the workers by value."""
    import numpy as np
    import pandas as pd

    def cuts(x) -> list[int]:
        """Where the segments of least cost begin. Every possible last segment
        is tried for each end; beginnings that can no longer pay are dropped."""
        n, spread = len(x), float(np.var(x))
        if n < 2 * least_rows or x.min() == x.max():
            return []
        x = x - x.mean()
        sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
        penalty, margin = spread * math.log(n), 1e-9 * (1 + squares[-1])
        cost, parts, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
        cost[0] = -penalty

        def path(end: int) -> list[int]:
            found = []
            while end:
                end = int(begin[end])
                found.append(end)
            return found[::-1]

        tried, until = np.array([0]), np.array([2 * n])
        for end in range(least_rows, n + 1):
            if end >= 2 * least_rows:
                tried, until = np.append(tried, end - least_rows), np.append(until, 2 * n)
            total = sums[end] - sums[tried]
            value = cost[tried] + squares[end] - squares[tried] - total * total / (end - tried)
            equal = tried[value <= value.min() + margin]
            equal = equal[parts[equal] == parts[equal].min()]
            begin[end] = equal[0] if len(equal) == 1 else min(equal, key=lambda b: path(b) + [b])
            parts[end] = parts[begin[end]] + 1
            cost[end] = value.min() + penalty
            # What is worse than a cut at this end stays so, once such a cut is allowed.
            until[(value > cost[end] + margin) & (until > n)] = end + least_rows
            if end % 16 == 0:
                tried, until = tried[until > end], until[until > end]
        return path(n)[1:]

    def shifts(windows: pd.DataFrame) -> pd.DataFrame:
        windows = windows.sort_values("window_start", ignore_index=True)
        level = windows["pm2_5"].to_numpy(float)
        edges = [0, *cuts(np.log1p(np.maximum(level, 0))), len(level)]
        means = [level[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "city": windows["city"][0], "shift_at": windows["window_start"][edges[1:-1]].to_numpy(),
            "level_before": means[:-1], "level_after": means[1:],
        })

    return shifts


def wind_drop_pm25_rise(spark: SparkSession, base_dir: str, least_rows: int = 3, within_minutes: int = 60) -> DataFrame:
    """Falling wind that is followed by rising PM2.5, as when pollution builds up.

    A fall is a run of at least ``least_rows`` windows of a city, each with less
    wind than the one before; a rise is such a run with more PM2.5 each time.
    Windows more than ``within_minutes`` apart do not make a run. A fall is
    reported with the first rise that begins as soon after it.
    """
    within = within_minutes * 60 * MICROS_PER_SECOND
    falls = runs_of_change(weather.weather_summary(spark, base_dir), -F.col("wind_speed"), within, least_rows).select(
        "city", F.col("first").alias("fall_start"), F.col("last").alias("fall_end"), F.col("change").alias("wind_drop")
    )
    rises = runs_of_change(air.air_summary(spark, base_dir), F.col("pm2_5"), within, least_rows).select(
        F.col("city").alias("in_city"), F.col("first").alias("rise_start"), F.col("last").alias("rise_end"), F.col("change").alias("pm2_5_gain")
    )
    # A rise lies in the slot of the fall's end or in the next.
    end, start = F.unix_micros("fall_end"), F.unix_micros("rise_start")
    slot = F.floor(end / within)
    asked = falls.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    met = asked.join(rises.withColumn("in_slot", F.floor(start / within)), (F.col("city") == F.col("in_city")) & (F.col("slot") == F.col("in_slot")))
    after = met.where((start - end).between(0, within))
    fall = ["city", "fall_start", "fall_end", "wind_drop"]
    return after.groupBy(*fall).agg(F.min(F.struct("rise_start", "rise_end", "pm2_5_gain")).alias("rise")).select(*fall, "rise.*")


def runs_of_change(windows: DataFrame, value: Column, within: int, least_rows: int) -> DataFrame:
    """The longest runs of at least ``least_rows`` successive windows of a city
    in which ``value`` grows each time and no pause exceeds ``within``
    microseconds: ``city, first, last, change``."""
    in_time = Window.partitionBy("city").orderBy("window_start")
    rows = windows.where(F.col("city").isNotNull()).select("city", "window_start", value.alias("value"))
    at = F.unix_micros("window_start")
    goes_on = (F.col("value") > F.lag("value").over(in_time)) & (at - F.lag(at).over(in_time) <= within)
    numbered = rows.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("opens").over(in_time))
    return numbered.groupBy("city", "run").agg(
        F.min("window_start").alias("first"), F.max("window_start").alias("last"),
        (F.max("value") - F.min("value")).alias("change"), F.count(F.lit(1)).alias("rows"),
    ).where(F.col("rows") >= least_rows)


# The closest neighbour by correlation of quarter-day means, in DuckDB SQL.
FOLLOWED_NEIGHBOUR_SQL = f"""
WITH s AS (SELECT city, window_start, pm2_5, lat, lon FROM ({air.AIR_SUMMARY_SQL}) WHERE city IS NOT NULL),
b AS (SELECT city, epoch_us(window_start) // 21600000000 AS block, avg(pm2_5) AS level FROM s GROUP BY ALL),
p AS (SELECT city, arg_max(radians(lat), window_start) AS lat, arg_max(radians(lon), window_start) AS lon
      FROM s WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY city),
near AS (
  SELECT p.city, q.city AS neighbour FROM p JOIN p q ON p.city <> q.city
   AND 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin((q.lat - p.lat) / 2), 2)
       + cos(p.lat) * cos(q.lat) * pow(sin((q.lon - p.lon) / 2), 2)))) <= 300),
c AS (
  SELECT near.city, neighbour, lag, count(*) AS blocks,
         CASE WHEN min(x.level) < max(x.level) AND min(y.level) < max(y.level) THEN corr(x.level, y.level) END AS correlation
  FROM near, range(1, 5) r(lag), b x, b y
  WHERE x.city = neighbour AND y.city = near.city AND y.block = x.block + lag GROUP BY ALL)
SELECT city, neighbour, CAST(6 * lag AS INTEGER) AS lag_hours, correlation, blocks FROM c
WHERE blocks >= 6 AND correlation > 0
QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(correlation, 12) DESC, lag, neighbour) = 1
"""


def _sql_runs(summary: str, value: str, grows: str) -> str:
    return f"""
  SELECT city, min(window_start) AS first, max(window_start) AS last, max(v) - min(v) AS change
  FROM (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY city ORDER BY window_start) AS run
        FROM (SELECT city, window_start, {value} AS v,
                     v {grows} lag(v) OVER w AND window_start - lag(window_start) OVER w <= INTERVAL 1 HOUR AS goes_on
              FROM ({summary}) WHERE city IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY window_start)))
  GROUP BY city, run HAVING count(*) >= 3"""


# Falls of wind with the first rise of PM2.5 within an hour, in DuckDB SQL.
WIND_DROP_SQL = f"""
WITH falls AS ({_sql_runs(weather.WEATHER_SUMMARY_SQL, "wind_speed", "<")}),
rises AS ({_sql_runs(air.AIR_SUMMARY_SQL, "pm2_5", ">")})
SELECT f.city, f.first AS fall_start, f.last AS fall_end, f.change AS wind_drop,
       r.first AS rise_start, r.last AS rise_end, r.change AS pm2_5_gain
FROM falls f JOIN rises r ON r.city = f.city AND r.first BETWEEN f.last AND f.last + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY f.city, f.first ORDER BY r.first) = 1
"""
