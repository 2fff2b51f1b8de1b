"""Air-quality scores for summaries and aggregated messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions import aqi as aqi_fn


def scored_windows(air_summary: DataFrame) -> DataFrame:
    """Replace the provider category mean with the computed score.

    The score comes from the window's rounded PM2.5, PM10, NO2 and O3 means.
    """
    score = aqi_fn.aqi_score(F.col("pm2_5"), F.col("pm10"), F.col("no2"), F.col("o3"))
    return air_summary.withColumn("aqi", score)


def window_scores(air_summary: DataFrame) -> DataFrame:
    """Per city window: bounds, row count and score."""
    return scored_windows(air_summary).select("city", "window_start", "window_end", "n", "aqi")


def with_sub_indices(df: DataFrame, pm25: str = "pm2_5", pm10: str = "pm10", no2: str = "no2", o3: str = "o3") -> DataFrame:
    idx = aqi_fn.sub_indices(F.col(pm25), F.col(pm10), F.col(no2), F.col(o3))
    return df.select(
        "*",
        idx[0].alias("pm25_index"),
        idx[1].alias("pm10_index"),
        idx[2].alias("no2_index"),
        idx[3].alias("o3_index"),
    )
