"""Per-city summaries over tumbling windows of ingest time.

Both summaries group by the city text (NULL is one group) and by the
epoch-aligned window holding the time column. Measures follow the rules of
the aggregated topics:

* weather temperatures and wind: values narrowed to 32-bit floats, summed,
  divided by the row count and rounded to hundredths (``round2``);
* weather humidity, pressure, cloud cover and visibility: integer means
  truncated toward zero;
* air pollutants and the provider category: NULL counts as 0 and stays in
  the row count, then as for the temperatures.

Attributes are picked by arrival order (``seq``), never by time: weather
takes its location fields together from the first row and its local time
from the last row that has one; air takes each attribute from the last row
where it is present (not NULL, not empty text, not zero).

All aggregates are declarative (sum, count, min_by, max_by), so Spark
combines them map-side before the shuffle and a hot city costs one partial
row per task. The functions accept streaming input; callers add the
watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.numeric import narrow, round2, trunc_int
from aerolens.schemas import AIR_MEASURES, WEATHER_INT_MEANS, WEATHER_MEANS

WINDOW = "2 minutes"


def _window(time_col: str, duration: str, slide: str | None = None) -> Column:
    if slide:
        return F.window(F.col(time_col), duration, slide).alias("window")
    return F.window(F.col(time_col), duration).alias("window")


def _flatten_window(df: DataFrame, keys: Sequence[str], rest: Sequence[str], keep_window: bool) -> DataFrame:
    return df.select(
        *(["window"] if keep_window else []),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *rest,
    )


def _present(c: Column, kind: str) -> Column:
    """Not NULL, and not empty text or zero for text and number columns."""
    if kind == "text":
        return c.isNotNull() & (c != F.lit(""))
    if kind == "number":
        return c.isNotNull() & (c != F.lit(0))
    return c.isNotNull()


def _last_present(name: str, order_col: str, kind: str) -> Column:
    c = F.col(name)
    return F.max_by(c, F.when(_present(c, kind), F.col(order_col))).alias(name)


def weather_summary(
    rows: DataFrame,
    keys: Sequence[str] = ("city",),
    time_col: str = "ingest_ts",
    duration: str = WINDOW,
    order_col: str = "seq",
    keep_window: bool = False,
) -> DataFrame:
    """Weather summary per key and window from typed weather rows.

    With ``keep_window`` the ``window`` struct stays as a column; it carries
    the watermark, which a later streaming join needs."""
    keys = list(keys)
    n = F.count(F.lit(1))
    first_attrs = ["country", "state", "neighbourhood", "lat", "lon"]
    first_attrs = [a for a in first_attrs if a not in keys]
    aggs = [
        n.alias("n"),
        F.min_by(F.struct(*first_attrs), F.col(order_col)).alias("__first"),
        *[F.sum(narrow(F.col(m))).alias(f"__sum_{m}") for m in WEATHER_MEANS],
        *[F.sum(F.col(m)).alias(f"__sum_{m}") for m in WEATHER_INT_MEANS],
        F.max_by(F.col("created_at"), F.when(F.col("created_at").isNotNull(), F.col(order_col))).alias(
            "created_at"
        ),
    ]
    grouped = rows.groupBy(_window(time_col, duration), *keys).agg(*aggs)
    out = [
        "n",
        *[F.col(f"__first.{a}").alias(a) for a in ["country", "state", "neighbourhood"] if a in first_attrs],
        *[round2(F.col(f"__sum_{m}") / F.col("n")).alias(m) for m in WEATHER_MEANS],
        *[trunc_int(F.col(f"__sum_{m}") / F.col("n")).alias(m) for m in WEATHER_INT_MEANS],
        F.col("__first.lat").alias("lat"),
        F.col("__first.lon").alias("lon"),
        "created_at",
    ]
    return _flatten_window(grouped, keys, out, keep_window)


def _air_sum(measure: str) -> Column:
    return F.sum(narrow(F.coalesce(F.col(measure), F.lit(0.0))))


def air_summary(
    rows: DataFrame,
    keys: Sequence[str] = ("city",),
    time_col: str = "ingest_ts",
    duration: str = WINDOW,
    order_col: str = "seq",
    keep_window: bool = False,
) -> DataFrame:
    """Air summary per key and window from typed air rows; ``keep_window``
    is as for ``weather_summary``."""
    keys = list(keys)
    n = F.count(F.lit(1))
    attrs = [("country", "text"), ("lat", "number"), ("lon", "number"), ("created_at", "time")]
    aggs = [
        n.alias("n"),
        *[_air_sum(m).alias(f"__sum_{m}") for m in AIR_MEASURES],
        *[_last_present(a, order_col, kind) for a, kind in attrs if a not in keys],
    ]
    grouped = rows.groupBy(_window(time_col, duration), *keys).agg(*aggs)
    out = [
        "n",
        *[round2(F.col(f"__sum_{m}") / F.col("n")).alias(m) for m in AIR_MEASURES],
        "lat",
        "lon",
        "created_at",
        *(["country"] if "country" not in keys else []),
    ]
    return _flatten_window(grouped, keys, out, keep_window)


# The pollutants that the air-quality score is made of.
SCORED = ["pm2_5", "pm10", "no2", "o3"]


def air_parts(rows: DataFrame) -> DataFrame:
    """What ``air_summary`` needs of these rows for a window's score, in a form
    that can be added to that of other rows: per city and window, row count,
    sums, and the last present country with its seq."""
    country = F.when(_present(F.col("country"), "text"), F.struct("seq", "country"))
    grouped = rows.groupBy(_window("ingest_ts", WINDOW), "city").agg(
        F.count(F.lit(1)).alias("n"), *[_air_sum(m).alias(f"sum_{m}") for m in SCORED], F.max(country).alias("last_country")
    )
    return _flatten_window(grouped, ["city"], ["n", *[f"sum_{m}" for m in SCORED], "last_country"], False)


def add_air_parts(parts: DataFrame, keep: Sequence[str], *more: Column) -> DataFrame:
    """One row per city and window from several ``air_parts``; ``keep`` names
    columns that depend on the window."""
    return parts.groupBy("window_start", "window_end", "city", *keep).agg(
        F.sum("n").alias("n"), *[F.sum(f"sum_{m}").alias(f"sum_{m}") for m in SCORED],
        F.max("last_country").alias("last_country"), *more,
    )


def air_part_means() -> list[Column]:
    """The rounded means of ``air_summary`` from the columns of ``air_parts``."""
    return [round2(F.col(f"sum_{m}") / F.col("n")).alias(m) for m in SCORED]


WEATHER_SUMMARY_COLUMNS = [
    "window_start", "window_end", "city", "n", "country", "state", "neighbourhood",
    "temperature", "feels_like_temp", "wind_speed", "humidity", "pressure", "cloud_cover",
    "visibility", "lat", "lon", "created_at",
]

AIR_SUMMARY_COLUMNS = [
    "window_start", "window_end", "city", "n", "co", "no", "no2", "o3", "so2", "pm2_5",
    "pm10", "nh3", "aqi", "lat", "lon", "created_at", "country",
]
