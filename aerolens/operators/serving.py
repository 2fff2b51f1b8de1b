"""Aggregated topic messages: encoding summaries, decoding messages and
projecting serving rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions import aqi as aqi_fn
from aerolens.functions.clock import format_local_time, parse_local_time
from aerolens.functions.payload import NUMBER, Doc
from aerolens.schemas import AIR_FIELDS, WEATHER_FIELDS
from aerolens.operators.plan import fence, with_json

UNKNOWN = "Unknown"
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _encode(df: DataFrame, fields: list[str]) -> Column:
    cols = [
        format_local_time(F.col(f)).alias(f) if f == "created_at" else F.col(f) for f in fields
    ]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def encode_weather(summary: DataFrame) -> Column:
    """Flat 14-key JSON of a weather summary row; nulls written out."""
    return _encode(summary, WEATHER_FIELDS)


def encode_air(summary: DataFrame) -> Column:
    """Flat 14-key JSON of an air summary row; nulls written out."""
    return _encode(summary, AIR_FIELDS)


def _decoded(messages: DataFrame) -> tuple[DataFrame, Doc]:
    df = with_json(messages, "value", "__doc")
    return df, Doc(F.col("__doc"), F.col("value"))


def _int_value(doc: Doc, path: str) -> Column:
    return doc.integral(path).try_cast("int")


def weather_serving_rows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weather serving rows from aggregated weather messages.

    Returns (rows, quarantine). Values that do not decode to a JSON object
    go to quarantine with a 100-character snippet. ``neighborhood`` carries
    the message's ``neighbourhood``; ``state`` is always NULL.
    """
    df, doc = _decoded(messages)
    good = df.where(doc.is_object())
    rows = good.select(
        "seq",
        doc.string("$.country").alias("country"),
        F.lit(None).cast("string").alias("state"),
        doc.string("$.city").alias("city"),
        doc.string("$.neighbourhood").alias("neighborhood"),
        doc.number("$.temperature").alias("temperature"),
        doc.number("$.feels_like_temp").alias("feels_like_temp"),
        doc.number("$.wind_speed").alias("wind_speed"),
        _int_value(doc, "$.humidity").alias("humidity"),
        _int_value(doc, "$.pressure").alias("pressure"),
        _int_value(doc, "$.cloud_cover").alias("cloud_cover"),
        _int_value(doc, "$.visibility").alias("visibility"),
        doc.number("$.lat").alias("lat"),
        doc.number("$.lon").alias("lon"),
        parse_local_time(doc.string("$.created_at")).alias("created_at"),
    )
    return rows, _quarantine(df, doc)


def _quarantine(df: DataFrame, doc: Doc, carry: Sequence[str] = ()) -> DataFrame:
    return df.where(~doc.is_object()).select(
        "seq", "ingest_ts", F.substring("value", 1, 100).alias("snippet"), *carry
    )


def _score_input(doc: Doc, path: str) -> Column:
    """A pollutant for scoring: a missing key counts as 0, JSON null or a
    non-number is skipped."""
    return F.when(doc.node(path).isNull(), F.lit(0.0)).when(doc.kind(path) == NUMBER, doc.double(path))


def air_serving_rows(messages: DataFrame, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Scored air serving rows from aggregated air messages.

    Returns (rows, quarantine). The provider ``aqi`` key is replaced by the
    computed score. Columns named in ``carry`` are passed through.
    """
    df, doc = _decoded(messages)
    good = df.where(doc.is_object())
    pollutants = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
    inputs = {f"__score_{p}": _score_input(doc, f"$.{p}") for p in ("pm2_5", "pm10", "no2", "o3")}
    rows = good.select(
        "seq",
        *[doc.number(f"$.{p}").alias(p) for p in pollutants],
        doc.number("$.lat").alias("lat"),
        doc.number("$.lon").alias("lon"),
        parse_local_time(doc.string("$.created_at")).alias("created_at"),
        doc.text_or_default("$.city", UNKNOWN).alias("city"),
        doc.text_or_default("$.country", UNKNOWN).alias("country"),
        *[column.alias(name) for name, column in inputs.items()],
        *carry,
    )
    # The score names each input once per band; reading them from the JSON
    # there would make the generated code too large to compile.
    score = aqi_fn.aqi_score(*[F.col(name) for name in inputs])
    scored = fence(rows).withColumn("aqi", score)
    return scored.select(*AIR_SERVING_COLUMNS, *carry), _quarantine(df, doc, carry)


WEATHER_SERVING_COLUMNS = [
    "seq", "country", "state", "city", "neighborhood", "temperature", "feels_like_temp",
    "wind_speed", "humidity", "pressure", "cloud_cover", "visibility", "lat", "lon", "created_at",
]
AIR_SERVING_COLUMNS = [
    "seq", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi", "lat", "lon",
    "created_at", "city", "country",
]


def weather_window_serving(summary: DataFrame) -> DataFrame:
    """Serving rows of weather windows: ``neighborhood`` spelled the serving
    way, ``state`` NULL."""
    return summary.select(
        "window_start", "window_end", "city", "n", "country",
        F.lit(None).cast("string").alias("state"),
        F.col("neighbourhood").alias("neighborhood"),
        "temperature", "feels_like_temp", "wind_speed", "humidity", "pressure", "cloud_cover",
        "visibility", "lat", "lon", "created_at",
    )


def air_window_serving(summary: DataFrame) -> DataFrame:
    """Serving rows of air windows: the score replaces the provider category mean."""
    score = aqi_fn.aqi_score(F.col("pm2_5"), F.col("pm10"), F.col("no2"), F.col("o3"))
    return summary.select(
        "window_start", "window_end", "city", "n", "co", "no", "no2", "o3", "so2", "pm2_5",
        "pm10", "nh3", score.alias("aqi"), "lat", "lon", "created_at", "country",
    )
