"""Flatten raw weather and air JSON into typed rows.

A default applies only when a key is missing; a JSON null stays NULL. A
record that cannot be read becomes a sentinel row (placeholder text, zero
numbers, NULL time) that keeps its place in the stream, with the first 100
characters of the value in ``parse_error`` so it can be inspected and
replayed. Sentinels are summarized like any other row.

Everything runs as native column expressions over one parse
per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.clock import from_epoch_seconds, parse_local_time
from aerolens.functions.numeric import round2, trunc_int
from aerolens.functions.payload import MISSING, NUMBER, OBJECT, STRING, Doc, parse_into, with_kinds
from aerolens.operators.plan import fence

UNKNOWN = "Unknown"
KELVIN_OFFSET = 273.15
SNIPPET_CHARS = 100
# Digit text an integer field accepts in place of a number, such as "55".
DIGIT_TEXT = r"^\s*[+-]?[0-9]+\s*$"

WEATHER_COLUMNS = [
    "seq", "ingest_ts", "country", "state", "city", "neighbourhood",
    "temperature", "feels_like_temp", "wind_speed",
    "humidity", "pressure", "cloud_cover", "visibility",
    "lat", "lon", "created_at", "parse_error",
]

AIR_COLUMNS = [
    "seq", "ingest_ts", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi",
    "lat", "lon", "created_at", "city", "country", "parse_error",
]

_DOC = "__doc"


def snippet(value: Column) -> Column:
    """First 100 characters of the raw value."""
    return F.substring(value, 1, SNIPPET_CHARS)


def _absent_or(kind: Column, *allowed: str) -> Column:
    return kind.isin(MISSING, *allowed)


# Paths the rules consult, with how much of their kind each rule needs.
WEATHER_PATHS = {
    "$.main": "object", "$.wind": "object", "$.clouds": "object", "$.coord": "object",
    "$.main.temp": "leaf", "$.main.feels_like": "leaf", "$.wind.speed": "leaf",
    "$.main.humidity": "leaf", "$.main.pressure": "leaf", "$.clouds.all": "leaf", "$.visibility": "leaf",
    "$.city": "present", "$.name": "present", "$.country": "present", "$.state": "present",
    "$.neighbourhood": "present", "$.coord.lat": "present", "$.coord.lon": "present",
}
AIR_PATHS = {
    "$.list": "present", "$.list[0]": "object", "$.coord": "object", "$.list[0].components": "object",
    "$.list[0].main": "object", "$.coord.lat": "present", "$.coord.lon": "present",
    "$.city": "present", "$.country": "present",
}


def _with_doc(df: DataFrame, paths: dict[str, str]) -> tuple[DataFrame, Doc]:
    return with_kinds(parse_into(df, "value", _DOC), _DOC, "value", paths)


def weather_malformed(doc: Doc) -> Column:
    """True when a weather record cannot be read."""
    def is_int_like(path: str) -> Column:
        kind = doc.kind(path)
        text_ok = (kind == STRING) & doc.string(path).rlike(DIGIT_TEXT)
        return (kind == MISSING) | (kind == NUMBER) | text_ok

    ok = (
        doc.is_object()
        & _absent_or(doc.kind("$.main"), OBJECT)
        & _absent_or(doc.kind("$.wind"), OBJECT)
        & _absent_or(doc.kind("$.clouds"), OBJECT)
        & _absent_or(doc.kind("$.coord"), OBJECT)
        & _absent_or(doc.kind("$.main.temp"), NUMBER)
        & _absent_or(doc.kind("$.main.feels_like"), NUMBER)
        & _absent_or(doc.kind("$.wind.speed"), NUMBER)
        & is_int_like("$.main.humidity")
        & is_int_like("$.main.pressure")
        & is_int_like("$.clouds.all")
        & is_int_like("$.visibility")
    )
    return ~F.coalesce(ok, F.lit(False))


def _int_field(doc: Doc, path: str) -> Column:
    """Number truncated toward zero, digit text read as an int, 0 when missing."""
    kind = doc.kind(path)
    return (
        F.when(kind == NUMBER, trunc_int(doc.double(path)))
        .when(kind == STRING, F.trim(doc.string(path)).try_cast("int"))
        .otherwise(F.lit(0))
    )


def _coord(doc: Doc, axis: str) -> Column:
    """Coordinate: 0 when missing, NULL for JSON null."""
    path = f"$.coord.{axis}"
    return F.when(~doc.has(path), F.lit(0.0)).otherwise(doc.double(path))


def weather_rows(
    messages: DataFrame, carry: Sequence[str] = (), fenced: bool = True, observed: bool = False
) -> DataFrame:
    """Typed weather rows, one per message, sentinels for malformed ones.

    Input needs ``seq``, ``value`` and ``ingest_ts``; columns named in
    ``carry`` are passed through. With ``fenced`` (the default) later
    filters stay above the parse; a caller that never filters the rows or
    anything derived from them can turn it off so unused fields are pruned.
    ``observed`` adds ``observed_at``, the provider's observation time.
    """
    source, doc = _with_doc(messages, WEATHER_PATHS)
    bad = weather_malformed(doc)

    def keep(good: Column, sentinel) -> Column:
        return F.when(bad, F.lit(sentinel)).otherwise(good)

    temp = F.coalesce(doc.double("$.main.temp"), F.lit(KELVIN_OFFSET))
    feels = F.coalesce(doc.double("$.main.feels_like"), F.lit(KELVIN_OFFSET))
    city = (
        F.when(doc.has("$.city"), doc.string("$.city"))
        .when(doc.has("$.name"), doc.string("$.name"))
        .otherwise(F.lit(UNKNOWN))
    )
    rows = source.select(
        "seq",
        "ingest_ts",
        keep(doc.text_or_default("$.country", UNKNOWN), UNKNOWN).alias("country"),
        keep(doc.text_or_default("$.state", UNKNOWN), UNKNOWN).alias("state"),
        keep(city, UNKNOWN).alias("city"),
        keep(doc.text_or_default("$.neighbourhood", UNKNOWN), UNKNOWN).alias("neighbourhood"),
        keep(round2(temp - F.lit(KELVIN_OFFSET)), 0.0).alias("temperature"),
        keep(round2(feels - F.lit(KELVIN_OFFSET)), 0.0).alias("feels_like_temp"),
        keep(round2(F.coalesce(doc.double("$.wind.speed"), F.lit(0.0))), 0.0).alias("wind_speed"),
        keep(_int_field(doc, "$.main.humidity"), 0).alias("humidity"),
        keep(_int_field(doc, "$.main.pressure"), 0).alias("pressure"),
        keep(_int_field(doc, "$.clouds.all"), 0).alias("cloud_cover"),
        keep(_int_field(doc, "$.visibility"), 0).alias("visibility"),
        keep(_coord(doc, "lat"), 0.0).alias("lat"),
        keep(_coord(doc, "lon"), 0.0).alias("lon"),
        F.when(~bad, parse_local_time(doc.string("$.created_at"))).alias("created_at"),
        F.when(bad, snippet(F.col("value"))).alias("parse_error"),
        *([from_epoch_seconds(doc.integral("$.dt")).alias("observed_at")] if observed else []),
        *carry,
    )
    return fence(rows) if fenced else rows


def air_malformed(doc: Doc) -> Column:
    """True when an air record cannot be read."""
    # A list element 0 resolves only inside an array, so an object there
    # means the list is an array whose first element is an object.
    ok = (
        doc.is_object()
        & (~doc.has("$.list") | (doc.kind("$.list[0]") == OBJECT))
        & _absent_or(doc.kind("$.coord"), OBJECT)
        & _absent_or(doc.kind("$.list[0].components"), OBJECT)
        & _absent_or(doc.kind("$.list[0].main"), OBJECT)
    )
    return ~F.coalesce(ok, F.lit(False))


def air_rows(messages: DataFrame, carry: Sequence[str] = (), fenced: bool = True) -> DataFrame:
    """Typed air rows from the first ``list`` element, sentinels for malformed ones.

    Input needs ``seq``, ``value`` and ``ingest_ts``; columns named in
    ``carry`` are passed through. ``fenced`` is as for ``weather_rows``.
    """
    source, doc = _with_doc(messages, AIR_PATHS)
    bad = air_malformed(doc)

    def measure(path: str) -> Column:
        return F.when(bad, F.lit(0.0)).otherwise(doc.double(path))

    pollutants = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
    rows = source.select(
        "seq",
        "ingest_ts",
        *[measure(f"$.list[0].components.{p}").alias(p) for p in pollutants],
        measure("$.list[0].main.aqi").alias("aqi"),
        F.when(bad, F.lit(0.0)).otherwise(_coord(doc, "lat")).alias("lat"),
        F.when(bad, F.lit(0.0)).otherwise(_coord(doc, "lon")).alias("lon"),
        F.when(~bad, parse_local_time(doc.string("$.created_at"))).alias("created_at"),
        F.when(~bad, doc.text_or_default("$.city", UNKNOWN)).alias("city"),
        F.when(~bad, doc.text_or_default("$.country", UNKNOWN)).alias("country"),
        F.when(bad, snippet(F.col("value"))).alias("parse_error"),
        *carry,
    )
    return fence(rows) if fenced else rows
