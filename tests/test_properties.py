"""Property checks: rounding, scoring and message encoding on random inputs."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolens.functions import aqi
from aerolens.functions.numeric import round2
from aerolens.operators import serving
from aerolens.schemas import WEATHER_FIELDS
from tests import brute

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
ties = st.integers(min_value=-200_000, max_value=200_000).map(lambda i: i / 1000 + 0.005)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(finite, ties), min_size=1, max_size=400))
def test_round2_equals_python_round(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [round(x, 2) for x in xs]


concentration = st.one_of(st.none(), st.floats(min_value=-5, max_value=700, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(concentration, concentration, concentration, concentration), min_size=1, max_size=300))
def test_score_equals_band_rule(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(aqi.aqi_score(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for g, r in zip(got, rows):
        e = brute.score(*r)
        assert (g is None and e is None) or math.isclose(g, e, rel_tol=1e-12, abs_tol=1e-12)


text = st.one_of(st.none(), st.text(min_size=0, max_size=12))
measure = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(text, text, measure, measure, st.one_of(st.none(), st.integers(-5, 5000))),
                min_size=1, max_size=50))
def test_weather_message_round_trip(spark, rows):
    df = spark.createDataFrame(
        [(c, ci, t, w, h) for c, ci, t, w, h in rows],
        "country string, city string, temperature double, wind_speed double, humidity int",
    ).select(
        "country", F.lit("Unknown").alias("state"), "city", F.lit(None).cast("string").alias("neighbourhood"),
        "temperature", F.col("temperature").alias("feels_like_temp"), "wind_speed", "humidity",
        F.col("humidity").alias("pressure"), F.col("humidity").alias("cloud_cover"),
        F.col("humidity").alias("visibility"), F.lit(1.5).alias("lat"), F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    out = df.select(serving.encode_weather(df).alias("v"), *df.columns).collect()
    for r in out:
        obj = json.loads(r.v)
        assert list(obj) == WEATHER_FIELDS
        for k, v in obj.items():
            assert v == r[k]
