"""Small hand-built cases for parsing, rounding, summaries and scores."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolens.functions import aqi
from aerolens.functions.numeric import round2
from aerolens.operators import parse, summarize
from aerolens.schemas import ENVELOPE

UTC = dt.timezone.utc


def _envelope(spark, values, start=dt.datetime(2025, 9, 24, 10, 0, 0, tzinfo=UTC)):
    rows = [(i + 1, "k", v, start + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_round2_rounds_exact_binary_value(spark):
    cases = [(2.675, 2.67), (2.665, 2.67), (0.125, 0.12), (0.005, 0.01), (0.015, 0.01), (-1.005, -1.0)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [round(x, 2) for x, _ in cases]
    assert got == [e for _, e in cases]


@pytest.mark.parametrize(
    "pm25,pm10,no2,o3,expected",
    [
        (20.0, 100.0, 40.0, 120.0, 73.272727),
        (12.0, None, None, None, 50.0),
        (12.1, None, None, None, 51.0),
        (500.4, None, None, None, 500.0),
        (12.05, 10.0, None, None, 9.259259),
        (600.0, 100.0, None, None, 73.272727),
        (None, None, None, None, None),
        (0.0, 0.0, 0.0, 0.0, 0.0),
        (None, None, 100.0, None, None),
        (None, None, None, 400.0, None),
        (-1.0, 54.5, None, None, None),
    ],
)
def test_aqi_score_cases(spark, pm25, pm10, no2, o3, expected):
    df = spark.createDataFrame([(pm25, pm10, no2, o3)], "a double, b double, c double, d double")
    got = df.select(aqi.aqi_score(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=5e-7)


def test_sub_indices_of_first_case(spark):
    df = spark.createDataFrame([(20.0, 100.0, 40.0, 120.0)], "a double, b double, c double, d double")
    got = df.select(*aqi.sub_indices(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()
    assert list(got) == pytest.approx([67.613734, 73.272727, 20.057424, 71.008333], abs=5e-7)


def test_band_names(spark):
    df = spark.createDataFrame([(x,) for x in (None, 0.0, 50.0, 50.5, 100.0, 150.0, 200.0, 300.0, 300.1)], "s double")
    got = [r[0] for r in df.select(aqi.band_name(F.col("s"))).collect()]
    assert got == ["unknown", "good", "good", "moderate", "moderate", "unhealthy_sensitive", "unhealthy",
                   "very_unhealthy", "hazardous"]


WEATHER_1 = {"city": "Alpha", "country": "AA", "coord": {"lat": 19.07, "lon": 72.88},
             "main": {"temp": 295.15, "feels_like": 294.15, "humidity": 61, "pressure": 1012},
             "wind": {"speed": 3.456}, "clouds": {"all": 40}, "visibility": 10000, "dt": 1758708000,
             "timezone": 19800, "created_at": "2025-09-24 15:30:00"}
WEATHER_2 = {"city": "Alpha", "country": "BB", "coord": {"lat": 19.1, "lon": 72.9},
             "main": {"temp": 296.15, "feels_like": 295.15, "humidity": 62, "pressure": 1013},
             "wind": {"speed": 4.0}, "clouds": {"all": 41}, "visibility": 9001, "created_at": "n/a"}


def test_weather_summary_golden(spark):
    msgs = _envelope(spark, [json.dumps(WEATHER_1), json.dumps(WEATHER_2)])
    out = summarize.weather_summary(parse.weather_rows(msgs)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.city, r.n, r.country, r.state, r.neighbourhood) == ("Alpha", 2, "AA", "Unknown", "Unknown")
    assert (r.temperature, r.feels_like_temp, r.wind_speed) == (22.5, 21.5, 3.73)
    assert (r.humidity, r.pressure, r.cloud_cover, r.visibility) == (61, 1012, 40, 9500)
    assert (r.lat, r.lon) == (19.07, 72.88)
    assert r.created_at == dt.datetime(2025, 9, 24, 15, 30, 0)


AIR_1 = {"city": "Beta", "country": "AA", "coord": {"lat": 5.5, "lon": -0.25},
         "list": [{"main": {"aqi": 2}, "components": {"co": 200, "no": 0, "no2": 10, "o3": 20, "so2": 2,
                                                       "pm2_5": 10, "pm10": 20, "nh3": 1}}],
         "created_at": "2025-09-24 10:01:00"}
AIR_2 = {"city": "Beta", "country": "BB", "coord": {"lat": 0, "lon": 1.5},
         "list": [{"main": {"aqi": 3}, "components": {"co": None, "no": 1, "no2": 30, "o3": 40, "so2": 4,
                                                       "pm2_5": 20, "pm10": 30, "nh3": 2}}],
         "created_at": "2025-09-24 10:00:00"}


def test_air_summary_golden(spark):
    msgs = _envelope(spark, [json.dumps(AIR_1), json.dumps(AIR_2)])
    out = summarize.air_summary(parse.air_rows(msgs)).collect()
    assert len(out) == 1
    r = out[0]
    assert [r.co, r.no, r.no2, r.o3, r.so2, r.pm2_5, r.pm10, r.nh3, r.aqi] == [
        100.0, 0.5, 20.0, 30.0, 3.0, 15.0, 25.0, 1.5, 2.5]
    assert (r.lat, r.lon, r.country) == (5.5, 1.5, "BB")
    assert r.created_at == dt.datetime(2025, 9, 24, 10, 0, 0)
    score = spark.createDataFrame([(r.pm2_5, r.pm10, r.no2, r.o3)], "a double, b double, c double, d double")
    s = score.select(aqi.aqi_score(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert s == pytest.approx(57.098712, abs=5e-7)


# Deliberately malformed or unusual payloads, made up for the test.
WEATHER_EDGES = [
    ("{}", dict(city="Unknown", country="Unknown", temperature=0.0, humidity=0, parse_error=None)),
    ('{"name":"N"}', dict(city="N")),
    ('{"city":null,"name":"N"}', dict(city=None)),
    ('{"main":{"humidity":55.9}}', dict(humidity=55, parse_error=None)),
    ('{"main":{"humidity":"55"}}', dict(humidity=55, parse_error=None)),
    ('{"main":{"humidity":"55.5"}}', dict(city="Unknown", parse_error='{"main":{"humidity":"55.5"}}')),
    ('{"city":"X","main":{"temp":null}}', dict(city="Unknown", temperature=0.0)),
    ('{"city":"X","main":{"temp":"280.5"}}', dict(city="Unknown")),
    ('{"created_at":"2025-9-4 1:2:3"}', dict(created_at=dt.datetime(2025, 9, 4, 1, 2, 3))),
    ('{"created_at":"2025-09-24T10:00:00"}', dict(created_at=None, parse_error=None)),
    ("{bad", dict(city="Unknown", parse_error="{bad")),
    ("[1]", dict(parse_error="[1]")),
    ('{"coord":null}', dict(parse_error='{"coord":null}')),
    ('{"coord":{"lat":null,"lon":3}}', dict(lat=None, lon=3.0, parse_error=None)),
]


@pytest.mark.parametrize("value,expected", WEATHER_EDGES)
def test_weather_parse_edges(spark, value, expected):
    row = parse.weather_rows(_envelope(spark, [value])).first().asDict()
    for k, v in expected.items():
        assert row[k] == v, (k, row[k], v)


AIR_EDGES = [
    ("{bad", dict(city=None, country=None, pm2_5=0.0, parse_error="{bad")),
    ('{"list":[]}', dict(city=None, parse_error='{"list":[]}')),
    ('{"list":null}', dict(city=None, parse_error='{"list":null}')),
    ('{"city":"X"}', dict(city="X", country="Unknown", pm2_5=None, co=None, lat=0.0, lon=0.0, parse_error=None)),
    ('{"city":null,"list":[{"components":{"co":null}}]}', dict(city=None, co=None, parse_error=None)),
    ('{"list":[{"main":3}]}', dict(parse_error='{"list":[{"main":3}]}')),
    ('{"list":[7]}', dict(parse_error='{"list":[7]}')),
    ('{"created_at":"2025-9-4 1:2:3"}', dict(created_at=dt.datetime(2025, 9, 4, 1, 2, 3))),
]


@pytest.mark.parametrize("value,expected", AIR_EDGES)
def test_air_parse_edges(spark, value, expected):
    row = parse.air_rows(_envelope(spark, [value])).first().asDict()
    for k, v in expected.items():
        assert row[k] == v, (k, row[k], v)


def test_summaries_ignore_partitioning(spark, mid_dir):
    from aerolens.plans import air, weather
    from aerolens.sources.tables import read_table

    msgs = read_table(spark, mid_dir, "air_messages")
    a = summarize.air_summary(parse.air_rows(msgs.repartition(7))).collect()
    b = summarize.air_summary(parse.air_rows(msgs.orderBy(F.rand(3)).repartition(3))).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len(a) == air.air_summary(spark, mid_dir).count()
    w = weather.weather_summary(spark, mid_dir)
    wm = read_table(spark, mid_dir, "weather_messages").repartition(5)
    assert sorted(map(tuple, w.collect()), key=repr) == sorted(
        map(tuple, summarize.weather_summary(parse.weather_rows(wm)).select(*w.columns).collect()), key=repr
    )
