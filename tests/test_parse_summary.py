"""Typed rows and window summaries agree with the plain-Python rules."""

import math

import pyarrow.parquet as pq
import pytest

from aerolens.plans import air, weather
from tests import brute


def _messages(path):
    t = pq.read_table(path, columns=["seq", "value", "ingest_ts"]).to_pylist()
    return [(r["seq"], r["value"], r["ingest_ts"]) for r in t]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weather_parse_matches_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["seq"]: r.asDict() for r in weather.weather_parse(spark, d).collect()}
    msgs = _messages(f"{d}/weather_messages.parquet")
    assert len(got) == len(msgs)
    bad = []
    for seq, value, _ in msgs:
        exp = brute.weather_row(value)
        row = got[seq]
        for k, v in exp.items():
            g = row[k]
            if k == "created_at" and g is not None:
                g = g.replace(tzinfo=None)
            if not _same(g, v):
                bad.append((seq, k, g, v, value[:80]))
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_air_parse_matches_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["seq"]: r.asDict() for r in air.air_parse(spark, d).collect()}
    msgs = _messages(f"{d}/air_messages.parquet")
    bad = []
    for seq, value, _ in msgs:
        exp = brute.air_row(value)
        for k, v in exp.items():
            if not _same(got[seq][k], v):
                bad.append((seq, k, got[seq][k], v, value[:80]))
    assert not bad, bad[:10]


def _summary_check(got_rows, expected, fields):
    got = {(r["city"], r["window_start"]): r.asDict() for r in got_rows}
    assert len(got) == len(expected)
    bad = []
    for (city, start), exp in expected.items():
        key = (city, start.replace(tzinfo=None))
        row = got[key]
        for k in fields:
            if not _same(row[k], exp[k]):
                bad.append((key, k, row[k], exp[k]))
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weather_summary_matches_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = brute.weather_summary(_messages(f"{d}/weather_messages.parquet"))
    fields = ["n", "country", "state", "neighbourhood", "temperature", "feels_like_temp",
              "wind_speed", "humidity", "pressure", "cloud_cover", "visibility", "lat", "lon", "created_at"]
    _summary_check(weather.weather_summary(spark, d).collect(), expected, fields)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_air_summary_matches_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = brute.air_summary(_messages(f"{d}/air_messages.parquet"))
    fields = ["n", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi",
              "country", "lat", "lon", "created_at"]
    _summary_check(air.air_summary(spark, d).collect(), expected, fields)


def test_city_window_aqi_scores_rounded_means(spark, mid_dir):
    rows = air.air_summary(spark, mid_dir).collect()
    scores = {(r["city"], r["window_start"]): r["aqi"] for r in air.city_window_aqi(spark, mid_dir).collect()}
    for r in rows:
        exp = brute.score(r["pm2_5"], r["pm10"], r["no2"], r["o3"])
        assert _same(scores[(r["city"], r["window_start"])], exp)
