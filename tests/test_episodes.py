"""Pollution episodes against a comparison of every pair of windows."""

import math
import datetime as dt

import pytest

from aerolens.operators import serving
from aerolens.plans import air, episodes

HOUR = dt.timedelta(hours=1)


def _km(a, b):
    p, q = math.radians(a["lat"]), math.radians(b["lat"])
    lon = math.radians(b["lon"] - a["lon"])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(lon / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _brute(rows, hours, km):
    rows = [r for r in rows if r["city"] is not None and r["lat"] is not None and r["lon"] is not None
            and abs(r["lat"]) <= 90 and abs(r["lon"]) <= 180]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, a in enumerate(rows):
        for j in range(i):
            if abs(a["window_start"] - rows[j]["window_start"]) <= hours * HOUR and _km(a, rows[j]) <= km:
                group[find(i)] = find(j)
    members = {}
    for i, r in enumerate(rows):
        members.setdefault(find(i), []).append(r)
    return sorted(
        (*min((r["window_start"], r["city"]) for r in m), max(r["window_end"] for r in m), len(m),
         len({r["city"] for r in m}), max(r["aqi"] for r in m))
        for m in members.values()
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("hours, km, threshold", [(3.0, 200.0, 100.0), (8.0, 3000.0, 50.0)])
def test_episodes_of_the_small_tables(spark, small_dir, hours, km, threshold):
    windows = serving.air_window_serving(air.air_summary(spark, small_dir)).where(f"aqi > {threshold}")
    expected = _brute([r.asDict() for r in windows.collect()], hours, km)
    assert _rows(episodes.pollution_episodes(spark, small_dir, threshold, hours, km)) == expected


def test_chains_date_line_poles_and_odd_rows(spark):
    t0 = dt.datetime(2025, 9, 4, 12, 0)
    places = [
        ("Chain", 10.0, 20.0, [0, 3, 6, 9, 12.1]),
        ("Beside", 10.0, 21.5, [12, 15, 30]),
        ("West", 0.0, 179.9, [0]), ("East", 0.0, -179.9, [2]),
        ("Pole A", 89.9, 0.0, [0]), ("Pole B", 89.9, 180.0, [1]),
        ("Nowhere", None, 5.0, [0]), (None, 10.0, 20.0, [1]), ("Off", 95.0, 5.0, [0]),
        ("Twin", 10.0, 20.0, [0, 0]),
    ]
    rows = [
        (city, lat, lon, t0 + h * HOUR, t0 + h * HOUR + dt.timedelta(minutes=2), 100.0 + h)
        for city, lat, lon, hours in places for h in hours
    ]
    names = ["city", "lat", "lon", "window_start", "window_end", "aqi"]
    schema = "city string, lat double, lon double, window_start timestamp, window_end timestamp, aqi double"
    got = _rows(episodes.episodes(spark.createDataFrame(rows, schema), 3.0, 200.0))
    assert got == _brute([dict(zip(names, r)) for r in rows], 3.0, 200.0)
    assert _rows(episodes.episodes(spark.createDataFrame([], schema), 3.0, 200.0)) == []
