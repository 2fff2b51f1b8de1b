"""Remaining air, weather and dashboard jobs against direct computations."""

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from aerolens.plans import air, rollups, serving, topics, weather
from tests import brute

STEP = dt.timedelta(minutes=2)


def _msgs(d, table):
    return [(r["seq"], r["value"], r["ingest_ts"]) for r in pq.read_table(f"{d}/{table}.parquet").to_pylist()]


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def air_rows(folder):
    out = []
    for seq, value, ts in _msgs(folder, "air_messages"):
        r = brute.air_row(value)
        r.update(seq=seq, ingest_ts=_naive(ts), value=value)
        out.append(r)
    return out


def test_sliding_mean(spark, folder, air_rows):
    groups = defaultdict(list)
    for r in air_rows:
        if r["parse_error"] is None and r["city"] is not None:
            us = int((r["ingest_ts"] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
            last = us - us % 120_000_000
            for k in range(5):
                start = last - k * 120_000_000
                groups[(r["city"], dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start))].append(r["pm2_5"])
    got = {(r.city, r.window_start): r for r in air.air_sliding_mean(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, xs in groups.items():
        vals = [x for x in xs if x is not None]
        g = got[k]
        assert (g.n, g.with_pm) == (len(xs), len(vals))
        assert _close(g.mean_pm2_5, sum(vals) / len(vals) if vals else None)
        assert g.max_pm2_5 == (max(vals) if vals else None)


def test_provider_agreement(spark, folder, air_rows):
    from collections import Counter

    expected = Counter()
    for r in air_rows:
        if r["parse_error"] is not None:
            continue
        s = brute.score(r["pm2_5"], r["pm10"], r["no2"], r["o3"])
        band = None if s is None else next((i for i, b in enumerate([50, 100, 150, 200, 300], 1) if s <= b), 6)
        a = r["aqi"]
        provider = int(a) if a is not None and float(a).is_integer() else None
        expected[(provider, band)] += 1
    got = {(r.provider, r.band): r.rows for r in air.provider_category_agreement(spark, folder).collect()}
    assert got == dict(expected)


def test_outliers_and_quantiles(spark, folder, air_rows):
    by_city = defaultdict(list)
    by_day = defaultdict(list)
    for r in air_rows:
        if r["parse_error"] is None and r["city"] is not None and r["pm2_5"] is not None:
            by_city[r["city"]].append((r["seq"], r["pm2_5"]))
            by_day[(r["city"], r["ingest_ts"].date())].append(r["pm2_5"])

    def median(xs):
        xs = sorted(xs)
        n = len(xs)
        return xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2

    expected = {}
    for city, pts in by_city.items():
        med = median([x for _, x in pts])
        mad = median([abs(x - med) for _, x in pts])
        for seq, x in pts:
            if mad > 0 and abs(x - med) > 5 * 1.4826 * mad:
                expected[seq] = (city, x, med, mad)
    got = {r.seq: (r.city, r.pm2_5, r.med, r.mad) for r in air.pm25_outliers(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:2] == v[:2] and _close(got[k][2], v[2]) and _close(got[k][3], v[3])

    q = {(r.city, r.day): r for r in air.approx_pm25_quantiles(spark, folder).collect()}
    assert set(q) == set(by_day)
    for k, xs in by_day.items():
        xs.sort()
        n = len(xs)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(q[k], col)
            assert v in xs
            rank = math.ceil(p * n)
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - n // 100 <= rank <= hi + n // 100


def test_deduped_and_city_country_summaries(spark, folder):
    rows = pq.read_table(f"{folder}/air_messages.parquet").to_pylist()
    first = {}
    for r in rows:
        k = (r["key"], r["value"], r["ingest_ts"])
        first[k] = min(first.get(k, r["seq"]), r["seq"])
    expected = brute.air_summary([(s, k[1], k[2]) for k, s in first.items()])
    got = {(r.city, r.window_start): r for r in air.air_summary_deduped(spark, folder).collect()}
    assert len(got) == len(expected)
    for (city, start), e in expected.items():
        g = got[(city, start.replace(tzinfo=None))]
        assert g.n == e["n"] and g.pm2_5 == e["pm2_5"] and g.country == e["country"]

    by_cc = air.air_summary_by_city_country(spark, folder).collect()
    assert sum(r.n for r in by_cc) == len(rows)
    assert len({(r.city, r.country, r.window_start) for r in by_cc}) == len(by_cc)


def test_event_time_summary(spark, folder):
    groups = defaultdict(list)
    for seq, value, ts in _msgs(folder, "weather_messages"):
        row = brute.weather_row(value)
        rec = brute.decode(value)
        if row["parse_error"] is not None or not isinstance(rec, dict):
            continue
        v = rec.get("dt")
        if not (brute.is_num(v) and float(v).is_integer()):
            continue
        start = int(v) - int(v) % 120
        groups[(row["city"], dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start))].append((seq, row))
    got = {(r.city, r.window_start): r for r in weather.weather_summary_event_time(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, items in groups.items():
        items.sort(key=lambda t: t[0])
        rows = [r for _, r in items]
        g = got[k]
        assert g.n == len(rows)
        assert g.temperature == brute.mean_round2([r["temperature"] for r in rows])
        assert g.humidity == int(sum(r["humidity"] for r in rows) / len(rows))
        assert g.country == rows[0]["country"]


def test_summary_publish_round_trip(spark, folder):
    msgs = serving.summary_publish(spark, folder).collect()
    w = {(r.city, r.window_start): r for r in weather.weather_summary(spark, folder).collect()}
    a = {(r.city, r.window_start): r for r in air.air_summary(spark, folder).collect()}
    assert len(msgs) == len(w) + len(a)
    for m in msgs:
        obj = json.loads(m.value)
        src = (w if m.topic == "weather" else a)[(m.city, m.window_start)]
        fields = list(obj)
        assert len(fields) == 14
        for k in fields:
            v = src[k]
            if k == "created_at":
                assert obj[k] == (v.strftime("%Y-%m-%d %H:%M:%S") if v else None)
            else:
                assert obj[k] == v


def test_quarantine_and_range_flags(spark, folder):
    expected = set()
    for topic, table, parser in (("weather", "weather_messages", brute.weather_row), ("air", "air_messages", brute.air_row)):
        for seq, value, _ in _msgs(folder, table):
            if parser(value)["parse_error"] is not None:
                expected.add((topic, seq, value[:100], len(value)))
    got = {(r.topic, r.seq, r.snippet, r.length) for r in topics.parse_quarantine(spark, folder).collect()}
    assert got == expected
    flags = topics.reading_range_validation(spark, folder).collect()
    for f in flags:
        assert f.value is not None


def test_latest_conditions(spark, folder):
    latest = {}
    for name, table in (("w", "weather_summaries"), ("a", "air_summaries")):
        for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            rec = brute.decode(r["value"])
            if not isinstance(rec, dict) or not isinstance(rec.get("city"), str) or rec["city"] == "Unknown":
                continue
            key = (name, rec["city"])
            if key not in latest or r["seq"] > latest[key][0]:
                latest[key] = (r["seq"], rec, _naive(r["ingest_ts"]))
    got = {r.city: r for r in rollups.city_latest_conditions(spark, folder).collect()}
    cities = {c for _, c in latest}
    assert set(got) == cities
    for c in cities:
        g = got[c]
        w, a = latest.get(("w", c)), latest.get(("a", c))
        assert g.weather_seq == (w[0] if w else None)
        assert g.air_seq == (a[0] if a else None)
        if a:
            rec = a[1]
            num = lambda k: float(rec[k]) if brute.is_num(rec.get(k)) else None
            assert _close(g.aqi, brute.score(num("pm2_5"), num("pm10"), num("no2"), num("o3")))
        assert g.as_of == max(x[2] for x in (w, a) if x)
