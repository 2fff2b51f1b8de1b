"""Monitoring and catalog jobs against direct Python computations over
the small and the odd tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from aerolens.plans import topics
from tests import brute

FOLDERS = ["sf0.001", "odd"]
TOPICS = [("weather", "weather_messages"), ("air", "air_messages")]


def _rows(d, table):
    return pq.read_table(f"{d}/{table}.parquet").to_pylist()


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_redeliveries(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = {}
    for topic, table in TOPICS:
        groups = defaultdict(list)
        for r in _rows(d, table):
            groups[(r["key"], r["value"], r["ingest_ts"])].append(r["seq"])
        for (k, _, ts), seqs in groups.items():
            expected[(topic, min(seqs))] = (k, _naive(ts), len(seqs))
    got = {(r.topic, r.seq): (r.key, r.ingest_ts, r.copies) for r in topics.dedup_redeliveries(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_skew_and_heavy_hitters(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    skew = {(r.topic, r.rank): (r.key, r.rows, r.share) for r in topics.key_skew_profile(spark, d).collect()}
    hitters = {(r.topic, r.key): r.est_rows for r in topics.approx_heavy_hitter_cities(spark, d).collect()}
    for topic, table in TOPICS:
        counts = Counter(r["key"] for r in _rows(d, table))
        n = sum(counts.values())
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (k, c) in enumerate(ranked, start=1):
            assert skew[(topic, i)][:2] == (k, c)
            assert skew[(topic, i)][2] == pytest.approx(c / n)
        for k, c in counts.items():
            if c >= 0.01 * n:
                assert hitters[(topic, k)] == c
            if c < 0.009 * n:
                assert (topic, k) not in hitters


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_arrivals(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = {}
    for topic, table in TOPICS:
        newest = None
        for r in sorted(_rows(d, table), key=lambda r: r["seq"]):
            ts = r["ingest_ts"]
            micros = int(ts.timestamp() * 1_000_000)
            start = micros - micros % 120_000_000
            if newest is not None and newest >= start + 120_000_000 + 600_000_000:
                expected[(topic, r["seq"])] = (newest - micros) / 1e6
            micros_now = round(ts.timestamp() * 1_000_000)
            newest = micros_now if newest is None else max(newest, micros_now)
    got = {(r.topic, r.seq): r.behind_seconds for r in topics.late_arrivals(spark, d).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-5)


def _kind(rec, key):
    if key not in rec:
        return "missing"
    v = rec[key]
    if v is None:
        return "null"
    return "text" if isinstance(v, str) else "other"


@pytest.mark.parametrize("folder", FOLDERS)
def test_created_at_quality(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    padded = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
    expected = Counter()
    for topic, table in TOPICS:
        for r in _rows(d, table):
            rec = brute.decode(r["value"])
            if not isinstance(rec, dict):
                continue
            k = _kind(rec, "created_at")
            if k == "text":
                text = rec["created_at"]
                readable = brute.local_time(text) is not None
                if text == "":
                    k = "empty"
                elif padded.fullmatch(text) and readable:
                    k = "padded"
                elif readable:
                    k = "unpadded"
                else:
                    k = "other"
            elif k == "other":
                k = "not_text"
            expected[(topic, _naive(r["ingest_ts"]).date(), k)] += 1
    got = {(r.topic, r.day, r.form): r.rows for r in topics.created_at_quality(spark, d).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_key_census(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    tables = [("weather", "weather_messages"), ("air", "air_messages"),
              ("weather_summary", "weather_summaries"), ("air_summary", "air_summaries")]
    expected = {}
    for topic, table in tables:
        objs = [rec for rec in (brute.decode(r["value"]) for r in _rows(d, table)) if isinstance(rec, dict)]
        keys = Counter(k for rec in objs for k in rec)
        nulls = Counter(k for rec in objs for k, v in rec.items() if v is None)
        for k, c in keys.items():
            expected[(topic, k)] = (c, nulls[k], len(objs))
    got = {(r.topic, r.key_name): (r.rows, r.nulls, r.objects) for r in topics.payload_key_census(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_lag_stats(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    stats = defaultdict(list)
    counts = Counter()
    for topic, table in TOPICS:
        for r in _rows(d, table):
            day = _naive(r["ingest_ts"]).date()
            counts[(topic, day)] += 1
            rec = brute.decode(r["value"])
            if not isinstance(rec, dict):
                continue
            src = rec
            if topic == "air":
                lst = rec.get("list")
                src = lst[0] if isinstance(lst, list) and lst and isinstance(lst[0], dict) else {}
            v = src.get("dt")
            if brute.is_num(v) and float(v).is_integer():
                stats[(topic, day)].append(r["ingest_ts"].timestamp() - v)
    got = {(r.topic, r.day): r for r in topics.ingest_lag_stats(spark, d).collect()}
    assert set(got) == set(counts)
    for key, n in counts.items():
        row = got[key]
        lags = stats.get(key, [])
        assert (row.rows, row.with_lag) == (n, len(lags))
        if lags:
            assert row.mean_lag == pytest.approx(sum(lags) / len(lags), rel=1e-9)
            assert row.min_lag == pytest.approx(min(lags), abs=1e-5)


def _strip(s):
    return s.strip()
