"""Collection, loading and streaming jobs: direct computations, reruns and
stream-versus-batch agreement."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolens.plans import air, serving, weather
from aerolens.schemas import ENVELOPE
from aerolens.sources.tables import stream_folder
from aerolens.streaming.summaries import SummaryStreamPaths, run_summary_stream
from tests import brute

UTC = dt.timezone.utc


def _rows(d, table):
    return pq.read_table(f"{d}/{table}.parquet").to_pylist()


def _expected_collect(d):
    locs = {r["location_id"]: r for r in _rows(d, "locations")}

    def latest(table):
        best = {}
        for r in _rows(d, table):
            k = (r["sweep_id"], r["location_id"])
            if k not in best or (r["requested_at"], r["response_id"]) > (best[k]["requested_at"], best[k]["response_id"]):
                best[k] = r
        return best

    w, a = latest("weather_responses"), latest("air_responses")
    out = {}
    for k, r in w.items():
        loc = locs.get(k[1])
        if loc is None or r["status"] != 200:
            continue
        body = brute.decode(r["body"]) if r["body"] is not None else None
        if not isinstance(body, dict) or not body:
            continue
        dt_v, tz_v = body.get("dt"), body.get("timezone")
        created = None
        if all(brute.is_num(v) and float(v).is_integer() for v in (dt_v, tz_v)):
            created = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(dt_v) + int(tz_v))).strftime("%Y-%m-%d %H:%M:%S")
        key = loc["name"] if loc["name"] is not None else "nan"
        labels = {"city": loc["name"], "country": loc["country_name"], "created_at": created}
        out[("weather", k[0], k[1])] = (key, {**body, **labels})
        ar = a.get(k)
        if ar is not None and ar["status"] == 200:
            abody = brute.decode(ar["body"]) if ar["body"] is not None else None
            if isinstance(abody, dict):
                out[("air", k[0], k[1])] = (key, {**abody, **labels})
    return out


def test_incremental_loads_are_exactly_once(spark, small_dir):
    first = serving.load_air_serving(spark, small_dir).collect()
    second = serving.load_air_serving(spark, small_dir).collect()
    objs = [r for r in _rows(small_dir, "air_summaries") if isinstance(brute.decode(r["value"]), dict)]
    assert len(first) == len(second) == len(objs)
    by_seq = {r.seq: r for r in first}
    for r in objs:
        rec = json.loads(r["value"])
        got = by_seq[r["seq"]]

        def pick(k):
            if k not in rec:
                return 0.0
            v = rec[k]
            return float(v) if brute.is_num(v) else None

        exp = brute.score(pick("pm2_5"), pick("pm10"), pick("no2"), pick("o3"))
        assert got.aqi == (pytest.approx(exp) if exp is not None else None)
        assert got.city == rec.get("city", "Unknown")
    w = serving.load_weather_serving(spark, small_dir).count()
    assert w == serving.load_weather_serving(spark, small_dir).count()
    assert w == sum(isinstance(brute.decode(r["value"]), dict) for r in _rows(small_dir, "weather_summaries"))


def test_dedup_load_stores_each_message_once(spark, small_dir):
    rows = serving.air_serving_dedup_load(spark, small_dir).collect()
    again = serving.air_serving_dedup_load(spark, small_dir).collect()
    first_seq = {}
    for r in _rows(small_dir, "air_summaries"):
        if isinstance(brute.decode(r["value"]), dict):
            first_seq[r["value"]] = min(first_seq.get(r["value"], r["seq"]), r["seq"])
    assert sorted(r.seq for r in rows) == sorted(first_seq.values())
    assert len(again) == len(rows)


def test_end_to_end_reruns_replace_windows(spark, small_dir):
    a1 = serving.air_quality_end_to_end(spark, small_dir).count()
    a2 = serving.air_quality_end_to_end(spark, small_dir).count()
    assert a1 == a2 == air.air_summary(spark, small_dir).count()
    w1 = serving.weather_end_to_end(spark, small_dir).count()
    assert w1 == serving.weather_end_to_end(spark, small_dir).count() == weather.weather_summary(spark, small_dir).count()


def test_upsert_equals_one_batch_job(spark, small_dir):
    full = {
        (r.city, r.window_start): (r.n, r.pm2_5, r.aqi)
        for r in serving.air_quality_end_to_end(spark, small_dir).collect()
    }
    got = {
        (r.city, r.window_start): (r.n, r.pm2_5, r.aqi)
        for r in serving.aqi_window_upsert(spark, small_dir).collect()
    }
    assert got == full


def _air(city, pm):
    return json.dumps({"city": city, "list": [{"main": {"aqi": 1}, "components": {"pm2_5": pm}}]})


def test_stream_windows_close_and_late_rows_drop(spark, tmp_path):
    root = str(tmp_path)
    t = lambda m, s: dt.datetime(2025, 1, 1, 0, m, s, tzinfo=UTC)
    paths = SummaryStreamPaths(f"{root}/s", f"{root}/t", f"{root}/c", f"{root}/m")
    land = f"{root}/land"
    spark.createDataFrame([(1, "a", _air("a", 1), t(0, 0)), (2, "a", _air("a", 3), t(1, 59)),
                           (3, "a", _air("a", 10), t(2, 0))], ENVELOPE).write.mode("append").parquet(land)
    out = run_summary_stream(spark, stream_folder(spark, land, ENVELOPE), "air", paths, 0).collect()
    assert [(r.city, r.window_start.minute, r.n, r.pm2_5) for r in out] == [("a", 0, 2, 2.0)]
    spark.createDataFrame([(4, "a", _air("a", 99), t(0, 30)), (5, "a", _air("a", 20), t(3, 0)),
                           (6, "b", _air("b", 1), t(9, 0))], ENVELOPE).write.mode("append").parquet(land)
    out = run_summary_stream(spark, stream_folder(spark, land, ENVELOPE), "air", paths, 0).collect()
    assert sorted((r.city, r.window_start.minute, r.n, r.pm2_5) for r in out) == [("a", 0, 2, 2.0), ("a", 2, 2, 15.0)]
    dropped = spark.read.parquet(paths.metrics).agg(F.sum("late_rows")).first()[0]
    assert dropped == 1
    topic = [json.loads(r.value) for r in spark.read.parquet(paths.topic).collect()]
    assert all(list(m) == ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi", "lat", "lon",
                           "created_at", "city", "country"] for m in topic)


def test_processing_clock_windows_follow_run_time(spark, tmp_path):
    from aerolens.streaming.summaries import summary_frame

    root = str(tmp_path)
    land = f"{root}/land"
    old = dt.datetime(2020, 1, 1, tzinfo=UTC)
    spark.createDataFrame([(1, "a", _air("a", 4), old), (2, "a", _air("a", 6), old)], ENVELOPE).write.parquet(land)
    frame = summary_frame(stream_folder(spark, land, ENVELOPE), "air", 0, clock="processing")
    q = frame.writeStream.format("memory").queryName("proc_clock").outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    # The only window is still open at the end of the run, so nothing is emitted,
    # and the 2020 ingest time played no part in windowing.
    assert spark.table("proc_clock").count() == 0
    assert q.lastProgress["eventTime"]["watermark"] > "2026"


def test_upsert_restates_windows_across_deliveries(spark, small_dir, tmp_path):
    from aerolens.plans.serving import upsert_scored_windows
    from aerolens.sources.tables import read_table

    msgs = read_table(spark, small_dir, "air_messages")
    split = msgs.select(F.expr("percentile_disc(0.6) within group (order by seq)")).first()[0]
    land, table, ckpt = f"{tmp_path}/land", f"{tmp_path}/table", f"{tmp_path}/ckpt"
    msgs.where(F.col("seq") < split).write.mode("append").parquet(land)
    first = upsert_scored_windows(spark, stream_folder(spark, land, ENVELOPE), table, ckpt).collect()
    msgs.where(F.col("seq") >= split).write.mode("append").parquet(land)
    final = upsert_scored_windows(spark, stream_folder(spark, land, ENVELOPE), table, ckpt).collect()
    full = {
        (r.city, r.window_start): (r.n, r.pm2_5, r.aqi, r.country)
        for r in serving.air_quality_end_to_end(spark, small_dir).collect()
    }
    got = {(r.city, r.window_start): (r.n, r.pm2_5, r.aqi, r.country) for r in final}
    assert len(final) == len(got)
    assert got == full
    assert len(first) < len(final)
