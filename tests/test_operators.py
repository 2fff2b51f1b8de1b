"""Scale-oriented operators agree with direct computations on small inputs."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from aerolens.operators import components, sample, series

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 9, 24, tzinfo=UTC)


def _brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() < gap:
                last, n = t, n + 1
            else:
                out[(k, start)] = (last, n)
                start, last, n = t, t, 1
        out[(k, start)] = (last, n)
    return out


def test_sessions_match_sequential_rule(spark):
    rnd = random.Random(5)
    rows = []
    for key, count in (("hot", 3000), ("a", 40), ("b", 5), (None, 7)):
        t = T0
        for _ in range(count):
            # mostly short steps, some exactly at the gap, some across bucket edges
            step = rnd.choice([0, 1, 30, 599, 600, 601, 1200, 5, 59.5])
            t = t + dt.timedelta(seconds=step)
            rows.append((key, t))
    df = spark.createDataFrame(rows, "key string, ts timestamp")
    got = {
        (r.key, r.session_start): (r.session_last, r.rows)
        for r in series.sessions(df, ["key"], "ts", 600).collect()
    }
    expected = {
        (k, s.replace(tzinfo=None)): (last.replace(tzinfo=None), n)
        for (k, s), (last, n) in _brute_sessions(rows, 600).items()
    }
    assert got == expected


def test_prior_max_matches_running_max(spark):
    rnd = random.Random(9)
    rows = []
    for topic in ("x", "y"):
        for i in range(2000):
            rows.append((topic, i * 7 + rnd.randint(0, 3) * 10_000_000 if topic == "y" else i, rnd.randint(0, 10_000)))
    df = spark.createDataFrame(rows, "topic string, seq long, v long")
    got = {(r.topic, r.seq): r.prior_max for r in series.prior_max(df, ["topic"], "seq", "v", 16).collect()}
    for topic in ("x", "y"):
        seen = None
        for _, seq, v in sorted(r for r in rows if r[0] == topic):
            assert got[(topic, seq)] == seen
            seen = v if seen is None else max(seen, v)


def test_runs_and_gaps(spark):
    starts = [0, 1, 2, 5, 6, 10]
    rows = [("c", T0 + dt.timedelta(minutes=2 * i)) for i in starts]
    df = spark.createDataFrame(rows, "city string, window_start timestamp")
    runs = series.runs(df, ["city"]).groupBy("run_id").count().collect()
    assert sorted(r["count"] for r in runs) == [1, 2, 3]
    holes = sorted((r.missing, r.gap_first) for r in series.gaps(df, ["city"]).collect())
    assert holes == [(2, (T0 + dt.timedelta(minutes=6)).replace(tzinfo=None)),
                     (3, (T0 + dt.timedelta(minutes=14)).replace(tzinfo=None))]


def test_stratified_sample_sizes_and_repeatability(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 11}") for i in range(20_000)]
    rows += [(100_000 + i, "solo") for i in range(1)]
    df = spark.createDataFrame(rows, "seq long, key string")
    picked = sample.stratified_sample(df, "key", "seq", 0.01, seed=7)
    counts = {r.key: r["count"] for r in picked.groupBy("key").count().collect()}
    sizes = {}
    for _, k in rows:
        sizes[k] = sizes.get(k, 0) + 1
    assert counts == {k: math.ceil(0.01 * m) for k, m in sizes.items()}
    again = sample.stratified_sample(df.orderBy(F.rand(1)).repartition(3), "key", "seq", 0.01, seed=7)
    assert sorted(r.seq for r in picked.collect()) == sorted(r.seq for r in again.collect())
    assert picked.select("seq").distinct().count() == picked.count()


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (10, 11), (20, 20)], "src long, dst long")
    labels = {r.id: r.label for r in components.connected_components(edges).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10}


def test_connected_components_in_few_rounds(spark, monkeypatch):
    """A long chain whose ids are in no order, beside a short one."""
    ids = list(range(2, 3002))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (1, 5000)], "src long, dst long")
    rounds, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    labels = {r.id: r.label for r in components.connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(ids, 2), 1: 1, 5000: 1}
    assert len(rounds) <= 20
