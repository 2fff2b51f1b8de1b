"""Streams whose windows are all open, late responses and late rows."""

import datetime as dt
import json

import pytest

from aerolens import schemas

T0 = dt.datetime(2025, 9, 4, 12, 0, tzinfo=dt.timezone.utc)


def _write(spark, folder, table, rows, mode="append"):
    spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[table]).coalesce(1).write.mode(mode).parquet(
        f"{folder}/{table}.parquet"
    )


def _message(seq, seconds, city="Oslo"):
    value = json.dumps({"city": city, "list": [{"main": {"aqi": 2}, "components": {"pm2_5": 5.0}}]})
    return (seq, city, value, T0 + dt.timedelta(seconds=seconds))


@pytest.fixture
def open_dir(spark, tmp_path):
    """A folder whose messages all lie in one window that has not closed."""
    for table in ("air_messages", "weather_messages"):
        _write(spark, tmp_path, table, [_message(1, 0), _message(2, 5)])
    _write(spark, tmp_path, "locations", [(1, "Oslo", "Norway", 59.9, 10.7)])
    body = json.dumps({"dt": 1756987200, "timezone": 7200, "main": {"temp": 280.0}})
    _write(spark, tmp_path, "weather_responses", [(1, 1, 1, T0, 200, body)])
    _write(spark, tmp_path, "air_responses", [(1, 1, 1, T0, 200, body)])
    return str(tmp_path)


def test_interrupted_merge_loses_nothing(spark, tmp_path, monkeypatch):
    from aerolens.sinks import tables as sink

    path, schema = str(tmp_path / "t"), "k int, v string, day int"

    def merge(rows):
        sink.upsert(spark, spark.createDataFrame(rows, schema), path, ["k"], "day", schema)

    merge([(1, "a", 1), (2, "b", 1), (3, "c", 2)])
    replace = sink.replace_partitions

    def broken(df, target, partition_by):
        replace(df.where("k = 9"), target, partition_by)
        (tmp_path / "t" / "day=1").rename(tmp_path / "lost")
        raise OSError("the cluster went away")

    monkeypatch.setattr(sink, "replace_partitions", broken)
    with pytest.raises(OSError):
        merge([(2, "B", 1)])
    monkeypatch.setattr(sink, "replace_partitions", replace)
    merge([(2, "B", 1)])
    rows = spark.read.schema(schema).parquet(path).collect()
    assert sorted(map(tuple, rows)) == [(1, "a", 1), (2, "B", 1), (3, "c", 2)]


def test_copies_are_stored_once_across_batches(spark, tmp_path):
    from aerolens.sinks import tables as sink

    path, schema = str(tmp_path / "t"), "seq bigint, id string, note string, batch bigint"

    def add(batch_id, rows):
        df = spark.createDataFrame(rows, "seq bigint, id string, note string")
        sink.add_distinct(spark, df, path, "id", "seq", batch_id, schema)
        return sorted(map(tuple, spark.read.schema(schema).parquet(path).collect()))

    assert add(0, [(5, "a", "x"), (4, "b", "y"), (6, "a", "x")]) == [(4, "b", "y", 0), (5, "a", "x", 0)]
    after = [(2, "a", "x", 0), (4, "b", "y", 0), (8, "c", "z", 1)]
    second = [(2, "a", "x"), (8, "c", "z"), (9, "b", "y")]
    assert add(1, second) == after
    assert add(1, second) == after
    assert add(2, []) == after


def test_repeated_batch_is_not_added_to_its_windows_again(spark, tmp_path, monkeypatch):
    from aerolens.plans import serving

    table = str(tmp_path / "t")
    batches = [[_message(1, 0), _message(2, 10)], [_message(3, 20), _message(4, 500, "Bergen")]]
    after = [{"Oslo": 2}, {"Oslo": 3, "Bergen": 1}]
    for i in (0, 1, 1):
        frame = spark.createDataFrame(batches[i], schemas.ENVELOPE)
        monkeypatch.setattr(serving, "drain", lambda stream, checkpoint, load, i=i, frame=frame: load(frame, i))
        rows = serving.upsert_scored_windows(spark, None, table, "unused").collect()
        assert {r.city: r.n for r in rows} == after[i]
