"""Serving tables keep what has left the topics, and load into a database."""

import datetime as dt
import json

import pytest

from aerolens import cli, schemas
from aerolens.plans import archive, serving
from aerolens.sinks import jdbc
from aerolens.streaming.runner import await_all

T0 = dt.datetime(2025, 9, 4, 8, 0, tzinfo=dt.timezone.utc)


def _deliver(spark, folder, hours):
    """Topics that hold one message of each hour."""
    air = {"city": "Oslo", "list": [{"main": {"aqi": 2}, "components": {"pm2_5": 5.0}}]}
    for table, payload in (("air_messages", air), ("weather_messages", {"city": "Oslo", "main": {"temp": 280}})):
        rows = [(h, "Oslo", json.dumps(payload), T0 + dt.timedelta(hours=h)) for h in hours]
        spark.createDataFrame(rows, schemas.ENVELOPE).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("job", [serving.air_quality_end_to_end, serving.weather_end_to_end, archive.serving_table_archive])
def test_stored_windows_outlive_their_messages(spark, tmp_path, job):
    tables = str(tmp_path)
    _deliver(spark, tables, [0, 1])
    assert job(spark, tables).count() == 2
    _deliver(spark, tables, [1, 2])  # The message of the first hour has left the topic.
    for _ in range(2):
        starts = sorted(r.window_start.astimezone(dt.timezone.utc).hour for r in job(spark, tables).collect())
        assert starts == [8, 9, 10]


def test_load_command_sends_every_row_to_the_database(spark, odd_dir, tmp_path, monkeypatch, capsys):
    sent = []

    def write(rows, url, table, properties, batch_size):
        sent.append((table, rows.count(), url, properties, batch_size))

    monkeypatch.setattr(jdbc, "append_rows", write)
    monkeypatch.setenv(cli.DATABASE_PASSWORD_ENV, "made up for the test")
    tables = str(tmp_path)
    for name in ("weather_summaries", "air_summaries"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    cli.main(["load", tables, "jdbc:none:here", "--user", "loader"])
    assert [s[0] for s in sent] == ["weather_aqi_data", "aqi_data"]
    assert {s[2] for s in sent} == {"jdbc:none:here"} and sent[0][3] == {"user": "loader", "password": "made up for the test"}
    report = {r.table_name: r.loaded for r in serving.serving_tables_load(spark, tables).collect()}
    assert {s[0]: s[1] for s in sent} == report
    cli.main(["load", tables, "jdbc:none:here"])
    assert len(sent) == 2


def test_a_batch_that_comes_again_is_not_sent_twice(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(jdbc, "append_rows", lambda rows, url, table, *rest: sent.append(table))
    append = jdbc.appender("jdbc:none:here", {})
    for table, batch in (("a", 0), ("a", 0), ("b", 0), ("a", 1)):
        append(spark.range(1), table, batch)
    assert sent == ["a", "b", "a"]


def test_one_failed_stream_stops_the_others(spark, tmp_path):
    def start(name, step):
        rows = spark.readStream.format("rate").load()
        return rows.writeStream.option("checkpointLocation", str(tmp_path / name)).foreachBatch(step).start()

    def fail(batch, batch_id):
        raise ValueError("made to fail by the test")

    endless, failing = start("endless", lambda batch, batch_id: None), start("failing", fail)
    with pytest.raises(Exception, match="made to fail"):
        await_all([endless, failing])
    assert not endless.isActive
