"""Catalog CSV reading and the envelope readers."""

from pyspark.sql import functions as F

from aerolens.sources.catalog import read_catalog_csv
from aerolens.sources.tables import read_table, stream_table


def test_catalog_csv_declared_schema(spark, tmp_path):
    path = tmp_path / "cities.csv"
    # made-up catalog rows for the test, including a blank name and a bad latitude
    path.write_text("name,country_name,latitude,longitude\nZürich ,CH,47.37,8.54\n,XX,1.0,2.0\nBad,YY,95.0,not-a-number\n")
    df = read_catalog_csv(spark, str(path))
    assert df.columns == ["location_id", "name", "country_name", "latitude", "longitude"]
    rows = df.orderBy("latitude").collect()
    assert [r.name for r in rows] == [None, "Zürich ", "Bad"]
    assert rows[2].latitude == 95.0 and rows[2].longitude is None
    assert df.select("location_id").distinct().count() == 3


def test_stream_reader_sees_the_same_rows(spark, small_dir, tmp_path):
    batch = read_table(spark, small_dir, "air_messages")
    stream = stream_table(spark, small_dir, "air_messages")
    q = stream.writeStream.format("memory").queryName("air_envelope").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.table("air_envelope")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
    assert batch.where(F.col("seq").isNull()).count() == 0


def test_kafka_records_become_envelopes(spark):
    import datetime as dt

    from aerolens.sources.kafka import _envelope

    # made-up records shaped like the Kafka source's rows (binary key and value)
    records = spark.createDataFrame(
        [("Zürich".encode(), '{"city": "Zürich"}'.encode(), "weather-topic", 0, 41, dt.datetime(2025, 9, 24, 10, 0)),
         (None, b"{}", "weather-topic", 1, 7, dt.datetime(2025, 9, 24, 10, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    env = _envelope(records)
    assert env.columns == ["seq", "key", "value", "ingest_ts"]
    rows = sorted(env.collect(), key=lambda r: r.seq)
    assert [(r.seq, r.key, r.value) for r in rows] == [
        (7 * 65536 + 1, None, "{}"), (41 * 65536, "Zürich", '{"city": "Zürich"}')
    ]
