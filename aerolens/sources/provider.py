"""The provider's answers for the catalog as a Spark data source.

``spark.read.format("provider_feed")`` gives all answers at once and
``spark.readStream`` gives them in order of time. Both read the same folder,
which ``store_answers`` fills: files that follow one another in time, and an
index with the span of each. A stream's progress is the time and id of the last
answer read, and it opens only the files that hold later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from aerolens.sinks import tables as sink

FORMAT = "provider_feed"
ANSWERS = "location_id bigint, recording_id bigint, endpoint string, recorded_at timestamp, status int, body string"


def store_answers(catalog: DataFrame, recordings: DataFrame, folder: str) -> None:
    """Write every answer for every row of ``catalog`` to ``folder``. A
    recording answers a location with its coordinates."""
    spark = catalog.sparkSession
    places = catalog.select("location_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    same = (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lon"))
    answers = recordings.join(places, same).select(
        "location_id", "recording_id", "endpoint", F.unix_micros("recorded_at").alias("recorded_us"), "status", "body"
    )
    in_time = ["recorded_us", "recording_id"]
    sink.overwrite(answers.repartitionByRange(*in_time).sortWithinPartitions(*in_time), f"{folder}/answers")
    stored = spark.read.schema(answers.schema).parquet(f"{folder}/answers")
    first, last = (edge(F.struct(*in_time)).alias(name) for edge, name in ((F.min, "first"), (F.max, "last")))
    spans = stored.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file")).agg(first, last)
    sink.overwrite(spans.coalesce(1), f"{folder}/index")


def provider_source() -> type[DataSource]:
    """The data source's class. It is a local one, so that it travels to the
    workers by value."""

    def open_folder(uri: str):
        from pyarrow import fs

        return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    class Answers(InputPartition):
        """The answers of one file after one moment and up to another, each
        given as (microseconds, recording id)."""

        def __init__(self, file: str, after: tuple[int, int], upto: tuple[int, int]):
            self.file, self.after, self.upto = file, after, upto

    class Folder:
        def __init__(self, folder: str):
            self.folder = folder

        def spans(self) -> list[dict]:
            import pyarrow.parquet as pq

            files, path = open_folder(f"{self.folder}/index")
            return pq.read_table(path, filesystem=files).to_pylist()

        def parts(self, after: tuple[int, int], upto: tuple[int, int]) -> list[Answers]:
            return [
                Answers(span["file"], after, upto) for span in self.spans()
                if tuple(span["last"].values()) > after and tuple(span["first"].values()) <= upto
            ]

        def read(self, part: Answers | None):
            if part is None:  # What Spark passes for an empty list of parts.
                return
            import pyarrow as pa
            import pyarrow.compute as pc
            import pyarrow.parquet as pq

            def later(at, id, moment):
                return pc.or_(pc.greater(at, moment[0]), pc.and_(pc.equal(at, moment[0]), pc.greater(id, moment[1])))

            files, path = open_folder(f"{self.folder}/answers/{part.file}")
            with files.open_input_file(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=4096):
                    at, id = batch.column("recorded_us"), batch.column("recording_id")
                    batch = batch.filter(pc.and_(later(at, id, part.after), pc.invert(later(at, id, part.upto))))
                    columns = {name: batch.column(name) for name in batch.schema.names}
                    columns["recorded_us"] = columns["recorded_us"].cast(pa.timestamp("us", "UTC"))
                    names = ["recorded_at" if name == "recorded_us" else name for name in columns]
                    yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    start, end = (-(2**62), 0), (2**62, 0)

    class Reader(Folder, DataSourceReader):
        def partitions(self):
            return self.parts(start, end)

    class StreamReader(Folder, DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"recorded_us": start[0], "recording_id": start[1]}

        def latestOffset(self) -> dict:
            last = max((tuple(span["last"].values()) for span in self.spans()), default=start)
            return {"recorded_us": last[0], "recording_id": last[1]}

        def partitions(self, start: dict, end: dict):
            return self.parts(*((moment["recorded_us"], moment["recording_id"]) for moment in (start, end)))

    class ProviderFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return ANSWERS

        def reader(self, schema):
            return Reader(self.options["path"])

        def streamReader(self, schema):
            return StreamReader(self.options["path"])

    return ProviderFeed


def register(spark: SparkSession) -> None:
    """Make the format known to the session."""
    spark.dataSource.register(provider_source())
