"""Read the project tables as batch or streaming DataFrames.

Every read declares its schema, so a scan never infers types and column
pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Session setting: how many partitions tables of JSON text are spread over
# before they are parsed. Unset, a scan keeps its own splits, which is right
# for tables of many files; set it where a table is one small file.
PARSE_PARTITIONS = "spark.aerolens.parse.partitions"

# Tables whose rows carry JSON text that every job parses.
JSON_TABLES = {
    "weather_messages", "air_messages", "weather_summaries", "air_summaries",
    "weather_responses", "air_responses",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table under ``base_dir`` with its declared schema.

    Tables of JSON text follow the ``PARSE_PARTITIONS`` setting.
    """
    return _spread(spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name)), name)


def _spread(df: DataFrame, name: str) -> DataFrame:
    """``df`` spread as ``PARSE_PARTITIONS`` says. Hashing the unique first
    column keeps the spread the same when a task is retried."""
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions), df.columns[0]) if partitions and name in JSON_TABLES else df


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a file or a folder.

    The file source lists a glob, and a one-character class matches the
    same name, so ``x.parquet`` works whether it is one file or a folder
    of part files that keeps growing.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: every new file becomes input. Tables of
    JSON text follow the ``PARSE_PARTITIONS`` setting."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _spread(reader.parquet(stream_path(table_path(base_dir, name))), name)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landing folder of Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
