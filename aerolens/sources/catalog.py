"""The city catalog: a CSV with a header row, or its Parquet copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.schemas import LOCATIONS_CSV
from aerolens.sources.tables import read_table


def read_catalog_csv(spark: SparkSession, path: str, schema: str = LOCATIONS_CSV) -> DataFrame:
    """Read the catalog CSV with its declared schema, header row first.

    A file that has no ids gets a ``location_id`` from a hash of the row's
    name, country and coordinates, numbered where a row is repeated, so ids
    do not depend on how the file is split or ordered. Pass
    ``schema=LOCATIONS`` for a file that has them.
    """
    reader = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
    df = reader.csv(path)
    if "location_id" in df.columns:
        return df
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    numbered = copies.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return numbered.select(F.xxhash64(*df.columns, "copy").alias("location_id"), *df.columns)


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "locations")
