"""Running this package's functions in Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKAGE = Path(__file__).resolve().parent.parent


def ship(spark: SparkSession) -> None:
    """Let the workers import this package: Spark's own file server hands
    it out as an archive, once per application. A package that was submitted
    with ``--py-files`` is there already."""
    sc = spark.sparkContext
    if getattr(sc, "_aerolens_shipped", False) or not PACKAGE.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="aerolens-")) / "aerolens_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(PACKAGE.parent))
    sc.addPyFile(str(archive))
    sc._aerolens_shipped = True


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with a function that uses this package."""
    ship(df.sparkSession)
    return df.mapInArrow(function, schema)
