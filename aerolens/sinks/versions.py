"""The city catalog with its history.

Each version of a location holds from ``valid_from`` (NULL: always) up to
``valid_to`` (NULL: still). A change closes one version and opens the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.sinks import tables as sink

FIELDS = ["name", "country_name", "latitude", "longitude"]
VERSIONS = (
    "location_id bigint, name string, country_name string, latitude double, longitude double, "
    "valid_from timestamp, valid_to timestamp, is_current boolean"
)


def record_catalog(
    spark: SparkSession, catalog: DataFrame, path: str, since: Column, edited: Column | None = None
) -> DataFrame:
    """Add what has changed in ``catalog`` to the versions at ``path``, and
    return them. ``since`` tells from when on a row of the catalog holds.

    A row gets a new version if it differs from its last one, or where
    ``edited`` says so for a catalog that knows. Recording the same catalog
    again changes nothing. A location that is no longer in the catalog keeps its
    last version, as its old readings do.
    """
    sink.finish_replacement(spark, path, "is_current", VERSIONS)
    versions = sink.read_or_empty(spark, path, VERSIONS)
    edited = F.lit(False) if edited is None else edited
    new = catalog.select(
        F.col("location_id").alias("id"), F.struct(*FIELDS).alias("new"), since.cast("timestamp").alias("since"), edited.alias("edited")
    )
    both = versions.where("is_current").join(new, F.col("location_id") == F.col("id"), "full_outer")
    old = F.when(F.col("location_id").isNotNull(), F.struct(*FIELDS))
    changed = F.col("new").isNotNull() & (F.col("edited") | ~old.eqNullSafe(F.col("new")))

    def version(fields: str, valid_from: Column, valid_to: Column, current: Column) -> Column:
        return F.struct(
            F.coalesce("location_id", "id").alias("location_id"), *[F.col(f"{fields}{c}").alias(c) for c in FIELDS],
            valid_from.alias("valid_from"), valid_to.alias("valid_to"), current.alias("is_current"),
        )

    kept = version("", F.col("valid_from"), F.when(changed, F.col("since")), ~changed)
    opened = version("new.", F.col("since"), F.lit(None).cast("timestamp"), F.lit(True))
    rows = F.when(F.col("location_id").isNull(), F.array(opened)).when(changed, F.array(kept, opened)).otherwise(F.array(kept))
    current = both.select(F.explode(rows).alias("version")).select("version.*")
    sink.replace_safely(spark, versions.where("NOT is_current").unionByName(current), path, "is_current", VERSIONS)
    return sink.read_or_empty(spark, path, VERSIONS)


def valid_at(versions: DataFrame, moment: str) -> Column:
    """Whether a version holds at the time in column ``moment``."""
    started = versions["valid_from"].isNull() | (versions["valid_from"] <= F.col(moment))
    return started & (versions["valid_to"].isNull() | (F.col(moment) < versions["valid_to"]))
