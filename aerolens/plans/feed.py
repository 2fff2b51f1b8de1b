"""Following the provider's answers for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.config import output_path
from aerolens.plans.catalog import lookup_targets
from aerolens.sinks import tables as sink
from aerolens.sources import provider
from aerolens.sources.catalog import read_catalog
from aerolens.sources.tables import read_table
from aerolens.streaming.runner import drain


def stored_feed(spark: SparkSession, base_dir: str) -> str:
    """Bring the recorded answers for the valid catalog locations up to date,
    and return the folder to read with the ``provider_feed`` format."""
    folder = output_path(spark, base_dir, "provider_feed")
    provider.store_answers(lookup_targets(read_catalog(spark, base_dir)), read_table(spark, base_dir, "provider_recordings"), folder)
    provider.register(spark)
    return folder


def provider_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything that the provider has answered for the catalog, followed as
    a stream: each run adds what is later than the last answer it has seen.

    There is a row for each location and each recording with its coordinates,
    failed and cut-off answers included. Names and coordinates have to be valid.
    """
    folder = stored_feed(spark, base_dir)
    seen = f"{folder}/seen"
    answers = spark.readStream.format(provider.FORMAT).load(folder)
    drain(answers, f"{folder}/_checkpoint", lambda batch, batch_id: sink.write_batch(batch, seen, batch_id))
    return sink.read_or_empty(spark, seen, provider.ANSWERS).select(*answers.columns)


# Every recording with the coordinates of a valid location, in DuckDB SQL.
ANSWERS_SQL = r"""
SELECT l.location_id, r.recording_id, r.endpoint, r.recorded_at, r.status, r.body
FROM locations l JOIN provider_recordings r ON r.latitude = l.latitude AND r.longitude = l.longitude
WHERE regexp_matches(l.name, '[^\s]') AND l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180
"""
