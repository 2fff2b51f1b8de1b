"""Labelled console output of a stream, for watching a job while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.sinks import tables as sink

TAP_SCHEMA = "label string, seq bigint, city string, window_start timestamp, created_at timestamp_ntz"


def console_tap(stream: DataFrame, label: str, output_mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Print each micro-batch of ``stream`` with a ``tap`` column holding ``label``."""
    return (
        stream.withColumn("tap", F.lit(label))
        .writeStream.outputMode(output_mode)
        .format("console")
        .option("truncate", "false")
        .option("numRows", rows)
        .start()
    )


def tap_batch(batch: DataFrame, batch_id: int, label: str, path: str, rows: int = 20) -> None:
    """Print the first ``rows`` of a micro-batch under ``label`` and keep all
    of it in the table at ``path``. A repeated batch replaces itself there."""
    absent = {"seq": "bigint", "window_start": "timestamp"}
    shown = batch.select(
        F.lit(label).alias("label"),
        *[
            F.lit(None).cast(absent[c]).alias(c) if c in absent and c not in batch.columns else F.col(c)
            for c in ("seq", "city", "window_start", "created_at")
        ],
    ).persist()
    sink.write_batch(shown, path, batch_id)
    print(label)
    shown.drop("label").show(rows, truncate=False)
    shown.unpersist()
