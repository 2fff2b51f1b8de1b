"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.sinks.tables import table_exists


def drain(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``batch_fn``, then stop.

    ``availableNow`` splits the backlog into micro-batches by the source's
    limits and commits each one to the checkpoint, so the next run starts
    after the last committed batch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(batch_fn)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while. A query keeps the
    settings that it was started with."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until all ``queries`` have ended. If one fails, the others are
    stopped and its error is raised."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


class RowsRead:
    """Rows that a query has read in each batch of its run.

    Spark keeps only the latest progress updates of a query, so ``note`` is to
    be called in every batch and once more after the last.
    """

    def __init__(self) -> None:
        self.query: StreamingQuery | None = None
        self.by_batch: dict[int, int] = {}

    def note(self) -> None:
        for progress in self.query.recentProgress if self.query else []:
            self.by_batch[progress.batchId] = progress.numInputRows


def rows_in_open_windows(spark: SparkSession, checkpoint: str) -> int:
    """Input rows that a windowed count holds in its state, read from the
    last batch that its checkpoint has committed."""
    if not table_exists(spark, f"{checkpoint}/commits/0"):
        return 0
    # The state reader needs a service that Spark starts with the session's
    # query manager; a restarted application may not have used that yet.
    _ = spark.streams
    state = spark.read.format("statestore").load(checkpoint)
    return state.agg(F.coalesce(F.sum("value.count"), F.lit(0))).first()[0]
