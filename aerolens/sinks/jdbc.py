"""Serving tables in a relational database through Spark's JDBC writer.

The database's JDBC driver must be on the classpath. Rows are appended in
insert batches of ``batch_size``; every row is written, including a final
partial batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def append_rows(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 50,
    connections: int = 8,
) -> None:
    """Append ``rows`` to ``table`` with at most ``connections`` writers."""
    (
        rows.coalesce(connections)
        .write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties)
    )


def appender(url: str, properties: dict[str, str], batch_size: int = 50) -> Callable[[DataFrame, str, int], None]:
    """For the serving loads: append each batch to the database's table of the
    same name. A batch that comes again within this run is skipped; one that a
    crash cut off is sent again by the next run, so a database that must not
    hold a row twice needs a unique key on its tables."""
    sent = set()

    def append(rows: DataFrame, table: str, batch_id: int) -> None:
        if (table, batch_id) not in sent:
            append_rows(rows, url, table, properties, batch_size)
            sent.add((table, batch_id))

    return append
