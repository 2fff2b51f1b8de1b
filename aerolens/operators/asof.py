"""As-of joins: each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.clock import floor_to


def latest_before(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], time_col: str, order_col: str, out: str, block_seconds: int = 3600
) -> DataFrame:
    """Add ``out`` to ``rows``: the latest row of ``other`` with the same
    ``keys`` whose ``time_col`` is not later, as a struct, or NULL. Of rows of
    one time, that with the largest ``order_col`` counts. Both tables need
    these columns.

    A key's timeline is cut into blocks of ``block_seconds``, so that a busy
    key is spread over as many tasks as it has blocks. What was the latest row
    when a block began comes from a table with one row for each block.
    """
    keys = list(keys)
    block = [*keys, "__block"]
    moment = F.struct(F.col(time_col), F.col(order_col))
    known = F.struct(*[F.col(c) for c in other.columns])
    found = other.select(*keys, time_col, moment.alias("__at"), known.alias(out), F.lit(None).cast(rows.schema).alias("__row"))
    asked = rows.select(*keys, time_col, F.lit(None).cast(found.schema["__at"].dataType).alias("__at"),
                        F.lit(None).cast(found.schema[out].dataType).alias(out), F.struct(*rows.columns).alias("__row"))
    # Kept in the shared folder: both steps below need it, and reading the inputs may be costly.
    timeline = found.unionByName(asked).withColumn("__block", floor_to(F.col(time_col), block_seconds)).checkpoint()

    last = timeline.groupBy(*block).agg(F.max_by(out, "__at").alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(*[F.col(c).alias(f"__b{i}") for i, c in enumerate(block)], F.last("__last", ignorenulls=True).over(earlier).alias("__before"))

    # Rows of ``other`` come before those that ask at the same time.
    in_time = Window.partitionBy(*block).orderBy(time_col, F.col("__row").isNotNull(), "__at")
    inside = timeline.withColumn(out, F.last(out, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    same = [F.col(c).eqNullSafe(F.col(f"__b{i}")) for i, c in enumerate(block)]
    return inside.where(F.col("__row").isNotNull()).join(before, same, "left").select("__row.*", F.coalesce(out, "__before").alias(out))
