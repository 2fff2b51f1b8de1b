"""Ordered-series operators: runs, gaps, sessions and running maxima.

Window functions here are partitioned by an entity and a bounded time
bucket wherever the input is raw messages, so one hot key never puts all of
its rows into a single task. Per-entity windows are used only over window
summaries, whose size grows with elapsed time, not with message volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.clock import MICROS_PER_SECOND, WINDOW_SECONDS


def window_index(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Whole number of ``seconds`` windows since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def index_to_start(idx: Column, seconds: int = WINDOW_SECONDS) -> Column:
    return F.timestamp_micros(idx * F.lit(seconds * MICROS_PER_SECOND))


def runs(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str = "window_start",
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Label maximal runs of consecutive windows per key (gaps and islands).

    Adds ``run_id``: equal for windows whose starts are exactly ``seconds``
    apart without a hole. Input rows must be unique per key and start.
    """
    idx = window_index(F.col(start_col), seconds)
    w = Window.partitionBy(*keys).orderBy(F.col(start_col))
    return df.withColumn("__idx", idx).withColumn(
        "run_id", F.col("__idx") - F.row_number().over(w)
    ).drop("__idx")


def gaps(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str = "window_start",
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Holes between consecutive present windows per key.

    Returns keys, ``gap_first`` (start of the first missing window),
    ``missing`` (number of missing windows) and the neighbouring present
    starts ``prev_start`` and ``next_start``.
    """
    idx = window_index(F.col(start_col), seconds)
    w = Window.partitionBy(*keys).orderBy(F.col(start_col))
    with_prev = df.select(
        *keys,
        F.col(start_col).alias("next_start"),
        idx.alias("__idx"),
        F.lag(idx).over(w).alias("__prev_idx"),
        F.lag(F.col(start_col)).over(w).alias("prev_start"),
    )
    missing = F.col("__idx") - F.col("__prev_idx") - F.lit(1)
    return with_prev.where(missing > 0).select(
        *keys,
        index_to_start(F.col("__prev_idx") + F.lit(1), seconds).alias("gap_first"),
        missing.alias("missing"),
        "prev_start",
        "next_start",
    )


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Split each key's rows into sessions separated by silences of at least
    ``gap_seconds``; equal timestamps share a session.

    Returns keys, ``session_start`` (first timestamp), ``session_last`` (last
    timestamp) and ``rows``.

    Rows of one key in one time bucket as long as the gap always share a
    session, so they are first combined into one row per key and bucket.
    What is left to order grows with elapsed time, not with messages.
    """
    keys = list(keys)
    gap_micros = F.lit(gap_seconds * MICROS_PER_SECOND)
    t = F.unix_micros(F.col(ts_col))
    buckets = df.groupBy(*keys, (t - F.pmod(t, gap_micros)).alias("bucket")).agg(
        F.min(t).alias("first_t"), F.max(t).alias("last_t"), F.count(F.lit(1)).alias("rows")
    )
    in_time = Window.partitionBy(*keys).orderBy("bucket")
    silence = F.col("first_t") - F.lag("last_t").over(in_time)
    opens = F.when(silence < gap_micros, 0).otherwise(1)
    numbered = buckets.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_time))
    return numbered.groupBy(*keys, "session").agg(
        F.timestamp_micros(F.min("first_t")).alias("session_start"),
        F.timestamp_micros(F.max("last_t")).alias("session_last"),
        F.sum("rows").alias("rows"),
    ).drop("session")


def prior_max(
    df: DataFrame,
    partition: Sequence[str],
    order_col: str,
    value_col: str,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add ``prior_max``, the largest ``value_col`` among rows of the same
    partition with a smaller ``order_col`` (NULL for the first row), and
    ``rows_before``, their number.

    A running maximum over a whole table in arrival order would run in one
    task. Instead each range of the integer ``order_col`` that holds about
    ``block_rows`` rows computes its running maximum on its own, and what lies
    before it comes from a table with one row per range. Partitions are meant
    to be few, such as topics: their extents are sent to every task.
    """
    partition = list(partition)
    order = F.col(order_col)
    extent = df.groupBy(*partition).agg(F.min(order).alias("__first"), ((F.max(order) - F.min(order) + 1) / F.count(order)).alias("__step"))
    block = F.floor((order - F.col("__first")) / F.greatest(F.col("__step") * block_rows, F.lit(1.0)))
    tagged = df.join(F.broadcast(extent), partition).withColumn("__block", block).drop("__first", "__step")

    blocks = tagged.groupBy(*partition, "__block").agg(F.max(value_col).alias("__bmax"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(*partition).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        *partition, "__block", F.max("__bmax").over(earlier).alias("__before"), F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__count")
    )
    inside = Window.partitionBy(*partition, "__block").orderBy(order_col)
    ranked = tagged.withColumns({
        "__inside": F.max(value_col).over(inside.rowsBetween(Window.unboundedPreceding, -1)), "__place": F.row_number().over(inside) - 1
    })
    return ranked.join(before, [*partition, "__block"], "left").withColumns({
        "prior_max": F.greatest("__inside", "__before"), "rows_before": F.col("__count") + F.col("__place")
    }).drop("__block", "__inside", "__place", "__before", "__count")
