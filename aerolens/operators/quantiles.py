"""Exact medians and percentiles from value histograms.

A median per group over raw rows would merge every task's partial state
for a group in one reducer. Counting rows per (group, value) first spreads
a hot group over its distinct values; the median is then read from the
cumulative counts of one small histogram per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows per (groups, value), combined map-side."""
    return df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("count"))


def median_from_histogram(hist: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """Median per group from (groups, value, count) rows; the mean of the two
    middle values when the count is even."""
    groups = list(groups)
    w = Window.partitionBy(*groups).orderBy(value)
    ranked = hist.select(
        *groups,
        value,
        F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__upto"),
        F.sum("count").over(Window.partitionBy(*groups)).alias("__n"),
    )
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    picked = ranked.groupBy(*groups).agg(
        F.min(F.when(F.col("__upto") >= lo, F.col(value))).alias("__lo"),
        F.min(F.when(F.col("__upto") >= hi, F.col(value))).alias("__hi"),
    )
    return picked.select(*groups, ((F.col("__lo") + F.col("__hi")) / F.lit(2.0)).alias(out))


def percentiles_from_histogram(hist: DataFrame, groups: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles per group from (groups, value, count) rows.

    Column ``name`` of ``percents`` is the smallest value that at least that
    percentage of the group's rows does not exceed; ``count`` is their number.
    """
    whole = Window.partitionBy(*groups)
    ranked = hist.select(
        *groups, value, "count",
        F.sum("count").over(whole.orderBy(value)).alias("__upto"),
        F.sum("count").over(whole).alias("__n"),
    )
    return ranked.groupBy(*groups).agg(
        F.sum("count").alias("count"),
        *[
            F.min(F.when(F.col("__upto") * 100 >= F.col("__n") * percent, F.col(value))).alias(name)
            for name, percent in percents.items()
        ],
    )


def thin_histogram(hist: DataFrame, groups: Sequence[str], value: str, steps: int = 50) -> DataFrame:
    """A summary of each group's histogram in at most ``steps`` rows and one more.

    Of n rows, every (n / steps + 1)th in order of value and the last are kept,
    each with the count of those passed over before it. Summaries of several
    groups can be put together like histograms. A percentile read from them is
    one of the values, and its rank is off by at most the sum of n / steps,
    rounded down for each group; groups of fewer than ``steps`` rows are exact.
    """
    whole = Window.partitionBy(*groups)
    ranked = hist.select(
        *groups, value, "count", F.sum("count").over(whole.orderBy(value)).alias("__upto"), F.sum("count").over(whole).alias("__n")
    )
    step = F.floor(F.col("__n") / steps) + 1
    passed = F.floor(F.col("__upto") / step) > F.floor((F.col("__upto") - F.col("count")) / step)
    kept = ranked.where(passed | (F.col("__upto") == F.col("__n")))
    before = F.lag("__upto", 1, 0).over(whole.orderBy(value))
    return kept.select(*groups, value, (F.col("__upto") - before).alias("count"))
