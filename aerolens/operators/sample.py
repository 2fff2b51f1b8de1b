"""Exact-size stratified sampling that scales with hot strata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 62
BIN_BITS = 12


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``ceil(fraction * m)`` rows of each stratum of ``m`` rows.

    Each row gets a pseudo-random rank from a hash of its id and the seed,
    so the choice is repeatable and independent of row order. The sample is
    every row up to its stratum's last rank. That rank is found without
    sorting whole strata: a histogram of ranks names the bin that holds it,
    and only the rows of that bin are ordered. This first pass reads ids and
    strata alone; the other columns are read once, for the final filter.
    """
    rank = F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    ranks = df.select(F.col(stratum).alias("stratum"), rank.alias("rank"), F.col(id_col).alias("id")).withColumn(
        "bin", F.shiftright("rank", HASH_BITS - BIN_BITS)
    )

    bins = ranks.groupBy("stratum", "bin").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("stratum")
    upto = F.sum("rows").over(whole.orderBy("bin"))
    wanted = F.ceil(F.lit(fraction) * F.sum("rows").over(whole)).cast("long")
    missing = F.col("wanted") - (F.col("upto") - F.col("rows"))
    last_bins = (
        bins.select("stratum", "bin", "rows", upto.alias("upto"), wanted.alias("wanted"))
        .where(missing.between(F.lit(1), F.col("rows")))
        .select(F.col("stratum").alias("of"), F.col("bin").alias("last_bin"), missing.alias("missing"))
    )
    in_bin = ranks.join(last_bins, F.col("stratum").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin")))
    place = F.row_number().over(Window.partitionBy("stratum").orderBy("rank", "id"))
    last = in_bin.withColumn("place", place).where(F.col("place") == F.col("missing")).select(
        F.col("stratum").alias("__of"), F.struct("rank", "id").alias("__last")
    )
    taken = F.struct(rank.alias("rank"), F.col(id_col).alias("id")) <= F.col("__last")
    return df.join(last, F.col(stratum).eqNullSafe(F.col("__of")) & taken).select(*df.columns)
