"""Mixing sources to target weights.

The words of the mix are dealt out in equal blocks. Sainte-Laguë's rule gives
each block to the source whose target, divided by one more than twice the
blocks that it has, is the highest, so every source gets a whole number of
blocks near its target. A source's blocks are dealt to its shards by the same
rule, from the words that each shard holds.

A shard lays out its documents in a seeded random order, end to end and again
for every repeat, and the mix takes its blocks from the front. So documents
are drawn at random, and at most one of them is cut at a repeat's end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from aerolens.llm import text as T
from aerolens.llm.tables import read_table, stored
from aerolens.llm.workers import ship


@dataclass(frozen=True)
class Settings:
    """``share``: words of the mix for each word of the documents;
    ``repeats``: how often the mix can read a source; ``block_words``: words of
    a block; ``shard_words`` and ``most_shards``: how finely a source is cut.
    The shards' sizes are all that leaves the cluster, so ``most_shards``
    bounds that for each source."""

    share: float = 1.5
    repeats: float = 2.0
    block_words: int = 16
    shard_words: int = 1 << 20
    most_shards: int = 4096
    seed: int = 20_240_229


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of each text end, a word being a run without white space."""
    solid = np.append(~T.SPACE[data], False)
    ends = solid[:-1] & ~solid[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = solid[last]
    return np.flatnonzero(ends) + 1


@F.arrow_udf(LongType())
def _count_words(column: pa.Array) -> pa.Array:
    counts = [np.diff(np.searchsorted(_word_ends(data, offsets), offsets, "right")) for _, data, offsets in T.blocks(column)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))


@F.arrow_udf(StringType())
def _first_words(column: pa.Array, words: pa.Array) -> pa.Array:
    out = []
    for text, n in zip(column, words.to_pylist()):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        ends = _word_ends(data, np.array([0, len(data)]))
        out.append(data[: ends[n - 1]].tobytes().decode() if 0 < n < len(ends) else text.as_py())
    return pa.array(out, pa.string())


def word_targets(words: np.ndarray, weights: np.ndarray, share: float, repeats: float) -> np.ndarray:
    """Words that the mix should take of each source: ``share`` of all words,
    divided by weight. No source is read more than ``repeats`` times; what
    that leaves over goes to the others by weight."""
    most, target = repeats * words, np.zeros(len(words))
    rest, free = share * words.sum(), np.ones(len(words), bool)
    while free.any():
        offer = rest * weights / weights[free].sum()
        over = free & (offer > most)
        if not over.any():
            target[free] = offer[free]
            break
        target[over] = most[over]
        rest -= most[over].sum()
        free &= ~over
    return target


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: each seat goes to the highest quotient of ``votes`` and
    1, 3, 5 and so on, but nobody gets more than ``most``. Of equal quotients
    the first wins."""
    seats = min(seats, int(most.sum()))
    if not seats:
        return np.zeros(len(votes), np.int64)

    def reached(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2), most)

    # The quotient at which the seats run out, narrowed down by halves.
    low, high = float((votes / (2 * most + 1))[votes > 0].min()) / 2, float(votes.max()) * 2
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if reached(middle).sum() > seats else (low, middle)
    held = reached(high)
    while (left := seats - int(held.sum())) > 0:
        quotient = np.where(held < most, votes / (2 * held + 1), -1)
        held[np.argsort(-quotient, kind="stable")[: min(left, int((held < most).sum()))]] += 1
    return held.astype(np.int64)


def _quotas(shards: pa.Table, weights: Sequence[float], settings: Settings) -> pa.Table:
    """How many words the mix takes from each shard (``source``, ``shard``,
    ``shard_words``), with its source's size and target."""
    names = shards.column("source").to_pylist()
    order = sorted(set(names), key=lambda name: (name is None, name or ""))
    place = {name: i for i, name in enumerate(order)}
    of = np.array([place[name] for name in names], np.int64)
    held = shards.column("shard_words").to_numpy().astype(np.float64)
    words = np.bincount(of, held, len(order))
    target = word_targets(words, np.resize(np.asarray(weights, float), len(order)), settings.share, settings.repeats)
    block = settings.block_words
    blocks = apportion(target, round(target.sum() / block), np.ceil(settings.repeats * words / block))
    quota = np.zeros(len(of), np.int64)
    by_source = np.argsort(of, kind="stable")
    edges = np.searchsorted(of[by_source], np.arange(len(order) + 1))
    for i in range(len(order)):
        own = by_source[edges[i] : edges[i + 1]]
        quota[own] = apportion(held[own], int(blocks[i]), np.ceil(settings.repeats * held[own] / block)) * block
    return pa.table({
        "source": shards.column("source"), "shard": shards.column("shard"), "shard_words": shards.column("shard_words"),
        "source_size": words[of].astype(np.int64), "target": target[of], "quota": quota,
    })


def _row_key(settings: Settings) -> Column:
    """A seeded hash of a row's id and text: the order in which rows are drawn."""
    return F.xxhash64(F.lit(settings.seed), "doc_id", "text")


def mix(docs: DataFrame, weights: Sequence[float], settings: Settings = Settings()) -> DataFrame:
    """Which words of ``docs`` (doc_id, source, text) the mix takes.

    ``weights`` belong to the sources in code point order, null last, and
    start again when they run out. One row for each row of ``docs``:
    ``doc_id``, ``source``, ``row_key``, ``size`` in words, ``source_size``,
    the source's ``target``, and ``reads``, the number of words taken, from
    the start, each time that the mix reads the document. Null text has no
    words. Rows that repeat both id and text are drawn one by one. The same
    rows give the same mix, however they are partitioned.
    """
    ship(docs.sparkSession)
    rows = stored(
        docs.select("doc_id", "source", _row_key(settings).alias("row_key"), _count_words("text").alias("size"))
        .groupBy("doc_id", "source", "row_key", "size").agg(F.count("*").alias("copies"))
    )
    finest = rows.groupBy("source").agg(
        F.least(F.lit(settings.most_shards), F.ceil(F.sum(F.col("size") * F.col("copies")) / settings.shard_words) + 1).alias("shards")
    ).withColumnRenamed("source", "own")
    dealt = rows.join(finest, F.col("source").eqNullSafe(F.col("own"))).withColumn("shard", F.pmod("row_key", "shards")).drop("own", "shards")
    sizes = dealt.groupBy("source", "shard").agg(F.sum(F.col("size") * F.col("copies")).alias("shard_words")).toArrow()
    quotas = docs.sparkSession.createDataFrame(_quotas(sizes, weights, settings)).withColumnsRenamed({"source": "own", "shard": "own_shard"})

    drawn = dealt.join(quotas, F.col("source").eqNullSafe(F.col("own")) & (F.col("shard") == F.col("own_shard")))
    length = F.col("size") * F.col("copies")
    in_order = Window.partitionBy("source", "shard").orderBy("row_key", "doc_id", "size")
    upto = F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    each = drawn.withColumn("start", upto - length).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)))
    first = F.col("start") + F.col("copy") * F.col("size")
    passes = F.sequence(F.lit(0), F.lit(int(np.ceil(settings.repeats)) - 1))
    taken = F.transform(passes, lambda p: F.least(F.col("size"), F.greatest(F.lit(0), F.col("quota") - p * F.col("shard_words") - first)))
    return each.select("doc_id", "source", "row_key", "size", "source_size", "target", F.filter(taken, lambda n: n > 0).alias("reads"))


def mixed_texts(docs: DataFrame, weights: Sequence[float], settings: Settings = Settings()) -> DataFrame:
    """The texts of the mix: ``doc_id``, ``source``, ``text``, one row each
    time that a document is read. A document cut by its quota keeps the layout
    of the words that are left."""
    taken = mix(docs, weights, settings).select(
        F.col("doc_id").alias("id"), F.col("row_key").alias("key"), F.explode("reads").alias("words"), "size"
    )
    texts = docs.select("doc_id", "source", "text", _row_key(settings).alias("row_key")).dropDuplicates(["doc_id", "source", "row_key"])
    both = texts.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")))
    return both.select("doc_id", "source", F.when(F.col("words") < F.col("size"), _first_words("text", "words")).otherwise(F.col("text")).alias("text"))


def document_mix(spark: SparkSession, tables_dir: str, weights: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """How many words of each document a mix of all sources takes, at one and
    a half times the words that there are."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "source", "text")
    return mix(docs, weights).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("reads", F.lit(0).cast("long"), lambda total, n: total + n).alias("taken"),
    )
