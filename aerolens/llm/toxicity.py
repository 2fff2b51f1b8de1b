"""Toxicity scores from character n-grams weighted by naive Bayes ratios.

A text's features are the character n-grams that it holds, hashed into a
fixed number of buckets. Each feature's value is the log ratio of its
smoothed shares in toxic and clean labelled texts; a logistic model over
those values gives the score. Only the buckets that tell the classes apart
best take part, so a long harmless text does not add up noise.

The labelled rows are cut to ``sample_rows`` by a hash of their id. Nothing
else is sampled: whole texts are read for fitting and scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import text as T
from aerolens.llm.tables import held_out, labelled_sample, read_table
from aerolens.llm.workers import map_batches, ship


@dataclass(frozen=True)
class Settings:
    """``sample_rows``: most labelled rows to fit on; ``features``: buckets
    that take part; ``penalty``: strength of the quadratic penalty."""

    sizes: tuple[int, ...] = (4, 5, 6)
    bucket_bits: int = 20
    sample_rows: int = 20_000
    features: int = 1000
    penalty: float = 1e-3
    steps: int = 400


def grams(data: np.ndarray, offsets: np.ndarray, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket at every start position, and those
    positions. N-grams do not cross from one text to the next."""
    prefix = T.prefix_hash(T.LOWER[data])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for size in settings.sizes:
        start = np.flatnonzero(left >= size)
        code = T.span_hash(prefix, start, start + size)
        yield (code >> np.uint64(64 - settings.bucket_bits)).astype(np.int64), start


def held_buckets(column: pa.Array, chosen: np.ndarray, settings: Settings) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of texts: its first index and length, and the distinct pairs
    of (text, position in ``chosen``) that occur. ``chosen`` maps a bucket to
    its position, or -1."""
    for at, data, offsets in T.blocks(column):
        found = []
        for bucket, start in grams(data, offsets, settings):
            place = chosen[bucket]
            hit = np.flatnonzero(place >= 0)
            owner = np.searchsorted(offsets, start[hit], "right") - 1
            found.append(owner * len(chosen) + place[hit])
        pairs = T.distinct(np.concatenate(found))
        yield at, len(offsets) - 1, pairs // len(chosen), pairs % len(chosen)


@dataclass
class Model:
    settings: Settings
    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.bias)
        for at, size, owner, place in held_buckets(column, self.chosen, self.settings):
            out[at : at + size] += np.bincount(owner, self.weights[place], size)
        return 1 / (1 + np.exp(-out))


def _bucket_counts(labelled: DataFrame, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """In how many clean and toxic texts each bucket occurs."""
    every = np.arange(1 << settings.bucket_bits, dtype=np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(every)), np.int64)
        for batch in batches:
            label = batch.column("label").to_numpy()
            for at, _, owner, bucket in held_buckets(batch.column("text"), every, settings):
                toxic = label[at + owner] == 1
                np.add.at(total[1], bucket[toxic], 1)
                np.add.at(total[0], bucket[~toxic], 1)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch({"bucket": used, "clean": total[0, used], "toxic": total[1, used]})

    rows = map_batches(labelled, count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).toArrow()
    clean, toxic = np.zeros(len(every)), np.zeros(len(every))
    clean[rows.column("bucket").to_numpy()] = rows.column("clean").to_numpy()
    toxic[rows.column("bucket").to_numpy()] = rows.column("toxic").to_numpy()
    return clean, toxic


def fit(labelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on ``labelled`` (text, label 0 or 1). With rows of one class or
    none, every text gets that class's share, or 0.5, as its score."""
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    nothing = np.full(1 << settings.bucket_bits, -1, np.int32)
    if not n_clean or not n_toxic:
        return Model(settings, nothing, np.zeros(0), float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))
    clean, toxic = _bucket_counts(labelled, settings)
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    share = (clean + toxic) / (n_clean + n_toxic)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_clean + 1 / n_toxic))
    evidence = np.where(clean + toxic >= 3, np.abs(toxic / n_toxic - clean / n_clean) / spread, 0)
    best = np.argsort(-evidence)[: settings.features]
    best = np.sort(best[evidence[best] > 0])
    chosen = nothing.copy()
    chosen[best] = np.arange(len(best))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, size, owner, place in held_buckets(batch.column("text"), chosen, settings):
                yield pa.record_batch({
                    "label": batch.column("label").slice(at, size),
                    "held": pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(size + 1)).astype(np.int32), place.astype(np.int32)),
                })

    rows = map_batches(labelled, hold, "label int, held array<int>").toArrow().combine_chunks()
    label, held = rows.column("label").to_numpy().astype(np.float32), rows.column("held").combine_chunks()
    x = np.zeros((len(label), len(best) + 1), np.float32)
    lengths = np.diff(held.offsets.to_numpy())
    x[np.repeat(np.arange(len(label)), lengths), held.flatten().to_numpy()] = 1
    x[:, :-1] *= ratio[best]
    x[:, -1] = 1
    w = _logistic(x, label, settings)
    return Model(settings, chosen, w[:-1] * ratio[best], float(w[-1]))


def _logistic(x: np.ndarray, label: np.ndarray, settings: Settings) -> np.ndarray:
    """Accelerated gradient descent; the last column, the bias, goes free of
    the penalty."""
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        direction = (x @ direction) @ x
        bound = float(np.linalg.norm(direction))
        direction /= np.float32(bound)
    step = 1 / (bound / len(label) / 4 + settings.penalty)
    free = np.append(np.full(x.shape[1] - 1, settings.penalty), 0).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(settings.steps):
        error = 1 / (1 + np.exp(-(x @ ahead))) - label
        new = ahead - np.float32(step) * (error @ x / np.float32(len(label)) + free * ahead)
        ahead, w = new + np.float32(i / (i + 3)) * (new - w), new
    return w


def score_column(spark: SparkSession, model: Model, text: Column) -> Column:
    """The toxicity score of ``text``; null counts as empty."""
    ship(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(column))

    return score(text)


def fit_documents(spark: SparkSession, tables_dir: str, settings: Settings = Settings()) -> Model:
    """Fit on the labelled documents whose id's CRC-32 leaves a remainder
    other than 2 when divided by 4."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return fit(labelled_sample(docs, labels, "toxic", held_out("doc_id", 4, 2), settings.sample_rows), settings)


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity score of every document, and whether it reaches
    ``threshold``."""
    model = fit_documents(spark, tables_dir)
    scored = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long"), held_out("doc_id", 4, 2).alias("held_out"), score_column(spark, model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
