"""Quality scores by votes of the nearest labelled texts.

A text is described by its character trigrams, its word lengths and how
often its words repeat, hashed into a fixed number of buckets. Latent
semantic analysis of labelled texts turns that into a short vector. A text's
score is the vote of its nearest labelled neighbours by cosine, each weighted
by its similarity; the products with all labelled vectors are exact and run
in blocks.

The labelled rows are cut to ``sample_rows``, which bounds what every task
holds. All texts are scored, and whole.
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
    sample_rows: int = 8000
    buckets: int = 1024
    rank: int = 64
    neighbours: int = 15
    sharpness: float = 8.0


def describe(column: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of texts as (first index, one row of damped feature shares per
    text). An empty text has a row of zeros but for one bucket."""
    for at, data, offsets in T.blocks(column):
        size = len(offsets) - 1
        owner = np.repeat(np.arange(size), np.diff(offsets))
        code = data.astype(np.int64)
        gram = (code[:-2] * 961 + code[1:-1] * 31 + code[2:]) * 2654435761 % (1 << 32) % (buckets - 64)
        inner = owner[:-2] == owner[2:] if len(data) > 2 else np.zeros(0, bool)
        counts = np.bincount(owner[:-2][inner] * buckets + gram[inner], minlength=size * buckets).astype(np.float32) if len(data) > 2 else np.zeros(size * buckets, np.float32)
        counts = counts.reshape(size, buckets)

        words, first = T.words(data, offsets)
        of = T.owners(first)
        order = np.lexsort((words, of))
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
        begin = np.flatnonzero(fresh)
        times = np.diff(np.append(begin, len(words)))
        repeats = np.bincount(of[order][begin] * 16 + np.minimum(np.log2(times + 0.5).astype(int) + 1, 15), times, size * 16)
        same = np.flatnonzero((words[1:] == words[:-1]) & (of[1:] == of[:-1]))
        total = np.maximum(np.diff(first), 1)
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        counts[:, -64:-48] = repeats.reshape(size, 16) / total[:, None] / 8
        counts[:, -48] = np.bincount(of[same], minlength=size) / total / 4
        counts[np.arange(size), -40 + np.minimum(np.log2(total).astype(int), 20)] = 0.02
        yield at, np.sqrt(counts)


@dataclass
class Model:
    """``centre`` and ``axes`` place a description among the labelled
    ``vectors``; ``share`` evens out the classes' votes."""

    settings: Settings
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    label: np.ndarray
    share: float

    def place(self, rows: np.ndarray) -> np.ndarray:
        found = (rows - self.centre) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def votes(self, vectors: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
        """The share of the weighted votes for label 1. ``skip``: for each
        row, a labelled vector that has no vote."""
        near = vectors @ self.vectors.T
        if skip is not None:
            near[np.arange(len(near)), skip] = -1
        k = min(self.settings.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.exp(self.settings.sharpness * (np.take_along_axis(near, best, axis=1) - 1))
        return (weight * self.label[best]).sum(axis=1) / weight.sum(axis=1)

    def settle(self, votes: np.ndarray) -> np.ndarray:
        """Votes with class weights, so that a plain majority of evidence
        for label 1 is a score above the share at which it pays."""
        return votes * self.share / (votes * self.share + (1 - votes) * (1 - self.share))

    def scores(self, column: pa.Array) -> np.ndarray:
        if not len(self.vectors):
            return np.full(len(column), self.share)
        out = np.empty(len(column))
        for at, rows in describe(column, self.settings.buckets):
            for i in range(0, len(rows), 1024):
                votes = self.votes(self.place(rows[i : i + 1024]))
                out[at + i : at + i + len(votes)] = self.settle(votes)
        return out


def fit(labelled: DataFrame, settings: Settings = Settings(), threshold: float = 0.3) -> Model:
    """Fit on ``labelled`` (text, label 0 or 1). The class weights are set so
    that ``threshold`` is the score that parts the classes best when each
    labelled text is judged by the others. Without labelled texts every
    score is 0.5."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in describe(batch.column("text"), settings.buckets):
                yield pa.record_batch({
                    "label": batch.column("label").slice(at, len(rows)),
                    "row": pa.array([r.tobytes() for r in rows.astype(np.float16)], pa.binary()),
                })

    found = map_batches(labelled, rows_of, "label int, row binary").toArrow()
    label = found.column("label").to_numpy().astype(np.float32)
    if not len(label):
        empty = np.zeros((0, settings.rank), np.float32)
        return Model(settings, np.zeros(settings.buckets, np.float32), empty, empty, label, 0.5)
    x = np.frombuffer(b"".join(found.column("row").to_pylist()), np.float16).reshape(len(label), -1).astype(np.float32)
    centre = x.mean(axis=0)
    x -= centre
    _, vectors = np.linalg.eigh(x.T @ x)
    model = Model(settings, centre, np.ascontiguousarray(vectors[:, ::-1][:, : settings.rank]), np.zeros(0), label, 0.5)
    model.vectors = model.place(x + centre)
    if 0 < label.sum() < len(label):
        at = range(0, len(label), 1024)
        votes = np.concatenate([model.votes(model.vectors[i : i + 1024], np.arange(i, min(i + 1024, len(label)))) for i in at])
        cuts = np.linspace(0.02, 0.98, 97)
        hits = [((votes >= c) & (label == 1)).sum() / label.sum() + ((votes < c) & (label == 0)).sum() / (1 - label).sum() for c in cuts]
        best = cuts[int(np.argmax(np.convolve(np.pad(hits, 3, "edge"), np.ones(7), "valid")))]
        odds = threshold / (1 - threshold) * (1 - best) / best
        model.share = float(odds / (1 + odds))
    return model


def score_column(spark: SparkSession, model: Model, text: Column) -> Column:
    """The quality score of ``text``; null counts as empty."""
    ship(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(column))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, and whether it reaches
    ``threshold``. Labels count for documents whose id's CRC-32 is not a
    multiple of 5."""
    settings = Settings()
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    sample = labelled_sample(docs, labels, "quality", held_out("doc_id", 5, 0), settings.sample_rows)
    model = fit(sample, settings, threshold)
    scored = docs.select(
        F.col("doc_id").cast("long"), held_out("doc_id", 5, 0).alias("held_out"), score_column(spark, model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
