"""Language-model scoring with a hashed maximum-entropy model.

The model gives the next word in two factors: the probability of the word's
class given the history, and the word's share within its class. The first is
a softmax over log-linear features of the history: the previous word, the
word before it (a skip feature) and the n-gram of the last two and three
classes, all hashed into a fixed table of weights. Classes group words that
keep similar company; all words too rare to be placed share one class.

Training covers every training text: one distributed pass counts words, one
groups them, and in each gradient pass every task updates the weights by
mini-batches over its own texts; the updated rows are then averaged by how
often each was used. What reaches the driver is bounded by parameters:
words above a minimum share of the corpus, and the weight table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import text as T
from aerolens.llm.tables import held_out, read_table, stored
from aerolens.llm.workers import map_batches

#: Stands for the end of a text, which is a token too.
END = np.uint64(0x8000000000000001)
LN10 = np.log(10.0)


@dataclass(frozen=True)
class Settings:
    """``word_share``: words at least this frequent are looked up in memory
    (so there are at most 1 / word_share of them), rarer ones by a join;
    ``class_share``: words at least this frequent get a class of their own
    company; ``classes``: how many classes; ``buckets``: rows of the weight
    table, a power of two of at most 65536; ``passes``: gradient passes over the training texts."""

    word_share: float = 1e-6
    class_share: float = 2e-5
    classes: int = 32
    buckets: int = 1 << 14
    passes: int = 1
    rate: float = 0.5
    company: int = 16


class Lexicon:
    """Looks up the position of hashed words in a sorted array of them; -1
    for words that are not there. One direct slot answers most of them."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(12, int(len(keys)).bit_length() + 2))
        self.slot = np.zeros(1 << (64 - int(self.shift)), np.int32)
        where = (keys >> self.shift).astype(np.int64)
        self.slot[where] = np.arange(len(keys), dtype=np.int32)
        self.others = np.flatnonzero(self.slot[where] != np.arange(len(keys)))

    def find(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(tokens), -1, np.int32)
        found = self.slot[(tokens >> self.shift).astype(np.int64)]
        missed = np.flatnonzero(self.keys[found] != tokens)
        found[missed] = -1
        if len(self.others) and len(missed):
            keys = self.keys[self.others]
            at = np.minimum(np.searchsorted(keys, tokens[missed]), len(keys) - 1)
            hit = keys[at] == tokens[missed]
            found[missed[hit]] = self.others[at[hit]]
        return found


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of each text followed by ``END``, and each text's
    first index."""
    words, first = T.words(data, offsets)
    bounds = first + np.arange(len(first))
    out = np.full(len(words) + len(offsets) - 1, END)
    out[np.arange(len(words)) + T.owners(first)] = words
    return out, bounds


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs`` (text, training) in all rows
    (``seen``) and in training rows (``n``). Tasks add up what they hold
    before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate([t for t, _ in held])
            weight = np.concatenate([w for _, w in held])
            order = np.argsort(tokens)
            tokens, weight = tokens[order], weight[order]
            first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            return pa.record_batch({
                "word": tokens[first].view(np.int64),
                "seen": np.diff(np.append(first, len(tokens))),
                "n": np.add.reduceat(weight.astype(np.int64), first),
            })

        for batch in batches:
            training = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
            for at, data, offsets in T.blocks(batch.column("text")):
                tokens, bounds = tokens_of(data, offsets)
                held.append((tokens, training[at + T.owners(bounds)]))
                size += len(tokens)
                if size > 4_000_000:
                    yield flush()
                    held.clear()
                    size = 0
        if held:
            yield flush()

    partial = map_batches(docs.select("text", "training"), count, "word long, seen long, n long")
    return partial.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))


def _company(docs: DataFrame, lexicon: Lexicon, settings: Settings) -> np.ndarray:
    """For each word of ``lexicon``, the sum of random vectors of the words
    on either side of it over all training texts."""
    width = settings.company
    cells = [f"c{i}" for i in range(width)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = np.random.default_rng(7).standard_normal((len(lexicon.keys) + 1, width)).astype(np.float32)
        side[-1] = 0
        total = np.zeros((len(lexicon.keys), width))
        for batch in batches:
            for _, data, offsets in T.blocks(batch.column("text")):
                ids = lexicon.find(tokens_of(data, offsets)[0])
                order = np.argsort(ids[1:-1], kind="stable") + 1
                order = order[np.searchsorted(ids[order], 0) :]
                if len(order):
                    near = side[ids[order - 1]] + side[ids[order + 1]]
                    first = np.flatnonzero(np.append(True, ids[order][1:] != ids[order][:-1]))
                    total[ids[order[first]]] += np.add.reduceat(near, first, axis=0)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"id": used, **{c: total[used, i] for i, c in enumerate(cells)}})

    rows = (
        map_batches(docs.where("training").select("text"), gather, "id long, " + ", ".join(f"{c} double" for c in cells))
        .groupBy("id").agg(*[F.sum(c).alias(c) for c in cells]).toArrow()
    )
    out = np.zeros((len(lexicon.keys), width))
    out[rows.column("id").to_numpy()] = np.stack([rows.column(c).to_numpy() for c in cells], axis=1)
    return out


def _group(vectors: np.ndarray, weight: np.ndarray, groups: int) -> np.ndarray:
    """k-means on directions, started from the heaviest words that differ
    most."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    centre = unit[[int(np.argmax(weight))]]
    while len(centre) < min(groups, len(unit)):
        gap = (1 - (unit @ centre.T).max(axis=1)).clip(0)
        centre = np.vstack([centre, unit[int(np.argmax(gap * np.sqrt(weight)))]])
    for _ in range(15):
        label = np.argmax(unit @ centre.T, axis=1)
        for g in range(len(centre)):
            own = (label == g) * weight
            if own.any():
                centre[g] = own @ unit
        centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-9)
    return np.argmax(unit @ centre.T, axis=1)


@dataclass
class Model:
    """``lexicon``: frequent words with their training counts ``n`` and
    ``cls``; ``log_total``: log10 of each class's smoothed size; ``weights``:
    a row of class scores for each feature bucket."""

    lexicon: Lexicon
    n: np.ndarray
    cls: np.ndarray
    log_total: np.ndarray
    weights: np.ndarray

    def features(self, tokens: np.ndarray, bounds: np.ndarray, cls: np.ndarray) -> np.ndarray:
        """Buckets of the history features of every token, one row each.
        Before a text's first word the history reads as its end."""
        shift = np.uint64(65 - len(self.weights).bit_length())
        word, kind = np.append(tokens, END), np.append(cls, 0).astype(np.uint64)
        at = np.arange(len(tokens))
        begin = np.repeat(bounds[:-1], np.diff(bounds))
        back = [np.where(at - k >= begin, at - k, len(tokens)) for k in (1, 2, 3)]
        k1, k2, k3 = (kind[b] for b in back)
        mixed = (
            word[back[0]],
            word[back[1]] ^ np.uint64(0x5851F42D4C957F2D),
            k1 * np.uint64(1024) + k2 + np.uint64(1 << 40),
            (k1 * np.uint64(1024) + k2) * np.uint64(1024) + k3 + np.uint64(1 << 41),
        )
        return np.stack([(T.mix(m) >> shift).astype(np.uint16) for m in mixed])

    def log_classes(self, features: np.ndarray) -> np.ndarray:
        """Natural log of the class probabilities, one row per token."""
        score = self.weights[features[0]]
        for f in features[1:]:
            score += self.weights[f]
        score -= score.max(axis=1, keepdims=True)
        score -= np.log(np.exp(score) @ np.ones((score.shape[1], 1), score.dtype))
        return score

    def classes_of(self, ids: np.ndarray) -> np.ndarray:
        """Class 0 for rare words."""
        return np.where(ids >= 0, self.cls[ids], 0) if len(self.cls) else np.zeros(len(ids), np.int64)


def _descend(model: Model, features: np.ndarray, cls: np.ndarray, power: np.ndarray, rate: float, used: np.ndarray) -> None:
    """One mini-batch step; each row's rate falls with its past gradients."""
    error = np.exp(model.log_classes(features))
    error[np.arange(len(cls)), cls] -= 1
    for f in features:
        order = np.argsort(f, kind="stable")  # a radix sort for 16 bits
        rows = f[order]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        slope = np.add.reduceat(error[order], first, axis=0)
        rows = rows[first]
        power[rows] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        slope *= (rate / np.sqrt(power[rows] + 1))[:, None]
        model.weights[rows] -= slope
        used[rows] += np.diff(np.append(first, len(f)))


def _gradient_pass(docs: DataFrame, model: Model, settings: Settings) -> np.ndarray:
    """Update the weights in every task, then average the updated rows."""
    cells = [f"w{i}" for i in range(model.weights.shape[1])]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = Model(start.lexicon, start.n, start.cls, start.log_total, start.weights.copy())
        power, used = np.zeros(len(own.weights), np.float32), np.zeros(len(own.weights))
        for batch in batches:
            for _, data, offsets in T.blocks(batch.column("text")):
                tokens, bounds = tokens_of(data, offsets)
                cls = own.classes_of(own.lexicon.find(tokens))
                features = own.features(tokens, bounds, cls)
                for i in range(0, len(tokens), 16384):
                    _descend(own, features[:, i : i + 16384], cls[i : i + 16384], power, settings.rate, used)
        rows = np.flatnonzero(used)
        yield pa.record_batch({
            "id": rows, "used": used[rows],
            **{c: own.weights[rows, i] * used[rows] for i, c in enumerate(cells)},
        })

    merged = (
        map_batches(
            docs.where("training").select("text"), learn,
            "id long, used double, " + ", ".join(f"{c} double" for c in cells),
        )
        .groupBy("id").agg(*[(F.sum(c) / F.sum("used")).alias(c) for c in cells]).toArrow()
    )
    weights = model.weights.copy()
    weights[merged.column("id").to_numpy()] = np.stack([merged.column(c).to_numpy() for c in cells], axis=1)
    return weights


def train(docs: DataFrame, counts: DataFrame, settings: Settings = Settings()) -> tuple[Model, dict[str, int]]:
    """Fit the model to the rows of ``docs`` whose ``training`` is true.
    Also returns the corpus totals: training tokens, distinct training
    words, and the least count of words kept in memory."""
    total = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count(F.when(F.col("n") > 0, 1)).alias("distinct"),
        F.coalesce(F.sum("seen"), F.lit(0)).alias("seen"),
    ).first().asDict()
    total["floor"] = max(1, int(np.ceil(total["seen"] * settings.word_share)))
    kept = counts.where(F.col("seen") >= total["floor"]).toArrow()
    keys = kept.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, n = keys[order], kept.column("n").to_numpy()[order]

    placed = np.flatnonzero((n >= max(5, total["tokens"] * settings.class_share)) & (keys != END))
    cls = np.zeros(len(keys), np.int64)
    if len(placed):
        company = _company(docs, Lexicon(keys[placed]), settings)
        cls[placed] = _group(company, n[placed].astype(float), settings.classes - 2) + 2
    cls[keys == END] = 1

    size = np.bincount(cls, n, settings.classes)
    size[0] = total["tokens"] - size[1:].sum() + total["distinct"] + 1
    size[1:] += np.bincount(cls, minlength=settings.classes)[1:]
    size[0] -= np.bincount(cls, minlength=settings.classes)[1:].sum()
    model = Model(Lexicon(keys), n, cls, np.log10(np.maximum(size, 1)), np.zeros((settings.buckets, settings.classes), np.float32))
    for _ in range(settings.passes):
        model.weights = _gradient_pass(docs, model, settings)
    return model, total


def score(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, training).

    Per row: ``n_tokens`` with the end, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one word frequencies) and ``score`` (log10 probability under the
    model). Rows with a null id or a repeated one are scored each on its
    own; a null text is an empty one.
    """
    counts = stored(word_counts(docs))
    model, total = train(docs, counts, settings)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        log_n = np.log10(m.n + 1.0)
        for batch in batches:
            for at, data, offsets in T.blocks(batch.column("text")):
                tokens, bounds = tokens_of(data, offsets)
                ids = m.lexicon.find(tokens)
                cls = m.classes_of(ids)
                context = np.empty(len(tokens))
                features = m.features(tokens, bounds, cls)
                for i in range(0, len(tokens), 16384):
                    part = slice(i, i + 16384)
                    context[part] = m.log_classes(features[:, part])[np.arange(len(cls[part])), cls[part]]
                context = context / LN10 - m.log_total[cls]
                met = ids >= 0
                word = np.where(met, log_n[ids], 0.0) if len(log_n) else np.zeros(len(ids))
                known = met & (m.n[ids] > 0) if len(log_n) else met
                rare = np.flatnonzero(~met)
                size = len(offsets) - 1
                yield pa.record_batch({
                    "row": batch.column("row").slice(at, size),
                    "doc_id": batch.column("doc_id").slice(at, size),
                    "training": batch.column("training").slice(at, size),
                    "n_tokens": np.diff(bounds),
                    "n_known": np.add.reduceat(known.astype(np.int64), bounds[:-1]),
                    "word_sum": np.add.reduceat(word, bounds[:-1]),
                    "context_sum": np.add.reduceat(context, bounds[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare, bounds).astype(np.int32), tokens[rare].view(np.int64)
                    ),
                })

    # The row number ties a row's rare words to it again; it is stored before it is used.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text", "training")
    rated = stored(map_batches(
        numbered, rate,
        "row long, doc_id long, training boolean, n_tokens long, n_known long, word_sum double,"
        " context_sum double, rare array<long>",
    ))
    rare = rated.select("row", F.explode("rare").alias("word")).join(
        counts.where((F.col("seen") < total["floor"]) & (F.col("n") > 0)).select("word", "n"), "word"
    ).groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_sum"))
    words = F.col("word_sum") + F.coalesce("rare_sum", F.lit(0.0))
    unit = float(np.log10(total["tokens"] + total["distinct"] + 1))
    return rated.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * unit).alias("base_score"),
        (words + F.col("context_sum")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents. The
    model learns from the ids whose CRC-32 leaves a remainder other than 2
    when divided by 7."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (~held_out("doc_id", 7, 2)).alias("training")
    )
    return score(docs)
