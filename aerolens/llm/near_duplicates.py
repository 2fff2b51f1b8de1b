"""N-gram Jaccard join with Bayesian candidate pruning.

Which documents share at least ``threshold`` of their word n-grams?

1. Each document becomes a set of hashed n-grams and a MinHash sketch. Equal
   sets are one text from here on, however many copies it has.
2. Texts that agree on a band of the sketch are linked to the band's first
   text, and linked texts form families. A family holds all pairs that can
   reach the threshold, and each text moves once, not once for each band.
3. Within a family, pairs of similar size compare their sketches a few values
   at a time. A pair is dropped as soon as the posterior probability that it
   reaches the threshold falls below ``tolerance``; the rest are verified on
   their n-gram sets. Large families are compared part by part, in tasks of
   bounded size, and a task returns counts and a spanning link for each text
   and never its pairs.
4. Links join texts into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import text as T
from aerolens.llm.tables import read_table, stored
from aerolens.llm.workers import map_batches, ship
from aerolens.operators.components import connected_components


@dataclass(frozen=True)
class Settings:
    """With 30 bands of 6 values, a pair at the threshold of 0.8 shares no
    band with a probability of 0.0001, and a closer one less often.
    ``part_texts`` and ``part_grams`` bound one side of a comparison task."""

    words: int = 5
    threshold: float = 0.8
    bands: int = 30
    rows: int = 6
    tolerance: float = 1e-6
    step: int = 20
    part_texts: int = 500
    part_grams: int = 400_000

    @property
    def values(self) -> int:
        return self.bands * self.rows


_rng = np.random.default_rng(99)
_ORDER = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _rng.integers(0, 2**32, 4096, dtype=np.uint32)
_TIMES = _rng.integers(0, 2**31, 4096, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_GRAM_BITS = np.uint64(44)


def gram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, hashed to 44 bits and sorted,
    and each text's first index. A text with fewer words is one n-gram."""
    word, first = T.words(data, offsets)
    count = np.diff(first)
    padded = np.append(word, np.zeros(words, np.uint64))
    left = np.repeat(first[1:], count) - np.arange(len(word))
    start = np.flatnonzero(left >= words)
    code = np.zeros(len(start), np.uint64)
    for i in range(words):
        code += padded[start + i] * _ORDER[i]
    short = np.flatnonzero((count > 0) & (count < words))
    partial = np.zeros(len(short), np.uint64)
    for i in range(words):
        partial += np.where(i < count[short], padded[first[short] + i] * _ORDER[i], np.uint64(0))
    owner = np.append(T.owners(first)[start], short).astype(np.uint64)
    tagged = np.sort(owner << _GRAM_BITS | T.mix(np.append(code, partial)) >> np.uint64(64) - _GRAM_BITS)
    tagged = tagged[np.append(True, tagged[1:] != tagged[:-1])] if len(tagged) else tagged
    bounds = np.searchsorted(tagged, np.arange(len(offsets), dtype=np.uint64) << _GRAM_BITS)
    return tagged & (np.uint64(1) << _GRAM_BITS) - np.uint64(1), bounds


def fingerprints(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits for each set, the same for equal sets only."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    for i in range(2):
        total = np.append(np.uint64(0), np.cumsum(T.mix(grams + np.uint64((i + 1) << 50)), dtype=np.uint64))
        out[:, i] = total[bounds[1:]] - total[bounds[:-1]]
    return out


def _as_binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def sketch_documents(docs: DataFrame, settings: Settings) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its set's fingerprint
    ``text``, size, the low halves of its MinHash values, and its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in T.blocks(batch.column("text")):
                grams, bounds = gram_sets(data, offsets, settings.words)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                values = np.zeros((settings.values, len(size)), np.uint32)
                low = (grams >> np.uint64(12)).astype(np.uint32)
                for i in range(settings.values if len(full) else 0):
                    values[i, full] = np.minimum.reduceat((low ^ _FLIP[i]) * _TIMES[i], bounds[full])
                bands = np.zeros((len(size), settings.bands), np.uint64)
                for i in range(settings.values):
                    bands[:, i // settings.rows] += values[i] * _ORDER[i % settings.rows]
                bands = T.mix(bands + np.arange(settings.bands, dtype=np.uint64) * _ORDER[-1])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(size)),
                    "text": _as_binary(fingerprints(grams, bounds)),
                    "size": size,
                    "sketch": _as_binary(values.T.astype(np.uint16)),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum((size > 0) * settings.bands)), pa.int32()),
                        bands[full].ravel().view(np.int64),
                    ),
                })

    return map_batches(docs, sketch, "doc_id long, text binary, size long, sketch binary, bands array<long>")


@lru_cache(maxsize=8)
def least_agreement(settings: Settings) -> tuple[int, ...]:
    """For each number of compared values, the fewest that must agree: with
    fewer, the probability of reaching the threshold, given a uniform prior,
    is below the tolerance."""
    grid = (np.arange(20000) + 0.5) / 20000
    above, least = grid >= settings.threshold, []
    for compared in range(settings.values + 1):
        agree = 0
        while agree < compared:
            log = agree * np.log(grid) + (compared - agree) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[above].sum() >= settings.tolerance * weight.sum():
                break
            agree += 1
        least.append(agree)
    return tuple(least)


def linked_pairs(sketch: np.ndarray, grams: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs (i, j) of ``left`` and ``right`` positions, each unordered
    pair once, whose sets reach the threshold, in bounded portions."""
    least, size = least_agreement(settings), np.diff(bounds)
    same = left is right
    _, place = np.unique(grams, return_inverse=True)
    mark = np.zeros(int(place.max(initial=0)) + 1, bool)
    rows = max(1, 200_000 // max(1, len(right)))
    for at in range(0, len(left), rows):
        own = left[at : at + rows]
        ratio = np.minimum(size[own][:, None], size[right]) >= settings.threshold * np.maximum(size[own][:, None], size[right]) - 1e-9
        if same:
            ratio &= np.arange(at, at + len(own))[:, None] < np.arange(len(right))
        i, j = np.nonzero(ratio)
        i, j = own[i], right[j]
        agree = np.zeros(len(i), np.int64)
        for done in range(0, settings.values, settings.step):
            part = slice(done, done + settings.step)
            agree += (sketch[i, part] == sketch[j, part]).sum(axis=1)
            kept = agree >= least[min(done + settings.step, settings.values)]
            i, j, agree = i[kept], j[kept], agree[kept]
        for one in np.unique(i):
            others = j[i == one]
            mark[place[bounds[one] : bounds[one + 1]]] = True
            length = size[others]
            first = np.cumsum(length) - length
            item = np.repeat(bounds[others] - first, length) + np.arange(length.sum())
            shared = np.add.reduceat(mark[place[item]].astype(np.int64), first)
            mark[place[bounds[one] : bounds[one + 1]]] = False
            linked = others[shared >= settings.threshold * (size[one] + length - shared) - 1e-9]
            yield np.full(len(linked), one), linked


def compare_family(part: pd.DataFrame, settings: Settings) -> pd.DataFrame:
    """Links among the texts of one task: for each linked text how many rows
    it links to and the first text of those that links join."""
    part = part.drop_duplicates(["text", "side"]).reset_index(drop=True)
    sketch = np.frombuffer(b"".join(part["sketch"]), np.uint16).reshape(len(part), -1)
    bounds = np.append(0, np.cumsum(part["grams"].map(len) // 8))
    grams = np.frombuffer(b"".join(part["grams"]), np.uint64)
    side = part["side"].to_numpy()
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if (side == 1).any() or part["crossed"].iloc[0] else left
    copies, links = part["copies"].to_numpy(), np.zeros(len(part), np.int64)
    root = np.arange(len(part))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in linked_pairs(sketch, grams, bounds, left, right, settings):
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        for a, b in zip(i.tolist(), j.tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    linked = np.flatnonzero(links)
    text = part["text"].to_numpy()
    return pd.DataFrame({"text": text[linked], "links": links[linked], "first": text[[find(i) for i in linked]]})


def _tasks(families: DataFrame, settings: Settings) -> DataFrame:
    """Deal the texts of ``families`` (family, text, size) into comparison
    tasks. A small family is one task. In a large one, texts are parted by
    size and then by hash, and parts meet only if their sizes are near enough
    to reach the threshold."""
    level = F.floor(F.log(F.col("size").cast("double")) / F.lit(-np.log(settings.threshold))).cast("int")
    texts = families.withColumn("level", level)
    parts = F.ceil(F.greatest(F.col("n") / settings.part_texts, F.col("grams") / settings.part_grams)).cast("int")
    levels = texts.groupBy("family", "level").agg(F.count("*").alias("n"), F.sum("size").alias("grams")).groupBy("family").agg(
        F.map_from_entries(F.collect_list(F.struct("level", parts))).alias("parts"),
        ((F.sum("n") <= settings.part_texts) & (F.sum("grams") <= settings.part_grams)).alias("small"),
    )

    def count(level: Column) -> Column:
        return F.coalesce(F.try_element_at("parts", level), F.lit(0))

    def meet(low: Column, a: Column, high: Column, b: Column, side: Column, crossed: Column) -> Column:
        return F.struct(F.concat_ws("/", low, a, high, b).alias("cell"), side.cast("int").alias("side"), crossed.alias("crossed"))

    own, part = F.col("level"), F.pmod(F.xxhash64("text"), count(F.col("level"))).cast("int")

    def others(level: Column, make) -> Column:
        return F.transform(F.filter(F.sequence(F.lit(0), F.greatest(count(level), F.lit(1)) - 1), lambda q: q < count(level)), make)

    spread = F.concat(
        others(own, lambda q: meet(own, F.least(part, q), own, F.greatest(part, q), part > q, part != q)),
        others(own + 1, lambda q: meet(own, part, own + 1, q, F.lit(0), F.lit(True))),
        others(own - 1, lambda q: meet(own - 1, q, own, part, F.lit(1), F.lit(True))),
    )
    alone = F.array(F.struct(F.lit("").alias("cell"), F.lit(0).alias("side"), F.lit(False).alias("crossed")))
    return texts.join(levels, "family").withColumn("task", F.when(F.col("small"), alone).otherwise(spread)).drop("parts", "small", "level")


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``class_id``, the smallest id
    of its class, ``n_links``, how many other rows it is linked to, and
    ``class_size``.

    Copies link to each other. Texts without words are copies of each other
    and link to nothing else. A class whose rows all lack an id has a null
    ``class_id``. Rows that repeat an id are judged each by its own text.
    """
    ship(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(sketch_documents(docs, settings))
    texts = stored(rows.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch"), F.first("bands").alias("bands"),
    ))

    banded = texts.select("text", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text").alias("first"), F.count("*").alias("n")).where(F.col("n") > 1).drop("n")
    # A text's bands name up to ``bands`` first texts. All of these are linked
    # to the smallest of them, which joins the same texts with far fewer links.
    firsts = banded.join(shared, "band").groupBy("text").agg(F.collect_set("first").alias("firsts"))
    edges = firsts.select(
        F.explode(F.array_union("firsts", F.array("text"))).alias("src"), F.array_min("firsts").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    families = connected_components(edges).select(F.col("id").alias("text"), F.col("label").alias("family"))
    members = stored(texts.drop("bands").join(families, "text"))

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in T.blocks(batch.column("body")):
                grams, bounds = gram_sets(data, offsets, settings.words)
                own = [f.tobytes() for f in fingerprints(grams, bounds)]
                part = batch.slice(at, len(own))
                # An id that is repeated brings texts that are not meant.
                meant = np.flatnonzero([a == b for a, b in zip(own, part.column("text").to_pylist())])
                sets = pa.array([grams[bounds[i] : bounds[i + 1]].tobytes() for i in meant], pa.binary())
                part = part.take(pa.array(meant, pa.int64()))
                yield pa.record_batch([*(part.column(c) for c in ("text", "family", "size", "copies", "sketch")), sets],
                                      ["text", "family", "size", "copies", "sketch", "grams"])

    bodies = docs.select(F.col("doc_id").alias("own_id"), F.col("text").alias("body"))
    full = map_batches(
        members.join(bodies, F.col("doc_id").eqNullSafe(F.col("own_id"))).select("text", "family", "size", "copies", "sketch", "body"),
        with_grams, "text binary, family binary, size long, copies long, sketch binary, grams binary",
    )
    tasks = _tasks(members.select("family", "text", "size"), settings).select("text", F.explode("task").alias("task"))
    found = stored(
        full.join(tasks, "text")
        .select("family", "task.cell", "task.side", "task.crossed", "text", "copies", "sketch", "grams")
        .groupBy("family", "cell")
        .applyInPandas(lambda part: compare_family(part, settings), "text binary, links long, first binary")
    )

    joined = connected_components(found.where(F.col("text") != F.col("first")).select(F.col("text").alias("src"), F.col("first").alias("dst")))
    classes = texts.select("text", "doc_id", "copies").join(joined.withColumnRenamed("id", "text"), "text").join(
        found.groupBy("text").agg(F.sum("links").alias("links")), "text"
    )
    heads = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    linked = classes.join(heads, "label").select("text", "class_id", "class_size", "links")
    placed = texts.select("text", F.col("doc_id").alias("first_id"), "copies").join(linked, "text", "left").select(
        "text",
        F.when(F.col("class_size").isNull(), F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_size", "copies").alias("class_size"),
    )
    return rows.select("doc_id", "text").join(placed, "text").drop("text")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
