"""Hard negatives for contrastive training: rows of another label that score
almost as high against an anchor as one of its positives.

Every row is searched, and exactly. The rows are cut into parts, and each
part is packed into an R-tree by sorting and tiling (STR): along one
coordinate after another, until a leaf holds rows that are close in all of
them. From a leaf's smallest and largest coordinates follows an interval for
its inner products with an anchor. A search takes the boxes with the highest
upper end first, and leaves out those that lie outside the window of wanted
scores or strictly below the worst of the best rows found so far.

Anchors stream past the tree of each part, so a task holds one part and one
batch of anchors at a time. The best rows of all parts are then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import stored
from aerolens.llm.workers import map_batches


@dataclass(frozen=True)
class Settings:
    """``positives`` of each anchor and ``negatives`` of each positive;
    ``floor_percent``: the least score of a negative, in per cent of the
    positive's; ``scale``: components are cut down to multiples of 1 / scale,
    which makes scores whole numbers; ``part_rows``: most rows in a tree, and
    ``parts``: how many trees a smaller table is spread over; ``leaf``: rows of
    a leaf; ``fan``: boxes in a larger box."""

    positives: int = 5
    negatives: int = 5
    floor_percent: int = 80
    scale: int = 256
    part_rows: int = 1 << 18
    parts: int = 16
    leaf: int = 512
    fan: int = 8


def _str_order(rows: np.ndarray, first: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort-tile-recursive packing: the order of the rows, and where each leaf
    begins. ``first`` is sorted by before the coordinates, and these come by
    their spread."""
    leaves = -(-len(rows) // leaf)
    axes = [first, *rows[:, np.argsort(-rows.var(axis=0), kind="stable")[: int(leaves).bit_length()]].T]
    done = []

    def tile(index: np.ndarray, depth: int) -> None:
        boxes = -(-len(index) // leaf)
        if boxes <= 1 or depth == len(axes):
            done.extend(np.array_split(index, max(boxes, 1)))
            return
        # The label has as many slabs as it has values; each coordinate halves what is left.
        slabs = min(boxes, len(np.unique(first))) if depth == 0 else 2
        ranked = index[np.argsort(axes[depth][index], kind="stable")]
        for slab in np.array_split(ranked, slabs):
            tile(slab, depth + 1)

    tile(np.arange(len(rows)), 0)
    return np.concatenate(done), np.cumsum([0, *map(len, done)])


class Tree:
    """Rows packed into boxes. Box 0 holds all others; ``children`` gives the
    range of boxes inside a box, or is empty for a leaf with rows ``span``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, settings: Settings):
        order, cuts = _str_order(rows, labels, settings.leaf)
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        begin = cuts[:-1]
        levels = [(np.minimum.reduceat(self.rows, begin), np.maximum.reduceat(self.rows, begin),
                   np.minimum.reduceat(self.labels, begin), np.maximum.reduceat(self.labels, begin))]
        inside = [[(int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:])]]
        while len(levels[-1][0]) > 1:
            size = len(levels[-1][0])
            begin = np.arange(0, size, settings.fan)
            low, high, least, most = levels[-1]
            levels.append((np.minimum.reduceat(low, begin), np.maximum.reduceat(high, begin),
                           np.minimum.reduceat(least, begin), np.maximum.reduceat(most, begin)))
            inside.append([(int(a), int(min(a + settings.fan, size))) for a in begin])
        levels.reverse()
        inside.reverse()
        self.low, self.high, self.least, self.most = (np.concatenate(side) for side in zip(*levels))
        first = np.cumsum([0, *(len(level) for level in inside)])
        self.children = [range(a + first[i + 1], b + first[i + 1]) for i, level in enumerate(inside[:-1]) for a, b in level]
        self.leaves = int(first[-2])
        self.span = inside[-1]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product that a row in each box can
        have with each anchor."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, anchor: "Anchor", least: np.ndarray, most: np.ndarray, window: tuple[int, int], k: int) -> list[tuple[int, int]]:
        """The ``k`` best rows in a window of scores as (score, -id), best first."""
        found: list[tuple[int, int]] = []
        queue = [(-most[0], 0)]
        while queue:
            upper, box = heapq.heappop(queue)
            if len(found) == k and -upper < found[0][0]:
                break
            if box < self.leaves:
                for inner in self.children[box]:
                    if most[inner] >= window[0] and least[inner] <= window[1] and anchor.wants(self.least[inner], self.most[inner]):
                        heapq.heappush(queue, (-most[inner], inner))
                continue
            scores, ids = anchor.leaf(self, box - self.leaves)
            fit = (scores >= window[0]) & (scores <= window[1])
            if len(found) == k:
                fit &= scores >= found[0][0]
            scores, ids = scores[fit], ids[fit]
            if len(scores) > k:
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
            for hit in zip(scores.astype(np.int64).tolist(), (-ids).tolist()):
                if len(found) < k:
                    heapq.heappush(found, hit)
                elif hit > found[0]:
                    heapq.heapreplace(found, hit)
        return sorted(found, reverse=True)


class Anchor:
    """One anchor at one tree; the scores of a leaf serve all its windows."""

    def __init__(self, id: int, label: int, vector: np.ndarray, same: bool):
        self.id, self.label, self.vector, self.same = id, label, vector, same
        self.seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def wants(self, least: int, most: int) -> bool:
        return least <= self.label <= most if self.same else not least == self.label == most

    def leaf(self, tree: Tree, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.seen:
            begin, end = tree.span[number]
            ids = tree.ids[begin:end]
            fit = ((tree.labels[begin:end] == self.label) == self.same) & (ids != self.id)
            self.seen[number] = (tree.rows[begin:end] @ self.vector)[fit], ids[fit]
        return self.seen[number]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; short ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


QUESTION = "part int, asks boolean, id long, label long, vector array<long>, windows array<struct<low: long, high: long>>"


def _search(rows: DataFrame, anchors: DataFrame, parts: int, width: int, same: bool, k: int, settings: Settings) -> DataFrame:
    """For each anchor (id, label, vector, windows), the best ``k`` rows of each
    window in each part: ``anchor_id, window, id, score``."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree, part = None, None
        for batch in batches:
            numbers, asks = batch.column("part").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for begin, end in zip([0, *edges], [*edges, len(numbers)]):
                piece = batch.slice(begin, end - begin)
                if numbers[begin] != part:
                    held, tree, part = [], None, numbers[begin]
                if not asks[begin]:
                    held.append(piece)
                    continue
                if tree is None and held:
                    own = pa.Table.from_batches(held).combine_chunks()
                    vectors = own.column("vector").combine_chunks()
                    tree = Tree(own.column("id").to_numpy(), own.column("label").to_numpy(), _matrix(vectors, width), settings)
                    held = []
                if tree is not None:
                    yield from _answers(tree, piece)

    def _answers(tree: Tree, questions: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(questions), 256):
            some = questions.slice(at, 256)
            vectors = _matrix(some.column("vector"), width)
            least, most = tree.bounds(vectors)
            found = []
            asked = zip(some.column("id").to_pylist(), some.column("label").to_pylist(), some.column("windows").to_pylist())
            for i, (id, label, windows) in enumerate(asked):
                anchor = Anchor(id, label, vectors[i], same)
                for w, window in enumerate(windows):
                    if window["low"] <= window["high"]:
                        hits = tree.best(anchor, least[i], most[i], (window["low"], window["high"]), k)
                        found.extend((id, w, -minus, score) for score, minus in hits)
            columns = list(zip(*found)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                  names=["anchor_id", "window", "id", "score"])

    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "id", "label", "vector", "windows")
    held = rows.select("part", F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast("array<struct<low: long, high: long>>").alias("windows"))
    # Each part's rows come before its anchors.
    dealt = held.unionByName(asked).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "asks")
    return map_batches(dealt, answer, "anchor_id long, window int, id long, score long")


def _top(found: DataFrame, group: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, settings: Settings = Settings()) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id, label, embedding).

    A score is the inner product with the anchor; of equal scores the smaller
    id comes first. An anchor's positives are its best rows of the same label,
    and a positive's negatives the best rows of other labels with scores from
    ``floor_percent`` of the positive's to the positive's own. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such rows has none.

    Rows take no part if the id, the label, the vector or a component is null,
    or a component is not finite. Of rows that repeat an id, the one with the
    smallest label and vector counts. Vectors of different lengths are
    compared as if the shorter ended in zeros. Scores are exact up to 2^53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * settings.scale))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")))
    clean = stored(usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(one.alias("row")).select("id", "row.*"))
    count, width = clean.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    parts = max(settings.parts, -(-count // settings.part_rows))
    dealt = clean.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    everything = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    anchors = clean.where(is_anchor)
    near = _search(dealt, anchors.withColumn("windows", everything), parts, width, True, settings.positives, settings)
    positives = stored(_top(near, ["anchor_id"], settings.positives).select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    lowest = F.ceil(F.col("positive_score") * settings.floor_percent / 100)
    wanted = positives.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", lowest.alias("low"), F.col("positive_score").alias("high")))).alias("ranked")
    )
    windows = F.transform("ranked", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high")))
    asked = anchors.join(wanted, F.col("id") == F.col("anchor_id")).withColumn("windows", windows)
    far = _top(_search(dealt, asked, parts, width, False, settings.negatives, settings), ["anchor_id", "window"], settings.negatives)
    negatives = far.select(F.col("anchor_id").alias("of"), (F.col("window") + 1).alias("positive"), F.col("rank").alias("place"),
                           F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(negatives, (F.col("anchor_id") == F.col("of")) & (F.col("rank") == F.col("positive"))).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
