"""Source mixing, hard negatives and conversation repair against plain Python."""

import heapq
import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.llm import conversation_repair, hard_negatives, source_mix

WORD = r"[^\x20\x09-\x0D]+"


# --- mixing ---


def seats_one_by_one(votes, seats, most):
    held = [0] * len(votes)
    queue = [(-v, i) for i, v in enumerate(votes) if most[i]]
    heapq.heapify(queue)
    for _ in range(min(seats, int(sum(most)))):
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


@pytest.mark.parametrize("seed", range(20))
def test_seats_go_to_the_highest_quotients(seed):
    rng = np.random.default_rng(seed)
    votes = rng.integers(0, [5, 1000][seed % 2], 12).astype(float)
    most = rng.integers(0, 40, 12).astype(float) * (votes > 0)
    seats = int(rng.integers(0, 300))
    assert source_mix.apportion(votes, seats, most).tolist() == seats_one_by_one(votes, seats, most)


def test_excess_of_full_sources_goes_to_the_others():
    targets = source_mix.word_targets(np.array([10.0, 100.0, 100.0, 0.0]), np.array([3.0, 1.0, 2.0, 3.0]), 1.5, 2.0)
    assert targets == pytest.approx([20, 295 / 3, 590 / 3, 0])


MIXED = [(i, "ab"[i % 3 == 0], f"w{i} " * (i % 17)) for i in range(300)] + [
    (None, None, None), (None, None, "two  words"), (7, "b", "again\tthe same"), (7, "b", "again\tthe same"), (1000, "c", "x\ny " * 5000),
]


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.createDataFrame([(*row, 1) for row in MIXED], "doc_id long, source string, text string, size int").repartition(5)


def test_a_mix_meets_its_targets_with_whole_documents(mixed):
    rows = source_mix.mix(mixed, [3, 1, 2]).collect()
    assert len(rows) == len(MIXED)
    assert sorted(r["size"] for r in rows) == sorted(len(re.findall(WORD, t or "")) for _, _, t in MIXED)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: str(r["source"])), key=lambda r: r["source"]):
        group = list(group)
        assert sum(r["size"] for r in group) == group[0]["source_size"]
        assert abs(sum(sum(r["reads"]) for r in group) - group[0]["target"]) <= 16
        assert sum(any(n < r["size"] for n in r["reads"]) for r in group) <= 4
    assert all(len(r["reads"]) <= 2 and max(r["reads"], default=0) <= r["size"] for r in rows)


def test_a_mix_does_not_depend_on_partitions(mixed):
    once = sorted(map(str, source_mix.mix(mixed, [3, 1, 2]).collect()))
    assert once == sorted(map(str, source_mix.mix(mixed.repartition(2), [3, 1, 2]).collect()))


def test_mixed_texts_hold_the_words_taken(mixed):
    taken = sum(sum(r["reads"]) for r in source_mix.mix(mixed, [3, 1, 2]).collect())
    texts = [r["text"] for r in source_mix.mixed_texts(mixed, [3, 1, 2]).collect()]
    assert sum(len(re.findall(WORD, t)) for t in texts) == taken
    assert all(any((full or "").startswith(t) for _, _, full in MIXED) for t in texts)


def test_an_empty_table_gives_an_empty_mix(mixed):
    assert source_mix.mix(mixed.where("false"), [1]).collect() == []


# --- hard negatives ---


def mined(rows, anchors, low=80, k=5):
    """All rows against every anchor, one by one."""
    usable = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(x * 256) for x in v])
            usable[i] = min(usable.get(i, row), row)
    out = []
    for a in filter(anchors, usable):
        score = {i: sum(x * y for x, y in zip(v, usable[a][1])) for i, (_, v) in usable.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and usable[i][0] == usable[a][0]][:k]:
            fit = [i for i in order if usable[i][0] != usable[a][0] and low * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:k])]
    return sorted(out)


def vectors(count, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((4, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.standard_normal(6) / 3).round(2).tolist()) for i in range(count)]
    rows[50:90] = [(i, i % 3, rows[0][2]) for i in range(50, 90)]  # One vector many times over.
    odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
           (903, 1, [math.nan] * 6), (904, 1, [math.inf] * 6), (905, 1, [1.0, 2.0]), (906, 0, []), (3, 2, [0.5] * 6), (3, 2, [0.5] * 6)]
    return rows + odd


@pytest.mark.parametrize("settings", [
    hard_negatives.Settings(parts=3, leaf=4, fan=2), hard_negatives.Settings(parts=1, leaf=16), hard_negatives.Settings(part_rows=20, parts=2, leaf=3, fan=3),
])
def test_hard_negatives_equal_a_full_comparison(spark, settings):
    rows = vectors(400, 3)
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    found = hard_negatives.mine(df, F.col("id") % 10 == 0, settings)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda i: i % 10 == 0)


def test_no_vectors_have_no_negatives(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(df, F.lit(True)).collect() == []


# --- conversation repair; the turns are made up for the tests ---

COSTS = conversation_repair.Costs()


def cheapest(initials, faults, most_inserted=3):
    """All edits of a short conversation: the least cost, then the first letters."""
    best = None
    for inserted in itertools.product(range(most_inserted), repeat=len(initials) + 1):
        if sum(inserted) > most_inserted:
            continue
        for edits in itertools.product("DKR", repeat=len(initials)):
            cost, state, letters = 0, 0, ""
            for i in range(len(initials) + 1):
                for _ in range(inserted[i]):
                    state, cost, letters = (3 if state == 2 else 2), cost + COSTS.insert, letters + "I"
                if i == len(initials):
                    break
                edit, fault = edits[i], faults[i]
                letters += edit
                cost += COSTS.of(edit, fault)
                if edit == "D":
                    continue
                wanted = "a" if state == 2 else "u"
                if fault in ("blank", "duplicate"):
                    state = None
                elif edit == "R" or initials[i] == wanted:
                    state = 3 if state == 2 else 2
                elif initials[i] == "s" and state == 0:
                    state = 1
                else:
                    state = None
                if state is None:
                    break
            if state in (0, 3) and (best is None or (cost, letters) < best):
                best = (cost, letters)
    return best


@pytest.mark.parametrize("seed", range(60))
def test_repair_is_the_cheapest_of_all_edits(seed):
    rng = np.random.default_rng(seed)
    length = int(rng.integers(1, 6))
    initials = [str(x) for x in rng.choice(list("suax"), length)]
    faults = [(None, None, "truncated", "blank", "duplicate")[i] for i in rng.integers(0, 5, length)]
    repair = conversation_repair.Repair(COSTS)
    decided = [step for i in range(length) for step in repair.take(i, initials[i], faults[i])] + list(repair.end())
    letters = "".join(part for _, part in decided)
    cost, want = cheapest(initials, faults)
    assert letters == want
    assert [row for row, _ in decided if row is not None] == list(range(length))


def test_a_long_conversation_leaves_the_tree_as_it_is_decided():
    repair = conversation_repair.Repair(COSTS)
    waiting = 0
    for i in range(20_000):
        waiting += 1 - sum(1 for _ in repair.take(i, "ua"[i % 2], "truncated" if i % 50 == 0 else None))
        assert waiting < 60


TALK = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes?"), (1, 5, "user", "Hello."), (1, 6, "assistant", " \n"),
    (2, None, None, None), (3, 1, "user", "Why?"), (3, 1, "user", "Why?"), (3, 2, "user", "It is so."), (None, 4, "assistant", "Lost."),
]


def test_summaries_count_faults_and_edits(spark):
    rows = spark.createDataFrame([(*row, "clash") for row in TALK], "conv_id int, turn int, role string, text string, edit string")
    found = {r["conv_id"]: r for r in conversation_repair.summaries(rows).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 0, 0, 4, "KKKDD")
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert tuple(found[3])[1:8] == (0, 0, 1, 0, 2, 3, "KDR")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 2, "D")
    edits = conversation_repair.repair(rows).where("conv_id = 3").orderBy("place").collect()
    assert [(r["edit"], r["role"], r["new_role"], r["fault"]) for r in edits] == [
        ("K", "user", "user", None), ("D", "user", None, "duplicate"), ("R", "user", "assistant", None),
    ]
    assert conversation_repair.summaries(rows.where("false")).collect() == []


def test_every_document_has_its_share_of_the_mix(spark, small_dir):
    rows = {r["doc_id"]: r for r in source_mix.document_mix(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "text").collect()
    assert rows.keys() == {r["doc_id"] for r in docs}
    words, taken = {}, {}
    for r in docs:
        size = len(re.findall(WORD, r["text"] or ""))
        assert rows[r["doc_id"]]["size"] == size and rows[r["doc_id"]]["taken"] <= 2 * size
        words[r["source"]] = words.get(r["source"], 0) + size
        taken[r["source"]] = taken.get(r["source"], 0) + rows[r["doc_id"]]["taken"]
    names = sorted(words)
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    # The common level at which the targets, cut at twice their source, add up.
    low, high = 0.0, 10.0 * sum(words.values())
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * words[n], level * weight[n]) for n in names)
        low, high = (level, high) if total < 1.5 * sum(words.values()) else (low, level)
    for r in docs:
        name, row = r["source"], rows[r["doc_id"]]
        assert row["source_size"] == words[name]
        assert row["target"] == pytest.approx(min(2 * words[name], low * weight[name]))
        assert abs(taken[name] - row["target"]) <= 16
