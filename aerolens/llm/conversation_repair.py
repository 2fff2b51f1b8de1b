"""Repair of the turn structure of conversations.

A repaired conversation may open with a system turn; after it, user and
assistant take turns in pairs. Rows are kept, given another role or deleted,
and empty turns are inserted, each at a cost; the cheapest edits win. Blank
and repeated rows have to go, and a row that breaks off costs extra to keep.

The search is a Viterbi pass over the rows in order. For each state that the
conversation can be in, one survivor stays: the cheapest edits that lead there.
Survivors share their past in a tree of back pointers, in which every edit
counts those that follow from it. As soon as all survivors come from one
edit, everything up to it is decided and leaves the tree. Thus a conversation
of any length streams through one task that holds its undecided end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.workers import map_batches

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after a pair.
OPEN, BRIEFED, ASKED, ANSWERED = range(4)
_NEXT = {OPEN: {"s": BRIEFED, "u": ASKED}, BRIEFED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
_ROLE = {OPEN: "user", BRIEFED: "user", ASKED: "assistant", ANSWERED: "user"}
_COMPLETE = (OPEN, ANSWERED)


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def of(self, edit: str, fault: str | None) -> int:
        """The cost of one edit of a row with ``fault``."""
        cost = {KEEP: 0, REROLE: self.rerole, DELETE: self.delete, INSERT: self.insert}[edit]
        return cost + (self.truncated if fault == TRUNCATED and edit != DELETE else 0)


def _catch_up(costs: Costs) -> dict[tuple[int, int], int]:
    """For two states, the most that it costs the first to do whatever the
    second does from then on."""
    insert, delete = costs.insert, costs.delete
    return {
        (ANSWERED, BRIEFED): 0, (OPEN, BRIEFED): 0, (OPEN, ANSWERED): 0,
        (ASKED, BRIEFED): insert, (ASKED, ANSWERED): insert, (ANSWERED, ASKED): insert, (OPEN, ASKED): insert,
        (ANSWERED, OPEN): delete, (ASKED, OPEN): insert + delete,  # A system turn that only OPEN can keep.
    }


def _steps(state: int, initial: str, fault: str | None, costs: Costs) -> list[tuple[int, int, str]]:
    """How a row can be taken from ``state``: for each state that it can lead
    to, the least cost and the edits, which are insertions and then the row's."""
    best: dict[int, tuple[int, str]] = {}
    for inserted in range(3):
        edits = [(DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            edits.append((REROLE, _NEXT[state][_ROLE[state][0]]))
            if initial in _NEXT[state]:
                edits.append((KEEP, _NEXT[state][initial]))
        for edit, to in edits:
            way = (inserted * costs.insert + costs.of(edit, fault), INSERT * inserted + edit)
            best[to] = min(best.get(to, way), way)
        state = _NEXT[state][_ROLE[state][0]]
    return [(to, *way) for to, way in best.items()]


class _Edit:
    """A row with its edits in the tree of back pointers."""

    __slots__ = ("before", "after", "row", "letters")

    def __init__(self, before: "_Edit | None", row, letters: str):
        self.before, self.after, self.row, self.letters = before, [], row, letters
        if before:
            before.after.append(self)


class Repair:
    """The cheapest edits of one conversation, taken in row by row.

    Of equally cheap edits, those whose letters come first in the alphabet
    win. ``rank`` is a survivor's place in the alphabetical order of all that
    is undecided, so whole suffixes are compared by it. That works because no
    survivor's letters begin another's: each ends with an edit of the same row.
    """

    _known: dict[tuple, list[tuple[int, int, str]]] = {}

    def __init__(self, costs: Costs):
        self.costs = costs
        self.catch_up = _catch_up(costs)
        self.root = _Edit(None, None, "")
        self.survivors = {OPEN: (0, 0, self.root)}

    def take(self, row, initial: str, fault: str | None) -> Iterator[tuple[object, str]]:
        """Add a row; yields the rows that are now decided, with their edits."""
        found: dict[int, tuple[int, int, str, _Edit]] = {}
        for state, (cost, rank, edit) in self.survivors.items():
            key = (state, initial if initial in ("s", "u", "a") else "", fault, self.costs)
            if key not in self._known:
                self._known[key] = _steps(state, initial, fault, self.costs)
            for to, more, letters in self._known[key]:
                way = (cost + more, rank, letters, edit)
                if to not in found or way[:3] < found[to][:3]:
                    found[to] = way
        # What can no longer win would keep the rest undecided.
        lost = {b for (a, b), cost in self.catch_up.items() if a in found and b in found and found[a][0] + cost < found[b][0]}
        return self._advance({to: way for to, way in found.items() if to not in lost}, row)

    def end(self) -> Iterator[tuple[object, str]]:
        """Yields the rest, completed by insertions after the last row."""
        found = []
        for state, (cost, rank, edit) in self.survivors.items():
            missing = 0
            while state not in _COMPLETE:
                state, missing = _NEXT[state][_ROLE[state][0]], missing + 1
            found.append((cost + missing * self.costs.insert, rank, INSERT * missing, edit))
        return self._advance({ANSWERED: min(found, key=lambda way: way[:3])}, None)

    def _advance(self, found: dict[int, tuple[int, int, str, _Edit]], row) -> Iterator[tuple[object, str]]:
        before = [edit for _, _, edit in self.survivors.values()]
        order = {way[1:3]: i for i, way in enumerate(sorted(found.values(), key=lambda way: way[1:3]))}
        self.survivors = {to: (way[0], order[way[1:3]], _Edit(way[3], row, way[2])) for to, way in found.items()}
        for edit in before:
            while edit.before and not edit.after:  # Nothing follows from it any more.
                edit.before.after.remove(edit)
                edit = edit.before
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root.row, self.root.letters


@dataclass(frozen=True)
class Turn:
    """One edit: the row as it was found (nulls for an inserted one), and the
    role that it has afterwards (null for a deleted one)."""

    conv_id: int | None
    edit: str
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None
    new_role: str | None


def _fault(text: str, repeated: bool) -> str | None:
    end = text.rstrip(_SPACE)[-1:]
    if not end:
        return BLANK
    if repeated:
        return DUPLICATE
    return None if end in ".!?" else TRUNCATED


def _turns(decided: Iterable[tuple[object, str]], state: list[int], conv_id) -> Iterator[Turn]:
    """Decided rows as turns; ``state[0]`` follows the repaired conversation."""
    for row, letters in decided:
        for edit in letters:
            role = _ROLE[state[0]]
            if edit == INSERT:
                yield Turn(conv_id, edit, None, None, None, None, role)
            elif edit == DELETE:
                yield Turn(conv_id, edit, *row, None)
                continue
            else:
                role = row[1] if edit == KEEP else role
                yield Turn(conv_id, edit, *row, role)
            state[0] = _NEXT[state[0]][role[0]]


def _repaired(batches: Iterator[pa.RecordBatch], costs: Costs) -> Iterator[Turn]:
    """Repair conversations whose rows come one after another, in order."""
    repair, state, current = None, [OPEN], None
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "repeated"))
        for conv_id, turn, role, text, repeated in zip(*columns):
            if repair is None or conv_id != current:
                if repair:
                    yield from _turns(repair.end(), state, current)
                repair, state, current = Repair(costs), [OPEN], conv_id
            fault = _fault(text, repeated)
            yield from _turns(repair.take((turn, role, text, fault), role[:1], fault), state, current)
    if repair:
        yield from _turns(repair.end(), state, current)


def _in_order(rows: DataFrame) -> DataFrame:
    """``rows`` conversation by conversation in order of turn, nulls first and
    ties by role and text, with a mark on those whose role and text the
    conversation has had before."""
    clean = rows.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    marked = clean.withColumn("repeated", F.row_number().over(same) > 1)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def repair(rows: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Every row of ``rows`` (conv_id, turn, role, text) and every inserted
    turn, in the order of the repaired conversation within its partition:
    ``conv_id, place, edit, turn, role, text, fault, new_role``.

    ``edit`` is K (kept), R (given the role in ``new_role``), D (deleted) or I
    (inserted, with an empty text). ``fault`` is the row's first of blank,
    duplicate (role and text occurred earlier) and truncated (does not end in
    a full stop, exclamation or question mark). Null roles and texts count as
    empty. Rows without a conversation id form a conversation of their own.
    A role counts by its first letter.
    """
    fields = ["edit", "turn", "role", "text", "fault", "new_role"]
    schema = "conv_id long, place long, edit string, turn long, role string, text string, fault string, new_role string"
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["conv_id", "place", *fields])

        out, size, place, current = [], 0, 0, None
        for turn in _repaired(batches, costs):
            place = place + 1 if place and turn.conv_id == current else 1
            current = turn.conv_id
            out.append((turn.conv_id, place, *(getattr(turn, f) for f in fields)))
            size += len(turn.text or "") + 64
            if size > 1 << 22:
                yield pack()
                out, size = [], 0
        if out:
            yield pack()

    return map_batches(_in_order(rows.withColumn("conv_id", F.col("conv_id").cast("long"))), run, schema)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class _Summary:
    """What one conversation's edits add up to, gathered as they come."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.cost, self.illegal, self.audit = conv_id, 0, 0, []
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.role = None
        self.turns, self.digest, self.empty = 0, hashlib.sha256(), True

    def add(self, turn: Turn, costs: Costs) -> None:
        self.cost += costs.of(turn.edit, turn.fault)
        self.audit.append(turn.edit)
        if turn.edit != INSERT:
            if turn.fault:
                self.faults[turn.fault] += 1
            if self.role is not None and self.role + turn.role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = turn.role[:1]
            if turn.turn is not None and turn.turn != self.last:
                self.first = turn.turn if self.first is None else self.first
                self.last, self.turns = turn.turn, self.turns + 1
        if turn.new_role is not None:
            self.digest.update(f"{'' if self.empty else chr(10)}{turn.new_role}:{turn.text or ''}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summaries(rows: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row for each conversation of ``rows``: its missing turn numbers
    (``gaps``), rows by fault, neighbours whose roles cannot follow each other
    (``illegal``), the ``cost`` of the repair, its edits in order (``audit``)
    and the SHA-256 of the repaired ``role:text`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack() -> pa.RecordBatch:
            types = [*[pa.int64()] * 7, pa.string(), pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[f.split()[0] for f in SUMMARY.split(", ")])

        out, current = [], None
        for turn in _repaired(batches, costs):
            if current is None or turn.conv_id != current.conv_id:
                if current:
                    out.append(current.row())
                current = _Summary(turn.conv_id)
                if len(out) == 1000:
                    yield pack()
                    out = []
            current.add(turn, costs)
        if current:
            out.append(current.row())
        if out:
            yield pack()

    return map_batches(_in_order(rows.withColumn("conv_id", F.col("conv_id").cast("long"))), run, SUMMARY)
