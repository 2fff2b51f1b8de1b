"""Packing documents into training sequences by best-fit decreasing.

A document longer than a sequence is first cut into full windows. What is
left of each document goes, longest first, into the open sequence with the
least room that still holds it. A segment tree over the possible amounts of
room finds that sequence in a few steps.

Pieces are dealt by hash into packs of about ``pack_rows``, each packed on
its own; a pack ends with only a few sequences that are not full.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.tables import read_table, stored
from aerolens.llm.token_ids import piece_tokenizer
from aerolens.llm.workers import map_batches, ship


@dataclass(frozen=True)
class Settings:
    """``length``: tokens in a sequence; ``end``: the id after each text;
    ``with_ids``: keep each piece's token ids."""

    length: int = 2048
    end: int = 1
    pack_rows: int = 20_000
    with_ids: bool = False


class RoomTree:
    """A segment tree over amounts of room from 0 to ``most``: which is the
    least amount, at least so large, that an open sequence has?"""

    def __init__(self, most: int):
        self.base = 1 << most.bit_length()
        self.open = [0] * (2 * self.base)
        self.sequences: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.base + room
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest fit."""
        node = self.base + need
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.base:
                node *= 2
                if not self.open[node]:
                    node += 1
        room = node - self.base
        self._count(room, -1)
        return room, self.sequences[room].pop()


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """For pieces of at most ``size`` in falling order of length: each one's
    sequence and its offset there."""
    tree = RoomTree(size)
    sequence, offset, opened = [], [], 0
    for length in lengths:
        found = tree.take(length)
        if found is None:
            found = (size, opened)
            opened += 1
        room, own = found
        sequence.append(own)
        offset.append(size - room)
        if room > length:
            tree.add(room - length, own)
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, settings: Settings = Settings()) -> DataFrame:
    """The pieces of every row of ``docs`` (doc_id, text): full windows, then
    the rest. A null text is an empty one, which has only its end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokenizer(tokenizer)
        for batch in batches:
            rows, start, length, crc, total, ids = [], [], [], [], [], []
            for row, tokens in enumerate(encoder.texts(batch.column("text"))):
                tokens = np.append(tokens.astype("<u4"), np.uint32(settings.end))
                for at in range(0, len(tokens), settings.length):
                    piece = tokens[at : at + settings.length]
                    rows.append(row)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(len(tokens))
                    if settings.with_ids:
                        ids.append(piece.astype(np.int32))
            out = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": pa.array(total, pa.int64()),
            }
            yield pa.record_batch(out | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if settings.with_ids else {}))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, schema + ", ids array<int>" * settings.with_ids)


def pack(docs: DataFrame, tokenizer: str, settings: Settings = Settings()) -> DataFrame:
    """The pieces of ``docs`` with their ``sequence_id`` and the ``offset``
    in it. Repeated rows are packed each on their own."""
    ship(docs.sparkSession)
    pieces = stored(cut_documents(docs, tokenizer, settings))
    packs = max(1, -(-pieces.count() // settings.pack_rows))

    def place(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        sequence, offset = best_fit(pack["length"].tolist(), settings.length)
        return pack.assign(sequence_id=pack["pack"] * (1 << 32) + np.array(sequence, np.int64), offset=np.array(offset, np.int64)).drop(columns="pack")

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(packs)))
    return dealt.groupBy("pack").applyInPandas(place, schema + ", sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
