"""Licence detection from sequences of known sentences.

Every sentence of the known licence texts has an identifier. A document's
sentences are normalised (no case, punctuation or layout) and looked up; what
is left is a short sequence of identifiers, in which each licence is an
ordered rule. A document's own sentences, or lines, may stand between those
of a licence, but not those of another one.

Notices are worded freely around a licence's name ("Foo is available under
the terms of the MIT License"), and some sentences hold the name of an owner.
Those are found by patterns, and each pattern has an identifier as well.
"""

from __future__ import annotations

import bisect
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import license_names as N
from aerolens.llm import text as T
from aerolens.llm.tables import read_table
from aerolens.llm.workers import ship

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement:"
)
_ENDORSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so"
)
_ISC = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"

#: Licence, and a text that puts a work under it.
LICENSE_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); '
                   "you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT + ", subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software."),
    ("MIT", _MIT + ", subject to the following conditions: The above copyright notice and this permission notice (including "
            "the next paragraph) shall be included in all copies or substantial portions of the Software."),
    ("MIT-0", _MIT + "."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                         "the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *(("ISC", _ISC.format(word) + ", provided that the above copyright notice and this permission notice appear in all copies.")
      for word in ("and/or", "and")),
    *(("0BSD", _ISC.format(word) + ".") for word in ("and/or", "and")),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _ENDORSE),
    ("BSD-4-Clause", _BSD + _ADVERTISING + _ENDORSE),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"),
)

_STOP = np.isin(np.arange(256), np.frombuffer(b".!?;:", np.uint8))


def sentences(data: np.ndarray, offsets: np.ndarray, lines: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the normalised sentences, and their first and last byte
    in ``data``. A sentence ends at a stop before white space, at an empty
    line and at the text's end; with ``lines`` at every line end too."""
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets] = True
    ends[1:-1] |= _STOP[data[:-1]] & T.SPACE[data[1:]]
    line = data == 10
    ends[1:] |= line if lines else line & np.append(False, line[:-1])
    plain, origin = T.plain(data)
    cut = np.searchsorted(origin, np.flatnonzero(ends))
    start, end = cut[:-1], cut[1:]
    start = start + ((start < end) & (plain[np.minimum(start, len(plain) - 1)] == 32)) if len(plain) else start
    end = end - ((start < end) & (plain[end - 1] == 32)) if len(plain) else end
    full = start < end
    start, end = start[full], end[full]
    return T.span_hash(T.prefix_hash(plain), start, end), origin[start] if len(start) else start, origin[end - 1] if len(end) else end


def _mark(name: str) -> np.uint64:
    """Stands for a pattern among the hashes of sentences, none of which
    holds a bracket."""
    data = np.frombuffer(f"<{name}>".encode(), np.uint8)
    return T.span_hash(T.prefix_hash(data), np.array([0]), np.array([len(data)]))[0]


_ENDORSED = "endorsed"


def notices(data: np.ndarray, offsets: np.ndarray) -> list[tuple[str, int, int]]:
    """What the patterns find in each text: licence or ``_ENDORSED``, and the
    first and last byte in ``data``."""
    plain, origin = T.plain(data)
    bounds = np.searchsorted(origin, offsets)
    out = []
    for begin, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        body, place = plain[begin:stop].tobytes(), origin[begin:stop]

        def between(left: int, right: int) -> bytes:
            """The text as written from the end of one word to the next."""
            return data[place[left - 1] + 1 : place[right]].tobytes() if left else b"\n"

        found = [(_ENDORSED, *m.span()) for m in N.ENDORSE.finditer(body)]
        found += [(N.PHRASES[m.lastindex - 1][0], *m.span()) for m in N.PHRASE.finditer(body)]
        for m in N.NOTICE.finditer(body):
            name, at = _named(m)
            if m["label"]:
                gap = between(m.end("label") - 1, at)
                heading = b"\n" in gap and b"\n" in between(max(0, m.start() - 1), m.start())
                if not heading and b":" not in gap and b"=" not in gap:
                    continue
            elif not m["tag"] and not m["verb"] and not m["full"] and name in N.AMBIGUOUS:
                continue
            if N.DENIED.search(body, max(0, m.start() - 40), m.start()):
                continue
            start = m.start()
            while m:
                end = m.end()
                if end < len(body) and data[place[end - 1] + 1] == ord("+") and f"{name}-or-later" in _NAMED:
                    name += "-or-later"
                found.append((name, start, end))
                m = N.FURTHER.match(body, end)
                if m:
                    name, start = _named(m)
                    if not m["word"] and between(end, start) != b"/":
                        break
        out += [(name, int(place[start]), int(place[end - 1])) for name, start, end in found]
    return out


_NAMED = {name for name, _ in N.NAMES}


def _named(match: re.Match) -> tuple[str, int]:
    """The licence that a match names, and where its name begins."""
    named = match.re.groups - len(N.NAMES)  # the groups before the names, and one after them
    group = next(i for i in range(named, named + len(N.NAMES)) if match[i] is not None)
    return N.NAMES[group - named][0], match.start(group)


class LicenseRules:
    """``known``: sorted hashes of known sentences and patterns, whose
    positions are their identifiers; ``rules``: licences by their sequences
    of identifiers."""

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.marks = {name: _mark(name) for name in (_ENDORSED, *_NAMED, *(name for name, _ in N.PHRASES))}
        hashes = []
        for _, text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            code, first, last = sentences(data, np.array([0, len(data)]), False)
            for name, start, _ in notices(data, np.array([0, len(data)])):
                if name == _ENDORSED:
                    code[(first <= start) & (start <= last)] = self.marks[name]
            hashes.append(code)
        self.known = np.unique(np.concatenate([*hashes, np.array(list(self.marks.values()), np.uint64)]))
        self.marks = {name: int(np.searchsorted(self.known, code)) for name, code in self.marks.items()}
        self.rules = {(i,): name for name, i in self.marks.items() if name != _ENDORSED}
        self.rules |= {tuple(np.searchsorted(self.known, h).tolist()): name for (name, _), h in zip(texts, hashes)}
        self.longest = max(map(len, self.rules))

    def match(self, ids: list[int]) -> list[tuple[str, int, int]]:
        """(licence, first, last) in a sequence of identifiers; the longest
        rule at each place wins, and no sentence is used twice."""
        found, at = [], 0
        while at < len(ids):
            for size in range(min(self.longest, len(ids) - at), 0, -1):
                name = self.rules.get(tuple(ids[at : at + size]))
                if name:
                    found.append((name, at, at + size - 1))
                    at += size - 1
                    break
            at += 1
        return found

    def find(self, column: pa.Array) -> pa.Array:
        """For each text, the licences that it states."""
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for at, data, offsets in T.blocks(column):
            hits = {}
            for lines in (True, False):
                code, first, last = sentences(data, offsets, lines)
                place = np.minimum(np.searchsorted(self.known, code), len(self.known) - 1)
                real = self.known[place] == code
                hits |= {f: (l, i) for f, l, i in zip(first[real].tolist(), last[real].tolist(), place[real].tolist())}
            held = sorted((f, l) for f, (l, _) in hits.items())
            for name, start, end in notices(data, offsets):
                before = bisect.bisect_right(held, (start, len(data))) - 1
                if before < 0 or held[before][1] < start:
                    hits[start] = end, self.marks[name]
            if not hits:
                continue
            first = np.array(sorted(hits))
            last, ids = np.array([hits[f] for f in first.tolist()]).T
            owner = np.searchsorted(offsets, first, "right") - 1
            start, end = T.characters(data, offsets, owner, first), T.characters(data, offsets, owner, last + 1)
            for text in np.unique(owner).tolist():
                own = np.flatnonzero(owner == text)
                out[at + text] = [
                    {"license": name, "start": int(start[own[a]]), "end": int(end[own[b]]), "sentences": b - a + 1}
                    for name, a, b in self.match(ids[own].tolist())
                ]
        return pa.array(out, pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sentences", pa.int64())])))


def license_column(spark: SparkSession, text: Column, texts: tuple[tuple[str, str], ...] = LICENSE_TEXTS) -> Column:
    """The licences that ``text`` states, as an array of ``license, start,
    end, sentences``, in order; positions are code points. Empty for a null
    text."""
    ship(spark)
    rules = LicenseRules(texts)

    @F.arrow_udf("array<struct<license:string,start:long,end:long,sentences:long>>")
    def find(column: pa.Array) -> pa.Array:
        return rules.find(column)

    return find(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents, one row each."""
    found = license_column(spark, F.col("text")).alias("found")
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), found)
    return docs.select("doc_id", F.inline("found"))
