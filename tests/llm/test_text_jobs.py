"""The text jobs on small tables that the tests build, against plain Python."""

import collections
import math
import os
import re

import pyarrow as pa
import pytest

from aerolens.llm import (
    exact_dedup, language_model, licenses, near_duplicates, packing, quality, secret_scan, toxicity, url_rules,
)

BODY = " ".join(f"word{i} of{i % 7} the" for i in range(60))
TEXTS = [
    (1, BODY), (2, BODY.replace(" ", "\n ", 3)), (3, BODY.replace("word30", "changed")), (4, "The the THE"), (5, None), (6, ""),
    (7, "unrelated text that stands alone é ñ 12,5"), (None, "no id here"), (7, "a second text under a repeated id"), (8, "x " * 30_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash") for row in TEXTS], "doc_id long, text string, keep_id string").repartition(3)


def test_exact_copies_share_the_smallest_id(docs):
    rows = exact_dedup.assign_copies(docs.select("doc_id", "text")).collect()
    assert len(rows) == len(TEXTS)
    assert {r["doc_id"]: r["keep_id"] for r in rows if r["group_size"] == 2} == {1: 1, 2: 1, 5: 5, 6: 5}
    assert sum(r["kept"] for r in rows) == len(TEXTS) - 2


def test_a_weak_digest_does_not_merge_texts(docs):
    def weak(text):
        return exact_dedup.sha256(text).substr(1, 1)

    strong = exact_dedup.assign_copies(docs.select("doc_id", "text"))
    loose = exact_dedup.assign_copies(docs.select("doc_id", "text"), weak)
    assert sorted(map(str, loose.drop("digest").collect())) == sorted(map(str, strong.drop("digest").collect()))


def test_dropping_copies_keeps_columns(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(TEXTS) - 2


def test_near_copies_form_a_class(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows if r["class_size"] == 3} == {1: (1, 2), 2: (1, 2), 3: (1, 2)}


def test_base_score_is_add_one_frequency(spark, docs):
    scored = language_model.score(docs.selectExpr("doc_id", "text", "true AS training")).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t in TEXTS]
    count = collections.Counter(w for words in tokens for w in words)
    unit = math.log10(sum(count.values()) + len(count) + 1)
    want = sorted(round(sum(math.log10(count[w] + 1) - unit for w in words), 4) for words in tokens)
    assert sorted(round(r["base_score"], 4) for r in scored) == want
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in scored)


def test_packing_round_trip(docs):
    path = packing.default_tokenizer()
    whole = packing.piece_tokenizer(path).tokenizer
    rows = packing.pack(docs.where("doc_id IS NOT NULL AND doc_id <> 7"), path, packing.Settings(with_ids=True)).collect()
    ids = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"]) <= 2048
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in TEXTS if i not in (7, None)}
    ends = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit([7, 5, 3, 2], 10) == ([0, 1, 0, 1], [0, 0, 7, 5])


def test_secrets_are_found_once_and_kept_in_the_ledger(spark, tmp_path):
    # Credentials made up for the test.
    text = "é token=token: abcdefghij password = 'hunter2hunter2' AKIA0123456789AB " + "0a" * 20
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        rows = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"]] for r in secret_scan.scan_history(docs, ledger).collect()}
        assert [k for k, _ in rows[1]] == ["assign", "access", "hex"] and rows[1] == rows[2] and rows[3] == []
        assert rows[1][0][1] == "password = 'hunter2hunter2"
        assert spark.read.parquet(ledger).count() == 2


def test_longest_url_rule_wins(spark):
    urls = ["http://a.Example.org/es/1?q", "http://example.org/en/12", "http://example.org", None, "no url", "https://x.com/fr/", "http://forg/", "http://org,example/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([(i, *r) for i, r in enumerate(url_rules.RULES)], "rule_id long, host string, path string, verdict string")
    found = {r["page_id"]: r["rule"] for r in url_rules.judge(pages, rules).collect()}
    assert found == {0: "example.org/es/", 1: "example.org/en/1", 2: None, 3: None, 4: None, 5: "com/fr/", 6: None, 7: None}


def test_many_secrets_in_one_text_keep_their_places(spark):
    # Digests and credentials made up for the test.
    lines = [f"{i:032x}  file{i}\npassword = 'notreal{i:04}' token:short" for i in range(700)]
    docs = spark.createDataFrame([(1, " é ".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", secret_scan.find_secrets(docs["text"]).alias("found")).collect()}
    want = [
        (m.start(), rank, rule.kind, m.end()) for rank, rule in enumerate(secret_scan.RULES)
        for m in re.finditer(rule.pattern, " é ".join(lines)) if len(m.group(rule.group)) >= rule.least
    ]
    assert [tuple(s) for s in found[1]] == sorted(want) and len(want) == 1400
    assert not found[2] and not found[3]


def test_license_sentences(spark):
    docs = spark.createDataFrame([(1, "é x.\nReleased under the MIT License."), (2, None)], "doc_id long, text string")
    rows = docs.select("doc_id", licenses.license_column(spark, docs["text"]).alias("found")).collect()
    assert {r["doc_id"]: [(f["license"], f["start"], f["end"]) for f in r["found"]] for r in rows} == {1: [("MIT", 5, 35)], 2: []}


# Notices made up for the test.
@pytest.mark.parametrize("text, want", [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("Foo is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0-only\nint x;", ["GPL-2.0"]),
    ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", ["LGPL-2.1-or-later"]),
    ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ('license = "BSD-3-Clause"', ["BSD-3-Clause"]),
    ("## License\n\nMPL 2.0\n", ["MPL-2.0"]),
    ("Released under GPLv3.", ["GPL-3.0"]),
    ("License: GPL-2.0+\n", ["GPL-2.0-or-later"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) "
     "any later version.", ["LGPL-2.1-or-later"]),
    ("you can redistribute it under the terms of the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("The author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("The text is available under the Creative Commons Attribution-ShareAlike 3.0 License.", ["CC-BY-SA-3.0"]),
    ("It is not licensed under the MIT License.", []),
    ("A license from the town; work done under MIT supervision, published by MIT.", []),
])
def test_license_notices(text, want):
    found = licenses.LicenseRules(licenses.LICENSE_TEXTS).find(pa.array(["licensed under", text, "MIT"])).to_pylist()
    assert [[f["license"] for f in row] for row in found] == [[], want, []]


def test_bsd_conditions_tell_the_licenses_apart():
    two = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
    three = two + """3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
    found = licenses.LicenseRules(licenses.LICENSE_TEXTS).find(pa.array([two, three])).to_pylist()
    assert [[f["license"] for f in row] for row in found] == [["BSD-2-Clause"], ["BSD-3-Clause"]]


@pytest.mark.parametrize("job, label", [(toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")])
def test_held_out_accuracy(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r[label] for r in rows) >= 0.9 * len(rows)
