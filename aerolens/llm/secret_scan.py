"""Secret scanning over a ledger of text blobs.

Every version of a document is addressed by the digest of its text. A scan
looks only at blobs for which the ledger has no entry under the current rule
version, appends what it finds, and joins the findings back to every
document that has held the blob. Unchanged history is never scanned twice,
and a text with many copies is scanned once.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.tables import new_folder, read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` (0: all of it) has at least
    ``least`` characters. A match that is too short is dropped, and the
    search goes on behind it."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER_SCHEMA = f"blob string, rules string, spans {SPANS}"
# Matches whose positions are added up in one go.
BLOCK = 128


def rule_version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does, so that old entries stop counting."""
    return "|".join(f"{r.kind}/{r.pattern}/{r.group}/{r.least}" for r in rules)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches in ``text``. The pieces between matches and the
    matches themselves alternate, so their lengths give the positions."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    steps = F.zip_with(F.slice(gaps, 1, F.size(whole)), F.arrays_zip(whole.alias("n"), judged.alias("judged")),
                       lambda gap, m: F.struct(gap.alias("gap"), m["n"].alias("n"), m["judged"].alias("judged")))
    found = _once(steps, lambda m: _running_spans(m, rule, rank))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_spans(steps: Column, rule: Rule, rank: int) -> Column:
    """Add up the lengths of ``steps`` (gap, n, judged) to the positions of the
    matches that are long enough. Appending copies an array, so this is done in
    blocks, whose own positions are added up afterwards."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def add(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (begin + m["n"]).alias("end"))
        out = F.when(m["judged"] >= rule.least, F.array_append(done["out"], span)).otherwise(done["out"])
        return F.struct((begin + m["n"]).alias("at"), out.alias("out"))

    def follow(done: Column, block: Column) -> Column:
        return F.struct((done["at"] + block["at"]).alias("at"), F.array_append(done["out"], done["at"]).alias("out"))

    def shifted(block: Column, by: Column) -> Column:
        return F.transform(block["out"], lambda s: F.struct(
            (s["start"] + by).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), (s["end"] + by).alias("end")
        ))

    first = F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK))
    blocks = F.transform(first, lambda i: F.aggregate(F.slice(steps, i, BLOCK), none, add))
    nowhere = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    return _once(blocks, lambda b: F.flatten(F.zip_with(b, F.aggregate(b, nowhere, follow, lambda done: done["out"]), shifted)))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All matches of ``rules`` in ``text`` by start, then rule order."""
    return F.array_sort(F.concat(*[_spans(text, rule, i) for i, rule in enumerate(rules)]))


def blob_of(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries for the blobs of ``docs`` (text) that ``ledger`` lacks
    under these rules; blobs without secrets get an entry as well."""
    blobs = docs.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("body")).distinct()
    version = rule_version(rules)
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == version).select("blob"), "blob", "left_anti")
    return blobs.select("blob", F.lit(version).alias("rules"), find_secrets(F.col("body"), rules).alias("spans"))


def scan_history(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what is new in ``docs`` (text and any other columns), append it
    to the ledger in ``ledger_dir`` and return ``docs`` with ``spans``, in place
    of a column of that name. Null text counts as empty.
    A crashed run leaves whole entries or none, so it can be repeated."""
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_dir)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    scan_unseen(docs, ledger, rules).write.mode("append").parquet(ledger_dir)
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir).where(F.col("rules") == rule_version(rules))
    found = entries.where(F.size("spans") > 0).dropDuplicates(["blob"]).select(F.col("blob").alias("__blob"), F.col("spans").alias("__spans"))
    none = F.array().cast(SPANS)
    return (
        docs.withColumn("__own", blob_of(F.col("text")))
        .join(found, F.col("__own") == F.col("__blob"), "left")
        .withColumn("spans", F.coalesce("__spans", none))
        .drop("__own", "__blob", "__spans")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed as
    ``kind:start:end``. Starts with an empty ledger."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    found = scan_history(docs, new_folder(spark, "secret_ledger")).select("doc_id", "spans")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(r.kind) for r in RULES], F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans")
    )
