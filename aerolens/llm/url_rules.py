"""URL allow and block rules by a sort-merge range join.

A rule names a host and a path prefix and covers the host's subdomains. With
the host's labels reversed, ``blog.example.org`` + ``/es/7`` gives the keys
``org/es/7``, ``org?example/es/7`` and ``org?example?blog/es/7``, one for each
host that a rule could name (no host holds a ``?``), and a rule covers exactly the keys that start
with its own: an interval in sort order. Intervals of prefixes nest, so a
sweep over sorted keys and rules needs only a stack of the rules that are
open; the top of the stack is the longest that fits.

Keys are dealt into ranges of about equal size. A rule goes to each range
that its interval touches, so ranges are swept independently, and repeated
URLs are swept once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.tables import read_table
from aerolens.llm.workers import ship

#: host, path, verdict
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Sorts after every character that a key can hold.
LAST = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, lower), path


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), "?")


def _host_keys(host: Column, path: Column) -> Column:
    """A key for the host itself and for each domain above it."""
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "?"), path)
    )


def _sweep(keys: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """The longest rule open at each key."""
    rules = rules.drop_duplicates("rule_key").sort_values("rule_key")
    starts, ids = rules["rule_key"].tolist(), rules["rule_id"].tolist()
    keys = keys.sort_values("key")
    open_rules: list[int] = []
    ahead, best = 0, []
    for key in keys["key"]:
        while ahead < len(starts) and starts[ahead] <= key:
            while open_rules and not starts[ahead].startswith(starts[open_rules[-1]]):
                open_rules.pop()
            open_rules.append(ahead)
            ahead += 1
        while open_rules and not key.startswith(starts[open_rules[-1]]):
            open_rules.pop()
        best.append(open_rules[-1] if open_rules else None)
    found = keys.assign(rule=best).dropna(subset=["rule"])
    return pd.DataFrame({
        "host": found["host"], "path": found["path"],
        "rule_id": [ids[int(r)] for r in found["rule"]], "length": [len(starts[int(r)]) for r in found["rule"]],
    })


def _range_bounds(urls: DataFrame, ranges: int) -> np.ndarray:
    """Sorted keys that cut the keys of ``urls`` into about ``ranges`` equal
    ranges, from a sample of some 60 URLs for each."""
    share = min(1.0, 60 * ranges / max(1, urls.count()))
    keys = urls.sample(share, seed=5).select(F.explode(_host_keys(F.col("host"), F.col("path"))).alias("key"))
    sample = sorted(r["key"] for r in keys.toLocalIterator())
    return np.array(sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else [], dtype=object)


def match_rules(urls: DataFrame, rules: DataFrame, ranges: int | None = None) -> DataFrame:
    """The longest fitting rule (``rule_id``) for each distinct ``host`` and
    ``path`` of ``urls``; those that no rule fits are left out.

    ``rules`` has ``rule_id, host, path`` with lower-case hosts. Of equal
    rules the one with the smallest id counts. ``ranges`` defaults to the
    session's number of shuffle partitions.
    """
    spark = urls.sparkSession
    ship(spark)
    urls = urls.where(F.col("host") != "").select("host", "path")
    bounds = _range_bounds(urls, ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(dtype=object), "right"))

    keys = urls.distinct().select("host", "path", F.explode(_host_keys(F.col("host"), F.col("path"))).alias("key"))
    rule_keys = rules.select(
        "rule_id", F.concat(reversed_host(F.col("host")), F.col("path")).alias("rule_key")
    ).groupBy("rule_key").agg(F.min("rule_id").alias("rule_id"))
    dealt_rules = rule_keys.withColumns({"first": place("rule_key"), "last": place(F.concat("rule_key", F.lit(LAST)))}).select(
        "rule_key", "rule_id", F.explode(F.sequence("first", "last")).alias("range")
    )
    fits = (
        keys.withColumn("range", place("key")).groupBy("range")
        .cogroup(dealt_rules.groupBy("range"))
        .applyInPandas(_sweep, "host string, path string, rule_id long, length long")
    )
    return fits.groupBy("host", "path").agg(F.max_by("rule_id", F.struct("length", -F.col("rule_id"))).alias("rule_id"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (page_id, url) with ``host, path, rule, verdict``. ``rules``
    has ``rule_id, host, path, verdict``. A URL that no rule fits, a null one
    included, has a null rule and the ``default`` verdict."""
    host, path = url_parts(F.coalesce("url", F.lit("")))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    named = match_rules(parts, rules).join(
        rules.select("rule_id", F.concat("host", "path").alias("rule"), "verdict"), "rule_id"
    ).drop("rule_id")
    return parts.join(named, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the standard rules."""
    rules = spark.createDataFrame([(i, *r) for i, r in enumerate(RULES)], "rule_id long, host string, path string, verdict string")
    return judge(read_table(spark, tables_dir, "pages").select(F.col("page_id").cast("long"), "url"), rules)
