"""Run a DuckDB statement over the Parquet tables and compare it with a
Spark result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["locations", "weather_responses", "air_responses", "weather_messages", "air_messages",
          "weather_summaries", "air_summaries", "provider_recordings"]


def duck_rows(base_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    _use_utc(con)
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(row[names.index(c)] for c in columns) for row in rel.fetchall()]


def _use_utc(con) -> None:
    """Show timestamps in UTC where the time-zone extension is present."""
    try:
        con.execute("SET TimeZone = 'UTC'")
    except duckdb.Error:
        pass


def _norm(v, digits=6):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, digits)
    return v


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def compare(spark_rows, duck, columns):
    """Rows must match one to one; floats may differ in the last bits, as
    sums in another order do."""
    key = lambda r: repr(tuple(_norm(v, 3) for v in r))
    a = sorted(([_norm(v, 15) if isinstance(v, float) else _norm(v) for v in r] for r in spark_rows), key=key)
    b = sorted(([_norm(v, 15) if isinstance(v, float) else _norm(v) for v in r] for r in duck), key=key)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not diffs, diffs[:5]
