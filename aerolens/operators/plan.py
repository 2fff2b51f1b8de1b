"""Small plan-shaping helpers used around the JSON parsing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.payload import parse_into


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters above the rows of ``df``.

    Catalyst pushes a filter below the projection that computes its
    columns and substitutes their expressions. For columns derived from a
    parsed JSON document that means parsing the text again for every
    reference in the predicate. Passing the rows through a one-element
    ``explode`` (a generator, which filters on its output cannot cross)
    keeps the parse at one evaluation per record while everything stays in
    generated code.
    """
    if not df.columns:
        return df
    packed = F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("__row")
    return df.select(packed).select("__row.*")


def with_json(df: DataFrame, text_col: str, doc_col: str = "doc") -> DataFrame:
    """Add ``doc_col``, the JSON text of ``text_col`` parsed once for
    ``Doc``, with later filters kept above the parse (see ``fence``)."""
    return fence(parse_into(df, text_col, doc_col))
