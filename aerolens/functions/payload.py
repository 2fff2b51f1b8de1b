"""Access to JSON payload text through Spark's VARIANT type.

A payload is parsed once (``parse_into``); fields are then read by path.
The parser stops at the end of the first value and ignores what follows, so
the text is parsed as the first element of an array that a marker closes:
without the marker there was more text than one value. Of repeated keys the
last one counts.

Three cases are kept apart because the jobs treat them differently:
a key that is missing, a key holding JSON null, and a key holding a value of
the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds returned by ``Doc.kind``.
MISSING = "missing"
NULL = "null"
OBJECT = "object"
ARRAY = "array"
STRING = "string"
BOOLEAN = "boolean"
NUMBER = "number"


END = "end"


def parse_into(df: DataFrame, text_col: str, doc_col: str) -> DataFrame:
    """Add ``doc_col``, the JSON text of ``text_col`` parsed for ``Doc``;
    invalid text gives SQL NULL."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    closed = F.concat(F.lit("["), F.col(text_col), F.lit(f',"{END}"]'))
    return df.withColumn(doc_col, F.try_parse_json(closed))


def _inside(path: str) -> str:
    """Where ``path`` of the payload lies in the parsed array."""
    return "$[0]" + path[1:]


# Probe results that only say whether a key is there, or that a value is
# not of the one type asked for.
PRESENT = "present"
OTHER = "other"


def kind_of(node: Column) -> Column:
    """Classify a VARIANT node: missing (SQL NULL), JSON null, or its type.

    The type is read from the first character of the node's JSON text,
    which is cheap for the leaf values this is used on.
    """
    first = F.substring(F.to_json(node), 1, 1)
    return (
        F.when(node.isNull(), F.lit(MISSING))
        .when(first == '"', F.lit(STRING))
        .when(first == "n", F.lit(NULL))
        .when(first == "{", F.lit(OBJECT))
        .when(first == "[", F.lit(ARRAY))
        .when(first.isin("t", "f"), F.lit(BOOLEAN))
        .otherwise(F.lit(NUMBER))
    )


class Doc:
    """Column helpers over one parsed JSON document column."""

    def __init__(self, doc: Column, text: Column | None = None, kinds: dict[str, str] | None = None):
        self.doc = doc
        self.text = text
        self.kinds = kinds or {}

    def node(self, path: str) -> Column:
        return F.try_variant_get(self.doc, _inside(path), "variant")

    def fields(self) -> Column:
        """The payload's top-level keys and values; NULL unless an object."""
        return F.try_variant_get(self.doc, "$[0]", "map<string,variant>")

    def kind(self, path: str) -> Column:
        if path in self.kinds:
            return F.col(self.kinds[path])
        return kind_of(self.node(path))

    def has(self, path: str) -> Column:
        if path in self.kinds:
            return F.col(self.kinds[path]) != F.lit(MISSING)
        return self.node(path).isNotNull()

    def is_object(self) -> Column:
        """The whole value decodes to a JSON object.

        With the source text at hand, a successful parse whose first
        non-blank character is a brace is an object; this avoids deriving
        the schema of large payloads.
        """
        complete = F.coalesce(F.try_variant_get(self.doc, "$[1]", "string") == F.lit(END), F.lit(False))
        if self.text is not None:
            return complete & self.text.rlike(r"^\s*\{")
        return complete & F.try_variant_get(self.doc, "$[0]", "struct<>").isNotNull()

    def double(self, path: str) -> Column:
        return F.try_variant_get(self.doc, _inside(path), "double")

    def string(self, path: str) -> Column:
        return F.try_variant_get(self.doc, _inside(path), "string")

    def number(self, path: str) -> Column:
        """The value as a double when it is a JSON number, else NULL."""
        return F.when(self.kind(path) == NUMBER, self.double(path))

    def integral(self, path: str) -> Column:
        """The value as a bigint when it is an integral JSON number."""
        value = self.number(path)
        return F.when(value == F.floor(value), F.try_variant_get(self.doc, _inside(path), "bigint"))

    def text_or_default(self, path: str, default: str) -> Column:
        """Text at ``path``; ``default`` when the key is missing, NULL for JSON null."""
        return F.when(~self.has(path), F.lit(default)).otherwise(self.string(path))


def probe(doc: Column, path: str, how: str) -> Column:
    """The kind of ``path`` as far as a rule needs it.

    ``"object"`` gives object, missing or other (an empty-struct cast
    succeeds only on objects and reads none of their fields); ``"leaf"``
    gives the full kind of a scalar; ``"present"`` only tells present from
    missing.
    """
    node = F.try_variant_get(doc, _inside(path), "variant")
    if how == "object":
        is_object = F.try_variant_get(doc, _inside(path), "struct<>").isNotNull()
        return F.when(node.isNull(), F.lit(MISSING)).when(is_object, F.lit(OBJECT)).otherwise(F.lit(OTHER))
    if how == "leaf":
        return kind_of(node)
    return F.when(node.isNull(), F.lit(MISSING)).otherwise(F.lit(PRESENT))


def with_kinds(
    df: DataFrame, doc_col: str, text_col: str | None, paths: dict[str, str]
) -> tuple[DataFrame, Doc]:
    """Add one column per path holding its probed kind (see ``probe``), and
    a ``Doc`` that reads kinds from those columns.

    Each kind is then derived once per record however often the rules
    consult it; Catalyst does not merge a non-trivial column into a
    projection that references it several times.
    """
    names = {p: f"__kind_{i}" for i, p in enumerate(paths)}
    out = df.select("*", *[probe(F.col(doc_col), p, paths[p]).alias(names[p]) for p in paths])
    text = F.col(text_col) if text_col else None
    return out, Doc(F.col(doc_col), text, names)
