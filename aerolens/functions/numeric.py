"""Numeric rules shared by the summaries and the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to hundredths the way Python's ``round(x, 2)`` does.

    Python rounds the exact binary value of the double, with exact ties to
    even, so 2.675 gives 2.67 and 0.125 gives 0.12. Spark's ``round`` and
    ``bround`` go through a decimal rendering and disagree on such inputs.
    ``format_number`` with a pattern formats the exact binary value with
    half-even rounding, so its text read back as a double is the answer.
    """
    text = F.call_function("format_number", x, F.lit("0.00"))
    return text.try_cast("double")


def narrow(x: Column) -> Column:
    """Narrow a double to a 32-bit float and widen it back, as a FLOAT column would."""
    return x.cast("float").cast("double")


def trunc_int(x: Column) -> Column:
    """Truncate toward zero into an int; out-of-range values give NULL."""
    return x.try_cast("int")


def correlation(x: str, y: str) -> Column:
    """Pearson's correlation of two columns, as an aggregate; NULL where one
    of them does not vary. Spark's own ``corr`` fails there in ANSI mode, for
    all groups of the query."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
