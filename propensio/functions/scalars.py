"""Scalar column functions used by the preparation, scoring and sampling operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_TWO_TO_32 = 4294967296.0


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: ColumnOrName, den: ColumnOrName, default: float = 0.0) -> Column:
    """Floating-point ``num / den`` that gives ``default`` for a zero denominator, a NULL or a NaN result.

    ``try_divide`` keeps ANSI mode on for the rest of the plan while a zero denominator yields NULL
    instead of raising; ``nanvl`` catches NaN (for example infinity over infinity).
    """
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.coalesce(F.nanvl(ratio, F.lit(None).cast("double")), F.lit(float(default)))


def replace_infinite(c: ColumnOrName, value: float) -> Column:
    """Positive or negative infinity becomes ``value``; NULL, NaN and finite values pass through."""
    col = _col(c)
    return F.when(F.abs(col) == F.lit(float("inf")), F.lit(float(value))).otherwise(col)


def is_finite(c: ColumnOrName) -> Column:
    """True when the value is neither NaN nor infinite (NULL counts as not finite)."""
    col = _col(c).cast("double")
    return F.coalesce(~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), F.lit(False))


def positive_probability(probability: ColumnOrName) -> Column:
    """Element 1 of a class-probability vector, as a double, without leaving the JVM."""
    return vector_to_array(_col(probability))[1]


def sigmoid(margin: ColumnOrName) -> Column:
    """Logistic function; an infinite margin gives exactly 0 or 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(margin)))


def bucket_by_cutpoints(c: ColumnOrName, cuts: Sequence[float] | Column) -> Column:
    """Index of the first cut at or above the value, else the last index.

    Intervals are closed on the right: ``[.., c0], (c0, c1], ...``; equal cuts give the lower index.
    ``cuts`` may be a Python list (inlined as a literal array) or an array column.
    """
    arr = cuts if isinstance(cuts, Column) else F.array(*[F.lit(float(x)) for x in cuts])
    below = F.size(F.filter(arr, lambda cut: cut < _col(c)))
    return F.least(below, F.size(arr) - 1).cast("bigint")


def unit_hash(salt: str, *keys: ColumnOrName) -> Column:
    """A repeatable uniform number in [0, 1) from ``salt|key1|key2...``.

    The first 8 hex digits of the MD5 of the UTF-8 text, read as an unsigned integer, over 2^32.
    Dates are written ``YYYY-MM-DD`` and a NULL key is written ``U``, so every row gets a value.
    """
    parts = [F.lit(salt)] + [F.coalesce(_col(k).cast("string"), F.lit("U")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_TO_32)
