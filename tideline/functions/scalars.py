"""Scalar helpers built from Spark's own functions (JVM-side, code-generated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_unit_random(c: Column, seed: int) -> Column:
    """A repeatable number in [0, 1) from a column and a seed.

    Spark's ``rand`` takes only a literal seed, so the value is the top 53
    bits of a 64-bit xxHash of (seed, value): the same input gives the same
    number in every run, partition and table.
    """
    h = F.xxhash64(F.lit(seed), c)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def upper_or_null(c: Column) -> Column:
    """Upper case with full Unicode mapping; a null becomes the text ``NULL``."""
    return F.coalesce(F.upper(c), F.lit("NULL"))


def split_words(line: Column, sep: str = " ") -> Column:
    """Split a line at every ``sep`` like Java's ``String.split``.

    Inner and leading empty tokens are kept; trailing empty tokens are
    dropped, so a line of separators gives no token and an empty line gives
    one empty token.
    """
    trimmed = F.regexp_replace(line, "(" + _quote(sep) + ")+\\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
             .when(trimmed == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, _quote(sep), -1)))


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def id_parts(id_col: Column, sep: str = "_") -> Column:
    """Parts of an id cut at every ``sep``, empty parts included."""
    return F.split(id_col, _quote(sep), -1)
