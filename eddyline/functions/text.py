"""Tokenizers and strict number parsing as Spark column expressions.

The producers these jobs read write numbers the way Java's ``Long.parseLong``
reads them: an optional minus and ASCII digits, no spaces, no plus.  Spark's
casts are more lenient (they trim spaces), so every strict parser guards the
cast with an anchored pattern first and uses ``try_cast`` for range checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII whitespace characters a single-whitespace splitter cuts at.
WHITESPACE = r"[ \t\n\x0B\f\r]"

SIGNED_DIGITS = r"^-?[0-9]+\z"
DIGITS = r"^[0-9]+\z"
DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: str | Column, signed: bool = True) -> Column:
    """bigint from an optional minus and ASCII digits; null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS if signed else DIGITS), c.try_cast("bigint"))


def strict_int(c: str | Column, signed: bool = True) -> Column:
    """int from an optional minus and ASCII digits; null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS if signed else DIGITS), c.try_cast("int"))


def strict_double(c: str | Column) -> Column:
    """double from plain decimal text such as ``12``, ``-3.5`` or ``.5``; no spaces."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def whitespace_tokens(line: str | Column) -> Column:
    """Split at every single whitespace character, dropping trailing empty tokens.

    Leading and inner empty tokens are kept, so ``"3  a"`` gives ``["3", "", "a"]``.
    An empty line gives one empty token and a line of only whitespace gives none.
    """
    line = _col(line)
    trimmed = F.regexp_replace(line, WHITESPACE + r"+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def word_tokens(line: str | Column) -> Column:
    """Split on runs of characters other than ASCII letters, digits and underscore.

    Empty tokens (from a leading or trailing separator) are dropped.
    """
    return F.filter(F.split(_col(line), r"[^A-Za-z0-9_]+", -1), lambda t: t != "")


def fields(line: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping every field (no quoting, no trimming)."""
    import re

    return F.split(_col(line), re.escape(sep), -1)


def field(arr: Column, i: int) -> Column:
    """The ``i``-th (0-based) element or null when the array is shorter."""
    return F.try_element_at(arr, F.lit(i + 1))
