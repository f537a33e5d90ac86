"""Field splitting and strict number checks for delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer and nothing else.  \A and \z anchor at the very ends:
# Java's $ would also match before a trailing '\r'.
_DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"


def split_keep_inner(col: Column, separators: str) -> Column:
    """Split at every single separator character, dropping empty pieces at
    the end only.

    ``separators`` lists the separator characters, e.g. ``"\\t ,"``.  Two
    separators in a row leave an empty piece between them; a value made of
    separators only (or empty) gives an empty array; null stays null.

    All separators are first mapped to the first one, so the split is on one
    literal character (Java's split then needs no regular expression).
    """
    first = separators[0]
    uniform = F.translate(col, separators[1:], first * (len(separators) - 1)) if len(separators) > 1 else col
    stripped = F.rtrim(uniform, F.lit(first))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(first), -1)
    )


def is_decimal_long(piece: Column) -> Column:
    """True when ``piece`` is a signed decimal integer that fits in 64 bits.

    False (never null) for a missing piece, blanks, '\\r' or overflow.
    """
    ok = piece.rlike(_DECIMAL_INTEGER) & piece.try_cast("bigint").isNotNull()
    return F.coalesce(ok, F.lit(False))


def with_computed(df, **columns: Column):
    """Add columns computed exactly once per row.

    The columns come out of a one-row generator.  The optimizer cannot push a
    later filter below a generator by substituting the column definitions,
    so an expensive split is not repeated inside every filter that uses it.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
