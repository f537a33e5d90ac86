"""Word extraction.

A word is a maximal run of Unicode letters (category L) and digits (category N)
in the lower-cased line.  Everything else separates words: blanks, punctuation,
apostrophes, dashes and combining marks.  No Unicode normalization is applied,
so words compare by code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters and digits (Java regular expression syntax).
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Default stop list of the word-count jobs: the, to, and, in.
DEFAULT_STOP_WORDS = ("the", "to", "and", "in")


def words_of(line: Column | str) -> Column:
    """Array of the words of ``line`` in order; null for a null line."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)
