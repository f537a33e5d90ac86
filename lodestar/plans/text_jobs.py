"""Text-counting jobs over the ``prose_lines`` table (line_id, file_name, value)."""

from __future__ import annotations

from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodestar.functions.text import DEFAULT_STOP_WORDS
from lodestar.operators import text as ops
from lodestar.operators.udf import flat_map
from lodestar.sources.storage import fresh_folder
from lodestar.sources.tables import read_table
from lodestar.sources.tsv import read_tsv, write_tsv

WORD_COUNT_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("n", T.LongType()),
])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prose_lines")


def filtering_word_count(spark: SparkSession, tables_dir: str,
                         stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                         out_dir: str | None = None) -> DataFrame:
    """Case-folded word counts without stop words, written as ``word<TAB>n``
    part files into a new folder (an existing folder is refused) and read back."""
    out = out_dir or fresh_folder(spark, "word-count")
    counts = ops.word_count(_lines(spark, tables_dir).select("value"), stop_words)
    write_tsv(counts, out, mode="errorifexists")
    return read_tsv(spark, out, WORD_COUNT_SCHEMA, empty_strings=["word"])


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, position, word)``: every word occurrence, stop words kept."""
    return ops.tokenize(_lines(spark, tables_dir), keep=["line_id"])


def word_count_per_file(spark: SparkSession, tables_dir: str,
                        stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """``(file_name, word, n)``: word counts of every source file."""
    return ops.word_count_by(_lines(spark, tables_dir), "file_name", stop_words)


def top_k_words(spark: SparkSession, tables_dir: str, k: int = 100,
                stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """``(rank, word, n)``: the k most frequent kept words."""
    return ops.top_k(ops.word_count(_lines(spark, tables_dir), stop_words), k)


def distinct_word_count(spark: SparkSession, tables_dir: str,
                        stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """One row: distinct_words, occurrences."""
    return ops.distinct_word_count(_lines(spark, tables_dir), stop_words)


def approximate_distinct_words(spark: SparkSession, tables_dir: str,
                               stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """One row: distinct_words_estimate from a HyperLogLog++ sketch."""
    return ops.approximate_distinct_words(_lines(spark, tables_dir), stop_words)


def approximate_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001,
                          error: float = 0.0001,
                          stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """``(word, n_estimate)``: heavy-hitter words from mergeable summaries."""
    return ops.approximate_top_words(_lines(spark, tables_dir), share, error, stop_words)


_WORD = regex.compile(r"[\p{L}\p{N}]+")


def words_with_positions(row: dict) -> list[tuple[int, int, str]]:
    """Hand-written tokenizer for :func:`flat_map`: ``(line_id, position, word)``
    per word of ``row['value']``, the same words as the built-in tokenizer."""
    value = row["value"]
    if value is None:
        return []
    return [(row["line_id"], i + 1, w) for i, w in enumerate(_WORD.findall(value.lower()))]


def flat_map_user_function(spark: SparkSession, tables_dir: str, fn=words_with_positions) -> DataFrame:
    """``(line_id, position, word)`` from a user row function on every line."""
    return flat_map(_lines(spark, tables_dir), fn, "line_id bigint, position int, word string")


def story_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(file_name, rank, word, n, score)``: the words that most set each file apart."""
    return ops.distinctive_words(word_count_per_file(spark, tables_dir), k)


# --- reference SQL (DuckDB dialect, over a view ``prose_lines``) ---------------------------

_KEPT_WORDS_SQL = r"""
kept AS (
  SELECT line_id, file_name, w AS word
  FROM (SELECT line_id, file_name,
               unnest(regexp_extract_all(lower(value), '[\p{L}\p{N}]+')) AS w
        FROM prose_lines)
  WHERE w NOT IN ('the', 'to', 'and', 'in')
)"""

KEPT_WORD_COUNTS_SQL = f"""
WITH {_KEPT_WORDS_SQL}
SELECT word, count(*)::BIGINT AS n FROM kept GROUP BY word
"""

WORD_POSITIONS_SQL = r"""
SELECT line_id, unnest(range(1, len(w) + 1))::INTEGER AS position, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(lower(value), '[\p{L}\p{N}]+') AS w FROM prose_lines)
"""

WORD_COUNTS_PER_FILE_SQL = f"""
WITH {_KEPT_WORDS_SQL}
SELECT file_name, word, count(*)::BIGINT AS n FROM kept GROUP BY file_name, word
"""

TOP_100_WORDS_SQL = f"""
WITH {_KEPT_WORDS_SQL},
counts AS (SELECT word, count(*)::BIGINT AS n FROM kept GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word ASC))::INTEGER AS rank, word, n
FROM counts ORDER BY n DESC, word ASC LIMIT 100
"""

DISTINCT_WORD_TOTALS_SQL = f"""
WITH {_KEPT_WORDS_SQL}
SELECT count(DISTINCT word)::BIGINT AS distinct_words, count(word)::BIGINT AS occurrences FROM kept
"""
