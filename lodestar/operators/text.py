"""Text counting over DataFrames of lines (column ``value``).

Words come from :func:`lodestar.functions.words_of`.  Counting is a
``groupBy`` with map-side partial aggregation, so the most frequent words are
pre-counted inside each task before the shuffle and never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import DEFAULT_STOP_WORDS, words_of
from lodestar.runtime import ship_to_executors


def tokenize(lines: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, position (1-based), word."""
    return lines.select(
        *keep, F.posexplode(words_of(F.col(value_col))).alias("_pos", "word")
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def kept_words(lines: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
               value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Word occurrences with stop words removed: ``keep`` columns and ``word``."""
    stops = list(stop_words)
    words = lines.select(*keep, F.explode(words_of(F.col(value_col))).alias("word"))
    return words.where(~F.col("word").isin(stops)) if stops else words


def word_count(lines: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
               value_col: str = "value") -> DataFrame:
    """``(word, n)``: occurrences of every kept word over all lines."""
    return kept_words(lines, stop_words, value_col).groupBy("word").agg(F.count("*").alias("n"))


def word_count_by(lines: DataFrame, key: str, stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                  value_col: str = "value") -> DataFrame:
    """``(key, word, n)``: word counts per value of ``key`` (e.g. file name)."""
    return (
        kept_words(lines, stop_words, value_col, keep=[key])
        .groupBy(key, "word").agg(F.count("*").alias("n"))
    )


def top_k(counts: DataFrame, k: int = 100, by: str = "n", item: str = "word") -> DataFrame:
    """``(rank, item, by)``: the k largest counts, ties broken by item in
    code-point order.  Each task keeps only its own k best rows before the
    final merge, so the shuffle is k rows per task."""
    ranked = counts.orderBy(F.col(by).desc(), F.col(item).asc()).limit(k)
    w = Window.orderBy(F.col(by).desc(), F.col(item).asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), item, by)


def distinct_word_count(lines: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                        value_col: str = "value") -> DataFrame:
    """One row: distinct_words and occurrences of the kept words."""
    counts = word_count(lines, stop_words, value_col)
    return counts.agg(
        F.count("*").alias("distinct_words"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def approximate_distinct_words(lines: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                               relative_sd: float = 0.01, value_col: str = "value") -> DataFrame:
    """One row: distinct_words_estimate from a HyperLogLog++ sketch.

    Each task keeps one fixed-size sketch (2^p registers for
    p = ceil(2 log2(1.106 / relative_sd))), and sketches merge register-wise,
    so memory does not grow with the number of words.  With the default 1 %
    standard error the estimate stays well inside 5 %.
    """
    words = kept_words(lines, stop_words, value_col)
    return words.agg(
        F.approx_count_distinct("word", relative_sd).cast("double").alias("distinct_words_estimate")
    )


def _misra_gries_partition(capacity: int):
    """Per-task Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch of words is counted exactly and merged into the running
    summary; whenever the summary holds more than ``capacity`` words, the
    (capacity + 1)-th largest counter is subtracted from all counters and the
    non-positive ones are dropped.  Every word's counter then underestimates
    its true count by at most (words seen) / (capacity + 1).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object), "c": summary.values.astype("int64")})

    return run


def approximate_top_words(lines: DataFrame, share: float = 0.001, error: float = 0.0001,
                          stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                          value_col: str = "value") -> DataFrame:
    """Heavy hitters: ``(word, n_estimate)`` for words holding at least
    ``share`` of all N kept occurrences.

    Mergeable Misra-Gries summaries (Agarwal et al., 2012) with k = ceil(1/error)
    counters are built per task, added up per word, and pruned once more by
    the (k + 1)-th largest merged counter.  Every estimate is below the true
    count by at most error * N, so every word with n >= share * N is reported
    and no word with n < (share - error) * N is.  Memory per task is O(k).
    """
    capacity = int(-(-1 // error))
    ship_to_executors(lines.sparkSession)
    words = kept_words(lines, stop_words, value_col)
    total = words.select(F.count("*")).scalar()
    partial = words.mapInPandas(_misra_gries_partition(capacity), "word string, c bigint")
    merged = partial.groupBy("word").agg(F.sum("c").alias("c"))
    cut_rows = merged.orderBy(F.col("c").desc()).limit(capacity + 1)
    cut = cut_rows.select(
        F.when(F.count("*") > capacity, F.min("c")).otherwise(F.lit(0))
    ).scalar()
    estimate = (F.col("c") - cut).cast("double")
    return merged.where(estimate >= F.lit(share - error) * total).select(
        "word", estimate.alias("n_estimate")
    )


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best words of each file by count times ln(files / files with the word).

    ``counts`` has one row per (file_name, word) with n.  Ties on the score
    rounded to 6 decimals go to the first word in code-point order.
    """
    files = counts.select(F.count_distinct("file_name").alias("files"))
    spread = counts.groupBy("word").agg(F.count("*").alias("holding"))
    score = F.col("n") * F.log(files.scalar() / F.col("holding"))
    order = Window.partitionBy("file_name").orderBy(F.round("score", 6).desc(), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("file_name", "rank", "word", "n", "score")
