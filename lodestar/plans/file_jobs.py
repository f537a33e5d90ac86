"""The main jobs over plain text files instead of tables.

Each takes the paths it reads and the path it writes, any URI the cluster
supports, and returns the result as read back from the written files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lodestar.functions.text import DEFAULT_STOP_WORDS
from lodestar.operators import bayes, graph, relational, text
from lodestar.plans import bayes_jobs, book_jobs, reading_jobs, text_jobs
from lodestar.sources.documents import parse_labelled_documents
from lodestar.sources.edges import parse_edges
from lodestar.sources.lines import read_lines, read_numbered_lines
from lodestar.sources.storage import fresh_folder
from lodestar.sources.tsv import read_tsv, write_tsv, write_tuples


def word_count(spark: SparkSession, input_path: str, output_path: str,
               stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """``word<TAB>n`` lines for the text at ``input_path``; an existing output folder is refused."""
    write_tsv(text.word_count(read_lines(spark, input_path), stop_words), output_path, mode="errorifexists")
    return read_tsv(spark, output_path, text_jobs.WORD_COUNT_SCHEMA, empty_strings=["word"])


def monthly_average(spark: SparkSession, input_path: str, output_path: str, min_quality: float = 0.25) -> DataFrame:
    """``year<TAB>month<TAB>mean`` lines from ``year<TAB>month<TAB>temperature<TAB>quality`` lines."""
    readings = read_tsv(spark, input_path, reading_jobs.MEASUREMENT_SCHEMA)
    write_tsv(relational.monthly_average(readings, min_quality), output_path)
    return read_tsv(spark, output_path, reading_jobs.MONTHLY_SCHEMA)


def join_books(spark: SparkSession, authors_path: str, books_path: str, output_path: str,
               broadcast: bool = False) -> DataFrame:
    """``name<TAB>title<TAB>year`` lines from ``author_id<TAB>name`` and
    ``author_id<TAB>year<TAB>title`` lines.  ``broadcast`` sends the authors to every task."""
    authors = read_tsv(spark, authors_path, book_jobs.AUTHOR_SCHEMA)
    books = read_tsv(spark, books_path, book_jobs.BOOK_SCHEMA)
    joined = (relational.broadcast_join if broadcast else relational.shuffle_join)(books, authors)
    write_tsv(joined, output_path, keep_returns=True)
    return read_tsv(spark, output_path, joined.schema)


def out_degree_distribution(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """``(degree,probability)`` lines for a file of links; malformed lines are left out."""
    table = fresh_folder(spark, "degree-distribution")
    graph.degree_distribution(parse_edges(read_numbered_lines(spark, input_path))).write.parquet(table)
    write_tuples(spark.read.parquet(table), output_path)
    return spark.read.parquet(table)


def train_naive_bayes(spark: SparkSession, input_path: str, model_dir: str) -> DataFrame:
    """Write the model of ``label<TAB>term,term,...`` lines; returns ``(label, term, n, total)``."""
    bayes_jobs.save_model(bayes.train(parse_labelled_documents(read_lines(spark, input_path))), model_dir)
    return bayes.model_table(bayes_jobs.load_model(spark, model_dir))


def classify(spark: SparkSession, input_path: str, model_dir: str, output_path: str, alpha: float = 1.0) -> DataFrame:
    """``label<TAB>predicted<TAB>score`` lines for labelled lines and a written model.

    The numbered documents are stored first, since scoring reads them twice.
    """
    documents = fresh_folder(spark, "documents")
    parse_labelled_documents(read_numbered_lines(spark, input_path)).write.parquet(documents)
    predictions = bayes.classify(spark.read.parquet(documents), bayes_jobs.load_model(spark, model_dir), alpha)
    bayes_jobs.save_predictions(predictions, output_path)
    return bayes_jobs.load_predictions(spark, output_path)
