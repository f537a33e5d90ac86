"""Book and author jobs over the ``books`` and ``authors`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators import names
from lodestar.operators import relational as ops
from lodestar.sources.storage import fresh_folder
from lodestar.sources.tables import read_table
from lodestar.sources.tsv import read_tsv, tsv_writable, write_tsv

AUTHOR_SCHEMA = T.StructType([
    T.StructField("author_id", T.LongType()), T.StructField("name", T.StringType()),
])
BOOK_SCHEMA = T.StructType([
    T.StructField("author_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()),
])


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(read_table(spark, tables_dir, "books"), BOOK_SCHEMA)


def _authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(read_table(spark, tables_dir, "authors"), AUTHOR_SCHEMA)


def _export(joined: DataFrame, out: str) -> DataFrame:
    """Write the joined rows once, as the table ``<out>/joined``, and return it.

    From that table come the ``name<TAB>title<TAB>year`` lines in ``<out>/lines``;
    rows whose text holds a tab or line break go to ``<out>/unwritable`` instead.
    """
    joined.write.mode("overwrite").parquet(f"{out}/joined")
    stored = joined.sparkSession.read.parquet(f"{out}/joined")
    ok = tsv_writable(stored)
    write_tsv(stored.where(ok), f"{out}/lines")
    stored.where(~ok).write.mode("overwrite").parquet(f"{out}/unwritable")
    return stored


def book_author_broadcast_join(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_broadcast_bytes: int = ops.DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every book paired with its author's name, authors broadcast to every task.
    Books are read as stored and never redistributed."""
    joined = ops.broadcast_join(_books(spark, tables_dir), _authors(spark, tables_dir),
                                max_broadcast_bytes=max_broadcast_bytes)
    return _export(joined, out_dir or fresh_folder(spark, "broadcast-join"))


def book_author_shuffle_join(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The same pairs as a reduce-side join, both tables partitioned on author id."""
    joined = ops.shuffle_join(_books(spark, tables_dir), _authors(spark, tables_dir))
    return _export(joined, out_dir or fresh_folder(spark, "shuffle-join"))


def books_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(author_id, name, books, first_year, last_year)`` per author with books."""
    return ops.books_per_author(_books(spark, tables_dir), _authors(spark, tables_dir))


def author_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(author_id, other_id, edits)``: authors who are probably one person under differently written names."""
    return names.matching_names(_authors(spark, tables_dir))


def orphan_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book rows that join no author, with the reason."""
    return ops.orphan_books(_books(spark, tables_dir), _authors(spark, tables_dir))


def authors_without_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors no book row refers to."""
    return ops.authors_without_books(_authors(spark, tables_dir), _books(spark, tables_dir))


def dedupe_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(author_id, year, title, copies)`` per distinct book row."""
    return ops.count_copies(_books(spark, tables_dir))


def books_tsv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the book list as TSV and read it back with a fixed schema.

    Rows whose title holds a tab or line break are listed in ``<out>/rejected``
    and not written.  An empty field, from a null or an empty title, reads back
    as null.
    """
    out = out_dir or fresh_folder(spark, "books-tsv")
    books = _books(spark, tables_dir)
    ok = tsv_writable(books)
    books.where(~ok).write.mode("overwrite").parquet(f"{out}/rejected")
    write_tsv(books.where(ok), f"{out}/books")
    return read_tsv(spark, f"{out}/books", BOOK_SCHEMA)


# --- reference SQL (DuckDB dialect, over views ``books`` and ``authors``) -------------------

BOOKS_WITH_AUTHOR_NAMES_SQL = """
SELECT a.name, b.title, b.year FROM books b JOIN authors a ON a.author_id = b.author_id
"""

BOOKS_PER_AUTHOR_SQL = """
SELECT a.author_id, a.name, count(*)::BIGINT AS books, min(b.year) AS first_year, max(b.year) AS last_year
FROM books b JOIN authors a ON a.author_id = b.author_id
GROUP BY a.author_id, a.name
"""

ORPHAN_BOOKS_SQL = """
SELECT author_id, year, title,
       CASE WHEN author_id IS NULL THEN 'no_author_id' ELSE 'unknown_author' END AS reason
FROM books b
WHERE author_id IS NULL OR NOT EXISTS (SELECT 1 FROM authors a WHERE a.author_id = b.author_id)
"""

AUTHORS_WITHOUT_BOOKS_SQL = """
SELECT author_id, name FROM authors a
WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.author_id = a.author_id)
"""

BOOK_COPIES_SQL = """
SELECT author_id, year, title, count(*)::BIGINT AS copies FROM books GROUP BY ALL
"""

WRITABLE_BOOKS_READ_BACK_SQL = r"""
SELECT author_id, year, CASE WHEN title = '' THEN NULL ELSE title END AS title
FROM books
WHERE title IS NULL OR NOT regexp_matches(title, '[\t\n\r]')
"""
