"""Jobs over plain text files, with results worked out by hand."""

from __future__ import annotations

import math

import pytest

from lodestar.operators import bayes
from lodestar.plans import file_jobs
from tests.conftest import rows_of


@pytest.fixture
def write(tmp_path):
    def put(name, *lines):
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        return str(tmp_path / name)

    return put


def lines_in(folder):
    return sorted(line for part in folder.glob("part-*") for line in part.read_text().splitlines())


def test_word_count(spark, write, tmp_path):
    source = write("story.txt", "The cat and the Dog", "", "cat, in: DOG cat")
    counts = file_jobs.word_count(spark, source, str(tmp_path / "out"))
    assert rows_of(counts) == [("cat", 3), ("dog", 2)]
    assert lines_in(tmp_path / "out") == ["cat\t3", "dog\t2"]
    with pytest.raises(Exception, match="(?i)exists"):
        file_jobs.word_count(spark, source, str(tmp_path / "out"))


def test_monthly_average(spark, write, tmp_path):
    source = write("readings.tsv", "1990\t1\t4\t0.5", "1990\t1\t8\t0.25", "1990\t1\t90\t0.2", "1991\t1\t3\t1")
    assert rows_of(file_jobs.monthly_average(spark, source, str(tmp_path / "out"))) == [(1990, 1, 6.0), (1991, 1, 3.0)]


@pytest.mark.parametrize("broadcast", [False, True])
def test_join_books(spark, write, tmp_path, broadcast):
    authors = write("authors.tsv", "1\tAda", "2\tBen", "3\tCy")
    books = write("books.tsv", "1\t1999\tTides", "1\t2001\tDunes", "2\t1999\tTides", "9\t1980\tLost")
    joined = file_jobs.join_books(spark, authors, books, str(tmp_path / "out"), broadcast)
    assert rows_of(joined) == [("Ada", "Dunes", 2001), ("Ada", "Tides", 1999), ("Ben", "Tides", 1999)]


def test_out_degree_distribution(spark, write, tmp_path):
    source = write("links.txt", "% a comment", "1 2 +1", "1\t3\t-1", "2 3 +1", "x 4 +1")
    result = file_jobs.out_degree_distribution(spark, source, str(tmp_path / "out"))
    assert rows_of(result) == [(1, round(1 / 3, 9)), (2, round(1 / 3, 9))]
    assert len(lines_in(tmp_path / "out")) == 2


def test_train_and_classify(spark, write, tmp_path):
    model = str(tmp_path / "model")
    training = write("train.tsv", "sea\tboat,wave,wave", "land\ttree", "no terms")
    assert rows_of(file_jobs.train_naive_bayes(spark, training, model)) == [
        ("land", "tree", 1, 1), ("sea", "boat", 1, 3), ("sea", "wave", 2, 3)]
    testing = write("test.tsv", "sea\twave", "land\ttree,tree", "land\tboat")
    predictions = file_jobs.classify(spark, testing, model, str(tmp_path / "out"))
    # Three terms in the model: P(term | sea) = (n + 1) / 6, P(term | land) = (n + 1) / 4.
    assert rows_of(predictions) == rows_of(spark.createDataFrame([
        ("sea", "sea", math.log(3 / 6)), ("land", "land", 2 * math.log(2 / 4)), ("land", "sea", math.log(2 / 6)),
    ], predictions.schema))
    assert bayes.evaluate(predictions).first().correct == 2
