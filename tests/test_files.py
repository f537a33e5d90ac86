"""Writers and readers of the delimited formats."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from lodestar.sources.tsv import read_tsv, tsv_writable, write_tsv
from tests.conftest import rows_of

PRED = T.StructType([T.StructField("label", T.StringType()), T.StructField("predicted", T.StringType()),
                     T.StructField("score", T.DoubleType())])


def test_predictions_round_trip_keeps_empty_labels_and_infinity(spark, tmp_path):
    # Made-up prediction rows, including an empty prediction and -Infinity.
    df = spark.createDataFrame([("a", "", float("-inf")), (" b ", "b", -1.25e-7), ("a", "a", -3.0)], PRED)
    write_tsv(df, str(tmp_path / "p"))
    back = read_tsv(spark, str(tmp_path / "p"), PRED, empty_strings=["label", "predicted"])
    assert rows_of(back) == rows_of(df)


def test_empty_fields_read_back_as_null_by_default(spark, tmp_path):
    schema = T.StructType([T.StructField("author_id", T.LongType()), T.StructField("year", T.IntegerType()),
                           T.StructField("title", T.StringType())])
    df = spark.createDataFrame([(1, None, ""), (None, 2000, ' "Q" , x '), (3, 1999, None)], schema)
    write_tsv(df, str(tmp_path / "b"))
    back = rows_of(read_tsv(spark, str(tmp_path / "b"), schema))
    assert back == rows_of(spark.createDataFrame([(1, None, None), (None, 2000, ' "Q" , x '), (3, 1999, None)],
                                                 schema))


def test_values_with_tabs_or_line_breaks_are_refused(spark, tmp_path):
    df = spark.createDataFrame([("a\tb",), ("ok",), ("c\nd",)], "title string")
    assert [r.title for r in df.where(tsv_writable(df)).collect()] == ["ok"]
    with pytest.raises(Exception):
        write_tsv(df, str(tmp_path / "bad"))


def test_key_value_writer_refuses_an_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("fox", 3)], "word string, n bigint")
    write_tsv(df, str(tmp_path / "wc"), mode="errorifexists")
    with pytest.raises(Exception):
        write_tsv(df, str(tmp_path / "wc"), mode="errorifexists")


def test_malformed_tsv_line_fails_in_strict_mode(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "part-0.txt").write_text("a\t1\nb\tx\nc\n")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    with pytest.raises(Exception):
        read_tsv(spark, str(folder), schema).collect()
    assert rows_of(read_tsv(spark, str(folder), schema, strict=False)) == [("a", 1)]
