"""Integer-list jobs over the ``prime_lists`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.arrays import read_table_with_schema, write_table
from lodestar.sources.storage import fresh_folder
from lodestar.sources.tables import read_table

PRIME_LIST_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("numbers", T.ArrayType(T.IntegerType())),
])


def prime_array_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every list in a new folder and load it back unchanged."""
    out = out_dir or fresh_folder(spark, "prime-lists")
    lists = read_table(spark, tables_dir, "prime_lists").select("list_id", "numbers")
    write_table(lists, out)
    return read_table_with_schema(spark, out, PRIME_LIST_SCHEMA)


def prime_list_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(numbers, lists)``: rows per distinct list value (order matters)."""
    lists = read_table(spark, tables_dir, "prime_lists")
    return lists.groupBy("numbers").agg(F.count("*").alias("lists"))


# --- reference SQL (DuckDB dialect, over a view ``prime_lists``) ----------------------------

PRIME_LISTS_SQL = "SELECT list_id, numbers FROM prime_lists"

PRIME_LIST_COUNTS_SQL = "SELECT numbers, count(*)::BIGINT AS lists FROM prime_lists GROUP BY numbers"
