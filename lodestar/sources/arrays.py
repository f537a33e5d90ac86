"""Storage of integer-list columns.

Parquet keeps ``array<int>`` values exactly: length, order, empty lists and
null lists all survive a write and a reload, and reloaded lists compare and
group by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder; fails if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)


def read_table_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_table` with a fixed schema."""
    return spark.read.schema(schema).parquet(path)
