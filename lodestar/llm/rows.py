"""Shared plumbing of the operators that run Python on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from lodestar.runtime import ship_to_executors


def read_whole(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as stored."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def map_rows(
    df: DataFrame, process: Callable[[list[list]], Iterator[tuple]], schema: str, rows_at_once: int = 512
) -> DataFrame:
    """Apply ``process`` to slices of at most ``rows_at_once`` rows.

    ``process`` receives the columns of a slice as Python lists and yields
    output rows as tuples in the order of ``schema``.  Slices keep a task's
    Python memory to a few hundred texts, whatever the Arrow batch size.
    """
    ship_to_executors(df.sparkSession)
    types: StructType = _parse_datatype_string(schema)

    def run(batches):
        arrow = to_arrow_schema(types)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                rows = list(process([column.to_pylist() for column in part.columns]))
                columns = list(zip(*rows, strict=True)) if rows else [[] for _ in arrow]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
                )

    return df.mapInArrow(run, types)


def keep_rows(df: DataFrame, column: str, decide: Callable[[object], bool]) -> DataFrame:
    """The rows of ``df`` whose value in ``column`` passes ``decide``, with all columns."""
    ship_to_executors(df.sparkSession)
    at = df.columns.index(column)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                yield part.filter(pa.array([decide(v) for v in part.column(at).to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)
