"""User-function operators: the escape hatch for logic built-in expressions
cannot state.  All three run user Python code on Arrow batches, never one JVM
round trip per row.

* :func:`flat_map` - a function from one row to zero or more rows,
* :func:`group_reduce` - a function over all rows sharing a key, fed as a
  stream of Arrow batches so that a huge group never has to fit in memory,
* :func:`map_with_side_input` - a function over row batches that also sees a
  small side table in full (shipped once to every task).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lodestar.runtime import ship_to_executors

# Side tables of more bytes are refused: every task holds a copy.
SIDE_TABLE_MAX_BYTES = 64 * 1024**2


def _schema(schema: T.StructType | str, df: DataFrame) -> T.StructType:
    if isinstance(schema, str):
        return T.StructType.fromDDL(schema)
    return schema


def flat_map(df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[Sequence[Any]]],
             schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) and keep all rows it returns.

    Values arrive as plain Python objects: integers stay exact and a null is None.
    ``fn`` returns an iterable of tuples in the order of ``schema``; returning
    nothing leaves no trace of the input row.
    """
    ship_to_executors(df.sparkSession)
    struct = _schema(schema, df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(struct)
        for batch in batches:
            out = [row for given in batch.to_pylist() for row in fn(given)]
            columns = zip(*out, strict=True) if out else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, struct)


def group_reduce(df: DataFrame, keys: Sequence[str],
                 fn: Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 schema: T.StructType | str) -> DataFrame:
    """Apply ``fn(key, batches)`` to every group of rows sharing ``keys``.

    ``key`` is a tuple of Arrow scalars and ``batches`` yields the group's rows
    one Arrow record batch at a time, so a group holding a large share of all
    rows is folded in bounded memory.  Every row of a group reaches the same
    call.  ``fn`` must carry the type hints
    ``(Tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]``.
    """
    ship_to_executors(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(fn, _schema(schema, df))


def map_with_side_input(df: DataFrame, side: DataFrame,
                        fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                        schema: T.StructType | str,
                        max_side_bytes: int = SIDE_TABLE_MAX_BYTES) -> DataFrame:
    """Apply ``fn(batch, side_table)`` to every batch of rows of ``df``.

    ``side`` is computed once and saved, its size is checked against
    ``max_side_bytes``, and it is shipped to every task as a broadcast variable.
    """
    spark = df.sparkSession
    ship_to_executors(spark)
    side = side.checkpoint()
    size = side.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size > max_side_bytes:
        raise ValueError(f"the side table has {size} bytes, more than {max_side_bytes}")
    side_pdf = side.toPandas()
    shipped = spark.sparkContext.broadcast(side_pdf)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shipped.value
        for batch in batches:
            yield fn(batch, table)

    return df.mapInPandas(run, _schema(schema, df))
