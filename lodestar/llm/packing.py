"""Packing of tokenized documents into sequences of bounded length.

Documents longer than a sequence are cut; all other pieces stay whole.  Each
piece goes where the sum of squares of the open sequences' counts per residual
gap becomes smallest: this keeps all gap sizes in stock, so later pieces find
one that they fill exactly.  Only lengths are needed for that; the texts are
tokenized once and never shuffled.  Pieces are dealt at random into groups of
about ``GROUP_PIECES``, each packed on its own.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.bpe import Rendered, loaded, tokenizer_definition
from lodestar.llm.rows import map_rows, read_whole
from lodestar.sources.storage import fresh_folder

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 60_000


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of every item, placed in the given order.

    With N(g) open bins of gap g, an item of size s changes the sum of the
    squares of N by 2 (N(g - s) - N(g) + 1) when it moves a bin from gap g to
    g - s, and by 1 - 2 N(s) when it fills one.  A bin is opened only when no open
    one has room.  Ties go to the smallest gap, then to the newest bin.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    stock: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, nowhere = 0, np.iinfo(np.int64).max
    for n, size in enumerate(lengths.tolist()):
        change = 2 * (counts[: capacity - size + 1] - counts[size:] + 1)
        change[0] = 1 - 2 * counts[size]
        change[counts[size:] == 0] = nowhere
        best = int(change.argmin())
        if change[best] < nowhere:
            gap = best + size
            bins[n] = stock[gap].pop()
            counts[gap] -= 1
        else:
            gap, bins[n] = capacity, opened
            opened += 1
        offsets[n] = capacity - gap
        if gap > size:
            stock[gap - size].append(int(bins[n]))
            counts[gap - size] += 1
    return bins, offsets


def cut_documents(
    docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: key, piece, start, length, ids_crc32.

    A document's ids are those of its text and ``END_ID``; a null text has the latter alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key_type = docs.schema[key].dataType.simpleString()
    cache: list[Rendered] = []
    end = np.array([END_ID], "<u4").tobytes()

    def process(columns):
        if not cache:
            cache.append(Rendered(loaded(shared.value), lambda ids: np.array(ids, "<u4").tobytes(), b"".join))
        for k, value in zip(*columns, strict=True):
            ids = b"".join(cache[0].of(value)) + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                yield k, piece, start // 4, len(part) // 4, zlib.crc32(part)

    schema = f"`{key}` {key_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_rows(docs.select(key, text), process, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The rows are written once to the shared folder, numbered there, and dealt by
    that number, so equal rows and keys spread like any others.
    """
    spark = pieces.sparkSession
    path = fresh_folder(spark, "pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    full, rest = numbered.where(F.col("length") == capacity), numbered.where(F.col("length") < capacity)
    groups = max(1, math.ceil(rest.count() / group_pieces))

    def pack(rows: pa.Table) -> pa.Table:
        length, order = rows["length"].to_numpy(), rows["_order"].to_numpy()
        rows = rows.take(np.lexsort((order, -length)))
        bins, offsets = pack_by_sum_of_squares(rows["length"].to_numpy(), capacity)
        sequences = 2 * ((rows["_group"].to_numpy() << 32) + bins)
        return rows.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets)).select(names)

    packed_schema = numbered.drop("_row").withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    names = packed_schema.names
    packed = (
        rest.withColumn("_order", F.xxhash64("_row"))
        .withColumn("_group", F.pmod("_order", F.lit(groups).cast("bigint")))
        .groupBy("_group")
        .applyInArrow(pack, packed_schema)
    )
    alone = full.withColumns({"sequence_id": 2 * F.col("_row") + 1, "offset": F.lit(0).cast("bigint")}).select(names)
    return packed.unionByName(alone)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document of ``documents`` in sequences of at most 2048 tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    docs = read_whole(spark, tables_dir, "documents")
    return pack_pieces(cut_documents(docs, tokenizer_definition(tokenizer)))
