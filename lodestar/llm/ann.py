"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors get one more coordinate that gives them equal length, so the largest
inner product is the smallest distance.  Each table projects them on a few
Gaussian directions and cuts every projection into three cells; the cells of
all directions make a bucket.  A query visits buckets in the order of the
estimated chance that a neighbour lies there, until the chances add up to
``success`` and the visited buckets hold enough vectors.  In every visited bucket
exact distances are computed as one matrix product, and the best of all buckets and
tables are merged.

Buckets that differ in their first two directions only form a region, which one
task handles, so a query sends on its best of a region rather than of each bucket.

How a neighbour's projection follows the query's is measured on the true neighbours
of ``FIT_QUERIES`` vectors, searched among all rows.  The number of directions
follows the number of vectors.  Vectors longer than all of a sample, about one in
``SAMPLE_ROWS``, would squeeze the others into a few cells; they have a region of
their own, which every query visits.  Crowded regions are cut into blocks, so no task holds
more than about ``BLOCK_ROWS`` vectors and ``BLOCK_QUERIES`` queries at once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.llm.rows import map_rows, read_whole
from lodestar.runtime import ship_to_executors
from lodestar.sources.storage import fresh_folder

NEIGHBOURS = 20
TABLES = 2
SUCCESS = 0.78  # in each table, so 0.95 in one of both
BUCKET_ROWS = 2000
REGION_BUCKETS = 9
BLOCK_ROWS = 30_000
BLOCK_QUERIES = 5000
LEAST_DIRECTIONS = 2
SAMPLE_ROWS = 4096  # for the edges of the cells and the usual length
FIT_QUERIES = 128


class Hashes(NamedTuple):
    directions: np.ndarray  # table, direction, dimension
    cuts: np.ndarray  # table, direction, the two inner edges of its cells
    longest: float  # of the vectors that are hashed
    follow: float = 1.0  # a neighbour's projection is follow * the query's + offset, give or take spread
    offset: np.ndarray | None = None  # table, direction; the added coordinate shifts all projections of a direction
    spread: np.ndarray | None = None  # table, direction

    def too_long(self, vectors: np.ndarray) -> np.ndarray:
        return np.linalg.norm(vectors, axis=1) > self.longest

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of stored vectors, which the added coordinate makes equally long."""
        extra = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.einsum("nd,tkd->ntk", np.column_stack([vectors, extra]), self.directions)

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        """Projections of queries, which are stretched to that length instead."""
        stretched = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        return np.einsum("nd,tkd->ntk", stretched, self.directions[..., :-1])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket number of each vector in each table."""
        cells = (self.project(vectors)[..., None] > self.cuts).sum(axis=-1)
        return cells @ 3 ** np.arange(self.directions.shape[1])

    def probes(self, query: np.ndarray, success: float, held: np.ndarray, least: int) -> list[np.ndarray]:
        """For each table the buckets to visit, likeliest first; by ``held`` they have ``least`` vectors or all."""
        middle = self.follow * self.project_queries(query[None])[0] + self.offset
        below = 0.5 * (1 + np.vectorize(math.erf)((self.cuts - middle[..., None]) / (self.spread[..., None] * math.sqrt(2))))
        found = []
        for table, sizes in zip(below, held, strict=True):
            chance = np.ones(1)
            for first, second in table:
                chance = np.outer([first, second - first, 1 - second], chance).ravel()
            order = np.argsort(-chance, kind="stable")
            likely = np.searchsorted(np.cumsum(chance[order]), success)
            filled = np.searchsorted(np.cumsum(sizes[order]), least)
            found.append(order[: 1 + max(likely, filled)])
        return found


def draw_hashes(sample: np.ndarray, directions: int, seed: int = 5) -> Hashes:
    """Draw directions, with cells that hold a third of the sample each."""
    drawn = np.random.default_rng(seed).normal(size=(TABLES, directions, sample.shape[1] + 1))
    longest = np.linalg.norm(sample, axis=1).max() * (1 + 1e-6)  # equal lengths differ by rounding
    hashes = Hashes(drawn, np.zeros((TABLES, directions, 2)), longest)
    return hashes._replace(cuts=np.moveaxis(np.quantile(hashes.project(sample), [1 / 3, 2 / 3], axis=0), 0, -1))


def fit_hashes(hashes: Hashes, asked: np.ndarray, found: np.ndarray) -> Hashes:
    """Measure how projections ``found`` of neighbours follow those ``asked`` of their queries (pair, table, direction)."""
    if not len(asked):  # a single vector has no neighbours
        level = np.zeros(hashes.directions.shape[:2])
        return hashes._replace(offset=level, spread=level + 1)
    centre, level = asked.mean(axis=0), found.mean(axis=0)
    follow = float(((asked - centre) * (found - level)).sum() / max(((asked - centre) ** 2).sum(), 1e-9))
    offset = level - follow * centre
    return hashes._replace(follow=follow, offset=offset, spread=np.maximum(np.std(found - follow * asked - offset, axis=0), 1e-9))


def neighbour_projections(index: DataFrame, hashes: Hashes, ids: np.ndarray, queries: np.ndarray, neighbours: int) -> DataFrame:
    """``(query, projected)``: projections of the true neighbours among all hashed rows of a few ``queries``.

    A task sends only its own best of each query.
    """
    size = hashes.directions.shape[0] * hashes.directions.shape[1]

    def search(batches):
        best = np.empty((len(ids), 0)), np.empty((len(ids), 0, size))
        for batch in batches:
            vectors = _matrix(batch.column("v"))
            if not len(vectors):
                continue
            scores = np.where(hashes.too_long(vectors), -np.inf, queries @ vectors.T)
            scores[ids[:, None] == batch.column("id").to_numpy()] = -np.inf
            near = np.argsort(-scores, axis=1)[:, :neighbours]
            scores = np.concatenate([best[0], np.take_along_axis(scores, near, axis=1)], axis=1)
            projected = np.concatenate([best[1], hashes.project(vectors).reshape(-1, size)[near]], axis=1)
            keep = np.argsort(-scores, axis=1)[:, :neighbours]
            best = np.take_along_axis(scores, keep, axis=1), np.take_along_axis(projected, keep[..., None], axis=1)
        query, place = np.nonzero(best[0] > -np.inf)
        columns = [pa.array(query), pa.array(best[0][query, place]), pa.array(list(best[1][query, place]), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "score", "projected"])

    found = index.mapInArrow(search, "query bigint, score double, projected array<double>")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= neighbours).select("query", "projected")


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with a key and a finite vector that isn't zero, one for each key, as (id, v array<double>)."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col(key).isNotNull() & fine).groupBy(F.col(key).alias("id")).agg(F.min(v).alias("v"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _blocks(rows: DataFrame, own: DataFrame, other: DataFrame, this: str, that: str) -> DataFrame:
    """Give each row of a region one block of its side and a copy for each block of the other side."""
    sized = rows.join(own, ["table", "region"]).join(other, ["table", "region"])
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.col(f"n_{this}"))
    return sized.select(
        "table",
        "region",
        block.alias(this),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"n_{that}") - 1)).alias(that),
        "id",
        "v",
        "cells",
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", neighbours: int = NEIGHBOURS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the best inner products found for each query.

    ``queries`` has the same columns as ``vectors``; a query's own key is no
    candidate.  Ties go to the smaller key.  Unusable vectors (null, zero, with
    null or non-finite components) are left out; of rows with one key one counts.
    All vectors must have the same number of components.
    """
    spark = vectors.sparkSession
    ship_to_executors(spark)
    path = fresh_folder(spark, "vectors")
    _usable(vectors, key, vector).write.parquet(path)
    index = spark.read.parquet(path)
    asked = _usable(queries, key, vector)
    rows = index.count()
    if not rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sampled = index.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    sample, few = np.array([r.v for r in sampled]), np.array([r.id for r in sampled[:FIT_QUERIES]])
    drawn = draw_hashes(sample, max(LEAST_DIRECTIONS, round(math.log(rows / BUCKET_ROWS, 3))))
    near = neighbour_projections(index, drawn, few, sample[: len(few)], neighbours).collect()
    found = np.array([r.projected for r in near]).reshape(-1, *drawn.directions.shape[:2])
    hashes = fit_hashes(drawn, drawn.project_queries(sample[: len(few)])[[r["query"] for r in near]], found)

    def count(columns):
        vectors = np.array(columns[0])
        long = hashes.too_long(vectors)
        if long.any():
            yield 0, -1, int(long.sum())
        for table, buckets in enumerate(hashes.buckets(vectors[~long]).T.tolist()):
            for bucket, n in Counter(buckets).items():
                yield table, bucket, n

    any_long, held = False, np.zeros((TABLES, 3 ** drawn.directions.shape[1]), dtype=np.int64)
    sizes = map_rows(index.select("v"), count, "table int, bucket bigint, n bigint").groupBy("table", "bucket").agg(F.sum("n").alias("n"))
    for r in sizes.collect():  # one row for about ``BUCKET_ROWS`` vectors
        if r.bucket < 0:
            any_long = True
        else:
            held[r.table, r.bucket] = r.n
    shared = spark.sparkContext.broadcast(held)

    def place(columns):
        ids, values = columns
        vectors = np.array(values)
        for i, v, long, buckets in zip(ids, values, hashes.too_long(vectors), hashes.buckets(vectors).tolist(), strict=True):
            if long:
                yield i, v, 0, -1, 1
                continue
            for table, bucket in enumerate(buckets):
                yield i, v, table, bucket // REGION_BUCKETS, 1 << bucket % REGION_BUCKETS

    def visit(columns):
        for i, v in zip(*columns, strict=True):
            if any_long:
                yield i, v, 0, -1, 1
            for table, buckets in enumerate(hashes.probes(np.array(v), SUCCESS, shared.value, neighbours + 1)):
                cells = defaultdict(int)
                for bucket in buckets.tolist():
                    cells[bucket // REGION_BUCKETS] |= 1 << bucket % REGION_BUCKETS
                for region, visited in cells.items():
                    yield i, v, table, region, visited

    # ``cells`` has a bit for each bucket of the region: a vector's own, or those a query visits.
    schema = "id bigint, v array<double>, table int, region bigint, cells int"
    placed, visits = map_rows(index, place, schema), map_rows(asked, visit, schema)
    blocks = lambda df, name, size: df.groupBy("table", "region").agg(F.ceil(F.count("*") / size).alias(f"n_{name}"))
    n_index, n_asked = blocks(placed, "x", BLOCK_ROWS), blocks(visits, "q", BLOCK_QUERIES)

    def rank(asking: pa.Table, present: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asking) and len(present):
            ids, own = present["id"].to_numpy(), asking["id"].to_numpy()
            order = np.argsort(present["cells"].to_numpy(), kind="stable")
            ids, matrix, wanted = ids[order], _matrix(present["v"])[order], _matrix(asking["v"])
            cells, starts = np.unique(present["cells"].to_numpy()[order], return_index=True)
            buckets = list(zip(cells, starts, [*starts[1:], len(ids)], strict=True))
            visited = asking["cells"].to_numpy()
            for at in range(0, len(own), 64):
                scores = np.full((len(own[at : at + 64]), len(ids)), -np.inf)
                for cell, start, end in buckets:
                    visitors = np.flatnonzero(visited[at : at + 64] & cell)
                    scores[visitors, start:end] = wanted[at + visitors] @ matrix[start:end].T
                scores[own[at : at + 64, None] == ids] = -np.inf
                keep = min(neighbours, len(ids))
                least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1]
                for query, row, limit in zip(range(at, len(own)), scores, least, strict=False):
                    close = np.flatnonzero((row >= limit - 1e-9) & (row > -np.inf))
                    exact = (matrix[close] * wanted[query]).sum(axis=1)  # the same for equal vectors, wherever they stand
                    best = np.lexsort((ids[close], -exact))[:neighbours]
                    found["query_id"] += [own[query]] * len(best)
                    found["vec_id"] += ids[close][best].tolist()
                    found["score"] += exact[best].tolist()
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    pairs = "query_id bigint, vec_id bigint, score double"
    grid = ["table", "region", "q", "x"]
    left, right = _blocks(visits, n_asked, n_index, "q", "x"), _blocks(placed, n_index, n_asked, "x", "q")
    found = left.groupBy(*grid).cogroup(right.groupBy(*grid)).applyInArrow(rank, pairs)
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth one (``vec_id`` divisible by 20)."""
    vectors = read_whole(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
