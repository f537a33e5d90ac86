"""Graph analytics over edge DataFrames ``(src, dst[, is_friend])``.

Vertices are derived from the edges.  Per-vertex tables are built with one
scan of the edges: each edge contributes its source and its target through a
single ``explode``, and one ``groupBy`` (partial aggregation on the map side,
so hub vertices are pre-counted before the shuffle) yields every per-vertex
count at once.  Graph-wide totals come out of the same plan, so nothing is
collected to the driver and the edges are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.draws import at_least_one_success, keyed_uniform

# Default seed of the reproducible draws: 0xdeadbeef as a signed 32-bit integer.
DEFAULT_SEED = -559038737


def vertex_table(edges: DataFrame, signed: bool = False) -> DataFrame:
    """One row per vertex (source or target) with its degrees.

    Columns: id, out_degree, in_degree and, when ``signed``, friend_out and
    other_out (out-degree over friendly and over other edges).
    """
    ends = [
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                 *([F.col("is_friend").alias("f")] if signed else [])),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                 *([F.lit(None).cast("boolean").alias("f")] if signed else [])),
    ]
    cols = ["src", "dst"] + (["is_friend"] if signed else [])
    e = edges.select(*cols).select(F.explode(F.array(*ends)).alias("e")).select("e.*")
    aggs = [F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")]
    if signed:
        aggs += [
            F.count_if((F.col("o") == 1) & F.col("f")).cast("bigint").alias("friend_out"),
            F.count_if((F.col("o") == 1) & ~F.col("f")).cast("bigint").alias("other_out"),
        ]
    return e.groupBy("id").agg(*aggs)


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: edge rows per source, parallel edges and self-loops
    counted.  Vertices that are only targets have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: vertices (distinct ids over both ends), sources, edges."""
    v = vertex_table(edges)
    return v.agg(
        F.count("*").alias("vertices"),
        F.count_if(F.col("out_degree") > 0).cast("bigint").alias("sources"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges"),
    )


def _share_of_all(histogram: DataFrame, count_col: str, total: Column) -> Column:
    """count / V, with V the total over the whole histogram.

    The histogram has one row per distinct degree value, at most about
    sqrt(2 * edges) rows however large the graph, so its total is taken with
    a window over the histogram itself rather than a second pass over the
    edges.
    """
    return F.col(count_col) / F.sum(total).over(Window.partitionBy())


def degree_distribution(edges: DataFrame, direction: str = "out") -> DataFrame:
    """``(degree, probability)``: share of all vertices having each degree >= 1.

    The denominator V counts every vertex over both ends, so the probabilities
    sum to (vertices with degree >= 1) / V, which may be below 1.
    ``direction`` is 'out' or 'in'.  One pass: per-vertex degrees, then a
    histogram that keeps degree 0 so that its total is V.
    """
    col = {"out": "out_degree", "in": "in_degree"}[direction]
    histogram = vertex_table(edges).groupBy(F.col(col).alias("degree")).agg(F.count("*").alias("_n"))
    shares = histogram.select("degree", _share_of_all(histogram, "_n", F.col("_n")).alias("probability"))
    return shares.where(F.col("degree") > 0)


def degree_counts(edges: DataFrame) -> DataFrame:
    """``(degree, sources)``: number of sources having each out-degree."""
    return (
        out_degrees(edges).groupBy("degree").agg(F.count("*").alias("sources"))
    )


def signed_degree_distribution(edges: DataFrame) -> DataFrame:
    """``(is_friend, degree, probability)``: the out-degree distribution over
    friendly edges and over the others, each against all vertices."""
    v = vertex_table(edges, signed=True)
    split = v.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_friend"), F.col("friend_out").alias("d")),
                F.struct(F.lit(False).alias("is_friend"), F.col("other_out").alias("d")),
            )
        ).alias("s")
    ).select("s.*")
    histogram = split.groupBy("is_friend", F.col("d").alias("degree")).agg(F.count("*").alias("_n"))
    every_vertex_once = F.when(F.col("is_friend"), F.col("_n")).otherwise(F.lit(0))
    shares = histogram.select(
        "is_friend", "degree", _share_of_all(histogram, "_n", every_vertex_once).alias("probability")
    )
    return shares.where(F.col("degree") > 0)


def edge_pairs(edges: DataFrame) -> DataFrame:
    """``(src, dst, m)``: distinct directed pairs with their multiplicity."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("m"))


def edge_multiplicity_profile(edges: DataFrame) -> DataFrame:
    """One row: edges, distinct_pairs, parallel_pairs, self_loops, max_multiplicity."""
    pairs = edge_pairs(edges)
    return pairs.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("edges"),
        F.count("*").alias("distinct_pairs"),
        F.count_if(F.col("m") > 1).cast("bigint").alias("parallel_pairs"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0))
        .cast("bigint").alias("self_loops"),
        F.coalesce(F.max("m"), F.lit(0)).cast("bigint").alias("max_multiplicity"),
    )


def seed_draw(vertex: Column, seed: Column | int) -> Column:
    """Uniform draw of a vertex for seed selection: u(seed ':v:' id)."""
    return keyed_uniform(seed if isinstance(seed, Column) else str(seed), ":v:", vertex)


def pair_draw(src: Column, dst: Column, seed: Column | int) -> Column:
    """Uniform draw of a directed pair for edge sampling: u(seed ':e:' src ':' dst)."""
    return keyed_uniform(seed if isinstance(seed, Column) else str(seed), ":e:", src, ":", dst)


def select_seeds(vertices: DataFrame, ratio: float = 0.00125, seed: int = DEFAULT_SEED,
                 id_col: str = "id") -> DataFrame:
    """``(id, is_seed)`` for every vertex: a seed when its keyed draw is below
    ``ratio``.  Independent of order and partitioning; null ids are rejected."""
    v = vertices.where(F.col(id_col).isNotNull())
    return v.select(
        F.col(id_col).alias("id"), (seed_draw(F.col(id_col), seed) < F.lit(ratio)).alias("is_seed")
    )


def live_pair(src: Column, dst: Column, m: Column, p: Column | float, seed: Column | int) -> Column:
    """A pair occurring m times is live when its draw is below 1 - (1 - p)^m,
    the chance that at least one of its m copies, each tried with probability
    p, succeeds."""
    return pair_draw(src, dst, seed) < at_least_one_success(p, m)


def sample_edges(edges: DataFrame, p: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(src, dst, m)``: the distinct pairs kept by the keyed draw."""
    pairs = edge_pairs(edges)
    return pairs.where(live_pair(F.col("src"), F.col("dst"), F.col("m"), p, seed))
