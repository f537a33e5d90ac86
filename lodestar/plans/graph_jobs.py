"""Graph jobs over the ``link_lines`` table (line_no, value)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Tuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import circles
from lodestar.operators import graph as ops
from lodestar.operators import network
from lodestar.operators import reach
from lodestar.operators import spread
from lodestar.operators import udf
from lodestar.sources.edges import parse_edges, parse_signed_edges, quarantine_link_lines
from lodestar.sources.storage import fresh_folder
from lodestar.sources.tables import read_table
from lodestar.sources.tsv import write_tuples

DEFAULT_SEED = ops.DEFAULT_SEED


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines")


def _edges(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return parse_edges(_lines(spark, tables_dir), strict=strict)


def _signed(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return parse_signed_edges(_lines(spark, tables_dir), strict=strict)


def parse_edge_list(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """``(line_no, src, dst)`` per well-formed link line."""
    return _edges(spark, tables_dir, strict)


def parse_signed_edge_list(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """``(line_no, src, dst, is_friend)`` per well-formed signed link line."""
    return _signed(spark, tables_dir, strict)


def quarantine_malformed_link_lines(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """``(line_no, value, reason)`` per non-comment line the signed reader
    rejects, written to its own table and read back."""
    out = out_dir or fresh_folder(spark, "link-quarantine")
    quarantine_link_lines(_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: vertices, sources, edges of the signed link graph."""
    return ops.vertex_count(_signed(spark, tables_dir))


def approximate_vertex_count(spark: SparkSession, tables_dir: str,
                             relative_sd: float = 0.0075) -> DataFrame:
    """One row: vertices_estimate from a HyperLogLog++ sketch over both ends.

    relative_sd 0.0075 gives 2^15 registers (standard error about 0.6 %), so
    the estimate stays inside 2 % with a margin of more than three standard
    errors; each task keeps one fixed-size sketch however often hubs repeat.
    """
    edges = _signed(spark, tables_dir)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", relative_sd).cast("double").alias("vertices_estimate"))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, degree)`` per source vertex."""
    return ops.out_degrees(_signed(spark, tables_dir))


def out_degree_distribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(degree, probability)``: share of all vertices with each out-degree.

    Malformed lines are quarantined with their line_no in ``<out>/quarantine``;
    the distribution is written as ``(degree,probability)`` lines to
    ``<out>/distribution``, replacing that folder.
    """
    out = out_dir or fresh_folder(spark, "out-degree-distribution")
    lines = _lines(spark, tables_dir)
    quarantine_link_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    dist = ops.degree_distribution(parse_signed_edges(lines))
    dist.write.mode("overwrite").parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    write_tuples(result, f"{out}/distribution")
    return result


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(degree, probability)``: share of all vertices with each in-degree."""
    return ops.degree_distribution(_signed(spark, tables_dir), direction="in")


def signed_out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(is_friend, degree, probability)``: out-degrees per edge sign."""
    return ops.signed_degree_distribution(_signed(spark, tables_dir))


def edge_multiplicity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: edges, distinct_pairs, parallel_pairs, self_loops, max_multiplicity."""
    return ops.edge_multiplicity_profile(_edges(spark, tables_dir))


def select_seeds(spark: SparkSession, tables_dir: str, ratio: float = 0.00125,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """``(id, is_seed)`` for every distinct source vertex."""
    sources = _edges(spark, tables_dir).select(F.col("src").alias("id")).distinct()
    return ops.select_seeds(sources, ratio, seed)


def sample_edges(spark: SparkSession, tables_dir: str, p: float = 0.5,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """``(src, dst, m)`` for every distinct pair kept by the keyed draw."""
    return ops.sample_edges(_edges(spark, tables_dir), p, seed)


def _id_table(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "id bigint")


def bounded_reach(spark: SparkSession, tables_dir: str, seeds: Sequence[int] = (1,), rounds: int = 3,
                  work_dir: str | None = None) -> DataFrame:
    """``(id, hop)`` for vertices within ``rounds`` steps of the seeds."""
    work = work_dir or fresh_folder(spark, "bounded-reach")
    return reach.bounded_reach(spark, _edges(spark, tables_dir), _id_table(spark, seeds), work, rounds)


def reach_closure_from_hub(spark: SparkSession, tables_dir: str, hub: int = 1,
                           work_dir: str | None = None) -> DataFrame:
    """``(id, hop)`` for every vertex reachable from ``hub``, iterating until a
    round finds nothing new.  Rerun with the same ``work_dir`` to resume."""
    work = work_dir or fresh_folder(spark, "reach-closure")
    return reach.bounded_reach(spark, _edges(spark, tables_dir), _id_table(spark, [hub]), work, None)


def print_rows(df: DataFrame, limit: int = 20) -> None:
    """Print the first ``limit`` rows of a result to standard output."""
    df.show(limit, truncate=False)


def chain_letter_cascade(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                         ratio: float = 0.00125, p: float = 0.5, rounds: int = 3,
                         include_sinks: bool = False, work_dir: str | None = None,
                         show: int = 20) -> DataFrame:
    """``(id, reached)`` per distinct source (per vertex with ``include_sinks``).

    Rounds are written under ``work_dir``; rerunning with the same folder
    resumes after the last finished round.  The final state is written to
    ``<work_dir>/state`` and its first ``show`` rows are printed.
    """
    work = work_dir or fresh_folder(spark, "chain-letter")
    state = reach.cascade_state(spark, _edges(spark, tables_dir), work, seed, ratio, p, rounds,
                                include_sinks)
    state.write.mode("overwrite").parquet(f"{work}/state")
    result = spark.read.parquet(f"{work}/state")
    if show:
        print_rows(result, show)
    return result


def chain_letter_cascade_with_sinks(spark: SparkSession, tables_dir: str,
                                    work_dir: str | None = None, show: int = 20) -> DataFrame:
    """The cascade with a state row for every vertex, targets included."""
    return chain_letter_cascade(spark, tables_dir, include_sinks=True, work_dir=work_dir, show=show)


def _reached_sources(spark: SparkSession, work: str, hops: DataFrame) -> DataFrame:
    sources = spark.read.parquet(f"{work}/pairs").select(F.col("src").alias("id")).distinct()
    return hops.join(sources, "id", "left_semi")


def cascade_hop_sizes(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                      ratio: float = 0.00125, p: float = 0.5, rounds: int = 3,
                      work_dir: str | None = None) -> DataFrame:
    """``(hop, vertices)`` for hops 0..rounds: reached sources first reached at each hop."""
    work = work_dir or fresh_folder(spark, "cascade-hops")
    hops = reach.cascade_hops(spark, _edges(spark, tables_dir), work, [(seed, p)], ratio, rounds)
    counts = _reached_sources(spark, work, hops).groupBy("hop").agg(F.count("*").alias("vertices"))
    all_hops = spark.range(rounds + 1).select(F.col("id").cast("int").alias("hop"))
    return all_hops.join(counts, "hop", "left").select(
        "hop", F.coalesce(F.col("vertices"), F.lit(0)).cast("bigint").alias("vertices")
    )


def cascade_monte_carlo_reach(spark: SparkSession, tables_dir: str, runs: int = 100,
                              seed: int = DEFAULT_SEED, ratio: float = 0.00125, p: float = 0.5,
                              rounds: int = 3, work_dir: str | None = None) -> DataFrame:
    """One row: runs, mean_reached, min_reached, max_reached over independent
    cascades with seeds seed + r, r = 0..runs-1, all advanced in the same jobs."""
    work = work_dir or fresh_folder(spark, "cascade-monte-carlo")
    reached = spread.reached_in_runs(spark, _edges(spark, tables_dir), work, runs, seed, ratio, p, rounds)
    return reached.agg(
        F.count("*").cast("int").alias("runs"),
        F.avg("reached").alias("mean_reached"),
        F.min("reached").alias("min_reached"),
        F.max("reached").alias("max_reached"),
    )


def cascade_parameter_sweep(spark: SparkSession, tables_dir: str,
                            probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 1.0),
                            round_counts: Sequence[int] = (1, 2, 3, 5), seed: int = DEFAULT_SEED,
                            ratio: float = 0.00125, work_dir: str | None = None) -> DataFrame:
    """``(p, rounds, reached)`` for a grid of forwarding probabilities and
    round counts.  One cascade per p runs to the largest round count; a
    cell's count is the number of sources reached within its rounds."""
    work = work_dir or fresh_folder(spark, "cascade-sweep")
    scenarios = [(seed, float(q)) for q in probabilities]
    hops = reach.cascade_hops(spark, _edges(spark, tables_dir), work, scenarios, ratio, max(round_counts))
    reached = _reached_sources(spark, work, hops)
    bounds = F.array(*[F.lit(int(r)) for r in round_counts])
    cells = (
        reached.select("p", "hop", F.explode(bounds).alias("rounds"))
        .where(F.col("hop") <= F.col("rounds"))
        .groupBy("p", "rounds").agg(F.count("*").alias("reached"))
    )
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(float(q)) for q in probabilities])).alias("p")
    ).select("p", F.explode(bounds).alias("rounds"))
    return grid.join(cells, ["p", "rounds"], "left").select(
        "p", F.col("rounds").cast("int"), F.coalesce(F.col("reached"), F.lit(0)).cast("bigint").alias("reached")
    )


def cascade_reach_per_seed(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                           ratio: float = 0.00125, p: float = 0.5, rounds: int = 3,
                           work_dir: str | None = None) -> DataFrame:
    """``(seed, vertices)``: how many vertices each seed of the chain letter reaches
    first, itself included.  A vertex that several seeds reach in the same round
    belongs to the one with the smallest id."""
    work = work_dir or fresh_folder(spark, "cascade-owners")
    owners = reach.cascade_owners(spark, _edges(spark, tables_dir), work, seed, ratio, p, rounds)
    return owners.groupBy(F.col("owner").alias("seed")).agg(F.count("*").alias("vertices"))


def best_chain_letter_seeds(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(place, id, mean_reached)``: the ten vertices from which a chain letter spreads furthest together."""
    return spread.furthest_spreading_seeds(spark, _edges(spark, tables_dir), work_dir or fresh_folder(spark, "best-seeds"))


def link_page_rank(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(id, rank)``: the attention that flows to every vertex along links, within 1%."""
    return network.page_rank(spark, _edges(spark, tables_dir), work_dir or fresh_folder(spark, "page-rank"))


def signed_triangle_balance(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(hostile, balanced, triangles)``: whether friends of friends tend to be friends."""
    return network.triangle_balance(spark, _signed(spark, tables_dir), work_dir or fresh_folder(spark, "triangles"))


def link_core_numbers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(id, core)``: how deep every vertex sits in the dense part of the network."""
    return network.core_numbers(spark, _edges(spark, tables_dir), work_dir or fresh_folder(spark, "core-numbers"))


def link_strong_components(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(id, component)``: the circles in which messages can return to their sender."""
    return circles.strong_components(spark, _edges(spark, tables_dir), work_dir or fresh_folder(spark, "components"))


def count_group_rows(key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Example group function: the key and its number of rows, folded one
    batch at a time."""
    n = 0
    for batch in batches:
        n += batch.num_rows
    yield pa.RecordBatch.from_pydict({"id": [key[0].as_py()], "degree": [n]})


def group_reduce_user_function(spark: SparkSession, tables_dir: str, fn=count_group_rows) -> DataFrame:
    """``(id, degree)`` from a user function over the edges grouped by source.
    The function receives all columns of the parsed edges."""
    return udf.group_reduce(_signed(spark, tables_dir), ["src"], fn, "id bigint, degree bigint")


def append_side_total(batch: pd.DataFrame, side: pd.DataFrame) -> pd.DataFrame:
    """Example side-input function: append the side table's vertex count."""
    return batch.assign(vertices=int(side["vertices"].iloc[0]))


def map_with_side_input(spark: SparkSession, tables_dir: str, fn=append_side_total) -> DataFrame:
    """``(degree, sources, vertices)``: degree counts with the vertex count of
    the whole graph, shipped to every task as a side table."""
    edges = _signed(spark, tables_dir)
    counts = ops.degree_counts(edges)
    side = ops.vertex_count(edges).select("vertices")
    return udf.map_with_side_input(counts, side, fn, "degree bigint, sources bigint, vertices bigint")


# --- reference SQL (DuckDB dialect, over a view ``link_lines``) -----------------------------
# Recursive CTEs enumerate (vertex, hop) pairs, which is fine for checking small tables.

_EDGES_SQL = r"""
pieces AS (
  SELECT line_no, value,
         CASE WHEN regexp_replace(value, '[ \t,]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(value, '[ \t,]+$', ''), '[ \t,]') END AS p
  FROM link_lines WHERE left(value, 1) <> '%'
),
checked AS (
  SELECT line_no, value, p,
         coalesce(regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL, false)
         AND coalesce(regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false)
         AS ids_ok
  FROM pieces
),
edges AS (
  SELECT line_no, TRY_CAST(p[1] AS BIGINT) AS src, TRY_CAST(p[2] AS BIGINT) AS dst FROM checked WHERE ids_ok
),
signed AS (
  SELECT line_no, TRY_CAST(p[1] AS BIGINT) AS src, TRY_CAST(p[2] AS BIGINT) AS dst, p[3] = '+1' AS is_friend
  FROM checked WHERE ids_ok AND len(p) >= 3
),
vertex_total AS (SELECT count(*) AS V FROM (SELECT src AS id FROM signed UNION SELECT dst FROM signed))"""


def _u(key_sql: str) -> str:
    """SQL for the keyed uniform draw of a string expression."""
    return f"(('0x' || substr(md5({key_sql}), 1, 13))::BIGINT / 4503599627370496.0)"


EDGE_LIST_SQL = f"WITH {_EDGES_SQL} SELECT line_no, src, dst FROM edges"

SIGNED_EDGE_LIST_SQL = f"WITH {_EDGES_SQL} SELECT line_no, src, dst, is_friend FROM signed"

MALFORMED_LINK_LINES_SQL = f"""
WITH {_EDGES_SQL}
SELECT line_no, value, CASE WHEN NOT ids_ok THEN 'bad_id' ELSE 'no_sign' END AS reason
FROM checked WHERE NOT ids_ok OR len(p) < 3
"""

GRAPH_SIZE_SQL = f"""
WITH {_EDGES_SQL}
SELECT (SELECT V FROM vertex_total)::BIGINT AS vertices,
       (SELECT count(DISTINCT src) FROM signed)::BIGINT AS sources,
       (SELECT count(*) FROM signed)::BIGINT AS edges
"""

OUT_DEGREES_SQL = f"WITH {_EDGES_SQL} SELECT src AS id, count(*)::BIGINT AS degree FROM signed GROUP BY src"

OUT_DEGREE_DISTRIBUTION_SQL = f"""
WITH {_EDGES_SQL},
d AS (SELECT src, count(*) AS deg FROM signed GROUP BY src)
SELECT deg::BIGINT AS degree, count(*)::DOUBLE / (SELECT V FROM vertex_total) AS probability
FROM d GROUP BY deg
"""

IN_DEGREE_DISTRIBUTION_SQL = f"""
WITH {_EDGES_SQL},
d AS (SELECT dst, count(*) AS deg FROM signed GROUP BY dst)
SELECT deg::BIGINT AS degree, count(*)::DOUBLE / (SELECT V FROM vertex_total) AS probability
FROM d GROUP BY deg
"""

SIGNED_OUT_DEGREE_DISTRIBUTION_SQL = f"""
WITH {_EDGES_SQL},
d AS (SELECT is_friend, src, count(*) AS deg FROM signed GROUP BY is_friend, src)
SELECT is_friend, deg::BIGINT AS degree, count(*)::DOUBLE / (SELECT V FROM vertex_total) AS probability
FROM d GROUP BY is_friend, deg
"""

DEGREE_COUNTS_WITH_VERTICES_SQL = f"""
WITH {_EDGES_SQL},
d AS (SELECT src, count(*) AS deg FROM signed GROUP BY src)
SELECT deg::BIGINT AS degree, count(*)::BIGINT AS sources, (SELECT V FROM vertex_total)::BIGINT AS vertices
FROM d GROUP BY deg
"""

EDGE_MULTIPLICITY_SQL = f"""
WITH {_EDGES_SQL},
m AS (SELECT src, dst, count(*) AS m FROM edges GROUP BY src, dst)
SELECT coalesce(sum(m), 0)::BIGINT AS edges, count(*)::BIGINT AS distinct_pairs,
       (count(*) FILTER (WHERE m > 1))::BIGINT AS parallel_pairs,
       coalesce(sum(m) FILTER (WHERE src = dst), 0)::BIGINT AS self_loops,
       coalesce(max(m), 0)::BIGINT AS max_multiplicity
FROM m
"""

SEED_FLAGS_SQL = f"""
WITH {_EDGES_SQL}
SELECT id, {_u("'-559038737:v:' || id")} < 0.00125 AS is_seed
FROM (SELECT DISTINCT src AS id FROM edges)
"""

KEPT_PAIRS_SQL = f"""
WITH {_EDGES_SQL},
m AS (SELECT src, dst, count(*)::BIGINT AS m FROM edges GROUP BY src, dst)
SELECT src, dst, m FROM m WHERE {_u("'-559038737:e:' || src || ':' || dst")} < 1 - pow(1 - 0.5, m)
"""


def _reach_sql(max_hop: int) -> str:
    return f"""
WITH RECURSIVE {_EDGES_SQL},
pairs AS (SELECT DISTINCT src, dst FROM edges),
r(id, hop) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT p.dst, r.hop + 1 FROM r JOIN pairs p ON p.src = r.id WHERE r.hop < {max_hop}
)
SELECT id, min(hop)::INTEGER AS hop FROM r GROUP BY id
"""


REACH_FROM_VERTEX_1_WITHIN_3_SQL = _reach_sql(3)

# Shortest hops from vertex 1; the hop bound is far above the depth of the
# small checking tables, so the bounded recursion equals the closure there.
REACH_CLOSURE_FROM_VERTEX_1_SQL = _reach_sql(64)

_CASCADE_BASE_SQL = f"""
{_EDGES_SQL},
pairs AS (SELECT src, dst, count(*) AS m FROM edges GROUP BY src, dst),
sources AS (SELECT DISTINCT src AS id FROM pairs),
everyone AS (SELECT src AS id FROM pairs UNION SELECT dst FROM pairs)"""


def _cascade_sql(vertex_set: str) -> str:
    return f"""
WITH RECURSIVE {_CASCADE_BASE_SQL},
live AS (SELECT src, dst FROM pairs WHERE {_u("'-559038737:e:' || src || ':' || dst")} < 1 - pow(0.5, m)),
seeds AS (SELECT id FROM sources WHERE {_u("'-559038737:v:' || id")} < 0.00125),
r(id, hop) AS (
  SELECT id, 0 FROM seeds
  UNION
  SELECT l.dst, r.hop + 1 FROM r JOIN live l ON l.src = r.id WHERE r.hop < 3
)
SELECT v.id, v.id IN (SELECT id FROM r) AS reached FROM {vertex_set} v
"""


CASCADE_STATE_SQL = _cascade_sql("sources")

CASCADE_STATE_WITH_SINKS_SQL = _cascade_sql("everyone")

CASCADE_HOP_SIZES_SQL = f"""
WITH RECURSIVE {_CASCADE_BASE_SQL},
live AS (SELECT src, dst FROM pairs WHERE {_u("'-559038737:e:' || src || ':' || dst")} < 1 - pow(0.5, m)),
seeds AS (SELECT id FROM sources WHERE {_u("'-559038737:v:' || id")} < 0.00125),
r(id, hop) AS (
  SELECT id, 0 FROM seeds
  UNION
  SELECT l.dst, r.hop + 1 FROM r JOIN live l ON l.src = r.id WHERE r.hop < 3
),
best AS (SELECT id, min(hop) AS hop FROM r WHERE id IN (SELECT id FROM sources) GROUP BY id)
SELECT h.hop::INTEGER AS hop, count(b.id)::BIGINT AS vertices
FROM range(4) h(hop) LEFT JOIN best b ON b.hop = h.hop GROUP BY h.hop
"""

CASCADE_MONTE_CARLO_SQL = f"""
WITH RECURSIVE {_CASCADE_BASE_SQL},
runs AS (SELECT -559038737 + range AS s FROM range(100)),
live AS (
  SELECT runs.s, src, dst FROM pairs, runs
  WHERE {_u("runs.s || ':e:' || src || ':' || dst")} < 1 - pow(0.5, m)
),
seeds AS (SELECT runs.s, id FROM sources, runs WHERE {_u("runs.s || ':v:' || id")} < 0.00125),
r(s, id, hop) AS (
  SELECT s, id, 0 FROM seeds
  UNION
  SELECT l.s, l.dst, r.hop + 1 FROM r JOIN live l ON l.s = r.s AND l.src = r.id WHERE r.hop < 3
),
per_run AS (
  SELECT runs.s, count(DISTINCT x.id) AS n
  FROM runs LEFT JOIN (SELECT s, id FROM r WHERE id IN (SELECT id FROM sources)) x ON x.s = runs.s
  GROUP BY runs.s
)
SELECT 100::INTEGER AS runs, avg(n)::DOUBLE AS mean_reached, min(n)::BIGINT AS min_reached,
       max(n)::BIGINT AS max_reached
FROM per_run
"""

CASCADE_SWEEP_SQL = f"""
WITH RECURSIVE {_CASCADE_BASE_SQL},
ps AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 1.0]::DOUBLE[]) AS p),
live AS (
  SELECT ps.p, src, dst FROM pairs, ps
  WHERE {_u("'-559038737:e:' || src || ':' || dst")} < 1 - pow(1 - ps.p, m)
),
seeds AS (SELECT id FROM sources WHERE {_u("'-559038737:v:' || id")} < 0.00125),
r(p, id, hop) AS (
  SELECT ps.p, seeds.id, 0 FROM seeds, ps
  UNION
  SELECT l.p, l.dst, r.hop + 1 FROM r JOIN live l ON l.p = r.p AND l.src = r.id WHERE r.hop < 5
),
best AS (SELECT p, id, min(hop) AS hop FROM r WHERE id IN (SELECT id FROM sources) GROUP BY p, id),
grid AS (SELECT p, unnest([1, 2, 3, 5]) AS rounds FROM ps)
SELECT g.p, g.rounds::INTEGER AS rounds, count(b.id)::BIGINT AS reached
FROM grid g LEFT JOIN best b ON b.p = g.p AND b.hop <= g.rounds
GROUP BY g.p, g.rounds
"""

TRIANGLE_BALANCE_SQL = f"""
WITH {_EDGES_SQL},
t AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, (NOT bool_and(is_friend))::INTEGER AS h
      FROM signed WHERE src <> dst GROUP BY ALL),
found AS (SELECT x.h + y.h + z.h AS hostile, count(*) AS n
          FROM t x JOIN t y ON y.a = x.b JOIN t z ON z.a = x.a AND z.b = y.b GROUP BY 1)
SELECT g.i::INTEGER AS hostile, g.i % 2 = 0 AS balanced, coalesce(n, 0)::BIGINT AS triangles
FROM range(4) g(i) LEFT JOIN found ON found.hostile = g.i
"""
