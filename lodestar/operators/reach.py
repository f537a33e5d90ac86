"""Breadth-first reachability over edge tables, run as one Spark job per round.

The driver only holds the loop; every round's data stays on the executors:

* the frontier (vertices first reached in the previous round) is joined to the
  distinct edge pairs on ``src``; it is a folder of known size, so Spark itself
  chooses between broadcasting it and a shuffle join with skew handling,
* candidates are deduplicated and anti-joined against every vertex already
  reached, so each vertex gets its shortest hop once,
* each round is written as its own Parquet folder under ``work_dir`` (in the
  shared checkpoint folder), which cuts the lineage and lets a stopped run
  resume from its last finished round with the same result.

Every key column list may carry scenario columns besides ``id`` (for example a
run's seed and forwarding probability), so many independent cascades advance
together in the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.graph import DEFAULT_SEED, edge_pairs, live_pair, seed_draw
from lodestar.sources.storage import is_complete

def _hop_path(work_dir: str, k: int) -> str:
    return f"{work_dir.rstrip('/')}/hop_{k:05d}"


def _finished_rounds(spark: SparkSession, work_dir: str) -> int:
    """Number of consecutive complete hop folders, starting at hop 0."""
    k = 0
    while is_complete(spark, _hop_path(work_dir, k)):
        k += 1
    return k


def _read_hops(spark: SparkSession, work_dir: str, upto: int) -> DataFrame:
    return spark.read.parquet(*[_hop_path(work_dir, k) for k in range(upto + 1)])


def _check_same(stored: DataFrame, given: DataFrame, folder: str, what: str) -> None:
    """Fail unless both tables have the same rows (by their number and a sum of hashes)."""

    def mark(df: DataFrame):
        row_hash = F.xxhash64(*stored.columns).cast("decimal(38,0)")
        return df.select(*stored.columns).agg(F.count("*"), F.sum(row_hash)).first()

    if mark(stored) != mark(given):
        raise ValueError(f"{folder} belongs to a run with other {what}; use another folder")


def expand_frontier(
    spark: SparkSession,
    seeds: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    work_dir: str,
    keys: Sequence[str] = ("id",),
    max_rounds: int | None = None,
) -> DataFrame:
    """Shortest hop of every key reachable from ``seeds``: ``(*keys, hop)``.

    ``step(frontier)`` maps a frontier with the ``keys`` columns to candidate
    next keys (same columns).  Expansion stops when a round adds nothing or
    after ``max_rounds`` rounds (None: until nothing new is found).  Rounds that
    an earlier run with the same seeds has written under ``work_dir`` are reused,
    whether it asked for fewer or more of them.
    """
    keys = list(keys)
    start = seeds.select(*keys).distinct()
    done = _finished_rounds(spark, work_dir)
    if done:
        _check_same(spark.read.parquet(_hop_path(work_dir, 0)).select(*keys), start, work_dir, "seeds")
    else:
        start.withColumn("hop", F.lit(0)).write.mode("overwrite").parquet(_hop_path(work_dir, 0))
        done = 1
    while max_rounds is None or done <= max_rounds:
        frontier = spark.read.parquet(_hop_path(work_dir, done - 1)).select(*keys)
        if frontier.isEmpty():
            break
        reached = _read_hops(spark, work_dir, done - 1).select(*keys)
        new = step(frontier).select(*keys).distinct().join(reached, keys, "left_anti")
        new.withColumn("hop", F.lit(done)).write.mode("overwrite").parquet(_hop_path(work_dir, done))
        done += 1
    last = done - 1 if max_rounds is None else min(done - 1, max_rounds)
    return _read_hops(spark, work_dir, last)


def _pairs_table(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """Distinct pairs with multiplicity, written once under ``work_dir``."""
    path = f"{work_dir.rstrip('/')}/pairs"
    if is_complete(spark, path):
        _check_same(spark.read.parquet(path), edge_pairs(edges), work_dir, "edges")
    else:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        edge_pairs(edges).repartition(partitions, "src", "dst").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bounded_reach(
    spark: SparkSession,
    edges: DataFrame,
    seeds: DataFrame,
    work_dir: str,
    rounds: int | None = 3,
) -> DataFrame:
    """``(id, hop)`` for every vertex within ``rounds`` link steps of a seed
    (``rounds=None``: no bound).  ``seeds`` has an ``id`` column; seeds that
    appear in no edge still get hop 0.  Parallel edges and self-loops change
    nothing."""
    pairs = _pairs_table(spark, edges, work_dir).select("src", "dst")

    def step(frontier: DataFrame) -> DataFrame:
        return pairs.join(frontier, pairs["src"] == frontier["id"]).select(pairs["dst"].alias("id"))

    out = expand_frontier(spark, seeds.where(F.col("id").isNotNull()), step,
                          f"{work_dir.rstrip('/')}/reach", ["id"], rounds)
    return out.select("id", F.col("hop").cast("int"))


def cascade_scenarios(seeds: Sequence[int], probabilities: Sequence[float]) -> list[tuple[int, float]]:
    """Every (seed, p) combination as a scenario list."""
    return [(int(s), float(p)) for s in seeds for p in probabilities]


def cascade_hops(
    spark: SparkSession,
    edges: DataFrame,
    work_dir: str,
    scenarios: Sequence[tuple[int, float]] = ((DEFAULT_SEED, 0.5),),
    ratio: float = 0.00125,
    rounds: int = 3,
) -> DataFrame:
    """Chain-letter cascades: ``(run_seed, p, id, hop)`` for reached vertices.

    For each scenario (run seed s, forwarding probability p): the vertices are
    the distinct sources; a vertex is a seed when u(s ':v:' id) < ratio; a
    distinct pair (a, b) occurring m times is live when
    u(s ':e:' a ':' b) < 1 - (1 - p)^m.  A vertex is reached at hop h when its
    shortest path of live pairs from a seed has h <= rounds links; seeds are
    hop 0.  All scenarios advance together in the same jobs; live pairs are
    drawn only for the out-links of each round's frontier.
    """
    pairs = _pairs_table(spark, edges, work_dir)
    # Every source is drawn once per scenario, so the work grows by the number
    # of scenarios after this point; an explicit partition count keeps adaptive
    # execution from packing the (small) distinct sources into one task.
    parallelism = spark.sparkContext.defaultParallelism
    sources = pairs.select(F.col("src").alias("id")).distinct().repartition(parallelism)
    scenario_rows = F.array(
        *[F.struct(F.lit(int(s)).cast("bigint").alias("run_seed"), F.lit(float(p)).alias("p"))
          for s, p in scenarios]
    )
    seeds = (
        sources.select("id", F.explode(scenario_rows).alias("sc"))
        .select("sc.run_seed", "sc.p", "id")
        .where(seed_draw(F.col("id"), F.col("run_seed")) < F.lit(ratio))
    )

    def step(frontier: DataFrame) -> DataFrame:
        joined = pairs.join(frontier, pairs["src"] == frontier["id"])
        live = live_pair(pairs["src"], pairs["dst"], pairs["m"], frontier["p"], frontier["run_seed"])
        return joined.where(live).select("run_seed", "p", pairs["dst"].alias("id"))

    out = expand_frontier(spark, seeds, step, f"{work_dir.rstrip('/')}/cascade",
                          ["run_seed", "p", "id"], rounds)
    return out.select("run_seed", "p", "id", F.col("hop").cast("int"))


def cascade_state(
    spark: SparkSession,
    edges: DataFrame,
    work_dir: str,
    seed: int = DEFAULT_SEED,
    ratio: float = 0.00125,
    p: float = 0.5,
    rounds: int = 3,
    include_sinks: bool = False,
) -> DataFrame:
    """``(id, reached)`` for every distinct source (every vertex when
    ``include_sinks``): whether the chain letter reaches it."""
    hops = cascade_hops(spark, edges, work_dir, [(seed, p)], ratio, rounds)
    pairs = spark.read.parquet(f"{work_dir.rstrip('/')}/pairs")
    if include_sinks:
        vertices = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    else:
        vertices = pairs.select(F.col("src").alias("id")).distinct()
    reached = hops.select("id", F.lit(True).alias("reached"))
    return vertices.join(reached, "id", "left").select(
        "id", F.coalesce(F.col("reached"), F.lit(False)).alias("reached")
    )


def cascade_owners(
    spark: SparkSession,
    edges: DataFrame,
    work_dir: str,
    seed: int = DEFAULT_SEED,
    ratio: float = 0.00125,
    p: float = 0.5,
    rounds: int = 3,
) -> DataFrame:
    """``(id, owner)`` for every source vertex that the chain letter reaches.

    The owner is the nearest seed over live pairs between source vertices; among
    equally near seeds the one with the smallest id.  The owners of one hop
    follow from those of the hop before, since a nearest path passes through
    vertices that its own seed is nearest to.
    """
    pairs = _pairs_table(spark, edges, work_dir)
    sources = pairs.select(F.col("src").alias("id")).distinct()
    hops = cascade_hops(spark, edges, work_dir, [(seed, p)], ratio, rounds).join(sources, "id", "left_semi")
    live = pairs.where(live_pair(F.col("src"), F.col("dst"), F.col("m"), F.lit(float(p)), F.lit(seed)))
    path = lambda hop: f"{work_dir.rstrip('/')}/owners/hop_{hop:05d}"
    hops.where("hop = 0").select("id", F.col("id").alias("owner")).write.mode("overwrite").parquet(path(0))
    for hop in range(1, rounds + 1):
        before = spark.read.parquet(path(hop - 1)).select(F.col("id").alias("src"), "owner")
        offers = live.join(before, "src").groupBy(F.col("dst").alias("id")).agg(F.min("owner").alias("owner"))
        offers.join(hops.where(F.col("hop") == hop), "id", "left_semi").write.mode("overwrite").parquet(path(hop))
    return spark.read.parquet(*map(path, range(rounds + 1)))
