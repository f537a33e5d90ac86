"""How far a chain letter spreads over many runs, and from which vertices it spreads furthest.

All runs advance at once: a vertex or pair carries whole numbers whose bits say in
which runs it is reached or live, so a step is one join and one ``bit_or``, whatever
the number of runs.

Sources are judged backwards.  Vertices are sampled, each in one of the runs in which
it isn't reached yet, and links are followed against their direction; how often a
source turns up is its gain, the number of vertices that it would add.  One
sampled vertex of every run shares a number with those of the other runs, so a source
takes one row for up to as many of them as there are runs.  The sample grows until the
best source turns up ``enough`` times, which puts a source of less than 80% of the largest
gain about five standard deviations behind, or until it holds all vertices, which are
then followed in all runs and make gains exact.  Once a hub is chosen, few vertices
are left and few sources reach them, so the exact count is the cheap case.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.draws import at_least_one_success, draws_in_runs
from lodestar.operators.graph import DEFAULT_SEED, edge_pairs
from lodestar.runtime import ship_to_executors

_BITS = 64


def _bits_below(keys: Column, chance: Column, seeds: list[int]) -> Column:
    """Whole numbers ``w0``, ``w1`` and so on, whose bits say for which seeds the draw of a key is below its chance."""
    words = [f"w{i}" for i in range(-(-len(seeds) // _BITS))]

    def draw(key: pd.Series, below: pd.Series) -> pd.DataFrame:
        bits = np.zeros((len(words), len(key)), np.uint64)
        for run, drawn in enumerate(draws_in_runs(seeds, key)):
            bits[run // _BITS] |= (drawn < below.to_numpy()).astype(np.uint64) << np.uint64(run % _BITS)
        return pd.DataFrame(dict(zip(words, bits.view(np.int64))))

    return F.pandas_udf(draw, ", ".join(f"{w} bigint" for w in words))(keys, chance)


def _run_words(runs: int) -> list[str]:
    """Names of the columns that hold one bit for each run."""
    return [f"runs_{first}" for first in range(0, runs, _BITS)]


def _over_all_cores(df: DataFrame) -> DataFrame:
    """Drawing costs far more than reading, so rows are dealt anew before it."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _live_between_sources(pairs: DataFrame, sources: DataFrame, p: float, seeds: list[int]) -> DataFrame:
    """``(src, dst, runs_0, ...)``: the runs in which a pair is live.  Only sources count and pass the letter on."""
    between = pairs.where("src <> dst").join(sources.withColumnRenamed("id", "dst"), "dst", "left_semi")
    drawn = _bits_below(F.concat(F.lit(":e:"), "src", F.lit(":"), "dst"), at_least_one_success(p, "m"), seeds)
    bits = _over_all_cores(between).select("src", "dst", drawn.alias("bits"))
    return bits.select("src", "dst", *[F.col(f"bits.w{i}").alias(w) for i, w in enumerate(_run_words(len(seeds)))])


def _follow(reached: DataFrame, live: DataFrame, words: list[str], start: str, end: str, group: list[str], rounds: int) -> DataFrame:
    """Extend ``(*group, id, *words)`` by up to ``rounds`` live pairs, from their column ``start`` to ``end``."""
    any_run = lambda columns: reduce(or_, [c != 0 for c in columns])
    for _ in range(rounds):
        both = {w: F.col(f"a.{w}").bitwiseAND(F.col(f"b.{w}")) for w in words}
        met = reached.alias("a").join(live.alias("b"), F.col("a.id") == F.col(f"b.{start}")).where(any_run(both.values()))
        further = met.select(*[f"a.{g}" for g in group], F.col(f"b.{end}").alias("id"), *[c.alias(w) for w, c in both.items()])
        reached = reached.unionByName(further).groupBy(*group, "id").agg(*[F.bit_or(w).alias(w) for w in words])
    return reached


def reached_in_runs(
    spark: SparkSession, edges: DataFrame, work_dir: str, runs: int, first_seed: int = DEFAULT_SEED,
    ratio: float = 0.00125, p: float = 0.5, rounds: int = 3,
) -> DataFrame:
    """``(run_seed, reached)``: how many sources the chain letter reaches in each run.

    Runs draw their seeds and live pairs as :func:`lodestar.operators.reach.cascade_hops`
    does for ``first_seed``, ``first_seed + 1`` and so on.
    """
    folder = f"{work_dir.rstrip('/')}/runs-{uuid.uuid4().hex[:12]}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ship_to_executors(spark)
    words, seeds = _run_words(runs), [first_seed + run for run in range(runs)]
    pairs = stored(edge_pairs(edges), "pairs")
    sources = stored(pairs.select(F.col("src").alias("id")).distinct(), "sources")
    live = stored(_live_between_sources(pairs, sources, p, seeds), "live")
    drawn = _over_all_cores(sources).select("id", _bits_below(F.concat(F.lit(":v:"), "id"), F.lit(float(ratio)), seeds).alias("bits"))
    begun = drawn.select("id", *[F.col(f"bits.w{i}").alias(w) for i, w in enumerate(words)])
    reached = stored(begun.where(reduce(or_, [F.col(w) != 0 for w in words])), "reached_0")
    for step in range(1, rounds + 1):
        reached = stored(_follow(reached, live, words, "src", "dst", [], 1), f"reached_{step}")
    bit = lambda run: F.getbit(F.col(words[run // _BITS]), F.lit(run % _BITS))
    totals = [F.struct(F.lit(seed).cast("bigint").alias("run_seed"), F.coalesce(F.sum(bit(run)), F.lit(0)).alias("reached")) for run, seed in enumerate(seeds)]
    return reached.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def furthest_spreading_seeds(
    spark: SparkSession,
    edges: DataFrame,
    work_dir: str,
    seeds: int = 10,
    runs: int = 100,
    p: float = 0.5,
    rounds: int = 3,
    first_seed: int = DEFAULT_SEED,
    enough: int = 1000,
) -> DataFrame:
    """``(place, id, mean_reached)``: sources chosen one by one, each for what it adds to those before it.

    A source's reach is the number of sources within ``rounds`` live pairs of it,
    itself included.  ``mean_reached`` is the exact joint reach of the seeds up to this
    place, averaged over runs ``first_seed``, ``first_seed + 1`` and so on.  Each
    gain is at least 80% of the largest one possible at its place.  With fewer sources
    than ``seeds``, all are returned.
    """
    path = lambda name: f"{work_dir.rstrip('/')}/{name}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path(name))
        return spark.read.parquet(path(name))

    spans = [(first, min(first + _BITS, runs) - 1) for first in range(0, runs, _BITS)]
    words = _run_words(runs)
    pairs = stored(edge_pairs(edges), "pairs")
    sources = pairs.select(F.col("src").alias("id")).distinct()
    ship_to_executors(spark)
    live = stored(_live_between_sources(pairs, sources, p, [first_seed + run for run in range(runs)]), "live")
    every = [F.lit(-1 if b - a + 1 == _BITS else (1 << (b - a + 1)) - 1).cast("bigint").alias(w) for (a, b), w in zip(spans, words)]
    left = stored(sources.select("id", *every), "left_00")  # the runs in which a source isn't reached yet
    total = left.count()
    count = lambda columns: F.sum(sum((F.bit_count(c) for c in columns), F.lit(0).cast("bigint")))

    one_run = F.pmod(F.xxhash64("id", F.lit("run")), F.lit(runs)).cast("int")
    only = [F.when(one_run.between(a, b), F.call_function("shiftleft", F.lit(1).cast("bigint"), one_run - a)).otherwise(F.lit(0).cast("bigint")) for a, b in spans]

    share, draws, sampled, behind, gains = min(1.0, 1.2 * enough / max(total, 1)), 0, None, None, None
    chosen: list[tuple[int, int, float]] = []
    while len(chosen) < min(seeds, total):
        if behind is None:
            if share < 1:
                picked = left.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
                picked = picked.select("id", one_run.alias("run"), *[F.col(w).bitwiseAND(bit).alias(w) for w, bit in zip(words, only)])
                number = F.row_number().over(Window.partitionBy("run").orderBy("id")).cast("bigint")
                sampled = stored(picked.where(reduce(or_, [F.col(w) != 0 for w in words])).select(number.alias("target"), "id", *words), f"sample_{draws:02d}")
            else:
                sampled = left.select(F.col("id").alias("target"), "id", *words)
            behind = stored(_follow(sampled, live, words, "dst", "src", ["target"], rounds), f"behind_{draws:02d}")
            draws, gains = draws + 1, None
        open_runs = [F.col(f"a.{w}").bitwiseAND(F.col(f"b.{w}")) for w in words]
        if gains is None:
            still_open = sampled.alias("a").join(left.alias("b"), "id").select("target", *[c.alias(w) for c, w in zip(open_runs, words)])
            still_open = still_open.groupBy("target").agg(*[F.bit_or(w).alias(w) for w in words])
            gains = behind.alias("a").join(still_open.alias("b"), "target").groupBy("a.id").agg(count(open_runs).alias("gain"))
            gains = stored(gains, f"gains_{draws:02d}_{len(chosen):02d}")
        candidates = left.select("id").where(~F.col("id").isin([c[1] for c in chosen])).join(gains, "id", "left")
        best = candidates.select("id", F.coalesce("gain", F.lit(0)).alias("gain")).orderBy(F.desc("gain"), "id").first()
        if share < 1 and best.gain < enough:
            share, behind = min(1.0, share * max(2.0, 1.2 * enough / max(best.gain, 1))), None
            continue
        if share < 1:
            seed = left.where(F.col("id") == best.id).select("id", *every)
            reached, gains = _follow(seed, live, words, "src", "dst", [], rounds), None
        else:  # every vertex left was followed back, so what the seed adds is known, and others lose what they share with it
            found = behind.where(F.col("id") == best.id).select(F.col("target").alias("id"), *words)
            added = found.alias("a").join(left.alias("b"), "id").select("id", *[c.alias(w) for c, w in zip(open_runs, words)])
            reached = stored(added, f"added_{len(chosen) + 1:02d}")
            shared = behind.alias("a").join(reached.alias("b"), F.col("a.target") == F.col("b.id")).groupBy("a.id").agg(count(open_runs).alias("lost"))
            less = gains.join(shared, "id", "left").select("id", (F.col("gain") - F.coalesce("lost", F.lit(0))).alias("gain"))
            gains = stored(less, f"gains_{draws:02d}_{len(chosen) + 1:02d}")
        still = [F.col(f"a.{w}").bitwiseAND(F.bitwise_not(F.coalesce(f"b.{w}", F.lit(0).cast("bigint")))).alias(w) for w in words]
        left = stored(left.alias("a").join(reached.alias("b"), "id", "left").select("id", *still), f"left_{len(chosen) + 1:02d}")
        missing = left.agg(count([F.col(w) for w in words])).first()[0]
        chosen.append((len(chosen) + 1, best.id, (total * runs - missing) / runs))
    return spark.createDataFrame(chosen, "place int, id bigint, mean_reached double")
