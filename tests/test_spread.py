"""Seeds that spread a chain letter furthest, against the exact reach of every source in every run."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lodestar.functions.draws import draws_in_runs, keyed_uniform
from lodestar.operators.graph import DEFAULT_SEED
from lodestar.operators.spread import furthest_spreading_seeds, reached_in_runs
from lodestar.plans import graph_jobs


def draw(key):
    return int(hashlib.md5(key.encode()).hexdigest()[:13], 16) / 2**52


def exact_reach(pairs, runs, p=0.5, rounds=3):
    """For each source the set of (run, source) that it reaches."""
    copies = collections.Counter(pairs)
    sources = {a for a, _ in copies}
    reach = {v: set() for v in sources}
    for run in range(runs):
        live = collections.defaultdict(list)
        for (a, b), m in copies.items():
            if b in sources and draw(f"{DEFAULT_SEED + run}:e:{a}:{b}") < 1 - (1 - p) ** m:
                live[a].append(b)
        for v in sources:
            seen = edge = {v}
            for _ in range(rounds):
                edge = {b for a in edge for b in live[a]} - seen
                seen = seen | edge
            reach[v] |= {(run, x) for x in seen}
    return reach


def check(rows, reach, runs, seeds=10):
    rows = sorted(rows)
    assert [r.place for r in rows] == list(range(1, min(seeds, len(reach)) + 1))
    assert len({r.id for r in rows}) == len(rows)
    covered = set()
    for r in rows:
        largest = max(len(found - covered) for found in reach.values())
        assert len(reach[r.id] - covered) >= 0.8 * largest
        covered |= reach[r.id]
        assert r.mean_reached == pytest.approx(len(covered) / runs, abs=1e-9)


def test_seeds_of_the_link_table(spark, sf0001):
    pairs = [(r.src, r.dst) for r in graph_jobs.parse_edge_list(spark, sf0001).collect()]
    check(graph_jobs.best_chain_letter_seeds(spark, sf0001).collect(), exact_reach(pairs, 100), 100)


def test_seeds_found_on_samples(spark, tmp_path):
    """Thirty separate groups of different sizes, so that gains fall slowly and samples must grow."""
    rng = random.Random(1)
    pairs = []
    for group in range(30):
        members = range(1000 * group, 1000 * group + 20 + 4 * group)
        pairs += [(members[0], m) for m in members] + [(m, rng.choice(members)) for m in members]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    rows = furthest_spreading_seeds(spark, edges, str(tmp_path / "w"), seeds=5, runs=7, p=0.9, enough=60).collect()
    check(rows, exact_reach(pairs, 7, 0.9), 7, 5)


def test_small_networks(spark, tmp_path):
    for name, pairs in {"empty": [], "loop": [(7, 7)], "chain": [(1, 2), (2, 3), (3, 4), (3, 4), (4, 9)]}.items():
        edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
        check(furthest_spreading_seeds(spark, edges, str(tmp_path / name), runs=64).collect(), exact_reach(pairs, 64), 64)


def test_a_source_takes_few_rows_however_many_vertices_it_reaches(spark, tmp_path):
    """Every vertex reaches nearly all others through one hub."""
    n = 1500
    edges = spark.createDataFrame([pair for v in range(2, n + 1) for pair in ((1, v), (v, 1))], "src bigint, dst bigint")
    furthest_spreading_seeds(spark, edges, str(tmp_path / "w"), seeds=1, runs=50, p=0.9, enough=300).collect()
    assert spark.read.parquet(str(tmp_path / "w" / "behind_00")).count() < 30 * n


def test_draws_of_many_keys_at_once(spark):
    keys = [":v:1", ":e:17:40999", f":e:{-(2**63)}:{2**63 - 1}", ""]
    for seed, drawn in zip([DEFAULT_SEED, -100, -99, 7], draws_in_runs([DEFAULT_SEED, -100, -99, 7], keys)):
        expected = spark.createDataFrame([(k,) for k in keys], "k string").select(keyed_uniform(str(seed), F.col("k"))).collect()
        assert list(drawn) == [r[0] for r in expected]


def test_runs_counted_at_once_are_the_single_cascades(spark, tmp_path):
    rng = random.Random(2)
    pairs = [(1, v) for v in range(2, 60)] + [(rng.randrange(1, 60), rng.randrange(1, 70)) for _ in range(150)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.run_seed: r.reached for r in reached_in_runs(spark, edges, str(tmp_path), 70, ratio=0.03).collect()}
    copies, sources = collections.Counter(pairs), {a for a, _ in pairs}
    for seed in range(DEFAULT_SEED, DEFAULT_SEED + 70):
        reached = {v for v in sources if draw(f"{seed}:v:{v}") < 0.03}
        live = [(a, b) for (a, b), m in copies.items() if draw(f"{seed}:e:{a}:{b}") < 1 - 0.5**m]
        for _ in range(3):
            reached = reached | {b for a, b in live if a in reached and b in sources}
        assert got.pop(seed) == len(reached)
    assert not got
