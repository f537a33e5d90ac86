"""Strong components against the sets of vertices that each vertex reaches."""

from __future__ import annotations

import collections
import random

import pyarrow.parquet as pq

from lodestar.operators.circles import strong_components
from lodestar.plans import graph_jobs


def brute_components(pairs):
    after = collections.defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
    reach = {}
    for v in {x for p in pairs for x in p}:
        seen, waiting = {v}, [v]
        while waiting:
            new = after[waiting.pop()] - seen
            seen |= new
            waiting += new
        reach[v] = seen
    return {v: min(u for u in seen if v in reach[u]) for v, seen in reach.items()}


def check(rows, pairs):
    assert sorted(tuple(r) for r in rows) == sorted(brute_components(pairs).items())


def test_components_of_the_link_table(spark, sf0001):
    pairs = [(r.src, r.dst) for r in graph_jobs.parse_edge_list(spark, sf0001).collect()]
    check(graph_jobs.link_strong_components(spark, sf0001).collect(), pairs)


def test_components_of_made_up_networks(spark, tmp_path):
    rng = random.Random(3)
    circles = [(5, 6), (6, 7), (7, 5), (7, 8), (8, 9), (9, 8), (1, 5), (9, 2), (3, 3), (5, 6)]
    chain = [(101, 102), (102, 103), (103, 104)]
    sparse = [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(75)]
    for name, pairs in {"empty": [], "loop": [(7, 7)], "mixed": circles + chain + sparse}.items():
        edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
        check(strong_components(spark, edges, str(tmp_path / name)).collect(), pairs)


def test_links_are_written_once(spark, tmp_path):
    """A chain that takes many steps to leave out must not have the links of a dense circle written in each."""
    dense = [(a, b) for a in range(20) for b in range(20) if a != b]
    pairs = dense + [(v, v + 1) for v in range(19, 27)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    check(strong_components(spark, edges, str(tmp_path)).collect(), pairs)
    files = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert sum(f.num_rows for f in files if {"dst", "other"} & set(f.schema.names)) <= 2 * len(pairs)
