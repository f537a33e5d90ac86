"""Page rank, triangles, core numbers, name matches, monthly means as known and text folders, against SQL and brute force."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
from lodestar.operators.names import matching_names, name_parts
from lodestar.plans import book_jobs, graph_jobs, reading_jobs
from lodestar.sources.tables import KeyedTable
from tests.conftest import assert_same_rows


def brute_rank(e):
    ids=sorted({x for p in e for x in p}); ix={v:i for i,v in enumerate(ids)}; n=len(ids)
    s=np.array([ix[a] for a,_ in e]); t=np.array([ix[b] for _,b in e]); deg=np.bincount(s,minlength=n); r=np.full(n,1/n)
    for _ in range(300): r=.15/n+.85*(np.bincount(t,r[s]/deg[s],minlength=n)+r[deg==0].sum()/n)
    return dict(zip(ids,r))
def brute_names(rows):
    p=[(r.author_id,collections.Counter(name_parts(r.name))) for r in rows]; out=set()
    def lev1(a,b):
        if abs(len(a)-len(b))>1: return False
        if len(a)==len(b): return sum(x!=y for x,y in zip(a,b))==1
        if len(a)>len(b): a,b=b,a
        return any(b[:i]+b[i+1:]==a for i in range(len(b)))
    for i,(a,x) in enumerate(p):
        for b,y in p[i+1:]:
            if not x or not y or sum(x.values())!=sum(y.values()): continue
            u,v=list((x-y).elements()),list((y-x).elements())
            if not u: out.add((min(a,b),max(a,b),0))
            elif len(u)==1 and min(len(u[0]),len(v[0]))>=4 and lev1(u[0],v[0]): out.add((min(a,b),max(a,b),1))
    return out

@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def brute_cores(pairs):
    """Core numbers by taking off the vertex with the fewest ties, one at a time."""
    near = collections.defaultdict(set)
    for a, b in pairs:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    cores, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = cores[v] = max(k, len(near[v]))
        for other in near.pop(v):
            near[other].discard(v)
    return cores


def test_core_numbers(spark, tables):
    pairs = [(r.src, r.dst) for r in graph_jobs.parse_edge_list(spark, tables).collect()]
    rows = graph_jobs.link_core_numbers(spark, tables).collect()
    assert {r.id: r.core for r in rows} == brute_cores(pairs)
    assert len(rows) == len(brute_cores(pairs))


def test_triangles(spark, tables):
    assert_same_rows(graph_jobs.signed_triangle_balance(spark, tables), graph_jobs.TRIANGLE_BALANCE_SQL, tables)


def test_monthly_means_as_known(spark, tables):
    assert_same_rows(reading_jobs.monthly_average_as_known(spark, tables), reading_jobs.MONTHLY_AVERAGE_AS_KNOWN_SQL, tables)


def test_page_rank(spark, sf0001):
    got = dict(graph_jobs.link_page_rank(spark, sf0001).collect())
    want = brute_rank([(r.src, r.dst) for r in graph_jobs.parse_edge_list(spark, sf0001).collect()])
    assert got.keys() == want.keys()
    assert all(abs(got[v] / want[v] - 1) <= 0.01 for v in want)


def test_rows_kept_by_key_are_joined_where_they_are(spark, tmp_path):
    kept = KeyedTable(spark, str(tmp_path / "kept"), "id")
    rows = spark.range(1000).selectExpr("id % 100 AS id", "id AS n")
    kept.add(kept.dealt(rows), 0)
    kept.add(kept.dealt(rows), 1)
    sums = kept.rows().join(kept.rows().where("step = 1").select("id").distinct().hint("shuffle_hash"), "id").groupBy("id").sum("n")
    assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()
    assert sums.count() == 100 and sums.agg({"sum(n)": "sum"}).first()[0] == 999_000
    kept.forget()


def test_author_names(spark, tables):
    got = [tuple(r) for r in book_jobs.author_name_matches(spark, tables).collect()]
    assert sorted(got) == sorted(brute_names(spark.read.parquet(f"{tables}/authors.parquet").collect()))


def test_made_up_names(spark):
    names = ["Ana Groß", "GROSS, ana", "Ana Grosz", "Anna Gross", "Ána  Gross", "Gross", None, "--", "Li Wang", "Lu Wang", "Wang Wang", "Wang Wong"]
    people = spark.createDataFrame(list(enumerate(names)), "author_id bigint, name string")
    got = [tuple(r) for r in matching_names(people).collect()]
    assert sorted(got) == sorted(brute_names(people.collect()))
    assert {(0, 1, 0), (0, 2, 1), (10, 11, 1)} <= set(got) and (8, 9, 1) not in got
