"""Laws the jobs must obey, checked on the sf0.01 tables or on rows built here."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodestar.operators import bayes, graph, reach, text
from lodestar.plans import bayes_jobs, book_jobs, graph_jobs, text_jobs
from lodestar.sources.edges import parse_edges, parse_signed_edges, quarantine_link_lines
from lodestar.sources.tables import read_table
from tests.conftest import rows_of


def test_broadcast_and_shuffle_joins_agree(spark, sf001):
    a = rows_of(book_jobs.book_author_broadcast_join(spark, sf001))
    b = rows_of(book_jobs.book_author_shuffle_join(spark, sf001))
    assert a == b and len(a) > 0


def test_degree_laws(spark, sf001):
    edges = parse_signed_edges(read_table(spark, sf001, "link_lines"))
    n_edges = edges.count()
    size = graph.vertex_count(edges).first()
    degrees = graph.out_degrees(edges)
    assert degrees.agg(F.sum("degree")).first()[0] == n_edges
    dist = graph.degree_distribution(edges).collect()
    assert math.isclose(sum(r.probability for r in dist), size.sources / size.vertices)
    assert round(sum(r.degree * r.probability * size.vertices for r in dist)) == n_edges
    in_dist = graph.degree_distribution(edges, "in").collect()
    assert round(sum(r.degree * r.probability * size.vertices for r in in_dist)) == n_edges
    assert size.sources <= size.vertices <= 2 * size.edges


def test_signed_and_quarantined_lines_cover_every_non_comment_line(spark, sf001):
    lines = read_table(spark, sf001, "link_lines")
    non_comment = lines.where(~F.col("value").startswith("%")).count()
    assert parse_signed_edges(lines).count() + quarantine_link_lines(lines).count() == non_comment


def test_cascade_does_not_depend_on_partitioning(spark, sf001, tmp_path):
    edges = parse_edges(read_table(spark, sf001, "link_lines"))
    a = rows_of(reach.cascade_state(spark, edges, str(tmp_path / "a")))
    b = rows_of(reach.cascade_state(spark, edges.repartition(3).orderBy(F.rand(7)), str(tmp_path / "b")))
    assert a == b


def test_cascade_is_monotone_in_p_and_rounds(spark, sf001, tmp_path):
    edges = parse_edges(read_table(spark, sf001, "link_lines"))
    hops = reach.cascade_hops(spark, edges, str(tmp_path), [(-559038737, 0.25), (-559038737, 0.5)], rounds=4)
    reached = {(r.p, r.id): r.hop for r in hops.collect()}
    low = {v for (p, v) in reached if p == 0.25}
    high = {v for (p, v) in reached if p == 0.5}
    assert low <= high
    for rounds in range(4):
        within = {v for (p, v), h in reached.items() if p == 0.5 and h <= rounds}
        within_next = {v for (p, v), h in reached.items() if p == 0.5 and h <= rounds + 1}
        assert within <= within_next


def test_reach_resumes_from_finished_rounds(spark, sf001, tmp_path):
    edges = parse_edges(read_table(spark, sf001, "link_lines"))
    seeds = spark.createDataFrame([(1,)], "id bigint")
    full = rows_of(reach.bounded_reach(spark, edges, seeds, str(tmp_path / "full"), None))
    partial_dir = str(tmp_path / "partial")
    reach.bounded_reach(spark, edges, seeds, partial_dir, 1)
    resumed = rows_of(reach.bounded_reach(spark, edges, seeds, partial_dir, None))
    assert resumed == full
    # Law: for every edge (a, b) with a reached, b is reached within one more hop.
    hop = dict(full)
    for e in edges.select("src", "dst").distinct().collect():
        if e.src in hop:
            assert e.dst in hop and hop[e.dst] <= hop[e.src] + 1


def test_classifier_returns_one_row_per_test_document(spark, sf001):
    docs = bayes_jobs.parse_labelled_documents(spark, sf001)
    test = docs.where(F.col("corpus") == "test")
    preds = bayes.classify(test, bayes.train(docs.where(F.col("corpus") == "train")))
    assert preds.count() == test.count()
    assert preds.select("line_no").distinct().count() == test.count()


def test_sweep_row_for_alpha_one_equals_the_pipeline(spark, sf001):
    sweep = {r.alpha: (r.correct, r.total) for r in bayes_jobs.smoothing_sweep(spark, sf001).collect()}
    single = bayes_jobs.naive_bayes_train_classify_evaluate(spark, sf001).first()
    assert sweep[1.0] == (single.correct, single.total)
    assert len({t for _, t in sweep.values()}) == 1


def test_min_df_one_equals_plain_training(spark, sf001):
    docs = bayes_jobs.parse_labelled_documents(spark, sf001).where(F.col("corpus") == "train")
    plain = bayes.model_table(bayes.train(docs))
    one = bayes.model_table(bayes.min_document_frequency_model(docs, 1))
    assert rows_of(plain) == rows_of(one)


def test_cross_validation_totals_cover_the_training_documents(spark, sf001):
    folds = bayes_jobs.cross_validated_accuracy(spark, sf001).collect()
    docs = bayes_jobs.parse_labelled_documents(spark, sf001).where(F.col("corpus") == "train")
    assert sum(r.total for r in folds) == docs.count()


def exact_word_counts(spark, tables_dir):
    return {r.word: r.n for r in text_jobs.filtering_word_count(spark, tables_dir).collect()}


def test_approximate_distinct_words_within_five_percent(spark, sf001):
    exact = text_jobs.distinct_word_count(spark, sf001).first().distinct_words
    estimate = text_jobs.approximate_distinct_words(spark, sf001).first().distinct_words_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_approximate_vertex_count_within_two_percent(spark, sf001):
    exact = graph_jobs.vertex_count(spark, sf001).first().vertices
    estimate = graph_jobs.approximate_vertex_count(spark, sf001).first().vertices_estimate
    assert abs(estimate - exact) <= 0.02 * exact


def test_heavy_hitters_meet_their_guarantees(spark, sf001):
    counts = exact_word_counts(spark, sf001)
    total = sum(counts.values())
    share, error = 0.001, 0.0001
    got = {r.word: r.n_estimate for r in text_jobs.approximate_top_words(spark, sf001, share, error).collect()}
    for word, n in counts.items():
        if n >= share * total:
            assert word in got
        if n < (share - error) * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= error * total


def test_heavy_hitter_summary_is_exact_for_few_words(spark):
    # With a tight error bound the summaries never prune, so estimates are exact.
    lines = spark.createDataFrame([(i, "x x y" if i % 2 else "x z") for i in range(100)],
                                  "line_no bigint, value string").repartition(4)
    got = rows_of(text.approximate_top_words(lines, share=0.2, error=0.01))
    assert got == [("x", 150.0), ("y", 50.0), ("z", 50.0)]


def test_top_k_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "word string, n bigint")
    assert rows_of(text.top_k(counts, 3)) == [(1, "c", 3), (2, "a", 2), (3, "b", 2)]


# --- parser against a plain-Python reading of the same rules ------------------------------

def python_pieces(value: str, seps: str) -> list[str]:
    out, cur = [], ""
    for ch in value:
        if ch in seps:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    while out and out[-1] == "":
        out.pop()
    return out


def python_edge(value: str):
    if value.startswith("%"):
        return "comment"
    p = python_pieces(value, " \t,")

    def ok(s):
        body = s[1:] if s[:1] in "+-" and len(s) > 1 else s
        return body.isascii() and body.isdigit() and -(2**63) <= int(s) < 2**63

    if len(p) < 2 or not ok(p[0]) or not ok(p[1]):
        return "bad_id"
    if len(p) < 3:
        return "no_sign"
    return (int(p[0]), int(p[1]), p[2] == "+1")


pieces = st.sampled_from(["1", "22", "-3", "+4", "+1", "-1", "x", "", "99999999999999999999", "%", "7\r"])
seps = st.sampled_from([" ", "\t", ",", "  ", "\t\t"])


@st.composite
def link_line(draw):
    parts = draw(st.lists(pieces, min_size=0, max_size=5))
    out = ""
    for i, part in enumerate(parts):
        out += part + (draw(seps) if i < len(parts) - 1 or draw(st.booleans()) else "")
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(link_line(), min_size=1, max_size=30))
def test_edge_reader_matches_plain_python(spark, values):
    lines = spark.createDataFrame(pd.DataFrame({"line_no": range(len(values)), "value": values}))
    expected = {i: python_edge(v) for i, v in enumerate(values)}
    got = {r.line_no: (r.src, r.dst, r.is_friend) for r in parse_signed_edges(lines).collect()}
    bad = {r.line_no: r.reason for r in quarantine_link_lines(lines).collect()}
    for i, want in expected.items():
        if want == "comment":
            assert i not in got and i not in bad
        elif isinstance(want, str):
            assert bad.get(i) == want and i not in got
        else:
            assert got.get(i) == want and i not in bad


def python_document(value: str):
    pieces = python_pieces(value, "\t")
    if len(pieces) < 2:
        return None
    return pieces[0], tuple(python_pieces(pieces[1], ","))


doc_pieces = st.sampled_from(["a", "Sport ", "x", "", "β", "q,", ",", "x,,y"])
doc_seps = st.sampled_from(["\t", ",", "\t\t", " "])


@st.composite
def document_line(draw):
    parts = draw(st.lists(doc_pieces, min_size=0, max_size=4))
    return "".join(p + (draw(doc_seps) if draw(st.booleans()) else "") for p in parts)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(document_line(), min_size=1, max_size=30))
def test_document_reader_matches_plain_python(spark, values):
    from lodestar.sources.documents import parse_labelled_documents, quarantine_labelled_lines

    lines = spark.createDataFrame(pd.DataFrame({"line_no": range(len(values)), "value": values}))
    got = {r.line_no: (r.label, tuple(r.terms)) for r in parse_labelled_documents(lines).collect()}
    rejected = {r.line_no for r in quarantine_labelled_lines(lines).collect()}
    for i, v in enumerate(values):
        want = python_document(v)
        if want is None:
            assert i in rejected and i not in got
        else:
            assert got.get(i) == want and i not in rejected


text_values = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="\t\n\r",
                                                                  blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), text_values,
                          st.one_of(st.none(), st.floats(allow_nan=False))), min_size=1, max_size=20))
def test_tsv_round_trip_is_exact_apart_from_empty_strings(spark, tmp_path_factory, rows):
    from pyspark.sql import types as T

    from lodestar.sources.tsv import read_tsv, write_tsv

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    folder = str(tmp_path_factory.mktemp("tsv") / "t")
    write_tsv(spark.createDataFrame(rows, schema), folder)
    back = rows_of(read_tsv(spark, folder, schema, empty_strings=["s"]), digits=17)
    expected = rows_of(spark.createDataFrame([(k, "" if s is None else s, x) for k, s, x in rows], schema),
                       digits=17)
    assert back == expected
