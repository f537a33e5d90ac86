"""Hand-computed cases on small tables built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lodestar.functions.draws import keyed_uniform
from lodestar.operators import bayes, graph, reach, relational, text
from lodestar.sources.documents import parse_labelled_documents, quarantine_labelled_lines
from lodestar.sources.edges import parse_edges, parse_signed_edges, quarantine_link_lines
from tests.conftest import rows_of


def lines_df(spark, values, id_col="line_no"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"{id_col} bigint, value string")


def test_word_count_fixture(spark):
    lines = lines_df(spark, ["Red fox to the den,", "red Fox in the barn, and", "the fox sleeps.", "", "   "])
    got = rows_of(text.word_count(lines))
    assert got == sorted([("barn", 1), ("den", 1), ("fox", 3), ("red", 2), ("sleeps", 1)])


def test_words_split_on_apostrophes_dashes_and_combining_marks(spark):
    lines = lines_df(spark, ["Fox's den—CAFÉ café ß SS 42x"])
    words = [r.word for r in text.tokenize(lines).orderBy("position").collect()]
    assert words == ["fox", "s", "den", "café", "cafe", "ß", "ss", "42x"]


def test_tokenize_positions_restart_per_line(spark):
    lines = lines_df(spark, ["a b", "", "c"])
    got = rows_of(text.tokenize(lines, keep=["line_no"]))
    assert got == [(1, 1, "a"), (1, 2, "b"), (3, 1, "c")]


def test_monthly_average_fixture(spark):
    rows = [(2001, 1, 10.0, 0.9), (2001, 1, 20.0, 0.25), (2001, 1, 99.0, 0.24),
            (2001, 2, -3.0, 0.5), (2002, 1, 7.0, 0.1), (2003, 1, None, 0.9), (2003, 2, 5.0, None)]
    df = spark.createDataFrame(rows, "year int, month int, temperature double, quality double")
    assert rows_of(relational.monthly_average(df, 0.25)) == [(2001, 1, 15.0), (2001, 2, -3.0)]


def test_raising_min_quality_never_adds_a_group(spark):
    rows = [(2001, m, float(m), q) for m in range(1, 13) for q in (0.1, 0.3, 0.6)]
    df = spark.createDataFrame(rows, "year int, month int, temperature double, quality double")
    low = {r[:2] for r in rows_of(relational.monthly_average(df, 0.2))}
    high = {r[:2] for r in rows_of(relational.monthly_average(df, 0.5))}
    assert high <= low


def books_and_authors(spark):
    authors = spark.createDataFrame(
        [(1, "Ada North"), (2, "Bo West"), (3, "Cy South"), (4, None)], "author_id bigint, name string")
    books = spark.createDataFrame(
        [(1, 1999, "Salt, Sand"), (1, 2004, '"Quoted" Tides'), (2, 2010, "Winter's Map"),
         (2, 2010, "Winter's Map"), (9, 2020, "Orphan"), (None, 2021, "No id"), (4, None, None)],
        "author_id bigint, year int, title string")
    return books, authors


def test_both_joins_give_the_fixture_rows(spark):
    books, authors = books_and_authors(spark)
    expected = sorted([("Ada North", "Salt, Sand", 1999), ("Ada North", '"Quoted" Tides', 2004),
                       ("Bo West", "Winter's Map", 2010), ("Bo West", "Winter's Map", 2010),
                       (None, None, None)], key=lambda r: tuple((x is None, repr(x)) for x in r))
    assert rows_of(relational.broadcast_join(books, authors)) == expected
    assert rows_of(relational.shuffle_join(books, authors)) == expected


def test_orphans_and_authors_without_books(spark):
    books, authors = books_and_authors(spark)
    orphans = rows_of(relational.orphan_books(books, authors))
    assert orphans == sorted([(9, 2020, "Orphan", "unknown_author"), (None, 2021, "No id", "no_author_id")],
                             key=lambda r: tuple((x is None, repr(x)) for x in r))
    assert rows_of(relational.authors_without_books(authors, books)) == [(3, "Cy South")]
    per_author = rows_of(relational.books_per_author(books, authors))
    assert per_author == sorted([(1, "Ada North", 2, 1999, 2004), (2, "Bo West", 2, 2010, 2010),
                                 (4, None, 1, None, None)],
                                key=lambda r: tuple((x is None, repr(x)) for x in r))


SIGNED_LINES = ["% comment", "1 2 +1", "1\t3\t-1", "1,3,1", "2 3 +1", "3 3 +1", "4 5 -1"]


def test_signed_edge_reader_fixture(spark):
    edges = parse_signed_edges(lines_df(spark, SIGNED_LINES))
    flags = [r.is_friend for r in edges.orderBy("line_no").collect()]
    assert flags == [True, False, False, True, True, False]


def test_out_degree_distribution_fixture(spark):
    edges = parse_signed_edges(lines_df(spark, SIGNED_LINES))
    assert rows_of(graph.degree_distribution(edges)) == [(1, 0.6), (3, 0.2)]
    assert rows_of(graph.vertex_count(edges)) == [(5, 4, 6)]


def test_in_and_signed_distributions_fixture(spark):
    edges = parse_signed_edges(lines_df(spark, SIGNED_LINES))
    # in-degrees: 2 -> 1, 3 -> 4, 5 -> 1 over V = 5
    assert rows_of(graph.degree_distribution(edges, "in")) == [(1, 0.4), (4, 0.2)]
    # friendly out-degrees: 1 -> 1, 2 -> 1, 3 -> 1; others: 1 -> 2, 4 -> 1
    assert rows_of(graph.signed_degree_distribution(edges)) == [
        (False, 1, 0.2), (False, 2, 0.2), (True, 1, 0.6)]


@pytest.mark.parametrize("bad", ["", "1  2 +1", "a b +1", "   ", " % 1 2"])
def test_strict_reader_rejects_malformed_lines(spark, bad):
    with pytest.raises(Exception):
        parse_signed_edges(lines_df(spark, ["1 2 +1", bad]), strict=True).collect()


def test_two_field_line_is_malformed_only_for_the_signed_reader(spark):
    lines = lines_df(spark, ["1 2", "1 2 +1\r", "3 4 x extra", "9223372036854775808 1 +1", "+5 -6 +1"])
    assert rows_of(parse_edges(lines)) == [(1, 1, 2), (2, 1, 2), (3, 3, 4), (5, 5, -6)]
    assert rows_of(parse_signed_edges(lines)) == [(2, 1, 2, False), (3, 3, 4, False), (5, 5, -6, True)]
    assert rows_of(quarantine_link_lines(lines)) == [
        (1, "1 2", "no_sign"), (4, "9223372036854775808 1 +1", "bad_id")]
    with pytest.raises(Exception):
        parse_signed_edges(lines, strict=True).collect()


def test_keyed_draw_check_value(spark):
    got = spark.range(1).select(keyed_uniform("-559038737:v:1").alias("u")).first().u
    assert got == 0.8350012862419969


CASCADE_LINES = ["1 2", "2 1", "2 3", "2 9", "3 4", "4 5", "5 6"]


def cascade_with_fixed_seeds(spark, scratch, seeds, p, rounds, sinks=False):
    """Cascade over the fixture graph with a chosen seed set; p is 0 or 1 so
    the sampled links are known."""
    edges = parse_edges(lines_df(spark, CASCADE_LINES))
    pairs = graph.edge_pairs(edges)
    live = pairs.where(F.lit(p) >= 1.0) if p in (0, 1) else pairs
    seed_df = spark.createDataFrame([(s,) for s in seeds], "id bigint")
    hops = reach.bounded_reach(spark, live.select("src", "dst"), seed_df, scratch, rounds)
    vertices = (pairs.select(F.explode(F.array("src", "dst")).alias("id")) if sinks
                else pairs.select(F.col("src").alias("id"))).distinct()
    reached = {r.id for r in hops.collect()}
    return {r.id: r.id in reached for r in vertices.collect()}


@pytest.mark.parametrize("seeds,p,rounds,reached", [
    ([1], 1, 3, {1, 2, 3, 4}),
    ([1], 1, 1, {1, 2}),
    ([1], 0, 3, {1}),
    ([], 1, 3, set()),
])
def test_cascade_fixture_table(spark, tmp_path, seeds, p, rounds, reached):
    state = cascade_with_fixed_seeds(spark, str(tmp_path), seeds, p, rounds)
    assert set(state) == {1, 2, 3, 4, 5}
    assert {v for v, r in state.items() if r} == reached


def test_cascade_with_p_one_and_all_seeds_reaches_every_source(spark, tmp_path):
    edges = parse_edges(lines_df(spark, CASCADE_LINES))
    state = reach.cascade_state(spark, edges, str(tmp_path), ratio=1.0, p=1.0)
    assert rows_of(state) == [(i, True) for i in (1, 2, 3, 4, 5)]
    with_sinks = reach.cascade_state(spark, edges, str(tmp_path / "s"), ratio=1.0, p=1.0, include_sinks=True)
    assert rows_of(with_sinks) == [(i, True) for i in (1, 2, 3, 4, 5, 6, 9)]


DOC_LINES = ["a\tx,x,y", "b\ty,z"]
TEST_LINES = ["a\tx,y", "b\tz,z", "a\tq"]


def docs_df(spark, values, start=1):
    rows = [(start + i, v) for i, v in enumerate(values)]
    return parse_labelled_documents(spark.createDataFrame(rows, "line_no bigint, value string"))


def test_training_fixture(spark):
    model = bayes.train(docs_df(spark, DOC_LINES))
    assert rows_of(model.conditionals) == [("a", "x", 2), ("a", "y", 1), ("b", "y", 1), ("b", "z", 1)]
    assert rows_of(model.sums) == [("a", 3), ("b", 2)]


def test_scoring_fixture(spark):
    model = bayes.train(docs_df(spark, DOC_LINES))
    tests = docs_df(spark, TEST_LINES, start=10)
    scores = {(r.line_no, r.candidate): r.score for r in bayes.label_scores(tests, model).collect()}
    assert math.isclose(scores[(10, "a")], math.log(1 / 6))
    assert math.isclose(scores[(10, "b")], math.log(2 / 25))
    assert math.isclose(scores[(11, "a")], math.log(1 / 36))
    assert math.isclose(scores[(11, "b")], math.log(4 / 25))
    assert math.isclose(scores[(12, "b")], math.log(1 / 5))
    predictions = bayes.classify(tests, model)
    assert [r.predicted for r in predictions.orderBy("line_no").collect()] == ["a", "b", "b"]
    evaluation = bayes.evaluate(predictions).first()
    assert (evaluation.correct, evaluation.total) == (2, 3)
    assert math.isclose(evaluation.accuracy_pct, 200 / 3)


def test_ties_go_to_the_smallest_label_and_empty_documents_score_zero(spark):
    model = bayes.train(docs_df(spark, ["b\tx", "a\ty"]))
    tests = docs_df(spark, ["c\t,,", "c\tq"], start=5)
    got = rows_of(bayes.classify(tests, model))
    assert got[0] == (5, "c", "a", 0.0)
    assert got[1][2] == "a"


def test_empty_model_predicts_nothing(spark):
    empty = docs_df(spark, ["a\t,"])
    model = bayes.train(empty)
    got = rows_of(bayes.classify(docs_df(spark, ["a\tx"], start=3), model))
    assert got == [(3, "a", "", float("-inf"))]
    assert rows_of(bayes.evaluate(bayes.classify(docs_df(spark, ["a\tx"]), model).limit(0))) == [(0, 0, 0.0)]


def test_document_reader_keeps_case_blanks_and_inner_empty_terms(spark):
    lines = spark.createDataFrame(
        [(1, "Sport \tA,,b,"), (2, "\tx"), (3, "misc\t,,,"), (4, "nolabel x,y"), (5, "a\t"),
         (6, "a\tb\tc"), (7, "")], "line_no bigint, value string")
    assert rows_of(parse_labelled_documents(lines)) == [
        (1, "Sport ", ("A", "", "b")), (2, "", ("x",)), (3, "misc", ()), (6, "a", ("b",))]
    assert [r.line_no for r in quarantine_labelled_lines(lines).orderBy("line_no").collect()] == [4, 5, 7]
    with pytest.raises(Exception):
        parse_labelled_documents(lines, strict=True).collect()


def test_integer_lists_group_by_value(spark, tmp_path):
    from lodestar.sources.arrays import read_table_with_schema, write_table
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("list_id", T.LongType()),
                           T.StructField("numbers", T.ArrayType(T.IntegerType()))])
    df = spark.createDataFrame([(1, [2, 3]), (2, [2, 3]), (3, [3, 2]), (4, []), (5, None)], schema)
    write_table(df, str(tmp_path / "lists"))
    back = read_table_with_schema(spark, str(tmp_path / "lists"), schema)
    assert rows_of(back) == rows_of(df)
    counts = rows_of(back.groupBy("numbers").count())
    assert counts == sorted([((2, 3), 2), ((3, 2), 1), ((), 1), (None, 1)],
                            key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_delivery_profile_counts_copies_corrections_and_late_rows(spark):
    # Made-up deliveries: reading 1 is corrected 25 months late, reading 2 is
    # delivered twice identically, reading 3 has an impossible month.
    rows = [
        (1, 500, 2000, 1, 10.0, 0.9, "2000-02-05 00:00:00"),
        (1, 500, 2000, 1, 11.0, 0.9, "2002-03-01 00:00:00"),
        (2, 500, 2000, 2, 20.0, 0.9, "2000-03-02 00:00:00"),
        (2, 500, 2000, 2, 20.0, 0.9, "2000-03-02 00:00:00"),
        (3, 7, 2000, 13, 5.0, 0.9, "2005-01-01 00:00:00"),
        (4, 7, 2000, 12, 5.0, 0.9, "2001-01-11 00:00:01"),
    ]
    df = spark.createDataFrame(
        rows, "reading_id bigint, station_id bigint, year int, month int, temperature double, "
              "quality double, loaded_at string",
    ).withColumn("loaded_at", F.to_timestamp_ntz("loaded_at"))
    got = rows_of(relational.delivery_profile(df))
    assert sorted(got) == [(7, 2, 2, 0, 0, 1), (500, 4, 2, 1, 1, 1)]
