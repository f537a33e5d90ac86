"""Physical-plan checks: join strategies, pushdown and no row-at-a-time Python."""

from __future__ import annotations

from lodestar.plans import bayes_jobs, book_jobs, graph_jobs, reading_jobs, text_jobs
from lodestar.operators import relational


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broadcast_join_ships_authors_and_leaves_books_in_place(spark, sf001):
    books = book_jobs._books(spark, sf001)
    authors = book_jobs._authors(spark, sf001)
    plan = relational.broadcast_join(books, authors)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_shuffle_join_is_a_sort_merge_join(spark, sf001):
    books = book_jobs._books(spark, sf001)
    authors = book_jobs._authors(spark, sf001)
    plan = relational.shuffle_join(books, authors)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan


def test_core_jobs_run_without_python_evaluation(spark, sf001):
    frames = [
        text_jobs.word_count_per_file(spark, sf001),
        reading_jobs.monthly_average_current_readings(spark, sf001),
        graph_jobs.out_degrees(spark, sf001),
        graph_jobs.in_degree_distribution(spark, sf001),
        bayes_jobs.label_scores(spark, sf001),
        bayes_jobs.cross_validated_accuracy(spark, sf001),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    df = bayes_jobs._docs(spark, sf001, "train")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,train)]" in plan
    readings = reading_jobs._readings(spark, sf001).select("year", "month")
    assert "ReadSchema: struct<year:int,month:int>" in readings._jdf.queryExecution().executedPlan().toString()


def test_broadcast_join_moves_no_book_rows(spark, sf001):
    joined = relational.broadcast_join(book_jobs._books(spark, sf001), book_jobs._authors(spark, sf001))
    joined.collect()
    plan = plan_of(joined)
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert "hashpartitioning" not in plan and "RoundRobinPartitioning" not in plan


def test_tables_are_read_as_stored(spark, sf001):
    for df in (graph_jobs._signed(spark, sf001), bayes_jobs._docs(spark, sf001, None), reading_jobs._readings(spark, sf001)):
        assert "Exchange" not in plan_of(df)
