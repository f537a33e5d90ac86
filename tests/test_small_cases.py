"""Hand-computed results on a few made-up rows, with odd and repeated ones."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from lodestar.operators import bayes, reach, relational, udf
from lodestar.operators.text import distinctive_words
from lodestar.plans import bayes_jobs
from lodestar.plans.text_jobs import words_with_positions
from lodestar.streaming.upsert import LatestTable

READING = "reading_id bigint, station_id bigint, year int, month int, temperature double, quality double, loaded_at timestamp_ntz"


def day(n):
    return dt.datetime(2020, 1, n)


def readings(spark, rows):
    return spark.createDataFrame([(i, 1, 2020, m, t, q, day(d)) for i, m, t, q, d in rows], READING)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_merged_deliveries_give_one_table_in_any_order(spark, tmp_path):
    deliveries = [[(1, 1, 5.0, 1.0, 1), (2, 1, 6.0, 1.0, 1)], [(2, 1, 7.0, 1.0, 2), (3, 1, 8.0, 1.0, 2)], [(1, 1, 9.0, 1.0, 3)]]
    for n, order in enumerate([*itertools.permutations(range(3)), (0, 1, 1, 2)]):
        table = LatestTable(spark, str(tmp_path / str(n)), "reading_id", "loaded_at")
        for i in order:
            table.merge(readings(spark, deliveries[i]))
        assert [(r.reading_id, r.temperature) for r in table.current().orderBy("reading_id").collect()] == [(1, 9.0), (2, 7.0), (3, 8.0)]


CHAIN = [(i, i + 1) for i in range(1, 8)]


def reached(spark, folder, rounds, seed=1, links=CHAIN):
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    seeds = spark.createDataFrame([(seed,)], "id bigint")
    return rows(reach.bounded_reach(spark, edges, seeds, folder, rounds))


@pytest.mark.parametrize("first", [1, 5])
def test_reach_reuses_a_folder_for_any_number_of_rounds(spark, tmp_path, first):
    reached(spark, str(tmp_path), first)
    assert reached(spark, str(tmp_path), 3) == [(1, 0), (2, 1), (3, 2), (4, 3)]


def test_reach_refuses_the_folder_of_another_run(spark, tmp_path):
    reached(spark, str(tmp_path), 1)
    with pytest.raises(ValueError, match="other seeds"):
        reached(spark, str(tmp_path), 1, seed=2)
    with pytest.raises(ValueError, match="other edges"):
        reached(spark, str(tmp_path), 1, links=CHAIN[:3])


def test_vertices_belong_to_the_nearest_seed(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 9)], "src bigint, dst bigint")
    owners = reach.cascade_owners(spark, edges, str(tmp_path), ratio=1.1, p=1.0)
    assert rows(owners) == [(1, 1), (2, 2), (3, 3)]  # every source is a seed; 9 is no source
    none = reach.cascade_owners(spark, edges, str(tmp_path / "none"), ratio=0.0, p=1.0)
    assert rows(none) == []


def test_user_functions_see_whole_rows_and_exact_values(spark):
    table = spark.createDataFrame([(2**53 + 1, "a"), (None, "b")], "n bigint, t string")
    same = udf.flat_map(table, lambda row: [(row["n"], row["t"])], "n bigint, t string")
    assert {tuple(r) for r in same.collect()} == {(2**53 + 1, "a"), (None, "b")}
    assert udf.flat_map(table, lambda row: [], "n bigint").count() == 0
    assert words_with_positions({"line_id": 1, "value": "ΛΌΓΟΣ"}) == [(1, 1, "λόγος")]


def test_large_side_tables_are_refused(spark):
    keep = lambda batch, side: batch
    with pytest.raises(ValueError, match="bytes"):
        udf.map_with_side_input(spark.range(3), spark.range(100), keep, "id bigint", max_side_bytes=50)
    assert udf.map_with_side_input(spark.range(3), spark.range(2), keep, "id bigint").count() == 3


def test_models_keep_carriage_returns(spark, tmp_path):
    docs = spark.createDataFrame([(1, "x", ["a", "b\r"])], "line_no bigint, label string, terms array<string>")
    bayes_jobs.save_model(bayes.train(docs), str(tmp_path))
    model = bayes_jobs.load_model(spark, str(tmp_path))
    assert rows(model.conditionals) == [("x", "a", 1), ("x", "b\r", 1)]
    assert rows(model.sums) == [("x", 2)]


def test_every_alpha_and_fold_has_a_row(spark):
    docs = spark.createDataFrame([(5, "x", ["a"])], "line_no bigint, label string, terms array<string>")
    assert rows(bayes.smoothing_sweep(docs, docs.limit(0), [1.0, 2.0])) == [(1.0, 0, 0, 0.0), (2.0, 0, 0, 0.0)]
    folds = rows(bayes.cross_validate(docs, 3))
    assert [r[:3] for r in folds] == [(0, 0, 0), (1, 0, 0), (2, 0, 1)]


def test_correction_impact(spark):
    table = readings(spark, [(1, 1, 10.0, 1.0, 1), (1, 1, 14.0, 1.0, 3), (1, 1, 14.0, 1.0, 3), (2, 1, 20.0, 1.0, 1), (3, 2, 5.0, 1.0, 1), (3, 2, 5.0, 0.1, 2)])
    assert rows(relational.correction_impact(table)) == [(2020, 1, 15.0, 2, 17.0, 2, 2.0), (2020, 2, 5.0, 1, None, 0, None)]


def test_temperature_anomalies(spark):
    months = spark.createDataFrame([(1, 2000, 1, 4.0), (1, 2001, 1, 6.0), (1, 2001, 2, 9.0)], "station_id bigint, year int, month int, avg_value double")
    assert rows(relational.temperature_anomalies(months)) == [
        (1, 2000, 1, 4.0, 5.0, 2, -1.0), (1, 2001, 1, 6.0, 5.0, 2, 1.0), (1, 2001, 2, 9.0, 9.0, 1, 0.0)]


def test_distinctive_words(spark):
    counts = spark.createDataFrame([("f", "a", 9), ("f", "b", 2), ("g", "a", 1), ("g", "c", 1)], "file_name string, word string, n bigint")
    assert rows(distinctive_words(counts, 1)) == [("f", 1, "b", 2, pytest.approx(2 * math.log(2))), ("g", 1, "c", 1, pytest.approx(math.log(2)))]
