"""Incremental jobs: results after the whole input equal the batch jobs, and a
stop and restart (or a replayed batch) neither loses nor double-counts rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lodestar.operators import bayes, graph, relational, text
from lodestar.sources.documents import parse_labelled_documents
from lodestar.sources.edges import parse_signed_edges, quarantine_link_lines
from lodestar.sources.tables import read_table
from lodestar.streaming import jobs
from lodestar.streaming.changelog import ChangeLog
from tests.conftest import rows_of


def write_chunks(df, folder, order_col, chunks):
    """Append ``df`` to ``folder`` in ``chunks`` successive writes."""
    ranged = df.repartitionByRange(chunks, order_col).withColumn("_c", F.spark_partition_id()).collect()
    spark = df.sparkSession
    for i in range(chunks):
        part = [r for r in ranged if r["_c"] == i]
        if part:
            chunk = spark.createDataFrame([tuple(r)[:-1] for r in part], df.schema)
            chunk.repartition(1).write.mode("append").parquet(folder)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run(job):
    job.await_termination()


def test_word_count_stream_survives_a_restart(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "prose_lines").select("line_id", "value")
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = lines.where(F.col("line_id") % 3 != 0)
    second = lines.where(F.col("line_id") % 3 == 0)
    write_chunks(first, feed, "line_id", 2)
    run(jobs.start_word_count(stream(spark, feed, lines.schema), out, ckpt, available_now=True))
    write_chunks(second, feed, "line_id", 2)
    run(jobs.start_word_count(stream(spark, feed, lines.schema), out, ckpt, available_now=True))
    assert rows_of(jobs.word_count_table(spark, out)) == rows_of(text.word_count(lines))


def test_replaying_a_batch_changes_nothing(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "link_lines").select("line_no", "value")
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_chunks(lines, feed, "line_no", 3)
    run(jobs.start_out_degree_distribution(stream(spark, feed, lines.schema), out, ckpt, available_now=True))
    expected = rows_of(graph.degree_distribution(parse_signed_edges(lines)))
    assert rows_of(jobs.out_degree_distribution_table(spark, out)) == expected
    rejects = rows_of(jobs.quarantine_table(spark, out, "line_no bigint, value string, reason string"))
    assert rejects == rows_of(quarantine_link_lines(lines))
    # Forget that the last batch was committed, as after a crash before its
    # commit: the restarted query replays it with the same id and rows.
    commits = os.path.join(ckpt, "state", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run(jobs.start_out_degree_distribution(stream(spark, feed, lines.schema), out, ckpt, available_now=True))
    assert rows_of(jobs.out_degree_distribution_table(spark, out)) == expected


def test_monthly_stream_applies_late_rows_and_corrections(spark, tmp_path):
    # Made-up readings: a late correction arrives in a later batch, and an
    # exact re-delivery repeats a row.
    schema = ("reading_id bigint, station_id bigint, year int, month int, temperature double, "
              "quality double, loaded_at timestamp_ntz")
    rows = [
        (1, 500, 2000, 1, 10.0, 0.9, "2000-02-05 00:00:00"),
        (2, 500, 2000, 1, 20.0, 0.9, "2000-02-06 00:00:00"),
        (2, 500, 2000, 1, 20.0, 0.9, "2000-02-06 00:00:00"),
        (3, 7, 2000, 2, -9999.0, 0.0, "2000-03-04 00:00:00"),
        (1, 500, 2000, 1, 30.0, 0.9, "2002-01-01 00:00:00"),
        (4, 7, 1999, 12, 5.0, 0.25, "2002-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, schema.replace("timestamp_ntz", "string")).withColumn(
        "loaded_at", F.to_timestamp_ntz("loaded_at"))
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_chunks(df, feed, "loaded_at", 3)
    run(jobs.start_monthly_average(stream(spark, feed, df.schema), out, ckpt, available_now=True))
    assert rows_of(jobs.monthly_average_table(spark, out)) == [(1999, 12, 5.0, 1), (2000, 1, 25.0, 2)]
    assert rows_of(jobs.monthly_average_table(spark, out)) == rows_of(relational.current_monthly_average(df))
    assert rows_of(jobs.current_readings_table(spark, out)) == rows_of(relational.current_readings(df))


def test_naive_bayes_streams_equal_the_batch_jobs(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "labelled_lines").select("line_no", "corpus", "value")
    feed = str(tmp_path / "feed")
    write_chunks(lines, feed, "line_no", 3)
    docs = parse_labelled_documents(lines)
    model = bayes.train(docs.where(F.col("corpus") == "train"))
    out, ckpt = str(tmp_path / "train"), str(tmp_path / "train-ckpt")
    run(jobs.start_naive_bayes_training(stream(spark, feed, lines.schema), out, ckpt, available_now=True))
    assert rows_of(jobs.naive_bayes_model_table(spark, out)) == rows_of(bayes.model_table(model))
    out, ckpt = str(tmp_path / "test"), str(tmp_path / "test-ckpt")
    run(jobs.start_classification(stream(spark, feed, lines.schema), model, out, ckpt, available_now=True))
    expected = bayes.classify(docs.where(F.col("corpus") == "test"), model)
    assert rows_of(jobs.predictions_table(spark, out)) == rows_of(expected)


def test_monthly_table_is_current_after_each_batch(spark, tmp_path):
    # Made-up readings: the second batch moves reading 1 to another month and the
    # third brings an unusable correction of reading 2.
    schema = ("reading_id bigint, station_id bigint, year int, month int, temperature double, "
              "quality double, loaded_at timestamp_ntz")
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    steps = [
        ([(1, 5, 2000, 1, 10.0, 0.9), (2, 5, 2000, 1, 20.0, 0.9)], [(2000, 1, 15.0, 2)]),
        ([(1, 5, 2000, 2, 12.0, 0.9)], [(2000, 1, 20.0, 1), (2000, 2, 12.0, 1)]),
        ([(2, 5, 2000, 1, None, 0.9)], [(2000, 2, 12.0, 1)]),
    ]
    for day, (rows, expected) in enumerate(steps, 1):
        batch = spark.createDataFrame([(*r, f"2001-01-0{day} 00:00:00") for r in rows], schema.replace("timestamp_ntz", "string"))
        batch.withColumn("loaded_at", F.to_timestamp_ntz("loaded_at")).coalesce(1).write.mode("append").parquet(feed)
        run(jobs.start_monthly_average(stream(spark, feed, schema), out, ckpt, available_now=True))
        assert rows_of(jobs.monthly_average_table(spark, out)) == expected


def test_corrected_outliers_leave_no_trace(spark, tmp_path):
    # Made-up readings: a NaN and a huge value that later batches correct.
    schema = "reading_id bigint, station_id bigint, year int, month int, temperature double, quality double, loaded_at timestamp_ntz"
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    steps = [
        ([(1, 5, 2000, 1, 4.3, 0.9), (2, 5, 2000, 1, 1e17, 0.9)], [(2000, 1, (1e17 + 4.3) / 2, 2)]),
        ([(2, 5, 2000, 1, 6.0, 0.9), (3, 5, 2000, 2, float("nan"), 0.9)], None),
        ([(3, 5, 2000, 2, -1.5, 0.9)], [(2000, 1, 5.15, 2), (2000, 2, -1.5, 1)]),
    ]
    for day, (rows, expected) in enumerate(steps, 1):
        batch = spark.createDataFrame([(*r, f"2001-01-0{day} 00:00:00") for r in rows], schema.replace("timestamp_ntz", "string"))
        batch.withColumn("loaded_at", F.to_timestamp_ntz("loaded_at")).coalesce(1).write.mode("append").parquet(feed)
        run(jobs.start_monthly_average(stream(spark, feed, schema), out, ckpt, available_now=True))
        assert expected is None or rows_of(jobs.monthly_average_table(spark, out)) == expected


def test_merged_change_log_reads_the_same(spark, tmp_path):
    schema = "word string, n bigint"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("a", 3), ("c", 4)], [("b", 7)]]
    merging = ChangeLog(spark, str(tmp_path / "merging"), ["word"], merge_every=2)
    plain = ChangeLog(spark, str(tmp_path / "plain"), ["word"])
    for batch_id, rows in enumerate([*batches, batches[-1]]):
        for log in (merging, plain):
            log.write(spark.createDataFrame(rows, schema), min(batch_id, 4))  # the last batch is replayed
        assert rows_of(merging.current(schema)) == rows_of(plain.current(schema))
    assert merging.merged.committed() == [1, 3]
    assert rows_of(merging.current(schema)) == [("a", 3), ("b", 7), ("c", 4)]
    assert rows_of(merging.current(schema, before=3)) == [("a", 2), ("b", 1), ("c", 1)]
