"""Incremental jobs on Structured Streaming.

Each job takes a streaming DataFrame of input rows (for instance
``spark.readStream.schema(...).parquet(folder)``), an output folder and a
checkpoint folder, and starts:

* a stateful query whose state (per-word counts, per-vertex degrees, the
  current row of every reading id, per-(label, term) counts) is kept in
  Structured Streaming's state store (RocksDB, so it may outgrow the executors'
  memory), in update mode, with a ``foreachBatch`` sink that writes only the
  changed keys to ``<out>/changes/batch_<id>``, and for monthly means and label
  totals the sums as of that batch to ``<out>/totals/batch_<id>``;
* where input lines can be malformed, a second, append-mode query writing
  those lines to ``<out>/quarantine`` through the exactly-once file sink.

The checkpoint records which input each batch id covers and the state after
it, so a stopped query resumes after its last committed batch and a batch cut
short is replayed with the same id, rows and starting state; the sink
rewrites that batch's folder with the same rows.  Nothing is lost or counted
twice.  The ``*_table`` readers give the current result from the change log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.text import DEFAULT_STOP_WORDS
from lodestar.operators import bayes, relational, text
from lodestar.sources.documents import parse_labelled_documents, quarantine_labelled_lines
from lodestar.sources.edges import parse_signed_edges, quarantine_link_lines
from lodestar.sources.storage import is_complete, path_exists
from lodestar.streaming.changelog import ChangeLog
from lodestar.streaming.upsert import Snapshots


class IncrementalJob:
    """The streaming queries of one incremental job."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def await_termination(self) -> None:
        """Wait for every query; re-raise the first failure."""
        for q in self.queries:
            q.awaitTermination()
        for q in self.queries:
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _changes_query(aggregated: DataFrame, out_dir: str, keys: list[str], checkpoint_dir: str,
                   name: str, available_now: bool,
                   summarize: Callable[[DataFrame], DataFrame] | None = None,
                   total_keys: Iterable[str] = ()) -> StreamingQuery:
    """Log the changed rows of every batch and, with ``summarize``, keep its sums by ``total_keys``."""
    def handle(changes: DataFrame, batch_id: int) -> None:
        log = _log(changes.sparkSession, out_dir, keys)
        log.write(changes, batch_id)
        if summarize:
            log.update_totals(_totals(changes.sparkSession, out_dir), batch_id, summarize, list(total_keys))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/state").queryName(f"{name} {out_dir}"))
    conf = aggregated.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)  # a query keeps the settings it was started with
    try:
        return _trigger(writer, available_now).start()
    finally:
        conf.set(_STATE_STORE, before)


def _quarantine_query(rejects: DataFrame, out_dir: str, checkpoint_dir: str, name: str,
                      available_now: bool) -> StreamingQuery:
    writer = (rejects.writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir.rstrip('/')}/quarantine")
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/quarantine")
              .queryName(f"{name} quarantine {out_dir}"))
    return _trigger(writer, available_now).start()


def _log(spark: SparkSession, out_dir: str, keys: list[str]) -> ChangeLog:
    return ChangeLog(spark, f"{out_dir.rstrip('/')}/changes", keys)


def _changes(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    return _log(spark, out_dir, keys).current(schema)


def _totals(spark: SparkSession, out_dir: str) -> Snapshots:
    return Snapshots(spark, f"{out_dir.rstrip('/')}/totals")


def quarantine_table(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows set aside so far by a job's quarantine query (read through the
    file sink's commit log, so files of an unfinished batch are not seen)."""
    path = f"{out_dir.rstrip('/')}/quarantine"
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- word counts --------------------------------------------------------------------------

def start_word_count(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                     stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                     available_now: bool = False) -> IncrementalJob:
    """Keep ``(word, n)`` current over a stream of text lines (``value``)."""
    counts = text.word_count(stream.select("value"), stop_words)
    return IncrementalJob([_changes_query(counts, out_dir, ["word"], checkpoint_dir, "word_count", available_now)])


def word_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(word, n)`` as of the last committed batch."""
    return _changes(spark, out_dir, ["word"], "word string, n bigint")


# --- out-degree distribution --------------------------------------------------------------

def start_out_degree_distribution(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                  available_now: bool = False) -> IncrementalJob:
    """Keep per-vertex out-degrees (0 for vertices seen only as targets) over
    a stream of link lines (``line_no``, ``value``); malformed lines go to
    the quarantine."""
    edges = parse_signed_edges(stream.select("line_no", "value"))
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    degrees = ends.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"))
    return IncrementalJob([
        _changes_query(degrees, out_dir, ["id"], checkpoint_dir, "out_degrees", available_now),
        _quarantine_query(quarantine_link_lines(stream.select("line_no", "value")), out_dir,
                          checkpoint_dir, "out_degrees", available_now),
    ])


def out_degree_distribution_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(degree, probability)`` of all lines read so far."""
    from lodestar.operators.graph import _share_of_all

    vertices = _changes(spark, out_dir, ["id"], "id bigint, out_degree bigint")
    histogram = vertices.groupBy(F.col("out_degree").alias("degree")).agg(F.count("*").alias("_n"))
    shares = histogram.select("degree", _share_of_all(histogram, "_n", F.col("_n")).alias("probability"))
    return shares.where(F.col("degree") > 0)


# --- monthly averages over current readings -----------------------------------------------

_READING_SCHEMA = ("reading_id bigint, station_id bigint, year int, month int, temperature double, "
                   "quality double, loaded_at timestamp_ntz")


def start_monthly_average(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = False, min_quality: float = 0.25) -> IncrementalJob:
    """Keep the current row of every reading id (latest arrival wins, so late
    rows and corrections apply whenever they arrive; nothing is dropped as
    too late) over a stream of readings; unusable rows go to the quarantine.
    Each batch also updates the monthly sums and counts of current, usable
    readings of at least ``min_quality``.  Sums are decimals, so what a correction
    takes off leaves no trace; values too large for them, infinite or NaN are
    counted one by one as ``outlier``."""
    def monthly_sums(readings: DataFrame) -> DataFrame:
        kept = relational.quality_filter(relational.usable_readings(readings), min_quality)
        value = F.col("temperature")
        outlier = F.when(F.abs(value) < 1e15, None).otherwise(value).alias("outlier")
        exact = F.when(F.abs(value) < 1e15, value).cast("decimal(28,12)")
        return kept.groupBy("year", "month", outlier).agg(F.sum(exact).alias("total"), F.count("*").alias("readings"))

    rows = stream.select(*relational.READING_COLUMNS)
    others = [c for c in relational.READING_COLUMNS if c != "reading_id"]
    current = rows.groupBy("reading_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("loaded_at")).alias("_r")
    ).select("reading_id", *[F.col(f"_r.{c}").alias(c) for c in others])
    return IncrementalJob([
        _changes_query(current, out_dir, ["reading_id"], checkpoint_dir, "current_readings", available_now,
                       monthly_sums, ["year", "month", "outlier"]),
        _quarantine_query(relational.quarantine_unusable_readings(rows), out_dir, checkpoint_dir,
                          "current_readings", available_now),
    ])


def current_readings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _changes(spark, out_dir, ["reading_id"], _READING_SCHEMA).select(*relational.READING_COLUMNS)


def monthly_average_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(year, month, avg_value, readings)`` as of the last batch; months left without readings have no row."""
    sums = _totals(spark, out_dir).latest()
    if sums is None:
        return spark.createDataFrame([], "year int, month int, avg_value double, readings bigint")
    total = F.coalesce(F.col("outlier") * F.col("readings"), F.col("total").cast("double"))
    months = sums.where("readings > 0").groupBy("year", "month").agg(F.sum(total).alias("total"), F.sum("readings").alias("readings"))
    return months.select("year", "month", (F.col("total") / F.col("readings")).alias("avg_value"), "readings")


# --- Naive Bayes --------------------------------------------------------------------------

def start_naive_bayes_training(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                               corpus: str = "train", available_now: bool = False) -> IncrementalJob:
    """Keep the conditionals ``n(label, term)`` and the label totals current over
    a stream of labelled lines (``line_no``, ``corpus``, ``value``)."""
    lines = stream.where(F.col("corpus") == corpus).select("line_no", "corpus", "value")
    docs = parse_labelled_documents(lines)
    conditionals = bayes.term_occurrences(docs).groupBy("label", "term").agg(F.count("*").alias("n"))
    return IncrementalJob([
        _changes_query(conditionals, out_dir, ["label", "term"], checkpoint_dir, "nb_training", available_now,
                       bayes.label_totals, ["label"]),
        _quarantine_query(quarantine_labelled_lines(lines), out_dir, checkpoint_dir, "nb_training",
                          available_now),
    ])


def naive_bayes_model_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(label, term, n, total)`` as of the last batch whose label totals are written."""
    totals = _totals(spark, out_dir)
    last = max(totals.committed(), default=-1)
    conditionals = _log(spark, out_dir, ["label", "term"]).current("label string, term string, n bigint", last + 1)
    sums = totals.latest(last + 1) if last >= 0 else bayes.label_totals(conditionals)
    return bayes.model_table(bayes.CountModel(conditionals, sums))


PREDICTION_SCHEMA = "line_no bigint, label string, predicted string, score double"


def start_classification(stream: DataFrame, model: bayes.CountModel, out_dir: str,
                         checkpoint_dir: str, alpha: float = 1.0, corpus: str = "test",
                         available_now: bool = False) -> IncrementalJob:
    """Append ``(line_no, label, predicted, score)`` for every arriving
    document of ``corpus``, scored against a fixed count model.

    Scoring needs joins and aggregations within a batch only, so each
    micro-batch is classified as a batch DataFrame in ``foreachBatch`` and its
    predictions replace ``<out>/predictions/batch_<id>``.  The model and the size
    of its vocabulary are written once as Parquet to ``<out>/model`` (kept across restarts).
    """
    spark = stream.sparkSession
    model_dir = f"{out_dir.rstrip('/')}/model"
    for part, df in (("conditionals", model.conditionals), ("sums", model.sums), ("terms", bayes.term_total(model))):
        if not is_complete(spark, f"{model_dir}/{part}"):
            df.write.mode("overwrite").parquet(f"{model_dir}/{part}")
    fixed = bayes.CountModel(spark.read.parquet(f"{model_dir}/conditionals"),
                             spark.read.parquet(f"{model_dir}/sums"),
                             spark.read.parquet(f"{model_dir}/terms"))
    lines = stream.where(F.col("corpus") == corpus).select("line_no", "corpus", "value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        predictions = bayes.classify(parse_labelled_documents(batch), fixed, alpha)
        Snapshots(batch.sparkSession, f"{out_dir.rstrip('/')}/predictions").write(
            predictions.select("line_no", "label", "predicted", "score"), batch_id)

    writer = (lines.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/predictions")
              .queryName(f"classification {out_dir}"))
    return IncrementalJob([
        _trigger(writer, available_now).start(),
        _quarantine_query(quarantine_labelled_lines(lines), out_dir, checkpoint_dir, "classification",
                          available_now),
    ])


def predictions_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every prediction appended so far (one folder per batch)."""
    return Snapshots(spark, f"{out_dir.rstrip('/')}/predictions").all_batches(PREDICTION_SCHEMA)
