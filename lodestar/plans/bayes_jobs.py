"""Naive Bayes jobs over the ``labelled_lines`` table (line_no, corpus, value).

Training uses the rows with corpus 'train', testing those with corpus 'test';
malformed lines are left out (and can be listed with
:func:`quarantine_malformed_labelled_lines`).  Documents are identified by
``line_no``, so identical lines stay separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators import bayes
from lodestar.sources.documents import parse_labelled_documents as parse_docs
from lodestar.sources.documents import quarantine_labelled_lines
from lodestar.sources.storage import fresh_folder
from lodestar.sources.tables import read_table
from lodestar.sources.tsv import read_tsv, write_tsv

CONDITIONALS_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("n", T.LongType()),
])
SUMS_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("total", T.LongType()),
])
PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("predicted", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_lines")


def _docs(spark: SparkSession, tables_dir: str, corpus: str | None) -> DataFrame:
    docs = parse_docs(_lines(spark, tables_dir).select("line_no", "corpus", "value"))
    return docs.where(F.col("corpus") == corpus) if corpus else docs


# --- model and prediction files -------------------------------------------------------------

def save_model(model: bayes.CountModel, model_dir: str) -> None:
    """Write conditionals (label<TAB>term<TAB>n) and sums (label<TAB>total),
    replacing both folders.  The sums are taken from the written conditionals, so
    the training text is counted once."""
    path = f"{model_dir}/conditionals"
    write_tsv(model.conditionals.select("label", "term", "n"), path, keep_returns=True)
    spark = model.conditionals.sparkSession
    stored = read_tsv(spark, path, CONDITIONALS_SCHEMA, empty_strings=["label", "term"])
    write_tsv(bayes.label_totals(stored), f"{model_dir}/sums", keep_returns=True)


def load_model(spark: SparkSession, model_dir: str) -> bayes.CountModel:
    """Read a model written by :func:`save_model`; '' labels and terms stay ''."""
    return bayes.CountModel(
        read_tsv(spark, f"{model_dir}/conditionals", CONDITIONALS_SCHEMA, empty_strings=["label", "term"]),
        read_tsv(spark, f"{model_dir}/sums", SUMS_SCHEMA, empty_strings=["label"]),
    )


def save_predictions(predictions: DataFrame, path: str) -> None:
    """Write label<TAB>predicted<TAB>score lines, replacing the folder."""
    write_tsv(predictions.select("label", "predicted", "score"), path, keep_returns=True)


def load_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction lines: an empty predicted field is '', -Infinity is
    negative infinity."""
    return read_tsv(spark, path, PREDICTIONS_SCHEMA, empty_strings=["label", "predicted"])


# --- jobs -----------------------------------------------------------------------------------

def parse_labelled_documents(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """``(line_no, corpus, label, terms)`` for every well-formed line."""
    return parse_docs(_lines(spark, tables_dir).select("line_no", "corpus", "value"), strict=strict)


def quarantine_malformed_labelled_lines(spark: SparkSession, tables_dir: str,
                                        out_dir: str | None = None) -> DataFrame:
    """``(line_no, corpus, value)`` for every rejected line, written to its own table."""
    out = out_dir or fresh_folder(spark, "document-quarantine")
    lines = _lines(spark, tables_dir).select("line_no", "corpus", "value")
    quarantine_labelled_lines(lines).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def naive_bayes_training(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the 'train' rows, write the model files and return
    ``(label, term, n, total)`` from the reloaded files."""
    out = model_dir or fresh_folder(spark, "nb-model")
    save_model(bayes.train(_docs(spark, tables_dir, "train")), out)
    return bayes.model_table(load_model(spark, out))


def model_files_roundtrip(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the count model as two TSV folders and load it back unchanged."""
    return naive_bayes_training(spark, tables_dir, model_dir)


def naive_bayes_min_document_frequency(spark: SparkSession, tables_dir: str, min_df: int = 2,
                                       model_dir: str | None = None) -> DataFrame:
    """Count model over terms found in at least ``min_df`` training documents,
    written as model files; ``(label, term, n, total)``."""
    out = model_dir or fresh_folder(spark, "nb-model-min-df")
    save_model(bayes.min_document_frequency_model(_docs(spark, tables_dir, "train"), min_df), out)
    return bayes.model_table(load_model(spark, out))


def _classify_from_files(spark: SparkSession, tables_dir: str, work: str, alpha: float) -> DataFrame:
    save_model(bayes.train(_docs(spark, tables_dir, "train")), f"{work}/model")
    model = load_model(spark, f"{work}/model")
    predictions = bayes.classify(_docs(spark, tables_dir, "test"), model, alpha)
    save_predictions(predictions, f"{work}/predictions")
    return load_predictions(spark, f"{work}/predictions")


def naive_bayes_classification(spark: SparkSession, tables_dir: str, alpha: float = 1.0,
                               work_dir: str | None = None) -> DataFrame:
    """``(label, predicted, score)`` per test document, classified against the
    reloaded model files and returned from the written prediction files."""
    work = work_dir or fresh_folder(spark, "nb-classification")
    return _classify_from_files(spark, tables_dir, work, alpha)


def prediction_files_roundtrip(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Predictions saved as TSV lines and loaded back."""
    return naive_bayes_classification(spark, tables_dir, 1.0, work_dir)


def _evaluate_and_report(predictions: DataFrame) -> DataFrame:
    evaluation = bayes.evaluate(predictions)
    line = evaluation.select(bayes.report_line(evaluation).alias("line")).first()
    print(line["line"])
    return evaluation


def classifier_evaluation(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(correct, total, accuracy_pct)`` of the written prediction file; the
    report line 'Classifier achieved: X % accuracy' is printed."""
    work = work_dir or fresh_folder(spark, "nb-evaluation")
    _classify_from_files(spark, tables_dir, work, 1.0)
    return _evaluate_and_report(load_predictions(spark, f"{work}/predictions"))


def naive_bayes_train_classify_evaluate(spark: SparkSession, tables_dir: str,
                                        work_dir: str | None = None) -> DataFrame:
    """Train, save and reload the model, classify, save and reload the
    predictions, and report accuracy.  Malformed lines go to ``<work>/quarantine``."""
    work = work_dir or fresh_folder(spark, "nb-pipeline")
    lines = _lines(spark, tables_dir).select("line_no", "corpus", "value")
    quarantine_labelled_lines(lines).write.mode("overwrite").parquet(f"{work}/quarantine")
    predictions = _classify_from_files(spark, tables_dir, work, 1.0)
    return _evaluate_and_report(predictions)


def label_scores(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """``(line_no, candidate, score)`` for every test document and model label."""
    model = bayes.checkpointed(bayes.train(_docs(spark, tables_dir, "train")))
    return bayes.label_scores(_docs(spark, tables_dir, "test"), model, alpha)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: terms, labels, documents, occurrences of the training data."""
    return bayes.vocabulary_size(_docs(spark, tables_dir, "train"))


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = bayes.checkpointed(bayes.train(_docs(spark, tables_dir, "train")))
    return bayes.classify(_docs(spark, tables_dir, "test"), model)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(label, predicted, n)`` over the test predictions."""
    return bayes.confusion_matrix(_predictions(spark, tables_dir))


def per_label_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: support, predicted_count, correct, precision, recall."""
    return bayes.precision_recall(_predictions(spark, tables_dir))


def top_terms_per_label(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(label, rank, term, n)``: the k most frequent terms of each label."""
    return bayes.top_terms(bayes.train(_docs(spark, tables_dir, "train")).conditionals, k)


def smoothing_sweep(spark: SparkSession, tables_dir: str,
                    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)) -> DataFrame:
    """``(alpha, correct, total, accuracy_pct)``, training once."""
    return bayes.smoothing_sweep(_docs(spark, tables_dir, "train"), _docs(spark, tables_dir, "test"), alphas)


def cross_validated_accuracy(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """``(fold, correct, total, accuracy_pct)``, fold = line_no mod folds."""
    return bayes.cross_validate(_docs(spark, tables_dir, "train"), folds)


# --- reference SQL (DuckDB dialect, over a view ``labelled_lines``) -------------------------
# Scores use the direct formula: every (document, label) pair summed over the
# document's term occurrences.

_DOCS_SQL = r"""
pieces AS (
  SELECT line_no, corpus,
         CASE WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS p
  FROM labelled_lines
),
docs AS (
  SELECT line_no, corpus, p[1] AS label,
         CASE WHEN regexp_replace(p[2], ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(p[2], ',+$', ''), ',') END AS terms
  FROM pieces WHERE len(p) >= 2
),
train AS (SELECT * FROM docs WHERE corpus = 'train'),
test AS (SELECT * FROM docs WHERE corpus = 'test'),
occ AS (SELECT line_no, label, unnest(terms) AS term FROM train),
cond AS (SELECT label, term, count(*)::BIGINT AS n FROM occ GROUP BY label, term),
sums AS (SELECT label, sum(n)::BIGINT AS total FROM cond GROUP BY label),
vocab AS (SELECT count(DISTINCT term) AS V FROM cond),
tocc AS (SELECT line_no, unnest(terms) AS term FROM test)"""

_SCORES_SQL = """
scores AS (
  SELECT t.line_no, t.label AS truth, s.label AS candidate,
         coalesce(sum(ln((coalesce(c.n, 0) + 1.0) / (s.total + 1.0 * v.V)))
                  FILTER (WHERE o.line_no IS NOT NULL), 0.0) AS score
  FROM test t CROSS JOIN sums s CROSS JOIN vocab v
  LEFT JOIN tocc o ON o.line_no = t.line_no
  LEFT JOIN cond c ON c.label = s.label AND c.term = o.term
  GROUP BY t.line_no, t.label, s.label
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY round(score, 6) DESC, candidate ASC) AS rk
  FROM scores
),
predictions AS (
  SELECT t.line_no, t.label, coalesce(b.candidate, '') AS predicted,
         coalesce(b.score, '-inf'::DOUBLE) AS score
  FROM test t LEFT JOIN ranked b ON b.line_no = t.line_no AND b.rk = 1
)"""

_ACCURACY_SELECT = """
SELECT (count(*) FILTER (WHERE label = predicted))::BIGINT AS correct, count(*)::BIGINT AS total,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * (count(*) FILTER (WHERE label = predicted)) / count(*) END::DOUBLE AS accuracy_pct
"""

DOCUMENTS_SQL = f"WITH {_DOCS_SQL} SELECT line_no, corpus, label, terms FROM docs"

MALFORMED_DOCUMENT_LINES_SQL = r"""
SELECT line_no, corpus, value FROM labelled_lines
WHERE len(string_split(regexp_replace(value, '\t+$', ''), chr(9))) < 2
   OR regexp_replace(value, '\t+$', '') = ''
"""

COUNT_MODEL_SQL = f"""
WITH {_DOCS_SQL}
SELECT c.label, c.term, c.n, s.total FROM cond c JOIN sums s ON s.label = c.label
"""

MIN_DF_2_COUNT_MODEL_SQL = f"""
WITH {_DOCS_SQL},
df AS (SELECT term FROM occ GROUP BY term HAVING count(DISTINCT line_no) >= 2),
kept AS (SELECT * FROM cond WHERE term IN (SELECT term FROM df)),
ksums AS (SELECT label, sum(n)::BIGINT AS total FROM kept GROUP BY label)
SELECT k.label, k.term, k.n, s.total FROM kept k JOIN ksums s ON s.label = k.label
"""

VOCABULARY_SIZE_SQL = f"""
WITH {_DOCS_SQL}
SELECT (SELECT count(DISTINCT term) FROM occ)::BIGINT AS terms,
       (SELECT count(DISTINCT label) FROM occ)::BIGINT AS labels,
       (SELECT count(*) FROM train)::BIGINT AS documents,
       (SELECT count(*) FROM occ)::BIGINT AS occurrences
"""

LABEL_SCORES_SQL = f"WITH {_DOCS_SQL}, {_SCORES_SQL} SELECT line_no, candidate, score FROM scores"

PREDICTIONS_SQL = f"WITH {_DOCS_SQL}, {_SCORES_SQL} SELECT label, predicted, score FROM predictions"

ACCURACY_SQL = f"WITH {_DOCS_SQL}, {_SCORES_SQL} {_ACCURACY_SELECT} FROM predictions"

CONFUSION_MATRIX_SQL = f"""
WITH {_DOCS_SQL}, {_SCORES_SQL}
SELECT label, predicted, count(*)::BIGINT AS n FROM predictions GROUP BY label, predicted
"""

PRECISION_RECALL_SQL = f"""
WITH {_DOCS_SQL}, {_SCORES_SQL},
sides AS (
  SELECT label AS l, 1 AS s, 0 AS pc, (label = predicted)::INTEGER AS c FROM predictions
  UNION ALL
  SELECT predicted, 0, 1, 0 FROM predictions
)
SELECT l AS label, sum(s)::BIGINT AS support, sum(pc)::BIGINT AS predicted_count, sum(c)::BIGINT AS correct,
       CASE WHEN sum(pc) > 0 THEN sum(c)::DOUBLE / sum(pc) END AS precision,
       CASE WHEN sum(s) > 0 THEN sum(c)::DOUBLE / sum(s) END AS recall
FROM sides GROUP BY l
"""

TOP_10_TERMS_PER_LABEL_SQL = f"""
WITH {_DOCS_SQL},
ranked AS (SELECT label, term, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, term ASC) AS rank FROM cond)
SELECT label, rank::INTEGER AS rank, term, n FROM ranked WHERE rank <= 10
"""

SMOOTHING_SWEEP_SQL = f"""
WITH {_DOCS_SQL},
alphas AS (SELECT unnest([0.01, 0.1, 0.5, 1.0, 2.0, 5.0]::DOUBLE[]) AS alpha),
scores AS (
  SELECT a.alpha, t.line_no, t.label AS truth, s.label AS candidate,
         coalesce(sum(ln((coalesce(c.n, 0) + a.alpha) / (s.total + a.alpha * v.V)))
                  FILTER (WHERE o.line_no IS NOT NULL), 0.0) AS score
  FROM test t CROSS JOIN sums s CROSS JOIN vocab v CROSS JOIN alphas a
  LEFT JOIN tocc o ON o.line_no = t.line_no
  LEFT JOIN cond c ON c.label = s.label AND c.term = o.term
  GROUP BY a.alpha, t.line_no, t.label, s.label
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alpha, line_no ORDER BY round(score, 6) DESC, candidate) AS rk
  FROM scores
),
predictions AS (SELECT alpha, truth AS label, candidate AS predicted FROM ranked WHERE rk = 1)
SELECT alpha, (count(*) FILTER (WHERE label = predicted))::BIGINT AS correct, count(*)::BIGINT AS total,
       100.0 * (count(*) FILTER (WHERE label = predicted)) / count(*) AS accuracy_pct
FROM predictions GROUP BY alpha
"""

CROSS_VALIDATED_ACCURACY_SQL = f"""
WITH {_DOCS_SQL},
folded AS (SELECT line_no % 5 AS fold, line_no, label, terms FROM train),
focc AS (SELECT fold, label, unnest(terms) AS term FROM folded),
folds AS (SELECT range AS f FROM range(5)),
fcond AS (SELECT f, label, term, count(*)::BIGINT AS n FROM folds JOIN focc ON focc.fold <> folds.f GROUP BY f, label, term),
fsums AS (SELECT f, label, sum(n)::BIGINT AS total FROM fcond GROUP BY f, label),
fvocab AS (SELECT f, count(DISTINCT term) AS V FROM fcond GROUP BY f),
ftocc AS (SELECT fold AS f, line_no, unnest(terms) AS term FROM folded),
scores AS (
  SELECT t.fold AS f, t.line_no, t.label AS truth, s.label AS candidate,
         coalesce(sum(ln((coalesce(c.n, 0) + 1.0) / (s.total + 1.0 * v.V)))
                  FILTER (WHERE o.line_no IS NOT NULL), 0.0) AS score
  FROM folded t JOIN fsums s ON s.f = t.fold JOIN fvocab v ON v.f = t.fold
  LEFT JOIN ftocc o ON o.f = t.fold AND o.line_no = t.line_no
  LEFT JOIN fcond c ON c.f = t.fold AND c.label = s.label AND c.term = o.term
  GROUP BY t.fold, t.line_no, t.label, s.label
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY f, line_no ORDER BY round(score, 6) DESC, candidate) AS rk
  FROM scores
),
predictions AS (
  SELECT t.fold AS f, t.label, coalesce(b.candidate, '') AS predicted
  FROM folded t LEFT JOIN ranked b ON b.line_no = t.line_no AND b.rk = 1
)
SELECT f::INTEGER AS fold, (count(*) FILTER (WHERE label = predicted))::BIGINT AS correct,
       count(*)::BIGINT AS total,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * (count(*) FILTER (WHERE label = predicted)) / count(*) END::DOUBLE AS accuracy_pct
FROM predictions GROUP BY f
"""
