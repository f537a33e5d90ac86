"""Multinomial Naive Bayes over labelled bags of words.

Documents are DataFrames ``(doc_key, label, terms array<string>)``.  The count
model is two tables: conditionals ``(label, term, n)`` = occurrences of each
term under each label, and sums ``(label, total)`` = term occurrences per label.

Score of label c for a document with term occurrences t (smoothing alpha,
V = number of distinct training terms, no prior)::

    score(c) = sum_t ln((n(c, t) + alpha) / (total(c) + alpha * V))

which is computed as ``len(doc) * ln(alpha / (total(c) + alpha * V))`` plus
``ln((n(c, t) + alpha) / alpha)`` for every occurrence of a term that the label has
seen.  Documents are dealt into parts of about as many term occurrences, and each
part meets the counts of its own terms only.  A part's scores are summed in one
place, so no row for a document and a label is ever shuffled, however many labels
there are.

Ties on scores rounded to 6 decimals go to the smallest label in code-point
order.  A document without terms scores 0 for every label; with an empty
model the prediction is '' with score -Infinity.

Batched variants add key columns: ``alpha`` for a smoothing sweep and
``fold`` for cross-validation, so all models are scored in the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.runtime import ship_to_executors

# Term occurrences of the documents scored together, and of the least part worth a task of its own.
_PART, _LEAST_PART = 1_000_000, 50_000
_LABELS_AT_ONCE, _TERMS_AT_ONCE = 64, 1 << 16


class CountModel(NamedTuple):
    conditionals: DataFrame  # label, term, n
    sums: DataFrame  # label, total
    terms: DataFrame | None = None  # _V, the number of distinct terms, where it was stored


def term_occurrences(docs: DataFrame, keep: Sequence[str] = ("label",)) -> DataFrame:
    """One row per term occurrence: ``keep`` columns and ``term``."""
    return docs.select(*keep, F.explode("terms").alias("term"))


def label_totals(conditionals: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(*group, label, total)``: term occurrences per label."""
    return conditionals.groupBy(*group, "label").agg(F.sum("n").cast("bigint").alias("total"))


def train(docs: DataFrame) -> CountModel:
    """Count model of the documents: every occurrence counts, repeats included."""
    conditionals = term_occurrences(docs).groupBy("label", "term").agg(F.count("*").alias("n"))
    return CountModel(conditionals, label_totals(conditionals))


def checkpointed(model: CountModel, group: Sequence[str] = ()) -> CountModel:
    """The model with its conditionals saved once to the session's reliable
    checkpoint folder and the label totals derived from that copy, so a
    scoring plan that reads the model several times trains only once."""
    conditionals = model.conditionals.checkpoint()
    return CountModel(conditionals, label_totals(conditionals, group))


def model_table(model: CountModel) -> DataFrame:
    """``(label, term, n, total)``: conditionals with their label's total.
    The sums hold one row per label, so the optimizer broadcasts them."""
    return model.conditionals.join(model.sums, "label", "inner").select("label", "term", "n", "total")


def min_document_frequency_model(docs: DataFrame, min_df: int = 2) -> CountModel:
    """Count model over the terms found in at least ``min_df`` documents
    (identical documents counted separately)."""
    df = (
        docs.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term").agg(F.count("*").alias("df"))
        .where(F.col("df") >= min_df).select("term")
    )
    conditionals = (
        term_occurrences(docs).groupBy("label", "term").agg(F.count("*").alias("n"))
        .join(df, "term", "left_semi")
    )
    sums = label_totals(conditionals)
    return CountModel(conditionals.select("label", "term", "n"), sums)


def vocabulary_size(docs: DataFrame) -> DataFrame:
    """One row: terms (distinct), labels (with a term), documents, occurrences."""
    documents = docs.select(F.count("*")).scalar()
    stats = term_occurrences(docs).agg(
        F.count_distinct("term").alias("terms"),
        F.count_distinct("label").alias("labels"),
        F.count("*").alias("occurrences"),
    )
    return stats.select("terms", "labels", documents.alias("documents"), "occurrences")


def _vocab(conditionals: DataFrame, group: Sequence[str]) -> DataFrame:
    if group:
        return conditionals.groupBy(*group).agg(F.count_distinct("term").alias("_V"))
    return conditionals.agg(F.count_distinct("term").alias("_V"))


def term_total(model: CountModel) -> DataFrame:
    """One row, ``_V``: the size of the model's vocabulary, counted unless stored with it."""
    return _vocab(model.conditionals, ()) if model.terms is None else model.terms


class _Labels(NamedTuple):
    names: list[str]  # in code-point order
    totals: np.ndarray
    terms: int


def _labels(model: CountModel, group: Sequence[str]) -> dict[tuple, _Labels]:
    """The labels of every group's model, which take one row each, and its number of distinct terms."""
    vocab = _vocab(model.conditionals, group) if group else term_total(model)
    terms = {tuple(r[g] for g in group): r["_V"] for r in vocab.collect()}
    rows: dict[tuple, list] = {}
    for r in model.sums.select(*group, "label", "total").collect():
        rows.setdefault(tuple(r)[:-2], []).append((r["label"], r["total"]))
    return {k: _Labels([x[0] for x in sorted(v)], np.array([x[1] for x in sorted(v)], float), terms[k]) for k, v in rows.items()}


def _score_blocks(lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, counts: tuple[np.ndarray, ...], terms: int, labels: _Labels, alpha: float):
    """Scores of all documents, for a few labels at a time: ``(first label, documents x labels)``.

    ``doc`` and ``term`` list the term occurrences by document, ``counts`` the model's terms, labels and n by label.
    """
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    for first in range(0, len(labels.names), _LABELS_AT_ONCE):
        totals = labels.totals[first : first + _LABELS_AT_ONCE]
        here = slice(*np.searchsorted(counts[1], [first, first + len(totals)]))
        gains = np.zeros((terms, len(totals)))
        gains[counts[0][here], counts[1][here] - first] = np.log((counts[2][here] + alpha) / alpha)
        scores = lengths[:, None] * np.log(alpha / (totals + alpha * labels.terms)) + 0.0
        for at in range(0, len(doc), _TERMS_AT_ONCE):
            inner = starts[np.searchsorted(starts, at, "right") : np.searchsorted(starts, at + _TERMS_AT_ONCE)] - at
            cuts = np.concatenate([[0], inner])
            scores[doc[at + cuts]] += np.add.reduceat(gains[term[at : at + _TERMS_AT_ONCE]], cuts, axis=0)
        yield first, scores


def _scorer(models: dict[tuple, _Labels], alphas: list[float], kept: list[str], best: bool):
    """The function that scores one part of the documents against the counts of its terms."""

    def score(key: tuple[pa.Scalar, ...], docs: pa.Table, model: pa.Table) -> pa.Table:
        labels = models.get(tuple(k.as_py() for k in key[:-1]), _Labels([], np.zeros(0), 0))
        codes = [docs[k].combine_chunks().dictionary_encode("encode").indices.to_numpy() for k in kept]
        _, rows, doc_of_row = np.unique(np.stack(codes, 1), axis=0, return_index=True, return_inverse=True)
        terms = docs["terms"].combine_chunks()
        sizes = pc.list_value_length(terms).to_numpy()
        lengths = np.bincount(doc_of_row.ravel(), sizes, len(rows))
        term = pc.fill_null(pc.index_in(terms.flatten(), model["term"].combine_chunks()), -1).to_numpy()
        doc = np.repeat(doc_of_row.ravel(), sizes)
        order = np.argsort(doc, kind="stable")
        order = order[term[order] >= 0]
        seen = model["counts"].combine_chunks()
        label = pc.index_in(seen.flatten().field("label"), pa.array(labels.names, pa.string())).to_numpy()
        by_label = np.argsort(label, kind="stable")
        counted = np.repeat(np.arange(len(seen)), pc.list_value_length(seen).to_numpy())
        counts = tuple(c[by_label] for c in (counted, label, seen.flatten().field("n").to_numpy()))
        out = []
        for alpha in alphas:
            blocks = _score_blocks(lengths, doc[order], term[order], counts, len(seen), labels, alpha)
            columns = [docs[k].take(pa.array(rows)) for k in kept] + [pa.array(np.full(len(rows), alpha))]
            if best:
                names = pa.array(["", *labels.names], pa.string())
                chosen, highest, rounded = np.zeros(len(rows), int), np.full(len(rows), -np.inf), np.full(len(rows), -np.inf)
                for first, scores in blocks:
                    near = np.round(scores, 6)
                    at = near.argmax(1)[:, None]
                    top, exact = np.take_along_axis(near, at, 1)[:, 0], np.take_along_axis(scores, at, 1)[:, 0]
                    better = top > rounded
                    chosen[better], highest[better], rounded[better] = first + 1 + at[better, 0], exact[better], top[better]
                columns += [names.take(pa.array(chosen)), pa.array(highest)]
            else:
                table = np.concatenate([np.zeros((len(rows), 0)), *[scores for _, scores in blocks]], axis=1)
                offsets = pa.array(np.arange(len(rows) + 1) * table.shape[1], pa.int32())
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(table.ravel())))
            out.append(pa.table(columns, [*kept, "alpha", *(["predicted", "score"] if best else ["scores"])]))
        return pa.concat_tables(out)

    return score


def _scored(docs: DataFrame, model: CountModel, models: dict[tuple, _Labels], alphas: Sequence[float], doc_key: str, group: Sequence[str], best: bool) -> DataFrame:
    """``(*group, doc_key, label, alpha)`` with the ``predicted`` label and its ``score``, or with the ``scores`` of all labels."""
    group, spark = list(group), docs.sparkSession
    ship_to_executors(spark)
    size = docs.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    parts = max(-(-size // _PART), min(spark.sparkContext.defaultParallelism, -(-size // _LEAST_PART)), 1)
    part = F.pmod(F.xxhash64(doc_key), F.lit(-(-parts // max(len(models), 1)))).alias("_part")
    kept = list(dict.fromkeys([*group, doc_key, "label"]))
    dealt = docs.select(*kept, "terms", part)
    met = dealt.select(*group, "_part", F.explode(F.array_distinct("terms")).alias("term")).distinct()
    counts = model.conditionals.groupBy(*group, "term").agg(F.collect_list(F.struct("label", "n")).alias("counts"))
    keys = [*group, "_part"]
    needed = met.join(counts, [*group, "term"]).select(*[F.col(k).alias(f"{k}_met") for k in keys], "term", "counts")
    sides = [df.repartition(parts, *by).groupBy(*by) for df, by in ((dealt, keys), (needed, [f"{k}_met" for k in keys]))]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    result = "predicted string, score double" if best else "scores array<double>"
    return sides[0].cogroup(sides[1]).applyInArrow(_scorer(models, [float(a) for a in alphas], kept, best), f"{types}, alpha double, {result}")


def label_scores(docs: DataFrame, model: CountModel, alpha: float = 1.0,
                 doc_key: str = "line_no") -> DataFrame:
    """``(doc_key, candidate, score)`` for every document and model label."""
    models = _labels(model, ())
    names = F.lit(models[()].names) if models else F.array().cast("array<string>")
    scored = _scored(docs, model, models, [alpha], doc_key, (), best=False)
    return scored.select(doc_key, F.inline(F.arrays_zip(names.alias("candidate"), F.col("scores").alias("score"))))


def classify_batched(docs: DataFrame, model: CountModel, alphas: Sequence[float] = (1.0,),
                     doc_key: str = "line_no", group: Sequence[str] = ()) -> DataFrame:
    """``(*group, alpha, doc_key, label, predicted, score)``; ``label`` is the true one."""
    scored = _scored(docs, model, _labels(model, group), alphas, doc_key, group, best=True)
    return scored.select(*group, "alpha", doc_key, "label", "predicted", "score")


def classify(docs: DataFrame, model: CountModel, alpha: float = 1.0,
             doc_key: str = "line_no") -> DataFrame:
    """``(doc_key, label, predicted, score)``: one row per document."""
    return classify_batched(docs, model, [alpha], doc_key).select(doc_key, "label", "predicted", "score")


def _accuracy(correct: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * correct / total)


def evaluate(predictions: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(*group, correct, total, accuracy_pct)``; accuracy is 0.0 on no rows."""
    hit = F.col("label") == F.col("predicted")
    agg = [
        F.count_if(F.coalesce(hit, F.lit(False))).cast("bigint").alias("correct"),
        F.count("*").alias("total"),
    ]
    out = predictions.groupBy(*group).agg(*agg) if group else predictions.agg(*agg)
    return out.select(*group, "correct", "total",
                      _accuracy(F.col("correct"), F.col("total")).alias("accuracy_pct"))


def _with_all(evaluation: DataFrame, name: str, values: list) -> DataFrame:
    """One row for each of ``values``; those without documents get zeros."""
    listed = evaluation.sparkSession.range(1).select(F.explode(F.lit(values)).alias(name))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("correct", "total", "accuracy_pct")]
    return listed.join(evaluation, name, "left").select(name, *filled)


def report_line(evaluation: DataFrame) -> Column:
    """The line 'Classifier achieved: X % accuracy'."""
    return F.concat(F.lit("Classifier achieved: "), F.col("accuracy_pct").cast("string"),
                    F.lit(" % accuracy"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """``(label, predicted, n)`` for every pair that occurs."""
    return predictions.groupBy("label", "predicted").agg(F.count("*").alias("n"))


def precision_recall(predictions: DataFrame) -> DataFrame:
    """Per label seen as true or predicted: support, predicted_count, correct,
    precision and recall (null when the denominator is 0)."""
    sides = predictions.select(
        F.explode(
            F.array(
                F.struct(F.col("label").alias("l"), F.lit(1).alias("s"), F.lit(0).alias("p"),
                         (F.col("label") == F.col("predicted")).cast("int").alias("c")),
                F.struct(F.col("predicted").alias("l"), F.lit(0).alias("s"), F.lit(1).alias("p"),
                         F.lit(0).alias("c")),
            )
        ).alias("x")
    ).select("x.*")
    counts = sides.groupBy(F.col("l").alias("label")).agg(
        F.sum("s").cast("bigint").alias("support"),
        F.sum("p").cast("bigint").alias("predicted_count"),
        F.sum("c").cast("bigint").alias("correct"),
    )
    return counts.select(
        "label", "support", "predicted_count", "correct",
        F.when(F.col("predicted_count") > 0, F.col("correct") / F.col("predicted_count")).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
    )


def top_terms(conditionals: DataFrame, k: int = 10) -> DataFrame:
    """``(label, rank, term, n)``: each label's k most frequent terms, ties by
    term in code-point order.  The rank filter lets Spark keep only k rows per
    label inside each task before the shuffle."""
    from pyspark.sql import Window

    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = conditionals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int").alias("rank"), "term", "n"
    )


def fold_models(docs: DataFrame, folds: int = 5, fold_col: str = "fold") -> CountModel:
    """One count model per fold f, trained on the documents whose fold != f.

    Term counts are taken once per (document fold, label, term) and each is
    added to the models of the other folds, so all models come from one scan.
    """
    per_fold = (
        docs.select(fold_col, "label", F.explode("terms").alias("term"))
        .groupBy(fold_col, "label", "term").agg(F.count("*").alias("_k"))
    )
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col(fold_col))
    conditionals = (
        per_fold.select(F.explode(others).alias("_f"), "label", "term", "_k")
        .groupBy(F.col("_f").alias(fold_col), "label", "term")
        .agg(F.sum("_k").cast("bigint").alias("n"))
    )
    return CountModel(conditionals, label_totals(conditionals, [fold_col]))


def cross_validate(docs: DataFrame, folds: int = 5, alpha: float = 1.0,
                   doc_key: str = "line_no") -> DataFrame:
    """``(fold, correct, total, accuracy_pct)``; fold = doc_key mod folds."""
    d = docs.withColumn("fold", F.pmod(F.col(doc_key), F.lit(folds)).cast("int"))
    model = checkpointed(fold_models(d, folds), ["fold"])
    preds = classify_batched(d, model, [alpha], doc_key, group=["fold"])
    return _with_all(evaluate(preds, ["fold"]), "fold", list(range(folds)))


def smoothing_sweep(train_docs: DataFrame, test_docs: DataFrame,
                    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0),
                    doc_key: str = "line_no") -> DataFrame:
    """``(alpha, correct, total, accuracy_pct)`` for one model and many alphas."""
    preds = classify_batched(test_docs, checkpointed(train(train_docs)), alphas, doc_key)
    return _with_all(evaluate(preds, ["alpha"]), "alpha", [float(a) for a in alphas])
