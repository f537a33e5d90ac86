"""Naive Bayes scoring in parts: against the plain formula, and without rows for each document and label."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest

from lodestar.operators import bayes


@pytest.fixture
def documents():
    rng = random.Random(5)
    made_up = [(i, f"label{rng.randrange(70):02d}", [f"t{int(rng.paretovariate(0.6)) % 90}" for _ in range(rng.randrange(12))]) for i in range(400)]
    return [*made_up, (400, "label00", []), (401, "unseen", ["new", "t1", "t1"])]


def best_labels(train, test, alpha):
    counts = collections.Counter((label, t) for _, label, terms in train for t in terms)
    totals = collections.Counter(label for _, label, terms in train for _ in terms)
    v = len({t for _, t in counts})
    found = {}
    for key, _, terms in test:
        scores = {c: sum(math.log((counts[c, t] + alpha) / (totals[c] + alpha * v)) for t in terms) for c in totals}
        found[key] = min(scores, key=lambda c: (-round(scores[c], 6), c))
    return found


def test_parts_give_the_plain_formula(spark, documents, monkeypatch):
    monkeypatch.setattr(bayes, "_PART", 300)
    docs = spark.createDataFrame(documents, "line_no bigint, label string, terms array<string>")
    predictions = bayes.classify_batched(docs, bayes.train(docs), [0.5, 2.0])
    rows = predictions.collect()
    for alpha in (0.5, 2.0):
        assert {r.line_no: r.predicted for r in rows if r.alpha == alpha} == best_labels(documents, documents, alpha)
    assert len(rows) == 2 * len(documents)
    # One row per document and label is what made shuffles and memory grow with the number of labels.
    assert "candidate" not in predictions._jdf.queryExecution().toString()


def test_folds_are_scored_by_their_own_models(spark, documents):
    docs = spark.createDataFrame(documents, "line_no bigint, label string, terms array<string>")
    for r in bayes.cross_validate(docs, 3).collect():
        held = [d for d in documents if d[0] % 3 == r.fold]
        found = best_labels([d for d in documents if d[0] % 3 != r.fold], held, 1.0)
        assert (r.correct, r.total) == (sum(found[key] == label for key, label, _ in held), len(held))


def test_blocks_of_terms_and_labels(monkeypatch):
    monkeypatch.setattr(bayes, "_LABELS_AT_ONCE", 2)
    monkeypatch.setattr(bayes, "_TERMS_AT_ONCE", 3)
    doc, term = np.array([0, 0, 0, 0, 2, 2, 3, 3, 3]), np.array([0, 1, 1, 2, 0, 2, 1, 1, 0])
    n = np.array([[3, 0, 1], [2, 5, 0], [0, 1, 4]])
    label, counted = np.nonzero(n.T)
    labels = bayes._Labels(["a", "b", "c"], n.sum(0).astype(float), 3)
    lengths = np.array([4.0, 0.0, 2.0, 3.0])
    blocks = bayes._score_blocks(lengths, doc, term, (counted, label, n[counted, label]), 3, labels, 1.0)
    expected = np.zeros((4, 3))
    np.add.at(expected, doc, np.log((n[term] + 1) / (n.sum(0) + 3)))
    assert np.allclose(np.concatenate([scores for _, scores in blocks], axis=1), expected)
