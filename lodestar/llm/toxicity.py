"""Toxicity scores from averaged subword embeddings.

A text is the bag of the character n-grams of its words, word edges included.
Each n-gram has a small embedding; their average goes into a linear softmax,
and embeddings and softmax are trained together in numpy.  A misspelt or newly
built word shares most n-grams with the words seen in training, and with them
their vectors.

The softmax is linear in the average, so once trained each n-gram's vector
reduces to one number (its embedding times the difference of the two output
weights), and scoring a text is one table lookup per n-gram.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.language import crc_fold
from lodestar.llm.rows import keep_rows, map_rows, read_whole

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 18
DIMENSIONS = 4
UPDATES = 600
BATCH = 64
STEP = 6.0
DECAY = 1e-4
#: N-grams found in fewer training texts carry no vector.
LEAST_TEXTS = 3
#: Labelled documents used for training.
TRAINING_LABELS = 4000
THRESHOLD = 0.3
#: Characters hashed at once; longer texts are taken in overlapping blocks.
BLOCK_CHARS = 1 << 18

_WORD_CHARS = np.array([chr(c).isalnum() for c in range(0x3000)])


class SubwordModel(NamedTuple):
    weights: np.ndarray  # evidence for toxicity of each n-gram bucket
    bias: float


def _block_buckets(codes: np.ndarray) -> list[np.ndarray]:
    """Buckets of the n-grams that start in ``codes`` (0 separates words)."""
    found = []
    inside = codes != 0
    value = codes * np.uint32(0x9E3779B1)
    whole = np.ones(len(codes), dtype=bool)  # no separator strictly inside the n-gram
    for n in range(2, LONGEST + 1):
        value = (value[:-1] ^ (value[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1 :]
        if n > 2:
            whole = whole[:-1] & inside[n - 2 : -1]
        else:
            whole = whole[:-1]
        if n >= SHORTEST:
            mixed = (value[whole] ^ np.uint32(n)) * np.uint32(0xC2B2AE35)
            found.append(mixed >> np.uint32(32 - BUCKET_BITS))
    return found


def subword_buckets(text: str | None):
    """Yield arrays of n-gram buckets that together cover the whole text."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for start in range(0, len(codes), BLOCK_CHARS):
        block = codes[max(0, start - 1) : start + BLOCK_CHARS]
        known = _WORD_CHARS[np.minimum(block, len(_WORD_CHARS) - 1)] | (block >= len(_WORD_CHARS))
        padded = np.concatenate([[0], np.where(known, block, 0), [0]]).astype(np.uint32)
        if len(padded) >= LONGEST:
            yield from _block_buckets(padded)
        else:
            yield from _block_buckets(np.pad(padded, (0, LONGEST - len(padded))))


def toxicity_score(model: SubwordModel, text: str | None) -> float:
    """Probability that ``text`` is toxic; a text without words gets the bias alone."""
    total, n = 0.0, 0
    for buckets in subword_buckets(text):
        total += float(model.weights[buckets].sum(dtype=np.float64))
        n += len(buckets)
    return float(1.0 / (1.0 + np.exp(-np.clip(total / max(n, 1) + model.bias, -60, 60))))


def subword_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their share of its n-grams."""
    counts = np.zeros(1 << BUCKET_BITS)
    for buckets in subword_buckets(text):
        counts += np.bincount(buckets, minlength=len(counts))
    ids = np.flatnonzero(counts)
    return ids.astype(np.int32), (counts[ids] / max(counts.sum(), 1)).astype(np.float32)


def train_subword_model(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> SubwordModel:
    """Train embeddings and softmax together by stochastic gradient descent.

    N-grams count by their share of the text times their rarity among the
    training texts.  Without examples of both labels the model is flat: it
    scores every text near 1 when all examples are toxic, else near 0.
    """
    size = 1 << BUCKET_BITS
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(size, np.float32), 10.0 if labels.any() else -10.0)
    texts = np.zeros(size)
    for ids, _ in bags:
        texts[ids] += 1
    rarity = np.where(texts >= LEAST_TEXTS, 10 * np.log((len(bags) + 1) / (texts + 1)) + 1, 0)
    rng = np.random.default_rng(seed)
    embeddings = (rng.normal(0, 0.01, (DIMENSIONS, size)) * (texts >= LEAST_TEXTS)).astype(np.float32)
    output = rng.normal(0, 1, (2, DIMENSIONS)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(-(-UPDATES * BATCH // len(bags)))])
    for start in range(0, UPDATES * BATCH, BATCH):
        rows = order[start : start + BATCH]
        ids = np.concatenate([bags[r][0] for r in rows])
        amounts = np.concatenate([bags[r][1] for r in rows]) * rarity[ids]
        row_of = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
        mean = np.stack([np.bincount(row_of, amounts * e[ids], len(rows)) for e in embeddings], axis=1)
        logits = mean @ output.T + offset
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), labels[rows]] -= 1
        error /= len(rows)
        back = error @ output
        slope = np.stack([np.bincount(ids, amounts * back[row_of, d], size) for d in range(DIMENSIONS)])
        embeddings -= STEP * (slope + DECAY * embeddings)
        output -= STEP * (error.T @ mean + DECAY * output)
        offset -= STEP * error.sum(axis=0)
    toward = output[1] - output[0]
    return SubwordModel(((toward @ embeddings) * rarity).astype(np.float32), float(offset[1] - offset[0]))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", limit: int = TRAINING_LABELS
) -> SubwordModel:
    """Train on the documents of at most ``limit`` labels (``key``, ``toxic`` 0 or 1).

    Labels are taken in the order of a hash of their key.  Rows with a null
    key or label are left out; a key labelled both ways counts as toxic.  Bags
    are counted on the executors, so the driver never holds the texts.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(limit)
    )
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def process(columns):
        for k, value, toxic in zip(*columns, strict=True):
            ids, shares = subword_bag(value)
            yield str(k), toxic, ids.tobytes(), shares.tobytes()

    rows = map_rows(texts.select("_key", "_text", "_toxic"), process, "k string, toxic int, ids binary, shares binary").collect()
    rows.sort(key=lambda r: (r.k, r.ids, r.shares))
    bags = [(np.frombuffer(r.ids, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows]
    return train_subword_model(bags, np.array([r.toxic for r in rows], dtype=int))


def score_toxicity(docs: DataFrame, model: SubwordModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``score``, the probability of being toxic."""
    key_type = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def process(columns):
        for k, value in zip(*columns, strict=True):
            yield k, toxicity_score(shared.value, value)

    return map_rows(docs.select(key, text), process, f"`{key}` {key_type}, score double")


def drop_toxic(docs: DataFrame, model: SubwordModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text, lambda value: toxicity_score(shared.value, value) < threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learnt from ``labels``.

    A quarter of the documents (``held_out``) never lends its labels.  Returns
    doc_id, held_out, score and predicted (1 from a score of 0.3).
    """
    docs, labels = read_whole(spark, tables_dir, "documents"), read_whole(spark, tables_dir, "labels")
    model = fit_toxicity_model(docs, labels.where(crc_fold("doc_id", 4) != 2))
    held_out = F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
