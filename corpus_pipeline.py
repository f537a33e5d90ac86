"""Prepare a text corpus for language-model training, stage by stage.

``run`` applies the stages to the table ``documents``: keep texts whose language
is clear, drop toxic ones, keep one of each group of near-duplicates, replace
personal data by pseudonyms, and pack the rest into training sequences.  Each
stage reads the table that the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.bpe import tokenizer_definition
from lodestar.llm.language import drop_unclear_languages, fit_language_classifier
from lodestar.llm.neardup import keep_one_of_each_group, near_duplicate_groups
from lodestar.llm.packing import cut_documents, pack_pieces
from lodestar.llm.pii import pseudonymize
from lodestar.llm.rows import read_whole
from lodestar.llm.toxicity import drop_toxic, fit_toxicity_model
from lodestar.sources.storage import fresh_folder

#: Key of the pseudonyms.  Whoever runs this on real data passes one of their own.
PSEUDONYM_KEY = "example key; pass your own"


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go."""
    return drop_unclear_languages(docs, fit_language_classifier(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the table ``labels`` doesn't find toxic."""
    return drop_toxic(docs, fit_toxicity_model(docs, read_whole(spark, sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs, near_duplicate_groups(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and their new length."""
    clean = pseudonymize(docs, PSEUDONYM_KEY, changed="_changed")
    length = F.when(F.col("_changed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_pieces(cut_documents(docs, tokenizer_definition()))


STAGES = [
    ("language", clear_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_whole(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_folder(spark, f"stage{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
