"""From raw documents to token ids: the stages of a training corpus.

Toxic documents and those without a recognisable language are dropped, one document of each
near-duplicate group stays, documents with benchmark passages go, and what is left is
encoded.  Each stage takes (spark, docs, folder of tables) and returns the rows it keeps with
their columns unchanged; the last returns ids instead of texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontamination, language, mixture_report, near_duplicates, pieces, token_counts, toxicity
from basketry.session import checkpoint_root
from basketry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier chain, learned from the labelled ones, accepts."""
    return toxicity.without_toxic(docs, toxicity.learn_from_labels(docs, read_table(spark, folder, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language compression tells clearly."""
    return language.with_known_language(docs, language.language_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no ten consecutive words of a benchmark item occur."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids, exact and n_tokens of every document."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next one reads it.

    The stored tables lie under the session's checkpoint folder and stay there.
    """
    docs = read_table(spark, sf_dir, "documents")
    base = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs


def report_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the stages leave of every source and language, in documents, characters and tokens."""
    return mixture_report.corpus_mixture(read_table(spark, sf_dir, "documents"), run(spark, sf_dir), token_counts.default_ranks())
