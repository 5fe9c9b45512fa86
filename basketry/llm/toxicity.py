"""Toxicity by a classifier chain: linear models over word features, one category after another.

Each model also sees the probabilities of the categories before it.  During training
those come from models that have not seen the row (out-of-fold), so that a later model
does not learn to trust an earlier one more than it deserves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.linear import fit_lasso_logistic, logistic
from basketry.llm.spark_tools import join_checked, keep_texts, saved, small_batches
from basketry.sources.tables import read_table

#: Most labelled rows to learn from, and most features: words, and beginnings of words
#: with a hyphen, which also catch inflected forms that training has not seen.
TRAINING_ROWS, FEATURES = 20_000, 240
BEGINNINGS = (4, 5)
FOLDS, THRESHOLD = 3, 0.5

_WORD = re.compile(r"[^\W\d_]+")

# Kinds of abuse, for labels that only say whether a text is toxic: a toxic text that
# holds one of these words is an example of the kind.
KINDS = {
    "insult": ("clown", "coward", "fool", "idiot", "jerk", "loser", "moron"),
    "contempt": ("disgusting", "garbage", "pathetic", "scum", "stupid", "trash", "worthless"),
}


def _features(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:size] + "-" for w in words if len(w) > size} for size in BEGINNINGS))


@dataclass
class ToxicityChain:
    """Weights per category, in chain order: words first, then earlier categories."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]
    intercepts: list[float]

    def probabilities(self, text: str | None) -> list[float]:
        """One probability per category; a text without known words gets the base rates."""
        present = [self.words[w] for w in self.words.keys() & _features(text)]
        found: list[float] = []
        for weights, intercept in zip(self.weights, self.intercepts):
            total = intercept + weights[present].sum() + float(np.dot(weights[len(self.words) :], found))
            found.append(float(logistic(total)))
        return found


def with_kinds(labelled: DataFrame) -> DataFrame:
    """``labelled`` (text, toxic) with a 0/1 column for each of ``KINDS``."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    return labelled.withColumns(
        {kind: ((F.col("toxic") == 1) & F.arrays_overlap(words, F.array(*map(F.lit, names)))).cast("int") for kind, names in KINDS.items()}
    )


def train_chain(labelled: DataFrame, categories: list[str]) -> ToxicityChain:
    """Fit the chain on rows of text and a 0/1 column per category (null: unknown, left out).

    ``labelled`` should hold about ``TRAINING_ROWS`` rows at most, as their features are
    gathered for the fit.  Features are those whose presence differs most, in standard errors,
    between a category and the rest.
    """
    columns = [F.col(c).cast("int").alias(f"c{k}") for k, c in enumerate(categories)]
    rows = labelled.select("text", *columns).dropna().withColumn("row", F.xxhash64("text"))

    def distinct_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):  # features take far more room than text
                part = frame.iloc[at : at + 200]
                yield part.drop(columns="text").assign(words=[sorted(_features(t)) for t in part["text"]])

    names = [f"c{k}" for k in range(len(categories))]
    schema = ", ".join(f"{c} int" for c in names) + ", row bigint, words array<string>"
    small_batches(labelled.sparkSession)
    rows = saved(rows.mapInPandas(distinct_words, schema))
    gathered = rows.orderBy("row", *names).select("row", *names).collect()
    labels = np.array([values for _, *values in gathered], float).reshape(-1, len(categories))
    n, positive = len(labels), labels.sum(axis=0)
    counts = rows.select(F.explode("words").alias("word"), *names).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names]
    )
    strength = [
        F.abs(F.col(c) - F.col("n") * float(p / max(n, 1))) / F.sqrt(F.col("n") * float(max(p / max(n, 1) * (1 - p / max(n, 1)), 1e-6)))
        for c, p in zip(names, positive)
    ]
    best = counts.where("n >= 5").orderBy((F.greatest(*strength) if len(strength) > 1 else strength[0]).desc(), "word")
    words = {r["word"]: k for k, r in enumerate(best.limit(FEATURES).select("word").collect())}
    known = rows.select(*names, "row", F.array_intersect("words", F.array(*map(F.lit, words)) if words else "words").alias("words"))
    x = np.zeros((n, len(words) + len(categories)), np.float32)
    for k, row in enumerate(known.orderBy("row", *names).select("words").toLocalIterator()):
        x[k, [words[w] for w in row["words"] if w in words]] = 1
    fold = np.array([row for row, *_ in gathered], np.int64) % FOLDS  # by text, so that no model has seen a copy
    weights, intercepts = [], []
    penalty = 0.02 / np.sqrt(max(n, 1))  # what chance alone can explain shrinks with the rows
    for k in range(len(categories)):
        own, y = x[:, : len(words) + k], labels[:, k]
        fitted = fit_lasso_logistic(own, y, penalty)
        weights.append(fitted[0])
        intercepts.append(fitted[1])
        for f in range(FOLDS):
            part = fit_lasso_logistic(own[fold != f], y[fold != f], penalty)
            x[fold == f, len(words) + k] = logistic(own[fold == f] @ part[0] + part[1])
    return ToxicityChain(list(categories), words, weights, intercepts)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, a probability per category and ``rejected``.

    The last category decides: ``rejected`` when it reaches ``THRESHOLD``.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([chain.probabilities(t) for t in frame["text"]], columns=chain.categories, dtype=float)
            found.insert(0, "id", frame["id"].to_numpy())
            yield found

    schema = f"id {dict(texts.dtypes)['id']}, " + ", ".join(f"{c} double" for c in chain.categories)
    scored = texts.mapInPandas(score, schema).withColumnRenamed("id", id_column)
    return scored.withColumn("rejected", F.col(chain.categories[-1]) >= THRESHOLD)


def without_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``docs`` without the rows that the chain rejects, columns unchanged."""
    return keep_texts(docs, "text", lambda texts: [chain.probabilities(t)[-1] < THRESHOLD for t in texts])


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain of ``KINDS`` and then toxicity, from labels (doc_id, toxic).

    Learns from ``TRAINING_ROWS`` labels at most, the first by a hash of the id.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    drawn = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS))
    return train_chain(with_kinds(join_checked(docs.select("doc_id", "text"), drawn, "doc_id")), [*KINDS, "toxic"])


def run_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity probabilities of every document and whether it is rejected."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, learn_from_labels(docs, read_table(spark, folder, "labels")))
