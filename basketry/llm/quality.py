"""Text quality by a sparse ensemble of rules.

Small decision trees over text statistics propose rules: every path from a root is a
conjunction of conditions.  A logistic regression with a lasso penalty keeps the few rules
that matter and weighs them.  What remains is a short sum of conditions, which compiles
into one Spark column expression that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.linear import fit_lasso_logistic
from basketry.llm.spark_tools import join_checked, saved
from basketry.sources.tables import read_table

#: Most labelled rows to learn from; trees, their depth and candidate cuts per statistic.
TRAINING_ROWS, TREES, DEPTH, CUTS = 20_000, 24, 3, 24

STATISTICS = [
    "n_words", "word_bytes", "longest_word", "distinct_words", "repeated_next", "distinct_lines", "line_words",
    "letters", "capitals", "digits", "marks", "sentence_marks", "bars",
]

Condition = tuple[str, bool, float]  # statistic, above, bound


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS``; all 0 for a text that is null or has no words.

    Counts of words and lines come first, then shares of the text's bytes.
    """
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, lines = len(words), [line for line in data.split(b"\n") if line]
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = len(data)
    capitals, small, digits = count[65:91].sum(), count[97:123].sum() + count[128:].sum(), count[48:58].sum()
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    return [
        float(n), (size - count[32] - count[10]) / n, float(max(map(len, words))), len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), n / len(lines),
        (capitals + small) / size, capitals / size, digits / size, marks / size,
        (count[44] + count[46] + count[63]) / size, count[124] / size,
    ]


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *keep: str) -> DataFrame:
    """Per row of ``docs``: id, the ``keep`` columns and the text's statistics."""
    texts = docs.select(F.col(id_column).alias("id"), *keep, F.col(text_column).alias("text"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = pd.DataFrame([text_statistics(t) for t in frame["text"]], columns=STATISTICS, dtype=float)
            yield pd.concat([frame.drop(columns="text").reset_index(drop=True), values], axis=1)

    kinds = dict(texts.dtypes)
    schema = ", ".join([f"{c} {kinds[c]}" for c in ("id", *keep)] + [f"{c} double" for c in STATISTICS])
    return texts.mapInPandas(measure, schema).withColumnRenamed("id", id_column)


@dataclass
class RuleEnsemble:
    """Weighted rules: the log-odds of good text are the sum of the rules that hold."""

    rules: list[tuple[Condition, ...]]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """The probability of good text, over columns named as in ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            holds = F.lit(True)
            for name, above, bound in rule:
                holds = holds & (F.col(name) > bound if above else F.col(name) <= bound)
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Condition, ...], x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for name, above, bound in rule:
        value = x[:, STATISTICS.index(name)]
        out &= value > bound if above else value <= bound
    return out


def _grow(x: np.ndarray, y: np.ndarray, rows: np.ndarray, columns: np.ndarray, path: tuple[Condition, ...], found: dict) -> None:
    """Split ``rows`` where the label's variance falls most, and note every path."""
    if path:
        found[tuple(sorted(path))] = None
    if len(path) == DEPTH or len(rows) < 20 or np.ptp(y[rows]) == 0:
        return
    best = (1e-9, None)
    for column in columns:
        value = x[rows, column]
        cuts = np.unique(np.quantile(value, np.linspace(0, 1, CUTS + 2)[1:-1]))
        bins = np.searchsorted(cuts, value, "left")
        n = np.bincount(bins, minlength=len(cuts) + 1).cumsum()[:-1]
        good = np.bincount(bins, y[rows], len(cuts) + 1).cumsum()[:-1]
        rest, total = len(rows) - n, y[rows].sum()
        gain = np.where((n >= 5) & (rest >= 5), good**2 / np.maximum(n, 1) + (total - good) ** 2 / np.maximum(rest, 1) - total**2 / len(rows), 0)
        if gain.max(initial=0) > best[0]:
            best = (gain.max(), (column, float(cuts[gain.argmax()])))
    if best[1]:
        column, cut = best[1]
        above = x[rows, column] > cut
        for side in (False, True):
            _grow(x, y, rows[above == side], columns, (*path, (STATISTICS[column], side, cut)), found)


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 7) -> RuleEnsemble:
    """Rules and weights from statistics ``x`` (a column per statistic) and labels 0 or 1."""
    rng, found = np.random.default_rng(seed), {}
    for _ in range(TREES if len(x) else 0):
        rows = rng.integers(0, len(x), min(len(x), 4_000))
        _grow(x, y, rows, rng.choice(len(STATISTICS), 6, replace=False), (), found)
    held = np.array([_holds(rule, x) for rule in found], np.float32).reshape(len(found), len(x)).T
    weights, intercept = fit_lasso_logistic(held, y, 0.02 / np.sqrt(max(len(x), 1)))
    used = [(rule, float(w)) for rule, w in zip(found, weights) if w]
    return RuleEnsemble([r for r, _ in used], [w for _, w in used], intercept)


def train_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit on documents with a ``quality`` label (doc_id, quality), ``TRAINING_ROWS`` at most.

    Which rows are drawn depends on a hash of the id alone.  Without labels every score
    is close to 0.
    """
    drawn = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
    drawn = saved(drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(TRAINING_ROWS))
    rows = with_statistics(join_checked(docs.select("doc_id", "text"), drawn, "doc_id"), "doc_id", "text", "good").toPandas()
    rows = rows.sort_values(["doc_id", "good", *STATISTICS])
    return fit_rules(rows[STATISTICS].to_numpy(float), rows["good"].to_numpy(float))


def run_quality(spark, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    ensemble = train_quality(docs, labels.where(~held_out))
    scored = with_statistics(docs).withColumn("score", ensemble.score())
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
