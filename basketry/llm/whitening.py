"""Whitened embedding vectors: uncorrelated components of variance 1.

Many rows may hold the same vector.  Rows are grouped by vector first, so each distinct
vector is multiplied, weighted and whitened once, and its result then joins its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.spark_tools import saved
from basketry.llm.vectors import whole_vectors
from basketry.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000


def _weighted_products(distinct: DataFrame, columns: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over distinct vectors of weight * row * transposed row, where ``columns`` makes the rows.

    A task sends one number per pair of columns.
    """
    left, right = np.triu_indices(width)

    def multiply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            rows = columns(np.stack(frame["x"].to_numpy()))
            total += (rows * frame["weight"].to_numpy(float)[:, None]).T @ rows
        yield pd.DataFrame({"a": left, "b": right, "total": total[left, right]})

    parts = distinct.select("x", "weight").mapInPandas(multiply, "a int, b int, total double")
    out = np.zeros((width, width))
    for a, b, total in parts.groupBy("a", "b").agg(F.sum("total")).collect():
        out[a, b] = out[b, a] = total
    return out


def whiten(
    vectors: DataFrame, components: int = 16, by_count: bool = False, size: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Per usable row of ``vectors``: id, n, deviation, whitened, explained and identity_error.

    Entries count as ``floor(64 * entry) + 1,000,000``.  Vectors of another ``size``, or with
    null or non-finite entries, are left out.  Each distinct vector weighs 1 in the
    covariance, or with ``by_count`` as much as it has rows; ``n`` is the sum of weights.

    ``whitened`` and ``explained`` are arrays by falling eigenvalue: the vector's components
    and their shares of all variance.  Components without variance are left out, so arrays
    are shorter than ``components`` where the vectors span fewer dimensions, and empty where
    all are equal.  ``deviation`` is the sum of squares of n * x minus the sums of x, exact,
    and null where it exceeds 64 bits.  ``identity_error`` measures how far the covariance of
    the whitened vectors is from the identity.  A table without vectors gives no rows.
    """
    rows = whole_vectors(vectors, size, SCALE, OFFSET, id_column, vector_column)
    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("bigint")
    distinct = saved(rows.groupBy("x").agg(weight.alias("weight")))
    n, *sums = distinct.agg(F.sum("weight"), *[F.sum(F.col("x")[i] * F.col("weight")) for i in range(size)]).first()
    n, sums = n or 0, np.array([s or 0 for s in sums], np.int64)
    centred = lambda x: (n * x - sums) / max(n, 1)

    covariance = _weighted_products(distinct, centred, size) / max(n, 1)
    values, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > size * np.finfo(float).eps * values.max()]
    scaled = axes[:, order] / np.sqrt(values[order])
    explained = (values[order] / np.trace(covariance)).tolist() if order else []
    error = np.abs(_weighted_products(distinct, lambda x: centred(x) @ scaled, len(order)) / max(n, 1) - np.eye(len(order))).max(initial=0.0)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            away = n * np.stack(frame["x"].to_numpy()) - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pd.array((away**2).sum(axis=1), "Int64")
            deviation[~fits] = pd.NA
            yield pd.DataFrame({"x": frame["x"].to_numpy(), "deviation": deviation, "whitened": list(away / n @ scaled)})

    whitened = distinct.select("x").mapInPandas(project, "x array<bigint>, deviation bigint, whitened array<double>")
    return rows.join(whitened, "x").select(
        F.col("id").alias(id_column), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def run_whitening(spark, folder: str) -> DataFrame:
    """One row per usable embedding and component, up to 16 components."""
    found = whiten(read_table(spark, folder, "embeddings"))
    each = found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("k", "whitened"))
    return each.select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("k")].alias("explained"), "identity_error"
    )
