"""Clusters of embedding vectors around centroids (k-means), in whole numbers.

The nearest centroid of a vector is found by a tournament.  Between any two centroids lies
a plane of equal distance, and the sign of a linear function tells on which side a vector
is.  The planes' normals and thresholds are worked out once per round.  A vector then meets
the centroids in turn, keeps the winner each time, and after k - 1 sign tests has its
nearest one.  On the plane itself (0) the smaller number wins.  The distance is computed
only once, to the winner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.spark_tools import saved
from basketry.llm.vectors import whole_vectors
from basketry.sources.tables import read_table

#: Whole entries up to this size keep every product and sum below within 64 bits.
_LARGEST = 2**26


class Tournament:
    """Planes between all pairs of ``centroids`` (k rows of whole numbers): k * k * size numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = centroids[None, :, :] - centroids[:, None, :]
        squares = (centroids**2).sum(axis=1)
        self.thresholds = squares[None, :] - squares[:, None]

    def winners(self, x: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of every row of ``x``."""
        best = np.zeros(len(x), np.int64)
        for other in range(1, len(self.centroids)):
            side = 2 * np.einsum("ij,ij->i", x, self.normals[best, other]) - self.thresholds[best, other]
            best[side > 0] = other
        return best

    def distances(self, x: np.ndarray, winners: np.ndarray) -> np.ndarray:
        """Squared distances of the rows of ``x`` to their winners."""
        return ((x - self.centroids[winners]) ** 2).sum(axis=1)


def _matrix(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.int64)
    if max(x.max(), -x.min()) > _LARGEST:
        raise ValueError(f"a scaled vector entry exceeds {_LARGEST}, so its squared distance may not fit 64 bits")
    return x


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ``seed:id`` have the smallest SHA-256, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([r["x"] for r in rows.orderBy(draw.asc_nulls_last(), "x").limit(k).select("x").collect()], np.int64)


def moved_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of its vectors' mean; those without vectors stay.

    A task sends one row per cluster, however many vectors it holds.
    """

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = Tournament(centroids)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for frame in frames:
            x = _matrix(frame["x"])
            winners = planes.winners(x)
            np.add.at(sums, winners, x)
            counts += np.bincount(winners, minlength=len(counts))
        some = np.flatnonzero(counts)
        if len(some):
            yield pd.DataFrame({"cluster": some, "n": counts[some], "sums": list(sums[some])})

    parts = rows.select("x").mapInPandas(add_up, "cluster int, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for cluster, n, *sums in totals.collect():
        moved[cluster] = [total // n for total in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Per usable row of ``vectors``: id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Vectors of another ``size``, or with null or non-finite entries, are left out.  Entries
    count as ``floor(scale * entry)``.  Distances are squared, and an inertia is their sum,
    over a cluster or over all.  Repeated rows each count.  Fewer than ``k`` vectors make as
    many clusters, and a table without vectors gives no rows.  Each task holds k * k * size
    numbers, so ``k`` should stay within some hundreds.
    """
    rows = whole_vectors(vectors, size, scale, 0, id_column, vector_column)
    centroids = first_centroids(rows, k, seed).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(rows, centroids)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = Tournament(centroids)
        for frame in frames:
            x = _matrix(frame["x"])
            winners = planes.winners(x)
            yield pd.DataFrame({"id": frame["id"].to_numpy(), "cluster": winners, "distance": planes.distances(x, winners)})

    assigned = saved(rows.mapInPandas(assign, f"id {dict(rows.dtypes)['id']}, cluster int, distance bigint"))
    inertias = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    found = [(c, total, sum(inertias.values()), digests[c]) for c, total in inertias.items()]
    clusters = vectors.sparkSession.createDataFrame(found, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_clusters(spark, folder: str) -> DataFrame:
    """The cluster of every usable embedding among 40."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
