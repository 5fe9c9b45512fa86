"""Embedding vectors as whole numbers, so that sums and comparisons over them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, size: int, scale: int, offset: int, id_column: str, vector_column: str) -> DataFrame:
    """(id, x) per usable row, where x holds ``floor(scale * entry) + offset`` of every entry.

    Usable vectors have ``size`` entries, none of them null, NaN or infinite.
    """
    entries = F.col(vector_column)
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entries, lambda c: F.floor(c.cast("double") * scale) + offset)
    return vectors.where((F.size(entries) == size) & finite).select(F.col(id_column).alias("id"), x.alias("x"))
