"""Heavy hitters: approximate frequent keys from mergeable Misra-Gries summaries.

Each partition streams its Arrow batches through a summary of at most
``k = ceil(1/e)`` counters per group (plus its ``keep`` largest), then the
per-partition summaries are merged by an ordinary Spark ``groupBy``-sum.  An
estimate undercounts its key by at most ``e`` times its group's row count, and
memory per task is bounded by the counters, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_KEEP = 10
DEFAULT_EPSILON = 0.001


def _summaries(keys: list[str], k: int, keep: int) -> callable:
    """A ``mapInPandas`` function emitting one Misra-Gries summary per partition.

    Besides the positive counters, each summary keeps its ``keep`` largest
    counters (per group), clipped at 0, so a group with at least ``keep`` keys
    always offers that many candidates; a clipped counter still undercounts by
    no more than the summary's total decrement.  Everything the task needs is
    defined inside, so it ships to executors by value.
    """
    by_group = len(keys) > 1

    def prune(counts: pd.Series) -> pd.Series:
        # Misra-Gries reduction: subtract the (k+1)-th largest count (per group
        # for grouped keys) and keep the positive counters and the top ``keep``.
        ordered = counts.sort_values(ascending=False, kind="stable")
        if by_group:
            position = ordered.groupby(level=0, sort=False).cumcount()
            if int(position.max()) < k:
                return counts
            # The (k+1)-th largest count of each group that has that many.
            kth_by_group = ordered[position.to_numpy() == k].groupby(level=0, sort=False).first()
            kth = pd.Series(counts.index.get_level_values(0), index=counts.index).map(kth_by_group).fillna(0)
            top = ordered.index[position.to_numpy() < keep]
        else:
            if len(counts) <= k:
                return counts
            kth = ordered.iloc[k]
            top = ordered.index[:keep]
        out = (counts - kth).clip(lower=0)
        return out[(out > 0) | out.index.isin(top)]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc, room = pd.Series(dtype="int64"), 2 * k
        for batch in batches:
            counts = batch.groupby(keys, sort=False, dropna=False).size()
            acc = counts if acc.empty else acc.add(counts, fill_value=0).astype("int64")
            if len(acc) > room:  # pruning sorts all counters, so they first double
                acc = prune(acc)
                room = max(2 * k, 2 * len(acc))
        if not acc.empty:
            out = prune(acc).rename("count").reset_index()
            out.columns = [*keys, "count"]
            yield out

    return summarise


def heavy_hitters(df: DataFrame, keys: list[str], epsilon: float = DEFAULT_EPSILON, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Approximate counts of the frequent values of ``keys`` (last key counted within the others).

    Returns ``*keys, count``: merged Misra-Gries estimates, each within
    ``epsilon`` times its group's row count below the true count.
    """
    if not 0 < epsilon < 1:
        raise ValueError("epsilon must be in (0, 1)")
    k = math.ceil(1 / epsilon)
    schema = ", ".join(f"`{c}` string" for c in keys) + ", `count` bigint"
    summaries = df.select(*keys).mapInPandas(_summaries(keys, k, keep), schema)
    return summaries.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))
