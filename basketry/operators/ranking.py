"""Top-N operators: global, per group, strict cut, with ties, and merging.

Ties are broken by the key columns ascending in binary (code point) order, so
every result is deterministic.

Plans stay bounded under skew:

* ``top_n`` is ``orderBy`` next to ``limit``, planned as
  ``TakeOrderedAndProject``: each partition keeps N rows, one task merges them.
* ``top_n_per_group`` filters ``row_number() <= N`` with a literal N.  Spark
  then plans ``WindowGroupLimit`` on both sides of the shuffle, so even a group
  holding a third of all rows sends at most N rows per map partition.
* ``top_n_with_ties`` never ranks the whole table in one task: the cut value
  comes from a top-N, and ranks from at most N distinct measure values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_n(n: int) -> int:
    """Validate a result size: an integer of at least 1."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"N must be an integer >= 1, got {n!r}")
    return n


def _order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def top_n(df: DataFrame, measure: str, keys: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the largest ``measure``; ties by ``keys`` ascending."""
    check_n(n)
    return df.orderBy(*_order(measure, keys)).limit(n)


def rank_within(
    df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str], out: str = "row_number"
) -> DataFrame:
    """Number rows 1, 2, ... within each group by descending ``measure`` (distinct numbers)."""
    w = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return df.withColumn(out, F.row_number().over(w))


def rank_large_groups(
    df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str], out: str = "row_number"
) -> DataFrame:
    """The numbers of ``rank_within`` for groups (without nulls) that are too large for one task.

    Rows are dealt into ranges in ranking order.  A row's number is its place within its
    range, on top of its group's rows in earlier ranges.
    """
    order = [F.col(g).asc() for g in group] + _order(measure, keys)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = rank_within(ranges, [*group, "_range"], measure, keys, out).join(starts, [*group, "_range"])
    return placed.withColumn(out, (F.col(out) + F.col("_before")).cast("int")).select(*df.columns, out)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    keys: Sequence[str],
    n: int,
    rank_column: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Each group's ``n`` largest rows (``n - 1`` when ``strict``), flat.

    With ``rank_column`` the row number is kept under that name.
    """
    check_n(n)
    name = rank_column or "_rank"
    ranked = rank_within(df, group, measure, keys, out=name)
    kept = ranked.where(F.col(name) < F.lit(n)) if strict else ranked.where(F.col(name) <= F.lit(n))
    return kept if rank_column else kept.drop(name)


def merge_top_n(
    parts: Sequence[DataFrame], group: Sequence[str], measure: str, keys: Sequence[str], n: int
) -> DataFrame:
    """Merge partial top-N tables into the top-N of the whole.

    Scores are not added: every item must be fully counted in one input.
    """
    check_n(n)
    if not parts:
        raise ValueError("nothing to merge")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return top_n_per_group(union, group, measure, keys, n)


def top_n_with_ties(df: DataFrame, measure: str, n: int, rank_column: str = "rank") -> DataFrame:
    """Rows whose ``measure`` is at least the N-th largest, with a competition rank.

    More than N rows appear when there are ties at the cut.  ``rank`` is 1 plus
    the number of rows with a strictly larger measure.
    """
    check_n(n)
    m = F.col(measure)
    cut = df.orderBy(m.desc_nulls_last()).limit(n).select(F.min(measure)).scalar()
    kept = df.where(m >= cut)
    # At most N distinct values reach the cut, so ranking them is bounded.
    values = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("_rows"))
    ahead = F.sum("_rows").over(Window.orderBy(m.desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.select(m, (F.coalesce(ahead, F.lit(0)) + F.lit(1)).cast("int").alias(rank_column))
    return kept.join(F.broadcast(ranks), measure)


def order_statistics(df: DataFrame, column: str, places: list[int]) -> list:
    """The values of ``column`` at the given places (from 1) of its ascending order.

    Values are counted, then dealt into ranges; running counts inside each range, on top of
    what lies in lower ranges, tell where each place falls.  No task sees all values.
    """
    if not places:
        return []
    counted = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = {r["part"]: r["n"] for r in ranges.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    below, lower = 0, []
    for part in sorted(totals):
        # Keep only the ranges in which a place falls.
        inside = [p - below for p in places if below < p <= below + totals[part]]
        lower += [(part, p, p + below) for p in inside]
        below += totals[part]
    running = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    placed = ranges.where(F.col("part").isin([part for part, _, _ in lower])).withColumn("upto", running)
    wanted = df.sparkSession.createDataFrame(lower, "part int, at bigint, place bigint")
    hits = placed.join(F.broadcast(wanted), "part").where("at > upto - n and at <= upto").select("place", "v")
    found = {r["place"]: r["v"] for r in hits.collect()}
    return [found[p] for p in places]


def group_medians(df: DataFrame, group: str, column: str, out: str) -> DataFrame:
    """(group, out): the exact lower median of each group's non-null values.

    Of ``m`` values in ascending order it is the one at place ``floor((m + 1) / 2)``.  Values are
    counted, then dealt into ranges of group and value, so a large group fills several ranges.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(group).alias("g"), F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranges.groupBy("g", "part").agg(F.sum("n").alias("here"))
    upto = F.sum("here").over(Window.partitionBy("g").orderBy("part"))
    place = F.floor((F.sum("here").over(Window.partitionBy("g")) + 1) / 2)
    parts = parts.select("g", "part", (upto - F.col("here")).alias("below"), upto.alias("upto"), place.alias("place"))
    parts = parts.where("place > below and place <= upto")
    running = F.col("below") + F.sum("n").over(Window.partitionBy("g", "part").orderBy("v"))
    placed = ranges.join(parts, ["g", "part"]).withColumn("running", running)
    return placed.where("place > running - n and place <= running").select(F.col("g").alias(group), F.col("v").alias(out))
