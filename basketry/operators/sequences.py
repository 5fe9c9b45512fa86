"""The orders of items that most owners go through, grown one item at a time.

An owner follows a sequence if their events have its items in this order, each strictly later
than the one before.  What matters of an owner and a sequence is only the earliest time at which
they can have completed it: the next item counts if it comes after that.

Most sequences are followed by few, and there are far too many to count all.  A quick first pass
extends only the best sequences of each length.  The last of what it finds is a bar: a sequence
that more owners follow than that has only beginnings that clear the bar as well, so the second
pass drops all others and still finds the best sequences exactly.

An ordinary owner's events are kept together in one row, so that their sequences are grown and counted
in place and only counts are shuffled.  Owners with very many events would fill a task; theirs are joined day by day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketry.functions.time import utc_day
from basketry.operators.ranking import check_n, top_n

#: Owners with more events than this count as large.
LARGE_OWNER = 3000


def _extended(events: DataFrame, days: DataFrame, found: DataFrame) -> DataFrame:
    """(owner, sequence, end) of every sequence in ``found`` with one more item that its owner went on to.

    The next event of an item lies on the day of ``end``, or is the item's first of a later day.  An
    owner with a large part of all events thus adds no more than their days to any one task.
    """
    ends = found.select("owner", "end", utc_day("end").alias("day")).distinct()
    same_day = events.join(ends, ["owner", "day"]).where("time > end")
    later = days.join(ends.groupBy("owner").agg(F.collect_list("end").alias("ends")), "owner")
    later = later.withColumn("end", F.array_max(F.filter("ends", lambda end: end < F.col("time")))).where("end is not null")
    # Of the events between two ends only an item's first can be the next one.
    columns = ["owner", "item", "end", "time"]
    nexts = same_day.select(columns).union(later.select(columns)).groupBy("owner", "item", "end").agg(F.min("time").alias("time"))
    nexts = nexts.groupBy("owner", "item").agg(F.collect_list("time").alias("times"))
    end = F.array_min(F.filter("times", lambda time: time > F.col("end")))
    longer = found.join(nexts, "owner").select("owner", F.concat("sequence", F.array("item")).alias("sequence"), end.alias("end"))
    return longer.where("end is not null").checkpoint()


def _followers(found: DataFrame) -> DataFrame:
    return found.groupBy("sequence").agg(F.count(F.lit(1)).alias("owners"))


def _clears(bar: Row | None, length: int) -> Column:
    """Whether a sequence of ``length`` items can begin one that is no worse than ``bar``."""
    if bar is None:
        return F.lit(True)
    beginning = F.array(*[F.lit(item) for item in bar["sequence"][:length]])
    tie = (F.col("owners") == bar["owners"]) & (F.col("sequence") <= beginning)
    return (F.col("owners") > bar["owners"]) | tie


def _timelines(events: DataFrame) -> DataFrame:
    """(events): one row per owner, each event with its item, its time and the time of the item's event before."""
    listed = events.groupBy("owner").agg(F.array_sort(F.collect_set(F.struct("item", "time"))).alias("events"))

    def with_before(event: Column, at: Column) -> Column:
        last = F.get("events", at - 1)
        return F.struct(event["item"].alias("item"), event["time"].alias("time"), F.when(last["item"] == event["item"], last["time"]).alias("before"))

    return listed.select(F.transform("events", with_before).alias("events"))


def _grown(timelines: DataFrame, beginnings: list[DataFrame | None]) -> DataFrame:
    """(sequence) of every owner's sequences that are one item longer than the last of ``beginnings``.

    These hold the sequences of 1, 2, ... items worth going on with; None stands for all.
    """
    event = F.col("event")
    found = timelines.select("events", F.explode("events").alias("event")).where("event.before is null")
    found = found.select("events", F.array(event["item"]).alias("sequence"), event["time"].alias("end"))
    for useful in beginnings:
        if useful is not None:
            found = found.join(F.broadcast(useful.select("sequence")), "sequence", "left_semi")
        # The first event of an item after ``end`` is the one whose predecessor isn't after it.
        found = found.select("events", "sequence", "end", F.explode("events").alias("event"))
        found = found.where("event.time > end and (event.before is null or event.before <= end)")
        found = found.select("events", F.concat("sequence", F.array(event["item"])).alias("sequence"), event["time"].alias("end"))
    return found.select("sequence")


def frequent_sequences(events: DataFrame, owner: str, item: str, time: str, n: int, longest: int = 4, large_owner: int = LARGE_OWNER) -> DataFrame:
    """The ``n`` sequences of each length from 2 to ``longest`` that most owners follow: length, rank, sequence, owners.

    Ties go to the sequence that comes first, item by item in binary order.  An item may recur.  Rows
    with a null are left out, and repeated rows change nothing.
    """
    check_n(n)
    events = events.select(F.col(owner).alias("owner"), F.col(item).alias("item"), F.col(time).alias("time")).dropna()
    large = events.groupBy("owner").count().where(F.col("count") > large_owner).select("owner").checkpoint()
    timelines = _timelines(events.join(large, "owner", "left_anti")).checkpoint()
    some_large = not large.isEmpty()
    if some_large:
        busy = events.join(large, "owner", "left_semi").withColumn("day", utc_day("time")).checkpoint()
        days = busy.groupBy("owner", "item", "day").agg(F.min("time").alias("time")).checkpoint()
        single = days.groupBy("owner", F.array("item").alias("sequence")).agg(F.min("time").alias("end")).checkpoint()

    def followers(beginnings: list[DataFrame | None], found: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
        """(sequence, owners) of sequences that go on from the last of ``beginnings``, and the large owners' own."""
        sequences = _grown(timelines, beginnings)
        if some_large:
            if beginnings:
                useful = beginnings[-1]
                found = _extended(busy, days, found if useful is None else found.join(F.broadcast(useful), "sequence", "left_semi"))
            sequences = sequences.union(found.select("sequence"))
        return _followers(sequences).checkpoint(), found

    singles, first = followers([], single if some_large else None)
    bars, beginnings, counted, found = {}, [], singles, first
    for length in range(2, longest + 1):
        beginnings.append(top_n(counted, "owners", ["sequence"], n).select("sequence").checkpoint())
        counted, found = followers(beginnings, found)
        reached = top_n(counted, "owners", ["sequence"], n).collect()
        bars[length] = reached[-1] if len(reached) == n else None

    results, beginnings, counted, found = [], [], singles, first
    for length in range(2, longest + 1):
        later = [bars[k] for k in range(length, longest + 1)]
        useful = None if None in later else counted.where(reduce(Column.__or__, (_clears(bar, length - 1) for bar in later)))
        beginnings.append(useful if useful is None else useful.select("sequence"))
        counted, found = followers(beginnings, found)
        results += top_n(counted, "owners", ["sequence"], n).collect()
    ranked = [(len(r["sequence"]), r["sequence"], r["owners"]) for r in results]
    ranked = [(length, 1 + k - next(i for i, r in enumerate(ranked) if r[0] == length), *rest) for k, (length, *rest) in enumerate(ranked)]
    return events.sparkSession.createDataFrame(ranked, "length int, rank int, sequence array<string>, owners bigint")
