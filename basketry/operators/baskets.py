"""Items that the same owners have in common, exact for owners of any size.

Counting pairs within every owner's items takes the square of their number, which a
reseller or a shared address with 20,000 products makes hopeless.  Owners are therefore
split.  The pairs of ordinary owners are listed and counted.  Items of large owners are
grouped by which large owners have them: within a group, an item's best partners are the
same for all, so a few per group are enough, and no pair has to be listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import check_n, top_n_per_group

#: Owners with more items than this count as large.
LARGE_OWNER = 300

#: Holdings that one task scores together, and of these how many at a time.
BLOCK_HOLDINGS = 500_000
PIECE_HOLDINGS = 20_000


def numbered_items(owned: DataFrame, owner: str, item: str) -> tuple[DataFrame, DataFrame]:
    """(items, holdings): every item with a number in ascending order and its owners, and (owner, number) pairs.

    Numbers take the place of long names in all that follows, and compare as names do.
    """
    owned = owned.select(F.col(owner).alias("owner"), F.col(item).alias("item")).dropna()
    # Names alone are few, so numbering them first moves the long list of owners only once.
    names = owned.select("item").distinct().orderBy("item").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    holdings = owned.distinct().join(names, "item").select("owner", "number").checkpoint()
    owners = holdings.groupBy("number").agg(F.count(F.lit(1)).alias("owners"))
    return names.join(owners, "number").select("item", "owners", "number").checkpoint(), holdings


def _lists_of_owners(holdings: DataFrame, most: int) -> DataFrame:
    """(owner, numbers): every owner's items in ascending order, or the first ``most`` of them."""
    first = Window.partitionBy("owner").orderBy("number")
    first = holdings.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)
    return first.groupBy("owner").agg(F.sort_array(F.collect_list("number")).alias("numbers"))


def _pairs_of_small_owners(lists: DataFrame) -> DataFrame:
    """(a, b, common): each pair of items with a < b, and the number of owners that have both."""
    firsts = lists.select("numbers", F.posexplode("numbers").alias("at", "a")).where(F.col("at") < F.size("numbers") - 1)
    rest = F.slice("numbers", F.col("at") + 2, F.size("numbers"))
    return firsts.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))


def _best_of_pairs(pairs: DataFrame, n: int) -> DataFrame:
    """(a, b, common): each item's ``n`` best partners, for pairs that are listed in one order only."""
    both = F.array(F.struct("a", "b", "common"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "common"))
    return top_n_per_group(pairs.select(F.inline(both)), ["a"], "common", ["b"], n)


def _groups_of_large_owners(holdings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, shared): the group of every item that large owners have, and the owners that two groups share.

    Two items are in one group if the same large owners have them.  Two 64-bit sums of owner hashes tell
    groups apart, and the first item of a group stands for it, as a number is short.
    """
    digest = lambda seed: F.expr(f"bit_xor(xxhash64(owner, {seed}))")
    marked = holdings.groupBy("number").agg(digest(0).alias("x"), digest(1).alias("y"))
    groups = marked.groupBy("x", "y").agg(F.min("number").alias("group"))
    members = marked.join(groups, ["x", "y"]).select("number", "group").checkpoint()
    owners = holdings.join(members, "number").select("owner", "group").distinct()
    shared = owners.join(owners.withColumnRenamed("group", "other"), "owner").groupBy("group", "other")
    return members, shared.agg(F.count(F.lit(1)).alias("more")).checkpoint()


def partners_in_common(holdings: DataFrame, n: int, large_owner: int = LARGE_OWNER) -> DataFrame:
    """(a, b, common): each item's ``n`` others that most of its owners also have, for the holdings of ``numbered_items``."""
    check_n(n)
    # One item more than a small owner can have tells the large ones.
    lists = _lists_of_owners(holdings, large_owner + 1).checkpoint()
    large = lists.where(F.size("numbers") > large_owner).select("owner")
    pairs = _pairs_of_small_owners(lists.where(F.size("numbers") <= large_owner))
    if large.isEmpty():
        return _best_of_pairs(pairs, n)
    members, shared = _groups_of_large_owners(holdings.join(large, "owner", "left_semi").checkpoint())
    # Listed pairs lack the large owners that have both items.
    both = pairs.join(members.withColumnRenamed("number", "a"), "a", "left")
    both = both.join(members.select(F.col("number").alias("b"), F.col("group").alias("other")), "b", "left").join(shared, ["group", "other"], "left")
    listed = _best_of_pairs(both.select("a", "b", (F.col("common") + F.coalesce("more", F.lit(0))).alias("common")), n)
    # An item's best partners among the rest: of each group the first n + 1 (one may be the item
    # itself), and of all groups again n + 1.  Whatever comes later has n better ones before it.
    first = Window.partitionBy("group").orderBy("number")
    first = members.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n + 1)
    offers = shared.join(first.select(F.col("group").alias("other"), F.col("number").alias("b")), "other")
    offers = top_n_per_group(offers, ["group"], "more", ["b"], n + 1)
    rest = members.join(offers, "group").select(F.col("number").alias("a"), "b", F.col("more").alias("common")).where("a <> b")
    # A listed pair that is not among the n best can come back with a smaller count only, so it stays out.
    best = listed.union(rest).groupBy("a", "b").agg(F.max("common").alias("common"))
    return top_n_per_group(best, ["a"], "common", ["b"], n)


def most_in_common(owned: DataFrame, owner: str, item: str, n: int, large_owner: int = LARGE_OWNER) -> DataFrame:
    """Each item's ``n`` others that most of its owners also have: item, other, owners, share.

    ``owners`` have both items, and ``share`` is their part of all owners of ``item``.  Ties go to
    the other item that comes first in binary order.  Rows with a null owner or item are left
    out, and repeated rows change nothing.
    """
    items, holdings = numbered_items(owned, owner, item)
    best = partners_in_common(holdings, n, large_owner)
    named = best.join(items.select(F.col("number").alias("a"), F.col("item"), F.col("owners").alias("all_owners")), "a")
    named = named.join(items.select(F.col("number").alias("b"), F.col("item").alias("other")), "b")
    return named.select("item", "other", F.col("common").alias("owners"), (F.col("common") / F.col("all_owners")).alias("share"))


def _added_up(keys: np.ndarray, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, each with the sum of its votes."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(votes[order], first) if len(first) else votes


def _best_of_block(held: pa.Table, lists: pa.Table, n: int) -> pa.Table:
    """(owner, held, numbers) of every owner in ``held`` (owner, number), by the votes in ``lists`` (item, others, votes)."""
    owners = held["owner"].combine_chunks().dictionary_encode()
    owner, number = owners.indices.to_numpy(), held["number"].to_numpy()
    others = lists["others"].combine_chunks()
    lengths, votes = others.value_lengths().to_numpy(), lists["votes"].combine_chunks().flatten().to_numpy().astype("int64")
    others = others.flatten().to_numpy()
    names = np.unique(np.concatenate([number, others]))
    others, size = np.searchsorted(names, others), len(names)
    # Where the votes of an item begin, and how many there are.
    starts, counts = np.zeros(size, "int64"), np.zeros(size, "int64")
    voting = np.searchsorted(names, lists["item"].to_numpy())
    starts[voting], counts[voting] = np.cumsum(lengths) - lengths, lengths

    owned = np.sort(owner.astype("int64") * size + np.searchsorted(names, number))
    keys = sums = np.zeros(0, "int64")
    chosen, found = [], np.zeros(len(owners.dictionary), "int64")
    for at in range(0, len(owned), PIECE_HOLDINGS):
        piece = owned[at : at + PIECE_HOLDINGS]
        many = counts[piece % size]
        place = np.arange(many.sum()) + np.repeat(starts[piece % size] - np.cumsum(many) + many, many)
        more = np.repeat(piece // size * size, many) + others[place]
        keys, sums = _added_up(np.concatenate([keys, more]), np.concatenate([sums, votes[place]]))
        # The piece's last owner may go on in the next one.
        done = len(keys) if at + PIECE_HOLDINGS >= len(owned) else np.searchsorted(keys, piece[-1] // size * size)
        ready, score = keys[:done], sums[:done]
        new = owned[np.minimum(np.searchsorted(owned, ready), len(owned) - 1)] != ready
        ready, score = ready[new], score[new]
        ready = ready[np.lexsort((-score, ready // size))]
        whose = ready // size
        ready = ready[np.arange(len(ready)) - np.searchsorted(whose, whose) < n]
        chosen.append(names[ready % size])
        found += np.bincount(ready // size, minlength=len(found))
        keys, sums = keys[done:], sums[done:]
    ends = pa.array(np.concatenate([[0], np.cumsum(found)]), pa.int32())
    numbers = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(chosen), pa.int64()))
    return pa.table({"owner": owners.dictionary, "held": pa.array(np.bincount(owner), pa.int32()), "numbers": numbers})


def best_by_votes(holdings: DataFrame, votes: DataFrame, n: int) -> DataFrame:
    """(owner, held, numbers): for every owner up to ``n`` items they lack for which their items vote most, best first.

    ``holdings`` are those of ``numbered_items``, and ``votes`` has (number, other, votes), whole numbers.
    ``held`` counts the owner's items.  Ties go to the smaller number.  All votes of all owners are far
    more than the holdings, so they never leave a task: owners are dealt into blocks, and
    each block gets the votes of the items that occur in it.
    """
    check_n(n)
    blocks = 1 + holdings.count() // BLOCK_HOLDINGS
    held = holdings.withColumn("block", F.pmod(F.xxhash64("owner"), F.lit(blocks)))
    lists = votes.groupBy("number").agg(F.collect_list(F.struct("other", "votes")).alias("v"))
    lists = lists.select("number", F.col("v.other").alias("others"), F.col("v.votes").alias("votes"))
    lists = held.select("block", "number").distinct().join(lists, "number").select(F.col("block").alias("for"), F.col("number").alias("item"), "others", "votes")

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best_of_block(left, right, n)

    blocked = held.groupBy("block").cogroup(lists.groupBy("for"))
    return blocked.applyInArrow(best, "owner string, held int, numbers array<bigint>")
