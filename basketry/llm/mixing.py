"""Mixing the sources of a corpus to target weights, in Spark SQL functions alone.

Every source is a line of words: its documents in a random order, one after another.  The
line is cut into blocks of about ``BLOCK_WORDS``, and a source's target is a quota of
blocks; a target above the source's size takes whole passes over the line and then part of
one.  Three steps make the output:

1. A splitting tree deals the quotas to output shards.  Its root holds all quotas.  Each
   node passes half of its blocks to one half of its shards, as if drawn blindly, so how many
   come from each source follows the multivariate hypergeometric distribution.  The leaves
   add up to the quotas exactly.
2. The blocks of a source are drawn in a permuted order.  The shards take the next ones in
   turn, so that none is drawn twice in a pass.
3. Within a shard, the blocks lie in a random order.

Only counts move through the tree and only ids and sizes through the shuffles.  All draws are
hashes of a seed, so a rerun gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.spark_tools import join_checked, saved
from basketry.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS, SHARD_WORDS = 1_000, 10_000_000
#: How often a mixture may repeat a source.
MOST_PASSES = 3
#: Parts in which a source's documents are ordered, so that no task orders a whole source.
PARTS = 4096
#: Permutes blocks: a prime above any source's number of blocks, and one more than twice a prime.
_PRIME = 2_147_483_579


def place_documents(docs: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Per row of ``docs``: id, source, its number from 0 by code point (null last), size in words, and start.

    ``start`` is the document's place on its source's line, in words.  Null and empty texts have
    size 0.  Rows with the same id and size are interchangeable.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id", "size")).withColumn("part", F.pmod("draw", F.lit(PARTS)))
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(earlier("draw", "id", "size").partitionBy("source", "part")), F.lit(0))
    rows = saved(rows.withColumn("before", before).drop("draw"))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("size"))
    parts = parts.withColumn("offset", F.coalesce(F.sum("size").over(earlier("part").partitionBy("source")), F.lit(0)))
    sources = rows.select("source").distinct()
    sources = sources.select(F.col("source").alias("name"), (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("number"))
    parts = parts.join(sources, F.col("name").eqNullSafe(F.col("source"))).select("name", F.col("part").alias("place"), "offset", "number")
    placed = rows.join(parts, F.col("name").eqNullSafe(F.col("source")) & (F.col("place") == F.col("part")))
    return saved(placed.select("id", "source", "number", "size", (F.col("before") + F.col("offset")).alias("start")))


def source_sizes(placed: DataFrame) -> DataFrame:
    """source, number and source_size: the words of all its documents (one row per source)."""
    return placed.groupBy("source", "number").agg(F.sum("size").alias("source_size"))


def source_targets(weighted: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """``weighted`` (source_size, number, weight, ...) with the words each source should give.

    The sources share the sum of all sizes by weight.  None gives more than ``most_passes``
    times its size; the others share the excess by weight.  So all that are not full stand
    at one level per weight, and that level is the highest that any number of full sources
    would leave to the rest.
    """
    limit = F.col("source_size") * float(most_passes)
    fullest_first = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "number")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(fullest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)).cast("double")
    level = F.try_divide(F.sum("source_size").over(everything) - full, sharing)
    levels = weighted.withColumn("level", level).withColumn("level", F.coalesce(F.max("level").over(everything), F.lit(0.0)))
    return levels.withColumn("target", F.least(limit, F.col("level") * F.col("weight"))).drop("level")


def _block_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Per source: its blocks and their size, how many are drawn (quota), words in the last one, and a shard's mean share."""
    n, words = F.greatest("source_size", F.lit(1)), F.round("target").cast("bigint")
    counted = targets.select("number", n.alias("n"), words.alias("words"), F.ceil(n / block_words).alias("blocks"))
    counted = counted.withColumn("block_size", F.ceil(F.col("n") / F.col("blocks"))).withColumn("rest", F.col("words") % F.col("n"))
    over = F.ceil(F.col("rest") / F.col("block_size"))
    quota = F.floor(F.col("words") / F.col("n")) * F.col("blocks") + over
    last = F.when(over > 0, F.col("rest") - (over - 1) * F.col("block_size")).otherwise(F.col("block_size"))
    cell = F.greatest(F.ceil(quota / shards), F.lit(1))
    return counted.select("number", "blocks", "block_size", quota.alias("quota"), last.alias("last_words"), cell.alias("cell_size"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items are marked, if ``marked`` of ``total`` are: the quantile at ``uniform``.

    Adds up the probabilities around the mean; those left out are below 1e-15.
    """
    whole, k, n = (c.cast("double") for c in (total, marked, drawn))
    mean = n * k / F.greatest(whole, F.lit(1.0))
    spread = 12 * F.sqrt(mean * (1 - k / F.greatest(whole, F.lit(1.0))) * (whole - n) / F.greatest(whole - 1, F.lit(1.0))) + 12
    lowest = F.greatest(F.lit(0.0), n + k - whole, F.floor(mean - spread)).cast("bigint")
    highest = F.least(n, k, F.ceil(mean + spread)).cast("bigint")
    following = lambda p, x: p * (k - x) * (n - x) / ((x + 1) * (whole - k - n + x + 1))
    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))
    add = lambda s, x: F.struct(following(s["p"], x).alias("p"), (s["sum"] + s["p"]).alias("sum"))

    def quantile(values: Column) -> Column:
        reached = uniform * F.aggregate(values, start, add)["sum"]
        count = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), F.lit(0).cast("bigint").alias("below"))
        step = lambda goal: lambda s, x: F.struct(
            following(s["p"], x).alias("p"), (s["sum"] + s["p"]).alias("sum"), (s["below"] + (s["sum"] + s["p"] < goal).cast("bigint")).alias("below")
        )
        below = _let(reached, lambda goal: F.aggregate(values, count, step(goal))["below"])
        return F.least(values[0] + below, F.element_at(values, -1))

    return _let(F.sequence(lowest, highest), quantile)


def deal_to_shards(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split the quotas (number, quota) among shards: rows of shard, number, first and n.

    Of source ``number``, the shard takes ``n`` of the drawn blocks, from the one at ``first`` on.
    All shards get the same number of blocks, but for one.  A node is a row with two numbers per source.
    """
    listed = F.array_sort(F.collect_list(F.struct("number", "quota")))
    nodes = quotas.agg(F.transform(listed, lambda s: s["quota"]).alias("quotas")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("shards"), F.transform("quotas", lambda q: F.lit(0).cast("bigint")).alias("first"), "quotas"
    )
    add = lambda a, b: a + b
    for level in range(max(shards - 1, 0).bit_length()):
        half = F.floor(F.col("shards") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("bigint"), add)
        room = F.floor(total * (half / F.col("shards"))).cast("bigint")
        uniform = lambda s: (F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "shard", F.size(s["taken"])), F.lit(2**40)) + 0.5) / 2.0**40
        start = F.struct(F.array().cast("array<bigint>").alias("taken"), total.alias("total"), room.alias("room"))
        draw = lambda s, q: _let(
            hypergeometric(s["total"], q, s["room"], uniform(s)),
            lambda x: F.struct(F.array_append(s["taken"], x).alias("taken"), (s["total"] - q).alias("total"), (s["room"] - x).alias("room")),
        )
        split = nodes.withColumn("half", half).withColumn("taken", F.aggregate("quotas", start, draw)["taken"])
        one = F.struct("shard", F.col("half").alias("shards"), "first", F.col("taken").alias("quotas"))
        other = F.struct(
            (F.col("shard") + F.col("half")).alias("shard"), (F.col("shards") - F.col("half")).alias("shards"),
            F.zip_with("first", "taken", add).alias("first"), F.zip_with("quotas", "taken", lambda a, b: a - b).alias("quotas"),
        )
        nodes = split.select(F.inline(F.array(one, other))).where("shards > 0")
        if level % 8 == 7:  # 256 times the nodes: share them out, and stop the plan from growing
            nodes = saved(nodes.repartition("shard"))
    each = nodes.select("shard", F.posexplode(F.arrays_zip("first", "quotas")).alias("number", "part"))
    return each.select("shard", "number", "part.first", F.col("part.quotas").alias("n")).where("n > 0")


def draw_mixture(placed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """The mixture: which words of which documents go to which shard, and where in it.

    One row per piece of a document: shard, place, number (of the source), start, id, pass,
    first_word and n_words.  Sort a shard by (place, start) to read it.  Documents are cut only where
    a block ends.
    """
    shards = max(1, round((targets.agg(F.sum("target")).first()[0] or 0) / shard_words))
    quotas = saved(_block_quotas(targets, block_words, shards))
    lines = join_checked(placed.where("size > 0").select("id", "number", "size", "start"), quotas, "number").where("quota > 0")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / F.col("block_size")), F.floor((end - 1) / F.col("block_size")))
    passes = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("quota") - 1) / F.col("blocks")))
    pieces = lines.withColumn("block", F.explode(blocks)).withColumn("pass", F.explode(passes))
    turned = F.pmod(F.xxhash64(F.lit(seed), "number", "pass"), F.col("blocks"))
    permuted = (F.col("block") * (F.lit(_PRIME) % F.col("blocks")) + turned) % F.col("blocks")
    pieces = pieces.withColumn("draw", F.col("pass") * F.col("blocks") + permuted).where("draw < quota")
    block_start = F.col("block") * F.col("block_size")
    block_end = block_start + F.when(F.col("draw") == F.col("quota") - 1, F.col("last_words")).otherwise(F.col("block_size"))
    first = F.greatest(block_start, F.col("start"))
    pieces = pieces.withColumn("first_word", first - F.col("start")).withColumn("n_words", F.least(block_end, end) - first)

    # A shard's blocks of a source are a range of its draws: both sides meet in cells of about that length.
    dealt = join_checked(deal_to_shards(quotas, shards, seed), quotas.select("number", "cell_size"), "number")
    cells = F.sequence(F.floor(F.col("first") / F.col("cell_size")), F.floor((F.col("first") + F.col("n") - 1) / F.col("cell_size")))
    dealt = saved(dealt.select("shard", "number", "first", "n", F.explode(cells).alias("cell")))
    pieces = pieces.where("n_words > 0").withColumn("cell", F.floor(F.col("draw") / F.col("cell_size")))
    found = join_checked(pieces, dealt, ["number", "cell"]).where("draw >= first and draw < first + n")
    return found.select("shard", F.xxhash64(F.lit(seed), "number", "draw").alias("place"), "number", "start", "id", "pass", "first_word", "n_words")


def words_of(text: str, first_word: str, n_words: str) -> Column:
    """The text of a piece, with the white space after its words; all pieces of a text join to the text."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    return F.array_join(F.slice(words, F.col(first_word).cast("int") + 1, F.col(n_words).cast("int")), "")


def write_shards(docs: DataFrame, mixture: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the mixture's texts to Parquet files in the order of shards, each shuffled within.

    Ids should be unique in ``docs``.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = mixture.join(texts, "id").withColumn("text", words_of("text", "first_word", "n_words"))
    ordered = pieces.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place", "start")
    ordered.select("shard", F.col("id").alias(id_column), "first_word", "n_words", "text").write.parquet(path)


def words_taken(placed: DataFrame, mixture: DataFrame) -> DataFrame:
    """``placed`` with the words that the mixture takes of each document, repeats counted."""
    taken = mixture.groupBy("number", F.col("start").alias("at")).agg(F.sum("n_words").alias("taken")).withColumnRenamed("number", "of")
    own = (F.col("of") == F.col("number")) & (F.col("at") == F.when(F.col("size") > 0, F.col("start")))
    return placed.join(taken, own, "left").drop("of", "at").withColumn("taken", F.coalesce("taken", F.lit(0)))


def run_mixture(spark, folder: str) -> DataFrame:
    """How many words of every document a mixture takes whose sources weigh 1, 2 and 3 in turn."""
    placed = place_documents(read_table(spark, folder, "documents"))
    weighted = source_sizes(placed).withColumn("weight", F.col("number") % 3 + 1)
    targets = saved(source_targets(weighted))
    taken = words_taken(placed, draw_mixture(placed, targets))
    found = join_checked(taken, targets.select("number", "source_size", "target"), "number")
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
