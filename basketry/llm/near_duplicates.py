"""Near-duplicate documents: SetSketch registers, banded, estimated, then verified.

Every text becomes a set of word shingles, and every set a row of SetSketch
registers: truncated minima on an exponential scale, which merge by maximum and
agree between two sets about as often as the sets overlap.  Documents that share
a band of registers form candidate groups.  Within a group, a maximum-likelihood
estimate from both rows of registers picks the pairs to verify on the full sets.

No group is ever expanded into all its pairs.  Texts with equal sets are one node,
compared documents that are already connected are skipped, and a group too heavy
for one task is cut into blocks: each block is linked by itself, one well-connected
document of every block then queries the other blocks, and last the documents that
are still outside the group's main component query all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.shingles import mix, shingle_sets
from basketry.llm.spark_tools import components, give_back_memory, join_checked, saved, small_batches
from basketry.sources.tables import read_table

#: Bands and registers in each: at a similarity of 0.8 a pair misses all bands
#: once in 80,000 times; at 0.1 a pair shares one about as rarely.
BANDS, WIDTH = 48, 7
SCALE_BASE, RATE, TOP = 1.02, 20.0, 1200
#: Most characters of text that one task holds of a group at once.
BLOCK_CHARS = 6_000_000

_M = BANDS * WIDTH
_RNG = np.random.default_rng(20_240_229)
_FACTORS = _RNG.integers(0, 1 << 32, _M, np.uint32) | np.uint32(1)
_OFFSETS = _RNG.integers(0, 1 << 32, _M, np.uint32)
_BAND_MIX = _RNG.integers(0, 1 << 63, (BANDS, WIDTH), np.uint64) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set; the sketch of a union is the maximum of two."""
    if not len(shingles):
        return np.zeros(_M, np.uint16)
    low = np.full(_M, 0xFFFFFFFF, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 256):
        values = keys[at : at + 256, None] * _FACTORS
        values += _OFFSETS
        np.minimum(low, values.min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE_BASE)), 0, TOP).astype(np.uint16)


def band_keys(row: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    parts = (row.reshape(BANDS, WIDTH).astype(np.uint64) + np.uint64(1)) * _BAND_MIX
    return mix(parts.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def likely(one: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity to ``one`` reaches ``similarity``.

    The likelihood counts registers above, below and equal, given both set sizes.  It
    is concave in the similarity, so its slope at the bound tells where the peak lies.
    """
    above, below = (one > others).sum(axis=1), (one < others).sum(axis=1)
    u, v = n / (n + sizes), sizes / (n + sizes)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)

    def log_likelihood(j):
        p, q = chance(u - v * j), chance(v - u * j)
        return above * np.log(p) + below * np.log(q) + (_M - above - below) * np.log(np.clip(1 - p - q, 1e-9, 1))

    return log_likelihood(similarity + 0.005) >= log_likelihood(similarity - 0.005)


def _digest(shingles: np.ndarray) -> int | None:
    """64 bits that name a set, which Spark groups and compares without sorting.

    Among a billion different sets, two share a name with a chance of 3 %.
    """
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True) if len(shingles) else None


def sketches(docs: DataFrame, size: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, text_hash, n_shingles, node (digest of the set, null if empty), bands."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nodes, counts, bands = [], [], []
            for one in shingle_sets(frame["text"], size):
                counts.append(len(one))
                nodes.append(_digest(one))
                bands.append(band_keys(registers(one)) if len(one) else None)
            yield pd.DataFrame({"id": frame["id"], "text_hash": frame["text_hash"], "n_shingles": counts, "node": pd.array(nodes, "Int64"), "bands": bands})
        give_back_memory()

    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    small_batches(docs.sparkSession)
    return texts.mapInPandas(sketch, "id bigint, text_hash bigint, n_shingles bigint, node bigint, bands array<bigint>")


def _link_rows(frame: pd.DataFrame, size: int, similarity: float) -> pd.DataFrame:
    """Links found among the rows of one task: a row (a, b, links) for each joined pair.

    Rows with ``asks`` are compared with rows with ``answers``, unless both already
    belong to one component.  ``links`` counts what the asking row linked to.
    """
    percent = round(100 * similarity)
    sets = list(shingle_sets(frame["text"], size))
    own = [_digest(s) == node for s, node in zip(sets, frame["node"])]  # an id may repeat with another text
    frame, sets = frame[own], [s for s, mine in zip(sets, own) if mine]
    if not sets:
        return pd.DataFrame({"a": [], "b": [], "links": []})
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.stack([registers(s) for s in sets])
    nodes = frame["node"].to_numpy()
    label = pd.factorize(frame["root"])[0]
    answers, done = frame["answers"].to_numpy().copy(), []
    for k in np.flatnonzero(frame["asks"].to_numpy()):
        answers[k] = False  # later rows need not be compared with this one again
        near = np.flatnonzero(answers & (label != label[k]) & (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k])))
        if len(near):
            near = near[likely(rows[k], sizes[k], rows[near], sizes[near], similarity - 0.12)]
        if not len(near):
            continue
        starts = np.cumsum([0, *sizes[near][:-1]])
        both = np.add.reduceat(np.isin(np.concatenate([sets[i] for i in near]), sets[k]).astype(np.int64), starts)
        linked = near[100 * both >= percent * (sizes[near] + sizes[k] - both)]
        done += [(nodes[k], nodes[i], len(linked)) for i in linked]
        label[np.isin(label, label[linked])] = label[k]
    if sizes.sum() > 200_000:
        del sets, rows
        give_back_memory()
    return pd.DataFrame(done, columns=["a", "b", "links"])


def _linked(rows: DataFrame, size: int, similarity: float) -> DataFrame:
    """Verified links within each (place, block) of ``rows``."""
    return rows.groupBy("place", "block").applyInPandas(
        lambda frame: _link_rows(frame, size, similarity), "a bigint, b bigint, links bigint"
    )


def verified_links(members: DataFrame, size: int, similarity: float, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Links that connect what is similar in each candidate group.

    ``members``: node, place (its group), text.  The links (a, b) leave out pairs that
    others already connect, and no similar pair of a group stays unconnected.
    """
    weights = members.groupBy("place").agg(F.ceil(F.sum(F.length("text") + 200) / block_chars).alias("blocks"))
    several = saved(weights.where("blocks > 1"))
    alone = members.withColumns({"root": F.col("node"), "asks": F.lit(True), "answers": F.lit(True)})
    if several.isEmpty():
        return _linked(alone.withColumn("block", F.lit(0)), size, similarity).select("a", "b")
    blocked = join_checked(alone, several, "place", "left").withColumn(
        "block", F.coalesce(F.pmod(F.xxhash64("node"), F.col("blocks")), F.lit(0)).cast("int")
    )
    links = saved(_linked(blocked, size, similarity))
    heavy = saved(blocked.where("blocks is not null").select("place", "block", "blocks", "node", "text"))

    def ask(found: DataFrame, hubs_only: bool) -> DataFrame:
        """Let some documents query every block of their group."""
        rooted = heavy.join(components(found.select("a", "b")), "node", "left").withColumn("root", F.coalesce("root", "node"))
        place = ["place", "block"] if hubs_only else ["place"]
        largest = (
            rooted.groupBy(*place, "root").count().groupBy(*place).agg(F.max_by("root", F.struct("count", "root")).alias("main"))
        )
        rooted = rooted.join(largest, place)
        if hubs_only:
            degrees = found.groupBy(F.col("a").alias("node")).agg(F.max("links").alias("links"))
            hubs = rooted.where("root = main").join(degrees, "node", "left").groupBy(*place).agg(
                F.max_by("node", F.struct(F.coalesce("links", F.lit(0)), F.col("node"))).alias("node")
            )
            asking = rooted.join(hubs, [*place, "node"], "left_semi")
        else:
            asking = rooted.where("root <> main")
        # The questions go out in parcels, so that a task holds one block and one parcel.
        weight = asking.groupBy("place").agg(F.ceil(F.sum(F.length("text") + 200) / block_chars).alias("parcels"))
        asking = asking.join(weight, "place").withColumn("parcel", F.pmod(F.hash("node"), F.col("parcels")).cast("int"))
        asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        asked = rooted.join(weight, "place").withColumn(
            "parcel", F.explode(F.sequence(F.lit(0), (F.col("parcels") - 1).cast("int")))
        )
        columns = ["node", "text", "root", F.struct("place", "parcel").alias("place"), "block"]
        rows = asking.select(*columns, F.lit(True).alias("asks"), F.lit(False).alias("answers")).union(
            asked.select(*columns, F.lit(False).alias("asks"), F.lit(True).alias("answers"))
        )
        return saved(found.union(_linked(rows, size, similarity)))

    return ask(ask(links, True), False).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Per row of ``docs``: id, n_shingles, component_id, kept and text_hash.

    Two documents are linked when their shingle sets have at least ``similarity`` (in
    whole hundredths) of their union in common.  ``component_id`` is the smallest id that
    links lead to; ``kept`` marks the document that has it.  Null and wordless texts are
    linked with nothing and kept.  Repeated rows of one id and text are one component and
    all kept; a repeated id with different texts labels each text by itself.  Rows
    without an id are always kept.
    """
    own = saved(sketches(docs, shingle_words, id_column, text_column))
    classes = saved(own.where("node is not null").groupBy("node").agg(F.min("id").alias("first"), F.first("bands").alias("bands")))
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    groups = components(bands.join(shared.select("band", "low"), "band").select(F.col("node").alias("a"), F.col("low").alias("b")))
    chosen = saved(
        groups.join(classes.select("node", "first"), "node").select("node", F.col("root").alias("place"), F.col("first").alias("id"))
    )
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).distinct()
    members = join_checked(texts, chosen, "id").select("node", "place", "text")
    links = components(verified_links(members, shingle_words, similarity, block_chars))
    linked = links.join(classes.select("node", "first"), "node")
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = saved(linked.join(lowest, "root").select("node", "component_id"))
    result = join_checked(own.select("id", "text_hash", "n_shingles", "node"), classes.select("node", "first"), "node", "left")
    result = join_checked(result, labels, "node", "left")
    component = F.coalesce("component_id", "first", "id")
    return result.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"), "text_hash"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    Of rows that repeat both doc_id and text, one stays.
    """
    found = near_duplicates(docs, shingle_words, similarity)
    dropped = saved(found.where("not kept").select("doc_id", "text_hash").distinct())
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    same_text = (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    rest = join_checked(docs, dropped, same_text, "left_anti")
    if repeated.isEmpty():
        return rest
    single = join_checked(rest, repeated, "doc_id", "left_anti")
    return single.unionByName(join_checked(rest, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def run_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents`` over four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
