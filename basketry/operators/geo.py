"""Locating purchases by IPv4 address: network ranges and the range join.

The network table lists CIDR blocks with a country.  Blocks can nest (a /24
inside a /8), repeat, or be listed for two countries.  An address belongs to
the *holding* range with the largest prefix (the narrowest block); equal
ranges are decided by the smallest country name in binary order.  Because
CIDR blocks either nest or are disjoint, so do their host ranges.

Spark has no native point-in-range join: a plain ``BETWEEN`` join plans a
nested loop.  The lookup here is built in three Spark steps:

1. ``range_nodes``: one row per distinct host range with its winning country.
2. ``location_segments``: the address space cut into disjoint segments that
   each have exactly one country.  Ranges are clipped to fixed-width address
   buckets (``2^bucket_bits`` addresses; /16 buckets by default), so every
   window below is partitioned by bucket and no task ever sees more than one
   bucket's cut points.  The winning range of a segment is found with an
   equi-join: for each prefix length q there is exactly one block of length q
   that can hold the segment, so the candidates are at most 31 keys.
3. ``attach_country``: purchases join the segments on bucket equality plus
   ``BETWEEN``.  Segments are disjoint, so no purchase is ever duplicated.

The lookup is broadcast only behind a size check: it is persisted, counted
exactly and compared with the row limit (``BROADCAST_ROW_LIMIT``, or the
session setting ``spark.basketry.location.broadcastRowLimit``).  Beyond it the join
shuffles on the bucket and adaptive execution splits a hot bucket on the
purchase side.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketry.functions.ipv4 import (
    ADDRESS_PATTERN,
    MAX_USABLE_PREFIX,
    block_base,
    cidr_address,
    cidr_prefix,
    dotted_key,
    host_high,
    host_low,
    ipv4_key,
)

DEFAULT_BUCKET_BITS = 16
BROADCAST_ROW_LIMIT = 2_000_000
# Session setting that overrides BROADCAST_ROW_LIMIT for a cluster.
BROADCAST_ROW_LIMIT_CONF = "spark.basketry.location.broadcastRowLimit"


def _row_limit(spark, given: int | None) -> int:
    """The broadcast limit: the argument, else the session setting, else the default."""
    if given is not None:
        return int(given)
    return int(spark.conf.get(BROADCAST_ROW_LIMIT_CONF, str(BROADCAST_ROW_LIMIT)))

PROBLEM_MALFORMED = "malformed"
PROBLEM_NO_HOSTS = "no_hosts"


# --------------------------------------------------------------------------
# Addresses
# --------------------------------------------------------------------------


def key_by_ip(df: DataFrame, address: str = "ip_address", out: str = "ip") -> DataFrame:
    """Add the numeric key of ``address`` as bigint column ``out`` (null when invalid)."""
    return df.withColumn(out, ipv4_key(address))


# --------------------------------------------------------------------------
# Network table
# --------------------------------------------------------------------------


def _parsed(networks: DataFrame) -> DataFrame:
    return networks.withColumn("_prefix", cidr_prefix("network")).withColumn(
        "_address", cidr_address("network")
    )


def network_ranges(networks: DataFrame, keep_prefix: bool = False) -> DataFrame:
    """Usable host range of every well-formed block with prefix 0-30.

    One row per such input row (repeats and overlaps kept):
    ``network, low_ip, high_ip, country_name`` and, on request, ``prefix``.
    """
    p = F.col("_prefix")
    x = F.col("_address")
    out = (
        _parsed(networks)
        .where(p.isNotNull() & (p <= MAX_USABLE_PREFIX))
        .select(
            "network",
            host_low(x, p).alias("low_ip"),
            host_high(x, p).alias("high_ip"),
            "country_name",
            p.alias("prefix"),
        )
    )
    return out if keep_prefix else out.drop("prefix")


def invalid_networks(networks: DataFrame) -> DataFrame:
    """Network rows that locate nothing: ``malformed`` text or ``no_hosts`` (/31, /32)."""
    p = F.col("_prefix")
    problem = F.when(p.isNull(), F.lit(PROBLEM_MALFORMED)).when(
        p > MAX_USABLE_PREFIX, F.lit(PROBLEM_NO_HOSTS)
    )
    return (
        _parsed(networks)
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("network", "country_iso_code", "country_name", "problem")
    )


def range_nodes(networks: DataFrame) -> DataFrame:
    """One row per distinct usable range with the country that wins it.

    ``low_ip, high_ip, prefix, country_name``; a range listed for several
    countries goes to the smallest name in binary order.
    """
    return (
        network_ranges(networks, keep_prefix=True)
        .groupBy("low_ip", "high_ip", "prefix")
        .agg(F.min("country_name").alias("country_name"))
    )


def present_prefixes(ranges: DataFrame) -> list[int]:
    """The distinct prefix lengths of usable ranges: at most 31 values (0-30)."""
    return sorted(r["prefix"] for r in ranges.select("prefix").distinct().collect())


def _enclosing_candidates(
    df: DataFrame, low: str, prefix: Column, inclusive: bool, prefixes: list[int] | None = None
) -> DataFrame:
    """Explode each row over the prefix lengths q of blocks that could hold it.

    ``_q`` runs over the listed ``prefixes`` (all of 0-30 when not given) up to
    ``prefix - 1``, or up to ``prefix`` when ``inclusive``; ``_qbase`` is the
    network address of the length-q block containing ``low``.
    """
    top = prefix if inclusive else prefix - F.lit(1)
    candidates = list(range(MAX_USABLE_PREFIX + 1)) if prefixes is None else list(prefixes)
    qs = F.array(*[F.lit(q) for q in candidates]).cast("array<int>")
    return (
        df.withColumn("_q", F.explode(qs))
        .where(F.col("_q") <= top)
        .withColumn("_qbase", block_base(F.col(low), F.col("_q")))
    )


def _node_keys(nodes: DataFrame, prefix: str = "prefix") -> DataFrame:
    """Nodes keyed by (prefix, network address) for the enclosing-block equi-join."""
    return nodes.withColumn("_nbase", F.col("low_ip") - F.lit(1)).withColumnRenamed(prefix, "_nprefix")


def network_nesting(networks: DataFrame) -> DataFrame:
    """Containment tree of the distinct usable ranges.

    One row per distinct ``(low_ip, high_ip)``: the narrowest other range that
    contains it (``parent_low``, ``parent_high``; null for a root) and ``depth``,
    the number of ranges containing it (0 for a root).  Ranges nest like their
    blocks, so the containing ranges form one chain and the parent is the
    enclosing block with the largest prefix.
    """
    nodes = network_ranges(networks, keep_prefix=True).select("low_ip", "high_ip", "prefix").distinct()
    cand = _enclosing_candidates(nodes, "low_ip", F.col("prefix"), inclusive=False, prefixes=present_prefixes(nodes))
    anc = _node_keys(nodes).select(
        F.col("_nprefix"), F.col("_nbase"), F.col("low_ip").alias("a_low"), F.col("high_ip").alias("a_high")
    )
    links = (
        cand.join(anc, (cand["_q"] == anc["_nprefix"]) & (cand["_qbase"] == anc["_nbase"]))
        .groupBy("low_ip", "high_ip")
        .agg(
            F.count(F.lit(1)).alias("depth"),
            F.max_by(F.struct("a_low", "a_high"), F.col("_q")).alias("parent"),
        )
    )
    return nodes.join(links, ["low_ip", "high_ip"], "left").select(
        "low_ip",
        "high_ip",
        F.col("parent.a_low").alias("parent_low"),
        F.col("parent.a_high").alias("parent_high"),
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
    )


def network_conflicts(networks: DataFrame) -> DataFrame:
    """Pairs of (range, country) entries whose ranges overlap and whose countries differ.

    Overlapping ranges are equal or nested.  ``network_a``/``country_a`` is the
    wider entry (for equal ranges the smaller network text, then country); each
    entry's network is the smallest text among rows sharing its range and country.
    """
    entries = (
        network_ranges(networks, keep_prefix=True)
        .groupBy("low_ip", "high_ip", "prefix", "country_name")
        .agg(F.min("network").alias("network"))
    )
    # Nested pairs: the outer entry holds the inner entry's block.
    inner = _enclosing_candidates(entries, "low_ip", F.col("prefix"), inclusive=False, prefixes=present_prefixes(entries))
    outer = _node_keys(entries).select(
        "_nprefix", "_nbase", F.col("network").alias("o_network"), F.col("country_name").alias("o_country")
    )
    nested = inner.join(
        outer,
        (inner["_q"] == outer["_nprefix"])
        & (inner["_qbase"] == outer["_nbase"])
        & (inner["country_name"] != outer["o_country"]),
    ).select(
        F.col("o_network").alias("network_a"),
        F.col("o_country").alias("country_a"),
        F.col("network").alias("network_b"),
        F.col("country_name").alias("country_b"),
    )
    # Equal ranges listed for different countries.
    a = entries.select("low_ip", "high_ip", F.col("network").alias("network_a"), F.col("country_name").alias("country_a"))
    b = entries.select("low_ip", "high_ip", F.col("network").alias("network_b"), F.col("country_name").alias("country_b"))
    same = (
        a.join(b, ["low_ip", "high_ip"])
        .where(
            (F.col("country_a") != F.col("country_b"))
            & (F.struct("network_a", "country_a") < F.struct("network_b", "country_b"))
        )
        .select("network_a", "country_a", "network_b", "country_b")
    )
    return nested.unionByName(same)


# --------------------------------------------------------------------------
# Disjoint lookup segments
# --------------------------------------------------------------------------


def _bucket_pieces(nodes: DataFrame, bucket_bits: int) -> DataFrame:
    """Clip each node to the address buckets it touches."""
    b = bucket_bits
    first = F.shiftright(F.col("low_ip"), b)
    last = F.shiftright(F.col("high_ip"), b)
    bucket = F.col("bucket")
    return nodes.withColumn("bucket", F.explode(F.sequence(first, last))).select(
        "bucket",
        F.greatest(F.col("low_ip"), F.shiftleft(bucket, b)).alias("lo"),
        F.least(F.col("high_ip"), F.shiftleft(bucket + F.lit(1), b) - F.lit(1)).alias("hi"),
    )


def _elementary_segments(nodes: DataFrame, bucket_bits: int) -> DataFrame:
    """Disjoint segments, per bucket, bounded by every clipped range's ends.

    Each bucket's cut points are gathered into one sorted array (at most
    ``2^bucket_bits + 1`` values, whatever the data) and paired with their
    successors: one shuffle by bucket, and no task holds more than one
    bucket's points.
    """
    pieces = _bucket_pieces(nodes, bucket_bits)
    points = pieces.select("bucket", F.explode(F.array(F.col("lo"), F.col("hi") + F.lit(1))).alias("pt"))
    cuts = points.groupBy("bucket").agg(F.array_sort(F.collect_set("pt")).alias("_pts"))
    n = F.size("_pts") - F.lit(1)
    pairs = F.arrays_zip(F.slice("_pts", F.lit(1), n).alias("lo"), F.slice("_pts", F.lit(2), n).alias("nx"))
    return cuts.select("bucket", F.explode(pairs).alias("_p")).select(
        "bucket", F.col("_p.lo").alias("seg_low"), (F.col("_p.nx") - F.lit(1)).alias("seg_high")
    )


def _winning_segments(nodes: DataFrame, bucket_bits: int) -> DataFrame:
    """Each covered elementary segment with the country of its narrowest range."""
    segs = _elementary_segments(nodes, bucket_bits)
    cand = _enclosing_candidates(segs, "seg_low", F.lit(MAX_USABLE_PREFIX), inclusive=True, prefixes=present_prefixes(nodes))
    keyed = _node_keys(nodes).select("_nprefix", "_nbase", "low_ip", "high_ip", "country_name")
    hits = cand.join(
        keyed,
        (cand["_q"] == keyed["_nprefix"])
        & (cand["_qbase"] == keyed["_nbase"])
        & cand["seg_low"].between(keyed["low_ip"], keyed["high_ip"]),
    )
    return hits.groupBy("bucket", "seg_low", "seg_high").agg(
        F.max_by(F.col("country_name"), F.col("_q")).alias("country_name")
    )


def _merge_runs(segs: DataFrame, partition: list[str]) -> DataFrame:
    """Merge touching segments of the same country (gaps and islands)."""
    w = Window.partitionBy(*partition).orderBy("seg_low")
    starts = (F.lag("seg_high").over(w) + F.lit(1) != F.col("seg_low")) | (
        F.lag("country_name").over(w) != F.col("country_name")
    )
    flagged = segs.withColumn("_start", F.coalesce(starts, F.lit(True)).cast("int"))
    run = flagged.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return run.groupBy(*partition, "_run").agg(
        F.min("seg_low").alias("seg_low"),
        F.max("seg_high").alias("seg_high"),
        F.first("country_name").alias("country_name"),
    ).drop("_run")


def location_segments(networks: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """The lookup table: ``bucket, seg_low, seg_high, country_name``.

    Segments are disjoint and each lies inside one bucket; every address of a
    segment has the segment's country.
    """
    return _winning_segments(range_nodes(networks), bucket_bits)


def collapse_network_ranges(networks: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """The fewest disjoint intervals giving every address the same country.

    Within-bucket merging happens per bucket.  A run can continue across bucket
    borders only through segments that touch a border; there are at most two
    per bucket (2^(33 - bucket_bits) in all), so that final merge works on a
    table whose size is bounded by the address space, not by the data.
    """
    segs = _merge_runs(location_segments(networks, bucket_bits), ["bucket"])
    b = bucket_bits
    touches = (F.col("seg_low") == F.shiftleft(F.col("bucket"), b)) | (
        F.col("seg_high") == F.shiftleft(F.col("bucket") + F.lit(1), b) - F.lit(1)
    )
    inner = segs.where(~touches).select("seg_low", "seg_high", "country_name")
    border = _merge_runs(segs.where(touches).withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    return inner.unionByName(border.select("seg_low", "seg_high", "country_name")).select(
        F.col("seg_low").alias("low_ip"), F.col("seg_high").alias("high_ip"), "country_name"
    )


FINE_BITS = 8

#: More than the keys of both levels: where several releases share a lookup, each has its own range of keys.
RELEASE_KEYS = 1 << 33
MAX_SEGMENTS_PER_BUCKET = 8



class LocationLookup(NamedTuple):
    """A network table prepared for locating addresses.

    Wherever a report takes ``networks``, it also takes such a lookup, so that several
    reports can share one build.  It describes the network table as it was when built.
    """

    segments: DataFrame
    dense: DataFrame
    broadcast: bool

    def unpersist(self) -> None:
        """Free the stored tables; the lookup still works, and is then computed again."""
        self.segments.unpersist()
        self.dense.unpersist()


# The newest lookups, kept only to free their storage; none is ever used again by itself.
_STORED: deque[LocationLookup] = deque()
MAX_STORED = 8


def _lookup_keys(
    segs: DataFrame, bucket_bits: int, max_segments_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Key the segments for the join and list the buckets keyed finely.

    A bucket holding more than ``max_segments_per_bucket`` segments is
    re-keyed by its ``2^FINE_BITS``-address sub-buckets, so a probe compares
    against few segments even where small blocks crowd together.  Keys of the
    two levels never collide: coarse keys are bucket numbers (< 2^(32-bits)),
    fine keys are offset past them.
    """
    dense = (
        segs.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > max_segments_per_bucket)
        .select("bucket")
    )
    offset = F.lit(1 << (32 - bucket_bits))
    # At most one row per bucket: broadcast.
    dense_b = F.broadcast(dense)
    coarse = segs.join(dense_b, "bucket", "left_anti").select(
        F.col("bucket").alias("key"), "seg_low", "seg_high", "country_name"
    )
    fine = (
        segs.join(dense_b, "bucket", "left_semi")
        .withColumn("_sub", F.explode(F.sequence(F.shiftright("seg_low", FINE_BITS), F.shiftright("seg_high", FINE_BITS))))
        .select(
            (offset + F.col("_sub")).alias("key"),
            F.greatest(F.col("seg_low"), F.shiftleft(F.col("_sub"), FINE_BITS)).alias("seg_low"),
            F.least(F.col("seg_high"), F.shiftleft(F.col("_sub") + F.lit(1), FINE_BITS) - F.lit(1)).alias("seg_high"),
            "country_name",
        )
    )
    return coarse.unionByName(fine), dense


def location_lookup(
    networks: DataFrame,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_row_limit: int | None = None,
    max_segments_per_bucket: int = MAX_SEGMENTS_PER_BUCKET,
) -> LocationLookup:
    """The persisted lookup, the finely keyed buckets, and whether the lookup broadcasts.

    Both tables are persisted (memory, spilling to disk; lost blocks are rebuilt
    from lineage) and counted exactly, so the broadcast decision rests on real
    sizes.  The dense-bucket list can never exceed ``2^(32 - bucket_bits)`` rows.
    Every call reads the network table anew.  The storage of all but the newest
    ``MAX_STORED`` lookups is freed.
    """
    broadcast_row_limit = _row_limit(networks.sparkSession, broadcast_row_limit)
    # The segments feed three steps below: compute them once for the build.  Spark reuses
    # stored tables with an equal plan, even if files have changed, so a mark tells builds apart.
    mark = F.lit(uuid.uuid4().hex)
    segs = location_segments(networks, bucket_bits).withColumn("_build", mark).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        segments, dense = _lookup_keys(segs, bucket_bits, max_segments_per_bucket)
        segments = segments.withColumn("_build", mark).persist(StorageLevel.MEMORY_AND_DISK)
        dense = dense.withColumn("_build", mark).persist(StorageLevel.MEMORY_AND_DISK)
        small = segments.count() <= broadcast_row_limit
        dense.count()
    finally:
        segs.unpersist()
    built = LocationLookup(segments, dense, small)
    _STORED.append(built)
    while len(_STORED) > MAX_STORED:
        _STORED.popleft().unpersist()
    return built


def release_lookup(releases: Sequence[DataFrame]) -> LocationLookup:
    """One lookup over several releases of the network table, for ``attach_country(..., release=...)``.

    The keys of release ``k`` begin at ``k * RELEASE_KEYS``, so one join finds both release and range.
    """
    built = [location_lookup(networks) for networks in releases]
    moved = lambda table, column, k: table.withColumn(column, F.col(column) + F.lit(k * RELEASE_KEYS))
    segments = reduce(DataFrame.unionByName, (moved(b.segments, "key", k) for k, b in enumerate(built)))
    dense = reduce(DataFrame.unionByName, (moved(b.dense, "bucket", k) for k, b in enumerate(built)))
    small = all(b.broadcast for b in built) and segments.count() <= _row_limit(segments.sparkSession, None)
    return LocationLookup(segments, dense, small)


def clear_location_lookups() -> None:
    """Free the storage of all lookups built in this process."""
    while _STORED:
        _STORED.pop().unpersist()


def attach_country(
    purchases: DataFrame,
    networks: DataFrame | LocationLookup,
    how: str = "left",
    address: str = "ip_address",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_row_limit: int | None = None,
    release: Column | None = None,
) -> DataFrame:
    """Add ``country_name`` to every row by its address (point-in-range join).

    ``how="left"`` keeps every row (null country for null, invalid or uncovered
    addresses); ``how="inner"`` keeps located rows only.  One output row per
    input row: the segments are disjoint.  ``release`` numbers the release in which a
    lookup from ``release_lookup`` is to find the row; a null number finds nothing.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    if not isinstance(networks, LocationLookup):
        networks = location_lookup(networks, bucket_bits, broadcast_row_limit)
    lookup, dense, small = networks
    if small:
        lookup = F.broadcast(lookup)
    # The dense-bucket list has at most one row per bucket: always broadcast.
    dense = F.broadcast(dense)
    if how == "inner":
        # Filter on the pattern once; the key of valid text needs no CASE, so
        # the join's inferred not-null filter stays cheap.
        keyed = purchases.where(F.col(address).rlike(ADDRESS_PATTERN)).withColumn("_ip", dotted_key(address))
    else:
        keyed = purchases.withColumn("_ip", ipv4_key(address))
    offset = F.lit(0) if release is None else release.cast("bigint") * RELEASE_KEYS
    marks = dense.select(F.col("bucket").alias("_bucket"), F.lit(True).alias("_fine"))
    keyed = keyed.withColumn("_bucket", F.shiftright(F.col("_ip"), bucket_bits) + offset).join(marks, "_bucket", "left")
    probe = F.when(
        F.col("_fine"), F.lit(1 << (32 - bucket_bits)) + F.shiftright(F.col("_ip"), FINE_BITS) + offset
    ).otherwise(F.col("_bucket"))
    keyed = keyed.withColumn("_key", probe)
    lookup = lookup.select(
        F.col("key").alias("_lkey"),
        F.col("seg_low").alias("_llow"),
        F.col("seg_high").alias("_lhigh"),
        F.col("country_name").alias("_lcountry"),
    )
    cond = (F.col("_key") == F.col("_lkey")) & F.col("_ip").between(F.col("_llow"), F.col("_lhigh"))
    return keyed.join(lookup, cond, how).select(*purchases.columns, F.col("_lcountry").alias("country_name"))


def locate_purchases(purchases: DataFrame, networks: DataFrame, **kw) -> DataFrame:
    """Purchases whose address lies in a country, with that ``country_name``."""
    return attach_country(purchases, networks, how="inner", **kw)


def write_located(located: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write located purchases as Parquet partitioned by ``country_name``.

    Rows are first brought together by country, so that a country has few files; a large
    country is split over several tasks.
    """
    located.hint("rebalance", "country_name").write.mode(mode).partitionBy("country_name").parquet(path)


def read_located(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``write_located`` wrote, with country names as exactly the same text."""
    found = spark.read.parquet(path).schema
    kinds = StructType([StructField(f.name, StringType()) if f.name == "country_name" else f for f in found.fields])
    return spark.read.schema(kinds).parquet(path)


def location_status(purchases: DataFrame, networks: DataFrame, **kw) -> DataFrame:
    """Every purchase with ``country_name`` and a ``location`` verdict.

    ``location`` is ``located``, ``null_address``, ``invalid_address`` or
    ``uncovered``.
    """
    joined = attach_country(purchases, networks, how="left", **kw)
    status = (
        F.when(F.col("country_name").isNotNull(), F.lit("located"))
        .when(F.col("ip_address").isNull(), F.lit("null_address"))
        .when(ipv4_key("ip_address").isNull(), F.lit("invalid_address"))
        .otherwise(F.lit("uncovered"))
    )
    return joined.withColumn("location", status)
