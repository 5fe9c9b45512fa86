"""The range join and network-table operators against a brute-force model.

The model parses addresses and blocks in plain Python and scans every range
for every address.  Inputs are small invented tables with nested blocks,
blocks listed twice, host bits, /0 to /32 and malformed rows.
"""

from __future__ import annotations

import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import geo
from tests.conftest import bag

OCTET = re.compile(r"^\d+$")


def model_key(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(OCTET.match(p) for p in parts):
        return None
    vals = [int(p) for p in parts]
    if any(v > 255 for v in vals):
        return None
    return (vals[0] << 24) | (vals[1] << 16) | (vals[2] << 8) | vals[3]


def model_block(network):
    if network is None or network.count("/") != 1:
        return None
    addr, prefix = network.split("/")
    key = model_key(addr)
    if key is None or not OCTET.match(prefix) or int(prefix) > 32:
        return None
    p = int(prefix)
    size = 1 << (32 - p)
    base = key - key % size
    return p, base + 1, base + size - 2


def model_ranges(networks):
    out = []
    for network, _, country in networks:
        blk = model_block(network)
        if blk and blk[0] <= 30:
            out.append((blk[0], blk[1], blk[2], country, network))
    return out


def model_country(key, ranges):
    hits = [(-p, c) for p, lo, hi, c, _ in ranges if lo <= key <= hi]
    return min(hits)[1] if hits else None


# Invented network table (made up for the test), dirty on purpose.
NETWORKS = [
    ("10.0.0.0/8", "aa", "Alpha"),
    ("10.1.0.0/16", "bb", "Beta"),
    ("10.1.2.0/24", "gg", "Gamma"),
    ("10.1.2.0/24", "dd", "Delta"),  # same block, second country
    ("10.1.2.77/24", "gg", "Gamma"),  # host bits set
    ("10.1.3.0/24", "aa", "Alpha"),
    ("10.1.3.0/24", "aa", "Alpha"),  # exact repeat
    ("10.2.255.252/30", "ee", "Epsilon"),
    ("10.2.255.254/31", "ee", "Epsilon"),
    ("10.3.0.9/32", "ee", "Epsilon"),
    ("192.168.0.0/20", "zz", "Zeta"),
    ("192.168.16.0/20", "zz", "Zeta"),  # touches the block before
    ("192.168.1.0/24", "bb", "Beta"),
    ("200.0.0.0/33", "xx", "Bad"),
    ("200.0.0.0", "xx", "Bad"),
    ("256.0.0.0/8", "xx", "Bad"),
    (" 200.1.0.0/16", "xx", "Bad"),
    ("2001:db8::/32", "xx", "Bad"),
    ("1.2.3.4.5/8", "xx", "Bad"),
    ("201.0.0.0/-1", "xx", "Bad"),
]


def _addresses(seed: int = 7, n: int = 600) -> list[str | None]:
    """Invented buyer addresses: edge cases first, then random ones."""
    rnd = random.Random(seed)
    out: list[str | None] = [
        None,
        "",
        "10.0.0.0",  # network address of the /8
        "10.0.0.1",
        "10.255.255.254",
        "10.255.255.255",  # broadcast of the /8
        "10.1.2.0",
        "10.1.2.1",
        "10.1.2.255",
        "10.2.255.253",
        "10.2.255.255",
        "10.3.0.9",
        "192.168.15.255",
        "192.168.16.0",
        "010.001.002.003",
        "0000010.1.2.3",
        " 10.1.2.3",
        "10.1.2.3 ",
        "10.1.2",
        "10.1.2.3.4",
        "10.1.2.256",
        "0x0A.1.2.3",
        "::1",
        "+10.1.2.3",
    ]
    for _ in range(n):
        first = rnd.choice([10, 10, 192, 200, 7])
        second = rnd.choice([0, 1, 2, 3, 168, rnd.randrange(256)])
        out.append(f"{first}.{second}.{rnd.randrange(256)}.{rnd.randrange(256)}")
    return out


@pytest.fixture(scope="module")
def networks(spark):
    return spark.createDataFrame(NETWORKS, schemas.NETWORKS)


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [("p", None, None, "c", a) for a in _addresses()]
    schema = "product_name string, product_price decimal(38,12), purchase_date timestamp, category string, ip_address string"
    return spark.createDataFrame(rows, schema)


def test_key_by_ip_matches_model(purchases):
    got = geo.key_by_ip(purchases).select("ip_address", "ip").collect()
    assert [(r["ip_address"], r["ip"]) for r in got] == [(a, model_key(a)) for a in _addresses()]


def test_network_ranges_match_model(networks):
    got = geo.network_ranges(networks).collect()
    expected = [(net, lo, hi, c) for p, lo, hi, c, net in model_ranges(NETWORKS)]
    assert bag(got) == bag(expected)


def test_invalid_networks(networks):
    got = {(r["network"], r["problem"]) for r in geo.invalid_networks(networks).collect()}
    assert ("10.2.255.254/31", "no_hosts") in got and ("10.3.0.9/32", "no_hosts") in got
    assert ("200.0.0.0/33", "malformed") in got and (" 200.1.0.0/16", "malformed") in got
    assert len(got) == 9


@pytest.mark.parametrize("limit", [geo.BROADCAST_ROW_LIMIT, 0])
def test_attach_country_matches_model(purchases, networks, limit):
    """Broadcast and shuffled joins give one row per purchase and the model's country."""
    geo.clear_location_lookups()
    got = geo.attach_country(purchases, networks, broadcast_row_limit=limit).select("ip_address", "country_name")
    ranges = model_ranges(NETWORKS)
    expected = [(a, model_country(model_key(a), ranges) if model_key(a) is not None else None) for a in _addresses()]
    assert bag(got.collect()) == bag(expected)
    geo.clear_location_lookups()


def test_dense_buckets_use_fine_keys(spark):
    """A /16 crowded with small blocks is keyed per /24 and still exact."""
    nets = [(f"44.9.{i}.{j * 16}/28", "cc", f"C{(i + j) % 5}") for i in range(12) for j in range(16)]
    nets.append(("44.0.0.0/8", "cc", "Outer"))
    networks = spark.createDataFrame(nets, schemas.NETWORKS)
    addrs = [f"44.9.{i}.{k}" for i in range(14) for k in range(0, 256, 5)] + ["44.10.0.1"]
    rows = [("p", None, None, "c", a) for a in addrs]
    purchases = spark.createDataFrame(rows, "product_name string, product_price decimal(38,12), purchase_date timestamp, category string, ip_address string")
    geo.clear_location_lookups()
    got = geo.attach_country(purchases, networks).select("ip_address", "country_name").collect()
    ranges = model_ranges(nets)
    assert bag(got) == bag([(a, model_country(model_key(a), ranges)) for a in addrs])
    geo.clear_location_lookups()


def test_collapse_gives_same_country_everywhere(networks):
    got = sorted((r["low_ip"], r["high_ip"], r["country_name"]) for r in geo.collapse_network_ranges(networks).collect())
    ranges = model_ranges(NETWORKS)
    # Disjoint, and never two touching intervals of one country.
    for (lo1, hi1, c1), (lo2, hi2, c2) in zip(got, got[1:]):
        assert hi1 < lo2
        assert not (hi1 + 1 == lo2 and c1 == c2)
    # Every boundary address and its neighbours get the model's country.
    probes = {x + d for _, lo, hi, _, _ in ranges for x in (lo, hi) for d in (-1, 0, 1)}
    probes |= {x + d for lo, hi, _ in got for x in (lo, hi) for d in (-1, 0, 1)}

    def lookup(key):
        for lo, hi, c in got:
            if lo <= key <= hi:
                return c
        return None

    for key in sorted(probes):
        assert lookup(key) == model_country(key, ranges), key


def test_collapse_merges_across_buckets(spark):
    """A /8 with no inner blocks collapses to one interval over 256 buckets."""
    nets = spark.createDataFrame([("30.0.0.0/8", "a", "A"), ("31.0.0.0/8", "a", "A")], schemas.NETWORKS)
    got = [(r["low_ip"], r["high_ip"], r["country_name"]) for r in geo.collapse_network_ranges(nets).collect()]
    assert sorted(got) == [(30 << 24 | 1, (30 << 24) + (1 << 24) - 2, "A"), (31 << 24 | 1, (31 << 24) + (1 << 24) - 2, "A")]


def test_network_nesting_matches_model(networks):
    ranges = {(lo, hi, p) for p, lo, hi, _, _ in model_ranges(NETWORKS)}
    expected = []
    for lo, hi, p in ranges:
        holders = [(q, l2, h2) for l2, h2, q in ranges if (l2, h2) != (lo, hi) and l2 <= lo and hi <= h2]
        parent = max(holders) if holders else None
        expected.append((lo, hi, parent[1] if parent else None, parent[2] if parent else None, len(holders)))
    assert bag(geo.network_nesting(networks).collect()) == bag(expected)


def test_network_conflicts_match_model(networks):
    entries = {}
    for p, lo, hi, c, net in model_ranges(NETWORKS):
        key = (lo, hi, p, c)
        entries[key] = min(entries.get(key, net), net)
    items = sorted(entries.items())
    expected = set()
    for i, ((lo1, hi1, p1, c1), n1) in enumerate(items):
        for (lo2, hi2, p2, c2), n2 in items[i + 1 :]:
            if c1 == c2 or hi1 < lo2 or hi2 < lo1:
                continue
            a, b = ((n1, c1), (n2, c2))
            if (p2, n2, c2) < (p1, n1, c1):
                a, b = b, a
            expected.add((a[0], a[1], b[0], b[1]))
    got = {tuple(r) for r in geo.network_conflicts(networks).collect()}
    assert got == expected


def test_located_purchases_plan_has_no_nested_loop_or_python(purchases, networks):
    plan = geo.locate_purchases(purchases, networks)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    geo.clear_location_lookups()


def test_lookup_broadcast_only_under_the_limit(purchases, networks):
    """The lookup is hinted for broadcast only under the limit; the bounded dense list always is."""

    def hints(limit):
        geo.clear_location_lookups()
        df = geo.locate_purchases(purchases, networks, broadcast_row_limit=limit)
        return df._jdf.queryExecution().analyzed().toString().count("strategy=broadcast"), df

    under, _ = hints(geo.BROADCAST_ROW_LIMIT)
    over, df = hints(0)
    assert under == over + 1
    assert df.where(F.col("country_name").isNull()).count() == 0
    geo.clear_location_lookups()


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_random_nested_tables_match_model(spark, seed):
    """Random blocks crowded into a small region: join and collapse agree with the model."""
    rnd = random.Random(seed)
    nets = []
    for _ in range(rnd.randrange(5, 60)):
        p = rnd.choice([12, 15, 16, 20, 23, 24, 24, 26, 28, 29, 30, 31, 32])
        addr = (10 << 24) | rnd.randrange(1 << 18)
        text = f"{addr >> 24}.{addr >> 16 & 255}.{addr >> 8 & 255}.{addr & 255}/{p}"
        nets.append((text, "xx", rnd.choice(["A", "B", "C", "D"])))
        if rnd.random() < 0.1:
            nets.append((text, "xx", rnd.choice(["A", "B", "C", "D"])))
    addrs = [
        f"10.{a >> 16 & 255}.{a >> 8 & 255}.{a & 255}"
        for a in (rnd.randrange(1 << 18) for _ in range(400))
    ]
    ranges = model_ranges(nets)
    for _, lo, hi, _, _ in ranges[:20]:
        addrs += [f"{k >> 24}.{k >> 16 & 255}.{k >> 8 & 255}.{k & 255}" for k in (lo - 1, lo, hi, hi + 1)]
    networks = spark.createDataFrame(nets, schemas.NETWORKS)
    rows = [("p", None, None, "c", a) for a in addrs]
    purchases = spark.createDataFrame(rows, "product_name string, product_price decimal(38,12), purchase_date timestamp, category string, ip_address string")
    geo.clear_location_lookups()
    got = geo.attach_country(purchases, networks).select("ip_address", "country_name").collect()
    assert bag(got) == bag([(a, model_country(model_key(a), ranges)) for a in addrs])
    collapsed = [(r["low_ip"], r["high_ip"], r["country_name"]) for r in geo.collapse_network_ranges(networks).collect()]
    for a in addrs:
        key = model_key(a)
        owner = [c for lo, hi, c in collapsed if lo <= key <= hi]
        expected = model_country(key, ranges)
        assert owner == ([expected] if expected else [])
    geo.clear_location_lookups()


def test_located_purchases_partitioned_round_trip(spark, data_root, tmp_path):
    """Writing located purchases partitioned by country and reading back is exact."""
    from basketry.plans import geography

    folder = f"{data_root}/odd"
    out = str(tmp_path / "located")
    written = geography.run_located_purchases(spark, folder, write_to=out)
    expected = geography.run_located_purchases(spark, folder)
    assert written.columns == expected.columns
    assert bag(written.collect()) == bag(expected.collect())
    geo.clear_location_lookups()


def test_session_setting_sets_the_broadcast_limit(spark, purchases, networks):
    spark.conf.set(geo.BROADCAST_ROW_LIMIT_CONF, "0")
    try:
        geo.clear_location_lookups()
        assert geo.location_lookup(networks)[2] is False
    finally:
        spark.conf.unset(geo.BROADCAST_ROW_LIMIT_CONF)
        geo.clear_location_lookups()
    assert geo.location_lookup(networks)[2] is True
    geo.clear_location_lookups()


def test_slash_zero_block_and_empty_network_table(spark, purchases):
    """A /0 block holds every address but the first and last; no networks locate nothing."""
    nets = [("0.0.0.0/0", "ww", "World"), ("10.1.2.0/24", "gg", "Gamma")]  # invented
    networks = spark.createDataFrame(nets, schemas.NETWORKS)
    geo.clear_location_lookups()
    got = geo.attach_country(purchases, networks).select("ip_address", "country_name").collect()
    ranges = model_ranges(nets)
    assert bag(got) == bag([(a, model_country(model_key(a), ranges) if model_key(a) is not None else None) for a in _addresses()])
    collapsed = sorted(tuple(r) for r in geo.collapse_network_ranges(networks).collect())
    assert collapsed[0][0] == 1 and collapsed[-1][1] == (1 << 32) - 2
    empty = spark.createDataFrame([], schemas.NETWORKS)
    geo.clear_location_lookups()
    assert geo.locate_purchases(purchases, empty).count() == 0
    assert geo.attach_country(purchases, empty).where("country_name is not null").count() == 0
    geo.clear_location_lookups()


def test_hot_address_gives_same_answer_broadcast_or_shuffled(spark, networks):
    """One address holds a third of all rows; both join strategies agree."""
    from basketry.operators import aggregate as agg

    rnd = random.Random(3)
    # Invented purchases: every third row comes from one buyer address.
    addrs = ["10.1.2.3" if i % 3 == 0 else f"10.{rnd.choice([0, 1, 2])}.{rnd.randrange(256)}.{rnd.randrange(256)}" for i in range(3000)]
    schema = "product_name string, product_price decimal(38,12), purchase_date timestamp, category string, ip_address string"
    rows = [("p", None, None, "c", a) for a in addrs]
    df = spark.createDataFrame(rows, schema).repartition(6)
    results = []
    for limit in (geo.BROADCAST_ROW_LIMIT, 0):
        geo.clear_location_lookups()
        results.append(bag(agg.count_by(geo.locate_purchases(df, networks, broadcast_row_limit=limit), ["country_name"]).collect()))
    assert results[0] == results[1]
    ranges = model_ranges(NETWORKS)
    expected = {}
    for a in addrs:
        c = model_country(model_key(a), ranges)
        if c:
            expected[c] = expected.get(c, 0) + 1
    assert results[0] == bag(expected.items())
    geo.clear_location_lookups()


def test_each_purchase_is_located_by_the_release_of_its_time(spark):
    from basketry.plans.geography import network_release_history

    day = lambda k: datetime.datetime(2020, 1, 1 + k)
    table = lambda *rows: spark.createDataFrame([(net, None, name) for net, name in rows], schemas.NETWORKS)
    many = [(f"10.0.{k}.0/24", f"old {k}") for k in range(200)]  # enough to be keyed finely
    releases = [(day(10), table(("10.0.0.0/8", "new"))), (day(1), table(*many)), (day(20), table(("192.0.2.0/24", "last")))]
    rows = [("p", None, day(k), None, address) for k in (0, 1, 9, 10, 25) for address in ("10.0.7.9", "192.0.2.1", "x", None)]
    found = network_release_history(spark.createDataFrame(rows, schemas.PURCHASES), releases).collect()
    named = {(r["purchase_date"].day - 1, r["ip_address"]): r["country_name"] for r in found if r["country_name"]}
    assert len(found) == len(rows)
    assert named == {(1, "10.0.7.9"): "old 7", (9, "10.0.7.9"): "old 7", (10, "10.0.7.9"): "new", (25, "192.0.2.1"): "last"}
