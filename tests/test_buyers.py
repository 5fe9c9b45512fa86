"""Visits and stored summaries of buyers."""

from __future__ import annotations

import datetime
import itertools
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest

from basketry import schemas
from basketry.operators.sequences import frequent_sequences
from basketry.plans import buyers
from basketry.sources.tables import read_purchases

START = datetime.datetime(2020, 1, 1)


def _visits(rows):
    """Plain Python: a purchase 30 minutes or more after the last one opens a visit."""
    by_buyer, found = defaultdict(list), []
    for _, price, time, _, buyer in rows:
        if buyer is not None:
            by_buyer[buyer].append((time, price or 0))
    for buyer, own in by_buyer.items():
        last = None
        for time, price in sorted(own):
            if last is None or time - last >= datetime.timedelta(minutes=30):
                found.append([buyer, time, time, 0, 0])
            found[-1][2:] = [time, found[-1][3] + 1, found[-1][4] + price]
            last = time
    return sorted(map(tuple, found))


def test_visits_equal_a_plain_model(spark):
    rng = random.Random(2)
    rows = [("p", Decimal(rng.randrange(99)), START + datetime.timedelta(seconds=rng.randrange(400_000)), None, "busy" if k % 3 else f"b{k % 40}") for k in range(900)]
    minute = datetime.timedelta(minutes=1)
    rows += [("p", None, START + k * 30 * minute, None, "every 30") for k in range(4)] + [("p", None, START + k * 29 * minute, None, "every 29") for k in range(400)]
    rows += [("p", Decimal(1), START + 30 * minute - datetime.timedelta(microseconds=k), None, "edge") for k in (0, 1)] + [("p", None, START, None, "edge"), ("p", None, START, None, None), rows[0]]
    found = buyers.buyer_sessions(spark.createDataFrame(rows, schemas.PURCHASES).repartition(5)).collect()
    assert sorted(map(tuple, found)) == _visits(rows)


def test_visits_leave_span_numbers_behind(spark):
    found = buyers.buyer_sessions(spark.createDataFrame([], schemas.PURCHASES))
    assert "AS span" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.collect() == []


def test_visits_with_unknown_times_stand_apart(spark):
    rows = [("p", Decimal(2), None, None, "b"), ("p", None, None, None, "b"), ("p", Decimal(1), START, None, "b"), ("p", Decimal(1), START, None, "b")]
    found = buyers.buyer_sessions(spark.createDataFrame(rows, schemas.PURCHASES).repartition(2)).collect()
    assert [tuple(r) for r in found] == [("b", START, START, 4, Decimal(4))]


def test_buyers_of_any_period_from_daily_summaries(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW purchases AS SELECT * FROM read_parquet('{folder}/purchases.parquet')")
    exact = {(a, b): n for a, b, n in con.sql(buyers.DISTINCT_BUYERS_SQL).fetchall()}
    found = {(r[0], r[1]): r[2] for r in buyers.run_distinct_buyers_any_period(spark, folder, str(tmp_path / "all")).collect()}
    assert found.keys() == exact.keys()
    assert max(abs(found[p] - n) / n for p, n in exact.items()) < 0.05


def test_later_days_and_late_rows_are_added_by_themselves(spark, tmp_path):
    store = str(tmp_path / "days")
    at = lambda day, names: spark.createDataFrame([("p", None, START + datetime.timedelta(days=day), None, n) for n in names], schemas.PURCHASES)
    buyers.store_daily_buyers(at(0, ["a", "b", None]), store)
    before = {f: os.path.getmtime(os.path.join(store, f)) for f in os.listdir(store) if f.startswith("part")}
    buyers.store_daily_buyers(at(1, ["b", "c", "c"]).union(at(0, ["d"])), store)
    assert all(os.path.getmtime(os.path.join(store, f)) == t for f, t in before.items())
    day = lambda k: (START + datetime.timedelta(days=k)).date()
    periods = spark.createDataFrame([(day(0), day(0)), (day(0), day(1)), (day(1), day(9)), (day(5), day(9))], "period_start date, period_end date")
    found = buyers.distinct_buyers(spark.read.parquet(store), periods).collect()
    assert {(r[0], r[1]): r[2] for r in found} == {(day(0), day(0)): 3, (day(0), day(1)): 4, (day(1), day(9)): 2}


def _sequences(rows, n: int):
    """Brute force: every ordered choice of two to four purchases of a buyer."""
    own, followers = defaultdict(set), Counter()
    for _, _, time, category, buyer in rows:
        if None not in (category, buyer):
            own[buyer].add((time, category))
    for events in own.values():
        followed = set()
        for length in (2, 3, 4):
            for chosen in itertools.combinations(sorted(events), length):
                if all(a[0] < b[0] for a, b in itertools.pairwise(chosen)):
                    followed.add(tuple(c for _, c in chosen))
        followers.update(followed)
    found = []
    for length in (2, 3, 4):
        best = sorted((-k, [c.encode() for c in s], list(s)) for s, k in followers.items() if len(s) == length)[:n]
        found += [(length, rank, s, -k) for rank, (k, _, s) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("n", [1, 5, 1000])
def test_category_sequences_equal_brute_force(spark, n):
    rng = random.Random(n)
    categories = ["a", "A", "b ", "", "é", "z", None]
    # One buyer has a third of all purchases; several purchases share a moment, and days have several.
    rows = [("p", None, START + datetime.timedelta(hours=6 * rng.randrange(30)), rng.choice(categories), "busy" if k % 3 == 0 else f"b{k % 13}") for k in range(90)]
    rows += rows[:9] + [("p", None, START, "a", None), ("p", None, START, "z", "once")]
    found = buyers.category_sequences(spark.createDataFrame(rows, schemas.PURCHASES).repartition(3), n).collect()
    assert sorted((r[0], r[1], list(r[2]), r[3]) for r in found) == _sequences(rows, n)


@pytest.mark.parametrize("large_owner", [0, 8, 1000])
def test_sequences_of_ordinary_and_busy_buyers_add_up(spark, large_owner):
    rng = random.Random(8)
    rows = [("p", None, START + datetime.timedelta(hours=7 * rng.randrange(40)), rng.choice("abcd"), f"b{min(k % 16, 11)}") for k in range(110)]
    events = spark.createDataFrame(rows, schemas.PURCHASES)
    found = frequent_sequences(events, "ip_address", "category", "purchase_date", 6, large_owner=large_owner).collect()
    assert sorted((r[0], r[1], list(r[2]), r[3]) for r in found) == _sequences(rows, 6)


def test_no_purchases_have_no_sequences(spark):
    assert buyers.category_sequences(spark.createDataFrame([], schemas.PURCHASES)).collect() == []


def bursts_of(rows, limit: int = 500):
    """Plain Python: an hour's sum at every purchase, and no time over the limit in the hour before."""
    hour, own, found = datetime.timedelta(hours=1), defaultdict(list), []
    for _, price, time, _, buyer in rows:
        if None not in (price, buyer):
            own[buyer].append((time, price))
    for buyer, events in own.items():
        over = {}
        for t in sorted({t for t, _ in events}):
            spend = sum(price for time, price in events if t - hour < time <= t)
            if spend > limit:
                if not any(t - hour < earlier for earlier in over):
                    found.append((buyer, t, spend))
                over[t] = spend
    return sorted(found)


def burst_rows(seed: int, n: int = 400):
    """Invented purchases: busy and quiet addresses, refunds, and sums exactly at the limit or an hour apart."""
    rng = random.Random(seed)
    at = lambda minutes, price, who: ("p", None if price is None else Decimal(price), START + datetime.timedelta(minutes=minutes), None, who)
    rows = [at(rng.randrange(6_000), rng.choice([None, -80, 20, 90, 240]), "busy" if k % 3 else f"b{k % 5}") for k in range(n)]
    rows += [at(0, 500, "at limit"), at(0, 300, "an hour apart"), at(60, 300, "an hour apart"), at(0, 300, "within"), at(59, 300, "within")]
    rows += [at(60 * k, 501, "hourly") for k in range(4)] + [at(59 * k, 501, "one long burst") for k in range(9)] + [at(1, 900, None)]
    return [*rows, rows[1], ("p", Decimal(600), datetime.datetime(1969, 12, 31, 23, 30), None, "old"), ("p", Decimal(600), datetime.datetime(1970, 1, 1, 0, 20), None, "old")]


def test_bursts_equal_a_plain_model(spark):
    rows = burst_rows(3)
    found = buyers.spend_bursts(spark.createDataFrame(rows, schemas.PURCHASES).repartition(4)).collect()
    assert sorted(map(tuple, found)) == bursts_of(rows)


def test_bursts_around_midnight_equal_a_plain_model(spark):
    rng = random.Random(9)
    # Invented purchases within three hours of midnight, when one day's bursts reach into the next.
    night = lambda: START + datetime.timedelta(days=rng.randrange(1, 5), minutes=rng.randrange(-180, 180))
    rows = [("p", Decimal(rng.choice([60, 200, 450])), night(), None, f"b{k % 6}") for k in range(300)]
    purchases = spark.createDataFrame(rows, schemas.PURCHASES).repartition(4)
    assert sorted(map(tuple, buyers.spend_bursts(purchases).collect())) == bursts_of(rows)
