"""Products bought together and product prices against plain Python, with hot keys among them."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from basketry import schemas
from basketry.operators import baskets

START = datetime.datetime(2020, 1, 1)


def _bought(spark, pairs):
    rows = [(product, None, START, None, buyer) for buyer, product in pairs]
    return spark.createDataFrame(rows, schemas.PURCHASES)


def _together(pairs, n: int) -> dict[str, list[tuple[str, int]]]:
    """Brute force: every product's best others."""
    owned, common = defaultdict(set), defaultdict(Counter)
    for buyer, product in pairs:
        if buyer is not None:
            owned[buyer].add(product)
    for items in owned.values():
        for a in items:
            common[a].update(items - {a})
    return {a: sorted(others.items(), key=lambda x: (-x[1], x[0].encode()))[:n] for a, others in common.items() if others}


def test_pairs_are_cut_to_the_best_before_large_buyers_add_theirs(spark):
    pairs = [(f"b{k}", f"p{k % 7}") for k in range(40)] + [("b0", f"p{k}") for k in range(9)]
    _, holdings = baskets.numbered_items(_bought(spark, pairs), "ip_address", "product_name")
    plan = baskets.partners_in_common(holdings, 4, large_owner=3)._jdf.queryExecution().optimizedPlan().toString()
    listed = plan.split("Union", 1)[1]
    assert listed.index("Window ") < listed.index("Join ")


def test_votes_add_up_within_blocks_of_owners(spark, monkeypatch):
    rng = random.Random(7)
    held = {f"o{k}": set(rng.sample(range(60), rng.choice([1, 3, 9, 55]))) for k in range(80)}
    votes = {(a, b): rng.randint(1, 5) for a in range(50) for b in rng.sample(range(70), 12) if a != b}
    expected = {}
    for owner, items in held.items():
        sums = Counter()
        for (a, b), more in votes.items():
            sums[b] += more * (a in items and b not in items)
        expected[owner] = (len(items), sorted((b for b in sums if sums[b]), key=lambda b: (-sums[b], b))[:4])
    holdings = spark.createDataFrame([(o, i) for o, items in held.items() for i in items], "owner string, number bigint")
    listed = spark.createDataFrame([(*pair, more) for pair, more in votes.items()], "number bigint, other bigint, votes bigint")
    monkeypatch.setattr(baskets, "BLOCK_HOLDINGS", 300)
    best = baskets.best_by_votes(holdings, listed, 4)
    assert {r["owner"]: (r["held"], r["numbers"]) for r in best.collect()} == expected
    # Only holdings and the lists of votes are shuffled, never the votes that an owner's items add up to.
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Exchange" not in plan.split("FlatMapCoGroupsInArrow")[0]

    # An owner whose items fill several pieces.
    monkeypatch.setattr(baskets, "PIECE_HOLDINGS", 7)
    pairs = pa.table(dict(zip(("owner", "number"), zip(*[(o, i) for o, items in held.items() for i in items]))))
    lists = defaultdict(lambda: ([], []))
    for (a, b), more in votes.items():
        lists[a][0].append(b), lists[a][1].append(more)
    lists = pa.table({"item": list(lists), "others": [x for x, _ in lists.values()], "votes": [x for _, x in lists.values()]})
    found = baskets._best_of_block(pairs, lists, 4).to_pylist()
    assert {r["owner"]: (r["held"], r["numbers"]) for r in found} == expected
