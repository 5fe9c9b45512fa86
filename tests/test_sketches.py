"""Approximate reports stay within their stated error bounds on skewed input."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from basketry import schemas
from basketry.plans import sketches


@pytest.fixture(scope="module")
def skewed(spark):
    # Invented purchases: one category holds a third of all rows, a long tail
    # of rare categories follows, and one category sells a single product.
    rnd = random.Random(11)
    rows = []
    for i in range(30000):
        if i % 3 == 0:
            cat = "hot"
        elif i % 1000 == 1:
            cat = "solo"
        else:
            cat = f"c{int(rnd.paretovariate(1.2)) % 400}"
        product = "only" if cat == "solo" else f"p{int(rnd.paretovariate(1.1)) % 3000}"
        price = Decimal(rnd.randrange(1, 100000)) / 100
        rows.append((product, price, None, cat, "1.2.3.4"))
    return rows, spark.createDataFrame(rows, schemas.PURCHASES).repartition(6)


def test_approx_top_categories_bounds(skewed):
    rows, df = skewed
    exact = Counter(r[3] for r in rows)
    total, eps, n = len(rows), 0.001, 10
    c = sorted(exact.values(), reverse=True)[n - 1]
    got = {r["category"]: r["count"] for r in sketches.approx_top_categories(df, n, eps).collect()}
    assert len(got) == n and "hot" in got
    for cat, est in got.items():
        assert abs(est - exact[cat]) <= eps * total
        assert exact[cat] >= c - 2 * eps * total
    for cat, cnt in exact.items():
        if cnt > c + 2 * eps * total:
            assert cat in got


def test_approx_top_products_bounds_per_category(skewed):
    rows, df = skewed
    eps = 0.001
    got = sketches.approx_top_products_per_category(df, 10, eps).collect()
    exact = Counter((r[3], r[0]) for r in rows)
    per_cat = Counter(r[3] for r in rows)
    for r in got:
        assert abs(r["count"] - exact[(r["category"], r["product_name"])]) <= eps * per_cat[r["category"]]


def test_price_quantiles_are_actual_prices_near_their_rank(skewed):
    rows, df = skewed
    prices: dict[str, list[Decimal]] = {}
    for r in rows:
        prices.setdefault(r[3], []).append(r[1])
    for r in sketches.approx_price_quantiles_per_category(df).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_products_within_tolerance(skewed):
    rows, df = skewed
    exact: dict[str, set] = {}
    for r in rows:
        exact.setdefault(r[3], set()).add(r[0])
    got = {r["category"]: r["products"] for r in sketches.approx_distinct_products_per_category(df).collect()}
    assert got["solo"] == 1
    errors = [abs(got[c] - len(s)) / len(s) for c, s in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_flat_tails_still_give_n_rows(spark):
    # Invented log: a category whose 3,000 products are each bought once, and
    # 3,000 categories bought once each; exact counts can never reach a counter.
    rows = [(f"p{i}", None, None, "flat", "1.2.3.4") for i in range(3000)]
    rows += [("x", None, None, f"c{i}", "1.2.3.4") for i in range(3000)]
    df = spark.createDataFrame(rows, schemas.PURCHASES).repartition(3)
    eps = 0.001
    prods = sketches.approx_top_products_per_category(df, 10, eps).where("category = 'flat'").collect()
    assert len(prods) == 10 and all(abs(r["count"] - 1) <= eps * 3000 for r in prods)
    cats = sketches.approx_top_categories(df, 10, eps).collect()
    assert len(cats) == 10 and all(abs(r["count"] - (3000 if r["category"] == "flat" else 1)) <= eps * 6000 for r in cats)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_on_given_tables_meet_their_bounds(spark, data_root, scale):
    import os
    from collections import defaultdict

    import pyarrow.parquet as pq

    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "purchases.parquet"), columns=["category", "product_name", "product_price"]).to_pylist()
    rows = [r for r in table if r["category"] is not None]
    exact = Counter((r["category"], r["product_name"]) for r in rows)
    per_cat = Counter(r["category"] for r in rows)
    counts_by_cat = defaultdict(list)
    for (cat, _), n in exact.items():
        counts_by_cat[cat].append(n)
    got = defaultdict(dict)
    for r in sketches.run_approx_top_products_per_category(spark, folder).collect():
        got[r["category"]][r["product_name"]] = r["count"]
    for cat, values in counts_by_cat.items():
        values.sort(reverse=True)
        e = 0.001 * per_cat[cat]
        c = values[min(10, len(values)) - 1]
        assert len(got[cat]) == min(10, len(values))
        for product, est in got[cat].items():
            true = exact[(cat, product)]
            assert abs(est - true) <= e and true >= c - 2 * e
        assert all(p in got[cat] for (k, p), n in exact.items() if k == cat and n > c + 2 * e)
    distinct = defaultdict(set)
    prices = defaultdict(list)
    for r in rows:
        distinct[r["category"]].add(r["product_name"])
        if r["product_price"] is not None:
            prices[r["category"]].append(r["product_price"])
    est = {r["category"]: r["products"] for r in sketches.run_approx_distinct_products_per_category(spark, folder).collect()}
    assert all(abs(est[k] - len(v)) <= 0.15 * len(v) for k, v in distinct.items())
    for r in sketches.run_approx_price_quantiles_per_category(spark, folder).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
