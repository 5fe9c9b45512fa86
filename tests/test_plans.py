"""Physical plans have the shape the reports rely on at scale."""

from __future__ import annotations

import os

import pytest

from basketry.operators import geo
from basketry.plans import counts, geography, ingest
from basketry.sources.tables import read_networks, read_purchase_lines, read_purchases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_global_top_n_is_take_ordered_and_scan_is_pruned(spark, folder):
    plan = _plan(counts.top_categories(read_purchases(spark, folder)))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<category:string>" in plan


def test_per_group_top_n_limits_before_the_shuffle(spark, folder):
    plan = _plan(counts.top_products(read_purchases(spark, folder)))
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan


def test_located_spend_reads_two_columns_and_never_loops(spark, folder):
    plan = _plan(geography.top_countries(read_purchases(spark, folder), read_networks(spark, folder)))
    assert "ReadSchema: struct<product_price:decimal(38,12),ip_address:string>" in plan
    for bad in ("NestedLoop", "CartesianProduct", "EvalPython"):
        assert bad not in plan
    geo.clear_location_lookups()


def test_strict_validation_survives_column_pruning(spark, folder):
    typed = ingest.type_purchase_lines(read_purchase_lines(spark, folder)).select("category")
    assert "raise_error" in _plan(typed)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    purchases, networks = read_purchases(spark, folder), read_networks(spark, folder)
    spread = purchases.repartition(13)
    for report in (counts.top_categories, counts.top_products, counts.top_products_ranked, counts.top_categories_with_ties):
        assert sorted(map(tuple, report(purchases).collect())) == sorted(map(tuple, report(spread).collect()))
    for report in (geography.top_countries, geography.top_countries_preaggregated, geography.largest_purchases_per_country):
        a = report(purchases, networks).collect()
        b = report(spread, networks.repartition(5)).collect()
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    geo.clear_location_lookups()
