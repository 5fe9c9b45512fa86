"""Reports over a few invented purchases, with results worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import ranking
from basketry.plans import counts, geography, timeline
from tests.conftest import bag

DAY = datetime.datetime


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        ("ball", Decimal(6), DAY(2020, 1, 31, 23), "toys", "10.1.0.5"),
        ("ball", Decimal(2), DAY(2020, 2, 1, 0), "toys", "10.1.0.5"),
        ("kite", None, DAY(2020, 2, 1, 1), "toys", "10.2.0.5"),
        ("kite", Decimal(1), DAY(2020, 4, 1, 1), "Toys ", "10.2.0.5"),
        ("saw", Decimal(1), DAY(2020, 4, 1, 2), None, "10.2.0.5"),
        ("saw", Decimal(9), DAY(2020, 4, 1, 2), None, "99.9.9.9"),
        ("kite", Decimal(1), DAY(2020, 4, 2, 2), "toys", None),
    ]
    return spark.createDataFrame(rows, schemas.PURCHASES)


@pytest.fixture(scope="module")
def networks(spark):
    return spark.createDataFrame([("10.1.0.0/16", "aa", "Aland"), ("10.2.0.0/16", "bb", "Bland")], schemas.NETWORKS)


def test_shares_count_rows_without_category_in_the_totals(purchases):
    assert bag(counts.category_share(purchases).collect()) == bag([("toys", 4 / 7, 9 / 20), ("Toys ", 1 / 7, 1 / 20)])


def test_variants_differ_in_case_or_outer_white_space(purchases):
    assert bag(counts.category_variants(purchases).collect()) == bag([("toys", 2, 5, ["Toys ", "toys"])])


def test_a_month_without_purchases_counts_as_zero(purchases):
    month = lambda m: datetime.date(2020, m, 1)
    expected = [("toys", month(1), 1, 0, 1), ("toys", month(2), 2, 1, 1), ("toys", month(4), 1, 0, 1), ("Toys ", month(4), 1, 0, 1)]
    assert bag(timeline.category_month_over_month(purchases).collect()) == bag(expected)


def test_rollup_keeps_a_null_category_apart_from_subtotals(purchases, networks):
    expected = [
        ("Aland", "toys", 2, Decimal(8), 2), ("Bland", "toys", 2, Decimal(0), 1), ("Bland", "Toys ", 2, Decimal(1), 1),
        ("Bland", None, 2, Decimal(1), 1), ("Aland", None, 1, Decimal(8), 2), ("Bland", None, 1, Decimal(2), 3), (None, None, 0, Decimal(10), 5),
    ]
    assert bag(geography.country_category_spend_rollup(purchases, networks).collect()) == bag(expected)


def test_running_spend_adds_up_days(purchases, networks):
    day = datetime.date
    expected = [
        ("Aland", day(2020, 1, 31), Decimal(6), Decimal(6)), ("Aland", day(2020, 2, 1), Decimal(2), Decimal(8)),
        ("Bland", day(2020, 2, 1), Decimal(0), Decimal(0)), ("Bland", day(2020, 4, 1), Decimal(2), Decimal(2)),
    ]
    assert bag(geography.running_country_spend(purchases, networks).collect()) == bag(expected)


def test_ranks_across_ranges_are_those_of_one_window(spark):
    # One group holds nearly all rows, with many ties and a missing name.
    rows = spark.range(5_000).select(
        F.when(F.col("id") % 50 == 0, "small").otherwise("large").alias("category"),
        F.when(F.col("id") != 7, F.format_string("p%04d", F.col("id"))).alias("product_name"),
        (F.col("id") % 9).alias("count"),
    )
    args = (["category"], "count", ["product_name"])
    assert bag(ranking.rank_large_groups(rows, *args).collect()) == bag(ranking.rank_within(rows, *args).collect())
