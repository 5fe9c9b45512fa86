"""Top-N operators: ties, small N, strict cut, merging, ties kept at the cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import ranking
from basketry.plans import counts


@pytest.fixture(scope="module")
def scores(spark):
    # Invented (group, key, score) rows with ties at every cut.
    rows = [("g1", k, s) for k, s in [("b", 5), ("a", 5), ("c", 4), ("d", 4), ("e", 1)]]
    rows += [("g2", "x", 2), ("g2", "Y", 2), ("g3", "only", 9)]
    return spark.createDataFrame(rows, "grp string, key string, score bigint")


def test_top_n_breaks_ties_by_key(scores):
    got = [r["key"] for r in ranking.top_n(scores, "score", ["key"], 3).collect()]
    assert got == ["only", "a", "b"]


@pytest.mark.parametrize("bad", [0, -1, 1.5, True])
def test_n_below_one_is_an_error(scores, bad):
    with pytest.raises(ValueError):
        ranking.top_n(scores, "score", ["key"], bad)


def test_top_n_per_group_and_strict(scores):
    keep = ranking.top_n_per_group(scores, ["grp"], "score", ["key"], 2)
    assert sorted((r["grp"], r["key"]) for r in keep.collect()) == [("g1", "a"), ("g1", "b"), ("g2", "Y"), ("g2", "x"), ("g3", "only")]
    strict = ranking.top_n_per_group(scores, ["grp"], "score", ["key"], 2, rank_column="rn", strict=True)
    assert sorted((r["grp"], r["key"], r["rn"]) for r in strict.collect()) == [("g1", "a", 1), ("g2", "Y", 1), ("g3", "only", 1)]
    assert ranking.top_n_per_group(scores, ["grp"], "score", ["key"], 1, strict=True).count() == 0


def test_group_limit_runs_before_the_shuffle(scores):
    plan = ranking.top_n_per_group(scores, ["grp"], "score", ["key"], 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_merge_of_disjoint_parts_equals_whole(scores):
    whole = ranking.top_n_per_group(scores, ["grp"], "score", ["key"], 2)
    parts = [scores.where(F.col("key") < "c"), scores.where(F.col("key") >= "c")]
    partial = [ranking.top_n_per_group(p, ["grp"], "score", ["key"], 2) for p in parts]
    merged = ranking.merge_top_n(partial, ["grp"], "score", ["key"], 2)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_ties_at_the_cut_are_kept_with_competition_rank(scores):
    ranked = {r["key"]: r["rank"] for r in ranking.top_n_with_ties(scores, "score", 4).collect()}
    assert ranked == {"only": 1, "a": 2, "b": 2, "c": 4, "d": 4}


def test_top_products_is_ranked_report_at_n_plus_one(spark, data_root):
    purchases = spark.read.parquet(f"{data_root}/odd/purchases.parquet")
    a = counts.top_products(purchases, 10)
    b = counts.top_products_ranked(purchases, 11).drop("row_number")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_empty_log_gives_empty_reports(spark):
    from basketry import schemas

    empty = spark.createDataFrame([], schemas.PURCHASES)
    assert counts.top_categories(empty).count() == 0
    assert counts.top_products(empty).count() == 0
    assert counts.top_categories_with_ties(empty).count() == 0
    assert counts.top_products_ranked(empty, 1).count() == 0


def test_overflowing_spend_raises_instead_of_going_null(spark):
    from decimal import Decimal

    from basketry import schemas
    from basketry.operators import aggregate as agg

    big = Decimal("9" * 26 + "." + "9" * 12)  # invented: the largest decimal(38,12) price
    df = spark.createDataFrame([("p", big, None, "c", "1.2.3.4")] * 2, schemas.PURCHASES)
    with pytest.raises(Exception, match="(?i)overflow|NUMERIC_VALUE_OUT_OF_RANGE|DECIMAL"):
        agg.category_spend_totals(df).collect()
