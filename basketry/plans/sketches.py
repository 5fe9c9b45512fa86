"""Approximate reports in bounded memory.

* Top-N by frequency uses the mergeable Misra-Gries summaries of
  ``operators.heavy_hitters``: every estimate undercounts its key by at most
  ``e * R`` (R = rows of the group), so the top N by estimate holds every key
  whose true count clears the N-th largest by ``2 e R`` and none that falls
  short of it by as much.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
  group) and distinct counts its HyperLogLog++ ``approx_count_distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import ranking
from basketry.operators.heavy_hitters import heavy_hitters
from basketry.sources.tables import read_purchases

DEFAULT_N = 10
DEFAULT_EPSILON = 0.001
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01


def approx_top_categories(purchases: DataFrame, n: int = DEFAULT_N, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """Approximate top ``n`` categories by purchases from Misra-Gries summaries."""
    ranking.check_n(n)
    est = heavy_hitters(purchases.where(F.col("category").isNotNull()), ["category"], epsilon, keep=n)
    return ranking.top_n(est, "count", ["category"], n)


def approx_top_products_per_category(
    purchases: DataFrame, n: int = DEFAULT_N, epsilon: float = DEFAULT_EPSILON
) -> DataFrame:
    """Approximate top ``n`` products of each category, bounded memory per category."""
    ranking.check_n(n)
    est = heavy_hitters(
        purchases.where(F.col("category").isNotNull()), ["category", "product_name"], epsilon, keep=n
    )
    return ranking.top_n_per_group(est, ["category"], "count", ["product_name"], n).select(
        "category", "product_name", "count"
    )


def approx_price_quantiles_per_category(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category.

    Each value is an actual price whose rank is within ``n / accuracy`` of the
    exact rank.
    """
    priced = purchases.where(F.col("category").isNotNull() & F.col("product_price").isNotNull())
    found = priced.groupBy("category").agg(F.percentile_approx("product_price", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    # Spark estimates in doubles, which hold 15 digits: take the actual price next to each.
    nearest = [
        F.min_by("product_price", F.struct(F.abs(F.col("product_price").cast("double") - F.col("_q")[k].cast("double")), F.col("product_price"))).alias(name)
        for k, name in enumerate(["p50", "p90", "p99"])
    ]
    return priced.join(found, "category").groupBy("category").agg(*nearest)


def approx_distinct_products_per_category(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct product names per category."""
    return (
        purchases.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.approx_count_distinct("product_name", rsd=rsd).cast("bigint").alias("products"))
    )


def run_approx_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_categories(read_purchases(spark, folder))


def run_approx_top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products_per_category(read_purchases(spark, folder))


def run_approx_price_quantiles_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_per_category(read_purchases(spark, folder))


def run_approx_distinct_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_products_per_category(read_purchases(spark, folder))
