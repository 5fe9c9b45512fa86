"""Counting and exact spend aggregates over the purchase log.

All aggregates are declarative ``groupBy``/``agg``: Spark plans a partial
(map-side) hash aggregate before the shuffle, so a key holding a third of all
rows still ships one partial row per map task.  Sums are exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schemas import MONEY


def row_count(name: str = "count") -> Column:
    return F.count(F.lit(1)).alias(name)


def exact_spend(price: str = "product_price", name: str = "spend") -> Column:
    """Exact sum of non-null prices; 0 when every price is null."""
    return F.coalesce(F.sum(price), F.lit(0).cast(MONEY)).cast(MONEY).alias(name)


def non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count", skip_null: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct key, repeats included; rows with null in ``skip_null`` left out."""
    return non_null(df, skip_null).groupBy(*keys).agg(row_count(name))


def category_counts(purchases: DataFrame) -> DataFrame:
    """``category, count``: purchases per non-null category, keys exact."""
    return count_by(purchases, ["category"], skip_null=["category"])


def product_counts(purchases: DataFrame) -> DataFrame:
    """``category, product_name, count``: purchases per category and product."""
    return count_by(purchases, ["category", "product_name"], skip_null=["category"])


def spend_by_ip(purchases: DataFrame) -> DataFrame:
    """``ip_address, total_purchases``: exact spend per non-null address text."""
    return (
        purchases.where(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(exact_spend(name="total_purchases"))
    )


def spend_by_country(located: DataFrame, amount: str = "product_price") -> DataFrame:
    """``country_name, total_purchases``: exact spend per country of located rows."""
    return located.groupBy("country_name").agg(exact_spend(amount, name="total_purchases"))


def category_spend_totals(purchases: DataFrame) -> DataFrame:
    """``category, purchases, priced, spend`` per non-null category."""
    return (
        purchases.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            row_count("purchases"),
            F.count("product_price").alias("priced"),
            exact_spend(),
        )
    )
