"""Category and product reports over the typed purchase log.

Every function takes and returns DataFrames and stays lazy; the ``run_*``
functions read the tables of a folder and apply them.  Category and product
text is compared exactly: case, white space and Unicode matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import aggregate as agg
from basketry.operators import ranking
from basketry.schemas import MONEY, PURCHASE_COLUMNS
from basketry.sources.tables import read_purchases

DEFAULT_N = 10

# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------


def top_categories(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` categories with most purchases; ties by category ascending."""
    return ranking.top_n(agg.category_counts(purchases), "count", ["category"], n)


def rank_products(purchases: DataFrame) -> DataFrame:
    """Every (category, product) with its count and 1-based ``row_number`` in the category."""
    ranked = ranking.rank_large_groups(agg.product_counts(purchases), ["category"], "count", ["product_name"])
    return ranked.select("category", "product_name", "count", "row_number")


def top_products(purchases: DataFrame, n: int = DEFAULT_N, strict: bool = False, with_rank: bool = False) -> DataFrame:
    """Each category's ``n`` most purchased products (``n - 1`` with ``strict``).

    ``strict=True, with_rank=True`` keeps ranks 1 to n-1 with a ``row_number``
    column, the ranked product report.
    """
    out = ranking.top_n_per_group(
        agg.product_counts(purchases),
        ["category"],
        "count",
        ["product_name"],
        n,
        rank_column="row_number" if with_rank else None,
        strict=strict,
    )
    cols = ["category", "product_name", "count"] + (["row_number"] if with_rank else [])
    return out.select(*cols)


def top_products_ranked(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Ranks 1 to n-1 of each category's products, with the rank."""
    return top_products(purchases, n, strict=True, with_rank=True)


def top_categories_with_ties(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Categories with a count at least the n-th largest, with competition ``rank``."""
    return ranking.top_n_with_ties(agg.category_counts(purchases), "count", n).select("category", "count", "rank")


def top_categories_by_spend(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` categories taking the most money, with ``spend`` and ``purchases``."""
    totals = agg.category_spend_totals(purchases)
    return ranking.top_n(totals, "spend", ["category"], n).select("category", "spend", "purchases")


def top_products_by_spend(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Each category's ``n`` products taking the most money."""
    totals = (
        purchases.where(F.col("category").isNotNull())
        .groupBy("category", "product_name")
        .agg(agg.exact_spend(), agg.row_count("purchases"))
    )
    return ranking.top_n_per_group(totals, ["category"], "spend", ["product_name"], n).select(
        "category", "product_name", "spend", "purchases"
    )


def top_spending_addresses(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` address texts with the largest exact spend."""
    return ranking.top_n(agg.spend_by_ip(purchases), "total_purchases", ["ip_address"], n)


def merge_top_products(parts: list[DataFrame], n: int = DEFAULT_N) -> DataFrame:
    """Merge per-part top-N product tables (each counting its products fully)."""
    return ranking.merge_top_n(parts, ["category"], "count", ["product_name"], n).select(
        "category", "product_name", "count"
    )


def top_categories_deduplicated(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Top categories counting identical repeated rows once."""
    distinct_rows = purchases.select(*PURCHASE_COLUMNS).distinct()
    return top_categories(distinct_rows, n)


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Rows occurring more than once (all five columns equal), with ``copies``."""
    return (
        purchases.groupBy(*PURCHASE_COLUMNS)
        .agg(agg.row_count("copies"))
        .where(F.col("copies") > 1)
    )


def category_share(purchases: DataFrame) -> DataFrame:
    """Each category's fraction of all purchases and of all spend.

    One aggregate per category, the null category included, carries
    everything: the totals are sums over that small table (scalar subqueries
    that reuse its exchange), so the log is scanned once.
    """
    per = purchases.groupBy("category").agg(agg.row_count("_rows"), F.sum("product_price").alias("_spend"))
    all_rows = per.select(F.sum("_rows")).scalar()
    all_spend = per.select(F.sum("_spend")).scalar()
    spend_share = F.when(
        all_spend.isNotNull() & (all_spend != 0),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("double") / all_spend.cast("double"),
    )
    # A filter on the category alone would move below the aggregate, which would then differ
    # from the one that the totals reuse.
    named = F.when(F.col("_rows") > 0, F.col("category")).isNotNull()
    return per.where(named).select(
        "category",
        (F.col("_rows") / all_rows).cast("double").alias("purchase_share"),
        spend_share.alias("spend_share"),
    )


def category_price_stats(purchases: DataFrame) -> DataFrame:
    """Priced count, exact min and max, and mean price per category."""
    return (
        purchases.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("product_price").alias("priced"),
            F.min("product_price").cast(MONEY).alias("min_price"),
            F.max("product_price").cast(MONEY).alias("max_price"),
            (F.sum("product_price").cast("double") / F.count("product_price")).alias("mean_price"),
        )
    )


def category_product_diversity(purchases: DataFrame) -> DataFrame:
    """Distinct products per category and the top product's share of purchases.

    Works from per-(category, product) counts, so no distinct set of a hot
    category is ever held in one place.
    """
    pc = agg.product_counts(purchases)
    return pc.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("count").alias("purchases"),
        (F.max("count") / F.sum("count")).cast("double").alias("top_share"),
    )


def product_category_spread(purchases: DataFrame) -> DataFrame:
    """Products sold under two or more categories, with their busiest category."""
    pc = agg.product_counts(purchases)
    top = F.min_by(F.col("category"), F.struct(-F.col("count"), F.col("category")))
    return (
        pc.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("categories"),
            F.sum("count").alias("purchases"),
            top.alias("top_category"),
        )
        .where(F.col("categories") >= 2)
    )


def category_variants(purchases: DataFrame) -> DataFrame:
    """Category spellings sharing a normal form (trimmed, lower-cased).

    White space is trimmed with the Unicode ``\\s`` class and lower-casing
    follows Unicode rules.  The per-spelling counts are aggregated first, so
    the ``variants`` array holds distinct spellings only.
    """
    per = agg.category_counts(purchases)
    normal = F.lower(F.regexp_replace(F.col("category"), r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+\z", ""))
    return (
        per.withColumn("normal_form", normal)
        .groupBy("normal_form")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("count").alias("purchases"),
            F.sort_array(F.collect_list("category")).alias("variants"),
        )
        .where(F.col("spellings") >= 2)
    )


def address_activity(purchases: DataFrame) -> DataFrame:
    """Per address text: purchases, spend, first and last time, distinct categories.

    The log is summed by (address, category) first, so a hot address never holds a set of
    categories in one task, and then by address.
    """
    pairs = purchases.where(F.col("ip_address").isNotNull()).groupBy("ip_address", "category").agg(
        agg.row_count("purchases"),
        agg.exact_spend(),
        F.min("purchase_date").alias("first_seen"),
        F.max("purchase_date").alias("last_seen"),
    )
    return pairs.groupBy("ip_address").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("spend").cast("decimal(38,12)").alias("spend"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("category").alias("categories"),
    )


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def run_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.category_counts(read_purchases(spark, folder))


def run_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.product_counts(read_purchases(spark, folder)).select("category", "product_name", "count")


def run_spend_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    return agg.spend_by_ip(read_purchases(spark, folder))


def run_rank_products(spark: SparkSession, folder: str) -> DataFrame:
    return rank_products(read_purchases(spark, folder))


def run_top_categories(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_categories(read_purchases(spark, folder), n)


def run_top_products_ranked(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_products_ranked(read_purchases(spark, folder), n)


def run_top_products(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_products(read_purchases(spark, folder), n)


def run_top_categories_with_ties(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_categories_with_ties(read_purchases(spark, folder), n)


def run_category_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    return agg.category_spend_totals(read_purchases(spark, folder))


def run_top_categories_by_spend(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_categories_by_spend(read_purchases(spark, folder), n)


def run_top_products_by_spend(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_products_by_spend(read_purchases(spark, folder), n)


def run_top_spending_addresses(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_spending_addresses(read_purchases(spark, folder), n)


def run_top_categories_deduplicated(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_categories_deduplicated(read_purchases(spark, folder), n)


def run_duplicate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_purchases(read_purchases(spark, folder))


def run_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return category_share(read_purchases(spark, folder))


def run_category_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return category_price_stats(read_purchases(spark, folder))


def run_category_product_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return category_product_diversity(read_purchases(spark, folder))


def run_product_category_spread(spark: SparkSession, folder: str) -> DataFrame:
    return product_category_spread(read_purchases(spark, folder))


def run_category_variants(spark: SparkSession, folder: str) -> DataFrame:
    return category_variants(read_purchases(spark, folder))


def run_address_activity(spark: SparkSession, folder: str) -> DataFrame:
    return address_activity(read_purchases(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their own names.
# --------------------------------------------------------------------------

CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS count FROM purchases WHERE category IS NOT NULL GROUP BY category
"""

PRODUCT_COUNTS_SQL = """
SELECT category, product_name, count(*) AS count
FROM purchases WHERE category IS NOT NULL GROUP BY category, product_name
"""

SPEND_BY_IP_SQL = """
SELECT ip_address, coalesce(sum(product_price), 0)::DECIMAL(38,12) AS total_purchases
FROM purchases WHERE ip_address IS NOT NULL GROUP BY ip_address
"""

RANK_PRODUCTS_SQL = """
SELECT category, product_name, count,
       CAST(row_number() OVER (PARTITION BY category ORDER BY count DESC, product_name) AS INTEGER) AS row_number
FROM (SELECT category, product_name, count(*) AS count
      FROM purchases WHERE category IS NOT NULL GROUP BY category, product_name)
"""

TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS count FROM purchases WHERE category IS NOT NULL
GROUP BY category ORDER BY count DESC, category LIMIT 10
"""

TOP_PRODUCTS_RANKED_SQL = """
SELECT * FROM (""" + RANK_PRODUCTS_SQL + """) WHERE row_number < 10
"""

TOP_PRODUCTS_SQL = """
SELECT category, product_name, count FROM (""" + RANK_PRODUCTS_SQL + """) WHERE row_number <= 10
"""

TOP_CATEGORIES_WITH_TIES_SQL = """
SELECT category, count, rank FROM (
  SELECT category, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank
  FROM (SELECT category, count(*) AS count FROM purchases WHERE category IS NOT NULL GROUP BY category))
WHERE count >= (SELECT min(count) FROM (
  SELECT count(*) AS count FROM purchases WHERE category IS NOT NULL GROUP BY category
  ORDER BY count DESC LIMIT 10))
"""

CATEGORY_SPEND_TOTALS_SQL = """
SELECT category, count(*) AS purchases, count(product_price) AS priced,
       coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend
FROM purchases WHERE category IS NOT NULL GROUP BY category
"""

TOP_CATEGORIES_BY_SPEND_SQL = """
SELECT category, spend, purchases FROM (""" + CATEGORY_SPEND_TOTALS_SQL + """)
ORDER BY spend DESC, category LIMIT 10
"""

TOP_PRODUCTS_BY_SPEND_SQL = """
SELECT category, product_name, spend, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY spend DESC, product_name) AS rn FROM (
    SELECT category, product_name, coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend, count(*) AS purchases
    FROM purchases WHERE category IS NOT NULL GROUP BY category, product_name))
WHERE rn <= 10
"""

TOP_SPENDING_ADDRESSES_SQL = """
SELECT ip_address, total_purchases FROM (""" + SPEND_BY_IP_SQL + """)
ORDER BY total_purchases DESC, ip_address LIMIT 10
"""

TOP_CATEGORIES_DEDUPLICATED_SQL = """
SELECT category, count(*) AS count FROM (SELECT DISTINCT * FROM (
  SELECT product_name, product_price, purchase_date, category, ip_address FROM purchases))
WHERE category IS NOT NULL GROUP BY category ORDER BY count DESC, category LIMIT 10
"""

DUPLICATE_PURCHASES_SQL = """
SELECT product_name, product_price, purchase_date, category, ip_address, count(*) AS copies
FROM purchases GROUP BY ALL HAVING count(*) > 1
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT category, count(product_price) AS priced, min(product_price) AS min_price,
       max(product_price) AS max_price, CAST(sum(product_price) AS DOUBLE) / count(product_price) AS mean_price
FROM purchases WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_PRODUCT_DIVERSITY_SQL = """
SELECT category, count(*) AS products, sum(count)::BIGINT AS purchases,
       CAST(max(count) AS DOUBLE) / sum(count) AS top_share
FROM (SELECT category, product_name, count(*) AS count FROM purchases
      WHERE category IS NOT NULL GROUP BY category, product_name)
GROUP BY category
"""

PRODUCT_CATEGORY_SPREAD_SQL = """
SELECT product_name, count(*) AS categories, sum(count)::BIGINT AS purchases,
       arg_min(category, (-count, category)) AS top_category
FROM (SELECT category, product_name, count(*) AS count FROM purchases
      WHERE category IS NOT NULL GROUP BY category, product_name)
GROUP BY product_name HAVING count(*) >= 2
"""

ADDRESS_ACTIVITY_SQL = """
SELECT ip_address, count(*) AS purchases, coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend,
       min(purchase_date) AS first_seen, max(purchase_date) AS last_seen,
       count(DISTINCT category) AS categories
FROM purchases WHERE ip_address IS NOT NULL GROUP BY ip_address
"""

CATEGORY_SHARE_SQL = """
SELECT category, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM purchases) AS purchase_share,
       CASE WHEN (SELECT sum(product_price) FROM purchases) <> 0
            THEN CAST(coalesce(sum(product_price), 0) AS DOUBLE) / CAST((SELECT sum(product_price) FROM purchases) AS DOUBLE)
       END AS spend_share
FROM purchases WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_VARIANTS_SQL = """
SELECT normal_form, count(*) AS spellings, sum(n)::BIGINT AS purchases, list(category ORDER BY category) AS variants
FROM (SELECT category, count(*) AS n,
             lower(trim(category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
               || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194)
               || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
               || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS normal_form
      FROM purchases WHERE category IS NOT NULL GROUP BY category)
GROUP BY normal_form HAVING count(*) >= 2
"""
