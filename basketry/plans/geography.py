"""Reports that locate purchases by buyer IPv4 address.

All of them build on ``operators.geo.attach_country``: one broadcast (or, past
its size check, shuffled) equi-join on address buckets against disjoint
segments, so each purchase gets at most one country.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.ipv4 import is_valid_ipv4
from basketry.functions.time import utc_day, utc_month
from basketry.operators import aggregate as agg
from basketry.operators import geo, ranking
from basketry.sources.tables import read_networks, read_purchases

DEFAULT_N = 10


def top_countries(purchases: DataFrame, networks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` countries with the largest exact located spend."""
    ranking.check_n(n)
    spend = agg.spend_by_country(geo.locate_purchases(purchases, networks))
    return ranking.top_n(spend, "total_purchases", ["country_name"], n)


def top_countries_preaggregated(purchases: DataFrame, networks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Same answer as ``top_countries``, summing per address text before locating.

    Each distinct address is located once; this wins when buyers repeat, as
    the join then sees one row per address instead of one per purchase.
    """
    ranking.check_n(n)
    per_ip = agg.spend_by_ip(purchases)
    located = geo.locate_purchases(per_ip, networks)
    spend = agg.spend_by_country(located, amount="total_purchases")
    return ranking.top_n(spend, "total_purchases", ["country_name"], n)


def location_coverage(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """One row: all purchases, located ones, and why the others were not."""
    status = geo.location_status(purchases, networks)

    def n_of(name: str):
        return F.count(F.when(F.col("location") == name, F.lit(1))).alias(name)

    return status.agg(
        F.count(F.lit(1)).alias("purchases"),
        n_of("located"),
        n_of("null_address"),
        n_of("invalid_address"),
        n_of("uncovered"),
    )


def unlocated_addresses(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Non-null address texts that get no country, with volume and validity."""
    status = geo.location_status(purchases, networks)
    return (
        status.where(F.col("location").isin("invalid_address", "uncovered"))
        .groupBy("ip_address")
        .agg(agg.row_count("purchases"), agg.exact_spend())
        .select("ip_address", is_valid_ipv4("ip_address").alias("valid"), "purchases", "spend")
    )


def top_countries_per_category(purchases: DataFrame, networks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """For each category, the ``n`` countries spending most on it."""
    located = geo.locate_purchases(purchases.where(F.col("category").isNotNull()), networks)
    spend = located.groupBy("category", "country_name").agg(agg.exact_spend(name="total_purchases"))
    return ranking.top_n_per_group(spend, ["category"], "total_purchases", ["country_name"], n).select(
        "category", "country_name", "total_purchases"
    )


def country_category_counts(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Purchases and exact spend per located country and non-null category."""
    located = geo.locate_purchases(purchases.where(F.col("category").isNotNull()), networks)
    return located.groupBy("country_name", "category").agg(agg.row_count("purchases"), agg.exact_spend())


def top_categories_per_country(purchases: DataFrame, networks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """For each country, its ``n`` categories with most located purchases."""
    located = geo.locate_purchases(purchases.where(F.col("category").isNotNull()), networks)
    counts = agg.count_by(located, ["country_name", "category"])
    return ranking.top_n_per_group(counts, ["country_name"], "count", ["category"], n).select(
        "country_name", "category", "count"
    )


def top_products_per_country(purchases: DataFrame, networks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """For each country, its ``n`` most purchased products over all categories."""
    counts = agg.count_by(geo.locate_purchases(purchases, networks), ["country_name", "product_name"])
    return ranking.top_n_per_group(counts, ["country_name"], "count", ["product_name"], n).select(
        "country_name", "product_name", "count"
    )


def largest_purchases_per_country(purchases: DataFrame, networks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Each country's ``n`` most expensive single located purchases, ranked."""
    ranking.check_n(n)
    located = geo.locate_purchases(purchases.where(F.col("product_price").isNotNull()), networks)
    w = Window.partitionBy("country_name").orderBy(
        F.col("product_price").desc(),
        F.col("purchase_date").asc(),
        F.col("product_name").asc(),
        F.col("category").asc_nulls_first(),
        F.col("ip_address").asc(),
    )
    return (
        located.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .select(
            "country_name", "rank", "product_name", "product_price", "purchase_date", "category", "ip_address"
        )
    )


def country_category_spend_rollup(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Located spend by (country, category), per country, and in total.

    ``level`` is 2 for a pair (null category is a real group), 1 for a
    country subtotal and 0 for the grand total.  Subtotals add up the pairs' sums,
    so each purchase is summed once.
    """
    located = geo.locate_purchases(purchases, networks)
    pairs = located.groupBy("country_name", "category").agg(agg.exact_spend(), agg.row_count("purchases"))
    level = (F.lit(2) - F.grouping("country_name") - F.grouping("category")).cast("int")
    return pairs.rollup("country_name", "category").agg(
        level.alias("level"), F.sum("spend").cast("decimal(38,12)").alias("spend"), F.sum("purchases").alias("purchases")
    )


def monthly_country_spend(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Located spend and purchases per country and UTC calendar month."""
    located = geo.locate_purchases(purchases, networks)
    return located.groupBy("country_name", utc_month("purchase_date").alias("month")).agg(
        agg.exact_spend(name="total_purchases"), agg.row_count("purchases")
    )


def running_country_spend(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Each country's spend per UTC day and its running total to date.

    The running window sees one row per (country, day), never raw purchases.
    """
    located = geo.locate_purchases(purchases, networks)
    daily = located.groupBy("country_name", utc_day("purchase_date").alias("day")).agg(
        agg.exact_spend(name="day_spend")
    )
    w = Window.partitionBy("country_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("to_date", F.sum("day_spend").over(w).cast("decimal(38,12)"))


def country_repeat_buyers(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Per located country: distinct buyer addresses, those that bought more than once, and their share.

    Addresses are counted per (country, address) first, so a busy address is
    one row before the per-country totals.
    """
    per_buyer = agg.count_by(geo.locate_purchases(purchases, networks), ["country_name", "ip_address"])
    return per_buyer.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("count") > 1, F.lit(1))).alias("repeat_buyers"),
        (F.count(F.when(F.col("count") > 1, F.lit(1))) / F.count(F.lit(1))).cast("double").alias("repeat_share"),
    )


def approx_distinct_addresses_per_country(
    purchases: DataFrame, networks: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct address texts per located country."""
    located = geo.locate_purchases(purchases, networks)
    return located.groupBy("country_name").agg(
        F.approx_count_distinct("ip_address", rsd=rsd).cast("bigint").alias("addresses")
    )


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_purchases(spark, folder), read_networks(spark, folder)


def network_release_impact(purchases: DataFrame, networks: DataFrame, release: DataFrame) -> DataFrame:
    """Purchases and spend that a new release of the network table would move.

    One row per pair of differing countries, null where a table places an address nowhere.
    Output: ``old_country, new_country, purchases, spend``.
    """
    paid = purchases.select("ip_address", "product_price")
    placed = geo.attach_country(paid, networks).withColumnRenamed("country_name", "old_country")
    placed = geo.attach_country(placed, release).withColumnRenamed("country_name", "new_country")
    moved = placed.where(~F.col("old_country").eqNullSafe(F.col("new_country")))
    spend = F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(38,12)")
    return moved.groupBy("old_country", "new_country").agg(F.count(F.lit(1)).alias("purchases"), spend.alias("spend"))


def network_release_history(purchases: DataFrame, releases: Sequence[tuple[datetime | None, DataFrame]]) -> DataFrame:
    """Every purchase with the country that the network table in force at its time gives it.

    ``releases`` pairs each release of the network table with the instant from which it is in
    force (None: always).  Naive times are UTC.  Purchases from before the first release, and those
    that theirs places nowhere, have a null ``country_name``.
    """
    instant = lambda start: -(2**63) if start is None else round(start.replace(tzinfo=start.tzinfo or timezone.utc).timestamp() * 1_000_000)
    ordered = sorted(releases, key=lambda release: instant(release[0]))
    begun = sum(((F.unix_micros("purchase_date") >= F.lit(instant(start))).cast("int") for start, _ in ordered), F.lit(0))
    lookup = geo.release_lookup([networks for _, networks in ordered])
    return geo.attach_country(purchases, lookup, release=F.when(begun > 0, begun - 1))


def run_network_release_history(spark: SparkSession, folder: str, changed: datetime = datetime(2019, 7, 1)) -> DataFrame:
    """Locations by ``networks`` until ``changed``, and by its next release from then on."""
    releases = [(None, read_networks(spark, folder)), (changed, read_networks(spark, folder, "networks_clean"))]
    return network_release_history(read_purchases(spark, folder), releases)


def run_network_release_impact(spark: SparkSession, folder: str) -> DataFrame:
    return network_release_impact(
        read_purchases(spark, folder), read_networks(spark, folder), read_networks(spark, folder, "networks_clean")
    )


def run_key_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    return geo.key_by_ip(read_purchases(spark, folder))


def run_network_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return geo.network_ranges(read_networks(spark, folder))


def run_invalid_networks(spark: SparkSession, folder: str) -> DataFrame:
    return geo.invalid_networks(read_networks(spark, folder))


def run_network_nesting(spark: SparkSession, folder: str) -> DataFrame:
    return geo.network_nesting(read_networks(spark, folder))


def run_network_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return geo.network_conflicts(read_networks(spark, folder))


def run_collapse_network_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return geo.collapse_network_ranges(read_networks(spark, folder))


def run_ip_country_join(spark: SparkSession, folder: str) -> DataFrame:
    return geo.attach_country(*_tables(spark, folder), how="left")


def run_located_purchases(spark: SparkSession, folder: str, write_to: str | None = None) -> DataFrame:
    """Located purchases; with ``write_to`` also saved partitioned by country."""
    located = geo.locate_purchases(*_tables(spark, folder))
    if write_to is None:
        return located
    geo.write_located(located, write_to)
    # The declared schema keeps country_name a string whatever the names look like.
    return spark.read.schema(located.schema).parquet(write_to).select(*located.columns)


def run_location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return location_coverage(*_tables(spark, folder))


def run_unlocated_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return unlocated_addresses(*_tables(spark, folder))


def run_spend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return agg.spend_by_country(geo.locate_purchases(*_tables(spark, folder)))


def run_top_countries(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_countries(*_tables(spark, folder), n=n)


def run_top_countries_preaggregated(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_countries_preaggregated(*_tables(spark, folder), n=n)


def run_top_countries_per_category(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_countries_per_category(*_tables(spark, folder), n=n)


def run_country_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return country_category_counts(*_tables(spark, folder))


def run_top_categories_per_country(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_categories_per_country(*_tables(spark, folder), n=n)


def run_top_products_per_country(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_products_per_country(*_tables(spark, folder), n=n)


def run_largest_purchases_per_country(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return largest_purchases_per_country(*_tables(spark, folder), n=n)


def run_country_category_spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return country_category_spend_rollup(*_tables(spark, folder))


def run_monthly_country_spend(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_country_spend(*_tables(spark, folder))


def run_running_country_spend(spark: SparkSession, folder: str) -> DataFrame:
    return running_country_spend(*_tables(spark, folder))


def run_country_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return country_repeat_buyers(*_tables(spark, folder))


def run_approx_distinct_addresses_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_addresses_per_country(*_tables(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their own names.
# The building blocks below are composed into one query per report.
# --------------------------------------------------------------------------


def _ip_key_sql(col: str) -> str:
    parts = [f"TRY_CAST(split_part({col}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = f"regexp_full_match({col}, '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+')" + "".join(
        f" AND {p} <= 255" for p in parts
    )
    return f"CASE WHEN {ok} THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END"


_CIDR = "'^([0-9]+)[.]([0-9]+)[.]([0-9]+)[.]([0-9]+)/([0-9]+)$'"

NETWORK_PARTS_SQL = f"""
net_parts AS (
  SELECT network, country_iso_code, country_name,
         TRY_CAST(regexp_extract(network, {_CIDR}, 1) AS BIGINT) AS o1,
         TRY_CAST(regexp_extract(network, {_CIDR}, 2) AS BIGINT) AS o2,
         TRY_CAST(regexp_extract(network, {_CIDR}, 3) AS BIGINT) AS o3,
         TRY_CAST(regexp_extract(network, {_CIDR}, 4) AS BIGINT) AS o4,
         TRY_CAST(regexp_extract(network, {_CIDR}, 5) AS BIGINT) AS p
  FROM networks
),
net_ok AS (
  SELECT *, coalesce(o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255 AND p <= 32, false) AS well_formed
  FROM net_parts
),
ranges AS (
  SELECT network, country_name, p,
         (o1 * 16777216 + o2 * 65536 + o3 * 256 + o4) // (1::BIGINT << (32 - p)) * (1::BIGINT << (32 - p)) + 1 AS low_ip,
         (o1 * 16777216 + o2 * 65536 + o3 * 256 + o4) // (1::BIGINT << (32 - p)) * (1::BIGINT << (32 - p))
           + (1::BIGINT << (32 - p)) - 2 AS high_ip
  FROM net_ok WHERE well_formed AND p <= 30
)"""

LOCATED_ALL_SQL = (
    NETWORK_PARTS_SQL
    + f""",
pur AS (SELECT product_name, product_price, purchase_date, category, ip_address,
               {_ip_key_sql("ip_address")} AS ip FROM purchases),
owner AS (
  SELECT k.ip, first(r.country_name ORDER BY r.p DESC, r.country_name) AS country_name
  FROM (SELECT DISTINCT ip FROM pur WHERE ip IS NOT NULL) k
  JOIN ranges r ON k.ip BETWEEN r.low_ip AND r.high_ip
  GROUP BY k.ip
),
located_all AS (
  SELECT pur.product_name, pur.product_price, pur.purchase_date, pur.category, pur.ip_address,
         pur.ip, owner.country_name
  FROM pur LEFT JOIN owner ON pur.ip = owner.ip
),
located AS (SELECT * FROM located_all WHERE country_name IS NOT NULL)"""
)

KEY_BY_IP_SQL = f"""
SELECT product_name, product_price, purchase_date, category, ip_address, {_ip_key_sql("ip_address")} AS ip
FROM purchases
"""

NETWORK_RANGES_SQL = "WITH " + NETWORK_PARTS_SQL + """
SELECT network, low_ip, high_ip, country_name FROM ranges
"""

INVALID_NETWORKS_SQL = "WITH " + NETWORK_PARTS_SQL + """
SELECT network, country_iso_code, country_name,
       CASE WHEN NOT well_formed THEN 'malformed' ELSE 'no_hosts' END AS problem
FROM net_ok WHERE NOT well_formed OR p > 30
"""

IP_COUNTRY_JOIN_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT product_name, product_price, purchase_date, category, ip_address, country_name FROM located_all
"""

LOCATED_PURCHASES_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT product_name, product_price, purchase_date, category, ip_address, country_name FROM located
"""

LOCATION_COVERAGE_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT count(*) AS purchases,
       count(*) FILTER (WHERE country_name IS NOT NULL) AS located,
       count(*) FILTER (WHERE ip_address IS NULL) AS null_address,
       count(*) FILTER (WHERE ip_address IS NOT NULL AND ip IS NULL) AS invalid_address,
       count(*) FILTER (WHERE ip IS NOT NULL AND country_name IS NULL) AS uncovered
FROM located_all
"""

UNLOCATED_ADDRESSES_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT ip_address, bool_or(ip IS NOT NULL) AS valid, count(*) AS purchases,
       coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend
FROM located_all WHERE ip_address IS NOT NULL AND country_name IS NULL GROUP BY ip_address
"""

SPEND_BY_COUNTRY_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, coalesce(sum(product_price), 0)::DECIMAL(38,12) AS total_purchases
FROM located GROUP BY country_name
"""

TOP_COUNTRIES_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, coalesce(sum(product_price), 0)::DECIMAL(38,12) AS total_purchases
FROM located GROUP BY country_name ORDER BY total_purchases DESC, country_name LIMIT 10
"""

TOP_COUNTRIES_PER_CATEGORY_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT category, country_name, total_purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_purchases DESC, country_name) AS rn
  FROM (SELECT category, country_name, coalesce(sum(product_price), 0)::DECIMAL(38,12) AS total_purchases
        FROM located WHERE category IS NOT NULL GROUP BY category, country_name))
WHERE rn <= 10
"""

COUNTRY_CATEGORY_COUNTS_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, category, count(*) AS purchases, coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend
FROM located WHERE category IS NOT NULL GROUP BY country_name, category
"""

TOP_CATEGORIES_PER_COUNTRY_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, category, count FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY count DESC, category) AS rn
  FROM (SELECT country_name, category, count(*) AS count FROM located
        WHERE category IS NOT NULL GROUP BY country_name, category))
WHERE rn <= 10
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, product_name, count FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY count DESC, product_name) AS rn
  FROM (SELECT country_name, product_name, count(*) AS count FROM located GROUP BY country_name, product_name))
WHERE rn <= 10
"""

COUNTRY_CATEGORY_SPEND_ROLLUP_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, category, CAST(2 - GROUPING(country_name) - GROUPING(category) AS INTEGER) AS level,
       coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend, count(*) AS purchases
FROM located GROUP BY ROLLUP (country_name, category)
"""

MONTHLY_COUNTRY_SPEND_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, CAST(date_trunc('month', purchase_date AT TIME ZONE 'UTC') AS DATE) AS month,
       coalesce(sum(product_price), 0)::DECIMAL(38,12) AS total_purchases, count(*) AS purchases
FROM located GROUP BY ALL
"""

RUNNING_COUNTRY_SPEND_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, day, day_spend,
       CAST(sum(day_spend) OVER (PARTITION BY country_name ORDER BY day) AS DECIMAL(38,12)) AS to_date
FROM (SELECT country_name, CAST(purchase_date AT TIME ZONE 'UTC' AS DATE) AS day,
             coalesce(sum(product_price), 0)::DECIMAL(38,12) AS day_spend
      FROM located GROUP BY ALL)
"""

TOP_COUNTRIES_PREAGGREGATED_SQL = TOP_COUNTRIES_SQL

COUNTRY_REPEAT_BUYERS_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT country_name, ip_address, count(*) AS n FROM located GROUP BY ALL)
GROUP BY country_name
"""

LARGEST_PURCHASES_PER_COUNTRY_SQL = "WITH " + LOCATED_ALL_SQL + """
SELECT country_name, rank, product_name, product_price, purchase_date, category, ip_address FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_name ORDER BY product_price DESC, purchase_date,
                 product_name, category NULLS FIRST, ip_address) AS INTEGER) AS rank
  FROM located WHERE product_price IS NOT NULL)
WHERE rank <= 10
"""

_NODES_SQL = "WITH " + NETWORK_PARTS_SQL + """,
nodes AS (SELECT DISTINCT low_ip, high_ip, p FROM ranges)"""

NETWORK_NESTING_SQL = _NODES_SQL + """
SELECT n.low_ip, n.high_ip,
       arg_max(a.low_ip, a.p) AS parent_low, arg_max(a.high_ip, a.p) AS parent_high,
       CAST(count(a.low_ip) AS INTEGER) AS depth
FROM nodes n LEFT JOIN nodes a
  ON a.low_ip <= n.low_ip AND n.high_ip <= a.high_ip AND (a.low_ip, a.high_ip) <> (n.low_ip, n.high_ip)
GROUP BY n.low_ip, n.high_ip
"""

NETWORK_CONFLICTS_SQL = "WITH " + NETWORK_PARTS_SQL + """,
entries AS (SELECT low_ip, high_ip, p, country_name, min(network) AS network FROM ranges GROUP BY ALL),
pairs AS (
  SELECT x.network AS network_a, x.country_name AS country_a, y.network AS network_b, y.country_name AS country_b
  FROM entries x JOIN entries y
    ON x.country_name <> y.country_name AND x.low_ip <= y.high_ip AND y.low_ip <= x.high_ip
   AND (x.p < y.p OR (x.p = y.p AND (x.network, x.country_name) < (y.network, y.country_name))))
SELECT * FROM pairs
"""

COLLAPSE_NETWORK_RANGES_SQL = _NODES_SQL + """,
winners AS (SELECT low_ip, high_ip, p, min(country_name) AS country_name FROM ranges GROUP BY ALL),
cuts AS (SELECT DISTINCT pt FROM (SELECT low_ip AS pt FROM winners UNION ALL SELECT high_ip + 1 FROM winners)),
segs AS (SELECT pt AS seg_low, lead(pt) OVER (ORDER BY pt) - 1 AS seg_high FROM cuts),
owned AS (
  SELECT s.seg_low, s.seg_high, first(w.country_name ORDER BY w.p DESC) AS country_name
  FROM segs s JOIN winners w ON s.seg_low BETWEEN w.low_ip AND w.high_ip
  WHERE s.seg_high IS NOT NULL
  GROUP BY s.seg_low, s.seg_high),
flagged AS (
  SELECT *, CASE WHEN lag(seg_high) OVER (ORDER BY seg_low) + 1 = seg_low
                  AND lag(country_name) OVER (ORDER BY seg_low) = country_name THEN 0 ELSE 1 END AS starts
  FROM owned),
runs AS (SELECT *, sum(starts) OVER (ORDER BY seg_low) AS run FROM flagged)
SELECT min(seg_low) AS low_ip, max(seg_high) AS high_ip, first(country_name) AS country_name FROM runs GROUP BY run
"""

NETWORK_RELEASE_HISTORY_SQL = (
    "SELECT * FROM (" + IP_COUNTRY_JOIN_SQL + ") WHERE purchase_date < TIMESTAMPTZ '2019-07-01 00:00:00+00' UNION ALL "
    "SELECT * FROM (" + IP_COUNTRY_JOIN_SQL.replace("networks", "networks_clean") + ") WHERE purchase_date >= TIMESTAMPTZ '2019-07-01 00:00:00+00'"
)
