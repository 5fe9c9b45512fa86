"""Reports on buyers: who comes back, how they visit, what they buy in which order, and who spends much.

A buyer is a distinct address text, compared exactly; rows without one are left out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.time import utc_day, utc_month
from basketry.operators.ranking import order_statistics
from basketry.operators.sequences import frequent_sequences
from basketry.schemas import MONEY
from basketry.session import checkpoint_root
from basketry.sources.tables import read_purchases

#: Size of a day's summary of buyers: 2^13 registers, some kilobytes on busy days.
SKETCH_BITS = 13


def buyer_retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Share of each month's new buyers that purchase again, by months since their first.

    Output: ``cohort_month, months_since, active_buyers, cohort_size, retention``.  Months
    without a purchase of the cohort have no row.
    """
    active = purchases.where("ip_address is not null").select("ip_address", utc_month("purchase_date").alias("month"))
    # One row per buyer and month is all that is kept, however often a buyer returns.
    active = active.distinct()
    first = active.groupBy("ip_address").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(first, "ip_address").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_buyers"))
    # Every buyer is active in the first month, so that row holds the cohort's size.
    size = counts.where("months_since = 0").select("cohort_month", F.col("active_buyers").alias("cohort_size"))
    return counts.join(size, "cohort_month").select(
        "cohort_month", "months_since", "active_buyers", "cohort_size", (F.col("active_buyers") / F.col("cohort_size")).alias("retention")
    )


def buyer_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Every buyer's recency, frequency and spend, each scored from 1 to 5 (best).

    A score is 1 plus the number of whole fifths of all buyers that have a smaller value, so
    equal values score alike.  Only the four values at the fifths are looked up; the buyers
    are not sorted into one task.
    """
    spend = F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(38,12)")
    buyers = purchases.where("ip_address is not null").groupBy("ip_address").agg(
        F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), spend.alias("spend")
    )
    buyers = buyers.checkpoint()
    n = buyers.count()
    fifths = [-(-k * n // 5) for k in range(1, 5)] if n else []

    def score(column: str):
        bounds = order_statistics(buyers, column, fifths)
        return sum(((F.col(column) > bound).cast("int") for bound in bounds), F.lit(1))

    return buyers.select(
        "*", score("last_purchase").alias("recency"), score("purchases").alias("frequency"), score("spend").alias("monetary")
    )


def buyer_sessions(purchases: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Every buyer's visits: a purchase after ``idle_minutes`` or more without one begins a new visit.

    Output: ``ip_address, visit_start, visit_end, purchases, spend``.
    """
    idle = idle_minutes * 60_000_000
    # Purchases within half the idle time surely belong together: summed up first, even a buyer
    # with a large part of all purchases has only as many rows as the log has such spans.
    span = F.floor(F.unix_micros("purchase_date") / (idle // 2))
    spans = purchases.where("ip_address is not null").groupBy("ip_address", span.alias("span")).agg(
        F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"),
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("product_price"), F.lit(0)).cast(MONEY).alias("spend"),
    )
    # Spans don't overlap, so their first purchases order them, and their numbers stay behind.
    in_order = Window.partitionBy("ip_address").orderBy("first")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    visits = spans.withColumn("begins", (waited >= idle).cast("bigint"))
    visits = visits.withColumn("visit", F.coalesce(F.sum("begins").over(in_order), F.lit(0)))
    return visits.groupBy("ip_address", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("purchases").alias("purchases"), F.sum("spend").cast(MONEY).alias("spend")
    ).drop("visit")


def store_daily_buyers(purchases: DataFrame, store: str) -> None:
    """Append one summary per UTC day of ``purchases`` to the table ``store``: day and sketch.

    Summaries merge, so new days, and late purchases of earlier days, are stored by
    themselves; nothing stored before is read or changed.
    """
    days = purchases.where("ip_address is not null").groupBy(utc_day("purchase_date").alias("day"))
    days.agg(F.hll_sketch_agg("ip_address", F.lit(SKETCH_BITS)).alias("sketch")).write.mode("append").parquet(store)


def distinct_buyers(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated buyers of each period (period_start, period_end; both inclusive), from stored summaries.

    Periods may overlap.  Those without any buyer have no row.  The standard error is about 1 %.
    """
    within = periods.distinct().withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    merged = within.join(days, "day").groupBy("period_start", "period_end").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("period_start", "period_end", F.hll_sketch_estimate("sketch").alias("buyers"))


def calendar_periods(days: DataFrame) -> DataFrame:
    """Every month, quarter and year that has one of the ``days``."""
    period = lambda unit, months: F.struct(
        F.trunc("day", unit).alias("period_start"), F.date_sub(F.add_months(F.trunc("day", unit), months), 1).alias("period_end")
    )
    return days.select(F.inline(F.array(period("month", 1), period("quarter", 3), period("year", 12)))).distinct()


def category_sequences(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The orders of two, three and four categories that most buyers go through, ``n`` of each length.

    Output: ``length, rank, categories, buyers``.  Other purchases may lie between.
    """
    found = frequent_sequences(purchases, "ip_address", "category", "purchase_date", n)
    return found.toDF("length", "rank", "categories", "buyers")


def spend_bursts(purchases: DataFrame, limit: int = 500) -> DataFrame:
    """Times at which an address begins to spend more than ``limit`` within an hour.

    Output: ``ip_address, burst_start, spend``, the last being the hour's exact sum.  An address that was
    over the limit within the hour before is still in the same burst.
    """
    hour = 3_600_000_000
    moments = purchases.dropna(subset=["ip_address", "product_price"]).groupBy("ip_address", "purchase_date").agg(F.sum("product_price").cast(MONEY).alias("price"))
    day_of = lambda at: F.floor(at / (24 * hour))
    # Whether a burst begins depends on the two hours before, so each day of an address is judged
    # by itself, next to copies of the last two hours before it.  A busy address fills many small groups.
    at = F.unix_micros("purchase_date")
    moments = moments.select("*", F.explode(F.sequence(day_of(at), day_of(at + 2 * hour))).alias("judged")).withColumn("at", at)
    in_order = Window.partitionBy("ip_address", "judged").orderBy("at")
    moments = moments.withColumn("spend", F.sum("price").over(in_order.rangeBetween(1 - hour, 0)).cast(MONEY))
    before = F.max(F.col("spend") > limit).over(in_order.rangeBetween(1 - hour, -1))
    begins = moments.withColumn("before", F.coalesce(before, F.lit(False))).where(day_of(F.col("at")) == F.col("judged")).where(f"spend > {limit} and not before")
    return begins.select("ip_address", F.col("purchase_date").alias("burst_start"), "spend")


def run_buyer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_retention_cohorts(read_purchases(spark, folder))


def run_buyer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_rfm_scores(read_purchases(spark, folder))


def run_buyer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_sessions(read_purchases(spark, folder))


def run_category_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return category_sequences(read_purchases(spark, folder))


def run_distinct_buyers_any_period(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Buyers of every calendar month, quarter and year, from daily summaries kept in ``store``."""
    store = store or f"{checkpoint_root(spark)}/daily-buyers-{uuid.uuid4().hex}"
    store_daily_buyers(read_purchases(spark, folder), store)
    days = spark.read.parquet(store)
    return distinct_buyers(days, calendar_periods(days))


BUYER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT ip_address, CAST(date_trunc('month', timezone('UTC', purchase_date)) AS DATE) AS month
  FROM purchases WHERE ip_address IS NOT NULL
),
buyers AS (SELECT ip_address, min(month) AS cohort_month FROM active GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_buyers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN buyers USING (ip_address)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM buyers GROUP BY 1) sizes USING (cohort_month)
GROUP BY 1, 2
"""

BUYER_RFM_SCORES_SQL = """
WITH buyers AS (
  SELECT ip_address, max(purchase_date) AS last_purchase, count(*) AS purchases,
         CAST(coalesce(sum(product_price), 0) AS DECIMAL(38,12)) AS spend
  FROM purchases WHERE ip_address IS NOT NULL GROUP BY 1
)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_purchase) - 1)) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + (5 * (rank() OVER (ORDER BY purchases) - 1)) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + (5 * (rank() OVER (ORDER BY spend) - 1)) // count(*) OVER () AS INTEGER) AS monetary
FROM buyers
"""

BUYER_SESSIONS_SQL = """
WITH ordered AS (
  SELECT *, coalesce(purchase_date - lag(purchase_date) OVER w >= INTERVAL 30 MINUTE, false) AS begins
  FROM purchases WHERE ip_address IS NOT NULL WINDOW w AS (PARTITION BY ip_address ORDER BY purchase_date)
),
visits AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY ip_address ORDER BY purchase_date RANGE UNBOUNDED PRECEDING) AS visit
  FROM ordered
)
SELECT ip_address, min(purchase_date) AS visit_start, max(purchase_date) AS visit_end, count(*) AS purchases,
       CAST(coalesce(sum(product_price), 0) AS DECIMAL(38,12)) AS spend
FROM visits GROUP BY ip_address, visit
"""

CATEGORY_SEQUENCES_SQL = """
WITH bought AS (
  SELECT DISTINCT ip_address, category, purchase_date AS t FROM purchases WHERE ip_address IS NOT NULL AND category IS NOT NULL
),
one AS (SELECT ip_address, [category] AS categories, min(t) AS done FROM bought GROUP BY ALL),
two AS (SELECT ip_address, list_append(categories, category) AS categories, min(t) AS done FROM one JOIN bought USING (ip_address) WHERE t > done GROUP BY ALL),
three AS (SELECT ip_address, list_append(categories, category) AS categories, min(t) AS done FROM two JOIN bought USING (ip_address) WHERE t > done GROUP BY ALL),
last AS (SELECT ip_address, category, max(t) AS t FROM bought GROUP BY ALL),
four AS (SELECT ip_address, list_append(categories, category) AS categories FROM three JOIN last USING (ip_address) WHERE t > done),
followed AS (SELECT ip_address, categories FROM two UNION ALL SELECT ip_address, categories FROM three UNION ALL FROM four)
SELECT CAST(len(categories) AS INTEGER) AS length,
       CAST(row_number() OVER (PARTITION BY len(categories) ORDER BY count(*) DESC, categories) AS INTEGER) AS rank,
       categories, count(*) AS buyers
FROM followed GROUP BY categories QUALIFY rank <= 10
"""

SPEND_BURSTS_SQL = """
WITH hours AS (
  SELECT ip_address, purchase_date AS t, CAST(sum(sum(product_price)) OVER (
    PARTITION BY ip_address ORDER BY purchase_date RANGE BETWEEN INTERVAL '3599.999999 seconds' PRECEDING AND CURRENT ROW) AS DECIMAL(38,12)) AS spend
  FROM purchases WHERE ip_address IS NOT NULL AND product_price IS NOT NULL GROUP BY 1, 2
),
over_limit AS (SELECT *, lag(t) OVER (PARTITION BY ip_address ORDER BY t) AS before FROM hours WHERE spend > 500)
SELECT ip_address, t AS burst_start, spend FROM over_limit WHERE before IS NULL OR before <= t - INTERVAL 1 HOUR
"""

#: Exact numbers of buyers, which the stored summaries estimate.
DISTINCT_BUYERS_SQL = """
WITH days AS (SELECT DISTINCT ip_address, timezone('UTC', purchase_date) AS day FROM purchases WHERE ip_address IS NOT NULL),
units AS (SELECT unnest(['month', 'quarter', 'year']) AS unit, unnest([INTERVAL 1 MONTH, INTERVAL 3 MONTH, INTERVAL 1 YEAR]) AS length)
SELECT CAST(date_trunc(unit, day) AS DATE) AS period_start, CAST(date_trunc(unit, day) + length - INTERVAL 1 DAY AS DATE) AS period_end,
       count(DISTINCT ip_address) AS buyers
FROM days, units GROUP BY 1, 2
"""
