"""Time-based reports: hourly profile, daily and monthly series, forecasts.

Days, hours and months are UTC calendar units (``functions.time``).  Every
window here runs over an already aggregated series (one row per key and day
or month), so a busy category never sends its raw rows to one task.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.time import utc_day, utc_hour_of_day, utc_month
from basketry.operators import aggregate as agg
from basketry.operators import geo, ranking
from basketry.sources.tables import read_networks, read_purchases

DEFAULT_N = 10
FORECAST_DAYS = 28
ANOMALY_WINDOW_DAYS = 28
ANOMALY_MIN_HISTORY = 1
ANOMALY_Z = 3.5


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    """Purchases and exact spend per UTC hour of day, all rows included."""
    return purchases.groupBy(utc_hour_of_day("purchase_date").alias("hour")).agg(
        agg.row_count("purchases"), agg.exact_spend()
    )


def daily_category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases and exact spend per UTC day and non-null category."""
    return (
        purchases.where(F.col("category").isNotNull())
        .groupBy(utc_day("purchase_date").alias("day"), "category")
        .agg(agg.row_count("purchases"), agg.exact_spend())
    )


def top_categories_per_day(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Each UTC day's ``n`` categories with most purchases."""
    counts = agg.count_by(
        purchases.where(F.col("category").isNotNull()).withColumn("day", utc_day("purchase_date")),
        ["day", "category"],
    )
    return ranking.top_n_per_group(counts, ["day"], "count", ["category"], n).select("day", "category", "count")


def top_categories_per_month(purchases: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Each UTC month's ``n`` categories with most purchases (``month`` is its first day)."""
    counts = agg.count_by(
        purchases.where(F.col("category").isNotNull()).withColumn("month", utc_month("purchase_date")),
        ["month", "category"],
    )
    return ranking.top_n_per_group(counts, ["month"], "count", ["category"], n).select("month", "category", "count")


def new_products_per_month(purchases: DataFrame) -> DataFrame:
    """Products first bought in each UTC month, per category."""
    first = (
        purchases.where(F.col("category").isNotNull())
        .groupBy("category", "product_name")
        .agg(F.min("purchase_date").alias("_first"))
    )
    return first.groupBy("category", utc_month("_first").alias("month")).agg(agg.row_count("new_products"))


def category_month_over_month(purchases: DataFrame) -> DataFrame:
    """Monthly counts per category with the preceding calendar month's count."""
    monthly = agg.count_by(
        purchases.where(F.col("category").isNotNull()).withColumn("month", utc_month("purchase_date")),
        ["category", "month"],
    )
    w = Window.partitionBy("category").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    previous = F.when(adjacent, F.lag("count").over(w)).otherwise(F.lit(0)).cast("bigint")
    return monthly.withColumn("previous", previous).withColumn("change", F.col("count") - F.col("previous"))


def _zero_filled_daily(purchases: DataFrame) -> DataFrame:
    """Daily purchase counts per category, with zero days from its first to the log's last day."""
    daily = agg.count_by(
        purchases.where(F.col("category").isNotNull()).withColumn("day", utc_day("purchase_date")),
        ["category", "day"],
    )
    span = daily.groupBy("category").agg(F.min("day").alias("_first"))
    span = span.withColumn("_last", daily.select(F.max("day")).scalar())
    calendar = span.select(
        "category", "_first", F.explode(F.sequence("_first", "_last")).alias("day")
    )
    return (
        calendar.join(daily, ["category", "day"], "left")
        .select(
            "category",
            "day",
            F.datediff("day", "_first").alias("t"),
            F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("purchases"),
        )
    )


def category_demand_forecast(purchases: DataFrame, horizon_days: int = FORECAST_DAYS) -> DataFrame:
    """Daily purchase forecast per category for the next ``horizon_days`` days.

    Model per category: a least-squares linear trend over its zero-filled daily
    history plus the mean residual of each weekday.  Fitted with Spark's
    ``regr_slope``/``regr_intercept`` aggregates; forecasts are clipped at 0.
    Output: ``category, day, forecast, trend, weekday_effect``.
    """
    if horizon_days < 1:
        raise ValueError("horizon_days must be >= 1")
    hist = _zero_filled_daily(purchases).withColumn("dow", F.dayofweek("day"))
    fit = hist.groupBy("category").agg(
        F.regr_slope("purchases", "t").alias("_slope"),
        F.regr_intercept("purchases", "t").alias("_icept"),
        F.max("t").alias("_tmax"),
        F.max("day").alias("_last"),
    )
    resid = (
        hist.join(fit, "category")
        .withColumn("_r", F.col("purchases") - (F.coalesce("_icept", F.lit(0.0)) + F.coalesce("_slope", F.lit(0.0)) * F.col("t")))
        .groupBy("category", "dow")
        .agg(F.avg("_r").alias("weekday_effect"))
    )
    future = fit.select(
        "category",
        "_slope",
        "_icept",
        "_tmax",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_ahead"),
        "_last",
    ).select(
        "category",
        F.date_add("_last", F.col("_ahead")).alias("day"),
        (F.coalesce("_icept", F.lit(0.0)) + F.coalesce("_slope", F.lit(0.0)) * (F.col("_tmax") + F.col("_ahead"))).alias("trend"),
    )
    out = future.withColumn("dow", F.dayofweek("day")).join(resid, ["category", "dow"], "left")
    effect = F.coalesce(F.col("weekday_effect"), F.lit(0.0))
    return out.select(
        "category",
        "day",
        F.greatest(F.lit(0.0), F.col("trend") + effect).alias("forecast"),
        "trend",
        effect.alias("weekday_effect"),
    )


def purchase_anomaly_days(
    purchases: DataFrame,
    window_days: int = ANOMALY_WINDOW_DAYS,
    min_history: int = ANOMALY_MIN_HISTORY,
    z: float = ANOMALY_Z,
) -> DataFrame:
    """Days on which a category's purchases stray from its recent level.

    The baseline is robust, so one earlier outlier does not hide the next:
    ``expected`` is the median of the category's zero-filled daily counts over
    the preceding ``window_days`` days (the day itself excluded), and the
    spread is the interquartile range / 1.349, floored at ``sqrt(median)`` (the
    Poisson noise of a count).  A day is flagged when at least ``min_history``
    baseline days exist and ``|count - expected| >= z * spread``.
    Output: ``category, day, purchases, expected, spread, z_score, direction``.
    """
    hist = _zero_filled_daily(purchases)
    w = Window.partitionBy("category").orderBy("t").rowsBetween(-window_days, -1)
    q = F.percentile(F.col("purchases"), [0.25, 0.5, 0.75]).over(w)
    scored = (
        hist.withColumn("_q", q)
        .withColumn("_n", F.count("purchases").over(w))
        .withColumn("expected", F.col("_q")[1])
        .withColumn(
            "spread",
            F.greatest((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349), F.sqrt(F.greatest(F.col("expected"), F.lit(1.0)))),
        )
        .withColumn("z_score", (F.col("purchases") - F.col("expected")) / F.col("spread"))
    )
    flagged = scored.where((F.col("_n") >= min_history) & (F.abs(F.col("z_score")) >= z))
    return flagged.select(
        "category",
        "day",
        F.col("purchases").cast("bigint").alias("purchases"),
        "expected",
        "spread",
        "z_score",
        F.when(F.col("z_score") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )


def best_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split daily counts into runs (first, end) of steady level.

    The split has the greatest sum of ``s * ln(s / d)`` over its runs of ``d`` days with ``s``
    purchases, minus ``2 * ln(n)`` for each run: the likeliest levels, at a price for each.
    """
    n = len(counts)
    upto = np.concatenate(([0], np.cumsum(counts)))
    best, begin = np.zeros(n + 1), np.zeros(n + 1, int)
    days = np.arange(n, 0, -1)
    for end in range(1, n + 1):
        s = upto[end] - upto[:end]
        totals = best[:end] + s * np.log(np.maximum(s, 1) / days[n - end :]) - 2 * np.log(n)
        begin[end] = totals.argmax()
        best[end] = totals[begin[end]]
    runs = []
    while n:
        runs.append((int(begin[n]), n))
        n = int(begin[n])
    return runs[::-1]


def category_change_points(purchases: DataFrame) -> DataFrame:
    """Each category's runs of days at a steady level of purchases; a second run marks a lasting change.

    Output: ``category, first_day, last_day, purchases, daily_mean``.  All categories cover the days
    from the log's first to its last.  A task holds one number per day of a category.
    """
    day = utc_day("purchase_date")
    span = purchases.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    daily = purchases.where("category is not null").groupBy("category", day.alias("day")).agg(agg.row_count("purchases"))

    def split(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((span["last"] - span["first"]).days + 1, np.int64)
        counts[[(d - span["first"]).days for d in frame["day"]]] = frame["purchases"]
        runs = best_runs(counts)
        found = pd.DataFrame({
            "category": frame["category"].iloc[0],
            "first_day": [span["first"] + timedelta(days=a) for a, _ in runs],
            "last_day": [span["first"] + timedelta(days=b - 1) for _, b in runs],
            "purchases": [counts[a:b].sum() for a, b in runs],
        })
        return found.assign(daily_mean=[counts[a:b].mean() for a, b in runs])

    return daily.groupBy("category").applyInPandas(split, "category string, first_day date, last_day date, purchases bigint, daily_mean double")


def country_spend_forecast(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Next month's located spend per country from its monthly history.

    A least-squares linear trend over the country's calendar months, from its first to
    the log's last (missing months count as 0), evaluated one month later and clipped at 0.
    If the log ends before its last month does, that month does not shape the trend, unless
    the country has no other.  ``recent_mean`` is the mean of the last three months that do.
    Output: ``country_name, month, forecast, recent_mean, history_months``.
    """
    located = geo.locate_purchases(purchases, networks)
    monthly = located.groupBy("country_name", utc_month("purchase_date").alias("month")).agg(
        F.coalesce(F.sum("product_price"), F.lit(0)).cast("double").alias("spend")
    )
    last_day = purchases.select(F.max(utc_day("purchase_date"))).scalar()
    span = monthly.groupBy("country_name").agg(F.min("month").alias("_first")).withColumn("_day", last_day)
    span = span.withColumn("_last", F.trunc("_day", "month"))
    whole = F.when(F.col("_day") == F.last_day("_day"), F.col("_last")).otherwise(F.add_months("_last", -1))
    span = span.withColumn("_whole", F.greatest("_first", whole))
    calendar = span.select(
        "country_name",
        "_first",
        "_whole",
        F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"),
    )
    hist = calendar.join(monthly, ["country_name", "month"], "left").select(
        "country_name",
        "month",
        "_whole",
        F.months_between("month", "_first").cast("int").alias("t"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )
    recent = F.avg(F.when(F.months_between("_whole", "month").between(0, 2), F.col("spend")))
    shaping = F.when(F.col("month") <= F.col("_whole"), F.col("spend"))
    fit = hist.groupBy("country_name").agg(
        F.regr_slope(shaping, "t").alias("_slope"),
        F.regr_intercept(shaping, "t").alias("_icept"),
        F.max("t").alias("_tmax"),
        F.max("month").alias("_lastm"),
        recent.alias("recent_mean"),
        F.count(F.lit(1)).alias("history_months"),
    )
    trend = F.coalesce("_icept", F.col("recent_mean")) + F.coalesce("_slope", F.lit(0.0)) * (F.col("_tmax") + 1)
    return fit.select(
        "country_name",
        F.add_months("_lastm", 1).alias("month"),
        F.greatest(F.lit(0.0), trend).alias("forecast"),
        "recent_mean",
        "history_months",
    )


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def run_hourly_purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_purchase_profile(read_purchases(spark, folder))


def run_daily_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_category_counts(read_purchases(spark, folder))


def run_top_categories_per_day(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_categories_per_day(read_purchases(spark, folder), n)


def run_top_categories_per_month(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return top_categories_per_month(read_purchases(spark, folder), n)


def run_new_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return new_products_per_month(read_purchases(spark, folder))


def run_category_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return category_month_over_month(read_purchases(spark, folder))


def run_category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return category_demand_forecast(read_purchases(spark, folder))


def run_purchase_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_anomaly_days(read_purchases(spark, folder))


def run_category_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return category_change_points(read_purchases(spark, folder))


def run_country_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return country_spend_forecast(read_purchases(spark, folder), read_networks(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their own names.
# --------------------------------------------------------------------------

HOURLY_PURCHASE_PROFILE_SQL = """
SELECT CAST(hour(purchase_date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS purchases,
       coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend
FROM purchases GROUP BY 1
"""

DAILY_CATEGORY_COUNTS_SQL = """
SELECT CAST(purchase_date AT TIME ZONE 'UTC' AS DATE) AS day, category, count(*) AS purchases,
       coalesce(sum(product_price), 0)::DECIMAL(38,12) AS spend
FROM purchases WHERE category IS NOT NULL GROUP BY 1, 2
"""

TOP_CATEGORIES_PER_DAY_SQL = """
SELECT day, category, count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, category) AS rn FROM (
    SELECT CAST(purchase_date AT TIME ZONE 'UTC' AS DATE) AS day, category, count(*) AS count
    FROM purchases WHERE category IS NOT NULL GROUP BY 1, 2))
WHERE rn <= 10
"""

TOP_CATEGORIES_PER_MONTH_SQL = """
SELECT month, category, count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY count DESC, category) AS rn FROM (
    SELECT CAST(date_trunc('month', purchase_date AT TIME ZONE 'UTC') AS DATE) AS month, category, count(*) AS count
    FROM purchases WHERE category IS NOT NULL GROUP BY 1, 2))
WHERE rn <= 10
"""

NEW_PRODUCTS_PER_MONTH_SQL = """
SELECT category, month, count(*) AS new_products FROM (
  SELECT category, product_name,
         CAST(date_trunc('month', min(purchase_date) AT TIME ZONE 'UTC') AS DATE) AS month
  FROM purchases WHERE category IS NOT NULL GROUP BY category, product_name)
GROUP BY category, month
"""

CATEGORY_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT category, CAST(date_trunc('month', purchase_date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS count
  FROM purchases WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.month, a.count, coalesce(b.count, 0) AS previous, a.count - coalesce(b.count, 0) AS change
FROM m a LEFT JOIN m b ON a.category = b.category AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""
