"""Report jobs: read purchase logs, compute a report, append it to a table.

Every job appends to a ``ReportSink``: a file table (give a path) or a
database table over JDBC.  A job validates its input first.  The strict jobs fail on any malformed log
line (and, for the spend report, on an invalid address or a malformed network
row); the lenient spend job sets bad lines aside instead.  The finished report
(at most N rows per group) is checkpointed into the cluster's checkpoint
folder before it is appended: a failure stops the job before anything is
written, and the rows returned are exactly the rows appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.ipv4 import ADDRESS_PATTERN, cidr_prefix
from basketry.operators import aggregate as agg
from basketry.operators.ranking import check_n, top_n, top_n_per_group
from basketry.plans import counts, geography
from basketry.plans.ingest import accepted_lines, rejected_lines, type_lines
from basketry.sources.logs import read_log_lines
from basketry.sources.report_tables import ReportSink, publish_run, read_runs
from basketry.sources.tables import read_networks, read_purchase_lines, read_purchases

DEFAULT_N = 10


def _finish(report: DataFrame, target: ReportSink | str) -> DataFrame:
    """Materialise the report reliably, append it to ``target``, return it."""
    done = report.checkpoint(eager=True)
    ReportSink.of(target).append(done)
    return done


def strict_purchases_from_logs(spark: SparkSession, log_paths: str | Sequence[str]) -> DataFrame:
    """Typed purchases of every file under ``log_paths``; fails on a malformed line.

    The error names the file holding the first malformed line found.
    """
    return type_lines(read_log_lines(spark, log_paths, recursive=True, with_path=True))


def require_valid_addresses(purchases: DataFrame) -> DataFrame:
    """Fail at the first purchase whose address is not a valid dotted IPv4 address."""
    ok = F.coalesce(F.col("ip_address").rlike(ADDRESS_PATTERN), F.lit(False))
    msg = F.concat(F.lit("invalid buyer address: "), F.coalesce(F.col("ip_address"), F.lit("null")))
    return purchases.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(msg)))


def require_wellformed_networks(networks: DataFrame) -> DataFrame:
    """Fail at the first network row without a country or that is not ``a.b.c.d/p`` with p in 0-32."""
    msg = F.concat(F.lit("malformed network row: "), F.coalesce(F.col("network"), F.lit("null")))
    return networks.where(
        F.when(cidr_prefix("network").isNotNull() & F.col("country_name").isNotNull(), F.lit(True)).otherwise(F.raise_error(msg))
    )


# --------------------------------------------------------------------------
# File-to-table jobs
# --------------------------------------------------------------------------


def top_categories_job(
    spark: SparkSession, log_paths: str | Sequence[str], report_location: ReportSink | str, n: int = DEFAULT_N
) -> DataFrame:
    """Top ``n`` categories of the log files, appended to the report table."""
    report = counts.top_categories(strict_purchases_from_logs(spark, log_paths), n)
    return _finish(report, report_location)


def top_products_job(
    spark: SparkSession, log_paths: str | Sequence[str], report_location: ReportSink | str, n: int = DEFAULT_N
) -> DataFrame:
    """Each category's ``n`` most purchased products, appended to the report table."""
    report = counts.top_products(strict_purchases_from_logs(spark, log_paths), n)
    return _finish(report, report_location)


def top_products_ranked_job(
    spark: SparkSession, log_paths: str | Sequence[str], report_location: ReportSink | str, n: int = DEFAULT_N
) -> DataFrame:
    """Ranks 1 to n-1 of each category's products with the rank, appended."""
    report = counts.top_products_ranked(strict_purchases_from_logs(spark, log_paths), n)
    return _finish(report, report_location)


def top_countries_job(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    networks: DataFrame,
    report_location: ReportSink | str,
    n: int = DEFAULT_N,
    preaggregate: bool = False,
) -> DataFrame:
    """Top ``n`` spending countries of the log files, appended.

    Strict: a malformed line, an invalid address or a malformed network row
    fails the job.  ``preaggregate`` sums spend per address before locating.
    """
    purchases = require_valid_addresses(strict_purchases_from_logs(spark, log_paths))
    nets = require_wellformed_networks(networks)
    if preaggregate:
        report = geography.top_countries_preaggregated(purchases, nets, n)
    else:
        report = geography.top_countries(purchases, nets, n)
    return _finish(report, report_location)


def publish_reports(
    spark: SparkSession, log_paths: str | Sequence[str], networks: DataFrame, reports_folder: str, n: int = DEFAULT_N
) -> dict[str, DataFrame]:
    """Append the category, product and country reports of the log files, each to its own table.

    The tables ``categories``, ``products`` and ``countries`` lie in ``reports_folder``.  All
    reports are finished before the first is appended, so a malformed line, address or network
    row leaves every table as it was.  Returns the appended reports by name.
    """
    check_n(n)
    purchases = strict_purchases_from_logs(spark, log_paths)
    products = agg.product_counts(purchases).checkpoint()  # categories are sums of their products
    categories = products.groupBy("category").agg(F.sum("count").alias("count"))
    located = require_valid_addresses(purchases), require_wellformed_networks(networks)
    reports = {
        "categories": top_n(categories, "count", ["category"], n),
        "products": top_n_per_group(products, ["category"], "count", ["product_name"], n),
        "countries": geography.top_countries_preaggregated(*located, n),
    }
    done = {name: report.checkpoint() for name, report in reports.items()}
    for name, report in done.items():
        ReportSink.files(f"{reports_folder.rstrip('/')}/{name}").append(report)
    return done


def top_countries_lenient_job(
    lines: DataFrame,
    networks: DataFrame,
    report_location: ReportSink | str,
    n: int = DEFAULT_N,
    quarantine_location: str | None = None,
) -> DataFrame:
    """Top ``n`` spending countries, skipping malformed lines, networks and addresses.

    ``lines`` has a ``line`` column (e.g. ``read_log_lines`` or the
    ``purchase_lines`` table).  Malformed lines are appended with a reason to the
    table at ``quarantine_location``, if one is given.
    """
    if quarantine_location is not None:
        rejected_lines(lines).write.mode("append").parquet(quarantine_location)
    report = geography.top_countries(accepted_lines(lines), networks, n)
    return _finish(report, report_location)


# --------------------------------------------------------------------------
# Appending the current report to an existing report table
# --------------------------------------------------------------------------


def append_report(report: DataFrame, report_location: ReportSink | str, schema) -> DataFrame:
    """Append ``report`` to the table and return the whole table after the append."""
    _finish(report, report_location)
    return ReportSink.of(report_location).read(report.sparkSession, schema)


def append_top_categories_report(purchases: DataFrame, report_location: ReportSink | str, n: int = DEFAULT_N) -> DataFrame:
    return append_report(counts.top_categories(purchases, n), report_location, schemas.CATEGORY_REPORT)


def append_top_products_report(purchases: DataFrame, report_location: ReportSink | str, n: int = DEFAULT_N) -> DataFrame:
    return append_report(counts.top_products(purchases, n), report_location, schemas.PRODUCT_REPORT)


def append_top_countries_report(
    purchases: DataFrame, networks: DataFrame, report_location: ReportSink | str, n: int = DEFAULT_N
) -> DataFrame:
    report = geography.top_countries(purchases, networks, n)
    return append_report(report, report_location, schemas.COUNTRY_REPORT)


# --------------------------------------------------------------------------
# Restart-safe publishing
# --------------------------------------------------------------------------


def publish_top_categories_run(
    lines: DataFrame, report_location: str, run_id: str, n: int = DEFAULT_N
) -> DataFrame:
    """Publish the top categories of ``lines`` as run ``run_id`` of a file table; safe to rerun.

    Malformed lines are left out.  A rerun, after a stop part-way too, takes the place of what
    the run has written before, so the table shows it once.
    Returns the table after publishing: ``category, count, run_id``.
    """
    report = counts.top_categories(accepted_lines(lines), n).checkpoint(eager=True)
    publish_run(report, report_location, run_id)
    return read_runs(lines.sparkSession, report_location).select("category", "count", "run_id")


# --------------------------------------------------------------------------
# Runners over a folder of tables (report tables at caller-given locations)
# --------------------------------------------------------------------------


def run_append_top_categories_report(spark: SparkSession, folder: str, report_location: ReportSink | str) -> DataFrame:
    return append_top_categories_report(read_purchases(spark, folder), report_location)


def run_append_top_products_report(spark: SparkSession, folder: str, report_location: ReportSink | str) -> DataFrame:
    return append_top_products_report(read_purchases(spark, folder), report_location)


def run_append_top_countries_report(spark: SparkSession, folder: str, report_location: ReportSink | str) -> DataFrame:
    return append_top_countries_report(read_purchases(spark, folder), read_networks(spark, folder), report_location)


def run_top_countries_lenient_job(
    spark: SparkSession, folder: str, report_location: ReportSink | str, quarantine_location: str | None = None
) -> DataFrame:
    lines, networks = read_purchase_lines(spark, folder), read_networks(spark, folder)
    return top_countries_lenient_job(lines, networks, report_location, quarantine_location=quarantine_location)
