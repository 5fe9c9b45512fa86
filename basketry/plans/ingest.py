"""From raw purchase log lines to the typed purchase table.

Three ways to treat malformed lines (see ``functions.lines`` for the rules):

* ``type_purchase_lines`` is strict: any malformed line fails the whole
  operation.  The check is a filter that raises, so column pruning cannot
  remove it and it holds whatever a later step selects.
* ``validate_purchase_lines`` gives every line a verdict without failing.
* ``ingest_purchase_lines`` splits the input into typed rows and a quarantine
  table of rejects; every line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import lines as L
from basketry.operators.aggregate import exact_spend, row_count
from basketry.schemas import MONEY
from basketry.sources.tables import read_purchase_lines

LINE_IDS = ("path", "line_no")


def _ids(lines: DataFrame) -> list[str]:
    """The line identifiers present in ``lines`` (file path, line number)."""
    return [c for c in LINE_IDS if c in lines.columns]


def with_verdict(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line) and ``reason`` (null when well formed)."""
    return lines.withColumn("_fields", L.split_fields(F.col(line))).withColumn(
        "reason", L.line_reason(F.col("_fields"))
    )


def fail_on_malformed(checked: DataFrame, context: list[str] | None = None) -> DataFrame:
    """Keep rows whose ``reason`` is null; raise an error at the first one that is not."""
    parts = [F.lit("malformed purchase line")]
    for c in context or []:
        parts += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    parts += [F.lit(": "), F.col("reason")]
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(F.concat(*parts)))
    return checked.where(guard)


def type_lines(lines: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Strictly type raw lines: the five purchase columns, plus ``keep`` columns first."""
    keep = keep or []
    checked = fail_on_malformed(with_verdict(lines, line), _ids(lines))
    return checked.select(*keep, *L.typed_columns(F.col("_fields")))


def type_purchase_lines(lines: DataFrame) -> DataFrame:
    """The typed purchase log of ``path, line_no, line`` rows; fails on a malformed line."""
    return type_lines(lines)


def validate_purchase_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, valid, address_ok, reason`` for every line."""
    checked = with_verdict(lines)
    return checked.select(
        "path",
        "line_no",
        F.col("reason").isNull().alias("valid"),
        F.coalesce(L.address_ok(F.col("_fields")), F.lit(False)).alias("address_ok"),
        "reason",
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the well-formed lines, after ``path`` and ``line_no`` when present."""
    checked = with_verdict(lines)
    return checked.where(F.col("reason").isNull()).select(*_ids(lines), *L.typed_columns(F.col("_fields")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines unchanged with a ``reason``, after ``path`` and ``line_no`` when present."""
    checked = with_verdict(lines)
    return checked.where(F.col("reason").isNotNull()).select(*_ids(lines), "line", "reason")


def ingest_purchase_lines(
    lines: DataFrame,
    typed_location: str | None = None,
    quarantine_location: str | None = None,
    mode: str = "append",
) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed rows and quarantined rejects.

    With locations given, both outputs are written as Parquet tables and read back.
    Each is a scan of its own: keeping the checked log between them would store all of
    it.  ``path`` and ``line_no`` are carried along where the lines have them.
    """
    good, bad = accepted_lines(lines), rejected_lines(lines)
    if typed_location is None or quarantine_location is None:
        return good, bad
    good.write.mode(mode).parquet(typed_location)
    bad.write.mode(mode).parquet(quarantine_location)
    spark = lines.sparkSession
    return spark.read.parquet(typed_location), spark.read.parquet(quarantine_location)


def file_ledger(typed: DataFrame, rejected: DataFrame) -> DataFrame:
    """How each file fared: ``path, lines, typed, rejected, spend``.

    ``typed`` and ``rejected`` are the two tables of an ingestion, with ``path``.
    """
    good = typed.select("path", F.lit(1).alias("good"), "product_price")
    bad = rejected.select("path", F.lit(0).alias("good"), F.lit(None).cast(MONEY).alias("product_price"))
    return good.unionByName(bad).groupBy("path").agg(
        row_count("lines"),
        F.sum("good").alias("typed"),
        F.sum(1 - F.col("good")).alias("rejected"),
        exact_spend(),
    )


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def run_type_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's log without malformed lines, typed strictly."""
    return type_purchase_lines(read_purchase_lines(spark, folder, "purchase_lines_clean"))


def run_validate_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return validate_purchase_lines(read_purchase_lines(spark, folder))


def run_ingest_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_lines(read_purchase_lines(spark, folder))


def run_purchase_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_lines(read_purchase_lines(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables registered under their own names.
# --------------------------------------------------------------------------

_SPLIT_SQL = r"""
WITH s AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM purchase_lines
),
c AS (
  SELECT *, len(f) >= 5 AS enough,
         regexp_full_match(f[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AS price_ok,
         regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?')
           AND TRY_CAST(f[3] AS TIMESTAMP) IS NOT NULL AS time_ok
  FROM s
),
v AS (SELECT *, coalesce(enough AND price_ok AND time_ok, false) AS valid FROM c)
"""

# The first failed check, in the order the checks run, with this library's wording.
_REASON_SQL = f"""
  CASE WHEN NOT enough THEN '{L.REASON_FIELDS}'
       WHEN NOT price_ok THEN '{L.REASON_PRICE}'
       WHEN TRY_CAST(f[2] AS DECIMAL(38,12)) IS NULL THEN '{L.REASON_PRICE_RANGE}'
       WHEN NOT regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?')
         THEN '{L.REASON_TIME}'
       WHEN NOT time_ok THEN '{L.REASON_TIME_VALUE}'
  END"""

INGEST_PURCHASE_LINES_SQL = _SPLIT_SQL + r"""
SELECT path, line_no, f[1] AS product_name, CAST(f[2] AS DECIMAL(38,12)) AS product_price,
       timezone('UTC', CAST(f[3] AS TIMESTAMP)) AS purchase_date, f[4] AS category, f[5] AS ip_address
FROM v WHERE valid
"""

LINE_VERDICT_FLAGS_SQL = _SPLIT_SQL + r"""
SELECT path, line_no, valid,
       coalesce(enough AND regexp_full_match(f[5], '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+')
         AND TRY_CAST(split_part(f[5], '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(f[5], '.', 2) AS BIGINT) <= 255
         AND TRY_CAST(split_part(f[5], '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(f[5], '.', 4) AS BIGINT) <= 255,
         false) AS address_ok
FROM v
"""

VALIDATE_PURCHASE_LINES_SQL = (
    "SELECT path, line_no, valid, address_ok, reason FROM (SELECT * FROM ("
    + LINE_VERDICT_FLAGS_SQL
    + ") flags JOIN ("
    + _SPLIT_SQL
    + " SELECT path, line_no, CASE WHEN valid THEN NULL ELSE "
    + _REASON_SQL
    + " END AS reason FROM v) reasons USING (path, line_no))"
)

PURCHASE_LINE_REJECTS_SQL = _SPLIT_SQL + " SELECT path, line_no, line, " + _REASON_SQL + " AS reason FROM v WHERE NOT valid"
