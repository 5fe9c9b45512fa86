"""Report sinks: append a report to a table, over JDBC or as files.

Reports are appended: earlier rows stay, and running a job twice appends its
rows twice.  A file table is written through Spark's commit protocol, so a
job that fails part-way appends nothing.  ``replace_part`` is the form that is
safe to repeat: a run, or a micro-batch of a stream, has a partition of its own,
which Spark's writer replaces as a whole when the job succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType


def append_table(report: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Append ``report`` to the file table at ``location``, creating it if absent."""
    report.write.mode("append").format(fmt).save(location)


def read_table(spark: SparkSession, location: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The file table at ``location``, optionally conformed to ``schema``."""
    df = spark.read.format(fmt).load(location)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def decimal_column_types(report: DataFrame) -> str | None:
    """``createTableColumnTypes`` keeping every decimal column's precision and scale.

    Some databases otherwise receive a narrower default type and drop digits.
    """
    cols = [f"{f.name} DECIMAL({f.dataType.precision},{f.dataType.scale})" for f in report.schema.fields
            if isinstance(f.dataType, DecimalType)]
    return ", ".join(cols) or None


def append_jdbc(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``report`` to database table ``table`` at ``url``, creating it if absent.

    Reports are small (at most N rows per group), so they are written as one
    partition: one task and one transaction, and a failure part-way leaves no
    rows behind.
    """
    writer = report.coalesce(1).write.mode("append")
    types = decimal_column_types(report)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=dict(properties or {}))


def replace_part(rows: DataFrame, location: str, *keys: str) -> None:
    """Write ``rows`` to the table at ``location`` in place of the partitions of ``keys`` that they fall in.

    The new files take effect only when all are written, so a job that stops before leaves the table
    as it was, and repeating it leaves one copy.  Other partitions stay, and no rows replace nothing.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(location)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether anything has been written at ``location`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_parts(spark: SparkSession, location: str, key: str, kind: DataType, schema: StructType | None = None) -> DataFrame:
    """The table at ``location`` with its partition column ``key`` as exactly the ``kind`` it was written as.

    With ``schema`` (the other columns) a table that never got a row can be read too.
    """
    if schema is not None and not path_exists(spark, location):
        return spark.createDataFrame([], StructType([*schema.fields, StructField(key, kind)]))
    # Spark would otherwise read a key such as "007" back from its folder as a number.
    found = schema or spark.read.parquet(location).schema
    return spark.read.schema(StructType([*(f for f in found.fields if f.name != key), StructField(key, kind)])).parquet(location)


def publish_run(report: DataFrame, location: str, run_id: str) -> None:
    """Write ``report`` as run ``run_id`` of the table at ``location``; safe to rerun.

    Rows carry a ``run_id`` column.  A rerun takes the place of what the run has written before,
    and other runs are untouched.
    """
    replace_part(report.withColumn("run_id", F.lit(run_id)), location, "run_id")


def read_runs(spark: SparkSession, location: str) -> DataFrame:
    """Every run published to ``location``, each exactly once."""
    return read_parts(spark, location, "run_id", StringType())


class ReportSink:
    """Where a report job appends: a file table (a path) or a database table (JDBC).

    ``ReportSink.files(path)`` appends Parquet through Spark's commit protocol;
    ``ReportSink.jdbc(url, table, properties)`` appends over JDBC, keeping decimal
    precision.  Jobs accept a sink or a plain path (taken as a file table).
    """

    def __init__(self, kind: str, location: str, table: str | None = None, properties: dict[str, str] | None = None):
        if kind not in ("files", "jdbc"):
            raise ValueError("kind must be 'files' or 'jdbc'")
        if kind == "jdbc" and not table:
            raise ValueError("a JDBC sink needs a table name")
        self.kind, self.location, self.table, self.properties = kind, location, table, dict(properties or {})

    @classmethod
    def files(cls, path: str) -> "ReportSink":
        return cls("files", path)

    @classmethod
    def jdbc(cls, url: str, table: str, properties: dict[str, str] | None = None) -> "ReportSink":
        return cls("jdbc", url, table, properties)

    @classmethod
    def of(cls, target: "ReportSink | str") -> "ReportSink":
        return target if isinstance(target, ReportSink) else cls.files(target)

    def append(self, report: DataFrame) -> None:
        if self.kind == "files":
            append_table(report, self.location)
        else:
            append_jdbc(report, self.location, self.table, self.properties)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        if self.kind == "files":
            return read_table(spark, self.location, schema)
        df = spark.read.jdbc(self.location, self.table, properties=self.properties)
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def __repr__(self) -> str:
        where = self.location if self.kind == "files" else f"{self.table} at {self.location}"
        return f"ReportSink({self.kind}: {where})"
