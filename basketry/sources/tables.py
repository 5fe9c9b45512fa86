"""Readers for the engine's Parquet tables.

Each reader selects only the declared columns, so Spark prunes the scan to
them and pushes later filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any Parquet table of the folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The typed purchase log: one row per purchase, repeats included."""
    return schemas.conform(read_table(spark, folder, "purchases"), schemas.PURCHASES)


def read_networks(spark: SparkSession, folder: str, name: str = "networks") -> DataFrame:
    """The IPv4 block to country table, as listed (unsorted, possibly dirty)."""
    return schemas.conform(read_table(spark, folder, name), schemas.NETWORKS)


def read_purchase_lines(spark: SparkSession, folder: str, name: str = "purchase_lines") -> DataFrame:
    """Raw log lines with their file path and 1-based line number."""
    return schemas.conform(read_table(spark, folder, name), schemas.PURCHASE_LINES)


def read_report(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A report table that earlier runs appended to."""
    return schemas.conform(read_table(spark, folder, name), schema)
