"""Input and result schemas of the purchase analytics engine.

Money is ``decimal(38,12)`` everywhere: prices are rounded to 12 places when a
log is typed and every total is an exact decimal sum, never a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(38, 12)

PURCHASES = StructType(
    [
        StructField("product_name", StringType()),
        StructField("product_price", MONEY),
        StructField("purchase_date", TimestampType()),
        StructField("category", StringType()),
        StructField("ip_address", StringType()),
    ]
)

NETWORKS = StructType(
    [
        StructField("network", StringType()),
        StructField("country_iso_code", StringType()),
        StructField("country_name", StringType()),
    ]
)

PURCHASE_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

CATEGORY_REPORT = StructType([StructField("category", StringType()), StructField("count", LongType())])

PRODUCT_REPORT = StructType(
    [
        StructField("category", StringType()),
        StructField("product_name", StringType()),
        StructField("count", LongType()),
    ]
)

COUNTRY_REPORT = StructType([StructField("country_name", StringType()), StructField("total_purchases", MONEY)])

LINE_VERDICT = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("valid", BooleanType()),
        StructField("address_ok", BooleanType()),
        StructField("reason", StringType()),
    ]
)

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
