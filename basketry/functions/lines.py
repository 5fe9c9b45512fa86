"""Parsing and validation of raw purchase log lines.

A log line is ``product_name,product_price,purchase_date,category,ip_address``
with no header and no quoting.  The rules follow a plain comma split:

* trailing empty fields are dropped (a line ending in commas loses them) and
  fields past the fifth are ignored;
* a line with fewer than five fields is malformed (a blank line has one);
* the price must be a plain decimal numeral: optional sign, digits and an
  optional fraction, no spaces or exponent;
* the time must be a real ``yyyy-MM-dd HH:mm:ss[.fraction]`` instant.  It is
  read as UTC and kept to microseconds;
* every other field is kept as text exactly, quotes and spaces included.

All checks are Spark expressions, so validation runs on the executors inside
generated code.  ``line_reason`` names the first failed check, or is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.ipv4 import is_valid_ipv4

FIELD_NAMES = ("product_name", "product_price", "purchase_date", "category", "ip_address")
PRICE_TYPE = "decimal(38,12)"

PRICE_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# Reasons given for a malformed line, in the order the checks run.
REASON_FIELDS = "fewer than five fields"
REASON_PRICE = "price is not a plain decimal numeral"
REASON_PRICE_RANGE = "price does not fit decimal(38,12)"
REASON_TIME = "time is not yyyy-MM-dd HH:mm:ss[.fraction]"
REASON_TIME_VALUE = "time is not a real calendar instant"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """The line's fields as an array, trailing empty fields removed."""
    return F.split(F.rtrim(_col(line), F.lit(",")), ",")


def field(fields: Column, position: int) -> Column:
    """The field at 0-based ``position``, null when the line is shorter."""
    return F.get(fields, position)


def parse_price(text: Column) -> Column:
    """Price text to decimal(38,12), rounded half up; null when not a plain numeral."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def parse_time(text: Column) -> Column:
    """Time text read as a UTC instant; null unless it is a real timestamp."""
    return F.when(text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def line_reason(fields: Column) -> Column:
    """Short text naming the first failed check, null for a well-formed line."""
    price_text = field(fields, 1)
    time_text = field(fields, 2)
    return (
        F.when(F.size(fields) < 5, F.lit(REASON_FIELDS))
        .when(~price_text.rlike(PRICE_PATTERN), F.lit(REASON_PRICE))
        .when(price_text.try_cast(PRICE_TYPE).isNull(), F.lit(REASON_PRICE_RANGE))
        .when(~time_text.rlike(TIME_PATTERN), F.lit(REASON_TIME))
        .when(parse_time(time_text).isNull(), F.lit(REASON_TIME_VALUE))
    )


def typed_columns(fields: Column) -> list[Column]:
    """The five purchase columns of a well-formed line, typed."""
    return [
        field(fields, 0).alias("product_name"),
        parse_price(field(fields, 1)).alias("product_price"),
        parse_time(field(fields, 2)).alias("purchase_date"),
        field(fields, 3).alias("category"),
        field(fields, 4).alias("ip_address"),
    ]


def address_ok(fields: Column) -> Column:
    """True when the line has five fields and the fifth is a valid IPv4 address."""
    return (F.size(fields) >= 5) & is_valid_ipv4(field(fields, 4))
