"""Raw log line validation and typing on invented lines, one per failure kind."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from basketry import schemas
from basketry.plans import ingest

# Invented log lines; the comment says what each one exercises.
LINES = [
    ("kettle,19.5,2020-03-01 08:15:00.0,kitchen,203.0.113.7", None),  # plain
    ("kettle,19,2020-03-01 08:15:00,kitchen,203.0.113.7,extra", None),  # sixth field ignored
    ("kettle,19,2020-03-01 08:15:00.123456789,kitchen,203.0.113.7,", None),  # trailing comma dropped
    ('"kettle",-4.5,2020-03-01 08:15:00.1, kitchen ,::1', None),  # quotes kept, address unchecked
    ("kettle,19,2020-03-01 08:15:00.0,,203.0.113.7", None),  # empty category kept
    ("kettle,19,2020-03-01 08:15:00.0,kitchen", "fewer than five fields"),
    ("kettle,19,2020-03-01 08:15:00.0,kitchen,", "fewer than five fields"),  # empty last field
    ("", "fewer than five fields"),  # blank line
    ("kettle,,2020-03-01 08:15:00.0,kitchen,1.2.3.4", "price is not a plain decimal numeral"),
    ("kettle, 19,2020-03-01 08:15:00.0,kitchen,1.2.3.4", "price is not a plain decimal numeral"),
    ("kettle,n/a,2020-03-01 08:15:00.0,kitchen,1.2.3.4", "price is not a plain decimal numeral"),
    ("kettle,1e5,2020-03-01 08:15:00.0,kitchen,1.2.3.4", "price is not a plain decimal numeral"),
    ("kettle,19,2020-02-30 08:15:00.0,kitchen,1.2.3.4", "time is not a real calendar instant"),
    ("kettle,19,2020-03-01,kitchen,1.2.3.4", "time is not yyyy-MM-dd HH:mm:ss[.fraction]"),
    ("kettle,19,2020-03-01T08:15:00.0,kitchen,1.2.3.4", "time is not yyyy-MM-dd HH:mm:ss[.fraction]"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("logs/a.csv", i + 1, text) for i, (text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, schemas.PURCHASE_LINES)


def test_verdicts(lines):
    got = {r["line_no"]: (r["valid"], r["reason"]) for r in ingest.validate_purchase_lines(lines).collect()}
    for i, (_, reason) in enumerate(LINES):
        assert got[i + 1] == (reason is None, reason)


def test_every_line_lands_once(lines):
    good = {r["line_no"] for r in ingest.accepted_lines(lines).collect()}
    bad = {r["line_no"] for r in ingest.rejected_lines(lines).collect()}
    assert good.isdisjoint(bad) and good | bad == set(range(1, len(LINES) + 1))


def test_typed_values(lines):
    rows = {r["line_no"]: r for r in ingest.accepted_lines(lines).collect()}
    assert rows[1]["product_price"] == Decimal("19.5")
    assert rows[3]["purchase_date"] == datetime.datetime(2020, 3, 1, 8, 15, 0, 123456)
    assert rows[4]["product_name"] == '"kettle"' and rows[4]["category"] == " kitchen " and rows[4]["ip_address"] == "::1"
    assert rows[4]["product_price"] == Decimal("-4.5")
    assert rows[5]["category"] == ""


def test_price_rounds_half_up_to_twelve_places(spark):
    rows = [("f", 1, "a,0.0000000000005,2020-01-01 00:00:00,c,1.2.3.4"), ("f", 2, "a,1.12345678901249999,2020-01-01 00:00:00,c,1.2.3.4")]
    got = [r["product_price"] for r in ingest.accepted_lines(spark.createDataFrame(rows, schemas.PURCHASE_LINES)).orderBy("line_no").collect()]
    assert got == [Decimal("0.000000000001"), Decimal("1.123456789012")]


def test_strict_typing_fails_on_a_malformed_line(lines):
    with pytest.raises(Exception, match="malformed purchase line"):
        ingest.type_purchase_lines(lines).select("category").collect()


def test_strict_typing_passes_clean_lines(lines):
    clean = lines.where("line_no <= 5")
    assert ingest.type_purchase_lines(clean).count() == 5
