"""Line validation and typing agree with a plain-Python model of the rules on random lines.

All lines are generated for the test, many deliberately malformed.
"""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry import schemas
from basketry.plans import ingest

PRICE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?")


def model(line: str):
    """(valid, typed fields) by the rules, independent of Spark."""
    fields = line.rstrip(",").split(",")[:5]
    if len(fields) < 5:
        return False, None
    name, price, when, category, address = fields
    if not PRICE.fullmatch(price):
        return False, None
    value = Decimal(price).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)
    if value.adjusted() >= 26:
        return False, None
    m = TIME.fullmatch(when)
    if not m:
        return False, None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int((m.group(8) or "0").ljust(9, "0")[:6])
    try:
        ts = datetime.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return False, None
    return True, (name, value, ts, category, address)


def _price():
    digits = st.text("0123456789", min_size=1, max_size=4)
    return st.one_of(
        digits,
        st.builds(lambda a, b: f"{a}.{b}", digits, st.text("0123456789", min_size=1, max_size=16)),
        st.builds(lambda s, a: f"{s}{a}", st.sampled_from(["-", "+", " ", ""]), digits),
        st.sampled_from(["", "n/a", "1e5", ".5", "5.", "1..2", " 3"]),
    )


def _time():
    real = st.datetimes(min_value=datetime.datetime(1990, 1, 1), max_value=datetime.datetime(2030, 12, 31))
    frac = st.sampled_from(["", ".0", ".1", ".12", ".123", ".123456", ".1234567", ".123456789"])
    return st.one_of(
        st.builds(lambda t, f: t.strftime("%Y-%m-%d %H:%M:%S") + f, real, frac),
        st.builds(lambda t: t.strftime("%Y-%m-%d"), real),
        st.builds(lambda t: t.strftime("%Y-%m-%dT%H:%M:%S"), real),
        st.sampled_from(["2019-02-29 00:00:00", "2020-02-29 23:59:59", "2019-13-01 00:00:00", "2019-04-31 10:00:00",
                         "2019-01-01 24:00:00", "2019-01-01 10:60:00", " 2019-01-01 10:00:00"]),
    )


def _line():
    text = st.text("ab ,\"xyZ.-", max_size=6)
    fields = st.tuples(text, _price(), _time(), text, st.sampled_from(["1.2.3.4", "", "::1", "1.2.3.4,extra"]))
    tail = st.sampled_from(["", ",", ",,", ",x", ",,x,"])
    built = st.builds(lambda f, t: ",".join(f) + t, fields, tail)
    return st.one_of(built, built, st.text(",0123456789.- :", max_size=30))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large, HealthCheck.large_base_example])
@given(st.lists(_line(), min_size=60, max_size=150))
def test_lines_match_model(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], schemas.PURCHASE_LINES)
    verdicts = {r["line_no"]: r["valid"] for r in ingest.validate_purchase_lines(df).collect()}
    typed = {r["line_no"]: tuple(r)[2:] for r in ingest.accepted_lines(df).collect()}
    for i, line in enumerate(lines):
        valid, expected = model(line)
        assert verdicts[i] == valid, line
        if valid:
            assert typed[i] == expected, line
