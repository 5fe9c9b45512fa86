"""Forecasts and anomaly flags on invented series with a known shape."""

from __future__ import annotations

import datetime
import math
import random
from decimal import Decimal

import pytest

from basketry import schemas
from basketry.plans import timeline

START = datetime.date(2020, 1, 6)  # a Monday


def _series(counts_by_day: dict[int, int], category: str = "toys", price: str = "1"):
    # Invented purchases: counts_by_day[t] rows on day START + t.
    rows = []
    for t, n in counts_by_day.items():
        day = START + datetime.timedelta(days=t)
        for i in range(n):
            ts = datetime.datetime(day.year, day.month, day.day, i % 24, 0, 0)
            rows.append((f"p{i % 3}", Decimal(price), ts, category, "10.1.2.3"))
    return rows


def _truth(t: int) -> int:
    weekend = 6 if (START + datetime.timedelta(days=t)).weekday() >= 5 else 0
    return 10 + t // 4 + weekend


def test_demand_forecast_tracks_held_out_days(spark):
    history = {t: _truth(t) for t in range(112)}
    df = spark.createDataFrame(_series(history), schemas.PURCHASES)
    forecast = {r["day"]: r["forecast"] for r in timeline.category_demand_forecast(df, horizon_days=14).collect()}
    assert len(forecast) == 14
    errors = [abs(forecast[START + datetime.timedelta(days=t)] - _truth(t)) for t in range(112, 126)]
    assert sum(errors) / len(errors) < 1.5
    # The weekend lift is learned: weekend forecasts exceed the weekdays around them.
    sat = START + datetime.timedelta(days=117)
    assert forecast[sat] > forecast[sat - datetime.timedelta(days=2)] + 3


def test_anomaly_days_flag_only_the_spike(spark):
    history = {t: (18 if t % 2 else 22) for t in range(90)}
    history[60] = 80  # injected spike
    history[75] = 0  # injected drop
    df = spark.createDataFrame(_series({t: n for t, n in history.items() if n}), schemas.PURCHASES)
    flagged = {(r["day"], r["direction"]) for r in timeline.purchase_anomaly_days(df).collect()}
    assert flagged == {(START + datetime.timedelta(days=60), "high"), (START + datetime.timedelta(days=75), "low")}


def test_country_spend_forecast_extends_a_linear_trend(spark):
    rows = []
    networks = spark.createDataFrame([("10.1.0.0/16", "aa", "Alpha")], schemas.NETWORKS)
    for m in range(12):
        day = datetime.datetime(2019, m + 1, 10, 12, 0, 0)
        rows.append(("p", Decimal(100 + 10 * m), day, "c", "10.1.2.3"))  # invented monthly spend
    df = spark.createDataFrame(rows, schemas.PURCHASES)
    (row,) = timeline.country_spend_forecast(df, networks).collect()
    assert row["month"] == datetime.date(2020, 1, 1)
    assert row["forecast"] == pytest.approx(220.0)
    assert row["history_months"] == 12


def _best_total(counts: list[int]) -> float:
    """Brute force: the greatest score of any split into runs."""
    n, best = len(counts), [0.0]
    for end in range(1, n + 1):
        score = lambda a: sum(counts[a:end]) and sum(counts[a:end]) * math.log(sum(counts[a:end]) / (end - a))
        best.append(max(best[a] + score(a) - 2 * math.log(n) for a in range(end)))
    return best[-1]


def test_lasting_changes_of_level_are_found(spark):
    rng = random.Random(1)
    level = lambda t: 12 if t < 40 else 30 if t < 75 else 4
    shifted = [level(t) + rng.randrange(-2, 3) for t in range(110)]
    flat = [9 + rng.randrange(-2, 3) for _ in range(110)]
    rows = _series(dict(enumerate(shifted)), "moving") + _series(dict(enumerate(flat)), "level") + _series({109: 1}, "once") + _series({0: 1}, None)
    found = {}
    for r in timeline.category_change_points(spark.createDataFrame(rows, schemas.PURCHASES)).orderBy("category", "first_day").collect():
        found.setdefault(r["category"], []).append(((r["first_day"] - START).days, (r["last_day"] - START).days + 1, r["purchases"]))
        assert r["daily_mean"] == r["purchases"] / ((r["last_day"] - r["first_day"]).days + 1)
    assert [run[:2] for run in found["moving"]] == [(0, 40), (40, 75), (75, 110)]
    assert found["level"] == [(0, 110, sum(flat))]
    for category, counts in (("moving", shifted), ("once", [0] * 109 + [1])):
        scores = [s * math.log(s / (b - a)) if s else 0 for a, b, s in found[category]]
        assert sum(scores) - 2 * len(scores) * math.log(110) == pytest.approx(_best_total(counts))
