"""Reports follow their inputs: rewritten tables, odd run ids, slow clocks, ended series."""

from __future__ import annotations

import datetime
import time
from decimal import Decimal

import pytest

from basketry import schemas
from basketry.operators import geo
from basketry.plans import publishing, sketches, timeline
from basketry.sources import report_tables
from tests.conftest import bag

NETWORK = "network string, country_iso_code string, country_name string"


def _purchases(spark, rows):
    """Rows of (day, category, price, address), invented for these tests."""
    full = [("p", Decimal(price), datetime.datetime.combine(day, datetime.time(12)), category, ip) for day, category, price, ip in rows]
    return spark.createDataFrame(full, schemas.PURCHASES)


def test_a_rewritten_network_table_gives_new_countries(spark, tmp_path):
    folder = str(tmp_path / "networks")
    bought = _purchases(spark, [(datetime.date(2020, 1, 1), "toys", 1, "10.1.0.7")])
    for country in ("Aland", "Borduria"):
        spark.createDataFrame([("10.1.0.0/16", "xx", country)], NETWORK).write.mode("overwrite").parquet(folder)
        located = geo.locate_purchases(bought, spark.read.parquet(folder))
        assert [r.country_name for r in located.collect()] == [country]


def test_one_lookup_serves_several_reports(spark):
    networks = spark.createDataFrame([("10.1.0.0/16", "xx", "Aland")], NETWORK)
    bought = _purchases(spark, [(datetime.date(2020, 1, 1), "toys", 1, "10.1.0.7")])
    lookup = geo.location_lookup(networks)
    for _ in range(2):
        assert geo.locate_purchases(bought, lookup).count() == 1
    lookup.unpersist()
    assert geo.locate_purchases(bought, lookup).count() == 1


def test_run_ids_that_look_like_numbers_stay_whole(spark, tmp_path):
    location = str(tmp_path / "report")
    for run in ("007", "1e3", "7"):
        report_tables.publish_run(spark.createDataFrame([("toys", 1), ("tools", 2)], "category string, count bigint"), location, run)
    found = report_tables.read_runs(spark, location).groupBy("run_id").count()
    assert bag(found.collect()) == bag([("007", 2), ("1e3", 2), ("7", 2)])


def test_the_later_attempt_wins_though_the_clock_is_behind(spark, tmp_path, monkeypatch):
    location, now = str(tmp_path / "report"), 10**18
    for minutes, count in ((0, 3), (1, 9)):
        monkeypatch.setattr(time, "time_ns", lambda at=now - minutes * 60 * 10**9: at)
        report_tables.publish_run(spark.createDataFrame([("toys", count)], "category string, count bigint"), location, "r")
    assert [r["count"] for r in report_tables.read_runs(spark, location).collect()] == [9]


def test_a_network_line_without_a_country_fails_the_strict_job(spark):
    networks = spark.createDataFrame([("10.1.0.0/16", "aa", None)], NETWORK)
    with pytest.raises(Exception, match="malformed network row"):
        publishing.require_wellformed_networks(networks).collect()


def test_price_quantiles_are_actual_prices(spark):
    prices = [Decimal(f"8684272.80370955{k}616") for k in range(10, 40)]
    rows = [(datetime.date(2020, 1, 1), "toys", price, "10.0.0.1") for price in prices]
    (found,) = sketches.approx_price_quantiles_per_category(_purchases(spark, rows)).collect()
    assert {found.p50, found.p90, found.p99} <= set(_purchases(spark, rows).toPandas().product_price)


def test_series_run_to_the_end_of_the_log(spark):
    start = datetime.date(2020, 1, 1)
    days = [start + datetime.timedelta(k) for k in range(121)]  # to 30 April
    rows = [(day, "lasting", 1, "10.1.0.7") for day in days for _ in range(20)]
    rows += [(day, "ended", 1, "10.2.0.7") for day in days[:60] for _ in range(20)]
    bought = _purchases(spark, rows)
    forecast = timeline.category_demand_forecast(bought, 7).where("category = 'ended'").collect()
    assert min(r.day for r in forecast) == datetime.date(2020, 5, 1)
    assert max(r.forecast for r in forecast) < 5
    flagged = timeline.purchase_anomaly_days(bought).where("category = 'ended'").orderBy("day").first()
    assert (flagged.day, flagged.direction) == (days[60], "low")
    networks = spark.createDataFrame([("10.1.0.0/16", "aa", "Aland"), ("10.2.0.0/16", "bb", "Borduria")], NETWORK)
    spend = {r.country_name: r for r in timeline.country_spend_forecast(bought, networks).collect()}
    assert {str(r.month)[:10] for r in spend.values()} == {"2020-05-01"}
    assert spend["Borduria"].forecast < 300 < spend["Aland"].forecast
