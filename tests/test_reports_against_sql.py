"""Every report with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from basketry.plans import counts, geography, ingest
from tests.conftest import bag

TABLES = [
    "purchases",
    "networks",
    "networks_clean",
    "purchase_lines",
    "top_categories_report",
    "top_products_report",
    "top_countries_report",
]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_line_verdicts_match_sql(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = ingest.run_validate_purchase_lines(spark, folder).drop("reason")
    assert bag(got.collect()) == bag(_duck(folder).sql(ingest.LINE_VERDICT_FLAGS_SQL).fetchall())


def test_distinct_addresses_per_country_estimate(spark, folder):
    exact_sql = (
        "SELECT country_name, count(DISTINCT ip_address) FROM ("
        + geography.LOCATED_PURCHASES_SQL
        + ") GROUP BY country_name"
    )
    exact = dict(_duck(folder).sql(exact_sql).fetchall())
    got = {r["country_name"]: r["addresses"] for r in geography.run_approx_distinct_addresses_per_country(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[c] - n) / n for c, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
