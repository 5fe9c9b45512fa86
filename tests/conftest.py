"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import pytest

from basketry.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="basketry-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        session.conf.set("spark.checkpoint.dir", session.sparkContext.getCheckpointDir())
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def norm(value):
    """A comparable text form: UTC ISO times, normalised decimals, rounded floats."""
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, (list, tuple)):
        return str([norm(v) for v in value])
    return str(value)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset comparison)."""
    return sorted(tuple(norm(v) for v in r) for r in rows)
