"""Report jobs over invented log trees: recursion, appends, failures, reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.plans import publishing
from basketry.sources.report_tables import append_table, publish_run, read_runs, read_table

# Invented purchase log lines spread over a nested folder tree.
GOOD = {
    "2020/01/01/u1-a.csv": ["tv,10,2020-01-01 10:00:00.0,video,10.1.2.3", "cam,5.5,2020-01-01 11:00:00.0,video,10.1.2.4"],
    "2020/01/02/u1-b.csv": ["pan,3,2020-01-02 10:00:00.0,kitchen,10.1.2.3", "pot,2,2020-01-02 10:00:00.0,Kitchen,192.168.1.1"],
    "2020/01/02/retry/u1-b.csv": ["pan,3,2020-01-02 10:00:00.0,kitchen,10.1.2.3"],
}


def _write_tree(root: str, files: dict[str, list[str]]) -> str:
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


@pytest.fixture()
def networks(spark):
    return spark.createDataFrame([("10.1.0.0/16", "aa", "Alpha"), ("192.168.1.0/24", "bb", "Beta")], schemas.NETWORKS)


def test_top_categories_job_reads_tree_and_appends(spark, tmp_path):
    logs = _write_tree(str(tmp_path / "logs"), GOOD)
    table = str(tmp_path / "report")
    first = publishing.top_categories_job(spark, logs, table, n=10)
    assert sorted(map(tuple, first.collect())) == [("Kitchen", 1), ("kitchen", 2), ("video", 2)]
    publishing.top_categories_job(spark, logs, table, n=10)
    assert read_table(spark, table).count() == 6  # a rerun appends again


def test_malformed_line_fails_and_appends_nothing(spark, tmp_path):
    files = dict(GOOD)
    files["2020/01/03/u2-c.csv"] = ["bad,line,2020-01-03 10:00:00.0,video,10.1.2.3"]  # invented malformed line
    logs = _write_tree(str(tmp_path / "logs"), files)
    table = str(tmp_path / "report")
    append_table(spark.createDataFrame([("old", 7)], schemas.CATEGORY_REPORT), table)
    with pytest.raises(Exception, match="malformed purchase line path=.*u2-c.csv"):
        publishing.top_categories_job(spark, logs, table)
    assert [tuple(r) for r in read_table(spark, table).collect()] == [("old", 7)]


@pytest.mark.parametrize("preaggregate", [False, True])
def test_top_countries_job(spark, tmp_path, networks, preaggregate):
    logs = _write_tree(str(tmp_path / "logs"), GOOD)
    got = publishing.top_countries_job(spark, logs, networks, str(tmp_path / "r"), preaggregate=preaggregate)
    assert sorted((r["country_name"], str(r["total_purchases"])) for r in got.collect()) == [
        ("Alpha", "21.500000000000"),
        ("Beta", "2.000000000000"),
    ]


def test_top_countries_job_rejects_invalid_address(spark, tmp_path, networks):
    files = {"2020/01/01/x.csv": ["tv,10,2020-01-01 10:00:00.0,video,10.1.2.300"]}  # invented bad address
    with pytest.raises(Exception, match="invalid buyer address"):
        publishing.top_countries_job(spark, _write_tree(str(tmp_path / "l"), files), networks, str(tmp_path / "r"))


def test_append_keeps_earlier_rows_and_twelve_decimals(spark, tmp_path, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = str(tmp_path / "countries")
    earlier = spark.read.parquet(f"{folder}/top_countries_report.parquet")
    append_table(earlier, table)
    after = publishing.run_append_top_countries_report(spark, folder, table)
    assert after.count() == earlier.count() + 10
    assert after.schema["total_purchases"].dataType == schemas.MONEY
    assert after.exceptAll(earlier).count() == 10


def test_a_rerun_takes_the_place_of_its_run_alone(spark, tmp_path):
    table = str(tmp_path / "published")
    report = spark.createDataFrame([("a", 3), ("b", 2)], schemas.CATEGORY_REPORT)
    publish_run(report, table, "007")
    publish_run(report.limit(1), table, "7")  # the rows of an attempt that was not complete
    failing = report.where(F.when(F.col("category") == "a", True).otherwise(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        publish_run(failing, table, "7")
    assert read_runs(spark, table).where("run_id = '7'").count() == 1  # a failed rerun changes nothing
    publish_run(report, table, "7")
    publish_run(report, table, "7")
    rows = read_runs(spark, table).groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert sorted((r["run_id"], r["n"]) for r in rows) == [("007", 2), ("7", 2)]


@pytest.mark.parametrize("job", ["top_categories_job", "top_products_job", "top_products_ranked_job"])
def test_jobs_reject_n_below_one_before_writing(spark, tmp_path, job):
    logs = _write_tree(str(tmp_path / "logs"), GOOD)
    table = str(tmp_path / "report")
    with pytest.raises(ValueError):
        getattr(publishing, job)(spark, logs, table, n=0)
    assert not os.path.exists(table)


def test_report_sink_targets(spark, tmp_path):
    from basketry.sources.report_tables import ReportSink

    with pytest.raises(ValueError):
        ReportSink.jdbc("jdbc:none:nowhere", "")
    sink = ReportSink.files(str(tmp_path / "t"))
    logs = _write_tree(str(tmp_path / "logs"), GOOD)
    publishing.top_categories_job(spark, logs, sink)
    assert sink.read(spark, schemas.CATEGORY_REPORT).count() == 3
