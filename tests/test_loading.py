"""Loading relations on first use, by any path Spark can read, and large counts."""

import os

import pytest

from cadence.operators.metrics import component_metric_summary, component_quality_metrics
from cadence.plans import jobs
from cadence.sources.maintenance import merge_by_key
from cadence.sources.schemas import TABLE_NAMES
from cadence.sources.tables import jdbc_options


def test_reports_without_a_monthly_extract(spark, data_dir, tmp_path):
    for name in ("application", "environment", "deployment"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    report = jobs.deployment_frequency_report(spark, str(tmp_path))
    derived = jobs.derive_deployment_month(spark, str(tmp_path))
    counted = derived.dropna(subset=["parentid", "application", "environment", "monthly"]).count()
    assert report.groupBy().sum("frequency").first()[0] == counted > 0


def test_streams_read_a_uri(spark, data_dir):
    latest = jobs.latest_deployment_stream(spark, f"file://{data_dir}/sf0.001")
    assert latest.count() == latest.select("appid", "envid").distinct().count() > 0


def test_jdbc_options_name_every_relation():
    own = {"component": "other.parts"}
    tables = {n: jdbc_options("jdbc:x:y", n, "dm.dm_", own, {"user": "u"}) for n in TABLE_NAMES}
    assert tables["component"]["dbtable"] == "other.parts" and tables["deployment"]["dbtable"] == "dm.dm_deployment"
    assert all(o["user"] == "u" and o["customSchema"] for o in tables.values())


def test_large_counts_and_unrecognised_names(spark):
    rows = [(1, "GitLinesAdded", "1e17"), (1, "GitLinesTotal", "1e17"), (2, "GitLinesAdded", "9e18"),
            (2, "GitLinesDeleted", "9e18"), (2, "GitLinesTotal", "2"), *[(3, f"Other{i}", "x") for i in range(1000)]]
    metrics = spark.createDataFrame(rows, "id long, name string, value string")
    lines = {r.compid: r.lines_changed for r in component_quality_metrics(metrics).collect()}
    assert lines == {1: 100.0, 2: 9e20, 3: None}
    assert component_metric_summary(metrics).count() == 3


def test_merge_rejects_different_rows_of_one_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    batch = spark.createDataFrame([(2, "c"), (2, "c"), (3, "d")], "id long, v string")
    assert sorted(map(tuple, merge_by_key(target, batch, ["id"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    with pytest.raises(Exception, match="different rows for key"):
        merge_by_key(target, batch.union(spark.createDataFrame([(3, "e")], batch.schema)), ["id"]).collect()
