"""Physical plans: no Cartesian product or Python UDF, and filters reach the scans."""

import os

import pytest

from cadence import load_tables
from cadence.operators import frequency, lead_time, scorecard
from cadence.plans.jobs import family_extract, scope_of_version


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda t: frequency.deployment_frequency(t.deployment_month),
    lambda t: lead_time.lead_time(t),
    lambda t: scorecard.compliance_scorecard(t),
])
def test_no_cartesian_product_or_python(tables, build):
    plan = plan_of(build(tables))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan


def test_single_name_filter_reaches_the_scan(tables):
    plan = plan_of(lead_time.lead_time(tables, "Realm.Platform.Shared.runtime-lib"))
    assert "EqualTo(name,Realm.Platform.Shared.runtime-lib)" in plan
    assert "ReadSchema: struct<id:bigint,name:string,parentid:bigint,created:bigint>" in plan


def test_single_family_filter_reaches_the_scan(tables):
    assert "EqualTo(parentid,1)" in plan_of(frequency.deployment_frequency(family_extract(tables, 6)))


def test_scans_read_only_needed_columns(tables):
    plan = plan_of(frequency.deployment_frequency(tables.deployment_month))
    assert "ReadSchema: struct<parentid:bigint,application:string,environment:string,monthly:date>" in plan
    plan = plan_of(lead_time.lead_time(tables))
    assert "ReadSchema: struct<deploymentid:bigint,appid:bigint,envid:bigint,startts:timestamp_ntz>" in plan


def test_single_scope_scorecard_equals_its_slice(tables):
    full = scorecard.compliance_scorecard(tables).where("scope = 'siblings:1'").drop("row_no")
    one = scorecard.compliance_scorecard(tables, scopes=scope_of_version(tables.application, 6)).drop("row_no")
    assert sorted(map(repr, full.collect())) == sorted(map(repr, one.collect()))
