"""Report documents and the service request, on the hand-written fixture."""

import json

import pytest

from cadence.operators import families, frequency, lead_time, scorecard
from cadence.plans import exports, jobs, wide
from cadence.plans.jobs import scope_of_version
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


def test_frequency_document(golden):
    family = families.family_for(golden.application, 2)
    pairs, axis = frequency.frequency_series(frequency.family_months(golden.deployment_month, family))
    doc = json.loads(exports.frequency_series_export(pairs, axis).first().document)
    assert doc["domain"] == "" and doc["columns"] == ["Jan 2024", "Mar 2024"]
    assert doc["data"] == [["dev", 1, 0], ["dev", 0, 1], ["edge", 0, 1], ["test", 0, 1], ["dev", 0, 1],
                           ["dev", 2, 0], ["prod", 0, 1], ["test", 1, 0]]


def test_lead_time_documents(golden):
    versions, axes = lead_time.lead_time_rows(golden)
    scopes = lead_time.history_rows(golden).select("scope").distinct()
    docs = {r.scope: json.loads(r.document) for r in exports.lead_time_series_export(versions, axes, scopes).collect()}
    assert docs["shop"]["columns"] == ["dev", "test", "prod"]
    assert docs["shop"]["data"] == [["shop", 1.5, 0.0, 0.0], ["shop;10", 0.12, 0.13, 0.0], ["shop;2", 2.0, 3.0, 60.0]]
    assert docs["blog"] == {"domain": "", "columns": ["edge"], "data": [["blog", 31.0]]}


def test_record_document(golden):
    report = scorecard.compliance_scorecard(golden, scopes=scope_of_version(golden.application, 2))
    doc = json.loads(exports.scorecard_record_export(report, ["dev", "test", "prod", "edge"]).first().document)
    names = [c["name"] for c in doc["columns"]]
    assert names[:2] == ["application", "component"] and names[-4:] == ["env:_dev", "env:_test", "env:_prod", "env:_edge"]
    assert all(c["name"] == c["data"] for c in doc["columns"])
    first = doc["data"][0]
    assert first["application"] == "shop;10" and first["component"] == "job"
    assert first["contributing_committers"] == "" and first["total_committers"] == 0 and first["lines_changed"] == ""
    assert (first["env:_dev"], first["env:_prod"], first["env:_edge"]) == ("Y", "", "Y")
    assert doc["data"][1]["lines_changed"] == 29.0 and doc["data"][1]["readme"] == "Y"


def test_record_keys_for_names_equal_after_lower_casing():
    keys, shown = exports.environment_keys(["Prod", "qa", "prod"])
    assert keys == ["env:_prod", "env:_qa", "env:_prod"]
    assert shown == {"env:_prod": "prod", "env:_qa": "qa"}


def test_display_cells(golden):
    report = scorecard.compliance_scorecard(golden, scopes=scope_of_version(golden.application, 2))
    cells = exports.scorecard_display_export(report, ["dev", "test", "prod", "edge"])
    api = {r.header: (r.text, r.colour, r.icon) for r in cells.where("row_no = 2").collect()}
    assert api["Application Version"][0] == "" and api["Component Version"][0] == "api"
    assert api["Contributing Committers"] == ("12%", "red", None)
    assert api["Lines Changed"][0] == "29%"
    assert api["Sonar Bugs"] == ("0", "green", None)
    assert api["Veracode Score"] == ("80", "green", None)
    assert api["License"] == ("Y", None, "pass") and api["Swagger"] == ("N", None, "fail")
    assert api["Env: Edge"] == ("Y", None, "pass") and api["Env: Prod"] == ("", None, None)


def test_wide_forms(golden):
    pairs, axis = frequency.frequency_series(golden.deployment_month)
    matrix = wide.frequency_wide(pairs, axis).where("scope = 1 AND application = 'shop;2' AND environment = 'dev'").first()
    assert (matrix["2024-01"], matrix["2024-02"], matrix["2024-03"]) == (2, None, 0)
    lead = wide.lead_time_wide(*lead_time.lead_time_rows(golden), ["dev", "test", "prod", "edge"])
    row = lead.where("application = 'shop;2'").first()
    assert (row["dev"], row["test"], row["prod"], row["edge"]) == (2.0, 3.0, 60.0, None)
    assert wide.unique_labels(["Prod", "prod", "qa"]) == ["Prod", "prod#2", "qa"]


def test_requests_return_the_documents_of_their_scope(spark, golden):
    lag = jobs.report_request(spark, golden, lag="", appname="shop").first()
    assert lag.report == "lag" and json.loads(lag.document)["columns"] == ["dev", "test", "prod"]
    versions, axes = lead_time.lead_time_rows(golden)
    scopes = lead_time.history_rows(golden).select("scope").distinct()
    assert lag.document == exports.lead_time_series_export(versions, axes, scopes).where("scope = 'shop'").first().document

    card = jobs.report_request(spark, golden, appid="2").first()
    names = [row["application"] for row in json.loads(card.document)["data"]]
    assert card.report == "scorecard" and set(names) == {"shop;2", "shop;10"}


def test_environment_flag_columns_name_each_environment_reached(spark, golden):
    rows = {r["appid"]: r.asDict() for r in jobs.environment_flag_columns(spark, golden).collect()}
    assert list(rows[2]) == ["appid", "env:_dev", "env:_test", "env:_prod", "env:_edge"]
    assert list(rows[2].values()) == [2, "dev", "test", "prod", ""]
    assert list(rows[6].values()) == [6, "", "", "", "edge"]
