"""The three reports on the hand-written fixture, against results worked out by hand."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cadence.operators import families, frequency, lead_time, scorecard
from cadence.plans.jobs import scope_of_version
from tests.golden import APPLICATION, COMPONENT_METRIC, golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


def frequency_rows(t, appid):
    family = families.family_for(t.application, appid)
    report = frequency.deployment_frequency(frequency.family_months(t.deployment_month, family))
    return sorted((r.application, r.environment, r.month_label, r.frequency) for r in report.collect())


def test_frequency_for_a_child_matches_hand_result(golden):
    jan, mar = "Jan 2024", "Mar 2024"
    expected = {
        ("shop", "dev"): (1, 0), ("shop;10", "dev"): (0, 1), ("shop;10", "edge"): (0, 1),
        ("shop;10", "test"): (0, 1), ("shop;11", "dev"): (0, 1), ("shop;2", "dev"): (2, 0),
        ("shop;2", "prod"): (0, 1), ("shop;2", "test"): (1, 0),
    }
    want = sorted((a, e, label, n) for (a, e), counts in expected.items() for label, n in zip((jan, mar), counts))
    assert frequency_rows(golden, 2) == want
    assert frequency_rows(golden, 1) == want


def test_frequency_months_and_labels(golden):
    report = frequency.deployment_frequency(golden.deployment_month).where("scope = 1")
    months = {(r.month, r.month_label) for r in report.collect()}
    assert months == {(date(2024, 1, 1), "Jan 2024"), (date(2024, 3, 1), "Mar 2024")}


def test_frequency_for_unknown_id_is_empty(golden):
    assert frequency_rows(golden, 999) == []


def test_own_row_wins_when_a_child_has_children(spark):
    t = golden_tables(spark, application=APPLICATION + [(7, "shop;2.1", 2, 10, "N", None)])
    resolved = {r.appid: r.family for r in families.resolve_family(t.application).collect()}
    assert resolved[2] == 1
    assert resolved[7] == 2


def lead_rows(t, name):
    return {(r.application, r.environment): r.days for r in lead_time.lead_time(t, name).collect()}


def test_lead_time_for_shop(golden):
    assert lead_rows(golden, "shop") == {
        ("shop", "dev"): 1.5, ("shop", "test"): 0.0, ("shop", "prod"): 0.0,
        ("shop;10", "dev"): 0.12, ("shop;10", "test"): 0.13, ("shop;10", "prod"): 0.0,
        ("shop;2", "dev"): 2.0, ("shop;2", "test"): 3.0, ("shop;2", "prod"): 60.0,
    }
    ranks = {(r.environment, r.env_rank) for r in lead_time.lead_time(golden, "shop").collect()}
    assert ranks == {("dev", 1), ("test", 2), ("prod", 3)}


def test_lead_time_unlisted_environment_goes_last(golden):
    assert lead_rows(golden, "blog") == {("blog", "edge"): 31.0}


def test_lead_time_child_name_selects_nothing(golden):
    assert lead_rows(golden, "shop;2") == {}


def test_lead_time_all_scopes_equals_per_name(golden):
    everything = {(r.scope, r.application, r.environment, r.env_rank, r.days)
                  for r in lead_time.lead_time(golden).collect()}
    per_name = {(r.scope, r.application, r.environment, r.env_rank, r.days)
                for n in ("shop", "blog") for r in lead_time.lead_time(golden, n).collect()}
    assert everything == per_name


def test_empty_env_order_infers_from_first_deployments(spark):
    t = golden_tables(spark, env_order=[])
    ranks = {(r.environment, r.env_rank) for r in lead_time.lead_time(t, "shop").collect()}
    assert ranks == {("dev", 1), ("test", 2), ("prod", 3)}
    inferred = lead_time.inferred_environment_order(lead_time.history_rows(t)).where("scope = 'shop'")
    assert {(r.environment, r.first_deploymentid) for r in inferred.collect()} == {("dev", 1), ("test", 4), ("prod", 5)}


def scorecard_for(t, appid):
    return scorecard.compliance_scorecard(t, scopes=scope_of_version(t.application, appid))


def test_scorecard_for_a_child(golden):
    rows = sorted(scorecard_for(golden, 2).collect(), key=lambda r: r.row_no)
    got = [(r.application, r.component, r.sonar_bugs, r.sonar_project_status, r.veracode_score, r.git_trigger,
            r.contributing_committers, r.total_committers, r.lines_changed, r.swagger, r.readme, r.license,
            r.environments, r.row_no) for r in rows]
    assert got == [
        ("shop;10", "job", None, None, "50", "N", None, 0, None, "N", None, None, ["dev", "test", "edge"], 1),
        ("shop;10", "api", "0", "OK", "80", "Y", 12.0, 8, 29.0, "N", "Y", "Y", ["dev", "test", "edge"], 2),
        ("shop;2", "web", "3", None, "49", "N", 80.0, 5, 0.0, "N", None, None, ["dev", "test", "prod"], 3),
        ("shop;2", "api", "0", "OK", "80", "Y", 12.0, 8, 29.0, "N", "Y", "Y", ["dev", "test", "prod"], 4),
    ]
    assert {r.scope for r in rows} == {"siblings:1"}
    assert all(r.sonar_code_smells is None and r.sonar_violations is None for r in rows)


def test_scorecard_root_stands_alone(golden):
    rows = scorecard_for(golden, 1).collect()
    assert [(r.application, r.component) for r in rows] == [("shop", "api")]


def test_scorecard_flags_default_to_n_when_nobody_reports(golden):
    rows = scorecard_for(golden, 6).collect()
    assert [(r.application, r.component, r.swagger, r.readme, r.license) for r in rows] == [("blog", "web", "N", "N", "N")]


def test_scorecard_all_scopes_equals_per_scope(golden):
    full = {tuple(r) for r in scorecard.compliance_scorecard(golden).drop("environments").collect()}
    parts = {tuple(r) for a in (1, 2, 6) for r in scorecard_for(golden, a).drop("environments").collect()}
    assert full == parts


def test_scorecard_fails_on_in_scope_conflict(spark):
    t = golden_tables(spark, component_metric=COMPONENT_METRIC + [(100, "SonarBugs", "7")])
    with pytest.raises(PySparkException, match="Sonar_Bugs of component 100"):
        scorecard.compliance_scorecard(t).collect()


def test_conflict_outside_the_scope_is_ignored(spark):
    # Component 102 is inactive, so its clash cannot fail any scope.
    t = golden_tables(spark, component_metric=COMPONENT_METRIC + [(102, "swagger", "N")])
    assert scorecard.compliance_scorecard(t).count() == 6


def test_ratings(golden):
    ratings = scorecard.scorecard_ratings(scorecard_for(golden, 2)).join(
        scorecard_for(golden, 2).select("appid", "compid", "component"), ["appid", "compid"])
    got = {(r.component, r.sonar_bugs_rating, r.sonar_project_status_rating, r.veracode_score_rating,
            r.contributing_committers_rating) for r in ratings.collect()}
    assert got == {
        ("api", "green", "green", "green", "red"),
        ("job", None, None, "amber", None),
        ("web", "red", None, "red", "green"),
    }
    checks = {(r.compid, r.git_trigger_check, r.swagger_check) for r in ratings.collect()}
    assert (100, "pass", "fail") in checks


def test_rating_summary_counts_add_up(golden):
    report = scorecard.compliance_scorecard(golden)
    summary = scorecard.rating_summary(scorecard.scorecard_ratings(report))
    per = summary.groupBy("scope", "measure").agg(F.sum("rows").alias("n")).collect()
    sizes = {r.scope: r["count"] for r in report.groupBy("scope").count().collect()}
    assert len(per) == 10 * len(sizes)
    assert all(r.n == sizes[r.scope] for r in per)
