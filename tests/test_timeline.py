"""What is live where: stays, promotions, changes and findings, with one family that fills many partitions."""

import datetime
import json
import os
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cadence import load_tables
from cadence.functions.metric_names import RECOGNISED_METRICS
from cadence.operators import scorecard, sequences, timeline
from cadence.operators.ranking import quantiles_within
from cadence.plans import jobs, publish

DEPLOYMENTS = ("deploymentid long, appid long, application string, family long, envid long, environment string, "
               "startts timestamp_ntz")


@pytest.fixture
def many_partitions(spark):
    """Keep small partitions apart, as large data would."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def deployed(spark, rows):
    start = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, a, f"app;{a}", f, e, f"env {e}", start + datetime.timedelta(minutes=m))
                                  for i, a, f, e, m in rows], DEPLOYMENTS)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    places = [os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")]
    folder = next((p for p in places if os.path.isdir(p)), None)
    if folder is None:
        pytest.skip("no odd tables beside the scale folders")
    return folder


def test_stays_reach_over_any_number_of_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = []  # made-up deployments: one stay of 4,000, then short ones, in one family and environment
    for i in range(6000):
        rows.append((i + 1, 7 if i < 4000 else rng.choice([7, 8, 9]), 1, 1, i // 3))
    rows += [(10_000 + i, 20 + i % 2, 2, 1, i) for i in range(5)]
    frame = deployed(spark, rows).repartition(8)
    assert frame.repartitionByRange("family", "startts").select(F.spark_partition_id()).distinct().count() > 4
    wanted = []
    for key, held in groupby(sorted(rows, key=lambda r: (r[2], r[3], r[4], r[0])), key=lambda r: (r[2], r[3])):
        runs = [(appid, list(run)) for appid, run in groupby(held, key=lambda r: r[1])]
        for (appid, run), after in zip(runs, [*runs[1:], None], strict=True):
            wanted.append((*key, appid, run[0][0], run[0][4], after and after[1][0][4], len(run)))
    zero = datetime.datetime(2024, 1, 1)

    def minute(moment):
        return None if moment is None else int((moment - zero).total_seconds() // 60)

    found = [(r.family, r.envid, r.appid, r.first_deploymentid, minute(r.live_from), minute(r.live_to), r.deployments)
             for r in timeline.environment_timeline(frame).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_quantiles_of_a_group_that_holds_most_rows(spark, many_partitions):
    rng = random.Random(3)
    values = {"hot": [rng.randrange(50) for _ in range(5000)], "one": [4], "two": [9, 1], "ties": [3] * 10}
    rows = [(k, v) for k, held in values.items() for v in held] + [("none", None), ("one", None)]
    found = quantiles_within(spark.createDataFrame(rows, "k string, v long").repartition(8), ["k"], "v",
                             {"p50": 50, "p90": 90})
    wanted = {(k, len(v), sorted(v)[-(-len(v) // 2) - 1], sorted(v)[-(-len(v) * 9 // 10) - 1]) for k, v in values.items()}
    assert {tuple(r) for r in found.collect()} == wanted


def test_deploying_the_same_version_again_changes_nothing(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    found = timeline.lines_changed_between_deployments(sequences.sequenced_deployments(t), t)
    same = found.where("appid = previous_appid")
    assert same.count() > 0
    assert same.where("components_added != 0 or components_removed != 0 or lines_changed != 0").count() == 0
    assert found.where("appid != previous_appid and components_added > 0 and lines_changed > 0").count() > 0


def findings_of(row):
    failed = [c.rsplit("_", 1)[0] for c in scorecard.RATING_COLUMNS if row[c] in ("red", "fail")]
    return sorted(failed)


def test_live_findings_equal_the_ratings_of_live_versions(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    live = defaultdict(list)
    for r in jobs.environment_timeline(spark, source).where("live_to is null").collect():
        live[r.appid].append((r.envid, r.live_from))
    wanted = sorted((envid, r.appid, r.compid, since, findings_of(r)) for r in jobs.scorecard_ratings(spark, source).collect()
                    for envid, since in live[r.appid] if findings_of(r))
    found = jobs.live_compliance_findings(spark, source).collect()
    assert sorted((r.envid, r.appid, r.compid, r.live_from, r.findings) for r in found) == wanted and wanted


def test_a_conflict_is_a_finding_and_stops_nothing(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    clashing = {r.compid for r in scorecard.scorecard_rows(t).where(F.size("conflict") > 0).collect()}
    live = jobs.environment_timeline(spark, odd_dir).where("live_to is null")
    members = scorecard.scope_members(t).where(F.col("compid").isin(*clashing))
    found = jobs.live_compliance_findings(spark, odd_dir)
    marked = found.where(F.array_contains("findings", timeline.CONFLICT))
    assert {tuple(r.findings) for r in marked.collect()} <= {(timeline.CONFLICT,)}
    assert marked.count() == live.join(members, "appid").select("envid", "appid", "compid").distinct().count()


def test_every_scope_is_published_or_says_why_not(spark, odd_dir, tmp_path):
    t = load_tables(spark, odd_dir)
    folder = str(tmp_path / "documents")
    rows = jobs.publish_report_documents(spark, odd_dir, folder).collect()
    assert len({(r.report, r.scope) for r in rows}) == len(rows)
    scopes = {k: {r.scope for r in rows if r.report == k} for k in ("frequency", "lag", "scorecard")}
    assert scopes["frequency"] == {str(r.scope) for r in jobs.frequency_series_export(spark, odd_dir).collect()}
    assert scopes["lag"] == {r.scope for r in jobs.lead_time_series_export(spark, odd_dir).collect()}
    assert scopes["scorecard"] == {r.scope for r in scorecard.component_metric_rows(t).select("scope").distinct().collect()}
    failed = [r for r in rows if r.state == "failed"]
    assert failed and all(r.report == "scorecard" and r.document is None and r.conflicts == sorted(set(r.conflicts))
                          and {c.split(":")[1] for c in r.conflicts} <= set(RECOGNISED_METRICS) for r in failed)
    assert all(json.loads(r.document)["domain"] == "" and r.conflicts == [] for r in rows if r.state == "published")
    one = failed[0]
    assert publish.find_document(spark, folder, one.report, one.scope).first().conflicts == one.conflicts


def test_published_scorecards_equal_the_export(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    rows = jobs.publish_report_documents(spark, source).where("report = 'scorecard'").collect()
    wanted = {r.scope: json.loads(r.document) for r in jobs.scorecard_record_export(spark, source).collect()}
    assert {r.scope: json.loads(r.document) for r in rows} == wanted
