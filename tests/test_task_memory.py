"""Every grouping, sort and join of a task holds memory of its own, so tasks over deployments have few of them."""

import datetime
import json

from cadence.operators import environments, scorecard, sequences, timeline
from cadence.operators.metrics import component_metric_summary
from cadence.plans import exports
from cadence.sources.schemas import schema_of
from cadence.sources.tables import DeliveryTables


def tables(spark):
    day = datetime.datetime(2024, 1, 1)
    rows = {  # made-up: two environment ids share a name, one has none, and version 9 is unknown
        "application": [(1, "a;1", None, 1, "N", 0), (2, "a;2", 1, 1, "N", 0), (2, "a;2", 1, 1, "N", 0)],
        "environment": [(1, "dev"), (2, "dev"), (3, "prod"), (4, None)],
        "env_order": [(1, "dev"), (2, "prod")],
        "deployment": [(i, a, e, day + datetime.timedelta(days=d)) for i, a, e, d in [
            (1, 1, 2, 3), (2, 1, 1, 1), (3, 1, 3, 5), (4, 1, 3, 9), (5, 1, 4, 0), (6, 9, 1, 0), (7, 9, 3, 1), (8, 2, 1, 2),
            (9, 2, 3, 2), (-1, 2, 1, 0)]]}
    return DeliveryTables(**{name: spark.createDataFrame(held, schema_of(name)) for name, held in rows.items()})


def groupings(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")


def grouped_before_shuffle(frame):
    """The large tables whose rows are grouped where they are read, before they are dealt out."""
    found, path = [], []  # the operators above each line of the plan, which is printed as a tree
    for line in frame._jdf.queryExecution().sparkPlan().toString().splitlines():
        name = line.lstrip(" :+-")
        depth = len(line) - len(name)
        path = [(d, n) for d, n in path if d < depth] + [(depth, name)]
        above = [n for _, n in path[-2::-1]]
        if name.startswith("FileScan"):
            near = next(n for n in above if n.startswith(("Exchange", "HashAggregate", "SortAggregate", "ObjectHash")))
            found += [] if near.startswith("Exchange") else [name]
    return found


def test_presence_groups_deployments_once(spark):
    found = environments.environment_presence(tables(spark))
    assert sorted(map(tuple, found.collect())) == [(1, "dev"), (1, "prod"), (2, "dev"), (2, "prod")]
    assert groupings(found) == 1


def test_flags_leave_unknown_versions_out(spark):
    found = environments.environment_flags(tables(spark))
    assert sorted((r.appid, r.environments) for r in found.collect()) == [(1, ["dev", "prod"]), (2, ["dev", "prod"])]


def test_promotions_start_from_one_row_per_version_and_environment(spark):
    firsts = sequences.first_deployments(tables(spark))
    assert sorted((r.appid, r.environment, r["first"].deploymentid) for r in firsts.collect()) == [
        (1, "dev", 2), (1, "prod", 3), (2, "dev", 8), (2, "prod", 9)]
    assert groupings(firsts) == 1
    assert [tuple(r) for r in timeline.promotion_flow(firsts).collect()] == [("dev", "prod", 2, 0.0, 4.0)]


def test_scan_tasks_hold_no_groups(spark, tmp_path):
    t = tables(spark)
    components = [(1, "x", "N"), (1, "x", "N"), (2, "y", "D")]
    t = t.with_tables(component=spark.createDataFrame(components, schema_of("component")),
                      application_component=spark.createDataFrame([(1, 1), (1, 1), (2, 1), (2, 2)],
                                                                  schema_of("application_component")),
                      component_metric=spark.createDataFrame([(1, "license", "Y")] * 2, schema_of("component_metric")))
    stored = {}
    for name in ("application", "deployment", "component", "application_component", "component_metric"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}")
        stored[name] = spark.read.parquet(f"{tmp_path}/{name}")
    t = t.with_tables(**stored)
    members = scorecard.scope_members(t)
    assert sorted((r.appid, r.compid) for r in members.collect()) == [(1, 1), (2, 1)]
    summary = component_metric_summary(t.component_metric)
    assert [(r.compid, r.license) for r in summary.collect()] == [(1, "Y")]
    for frame in (environments.deployed_names(t), environments.environment_flags(t), members, summary):
        assert not grouped_before_shuffle(frame)


def test_documents_need_no_row_numbers(spark):
    columns = [c for c in scorecard.REPORT_COLUMNS if c != "row_no"]
    held = {"scope": "s", "environments": []}
    rows = [held | {"application": f"a;{v}", "component": c} for v in (2, 10) for c in ("x", "y")]
    kinds = ", ".join(f"{c} {'array<string>' if c == 'environments' else 'string'}" for c in columns)
    report = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], kinds)
    data = json.loads(exports.scorecard_record_export(report, ["dev"]).first().document)["data"]
    assert [(r["application"], r["component"]) for r in data] == [("a;10", "y"), ("a;10", "x"), ("a;2", "y"), ("a;2", "x")]
