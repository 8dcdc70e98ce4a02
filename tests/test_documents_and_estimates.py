"""Documents, estimates and the ingest copy, checked against plain Python at sf0.01.

The documents are rebuilt from the long reports they summarise, the estimates
are compared with exact counts and ranks, and the ingest copy is read back and
compared row for row with its source.
"""

import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadence import load_tables
from cadence.operators import environments, families, frequency, lead_time, portfolio, scorecard
from cadence.plans import exports, jobs, wide
from cadence.sources.maintenance import ingest_delivery_tables
from cadence.sources.schemas import TABLE_NAMES


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return load_tables(spark, sf_dir)


def parsed(docs):
    return {r["scope"]: json.loads(r["document"]) for r in docs.collect()}


def test_frequency_documents_rebuilt_from_long_report(tables):
    report = frequency.deployment_frequency(tables.deployment_month).collect()
    docs = parsed(exports.frequency_series_export(*frequency.frequency_series(tables.deployment_month)))
    months, series = defaultdict(dict), defaultdict(lambda: defaultdict(dict))
    for r in report:
        months[r.scope][r.month] = r.month_label
        series[r.scope][(r.application, r.environment)][r.month] = r.frequency
    assert set(docs) == set(months)
    for scope, doc in docs.items():
        axis = sorted(months[scope])
        assert doc["domain"] == ""
        assert doc["columns"] == [months[scope][m] for m in axis]
        pairs = sorted(series[scope])
        assert doc["data"] == [[env] + [series[scope][(app, env)][m] for m in axis] for app, env in pairs]


def test_lead_time_documents_rebuilt_from_long_report(tables):
    versions, axes = lead_time.lead_time_rows(tables)
    scopes = lead_time.history_rows(tables).select("scope").distinct()
    docs = parsed(exports.lead_time_series_export(versions, axes, scopes))
    report = lead_time.lead_time(tables).collect()
    labels, days = defaultdict(dict), defaultdict(lambda: defaultdict(dict))
    for r in report:
        labels[r.scope][r.env_rank] = r.environment
        days[r.scope][r.application][r.env_rank] = r.days
    history_scopes = {r.scope for r in scopes.collect()}
    assert set(docs) == history_scopes
    for scope, doc in docs.items():
        ranks = sorted(labels[scope])
        if scope in labels:
            assert doc["columns"] == [labels[scope][k] for k in ranks]
        want = [[app] + [days[scope][app][k] for k in ranks] for app in sorted(days[scope])]
        assert doc["data"] == want


def test_scorecard_records_rebuilt_from_long_report(tables):
    report_df = scorecard.compliance_scorecard(tables)
    names = [r.environment for r in environments.environment_order(tables).orderBy("env_rank").collect()]
    docs = parsed(exports.scorecard_record_export(report_df, names))
    keys = exports.RECORD_KEYS + [f"env:_{n.lower()}" for n in names]
    rows = defaultdict(list)
    for r in report_df.collect():
        rows[r.scope].append(r)
    assert set(docs) == set(rows)
    for scope, doc in docs.items():
        assert doc["domain"] == ""
        assert doc["columns"] == [{"name": k, "data": k} for k in keys]
        want = []
        for r in sorted(rows[scope], key=lambda r: r.row_no):
            record = {k: ("" if r[k] is None else r[k]) for k in exports.RECORD_KEYS}
            for n in names:
                record[f"env:_{n.lower()}"] = "Y" if n in (r.environments or []) else ""
            want.append(record)
        assert doc["data"] == want


def test_distinct_versions_estimate_is_close(tables, sf_dir):
    import pandas as pd
    dep = pd.read_parquet(os.path.join(sf_dir, "deployment.parquet")).dropna(subset=["startts"])
    apps = set(pd.read_parquet(os.path.join(sf_dir, "application.parquet"))["id"])
    envs = pd.read_parquet(os.path.join(sf_dir, "environment.parquet")).dropna(subset=["name"])
    dep = dep[dep["appid"].isin(apps)].merge(envs, left_on="envid", right_on="id")
    dep["month"] = dep["startts"].dt.to_period("M").dt.to_timestamp().dt.date
    exact = dep.groupby(["name", "month"])["appid"].nunique().to_dict()
    got = {(r.environment, r.month): r.versions_approx
           for r in portfolio.distinct_versions_deployed_approx(tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 20:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_lead_time_percentiles_rank_within_tolerance(tables):
    latest = lead_time.latest_deployment(lead_time.history_rows(tables))
    values = defaultdict(list)
    for r in latest.select("environment", "days").collect():
        values[r.environment].append(r.days)
    got = {r.environment: r for r in lead_time.lead_time_percentiles(latest).collect()}
    assert set(got) == set(values)
    for env, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[env].n == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, got[env].p50_days), (0.9, got[env].p90_days)):
            exact_rank = next(i + 1 for i, v in enumerate(vals) if i + 1 >= q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (env, q, value)
            assert min(abs(rank - exact_rank) for rank in ranks) <= slack, (env, q)


def test_ingest_copies_every_row(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    counts = {r.table_name: r.rows for r in ingest_delivery_tables(spark, source, str(tmp_path / "copy")).collect()}
    original = load_tables(spark, source)
    assert set(counts) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        copied = spark.read.parquet(str(tmp_path / "copy" / name / "attempt-1"))
        before = getattr(original, name)
        assert copied.schema == before.schema
        assert counts[name] == before.count()
        assert Counter(map(tuple, copied.collect())) == Counter(map(tuple, before.collect()))


def test_ingest_fails_on_a_missing_relation(spark, data_dir, tmp_path):
    source = tmp_path / "partial"
    source.mkdir()
    for name in TABLE_NAMES[:-1]:
        os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), source / f"{name}.parquet")
    with pytest.raises(Exception):
        ingest_delivery_tables(spark, str(source), str(tmp_path / "copy"))


def test_report_request_picks_report_by_present_parameter(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    empty = jobs.report_request(spark, source, frequency_param="", appid=None).first()
    assert empty.report == "frequency"
    assert json.loads(empty.document) == {"domain": "", "columns": ["Environment"], "data": []}
    lag = jobs.report_request(spark, source, lag="y", appname="no such application").first()
    assert lag.report == "lag"
    assert json.loads(lag.document) == {"domain": "", "columns": ["Application"], "data": []}
    card = jobs.report_request(spark, source, appid="-12345").first()
    assert card.report == "scorecard"
    assert json.loads(card.document) == {"domain": "", "columns": [], "data": []}


def same_rows(left, right):
    return Counter(map(repr, left.collect())) == Counter(map(repr, right.collect()))


@pytest.mark.parametrize("appid", [6, 1])
def test_frequency_for_one_version_is_its_family_slice(spark, sf_dir, tables, appid):
    family = families.resolve_family(tables.application).where(f"appid = {appid}").first().family
    full = frequency.deployment_frequency(tables.deployment_month).where(f"scope = {family}")
    assert same_rows(jobs.deployment_frequency_for_app(spark, sf_dir, appid), full)


def test_lead_time_for_one_name_is_its_slice(spark, sf_dir, tables):
    name = "Realm.Platform.Shared.runtime-lib"
    full = lead_time.lead_time(tables).where(F.col("scope") == name)
    assert same_rows(jobs.lead_time_for_name(spark, sf_dir, name), full)


def test_scorecard_for_one_version_is_its_slice(spark, sf_dir, tables):
    full = scorecard.compliance_scorecard(tables)
    root = tables.application.where("parentid IS NULL AND status = 'N'").agg({"id": "min"}).first()[0]
    for appid, scope in ((6, "siblings:1"), (root, f"root:{root}")):
        assert same_rows(jobs.compliance_scorecard_for_app(spark, sf_dir, appid), full.where(f"scope = '{scope}'"))


def test_wide_forms_hold_the_long_reports(tables):
    long_frequency = {(r.scope, r.application, r.environment, r.month.strftime("%Y-%m")): r.frequency
                      for r in frequency.deployment_frequency(tables.deployment_month).collect()}
    matrix = wide.frequency_wide(*frequency.frequency_series(tables.deployment_month))
    months = matrix.columns[3:]
    assert months == sorted({k[3] for k in long_frequency})
    rows = matrix.collect()
    assert len(rows) == len({k[:3] for k in long_frequency})
    for r in rows:
        for m in months:
            assert r[m] == long_frequency.get((r.scope, r.application, r.environment, m)), (r.scope, m)
    names = [r.environment for r in environments.environment_order(tables).orderBy("env_rank").collect()]
    long_days = {(r.scope, r.application, r.environment): r.days for r in lead_time.lead_time(tables).collect()}
    lead = wide.lead_time_wide(*lead_time.lead_time_rows(tables), names).collect()
    assert len(lead) == len({k[:2] for k in long_days})
    labels = wide.unique_labels(names)
    for r in lead:
        for name, label in zip(names, labels):
            assert r[label] == long_days.get((r.scope, r.application, name)), (r.scope, name)
