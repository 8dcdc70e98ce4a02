"""Queries without a SQL form, checked against brute-force Python over the odd tables.

The odd tables hold nulls, repeated rows, repeated keys, dangling references
and looping parent chains.
"""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from cadence import load_tables
from cadence.operators import families, portfolio
from cadence.sources import quality
from cadence.sources.maintenance import merge_by_key


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return load_tables(spark, odd_dir)


def frame(odd_dir, name):
    return pd.read_parquet(os.path.join(odd_dir, f"{name}.parquet"))


def none_if_nan(v):
    return None if pd.isna(v) else v


def test_family_root_closure_matches_walk(odd, odd_dir):
    apps = frame(odd_dir, "application").drop_duplicates()
    parent = {r.id: none_if_nan(r.parentid) for r in apps.itertuples()}
    name = {r.id: r.name for r in apps.itertuples()}
    want = {}
    for start in parent:
        seen, node, depth = {start}, start, 0
        while True:
            p = parent[node]
            if p is None:
                want[start] = (node, name[node], depth, "ok")
                break
            p = int(p)
            if p not in parent:
                want[start] = (None, None, None, "orphan")
                break
            if p in seen:
                want[start] = (None, None, None, "cycle")
                break
            seen.add(p)
            node, depth = p, depth + 1
    got = {r.appid: (r.root_id, r.root_name, r.depth, r.state) for r in families.family_root_closure(odd.application).collect()}
    assert got == want
    assert {"ok", "orphan", "cycle"} <= {v[3] for v in want.values()}


def test_family_root_closure_long_chain(spark):
    from cadence.sources.schemas import TABLE_DDL
    rows = [(1, "v1", None, 1, "N", 0)] + [(i, f"v{i}", i - 1, 1, "N", 0) for i in range(2, 301)]
    rows += [(1000, "a", 1001, 1, "N", 0), (1001, "b", 1002, 1, "N", 0), (1002, "c", 1000, 1, "N", 0),
             (1003, "tail", 1000, 1, "N", 0), (2000, "lost", 999999, 1, "N", 0), (2001, "under-lost", 2000, 1, "N", 0)]
    app = spark.createDataFrame(rows, TABLE_DDL["application"])
    got = {r.appid: (r.root_id, r.depth, r.state) for r in families.family_root_closure(app).collect()}
    assert got[300] == (1, 299, "ok")
    assert all(got[i][2] == "cycle" for i in (1000, 1001, 1002, 1003))
    assert got[2001] == (None, None, "orphan")


def scope_of(row):
    return f"siblings:{int(row.parentid)}" if not pd.isna(row.parentid) else f"root:{row.id}"


def test_version_order_matches_python_sort(odd, odd_dir):
    import re
    apps = frame(odd_dir, "application").drop_duplicates()
    by_scope = defaultdict(set)
    for r in apps.itertuples():
        by_scope[scope_of(r)].add(r.name)
    want = {}
    for scope, names in by_scope.items():
        keyed = sorted(((re.sub(r"[0-9]+", lambda m: m.group(0).zfill(3), n), n) for n in names), reverse=True)
        keys = [k for k, _ in keyed]
        for key, n in keyed:
            want[(scope, n)] = (key, keys.index(key) + 1)
    got = {(r.scope, r.application): (r.sort_key, r.version_rank) for r in families.version_order(odd.application).collect()}
    assert got == want


def test_sibling_versions(odd, odd_dir):
    apps = frame(odd_dir, "application").drop_duplicates()
    scopes = {r.id: scope_of(r) for r in apps.itertuples()}
    sizes = Counter(scopes.values())
    want = {r.id: (scopes[r.id], r.status == "N", sizes[scopes[r.id]]) for r in apps.itertuples()}
    got = {r.appid: (r.scope, r.active, r.scope_size) for r in families.sibling_versions(odd.application).collect()}
    assert got == want


def test_never_deployed_versions(odd, odd_dir):
    apps = frame(odd_dir, "application").drop_duplicates()
    deployed = set(frame(odd_dir, "deployment").appid.dropna().astype(int))
    want = {r.id for r in apps.itertuples() if r.id not in deployed}
    got = portfolio.never_deployed_versions(odd).collect()
    assert {r.appid for r in got} == want
    assert len(got) == len(want)


def test_component_reach(odd, odd_dir):
    apps = frame(odd_dir, "application").drop_duplicates()
    active = {r.id: (int(r.parentid) if not pd.isna(r.parentid) else r.id, none_if_nan(r.domainid))
              for r in apps.itertuples() if r.status == "N"}
    links = frame(odd_dir, "application_component").drop_duplicates()
    comps = frame(odd_dir, "component").drop_duplicates()
    used = defaultdict(set)
    for r in links.itertuples():
        if r.appid in active:
            used[r.compid].add(r.appid)
    want = {}
    for r in comps.itertuples():
        versions = used.get(r.id, set())
        want[r.id] = (len(versions), len({active[a][0] for a in versions}),
                      len({active[a][1] for a in versions if active[a][1] is not None}))
    got = {r.compid: (r.versions, r.families, r.domains) for r in portfolio.component_reach(odd).collect()}
    assert got == want


def test_validation_counts(odd, odd_dir):
    d = frame(odd_dir, "deployment")
    apps = frame(odd_dir, "application")
    envs = frame(odd_dir, "environment")
    got = {(r.table_name, r.rule): (r.violations, r.rows) for r in quality.validate_delivery_tables(odd).collect()}
    ids = set(apps.id)
    counts = d.deploymentid.value_counts()
    assert got[("deployment", "repeated_id")] == (int(counts[counts > 1].sum()), len(d))
    assert got[("deployment", "unknown_app")][0] == int((d.appid.notna() & ~d.appid.isin(ids)).sum())
    assert got[("deployment", "unknown_env")][0] == int((d.envid.isna() | ~d.envid.isin(set(envs.id))).sum())
    assert got[("deployment", "nonpositive_id")][0] == int((d.deploymentid <= 0).sum())
    assert got[("application", "bad_status")][0] == int((~apps.status.isin(["N", "D"])).sum())
    assert got[("application", "unknown_parent")][0] == int((apps.parentid.notna() & ~apps.parentid.isin(ids)).sum())
    m = frame(odd_dir, "component_metric")
    per = m.drop_duplicates().groupby(["id", "name"], dropna=False).value.apply(lambda s: s.nunique(dropna=False))
    clashing = set(per[per >= 2].index)
    assert got[("component_metric", "conflict")][0] == sum(1 for r in m.itertuples() if (r.id, r.name) in clashing)
    assert len(got) == 20


def test_quarantine_laws(odd, odd_dir):
    clean, quarantined = quality.quarantine_split(quality.judge_deployments(odd))
    d = frame(odd_dir, "deployment")
    n_clean, n_q = clean.count(), quarantined.count()
    assert n_clean + n_q == len(d)
    assert clean.distinct().count() == n_clean
    reasons = Counter(r.reason for r in quarantined.collect())
    assert reasons["repeat"] == len(d) - len(d.drop_duplicates())
    assert reasons["nonpositive_id"] == int((d.drop_duplicates().deploymentid <= 0).sum())


def test_merge_is_an_idempotent_upsert(spark, odd):
    rows = odd.deployment.distinct()
    target = rows.where("deploymentid % 2 = 1")
    batch = rows.where("startts >= timestamp_ntz'2025-01-01 00:00:00'").selectExpr(
        "deploymentid", "appid", "envid", "startts + interval 1 hour as startts")
    once = merge_by_key(target, batch, ["deploymentid"])
    twice = merge_by_key(once, batch, ["deploymentid"])
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    t = {r.deploymentid: tuple(r) for r in target.collect()}
    b = {r.deploymentid: tuple(r) for r in batch.collect()}
    t.update(b)
    assert sorted(t.values(), key=repr) == a
