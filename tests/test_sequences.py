"""Deployment sequences: gaps between deployments and rollbacks."""

import datetime
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence import load_tables
from cadence.functions.expressions import exact_version_key
from cadence.operators import sequences


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def deployments(spark, data_dir):
    return sequences.sequenced_deployments(load_tables(spark, os.path.join(data_dir, "sf0.01")))


def test_rollback_events_match_counts(deployments):
    counted = sequences.rollback_counts(deployments).agg(F.sum("rollbacks")).first()[0]
    assert sequences.rollback_events(deployments).count() == counted


def test_every_deployment_is_counted_once(deployments):
    totals = sequences.rollback_counts(deployments).agg(F.sum("deployments"), F.sum("rollbacks")).first()
    assert totals[0] == deployments.count()
    assert 0 < totals[1] < totals[0]


def test_gap_rows_are_deployments_after_the_first(deployments):
    firsts = deployments.select("appid", "envid").distinct().count()
    assert sequences.deployment_gaps(deployments).count() == deployments.count() - firsts


def test_exact_version_key_orders_numbers(spark):
    names = ["app;1000", "app;999", "app;4;1", "app;5", "app;4", "app;04", "app", "app;10", "app;2"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    ordered = [r.name for r in df.orderBy(exact_version_key(F.col("name")), "name").collect()]
    assert ordered == ["app", "app;2", "app;04", "app;4", "app;4;1", "app;5", "app;10", "app;999", "app;1000"]


def test_rollbacks_and_gaps_by_hand(spark):
    ts = datetime.datetime
    # Made-up family 10 (root 10 and children 11-13) deployed to environment 1;
    # 12 (;3) after 13 (;10) is a rollback, 12 again is a redeploy, and 11 (;2)
    # after it is a second rollback.
    deployments = spark.createDataFrame([
        (1, 10, "svc", 10, 1, "prod", ts(2024, 1, 1, 0, 0, 0)),
        (2, 11, "svc;2", 10, 1, "prod", ts(2024, 1, 2, 12, 0, 0)),
        (3, 13, "svc;10", 10, 1, "prod", ts(2024, 1, 3, 12, 0, 0)),
        (5, 12, "svc;3", 10, 1, "prod", ts(2024, 2, 1, 0, 0, 0)),
        (4, 12, "svc;3", 10, 1, "prod", ts(2024, 2, 1, 0, 0, 0)),
        (6, 11, "svc;2", 10, 1, "prod", ts(2024, 2, 1, 6, 0, 0, 500)),
    ], "deploymentid long, appid long, application string, family long, envid long, environment string, "
       "startts timestamp_ntz")
    counts = {(r.month.month, r.deployments, r.rollbacks) for r in sequences.rollback_counts(deployments).collect()}
    assert counts == {(1, 3, 0), (2, 3, 2)}
    gaps = {r.deploymentid: (r.previous_deploymentid, r.gap_days) for r in sequences.deployment_gaps(deployments).collect()}
    assert gaps == {5: (4, 0.0), 6: (2, 29.75)}
    events = {r.deploymentid: (r.previous_deploymentid, r.previous_application, r.hours_to_rollback)
              for r in sequences.rollback_events(deployments).collect()}
    assert events == {4: (3, "svc;10", 684.0), 6: (5, "svc;3", 6.0)}


@settings(max_examples=60, deadline=None)
@given(prefix=st.text(alphabet="ab.;-", max_size=6),
       numbers=st.tuples(st.integers(0, 10**30), st.integers(0, 10**30)),
       zeros=st.tuples(st.integers(0, 3), st.integers(0, 3)),
       suffix=st.text(alphabet="ab;-", max_size=4))
def test_exact_version_key_compares_numbers_as_integers(spark, prefix, numbers, zeros, suffix):
    left, right = (f"{prefix}{'0' * z}{n}{suffix}" for n, z in zip(numbers, zeros))
    keys = spark.createDataFrame([(left, right)], "a string, b string").select(
        exact_version_key(F.col("a")).alias("a"), exact_version_key(F.col("b")).alias("b")).first()
    a, b = numbers
    assert (keys.a < keys.b) == (a < b)
    assert (keys.a == keys.b) == (a == b)
