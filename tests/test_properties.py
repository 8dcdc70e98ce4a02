"""Properties of the reports that hold on any input.

Results do not depend on the order or partitioning of the input rows, and
the zero-filled frequency matrix adds up to the monthly rows it counts.
"""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence import load_tables
from cadence.operators import frequency, lead_time, scorecard, sequences


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def shuffled(tables):
    moved = {name: df.orderBy(F.rand(11)).repartition(5) for name, df in tables.as_dict().items()}
    return tables.with_tables(**moved)


def multiset(df, drop=()):
    return Counter(map(repr, df.drop(*drop).collect()))


def test_frequency_ignores_input_order(tables, shuffled):
    assert multiset(frequency.deployment_frequency(tables.deployment_month)) == \
        multiset(frequency.deployment_frequency(shuffled.deployment_month))


def test_lead_time_ignores_input_order(tables, shuffled):
    assert multiset(lead_time.lead_time(tables)) == multiset(lead_time.lead_time(shuffled))


def test_scorecard_ignores_input_order(tables, shuffled):
    before = scorecard.compliance_scorecard(tables)
    after = scorecard.compliance_scorecard(shuffled)
    assert multiset(before, drop=["row_no"]) == multiset(after, drop=["row_no"])
    numbering = Counter(map(tuple, before.select("scope", "row_no").collect()))
    assert numbering == Counter(map(tuple, after.select("scope", "row_no").collect()))


def test_rollbacks_ignore_input_order(tables, shuffled):
    assert multiset(sequences.rollback_counts(sequences.sequenced_deployments(tables))) == \
        multiset(sequences.rollback_counts(sequences.sequenced_deployments(shuffled)))


def test_frequencies_sum_to_keyed_monthly_rows(tables):
    keyed = tables.deployment_month.dropna(subset=["parentid", "application", "environment", "monthly"]).count()
    total = frequency.deployment_frequency(tables.deployment_month).agg(F.sum("frequency")).first()[0]
    assert total == keyed


def test_every_scope_numbers_rows_from_one(tables):
    report = scorecard.compliance_scorecard(tables)
    per_scope = report.groupBy("scope").agg(F.count(F.lit(1)).alias("n"), F.min("row_no").alias("lo"),
                                            F.max("row_no").alias("hi"), F.countDistinct("row_no").alias("d"))
    assert per_scope.where("lo != 1 OR hi != n OR d != n").count() == 0


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    candidates = [os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")]
    folder = next((c for c in candidates if os.path.isdir(c)), None)
    if folder is None:
        pytest.skip("no odd tables beside the scale folders")
    return load_tables(spark, folder)


def test_derived_counts_equal_counts_of_the_extract(odd):
    assert multiset(frequency.derived_monthly_counts(odd)) == \
        multiset(frequency.monthly_counts(frequency.derive_deployment_month(odd)))


def test_pair_picks_equal_history_picks(odd):
    t = odd
    assert multiset(lead_time.pair_picks(t)) == multiset(lead_time.deployment_picks(lead_time.history_rows(t)))
    name = "Realm.Platform.Shared.runtime-lib"
    assert multiset(lead_time.pair_picks(t, name)) == \
        multiset(lead_time.deployment_picks(lead_time.history_rows(t, name)))
