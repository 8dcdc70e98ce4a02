"""Windows of live components and components released as one, with one component that most families share."""

import datetime
import random
from collections import defaultdict

import pytest

from cadence.operators import exposure
from cadence.operators.ranking import covered_within, running_within
from cadence.sources.schemas import TABLE_NAMES, schema_of
from cadence.sources.tables import DeliveryTables

STAYS = "family long, envid long, appid long, live_from timestamp_ntz, live_to timestamp_ntz"
START = datetime.datetime(2024, 1, 1)


@pytest.fixture
def many_partitions(spark):
    """Keep small partitions apart, as large data would."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def test_running_sums_of_a_group_that_fills_most_partitions(spark, many_partitions):
    rng = random.Random(6)
    rows = [("hot", i, rng.choice((-1, 0, 2))) for i in range(5000)] + [("one", 3, 7)]
    frame = spark.createDataFrame(rows, "k string, i long, v int").repartition(8)
    wanted, total = {("one", 3, 7, 7)}, 0
    for k, i, v in rows[:-1]:
        total += v
        wanted.add((k, i, v, total))
    assert {tuple(r) for r in running_within(frame, ["k"], ["i"], "v", "total").collect()} == wanted


def test_exposure_equals_a_count_minute_by_minute(spark, many_partitions):
    rng = random.Random(7)
    stays, live = [], defaultdict(set)  # made-up stays; component 1 is in two of three versions
    for family in range(30):
        minute = rng.randrange(60)
        while minute < 90:
            after, appid = minute + rng.choice((0, 1, 2, 9)), rng.randrange(9)
            stays.append((family, 1, appid, START + datetime.timedelta(minutes=minute), START + datetime.timedelta(minutes=after)))
            for m in range(minute, after):
                live[appid % 3 != 0, m].add(family)
            minute = after + rng.choice((0, 0, 30))
    stays.append((99, 1, 1, START + datetime.timedelta(minutes=200), None))
    tables = {n: spark.createDataFrame([], schema_of(n)) for n in TABLE_NAMES}
    tables["application_component"] = spark.createDataFrame([(a, 1) for a in range(9) if a % 3] * 2, "appid long, compid long")
    tables["environment"] = spark.createDataFrame([(1, "prod")], "id long, name string")
    wanted, open_, minute = [], None, 0
    for minute in range(200):
        now = live.get((True, minute), set())
        if now:
            open_ = open_ or [minute, set(), 0]
            open_[1] |= now
            open_[2] = max(open_[2], len(now))
        elif open_:
            wanted.append((open_[0], minute, len(open_[1]), open_[2]))
            open_ = None
    wanted.append((200, None, 1, 1))
    found = exposure.component_exposure(spark.createDataFrame(stays, STAYS), DeliveryTables(**tables)).collect()

    def minutes(moment):
        return None if moment is None else int((moment - START).total_seconds() // 60)

    assert sorted((minutes(r.live_from), minutes(r.live_to), r.families, r.peak_families) for r in found) == wanted
    assert {(r.compid, r.component, r.envid, r.environment) for r in found} == {(1, None, 1, "prod")}


def test_stretches_of_a_group_that_fills_most_partitions(spark, many_partitions):
    rng = random.Random(8)
    rows, wanted = [], []
    for stretch in range(40):  # the first is as long as all others together
        start, length = stretch * 10_000 + (0 if stretch == 0 else 50_000), 4_000 if stretch == 0 else 100
        ends = sorted(rng.sample(range(start + 1, start + 9_000), length))
        rows += [(1, start, 2, 0), *((1, e, c, m) for e in ends[:-1] for c, m in ((1, e % 7), (-1, None))), (1, ends[-1], -2, None)]
        wanted.append((1, start, ends[-1], len({0} | {e % 7 for e in ends[:-1]}), 2))
    rows.append((2, 5, 1, None))
    wanted.append((2, 5, None, 0, 1))
    frame = spark.createDataFrame(rows, "k int, i long, change int, who int").repartition(8)
    assert sorted(map(tuple, covered_within(frame, ["k"], "i", "change", "who").collect())) == wanted
