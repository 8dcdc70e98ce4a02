"""Lasting shifts of deployment rates, against every possible split of short series."""

import datetime
import math
import random

import numpy as np

from cadence.operators.performance import deployment_rate_shifts, phases

COUNTS = "scope long, application string, environment string, month date, frequency long"


def splits(n, start=0):
    """Every way to cut the months from ``start`` into phases of at least three months."""
    if n - start >= 3:
        yield [start]
    for after in range(start + 3, n - 2):
        for rest in splits(n, after):
            yield [start, *rest]


def worth(series, starts):
    total = -(len(starts) - 1) * math.log(len(series))
    for a, b in zip(starts, [*starts[1:], len(series)], strict=True):
        s = sum(series[a:b])
        total += s * math.log(s / (b - a)) if s else 0.0
    return total


def test_phases_equal_the_best_of_all_splits():
    rng = random.Random(4)
    made = [[0] * 9, [5] * 12, [1, 0, 0] * 4, [9] * 6 + [0] * 6, [1, 2], [3] * 5 + [40] * 4 + [3] * 5]
    made += [[rng.choice((0, 1, 2, 9)) for _ in range(rng.randrange(6, 16))] for _ in range(150)]
    for series in made:
        options = list(splits(len(series))) or [[0]]
        best = max(worth(series, o) for o in options)
        tied = [o for o in options if worth(series, o) > best - 1e-6]
        assert phases(np.array(series)) == min(tied, key=lambda o: (len(o), o)), series


def test_a_family_that_stopped_shows_it(spark):
    def month(i):
        return datetime.date(2023 + i // 12, i % 12 + 1, 1)

    rows = [(1, f"a;{k}", "prod", month(i), 10) for i in range(6, 12) for k in range(2)]  # stops after 2023
    rows += [(2, "b;1", "prod", month(i), 3) for i in range(18)]  # steady until the latest month
    rows += [(3, "c;1", "prod", month(17), 50)]  # too short for a shift
    counts = spark.createDataFrame(rows, COUNTS)
    assert [tuple(r) for r in deployment_rate_shifts(counts).collect()] == [(1, month(12), 20.0, 0.0)]
    assert deployment_rate_shifts(counts.limit(0)).collect() == []
