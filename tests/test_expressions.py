"""Column expressions checked against the same rules written in plain Python."""

import re
from datetime import datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.functions import expressions as X


def half_even(q: Fraction) -> int:
    floor = q.numerator // q.denominator
    rest = q - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        return floor + 1
    return floor


def evaluate(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=200, max_size=200))
def test_rounded_quotient_is_exact_half_even(spark, pairs):
    pairs += [(5, 2), (7, 2), (-5, 2), (25, 2), (432, 864), (1296, 864), (0, 5), (3, 0)]
    got = evaluate(spark, pairs, "n bigint, d bigint", X.rounded_quotient(F.col("n"), F.col("d")))
    want = [None if d == 0 else half_even(Fraction(n, d)) for n, d in pairs]
    assert got == want


def test_percent_rules(spark):
    rows = [(29, 100), (1, 8), (5, 0), (0, 0), (-3, 4), (23, 40), (4, 5)]
    got = evaluate(spark, rows, "n bigint, d bigint", X.percent(F.col("n"), F.col("d")))
    assert got == [29.0, 12.0, 0.0, None, -75.0, 58.0, 80.0]


def test_lead_time_days_rounds_hundredths_half_even(spark):
    base = datetime(2024, 3, 1)
    rows = [(base, datetime(2024, 3, 1, 3)), (base, datetime(2024, 3, 1, 3, 0, 1)), (base, None),
            (datetime(2024, 4, 1), datetime(2024, 3, 31)), (base, datetime(2024, 3, 1, 0, 7, 12))]
    got = evaluate(spark, rows, "c timestamp_ntz, d timestamp_ntz", X.lead_time_days(F.col("c"), F.col("d")))
    assert got == [0.12, 0.13, 0.0, -1.0, 0.0]


def test_round_to_second_halves_up(spark):
    rows = [(datetime(2024, 3, 1, 3, 0, 0, 400000),), (datetime(2024, 3, 1, 3, 0, 0, 600000),),
            (datetime(2024, 3, 1, 3, 0, 0, 500000),), (datetime(1969, 12, 31, 23, 59, 59, 500000),), (None,)]
    got = evaluate(spark, rows, "t timestamp_ntz", X.round_to_second(F.col("t")))
    assert got == [datetime(2024, 3, 1, 3), datetime(2024, 3, 1, 3, 0, 1), datetime(2024, 3, 1, 3, 0, 1),
                   datetime(1970, 1, 1), None]


def test_epoch_seconds_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = evaluate(spark, [(1704067200,)], "s bigint", X.epoch_seconds_to_ntz(F.col("s")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2024, 1, 1)]


def test_lenient_counts(spark):
    values = ["4.9", "n/a", "1e3", "NaN", "inf", "1d", "1,204", " 40", "-8", "pending", "", None, "-4.9",
              "\t7\n", ".5", "5.", "1e400", "+3"]
    got = evaluate(spark, [(v,) for v in values], "v string", X.lenient_count(F.col("v")))
    assert got == [4, 0, 1000, 0, 0, 0, 0, 40, -8, 0, 0, 0, -4, 7, 0, 5, 0, 3]


def test_normalize_metric_name(spark):
    names = ["SonarBugs", "Sonar_Bugs", "Veracode_Score_", "license", "sonarbugs", "BuildURL", "GitLinesAdded"]
    got = evaluate(spark, [(n,) for n in names], "n string", X.normalize_metric_name(F.col("n")))
    assert got == ["Sonar_Bugs", "Sonar__Bugs", "Veracode__Score", "license", "sonarbugs", "Build_U_R_L",
                   "Git_Lines_Added"]


def python_sort_key(name: str) -> str:
    return re.sub(r"[0-9]+", lambda m: m.group(0).zfill(3), name)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="ab;.07 9é", max_size=12), min_size=100, max_size=100))
def test_natural_sort_key(spark, names):
    names += ["shop;2", "shop;10", "x;1000", "x;999", "x;007", "", "a1b22c333d4444"]
    got = evaluate(spark, [(n,) for n in names], "n string", X.natural_sort_key(F.col("n")))
    assert got == [python_sort_key(n) for n in names]
    assert X is not None


def test_month_label(spark):
    got = evaluate(spark, [(datetime(2024, 1, 5).date(),), (datetime(2023, 12, 1).date(),)], "m date",
                   X.month_label(F.col("m")))
    assert got == ["Jan 2024", "Dec 2023"]
