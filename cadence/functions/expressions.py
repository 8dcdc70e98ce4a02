"""Column expressions shared by the reports.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The Unix epoch as a zone-less timestamp.

    All time arithmetic is done against it, so results never depend on the
    session time zone.
    """
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# A decimal number as the metric values write it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds to a UTC wall-clock ``TIMESTAMP_NTZ``; null stays null."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds between the epoch and a ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def round_to_second(ts: Column) -> Column:
    """Round a ``TIMESTAMP_NTZ`` to the nearest whole second, exact halves up."""
    shifted = micros_since_epoch(ts) + F.lit(500_000)
    seconds = ((shifted - F.pmod(shifted, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both whole-second timestamps)."""
    return F.timestamp_diff("SECOND", start, end)


def rounded_quotient(num: Column, den: Column, kind: str = "long") -> Column:
    """``num / den`` rounded half to even to a whole number, exactly.

    Both sides are integers; the rounding works on the integer remainder, so
    no floating-point error can move a value across a half. Null if ``den``
    is 0 or either side is null. ``kind`` is the integer type to work in.
    """
    n = num.cast(kind)
    d = den.cast(kind)
    an = F.abs(n)
    ad = F.abs(d)
    rem = F.pmod(an, ad)
    quot = ((an - rem) / ad).cast(kind)
    twice = rem * F.lit(2)
    bump = F.when((twice > ad) | ((twice == ad) & (F.pmod(quot, F.lit(2)) == 1)), 1).otherwise(0)
    sign = F.when((n < 0) != (d < 0), -1).otherwise(1)
    return F.when(d != 0, sign * (quot + bump))


# Holds a hundred times the sum of any two counts.
WIDE_COUNT = "decimal(25,0)"


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` as a whole-number double, rounded half to even.

    A zero divisor gives 0 when the numerator is not 0, and null when both are
    0. There is no cap, and negative values are kept.
    """
    hundredfold = num.cast(WIDE_COUNT) * F.lit(100)
    return (F.when(den != 0, rounded_quotient(hundredfold, den, WIDE_COUNT).cast("double"))
            .when(num != 0, F.lit(0.0)))


def lead_time_days(created: Column, deployed: Column) -> Column:
    """Days from ``created`` to ``deployed`` to two places, halves to even.

    The value is the nearest whole number of hundredths of a day (a hundredth
    is 864 seconds), divided by 100. A null time gives 0; negatives stay.
    """
    hundredths = rounded_quotient(seconds_between(created, deployed), F.lit(864))
    return F.coalesce(hundredths, F.lit(0)).cast("double") / F.lit(100.0)


def strip_white(value: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def lenient_number(value: Column) -> Column:
    """A decimal text read as a double, or null when it is not a number.

    ``n/a``, ``1,204``, ``NaN``, ``inf`` and ``1d`` are not numbers; white
    space around the number is ignored.
    """
    text = strip_white(value)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_count(value: Column) -> Column:
    """A count read from text: truncated toward zero, 0 when not a finite number."""
    return F.coalesce(lenient_number(value).try_cast("long"), F.lit(0).cast("long"))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(ts.cast("date"), "MM")


def month_label(month: Column) -> Column:
    """English month and year, like ``Jan 2024``."""
    return F.date_format(month, "MMM yyyy")


def normalize_metric_name(name: Column) -> Column:
    """Stored metric name to its report name.

    Trailing underscores go, then ``_`` is put before every upper-case ASCII
    letter that is not the first character: ``SonarBugs`` becomes
    ``Sonar_Bugs`` and a stored ``Sonar_Bugs`` becomes ``Sonar__Bugs``.
    """
    return F.regexp_replace(F.regexp_replace(name, "_+$", ""), "(?<!^)([A-Z])", "_$1")


def natural_sort_key(name: Column, width: int = 3) -> Column:
    """Version sort key: every run of ASCII digits left-padded with zeros.

    Runs shorter than ``width`` are padded and longer runs are kept, so
    ``;10`` sorts above ``;2`` while ``999`` sorts above ``1000``.
    """
    tokens = F.regexp_extract_all(name, F.lit("([0-9]+|[^0-9]+)"), 1)
    padded = F.transform(
        tokens,
        lambda t: F.when(t.rlike("^[0-9]+$") & (F.length(t) < width), F.lpad(t, width, "0")).otherwise(t),
    )
    return F.array_join(padded, "")


def exact_version_key(name: Column) -> Column:
    """A sort key that orders version names with their numbers read exactly.

    Each run of ASCII digits loses its leading zeros and gains its length,
    written in six digits, in front: ``;999`` sorts below ``;1000`` and
    ``;4;1`` between ``;4`` and ``;5``. Text between the numbers compares as
    it is.
    """
    tokens = F.regexp_extract_all(name, F.lit("([0-9]+|[^0-9]+)"), 1)

    def token_key(t: Column) -> Column:
        digits = F.regexp_replace(t, "^0+([0-9])", "$1")
        return F.when(t.rlike("^[0-9]+$"), F.concat(F.lpad(F.length(digits).cast("string"), 6, "0"), digits)).otherwise(t)

    return F.array_join(F.transform(tokens, token_key), "")


def scorecard_scope(appid: Column, parentid: Column) -> Column:
    """Scorecard scope of a version: its parent's children, or a root alone."""
    return (F.when(parentid.isNotNull(), F.concat(F.lit("siblings:"), parentid.cast("string")))
            .otherwise(F.concat(F.lit("root:"), appid.cast("string"))))


def family_of(appid: Column, parentid: Column) -> Column:
    """Family id of a version: its parent, or itself for a root."""
    return F.coalesce(parentid, appid)


def json_string(value: Column) -> Column:
    """A text value as a JSON string literal (``null`` for null), escaped by Spark."""
    wrapped = F.to_json(F.array(value))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)
