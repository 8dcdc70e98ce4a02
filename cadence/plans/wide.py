"""Wide forms of the reports: one column per month or per environment.

The long reports are the source of truth; these pivots run last. The column
list is always given explicitly (months observed, or environment names in
display order), so Spark plans one aggregation without a separate job to
discover the values. Only that bounded list of labels reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.lead_time import version_days


def unique_labels(names: list[str], prefix: str = "") -> list[str]:
    """Column labels for ``names``, unique even where Spark ignores case.

    A name whose lower-cased form was already used gets ``#<position>``.
    """
    seen: set[str] = set()
    labels = []
    for position, name in enumerate(names, start=1):
        label = f"{prefix}{name}"
        if label.lower() in seen:
            label = f"{label}#{position}"
        seen.add(label.lower())
        labels.append(label)
    return labels


def frequency_wide(pairs: DataFrame, axis: DataFrame) -> DataFrame:
    """``(scope, application, environment, <yyyy-MM>...)``: one count column per month.

    ``pairs`` and ``axis`` come from :func:`cadence.operators.frequency.pair_months`.
    A month on the family's axis holds a count (0 when none); a month outside
    that family's axis is null. Each column reads the pair's month map, so no
    zero-filled grid is built or regrouped.
    """
    months = [r["month"] for r in axis.select(F.explode("months").alias("month")).distinct().orderBy("month").collect()]
    labels = unique_labels([m.strftime("%Y-%m") for m in months])  # a month may hold several dates
    joined = pairs.join(axis, "scope")
    columns = [F.when(F.array_contains("months", F.lit(m)),
                      F.coalesce(F.try_element_at("by_month", F.lit(m)), F.lit(0)).cast("long")).alias(label)
               for m, label in zip(months, labels, strict=True)]
    return joined.select("scope", "application", "environment", *columns)


def _on_axis(name: str) -> F.Column:
    """Whether environment ``name`` is on the row's scope axis."""
    return F.exists("axis", lambda e: e["environment"] == F.lit(name))


def lead_time_wide(versions: DataFrame, axes: DataFrame, environment_names: list[str]) -> DataFrame:
    """``(scope, application, <environment>...)``: one days column per environment.

    ``versions`` and ``axes`` come from :func:`cadence.operators.lead_time.lead_time_rows`;
    ``environment_names`` are in display order. An environment on the scope's
    axis holds days (0.0 when the version was not deployed there); one outside
    it is null.
    """
    joined = versions.join(axes, "scope")
    columns = [F.when(_on_axis(name), version_days(F.col("cells"), F.lit(name))).alias(label)
               for name, label in zip(environment_names, unique_labels(environment_names))]
    return joined.select("scope", "application", *columns)


def environment_flag_columns(flags: DataFrame, environment_names: list[str]) -> DataFrame:
    """``(appid, env:_<name>...)``: the name where the version was deployed, else empty."""
    labels = unique_labels(environment_names, prefix="env:_")
    return flags.select("appid", *[
        F.when(F.array_contains("environments", name), F.lit(name)).otherwise(F.lit("")).alias(label)
        for name, label in zip(environment_names, labels)])
