"""Component metrics: name/value rows reduced to one row per component.

Metric rows are pivoted once per component before they meet the (much larger)
version-component links, and every reduction is an aggregate Spark combines
on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import WIDE_COUNT, lenient_count, normalize_metric_name, percent
from cadence.functions.metric_names import FLAG_METRICS, RECOGNISED_METRICS, column_name

METRIC_COLUMNS = [column_name(m) for m in RECOGNISED_METRICS]

QUALITY_COLUMNS = ["sonar_bugs", "sonar_code_smells", "sonar_violations", "sonar_project_status",
                   "veracode_score", "git_trigger", "contributing_committers", "total_committers",
                   "lines_changed"]


def is_recognised(normalized: F.Column) -> F.Column:
    return normalized.isin(*RECOGNISED_METRICS)


def metric_name_catalog(component_metric: DataFrame) -> DataFrame:
    """``(name, normalized, recognised, components, rows)`` per stored metric name."""
    counted = component_metric.groupBy("name").agg(
        F.countDistinct("id").alias("components"), F.count(F.lit(1)).alias("rows"))
    normalized = normalize_metric_name(F.col("name"))
    return counted.select("name", normalized.alias("normalized"), is_recognised(normalized).alias("recognised"),
                          "components", "rows")


def named(metric: str):
    """A one-argument predicate on the entries of ``metric``."""
    return lambda pair: pair["norm"] == metric


def component_metric_summary(component_metric: DataFrame) -> DataFrame:
    """One row per component id with any metric row.

    For each recognised metric: its value (null when absent, null-valued or
    conflicting), whether the component reports it at all (``<metric>_reported``),
    and the sorted list ``conflict`` of metrics carrying two or more distinct
    values (a null value counts as one). Repeated rows change nothing.

    Only the least and the greatest value of each component and recognised metric are kept, and whether one is null,
    so a component that reports one metric very often takes no more room than others. Its at most one entry
    per metric is then gathered, and the metric columns are read from that array. Other names only mark the
    component as present. Rows are dealt out before they are grouped, so that no scan task sorts a whole row group.
    """
    norm = normalize_metric_name(F.col("name"))
    rows = component_metric.select(F.col("id").alias("compid"), F.when(is_recognised(norm), norm).alias("norm"), "value")
    ranges = rows.repartition("compid", "norm", "value").groupBy("compid", "norm").agg(
        F.min("value").alias("value"), F.max("value").alias("most"), F.max(F.col("value").isNull()).alias("has_null"))
    clash = (F.col("value") != F.col("most")) | (F.col("has_null") & F.col("value").isNotNull())
    entry = F.struct("norm", "value", F.coalesce(clash, F.lit(False)).alias("clash"))
    grouped = ranges.groupBy("compid").agg(F.collect_list(F.when(F.col("norm").isNotNull(), entry)).alias("pairs"))
    values, reported, clashes = [], [], {}
    for metric in RECOGNISED_METRICS:
        col = column_name(metric)
        mine = F.filter("pairs", named(metric))
        clashes[metric] = F.exists(mine, lambda pair: pair["clash"])
        values.append(F.when(~clashes[metric], F.get(mine, F.lit(0))["value"]).alias(col))
        reported.append((F.size(mine) > 0).alias(f"{col}_reported"))
    conflict = F.filter(F.array(*[F.when(clashes[m], F.lit(m)) for m in sorted(RECOGNISED_METRICS)]),
                        lambda x: x.isNotNull())
    return grouped.select("compid", *values, conflict.alias("conflict"), *reported)


def metric_matrix(component_metric: DataFrame) -> DataFrame:
    """``(compid, <14 metric columns>, conflict)``: recognised metrics, one row per component."""
    return component_metric_summary(component_metric).select("compid", *METRIC_COLUMNS, "conflict")


def quality_values(summary: DataFrame) -> DataFrame:
    """Add the scorecard's derived values to a component summary.

    Counts are read leniently (junk is 0, fractions truncate); lines changed
    and contributing committers are whole percentages; the trigger is ``Y``
    when its text contains ``SCM``.
    """
    added = lenient_count(F.col("git_lines_added"))
    deleted = lenient_count(F.col("git_lines_deleted"))
    total_lines = lenient_count(F.col("git_lines_total"))
    committers = lenient_count(F.col("git_committers_cnt"))
    total_committers = lenient_count(F.col("git_total_committers_cnt"))
    return summary.select(
        "*",
        F.when(F.col("job_triggered_by").contains("SCM"), "Y").otherwise("N").alias("git_trigger"),
        percent(committers, total_committers).alias("contributing_committers"),
        total_committers.alias("total_committers"),
        percent(added.cast(WIDE_COUNT) + deleted.cast(WIDE_COUNT), total_lines).alias("lines_changed"),
    )


def component_quality_metrics(component_metric: DataFrame) -> DataFrame:
    """Derived quality values of every component without metric conflicts."""
    summary = component_metric_summary(component_metric).where(F.size("conflict") == 0)
    return quality_values(summary).select("compid", *QUALITY_COLUMNS)


def metric_conflicts(component_metric: DataFrame, component: DataFrame) -> DataFrame:
    """``(compid, name, recognised, active, values, has_null)`` for clashing metrics.

    A (component, stored name) clashes when it carries two or more distinct
    values, a null counting as one. ``active`` tells whether some row of the
    component has status exactly ``N``.
    """
    grouped = component_metric.groupBy(F.col("id").alias("compid"), "name").agg(
        F.array_sort(F.collect_set("value")).alias("values"),
        F.coalesce(F.max(F.col("value").isNull()), F.lit(False)).alias("has_null"))
    clashing = grouped.where(F.size("values") + F.col("has_null").cast("int") >= 2)
    active = component.groupBy(F.col("id").alias("compid")).agg(
        F.max(F.coalesce(F.col("status") == "N", F.lit(False))).alias("active"))
    return (clashing.join(active, "compid", "left")
            .select("compid", "name", is_recognised(normalize_metric_name(F.col("name"))).alias("recognised"),
                    F.coalesce(F.col("active"), F.lit(False)).alias("active"), "values", "has_null"))


def flag_columns() -> list[str]:
    return [column_name(m) for m in FLAG_METRICS]
