"""Checking the delivery relations: rule counts and a quarantine for deployments.

Inputs are only read. Each relation is scanned for all of its per-row rules
at once, for the rules that need its rows grouped, and for the rules that
look up the ids it refers to; lookups run on the distinct references, and no
rule sends a whole group to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sources.tables import DeliveryTables

DEPLOYMENT_COLUMNS = ["deploymentid", "appid", "envid", "startts"]

# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = ("nonpositive_id", "null_app", "unknown_app", "unknown_env", "null_start")


def _known(ids: DataFrame, key: str, flag: str) -> DataFrame:
    return ids.select(F.col(key).alias(f"{flag}_key")).where(F.col(f"{flag}_key").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def _flag_join(df: DataFrame, ids: DataFrame, on: str, flag: str) -> DataFrame:
    known = _known(ids, ids.columns[0], flag)
    joined = df.join(known, df[on] == known[f"{flag}_key"], "left").drop(f"{flag}_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _count_rules(df: DataFrame, table: str, rules: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """One row per rule: rows of ``df`` matching it, plus the table's row count.

    With ``weight``, each row of ``df`` stands for that many rows of the table.
    """
    w = F.lit(1).cast("long") if weight is None else weight
    counted = df.agg(F.coalesce(F.sum(w), F.lit(0)).alias("rows"),
                     *[F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).alias(rule) for rule, cond in rules.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
                                  for r in rules]))
    return counted.select(F.lit(table).alias("table_name"), stacked.alias("r"), "rows").select(
        "table_name", "r.rule", "r.violations", F.col("rows").cast("long").alias("rows"))


def _reference_rules(df: DataFrame, table: str, lookups: dict[str, tuple[DataFrame, str]],
                     rules: dict[str, Column]) -> DataFrame:
    """Rule counts that look up referenced ids, computed on the distinct references.

    Rows are first counted per combination of the referencing columns (the
    keys of ``lookups``; partially aggregated on the scan), and each
    combination is looked up once: a value shared by a large share of the
    rows reaches the joins as one row, so no key is hot and only the distinct
    references are shuffled. ``lookups`` maps a column to ``(ids, flag)``.
    """
    per_key = df.groupBy(*lookups).agg(F.count(F.lit(1)).alias("n"))
    for column, (ids, flag) in lookups.items():
        per_key = _flag_join(per_key, ids, column, flag)
    return _count_rules(per_key, table, rules, weight=F.col("n"))


def _grouped_rule(df: DataFrame, table: str, rule: str, keys: list[str], breaks: Column) -> DataFrame:
    """Rows belonging to groups (by ``keys``) for which ``breaks`` holds."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *_group_extras(df, keys))
    total = groups.agg(F.coalesce(F.sum(F.when(breaks, F.col("n"))), F.lit(0)).cast("long").alias("violations"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))
    return total.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations", "rows")


def _group_extras(df: DataFrame, keys: list[str]) -> list[Column]:
    if "value" in df.columns and "value" not in keys:
        return [F.min("value").alias("lo"), F.max("value").alias("hi"),
                F.max(F.col("value").isNull()).alias("has_null")]
    return []


def validate_delivery_tables(t: DeliveryTables) -> DataFrame:
    """``(table_name, rule, violations, rows)`` for every rule, always present.

    ``violations`` counts the table's rows breaking the rule and ``rows`` all
    of its rows.
    """
    app_ids = t.application.select("id")
    env_ids = t.environment.select("id")
    comp_ids = t.component.select("id")
    repeated = F.col("n") > 1

    env_names = t.environment.select("name")
    bad_status = ~F.coalesce(F.col("status").isin("N", "D"), F.lit(False))
    clash = (F.col("lo") != F.col("hi")) | (F.col("has_null") & F.col("lo").isNotNull())

    parts = [
        _grouped_rule(t.application, "application", "repeated_id", ["id"], repeated),
        _count_rules(t.application, "application", {
            "null_created": F.col("created").isNull(),
            "bad_status": bad_status,
        }),
        _reference_rules(t.application, "application", {"parentid": (app_ids, "parent_known")}, {
            "unknown_parent": F.col("parentid").isNotNull() & ~F.col("parent_known"),
        }),
        _grouped_rule(t.deployment, "deployment", "repeated_id", ["deploymentid"], repeated),
        _count_rules(t.deployment, "deployment", {
            "nonpositive_id": F.col("deploymentid") <= 0,
            "null_appid": F.col("appid").isNull(),
            "null_startts": F.col("startts").isNull(),
        }),
        _reference_rules(t.deployment, "deployment",
                         {"appid": (app_ids, "app_known"), "envid": (env_ids, "env_known")}, {
            "unknown_app": F.col("appid").isNotNull() & ~F.col("app_known"),
            "unknown_env": F.col("envid").isNull() | ~F.col("env_known"),
        }),
        _grouped_rule(t.component, "component", "repeated_id", ["id"], repeated),
        _count_rules(t.component, "component", {"bad_status": bad_status}),
        _grouped_rule(t.application_component, "application_component", "repeated_link", ["appid", "compid"], repeated),
        _reference_rules(t.application_component, "application_component",
                         {"appid": (app_ids, "app_known"), "compid": (comp_ids, "comp_known")}, {
            "unknown_app": ~F.col("app_known"),
            "unknown_component": ~F.col("comp_known"),
        }),
        _grouped_rule(t.component_metric, "component_metric", "repeated_row", ["id", "name", "value"], repeated),
        _grouped_rule(t.component_metric, "component_metric", "conflict", ["id", "name"], F.coalesce(clash, F.lit(False))),
        _reference_rules(t.component_metric, "component_metric", {"id": (comp_ids, "comp_known")},
                         {"unknown_component": ~F.col("comp_known")}),
        _count_rules(t.deployment_month, "deployment_month", {
            "null_key": (F.col("parentid").isNull() | F.col("application").isNull()
                         | F.col("environment").isNull() | F.col("monthly").isNull()),
        }),
        _reference_rules(t.deployment_month, "deployment_month", {"environment": (env_names, "env_known")}, {
            "unknown_environment": F.col("environment").isNotNull() & ~F.col("env_known"),
        }),
    ]
    return reduce(DataFrame.unionByName, parts)


def judge_deployments(t: DeliveryTables) -> DataFrame:
    """Each distinct deployment row with its number of ``copies`` and the ``reason`` to quarantine it, if any.

    Identical rows are counted per distinct row (a partial aggregation, so even a very common
    row is reduced before the shuffle). A row takes the first reason that applies, in the order
    of ``QUARANTINE_REASONS``.
    """
    copies = t.deployment.groupBy(*DEPLOYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    judged = _flag_join(_flag_join(copies, t.application.select("id"), "appid", "app_known"),
                        t.environment.select("id"), "envid", "env_known")
    reason = (F.when(F.col("deploymentid") <= 0, "nonpositive_id")
              .when(F.col("appid").isNull(), "null_app")
              .when(~F.col("app_known"), "unknown_app")
              .when(F.col("envid").isNull() | ~F.col("env_known"), "unknown_env")
              .when(F.col("startts").isNull(), "null_start"))
    return judged.select(*DEPLOYMENT_COLUMNS, "copies", reason.alias("reason"))


def quarantine_split(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows of :func:`judge_deployments` into ``(clean, quarantined)``.

    One copy of a row without a reason is clean; further copies of any row are quarantined as ``repeat``.
    """
    clean = judged.where(F.col("reason").isNull()).select(*DEPLOYMENT_COLUMNS)
    repeats = (judged.where(F.col("copies") > 1)
               .select(*DEPLOYMENT_COLUMNS, F.explode(F.sequence(F.lit(2), F.col("copies").cast("int"))).alias("_copy"))
               .select(*DEPLOYMENT_COLUMNS, F.lit("repeat").alias("reason")))
    quarantined = judged.where(F.col("reason").isNotNull()).select(*DEPLOYMENT_COLUMNS, "reason").unionByName(repeats)
    return clean, quarantined
