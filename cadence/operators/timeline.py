"""What is live where: stays of versions in environments, and what each change of version brings.

A family's deployments to one environment id follow each other by start time, then deployment id
(:func:`cadence.operators.sequences.sequenced_deployments`). A version stays live until another version of
the family is deployed there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.expressions import WIDE_COUNT, lenient_count, micros_since_epoch, natural_sort_key
from cadence.operators.metrics import component_metric_summary
from cadence.operators.ranking import previous_within, quantiles_within, runs_within
from cadence.operators.scorecard import RATING_COLUMNS, rating_columns, scorecard_rows
from cadence.operators.sequences import SEQUENCE_ORDER
from cadence.sources.tables import DeliveryTables

DAY_MICROS = 86_400_000_000
CONFLICT = "metric_conflict"


def environment_timeline(deployments: DataFrame) -> DataFrame:
    """Every stay of a version in an environment, one row each.

    ``(family, envid, environment, appid, application, first_deploymentid, live_from, live_to, deployments)``.
    Deploying the live version again does not end its stay; coming back after another version starts a new one.
    ``live_to`` is where the next stay starts, null for the version that is live now. A family that holds a large
    share of all deployments is spread over range partitions. Names that ``deployments`` lacks are left out.
    """
    stays = runs_within(deployments, ["family", "envid"], SEQUENCE_ORDER, "appid", ["startts"])
    known = [c for c in ("family", "envid", "environment", "appid", "application") if c in deployments.columns]
    return stays.select(*known, F.col("deploymentid").alias("first_deploymentid"), F.col("startts").alias("live_from"),
                        F.col("next_startts").alias("live_to"), F.col("rows").alias("deployments"))


def promotion_flow(firsts: DataFrame) -> DataFrame:
    """How versions move from environment to environment, and how long they wait before each step.

    ``(from_environment, to_environment, promotions, median_days, p90_days)``. ``firsts`` holds each version's first
    deployment to each environment, told apart by name (:func:`cadence.operators.sequences.first_deployments`); each
    environment and the next that the version reaches form a promotion. Waits are in days. The quantiles are exact: the
    smallest wait that half, or 90 %, of the waits do not exceed.
    """
    order = Window.partitionBy("appid").orderBy("first")  # at most one row per environment name
    steps = firsts.select(
        F.col("environment").alias("from_environment"), F.lead("environment").over(order).alias("to_environment"),
        (micros_since_epoch(F.lead("first.startts").over(order)) - micros_since_epoch(F.col("first.startts")))
        .alias("wait")).where(F.col("to_environment").isNotNull())
    found = quantiles_within(steps, ["from_environment", "to_environment"], "wait", {"median": 50, "p90": 90})
    return found.select("from_environment", "to_environment", F.col("rows").alias("promotions"),
                        *[(F.col(c) / F.lit(float(DAY_MICROS))).alias(f"{c}_days") for c in ("median", "p90")])


def component_changes(pairs: DataFrame, application_component: DataFrame) -> DataFrame:
    """The components in which two versions differ: ``(previous_appid, appid, compid, added)``.

    ``pairs`` holds distinct ``previous_appid`` and ``appid``. ``added`` is true for components that only ``appid`` has,
    false for those that only ``previous_appid`` has. Repeated links count once.
    """
    links = application_component.select(F.col("appid").alias("version"), "compid").distinct()
    sides = [pairs.join(links, F.col(side) == F.col("version")).select("previous_appid", "appid", "compid", F.lit(n).alias("side"))
             for side, n in (("appid", 1), ("previous_appid", -1))]
    return (sides[0].unionByName(sides[1]).groupBy("previous_appid", "appid", "compid").agg(F.sum("side").alias("side"))
            .where("side != 0").select("previous_appid", "appid", "compid", (F.col("side") > 0).alias("added")))


def lines_changed_between_deployments(deployments: DataFrame, t: DeliveryTables) -> DataFrame:
    """What each deployment changed against the one before it in its family and environment.

    ``(deploymentid, family, envid, appid, previous_deploymentid, previous_appid, components_added,
    components_removed, lines_changed)``: components only the deployed version has, those only the previous one
    has, and the lines added and deleted in the former. Metrics that are missing or in conflict count 0. The
    difference is worked out once per distinct pair of versions, however often it was deployed.
    """
    after = (previous_within(deployments, ["family", "envid"], SEQUENCE_ORDER, ["deploymentid", "appid"])
             .where(F.col("previous_deploymentid").isNotNull()))
    pairs = after.where(F.col("previous_appid") != F.col("appid")).select("previous_appid", "appid").distinct()
    lines = component_metric_summary(t.component_metric).select("compid", (
        lenient_count(F.col("git_lines_added")).cast(WIDE_COUNT)
        + lenient_count(F.col("git_lines_deleted")).cast(WIDE_COUNT)).alias("lines"))
    changed = (component_changes(pairs, t.application_component).join(lines, "compid", "left")
               .groupBy("previous_appid", "appid")
               .agg(F.count_if("added").alias("components_added"), F.count_if(~F.col("added")).alias("components_removed"),
                    F.sum(F.when(F.col("added"), F.col("lines"))).cast("double").alias("lines_changed")))
    counts = [F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in
              (("components_added", "bigint"), ("components_removed", "bigint"), ("lines_changed", "double"))]
    return after.join(changed, ["previous_appid", "appid"], "left").select(
        "deploymentid", "family", "envid", "appid", "previous_deploymentid", "previous_appid", *counts)


def pending_promotions(timeline: DataFrame, order: DataFrame, application_component: DataFrame) -> DataFrame:
    """Versions that wait to move on to their family's next environment, and what the move would change there.

    ``(family, envid, environment, appid, application, live_from, next_envid, next_environment, next_appid,
    components_added, components_removed)``. A family's environments follow each other in the configured display
    ``order`` (:func:`cadence.operators.environments.environment_order`). A version waits if the report lists it above
    the one that is live in the next environment. Both lists are ascending and may be empty.
    """
    live = (timeline.where(F.col("live_to").isNull())
            .join(order.where("configured").select("environment", "env_rank"), "environment"))
    along = Window.partitionBy("family").orderBy("env_rank", "envid")  # at most one row per environment id
    steps = live.select("family", "envid", "environment", "appid", "application", "live_from", *[
        F.lead(c).over(along).alias(f"next_{c}") for c in ("envid", "environment", "appid", "application")])
    waiting = steps.where(natural_sort_key(F.col("application")) > natural_sort_key(F.col("next_application")))
    pairs = waiting.select(F.col("next_appid").alias("previous_appid"), "appid").distinct()
    changed = (component_changes(pairs, application_component)
               .groupBy(F.col("previous_appid").alias("next_appid"), "appid")
               .agg(F.array_sort(F.collect_list(F.when(F.col("added"), F.col("compid")))).alias("components_added"),
                    F.array_sort(F.collect_list(F.when(~F.col("added"), F.col("compid")))).alias("components_removed")))
    return waiting.join(changed, ["next_appid", "appid"], "left").select(
        "family", "envid", "environment", "appid", "application", "live_from", "next_envid", "next_environment",
        "next_appid", *[F.coalesce(c, F.array().cast("array<bigint>")).alias(c)
                        for c in ("components_added", "components_removed")])


def live_compliance_findings(timeline: DataFrame, t: DeliveryTables) -> DataFrame:
    """Components that are live now and fail a compliance measure.

    ``(envid, environment, appid, application, compid, component, live_from, findings)``: one row per environment
    id, version live there and component with a red rating or a failed check; ``findings`` lists those measures in
    order. A component that reports different values for one metric has no ratings: its only finding is
    ``metric_conflict``. Only active versions and components with metrics are rated.
    """
    live = timeline.where(F.col("live_to").isNull()).select("envid", "environment", "appid", "live_from")
    rated = scorecard_rows(t).select("appid", "application", "compid", "component", "conflict", *rating_columns())
    failed = F.array_sort(F.filter(F.array(*[
        F.when(F.col(c).isin("red", "fail"), F.lit(c.rsplit("_", 1)[0])) for c in RATING_COLUMNS]), lambda m: m.isNotNull()))
    findings = F.when(F.size("conflict") > 0, F.array(F.lit(CONFLICT))).otherwise(failed)
    found = (rated.withColumn("findings", findings).where(F.size("findings") > 0)
             .select("appid", "application", "compid", "component", "findings"))
    return found.join(live, "appid").select("envid", "environment", "appid", "application", "compid", "component",
                                            "live_from", "findings")
