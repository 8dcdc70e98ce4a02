"""Lead time: days from a version's creation to its latest deployment per environment.

A lead-time scope is a name S. It holds the children of every application
named S plus every root named S, so one version belongs to at most one scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.expressions import epoch_ntz, epoch_seconds_to_ntz, round_to_second, rounded_quotient
from cadence.operators.environments import rank_environments
from cadence.sources.tables import DeliveryTables

HISTORY_COLUMNS = ["scope", "application", "environment", "deploymentid", "created", "deployed"]


def scope_versions(application: DataFrame, appname: str | None = None) -> DataFrame:
    """``(app_key, application, created, scope)``: the versions of each scope.

    With ``appname``, only that scope is built, and the name filter reaches
    the application scan.
    """
    versions = application.select("id", "name", "parentid", "created").distinct()
    parents = versions.select(F.col("id").alias("parent_key"), F.col("name").alias("scope"))
    roots = versions.where(F.col("parentid").isNull())
    if appname is not None:
        parents = parents.where(F.col("scope") == appname)
        roots = roots.where(F.col("name") == appname)
    children = versions.join(parents, versions.parentid == parents.parent_key).select(
        F.col("id").alias("app_key"), F.col("name").alias("application"), "created", "scope")
    own = roots.select(F.col("id").alias("app_key"), F.col("name").alias("application"), "created",
                       F.col("name").alias("scope"))
    return children.unionByName(own)


def history_rows(t: DeliveryTables, appname: str | None = None) -> DataFrame:
    """Deployments of each scope's versions, before removing repeated rows.

    Only positive deployment ids to a known environment count. Times are
    rounded to whole seconds (halves up) and ``created`` is read as UTC.
    """
    versions = scope_versions(t.application, appname)
    deployments = t.deployment.where(F.col("deploymentid") > 0)
    envs = t.environment.select(F.col("id").alias("env_key"), F.col("name").alias("environment"))
    joined = (deployments.join(versions, deployments.appid == versions.app_key)
              .join(envs, deployments.envid == envs.env_key))
    return joined.select(
        "scope", "application", "environment", "deploymentid",
        epoch_seconds_to_ntz(F.col("created")).alias("created"),
        round_to_second(F.col("startts")).alias("deployed"))


def deployment_history(t: DeliveryTables, appname: str | None = None) -> DataFrame:
    """The deployment history of every lead-time scope (or of ``appname``), without repeats."""
    return history_rows(t, appname).select(*HISTORY_COLUMNS).distinct()


def _pick(rows: DataFrame) -> DataFrame:
    """Reduce rows carrying ``deploymentid``, ``created_s``, ``deployed_s`` and ``first_id`` to one per group.

    Groups are (scope, version name, environment name) with both names
    present. ``max``, ``min`` and ``max_by`` (keyed by the deployment id) give
    the same result whether a row is one deployment or an earlier pick over
    several, so this works on raw history and on pre-aggregated pairs alike.
    """
    named = rows.where(F.col("application").isNotNull() & F.col("environment").isNotNull())
    return (named.groupBy("scope", "application", "environment")
            .agg(F.max("deploymentid").alias("deploymentid"),
                 F.max_by("created_s", "deploymentid").alias("created_s"),
                 F.max_by("deployed_s", "deploymentid").alias("deployed_s"),
                 F.min("first_id").alias("first_id")))


def deployment_picks(history: DataFrame) -> DataFrame:
    """Per scope, version and environment: the highest-id deployment and the lowest id.

    The pick is ``max_by`` over epoch seconds keyed by the deployment id: all
    buffers are fixed-width numbers, so Spark hash-aggregates them partially
    on every partition. Every history row with a named environment falls in
    exactly one group, so the groups also give each scope's environment axis
    and, through ``first_id``, its first deployments.
    """
    epoch = epoch_ntz()
    return _pick(history.select(
        "scope", "application", "environment", "deploymentid",
        F.timestamp_diff("SECOND", epoch, F.col("created")).alias("created_s"),
        F.timestamp_diff("SECOND", epoch, F.col("deployed")).alias("deployed_s"),
        F.col("deploymentid").alias("first_id")))


def pair_rows(t: DeliveryTables, appname: str | None = None) -> DataFrame:
    """Deployments of each scope's versions, reduced to one row per version and environment id.

    ``(scope, application, environment, deploymentid, created_s, deployed_s,
    first_id)``: the highest positive deployment id, the start of that
    deployment rounded to whole seconds (as epoch seconds), and the lowest
    id. The reduction runs on the deployment scan, before any join, so a
    version holding a large share of all deployments arrives at the joins as
    one row per environment, and only those rows are shuffled. For one scope, only the
    deployments of its versions are reduced.
    """
    epoch = epoch_ntz()
    versions = scope_versions(t.application, appname)
    deployments = t.deployment.where(F.col("deploymentid") > 0)
    if appname is not None:
        deployments = deployments.join(versions, deployments.appid == versions.app_key, "left_semi")
    per_pair = (deployments
                .withColumn("deployed_s", F.timestamp_diff("SECOND", epoch, round_to_second(F.col("startts"))))
                .groupBy("appid", "envid")
                .agg(F.max("deploymentid").alias("deploymentid"),
                     F.max_by("deployed_s", "deploymentid").alias("deployed_s"),
                     F.min("deploymentid").alias("first_id")))
    envs = t.environment.select(F.col("id").alias("env_key"), F.col("name").alias("environment"))
    joined = (per_pair.join(versions, per_pair.appid == versions.app_key)
              .join(envs, per_pair.envid == envs.env_key))
    return joined.select("scope", "application", "environment", "deploymentid",
                         F.col("created").alias("created_s"), "deployed_s", "first_id")


def pair_picks(t: DeliveryTables, appname: str | None = None) -> DataFrame:
    """:func:`deployment_picks` of every scope (or of ``appname``), from :func:`pair_rows`."""
    return _pick(pair_rows(t, appname))


def latest_from_picks(picks: DataFrame) -> DataFrame:
    """Latest deployments with times and ``hundredths``, the lead time in whole hundredths of a day.

    A hundredth of a day is 864 seconds; a missing time gives 0.
    """
    hundredths = F.coalesce(rounded_quotient(F.col("deployed_s") - F.col("created_s"), F.lit(864)), F.lit(0))
    return picks.select(
        "scope", "application", "environment", "deploymentid",
        epoch_seconds_to_ntz(F.col("created_s")).alias("created"),
        epoch_seconds_to_ntz(F.col("deployed_s")).alias("deployed"),
        hundredths.cast("long").alias("hundredths"),
        (hundredths.cast("double") / F.lit(100.0)).alias("days"))


def latest_deployment(history: DataFrame) -> DataFrame:
    """Per scope, version and environment, the deployment with the highest id.

    The highest id wins, not the latest time. ``days`` is the lead time in
    days to two places (0 when a time is missing).
    """
    return latest_from_picks(deployment_picks(history)).drop("hundredths")


def latest_deployments(t: DeliveryTables, appname: str | None = None) -> DataFrame:
    """:func:`latest_deployment` of every scope (or of ``appname``), read from the relations."""
    return latest_from_picks(pair_picks(t, appname)).drop("hundredths")


def inferred_environment_order(history: DataFrame) -> DataFrame:
    """``(scope, environment, first_deploymentid, env_rank)`` from first deployments.

    Environments rank by their lowest deployment id in the scope, ties by
    name. Each scope holds at most one row per environment name, so the
    window is small whatever the data volume.
    """
    firsts = (history.where(F.col("environment").isNotNull())
              .groupBy("scope", "environment").agg(F.min("deploymentid").alias("first_deploymentid")))
    window = Window.partitionBy("scope").orderBy("first_deploymentid", "environment")
    return firsts.withColumn("env_rank", F.row_number().over(window).cast("int"))


def scope_axis(t: DeliveryTables, picks: DataFrame) -> DataFrame:
    """``(scope, environment, env_rank)``: each scope's environments in display order.

    Configured ``env_order`` names come first by lowest id, then the rest by
    name; when ``env_order`` has no rows at all, the order is inferred from
    first deployments instead. ``picks`` comes from :func:`deployment_picks`
    or :func:`pair_picks`.
    """
    firsts = picks.groupBy("scope", "environment").agg(F.min("first_id").alias("first_deploymentid"))
    if t.env_order.limit(1).count() == 0:
        window = Window.partitionBy("scope").orderBy("first_deploymentid", "environment")
        return firsts.select("scope", "environment", F.row_number().over(window).cast("int").alias("env_rank"))
    return rank_environments(firsts.select("scope", "environment"), t.env_order, group=["scope"]).select(
        "scope", "environment", F.col("env_rank").cast("int").alias("env_rank"))


def lead_time_rows(t: DeliveryTables, appname: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(versions, axes)``: the kept versions and each scope's environment axis.

    ``versions`` is ``(scope, application, cells)``, one row per kept version
    with a map from environment name to lead time in whole hundredths of a
    day. A version is kept when its rounded lead times sum to more than 0;
    the sum is exact because it adds whole hundredths. ``axes`` is ``(scope,
    axis)``, the scope's ``(env_rank, environment)`` entries in display order,
    including environments whose versions were all removed.
    """
    picks = pair_picks(t, appname)
    latest = latest_from_picks(picks)
    per_version = (latest
                   .groupBy("scope", "application")
                   .agg(F.map_from_entries(F.collect_list(F.struct("environment", "hundredths"))).alias("cells"),
                        F.sum("hundredths").alias("total")))
    versions = per_version.where(F.col("total") > 0).select("scope", "application", "cells")
    axes = scope_axis(t, picks).groupBy("scope").agg(
        F.array_sort(F.collect_list(F.struct("env_rank", "environment"))).alias("axis"))
    return versions, axes


def version_days(cells: F.Column, environment: F.Column) -> F.Column:
    """Days in a version's ``cells`` map for ``environment``; 0 where it has none."""
    return F.coalesce(F.try_element_at(cells, environment), F.lit(0)).cast("double") / F.lit(100.0)


def lead_time_cells(t: DeliveryTables, appname: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The report before its last projection, and each scope's environment axis.

    Returns ``(cells, axes)`` (see :func:`lead_time_rows`). ``cells`` has one
    row per scope, kept version and axis environment, with ``days``
    zero-filled and ``observed`` telling whether the version has a latest
    deployment there.
    """
    versions, axes = lead_time_rows(t, appname)
    grid = versions.join(axes, "scope").select(
        "scope", "application", "cells", F.explode("axis").alias("slot"))
    cells = grid.select(
        "scope", "application",
        F.col("slot.environment").alias("environment"),
        F.col("slot.env_rank").alias("env_rank"),
        version_days(F.col("cells"), F.col("slot.environment")).alias("days"),
        F.try_element_at("cells", F.col("slot.environment")).isNotNull().alias("observed"))
    return cells, axes


def lead_time(t: DeliveryTables, appname: str | None = None) -> DataFrame:
    """``(scope, application, environment, env_rank, days)`` for every scope or one name."""
    cells, _ = lead_time_cells(t, appname)
    return cells.select("scope", "application", "environment", "env_rank", "days")


def lead_time_environment_summary(cells: DataFrame) -> DataFrame:
    """Per scope and environment: versions reaching it and their mean, min and max days."""
    seen = F.col("observed")
    return cells.groupBy("scope", "environment", "env_rank").agg(
        F.count(F.when(seen, F.lit(1))).cast("long").alias("versions"),
        F.avg(F.when(seen, F.col("days"))).alias("mean_days"),
        F.min(F.when(seen, F.col("days"))).alias("min_days"),
        F.max(F.when(seen, F.col("days"))).alias("max_days"))


def lead_time_percentiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of lead time per environment.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; with ``accuracy`` 10,000 the returned value's rank is
    within n / 10,000 of the exact one.
    """
    quantiles = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (latest.groupBy("environment")
            .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
            .select("environment", "n", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")))
