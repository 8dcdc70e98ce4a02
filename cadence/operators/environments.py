"""Where versions were deployed, and the order environments are shown in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.expressions import strip_white
from cadence.sources.tables import DeliveryTables, distinct_rows


def named_environments(environment: DataFrame) -> DataFrame:
    """``(envid, environment)`` for environments with a name."""
    return (environment.where(F.col("name").isNotNull())
            .select(F.col("id").alias("envid"), F.col("name").alias("environment")))


def deployed_names(t: DeliveryTables) -> DataFrame:
    """Distinct ``(appid, environment)`` of all deployments, whether or not the version is known.

    Names are looked up where deployments are read, so that one distinct is enough. Each further grouping, sort or join
    of a task holds memory of its own, however few its rows.
    """
    return distinct_rows(t.deployment.select("appid", "envid").join(named_environments(t.environment), "envid")
                         .select("appid", "environment"))


def environment_presence(t: DeliveryTables) -> DataFrame:
    """``(appid, environment)``: every environment a version was ever deployed to.

    All deployments count (negative ids, null times, any date); environments
    sharing a name give one row; null names are dropped.
    """
    return deployed_names(t).join(t.application.select(F.col("id").alias("appid")), "appid", "left_semi")


def configured_order(env_order: DataFrame) -> DataFrame:
    """``(environment, order_id)``: each configured name at its lowest id."""
    return (env_order.where(F.col("envname").isNotNull())
            .groupBy(F.col("envname").alias("environment")).agg(F.min("id").alias("order_id")))


def rank_environments(names: DataFrame, env_order: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Rank ``names`` (a frame with ``environment``) for display.

    Configured names come first by their lowest ``env_order`` id, the others
    follow by name in code-point order. With ``group``, ranks restart in each
    group. The input holds at most one row per environment name (and group),
    so the window sees a bounded number of rows.
    """
    group = group or []
    ordered = names.join(configured_order(env_order), "environment", "left")
    window = Window.partitionBy(*group).orderBy(F.col("order_id").asc_nulls_last(), F.col("environment"))
    return (ordered.withColumn("env_rank", F.row_number().over(window))
            .withColumn("configured", F.col("order_id").isNotNull())
            .drop("order_id"))


def environment_order(t: DeliveryTables) -> DataFrame:
    """``(environment, env_rank, configured)`` over every name any deployment reaches."""
    names = environment_presence(t).select("environment").distinct()
    return rank_environments(names, t.env_order).select("environment", "env_rank", "configured")


def display_ranks(environment: DataFrame, env_order: DataFrame) -> DataFrame:
    """``(environment, env_rank)`` for every named environment, in display order.

    Any set of names sorted by these ranks is in the same order as by
    :func:`environment_order`, which ranks only the names deployments reach:
    both sort by the same rule. Ranking the small environment table instead
    of the names found in deployments saves a second pass over the
    deployments wherever only the order matters.
    """
    names = named_environments(environment).select("environment").distinct()
    return rank_environments(names, env_order).select("environment", "env_rank")


def environment_flags(t: DeliveryTables, presence: DataFrame | None = None,
                      order: DataFrame | None = None) -> DataFrame:
    """``(appid, environments, deployed_count)`` for every distinct version id.

    ``environments`` lists the names the version was deployed to, blank names
    left out, in display order; a version never deployed has an empty list.
    """
    presence = presence if presence is not None else deployed_names(t)  # unknown versions drop out below
    order = order if order is not None else display_ranks(t.environment, t.env_order)
    shown = presence.where(strip_white(F.col("environment")) != "")
    ranked = shown.join(order.select("environment", "env_rank"), "environment")
    lists = (ranked.groupBy("appid")
             .agg(F.array_sort(F.collect_list(F.struct("env_rank", "environment"))).alias("entries"))
             .select("appid", F.transform("entries", lambda e: e["environment"]).alias("environments")))
    versions = distinct_rows(t.application.select(F.col("id").alias("appid")))
    flags = versions.join(lists, "appid", "left").select(
        "appid", F.coalesce(F.col("environments"), F.array().cast("array<string>")).alias("environments"))
    return flags.withColumn("deployed_count", F.size("environments").cast("int"))
