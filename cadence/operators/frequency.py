"""Deployment frequency: monthly counts per family, version and environment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import family_of, month_label, month_start
from cadence.sources.tables import DeliveryTables

COUNT_KEYS = ["scope", "application", "environment", "month"]


def derive_deployment_month(t: DeliveryTables) -> DataFrame:
    """The monthly extract built from raw deployments.

    One row per distinct deployment row whose version and environment exist:
    ``(parentid, application, environment, monthly)`` with the family id as
    ``parentid`` and the first day of the deployment's month. Rows agreeing in
    all four columns repeat once per deployment, so they are counted, not
    de-duplicated.
    """
    deployments = t.deployment.distinct()
    versions = t.application.select(
        F.col("id").alias("app_key"), F.col("name").alias("application"),
        family_of(F.col("id"), F.col("parentid")).alias("parentid")).distinct()
    envs = t.environment.select(F.col("id").alias("env_key"), F.col("name").alias("environment"))
    return (deployments.join(versions, deployments.appid == versions.app_key)
            .join(envs, deployments.envid == envs.env_key)
            .select("parentid", "application", "environment", month_start(F.col("startts")).alias("monthly")))


def monthly_counts(deployment_month: DataFrame) -> DataFrame:
    """``(scope, application, environment, month, frequency)`` before zero-filling.

    Rows with any null key are ignored; repeated rows each count. The count is
    partially aggregated before the shuffle, so a family holding a large share
    of the rows costs no more than any other.
    """
    keyed = deployment_month.where(
        F.col("parentid").isNotNull() & F.col("application").isNotNull()
        & F.col("environment").isNotNull() & F.col("monthly").isNotNull())
    return (keyed.groupBy(F.col("parentid").alias("scope"), "application", "environment",
                          F.col("monthly").alias("month"))
            .agg(F.count(F.lit(1)).alias("frequency")))


def pair_months(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pairs, axis)``: each pair's month-to-count map, and each scope's sorted months.

    ``pairs`` is ``(scope, application, environment, by_month)``; a map holds
    at most one entry per month the pair has rows in. ``axis`` is ``(scope,
    months)``, the months the scope has rows in, ascending; calendar gaps are
    not filled. The axis is read from the pairs' maps, so both share one
    aggregation (and one read of the input).
    """
    pairs = (counts.groupBy("scope", "application", "environment")
             .agg(F.map_from_entries(F.collect_list(F.struct("month", "frequency"))).alias("by_month")))
    axis = (pairs.select("scope", F.explode(F.map_keys("by_month")).alias("month"))
            .groupBy("scope").agg(F.array_sort(F.collect_set("month")).alias("months")))
    return pairs, axis


def frequency_matrix(counts: DataFrame) -> DataFrame:
    """Zero-filled long matrix of ``counts``: every pair against its scope's months.

    The grid is produced by exploding each pair against its scope's axis
    (:func:`pair_months`) instead of a pair-by-month join.
    """
    pairs, axis = pair_months(counts)
    grid = pairs.join(axis, "scope").select(
        "scope", "application", "environment", "by_month", F.explode("months").alias("month"))
    return grid.select(
        "scope", "application", "environment", "month",
        month_label(F.col("month")).alias("month_label"),
        F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("long").alias("frequency"))


def family_months(deployment_month: DataFrame, family: int | None) -> DataFrame:
    """Monthly rows of one family, filtered by its id in the scan; none where ``family`` is None."""
    return deployment_month.where(F.col("parentid") == F.lit(family))


def deployment_frequency(deployment_month: DataFrame) -> DataFrame:
    """The frequency report of every family in ``deployment_month``."""
    return frequency_matrix(monthly_counts(deployment_month))


def frequency_series(deployment_month: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report as :func:`pair_months` gives it, for charts: no zero-filled grid is built."""
    return pair_months(monthly_counts(deployment_month))


def derived_monthly_counts(t: DeliveryTables) -> DataFrame:
    """:func:`monthly_counts` of :func:`derive_deployment_month`, without building the extract.

    Distinct deployment rows are counted per version, environment id and
    month first, and only those counts are joined to versions and
    environments, so a version with a large share of the deployments is one
    row per environment and month by the time it meets a join.
    """
    counted = (t.deployment.distinct()
               .groupBy("appid", "envid", month_start(F.col("startts")).alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    versions = t.application.select(
        F.col("id").alias("app_key"), F.col("name").alias("application"),
        family_of(F.col("id"), F.col("parentid")).alias("scope")).distinct()
    envs = t.environment.select(F.col("id").alias("env_key"), F.col("name").alias("environment"))
    keyed = (counted.join(versions, counted.appid == versions.app_key)
             .join(envs, counted.envid == envs.env_key)
             .where(F.col("scope").isNotNull() & F.col("environment").isNotNull() & F.col("month").isNotNull()))
    return keyed.groupBy(*COUNT_KEYS).agg(F.sum("n").cast("long").alias("frequency"))


def reconcile_months(supplied: DataFrame, derived_counts: DataFrame) -> DataFrame:
    """Keys whose supplied and derived monthly counts differ (a missing side is 0).

    ``derived_counts`` are counts keyed like :func:`monthly_counts`, such as
    :func:`derived_monthly_counts`.
    """
    left = monthly_counts(supplied).withColumnRenamed("frequency", "supplied")
    right = derived_counts.withColumnRenamed("frequency", "derived")
    both = left.join(right, COUNT_KEYS, "full_outer").select(
        *COUNT_KEYS,
        F.coalesce(F.col("supplied"), F.lit(0)).alias("supplied"),
        F.coalesce(F.col("derived"), F.lit(0)).alias("derived"))
    return both.where(F.col("supplied") != F.col("derived"))
