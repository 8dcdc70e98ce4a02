"""Portfolio views across all families: domains, reach and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import family_of, month_start
from cadence.sources.tables import DeliveryTables


def monthly_version_deployments(t: DeliveryTables) -> DataFrame:
    """``(appid, domainid, environment, month, deployments)`` over distinct dated deployments.

    Deployment rows with a start time, a known version and a known
    environment; repeated rows count once. Rows are counted per version,
    environment id and month before the joins, so a version holding a large
    share of all deployments reaches them as one row per environment and
    month, and the joins shuffle only those counts. ``environment`` is the
    name and may be null.
    """
    deployments = t.deployment.where(F.col("startts").isNotNull()).distinct()
    counted = (deployments.groupBy("appid", "envid", month_start(F.col("startts")).alias("month"))
               .agg(F.count(F.lit(1)).alias("deployments")))
    versions = t.application.select(F.col("id").alias("app_key"), "domainid").distinct()
    envs = t.environment.select(F.col("id").alias("env_key"), F.col("name").alias("environment"))
    return (counted.join(versions, counted.appid == versions.app_key)
            .join(envs, counted.envid == envs.env_key)
            .select("appid", "domainid", "environment", "month", "deployments"))


def domain_monthly_deployments(t: DeliveryTables) -> DataFrame:
    """``(domainid, environment, month, deployments, versions)`` over the whole portfolio."""
    return (monthly_version_deployments(t).groupBy("domainid", "environment", "month")
            .agg(F.sum("deployments").cast("long").alias("deployments"), F.countDistinct("appid").alias("versions")))


def distinct_versions_deployed_approx(t: DeliveryTables, lg_config_k: int = 14) -> DataFrame:
    """``(environment, month, versions_approx)``: estimated distinct versions per month.

    Each group keeps one HyperLogLog sketch of ``2**lg_config_k`` slots, merged
    across partitions, so memory per group is fixed however many deployments
    it holds. Small groups stay in the sketch's exact list mode; at 14 the
    relative standard error of large groups is about 0.8%.
    """
    rows = monthly_version_deployments(t).where(F.col("environment").isNotNull())
    return (rows.groupBy("environment", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("appid", lg_config_k)).alias("versions_approx")))


def never_deployed_versions(t: DeliveryTables) -> DataFrame:
    """``(appid, name, status, created, family)`` of versions no deployment names.

    The deployment side is reduced to its distinct app ids before the anti
    join, so only one small row per deployed version is shuffled.
    """
    deployed = t.deployment.select(F.col("appid").alias("app_key")).where(F.col("app_key").isNotNull()).distinct()
    versions = t.application.select("id", "name", "parentid", "status", "created").distinct()
    missing = versions.join(deployed, versions.id == deployed.app_key, "left_anti")
    return missing.select(F.col("id").alias("appid"), "name", "status", "created",
                          family_of(F.col("id"), F.col("parentid")).alias("family"))


def component_reach(t: DeliveryTables) -> DataFrame:
    """``(compid, name, versions, families, domains)``: how widely each component is used.

    Counts cover active versions (status exactly ``N``) linked to the
    component; a component no active version uses has zeros.
    """
    versions = (t.application.where(F.col("status") == "N")
                .select(F.col("id").alias("appid"), family_of(F.col("id"), F.col("parentid")).alias("family"),
                        "domainid").distinct())
    links = t.application_component.select("appid", "compid").distinct().join(versions, "appid")
    counts = links.groupBy("compid").agg(
        F.countDistinct("appid").alias("versions"),
        F.countDistinct("family").alias("families"),
        F.countDistinct("domainid").alias("domains"))
    components = t.component.select(F.col("id").alias("compid"), "name").distinct()
    return components.join(counts, "compid", "left").select(
        "compid", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in ("versions", "families", "domains")])
