"""Deployment sequences: each deployment read against the one before it.

The deployments of one version (or of one family) to one environment form a
sequence, ordered by start time with ties broken by deployment id. Two
measures compare each deployment with its predecessor in such a sequence:
the gap in days between consecutive deployments of a version, and whether a
deployment put an environment back on an older version of the family than
the one deployed before it (a rollback), with the time the undone deployment
ran before it was rolled back.

One version or family may hold a large share of all deployments, so the
sequences are formed with :func:`cadence.operators.ranking.previous_within`,
which spreads a large sequence over range partitions instead of one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import (exact_version_key, family_of, micros_since_epoch, month_start,
                                           rounded_quotient)
from cadence.operators.ranking import previous_within
from cadence.sources.tables import DeliveryTables

SEQUENCE_ORDER = ["startts", "deploymentid"]

# Microseconds in a hundredth of a day, and in a hundredth of an hour.
HUNDREDTH_DAY_MICROS = 864_000_000
HUNDREDTH_HOUR_MICROS = 36_000_000


def sequenced_deployments(t: DeliveryTables) -> DataFrame:
    """Deployments that can be placed in a sequence.

    ``(deploymentid, appid, application, family, envid, environment, startts)``
    for distinct deployment rows with a positive id and a start time, whose
    version and environment exist. Repeated rows count once.
    """
    deployments = (t.deployment.where((F.col("deploymentid") > 0) & F.col("startts").isNotNull())
                   .distinct())
    versions = t.application.select(
        F.col("id").alias("app_key"), F.col("name").alias("application"),
        family_of(F.col("id"), F.col("parentid")).alias("family")).distinct()
    envs = t.environment.select(F.col("id").alias("env_key"), F.col("name").alias("environment"))
    return (deployments.join(versions, deployments.appid == versions.app_key)
            .join(envs, deployments.envid == envs.env_key)
            .select("deploymentid", "appid", "application", "family", "envid", "environment", "startts"))


def first_deployments(t: DeliveryTables) -> DataFrame:
    """The first of :func:`sequenced_deployments` of each version to each named environment.

    ``(appid, environment, first)``, where ``first`` holds its start time and id. Firsts are picked while deployments are
    read, so that a version with a large share of all deployments reaches other tasks as a few rows.
    """
    envs = t.environment.where(F.col("name").isNotNull()).select(F.col("id").alias("envid"), F.col("name").alias("environment"))
    firsts = (t.deployment.where((F.col("deploymentid") > 0) & F.col("startts").isNotNull()).join(envs, "envid")
              .groupBy("appid", "environment").agg(F.min(F.struct(*SEQUENCE_ORDER)).alias("first")))
    return firsts.join(t.application.select(F.col("id").alias("appid")), "appid", "left_semi")


def deployment_gaps(deployments: DataFrame) -> DataFrame:
    """Days between consecutive deployments of each version to each environment.

    One row per deployment that has a predecessor in its (version,
    environment id) sequence: ``(appid, application, envid, environment,
    deploymentid, deployed, previous_deploymentid, previous_deployed,
    gap_days)``. ``gap_days`` is the exact gap rounded half to even to
    hundredths of a day.
    """
    group = ["appid", "envid"]
    seq = previous_within(deployments, group, SEQUENCE_ORDER, ["deploymentid", "startts"])
    gaps = seq.where(F.col("previous_deploymentid").isNotNull())
    micros = micros_since_epoch(F.col("startts")) - micros_since_epoch(F.col("previous_startts"))
    hundredths = rounded_quotient(micros, F.lit(HUNDREDTH_DAY_MICROS))
    return gaps.select(
        "appid", "application", "envid", "environment", "deploymentid",
        F.col("startts").alias("deployed"), "previous_deploymentid",
        F.col("previous_startts").alias("previous_deployed"),
        (hundredths.cast("double") / F.lit(100.0)).alias("gap_days"))


def family_sequences(deployments: DataFrame) -> DataFrame:
    """Each deployment with the one before it in its family's sequence on its environment id.

    Adds ``version_key`` (:func:`exact_version_key` of the version name) and,
    from the preceding deployment, ``previous_deploymentid``,
    ``previous_appid``, ``previous_application``, ``previous_startts`` and
    ``previous_version_key`` (null for the first deployment).
    """
    group = ["family", "envid"]
    keyed = deployments.withColumn("version_key", exact_version_key(F.col("application")))
    return previous_within(keyed, group, SEQUENCE_ORDER,
                           ["deploymentid", "appid", "application", "startts", "version_key"])


def is_rollback() -> F.Column:
    """A deployment whose version sorts below the version deployed just before it."""
    return F.col("previous_version_key").isNotNull() & (F.col("version_key") < F.col("previous_version_key"))


def rollback_counts(deployments: DataFrame) -> DataFrame:
    """Deployments and rollbacks per family, environment and month.

    Within a family's sequence on one environment id, a deployment is a
    rollback when its version sorts below the version deployed just before it
    (:func:`exact_version_key`); redeploying the same version is not. Counts
    are ``(family, envid, environment, month, deployments, rollbacks)``, the
    month being that of the deployment's start.
    """
    seq = family_sequences(deployments)
    return (seq.groupBy("family", "envid", "environment", month_start(F.col("startts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("deployments"), F.count_if(is_rollback()).alias("rollbacks")))


def rollback_events(deployments: DataFrame) -> DataFrame:
    """Every rollback, with the deployment it undid and how long that one ran.

    ``(family, envid, environment, deploymentid, appid, application, deployed,
    previous_deploymentid, previous_appid, previous_application,
    previous_deployed, hours_to_rollback)``; ``hours_to_rollback`` is the
    exact time from the undone deployment's start to the rollback's start,
    rounded half to even to hundredths of an hour.
    """
    seq = family_sequences(deployments).where(is_rollback())
    micros = micros_since_epoch(F.col("startts")) - micros_since_epoch(F.col("previous_startts"))
    hundredths = rounded_quotient(micros, F.lit(HUNDREDTH_HOUR_MICROS))
    return seq.select(
        "family", "envid", "environment", "deploymentid", "appid", "application",
        F.col("startts").alias("deployed"), "previous_deploymentid", "previous_appid", "previous_application",
        F.col("previous_startts").alias("previous_deployed"),
        (hundredths.cast("double") / F.lit(100.0)).alias("hours_to_rollback"))
