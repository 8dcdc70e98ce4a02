"""How delivery performs over time: four figures per domain and month, and lasting shifts of a family's rate."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import (epoch_seconds_to_ntz, micros_since_epoch, month_start, natural_sort_key,
                                           rounded_quotient, round_to_second, seconds_between)
from cadence.operators.ranking import previous_within, quantiles_within
from cadence.operators.sequences import SEQUENCE_ORDER
from cadence.session import new_table_path, write_table

HOUR_MICROS = 3_600_000_000
SHORTEST_PHASE = 3  # months
TIE = 1e-6


def delivery_performance(deployments: DataFrame, application: DataFrame) -> DataFrame:
    """Deployments, lead time, share of rollbacks and time to roll back, per domain, environment and month.

    ``(domainid, environment, month, deployments, median_lead_days, rollbacks, rollback_share,
    median_restore_hours)``. ``deployments`` come from :func:`cadence.operators.sequences.sequenced_deployments`;
    versions without a domain form a group of their own. A rollback deploys a version that the report lists below
    the one deployed just before it; restoring takes from that deployment's start to the rollback's. Lead
    times are those of each version's latest deployment to an environment. Medians are exact and null where there is
    nothing to measure; a domain of any size is ranked in range partitions.
    """
    group = ["undomained", "domain", "environment", "month"]  # none of them null
    versions = application.select(F.col("id").alias("appid"), "created", F.col("domainid").isNull().alias("undomained"),
                                  F.coalesce("domainid", F.lit(0)).alias("domain")).distinct()
    month = month_start(F.col("startts")).alias("month")

    keyed = deployments.withColumn("version_key", natural_sort_key(F.col("application")))
    undone = F.coalesce(F.col("version_key") < F.col("previous_version_key"), F.lit(False))
    wait = micros_since_epoch(F.col("startts")) - micros_since_epoch(F.col("previous_startts"))
    placed = write_table(  # all three figures are made from it
        previous_within(keyed, ["family", "envid"], SEQUENCE_ORDER, ["startts", "version_key"])
        .where(F.col("environment").isNotNull())
        .select("appid", "environment", "deploymentid", "startts", F.when(undone, wait).alias("wait")),
        new_table_path(deployments.sparkSession, "deployment_waits"))
    counts = (placed.groupBy("appid", "environment", month)
              .agg(F.count(F.lit(1)).alias("deployments"), F.count("wait").alias("rollbacks"))
              .join(versions, "appid").groupBy(*group)
              .agg(F.sum("deployments").alias("deployments"), F.sum("rollbacks").alias("rollbacks")))
    waits = placed.where(F.col("wait").isNotNull()).select("appid", "environment", month, "wait")
    restores = quantiles_within(waits.join(versions, "appid"), group, "wait", {"restore": 50}).drop("rows")

    latest = (placed.groupBy("appid", "environment")
              .agg(F.max_by("startts", "deploymentid").alias("startts")).join(versions, "appid"))
    days = rounded_quotient(seconds_between(epoch_seconds_to_ntz(F.col("created")), round_to_second(F.col("startts"))),
                            F.lit(864))
    leads = quantiles_within(latest.select("*", month, days.alias("days")), group, "days", {"lead": 50}).drop("rows")
    return counts.join(leads, group, "left").join(restores, group, "left").select(
        F.when(~F.col("undomained"), F.col("domain")).alias("domainid"), "environment", "month", "deployments",
        (F.col("lead") / F.lit(100.0)).alias("median_lead_days"), "rollbacks",
        (F.col("rollbacks") / F.col("deployments")).alias("rollback_share"),
        (F.col("restore") / F.lit(float(HOUR_MICROS))).alias("median_restore_hours"))


def phases(series: np.ndarray, shortest: int = SHORTEST_PHASE) -> list[int]:
    """Where the phases of a monthly series start, for the split that explains its counts best.

    A phase of S deployments in L months is worth S ln(S / L), the likelihood of a constant rate; every phase after
    the first costs ln(months). Among splits of equal worth the one with the fewest phases wins, then the one whose
    phases start earliest.
    """
    n = len(series)
    if n < 2 * shortest:
        return [0]
    sums = np.concatenate([[0.0], np.cumsum(series, dtype=float)])
    total = sums[None, :] - sums[:, None]
    length = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    worth = np.where(length >= shortest, 0.0, -np.inf)  # worth[i, j]: one phase of the months from i until before j
    held = (length >= shortest) & (total > 0)
    worth[held] = total[held] * np.log(total[held] / length[held])
    rest = [worth[:, n]]  # rest[k][i]: the months from i on, in k + 1 phases
    for _ in range(n // shortest - 1):
        rest.append((worth + rest[-1][None, :]).max(axis=1))
    cost = math.log(n)
    values = [held[0] - k * cost for k, held in enumerate(rest)]
    enough = max(values) - TIE
    count = next(k for k, v in enumerate(values) if v > enough)
    starts, done = [0], -count * cost
    for k in range(count - 1, -1, -1):
        options = done + worth[starts[-1]] + rest[k]
        after = int(np.argmax(options > enough))
        done += worth[starts[-1], after]
        starts.append(after)
    return starts


def deployment_rate_shifts(counts: DataFrame) -> DataFrame:
    """The months in which a family began to deploy lastingly more or less often, or stopped.

    ``(scope, month, rate_before, rate_after)``, rates in deployments a month. ``counts`` comes from
    :func:`cadence.operators.frequency.monthly_counts`. A family's series runs from its first month to the latest month
    of any family, so one that stopped shows it. Each task holds one family's months, not its deployments.
    """
    number = F.year("month") * 12 + F.month("month") - 1
    totals = counts.groupBy("scope", number.alias("number")).agg(F.sum("frequency").alias("n"))
    last = totals.agg(F.max("number")).first()[0]

    def shifts(months: pd.DataFrame) -> pd.DataFrame:
        first = int(months["number"].min())
        series = np.zeros(last - first + 1)
        series[months["number"].to_numpy() - first] = months["n"]
        starts = phases(series)
        rates = [float(part.mean()) for part in np.split(series, starts[1:])]
        return pd.DataFrame({"scope": months["scope"].iloc[0], "number": [first + s for s in starts[1:]],
                             "rate_before": rates[:-1], "rate_after": rates[1:]})

    found = totals.groupBy("scope").applyInPandas(shifts, "scope long, number int, rate_before double, rate_after double")
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return found.select("scope", month.alias("month"), "rate_before", "rate_after")
