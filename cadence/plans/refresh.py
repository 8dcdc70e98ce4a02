"""Refreshing a stored compliance scorecard after a batch of changes.

Only scopes the batch can affect are recomputed: a changed version's old and
new scope; the scopes of versions linked (before or after) to a changed
component or metric; and the scopes of versions with new links or deployments.
Rows of every other scope are carried over from the stored table. A change
to the environments or their configured order affects every scope, and
recomputes the whole scorecard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import scorecard_scope
from cadence.operators.scorecard import REPORT_COLUMNS, compliance_scorecard
from cadence.sources.tables import DeliveryTables


@dataclass(frozen=True)
class ChangeBatch:
    """Rows added or changed since the stored scorecard was computed.

    Each field holds rows of the relation of the same name (any may be None).
    """

    application: DataFrame | None = None
    component: DataFrame | None = None
    application_component: DataFrame | None = None
    component_metric: DataFrame | None = None
    deployment: DataFrame | None = None
    environment: DataFrame | None = None
    env_order: DataFrame | None = None


def _scopes_of(application: DataFrame, appids: DataFrame) -> DataFrame:
    versions = application.select(F.col("id").alias("appid"), scorecard_scope(F.col("id"), F.col("parentid")).alias("scope"))
    return versions.join(appids.select("appid").distinct(), "appid", "left_semi").select("scope")


def touched_scopes(before: DeliveryTables, after: DeliveryTables, changes: ChangeBatch) -> DataFrame:
    """Distinct scopes whose scorecard rows the batch may change."""
    appid_sets = []
    comp_sets = []
    if changes.application is not None:
        appid_sets.append(changes.application.select(F.col("id").alias("appid")))
    if changes.application_component is not None:
        appid_sets.append(changes.application_component.select("appid"))
    if changes.deployment is not None:
        appid_sets.append(changes.deployment.select("appid"))
    if changes.component is not None:
        comp_sets.append(changes.component.select(F.col("id").alias("compid")))
    if changes.component_metric is not None:
        comp_sets.append(changes.component_metric.select(F.col("id").alias("compid")))
    if comp_sets:
        comps = reduce(DataFrame.unionByName, comp_sets).distinct()
        for tables in (before, after):
            appid_sets.append(tables.application_component.join(comps, "compid", "left_semi").select("appid"))
    if not appid_sets:
        return before.spark.createDataFrame([], "scope string")
    appids = reduce(DataFrame.unionByName, appid_sets).where(F.col("appid").isNotNull()).distinct()
    return _scopes_of(before.application, appids).unionByName(_scopes_of(after.application, appids)).distinct()


def refresh_scorecard(stored: DataFrame, before: DeliveryTables, after: DeliveryTables,
                      changes: ChangeBatch) -> DataFrame:
    """The scorecard of ``after``, recomputing only the scopes ``changes`` touch.

    ``stored`` is the scorecard computed from ``before``; ``after`` holds the
    relations with the batch applied.
    """
    if changes.environment is not None or changes.env_order is not None:
        return compliance_scorecard(after)
    touched = touched_scopes(before, after, changes)
    kept = stored.join(touched, "scope", "left_anti")
    fresh = compliance_scorecard(after, scopes=touched)
    return kept.select(*REPORT_COLUMNS).unionByName(fresh.select(*REPORT_COLUMNS))
