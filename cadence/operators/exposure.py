"""Components in the field: where and when each was live, and which are in practice released as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.ranking import covered_within, previous_within
from cadence.operators.sequences import SEQUENCE_ORDER
from cadence.operators.timeline import component_changes
from cadence.session import new_table_path, write_table
from cadence.sources.tables import DeliveryTables


def component_exposure(timeline: DataFrame, t: DeliveryTables) -> DataFrame:
    """When each component was live in each environment, and in how many application families.

    ``(compid, component, envid, environment, live_from, live_to, families, peak_families)``: one row per window
    in which some live version had the component, whatever the version or family. ``live_to`` is null while it still is.
    ``families`` counts all families of the window, ``peak_families`` the most at any one instant.

    Stays become a change of the number of families at their two ends. Running totals over these instants give the
    windows; a component that every family uses is spread over range partitions.
    """
    key = ["compid", "envid"]
    links = t.application_component.select("appid", "compid").distinct()
    lasting = timeline.where(F.col("live_to").isNull() | (F.col("live_to") != F.col("live_from")))
    ends = F.array(F.struct(F.col("live_from").alias("at"), F.lit(1).alias("change"), "family"),
                   F.struct(F.col("live_to").alias("at"), F.lit(-1).alias("change"), "family"))
    instants = lasting.join(links, "appid").select(*key, F.inline(ends)).where(F.col("at").isNotNull())
    windows = covered_within(instants, key, "at", "change", "family").select(
        *key, F.col("start").alias("live_from"), F.col("end").alias("live_to"), F.col("members").alias("families"),
        F.col("peak").alias("peak_families"))
    names = t.component.select(F.col("id").alias("compid"), F.col("name").alias("component")).distinct()
    places = t.environment.select(F.col("id").alias("envid"), F.col("name").alias("environment"))
    return (windows.join(names, "compid", "left").join(places, "envid")
            .select("compid", "component", "envid", "environment", "live_from", "live_to", "families", "peak_families"))


def components_released_together(deployments: DataFrame, t: DeliveryTables, min_together: int = 10) -> DataFrame:
    """Pairs of components that at least ``min_together`` deployments brought to an environment together.

    ``(compid_a, component_a, compid_b, component_b, together, share)``. A deployment releases the components that its
    version has and the version before it there lacks; the first deployment of a family to an environment releases
    none. ``share`` is ``together`` against the releases of whichever of the two was released less often.

    Differences and pairs are formed once per distinct change of version, weighted by how often it was deployed, and
    only of components released often enough, so a pair list is no longer than one version's components allow.
    """
    change = ["previous_appid", "appid"]
    steps = (previous_within(deployments, ["family", "envid"], SEQUENCE_ORDER, ["appid"])
             .where(F.col("previous_appid") != F.col("appid")).groupBy(*change).agg(F.count(F.lit(1)).alias("n")))
    added = component_changes(steps.select(*change), t.application_component).where("added")
    released = write_table(added.join(steps, change).select(*change, "compid", "n"),
                           new_table_path(deployments.sparkSession, "component_releases"))
    often = released.groupBy("compid").agg(F.sum("n").alias("releases")).where(F.col("releases") >= min_together)
    lists = (released.join(often.select("compid"), "compid").groupBy(*change, "n")
             .agg(F.array_sort(F.collect_list("compid")).alias("held")))
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(
        F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("compid_a"), b.alias("compid_b")))))
    together = (lists.select("n", F.inline(pairs)).groupBy("compid_a", "compid_b").agg(F.sum("n").alias("together"))
                .where(F.col("together") >= min_together))
    names = t.component.select(F.col("id").alias("compid"), F.col("name").alias("component")).distinct()
    known = often.join(names, "compid", "left")
    for side in ("a", "b"):
        together = together.join(known.select(*[F.col(c).alias(f"{c}_{side}") for c in known.columns]), f"compid_{side}")
    return together.select("compid_a", "component_a", "compid_b", "component_b", "together",
                           (F.col("together") / F.least("releases_a", "releases_b")).alias("share"))
