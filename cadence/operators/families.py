"""Version families: parents, siblings, roots and version order.

A root is an application row with a null ``parentid``; a version is any
application row; a family is a root with its children. Application rows that
share an id are copies, so every operator works on distinct projections of
the rows, which lets the scans read only the columns each one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import family_of, natural_sort_key, scorecard_scope
from cadence.operators.ranking import rank_within
from cadence.session import shared_dir


def resolve_family(application: DataFrame) -> DataFrame:
    """``(appid, family)``: the family the frequency report uses for each id.

    An id that has its own row resolves to ``coalesce(parentid, id)`` of that
    row; an id seen only as a parent resolves to itself. Family 0 means
    "none" and is reported as -1. Rows for every id are computed at once,
    with partial aggregation before the shuffle on ``appid``.
    """
    links = application.select("id", "parentid")
    own = (links.where(F.col("id").isNotNull())
           .select(F.col("id").alias("appid"), F.lit(0).alias("pri"),
                   family_of(F.col("id"), F.col("parentid")).alias("family")))
    as_parent = (links.where(F.col("parentid").isNotNull())
                 .select(F.col("parentid").alias("appid"), F.lit(1).alias("pri"), F.col("parentid").alias("family")))
    best = own.unionByName(as_parent).groupBy("appid").agg(F.min(F.struct("pri", "family")).alias("pick"))
    return best.select("appid", F.when(F.col("pick.family") == 0, F.lit(-1).cast("long"))
                       .otherwise(F.col("pick.family")).alias("family"))


def family_for(application: DataFrame, appid: int) -> int | None:
    """The family of one requested id, looked up so that later scans can filter by it; None if it has none."""
    resolved = resolve_family(application.where((F.col("id") == appid) | (F.col("parentid") == appid)))
    found = resolved.where((F.col("appid") == appid) & (F.col("family") != -1)).first()
    return found["family"] if found else None


def sibling_versions(application: DataFrame) -> DataFrame:
    """``(appid, scope, active, scope_size)``: each version's scorecard scope.

    A child's scope is ``siblings:<parentid>`` and holds its siblings but never
    the parent; a root's scope is ``root:<id>`` and holds the root alone.
    Active means status exactly ``N``.
    """
    versions = (application
                .select(F.col("id").alias("appid"), scorecard_scope(F.col("id"), F.col("parentid")).alias("scope"),
                        F.coalesce(F.col("status") == "N", F.lit(False)).alias("active"))
                .distinct())
    sizes = versions.groupBy("scope").agg(F.countDistinct("appid").alias("scope_size"))
    return versions.join(sizes, "scope").select("appid", "scope", "active", "scope_size")


def version_order(application: DataFrame) -> DataFrame:
    """``(scope, application, sort_key, version_rank)``: natural descending order.

    Names tying on the sort key share the lowest rank of their group.
    """
    names = (application
             .select(scorecard_scope(F.col("id"), F.col("parentid")).alias("scope"), F.col("name").alias("application"))
             .distinct()
             .withColumn("sort_key", natural_sort_key(F.col("application"))))
    return rank_within(names, ["scope"], [F.col("sort_key").desc()], "version_rank", method="rank")


def family_root_closure(application: DataFrame) -> DataFrame:
    """``(appid, root_id, root_name, depth, state)``: each version's ultimate root.

    Parent links of any depth are followed by pointer jumping: every round
    each unresolved version adopts its ancestor's ancestor, so a chain of
    length L resolves in about log2(L) rounds, each one distributed join.
    A chain that ends at a missing id is ``orphan``; when a round resolves
    nothing, the versions left can only be on or lead into a loop, and are
    ``cycle``. Each round is checkpointed to the shared folder, which keeps the
    plan short and lets a lost executor restart from the last round.
    """
    spark = application.sparkSession
    shared_dir(spark)
    versions = application.select("id", "name", "parentid").distinct()
    ids = versions.select(F.col("id").alias("known")).distinct()
    start = versions.join(ids, versions.parentid == ids.known, "left")
    is_root = F.col("parentid").isNull()
    is_open = ~is_root & F.col("known").isNotNull()
    state = start.select(
        F.col("id"),
        F.when(is_root, "ok").when(is_open, "open").otherwise("orphan").alias("state"),
        F.when(is_open, F.col("parentid")).alias("anc"),
        F.when(is_open, F.lit(1)).alias("dist"),
        F.when(is_root, F.col("id")).alias("root_id"),
        F.when(is_root, F.lit(0)).alias("depth"),
    ).checkpoint()
    open_count = state.where(F.col("state") == "open").count()
    while open_count > 0:
        ahead = state.select(*[F.col(c).alias(f"a_{c}") for c in ("id", "state", "anc", "dist", "root_id", "depth")])
        pending = state.where(F.col("state") == "open")
        settled = state.where(F.col("state") != "open")
        a_state = F.col("a_state")
        stepped = pending.join(ahead, pending.anc == ahead.a_id, "inner").select(
            F.col("id"),
            a_state.alias("state"),
            F.when(a_state == "open", F.col("a_anc")).alias("anc"),
            F.when(a_state == "open", F.col("dist") + F.col("a_dist")).alias("dist"),
            F.when(a_state == "ok", F.col("a_root_id")).alias("root_id"),
            F.when(a_state == "ok", F.col("dist") + F.col("a_depth")).alias("depth"),
        )
        state = settled.unionByName(stepped).checkpoint()
        still_open = state.where(F.col("state") == "open").count()
        if still_open == open_count:
            break
        open_count = still_open
    closed = state.select(
        F.col("id").alias("appid"),
        F.when(F.col("state") == "open", "cycle").otherwise(F.col("state")).alias("state"),
        F.col("root_id"),
        F.col("depth").cast("int").alias("depth"),
    )
    names = versions.select(F.col("id").alias("root_key"), F.col("name").alias("root_name")).distinct()
    return (closed.join(names, closed.root_id == names.root_key, "left")
            .select("appid", "root_id", "root_name", "depth", "state"))
