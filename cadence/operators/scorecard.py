"""Compliance scorecard: one row per active version and active component.

A scorecard scope is a parent's children (``siblings:<parentid>``) or a root
alone (``root:<id>``). Values that depend on the whole scope (the yes/no flag
defaults) are computed per scope with a grouped aggregate and joined back,
never with a window over the scope, so one very large family does not land in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import lenient_number, natural_sort_key, scorecard_scope, strip_white
from cadence.functions.metric_names import FLAG_METRICS, column_name
from cadence.operators.environments import deployed_names, display_ranks
from cadence.operators.metrics import QUALITY_COLUMNS, component_metric_summary, quality_values
from cadence.operators.ranking import rank_within
from cadence.session import new_table_path, write_table
from cadence.sources.tables import DeliveryTables, distinct_rows

FLAGS = [column_name(m) for m in FLAG_METRICS]

REPORT_COLUMNS = ["scope", "appid", "compid", "domainid", "application", "component", *QUALITY_COLUMNS,
                  "swagger", "readme", "license", "environments", "row_no"]

SONAR_MEASURES = ["sonar_bugs", "sonar_code_smells", "sonar_violations", "sonar_project_status"]
SCORE_MEASURES = ["veracode_score", "contributing_committers"]
CHECK_MEASURES = ["git_trigger", "swagger", "readme", "license"]
RATING_COLUMNS = ([f"{m}_rating" for m in SONAR_MEASURES + SCORE_MEASURES]
                  + [f"{m}_check" for m in CHECK_MEASURES])


def active_versions(application: DataFrame) -> DataFrame:
    """``(appid, scope, domainid, application)`` of versions with status exactly ``N``."""
    return distinct_rows(application.where(F.col("status") == "N").select(
        F.col("id").alias("appid"), scorecard_scope(F.col("id"), F.col("parentid")).alias("scope"),
        "domainid", F.col("name").alias("application")))


def active_components(component: DataFrame) -> DataFrame:
    """``(compid, component)`` of components with status exactly ``N``."""
    return distinct_rows(component.where(F.col("status") == "N")
                         .select(F.col("id").alias("compid"), F.col("name").alias("component")))


def scope_members(t: DeliveryTables, scopes: DataFrame | None = None) -> DataFrame:
    """Active version-component pairs, restricted to ``scopes`` (a ``scope`` column) if given."""
    versions = active_versions(t.application)
    if scopes is not None:
        versions = versions.join(scopes.select("scope").distinct(), "scope", "left_semi")
    links = distinct_rows(t.application_component.select("appid", "compid"))
    return links.join(versions, "appid").join(active_components(t.component), "compid")


def component_metric_rows(t: DeliveryTables) -> DataFrame:
    """Distinct metric rows of every active component in every active version.

    All stored names are kept, recognised or not; components without metric
    rows and links to missing ids give nothing.
    """
    metrics = distinct_rows(t.component_metric).select(F.col("id").alias("compid"), "name", "value")
    return (scope_members(t).join(metrics, "compid")
            .select("scope", "domainid", "appid", "compid", "application", "component", "name", "value"))


def scope_flag_reports(members: DataFrame) -> DataFrame:
    """``(scope, <flag>_reported...)``: whether anyone in each scope reports each flag.

    ``members`` are version-component rows carrying the component's
    ``<flag>_reported`` columns.
    """
    return members.groupBy("scope").agg(
        *[F.max(F.col(f"{f}_reported")).alias(f"{f}_reported") for f in FLAGS])


def scope_flag_defaults(t: DeliveryTables) -> DataFrame:
    """``(scope, flag, reported, default_value)``: three rows per scope with metric rows."""
    summary = component_metric_summary(t.component_metric).select(
        "compid", *[f"{f}_reported" for f in FLAGS])
    per_scope = scope_flag_reports(scope_members(t).join(summary, "compid"))
    stacked = per_scope.select("scope", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"{f}_reported").alias("reported")) for f in FLAGS])).alias("f"))
    return stacked.select("scope", "f.flag", "f.reported",
                          F.when(~F.col("f.reported"), F.lit("N")).alias("default_value"))


def environment_lists(presence: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(appid, environments)`` for versions in ``presence``, names in display order.

    Blank names are left out. ``ranks`` (``environment``, ``env_rank``) may
    rank more names than are present; only the relative order is used, so
    ``presence`` may be restricted to the versions of interest.
    """
    shown = presence.where(strip_white(F.col("environment")) != "")
    ranked = shown.join(ranks.select("environment", "env_rank"), "environment")
    return (ranked.groupBy("appid")
            .agg(F.array_sort(F.collect_list(F.struct("env_rank", "environment"))).alias("entries"))
            .select("appid", F.transform("entries", lambda e: e["environment"]).alias("environments")))


def presence_of(t: DeliveryTables, versions: DataFrame | None = None) -> DataFrame:
    """Distinct ``(appid, environment)`` deployed, optionally only for ``versions`` (an ``appid`` column)."""
    names = deployed_names(t)
    return names if versions is None else names.join(versions.select("appid").distinct(), "appid", "left_semi")


def conflict_guard(rows: DataFrame) -> DataFrame:
    """Fail the job if an in-scope component has a clashing recognised metric.

    The check is a filter, which Spark never prunes; the error names the
    component id, the metrics and the version. Because the message reads the
    version id as well as the component's metrics, the filter cannot be
    pushed below the join that selects in-scope components.
    """
    message = F.concat(F.lit("conflicting values for metric "), F.array_join("conflict", ", "),
                       F.lit(" of component "), F.col("compid").cast("string"),
                       F.lit(" in version "), F.coalesce(F.col("appid").cast("string"), F.lit("?")))
    return rows.where(F.when(F.size("conflict") > 0, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def scorecard_rows(t: DeliveryTables, scopes: DataFrame | None = None, few: bool = False) -> DataFrame:
    """Every active version-component pair with its quality values, resolved flags and ``conflict``.

    ``conflict`` lists the recognised metrics for which the component reports different values; their own values
    are null. Nothing fails here: callers decide what a conflict means. The pairs are joined with their metrics once and
    stored, since both the rows and the flag defaults of their scopes are made from them. With ``scopes``, or ``few``
    where ``t`` itself holds only some versions, only the metrics of those versions' components are summarised.
    """
    spark = t.application.sparkSession
    members, metric_rows = scope_members(t, scopes), t.component_metric
    if few or scopes is not None:
        members = write_table(members, new_table_path(spark, "scorecard_members"))
        metric_rows = metric_rows.join(members.select(F.col("compid").alias("id")).distinct(), "id", "left_semi")
    summary = quality_values(component_metric_summary(metric_rows)).select(
        "compid", "conflict", *QUALITY_COLUMNS, *FLAGS, *[f"{f}_reported" for f in FLAGS])
    rows = write_table(members.join(summary, "compid"), new_table_path(spark, "scorecard_rows"))
    defaults = scope_flag_reports(rows).select("scope", *[F.col(f"{f}_reported").alias(f"{f}_in_scope") for f in FLAGS])
    return rows.join(defaults, "scope").select(
        "scope", "appid", "compid", "domainid", "application", "component", "conflict", *QUALITY_COLUMNS,
        *[F.when(F.col(f"{f}_reported"), F.col(f)).when(~F.col(f"{f}_in_scope"), F.lit("N")).alias(f)
          for f in ("swagger", "readme", "license")])


def report_rows(rows: DataFrame, t: DeliveryTables, few: bool = False, numbered: bool = True) -> DataFrame:
    """``rows`` (of :func:`scorecard_rows`) as the report lists them: with deployed environments and ``row_no``.

    Rows are numbered within each scope by natural version order descending, then component name
    descending. With ``few``, only the deployments of the versions in ``rows`` are looked at. Without ``numbered``,
    ``row_no`` is left out, for documents that sort their rows themselves: numbering deals all rows out twice more.
    """
    presence = presence_of(t, rows if few else None)
    lists = environment_lists(presence, display_ranks(t.environment, t.env_order))
    shaped = rows.drop("conflict").join(lists, "appid", "left").withColumn(
        "environments", F.coalesce("environments", F.array().cast("array<string>")))
    if not numbered:
        return shaped.select(*[c for c in REPORT_COLUMNS if c != "row_no"])
    shaped = shaped.withColumn("sort_key", natural_sort_key(F.col("application")))
    ranked = rank_within(shaped, ["scope"], [F.col("sort_key").desc(), F.col("component").desc()], "row_no")
    return ranked.select(*REPORT_COLUMNS)


def compliance_scorecard(t: DeliveryTables, scopes: DataFrame | None = None, numbered: bool = True,
                         few: bool = False) -> DataFrame:
    """The compliance scorecard of every scope, or of the scopes in ``scopes``; a metric conflict in one fails the job.

    ``few`` tells that ``t`` holds only the versions of a few scopes. Summaries that need neither
    ``row_no`` nor environments pass ``numbered=False``, which leaves both out.
    """
    checked = conflict_guard(scorecard_rows(t, scopes, few))
    return report_rows(checked, t, few or scopes is not None) if numbered else checked.drop("conflict")


def rating_number(value: F.Column) -> F.Column:
    """A cell read as the report page reads a number: blank is unrated, spaces are 0."""
    return (F.when(value.isNull() | (value == ""), F.lit(None).cast("double"))
            .when(strip_white(value) == "", F.lit(0.0))
            .otherwise(lenient_number(value)))


def sonar_rating(value: F.Column) -> F.Column:
    """``green`` for exactly ``0`` or ``OK``, ``red`` for any other non-empty value."""
    return F.when(value.isin("0", "OK"), "green").when(value.isNotNull() & (value != ""), "red")


def score_rating(number: F.Column) -> F.Column:
    """``green`` at 80 or more, ``amber`` from 50, ``red`` below 50, null when unknown."""
    return F.when(number >= 80, "green").when(number >= 50, "amber").when(number < 50, "red")


def check(value: F.Column) -> F.Column:
    """``pass`` for exactly ``Y``, ``fail`` for exactly ``N``."""
    return F.when(value == "Y", "pass").when(value == "N", "fail")


def rating_columns() -> list[F.Column]:
    """The ten rating and check columns, computed from report columns."""
    return ([sonar_rating(F.col(m)).alias(f"{m}_rating") for m in SONAR_MEASURES]
            + [score_rating(rating_number(F.col("veracode_score"))).alias("veracode_score_rating"),
               score_rating(F.col("contributing_committers")).alias("contributing_committers_rating")]
            + [check(F.col(m)).alias(f"{m}_check") for m in CHECK_MEASURES])


def scorecard_ratings(report: DataFrame) -> DataFrame:
    """Red, amber and green ratings and pass/fail checks for every report row."""
    return report.select("scope", "appid", "compid", *rating_columns())


def _measures(ratings: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    long = ratings.unpivot(ids, columns, "measure", "rating")
    return long.withColumn("measure", F.regexp_replace("measure", "_(rating|check)$", ""))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """``(scope, measure, rating, rows)``: rows per rating per measure; null is ``unrated``."""
    long = _measures(ratings, ["scope"], RATING_COLUMNS)
    return (long.groupBy("scope", "measure", F.coalesce(F.col("rating"), F.lit("unrated")).alias("rating"))
            .agg(F.count(F.lit(1)).alias("rows")))


def domain_compliance_summary(report: DataFrame) -> DataFrame:
    """Per owning domain and rated measure: rows rated, per rating, and the green share."""
    rated = report.select("domainid", *rating_columns()[:6])
    long = _measures(rated, ["domainid"], [f"{m}_rating" for m in SONAR_MEASURES + SCORE_MEASURES])
    counts = long.groupBy("domainid", "measure").agg(
        F.count("rating").alias("rated"),
        F.count(F.when(F.col("rating") == "green", 1)).alias("green"),
        F.count(F.when(F.col("rating") == "amber", 1)).alias("amber"),
        F.count(F.when(F.col("rating") == "red", 1)).alias("red"))
    return counts.withColumn("share_green", F.when(F.col("rated") > 0, F.col("green") / F.col("rated")))
