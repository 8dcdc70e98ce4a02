"""One job per report or maintenance task: ``job(spark, source, ...) -> DataFrame``.

``source`` is a folder holding one Parquet file per relation, or a ``jdbc:`` URL. Where a database
needs table names, a driver or a password, pass what :func:`cadence.load_tables` returns for it
instead (the streams and the ingest need a folder or URL). Jobs whose result is a stored table
write it (to ``cadence.output.dir``, or the session's checkpoint folder) and
return the written table; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.expressions import scorecard_scope
from cadence.operators import (environments, exposure, families, frequency, lead_time, metrics, performance, portfolio,
                               scorecard, sequences, timeline)
from cadence.plans import exports, publish, wide
from cadence.plans.refresh import ChangeBatch, refresh_scorecard
from cadence.session import new_table_path, write_table
from cadence.sources import maintenance, quality
from cadence.sources.tables import DeliveryTables, has_table, load_tables, relation_path
from cadence.streaming import deployments as streams


def _tables(spark: SparkSession, source: str | DeliveryTables) -> DeliveryTables:
    return source if isinstance(source, DeliveryTables) else load_tables(spark, source)


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, new_table_path(df.sparkSession, name))


def monthly_extract(spark: SparkSession, source: str | DeliveryTables, t: DeliveryTables) -> DataFrame:
    """The supplied monthly extract, or the one derived from raw deployments where the source folder has none."""
    supplied = isinstance(source, DeliveryTables) or has_table(spark, source, "deployment_month")
    return t.deployment_month if supplied else frequency.derive_deployment_month(t)


def family_extract(t: DeliveryTables, appid: int) -> DataFrame:
    """The monthly extract's rows of the family of version ``appid``."""
    return frequency.family_months(t.deployment_month, families.family_for(t.application, appid))


def environment_names(t: DeliveryTables) -> list[str]:
    """All environment names any deployment reaches, in display order.

    This bounded list (at most one entry per environment) labels the wide
    and exported forms.
    """
    rows = environments.environment_order(t).orderBy("env_rank").select("environment").collect()
    return [r["environment"] for r in rows]


# Families and versions

def resolve_family(spark: SparkSession, source: str) -> DataFrame:
    return families.resolve_family(_tables(spark, source).application)


def sibling_versions(spark: SparkSession, source: str) -> DataFrame:
    return families.sibling_versions(_tables(spark, source).application)


def version_order(spark: SparkSession, source: str) -> DataFrame:
    return families.version_order(_tables(spark, source).application)


def family_root_closure(spark: SparkSession, source: str) -> DataFrame:
    return families.family_root_closure(_tables(spark, source).application)


# Deployment frequency

def monthly_deployment_counts(spark: SparkSession, source: str) -> DataFrame:
    return frequency.monthly_counts(_tables(spark, source).deployment_month)


def derive_deployment_month(spark: SparkSession, source: str) -> DataFrame:
    """Build the monthly extract from raw deployments and store it for the frequency report."""
    return _stored(frequency.derive_deployment_month(_tables(spark, source)), "deployment_month")


def deployment_frequency_report(spark: SparkSession, source: str) -> DataFrame:
    """Zero-filled monthly counts of every family, stored as a long table."""
    extract = monthly_extract(spark, source, _tables(spark, source))
    return _stored(frequency.deployment_frequency(extract), "deployment_frequency")


def deployment_frequency_without_extract(spark: SparkSession, source: str) -> DataFrame:
    """The frequency report computed from raw deployments alone, whether or not there is an extract."""
    return frequency.deployment_frequency(frequency.derive_deployment_month(_tables(spark, source)))


def deployment_frequency_for_app(spark: SparkSession, source: str, appid: int) -> DataFrame:
    """The frequency report of the family of version ``appid``."""
    return frequency.deployment_frequency(family_extract(_tables(spark, source), appid))


def deployment_month_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return frequency.reconcile_months(t.deployment_month, frequency.derived_monthly_counts(t))


def frequency_wide_matrix(spark: SparkSession, source: str) -> DataFrame:
    return wide.frequency_wide(*frequency.frequency_series(_tables(spark, source).deployment_month))


def frequency_series_export(spark: SparkSession, source: str, destination: str | None = None) -> DataFrame:
    """One chart document per family, also written as JSON lines."""
    docs = _stored(publish.frequency_documents(_tables(spark, source).deployment_month), "frequency_series_docs")
    exports.write_documents(docs, destination or new_table_path(spark, "frequency_series_json"))
    return docs


# Environments

def environment_presence(spark: SparkSession, source: str) -> DataFrame:
    return environments.environment_presence(_tables(spark, source))


def environment_order(spark: SparkSession, source: str) -> DataFrame:
    return environments.environment_order(_tables(spark, source))


def environment_flags(spark: SparkSession, source: str) -> DataFrame:
    return environments.environment_flags(_tables(spark, source))


def environment_flag_columns(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return wide.environment_flag_columns(environments.environment_flags(t), environment_names(t))


# Lead time

def deployment_history(spark: SparkSession, source: str) -> DataFrame:
    return lead_time.deployment_history(_tables(spark, source))


def latest_deployment(spark: SparkSession, source: str) -> DataFrame:
    return lead_time.latest_deployments(_tables(spark, source))


def inferred_environment_order(spark: SparkSession, source: str) -> DataFrame:
    firsts = lead_time.pair_rows(_tables(spark, source)).select(
        "scope", "environment", F.col("first_id").alias("deploymentid"))
    return lead_time.inferred_environment_order(firsts)


def lead_time_report(spark: SparkSession, source: str) -> DataFrame:
    """Zero-filled lead times of every scope, stored as a long table."""
    return _stored(lead_time.lead_time(_tables(spark, source)), "lead_time")


def lead_time_for_name(spark: SparkSession, source: str, appname: str) -> DataFrame:
    """The lead-time report of the scope named ``appname``."""
    return lead_time.lead_time(_tables(spark, source), appname)


def lead_time_environment_summary(spark: SparkSession, source: str) -> DataFrame:
    cells, _ = lead_time.lead_time_cells(_tables(spark, source))
    return lead_time.lead_time_environment_summary(cells)


def lead_time_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return lead_time.lead_time_percentiles(lead_time.latest_deployments(_tables(spark, source)))


def lead_time_wide_matrix(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return wide.lead_time_wide(*lead_time.lead_time_rows(t), environment_names(t))


def lead_time_series_export(spark: SparkSession, source: str, destination: str | None = None) -> DataFrame:
    """One chart document per lead-time scope, also written as JSON lines."""
    docs = _stored(publish.lead_time_documents(_tables(spark, source)), "lead_time_series_docs")
    exports.write_documents(docs, destination or new_table_path(spark, "lead_time_series_json"))
    return docs


# Metrics and the compliance scorecard

def metric_name_catalog(spark: SparkSession, source: str) -> DataFrame:
    return metrics.metric_name_catalog(_tables(spark, source).component_metric)


def metric_matrix(spark: SparkSession, source: str) -> DataFrame:
    return metrics.metric_matrix(_tables(spark, source).component_metric)


def metric_conflicts(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return metrics.metric_conflicts(t.component_metric, t.component)


def component_quality_metrics(spark: SparkSession, source: str) -> DataFrame:
    return metrics.component_quality_metrics(_tables(spark, source).component_metric)


def component_metric_rows(spark: SparkSession, source: str) -> DataFrame:
    return scorecard.component_metric_rows(_tables(spark, source))


def scope_flag_defaults(spark: SparkSession, source: str) -> DataFrame:
    return scorecard.scope_flag_defaults(_tables(spark, source))


def compliance_scorecard_report(spark: SparkSession, source: str) -> DataFrame:
    """The scorecard of every scope, stored as a long table; fails on an in-scope metric conflict."""
    return _stored(scorecard.compliance_scorecard(_tables(spark, source)), "compliance_scorecard")


def scope_of_version(application: DataFrame, appid: int) -> DataFrame:
    """The scorecard scope of version ``appid`` (whatever its status), as a one-row frame."""
    return (application.where(F.col("id") == appid)
            .select(scorecard_scope(F.col("id"), F.col("parentid")).alias("scope")).distinct())


def only_scope_of(t: DeliveryTables, appid: int) -> DeliveryTables:
    """``t`` with only the versions of the scorecard scope of ``appid``.

    The version is looked up first, so that the scans of ``application`` filter by its parent.
    """
    found = t.application.where(F.col("id") == appid).select("parentid").first()
    if found is None:
        wanted = F.lit(False)
    elif found["parentid"] is None:
        wanted = (F.col("id") == appid) & F.col("parentid").isNull()
    else:
        wanted = F.col("parentid") == found["parentid"]
    return t.with_tables(application=t.application.where(wanted))


def compliance_scorecard_for_app(spark: SparkSession, source: str, appid: int) -> DataFrame:
    """The scorecard of the scope of version ``appid``; only that scope is computed."""
    return scorecard.compliance_scorecard(only_scope_of(_tables(spark, source), appid), few=True)


def scorecard_ratings(spark: SparkSession, source: str) -> DataFrame:
    return scorecard.scorecard_ratings(scorecard.compliance_scorecard(_tables(spark, source), numbered=False))


def rating_summary(spark: SparkSession, source: str) -> DataFrame:
    report = scorecard.compliance_scorecard(_tables(spark, source), numbered=False)
    return scorecard.rating_summary(scorecard.scorecard_ratings(report))


def domain_compliance_summary(spark: SparkSession, source: str) -> DataFrame:
    return scorecard.domain_compliance_summary(scorecard.compliance_scorecard(_tables(spark, source), numbered=False))


def scorecard_record_export(spark: SparkSession, source: str, destination: str | None = None) -> DataFrame:
    """One table document per scorecard scope, also written as JSON lines."""
    t = _tables(spark, source)
    docs = _stored(exports.scorecard_record_export(scorecard.compliance_scorecard(t), environment_names(t)),
                   "scorecard_record_docs")
    exports.write_documents(docs, destination or new_table_path(spark, "scorecard_record_json"))
    return docs


def scorecard_display_export(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return exports.scorecard_display_export(scorecard.compliance_scorecard(t), environment_names(t))


def scorecard_incremental_refresh(spark: SparkSession, stored: DataFrame, before: DeliveryTables,
                                  after: DeliveryTables, changes: ChangeBatch) -> DataFrame:
    """Refresh a stored scorecard for a change batch and store the new version."""
    return _stored(refresh_scorecard(stored, before, after, changes), "compliance_scorecard")


def publish_report_documents(spark: SparkSession, source: str, destination: str | None = None) -> DataFrame:
    """Compute all three reports for every scope and publish their documents, holding back only scopes that fail."""
    t = _tables(spark, source)
    documents = publish.report_documents(t, monthly_extract(spark, source, t), environment_names(t))
    return publish.write_report_documents(documents, destination or new_table_path(spark, "report_documents"))


# Portfolio

def domain_monthly_deployments(spark: SparkSession, source: str) -> DataFrame:
    return portfolio.domain_monthly_deployments(_tables(spark, source))


def distinct_versions_deployed_approx(spark: SparkSession, source: str) -> DataFrame:
    return portfolio.distinct_versions_deployed_approx(_tables(spark, source))


def never_deployed_versions(spark: SparkSession, source: str) -> DataFrame:
    return portfolio.never_deployed_versions(_tables(spark, source))


def component_reach(spark: SparkSession, source: str) -> DataFrame:
    return portfolio.component_reach(_tables(spark, source))


# Deployment sequences

def deployment_gap_days(spark: SparkSession, source: str) -> DataFrame:
    """Days between consecutive deployments of each version to each environment."""
    return sequences.deployment_gaps(sequences.sequenced_deployments(_tables(spark, source)))


def rollback_counts(spark: SparkSession, source: str) -> DataFrame:
    """Deployments per family, environment and month, and how many went back to an older version."""
    return sequences.rollback_counts(sequences.sequenced_deployments(_tables(spark, source)))


def rollback_events(spark: SparkSession, source: str) -> DataFrame:
    """Every rollback with the deployment it undid and the hours that deployment ran."""
    return sequences.rollback_events(sequences.sequenced_deployments(_tables(spark, source)))


# What is live where

def environment_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Which version of each family was live in each environment, and from when to when."""
    return timeline.environment_timeline(sequences.sequenced_deployments(_tables(spark, source)))


def promotion_flow(spark: SparkSession, source: str) -> DataFrame:
    """The steps versions take from environment to environment, and how long they wait before each."""
    return timeline.promotion_flow(sequences.first_deployments(_tables(spark, source)))


def lines_changed_between_deployments(spark: SparkSession, source: str) -> DataFrame:
    """Components and lines that each deployment changed against the one before it."""
    t = _tables(spark, source)
    return timeline.lines_changed_between_deployments(sequences.sequenced_deployments(t), t)


def live_compliance_findings(spark: SparkSession, source: str) -> DataFrame:
    """Components that are live now and fail a compliance measure, with those measures."""
    t = _tables(spark, source)
    stays = timeline.environment_timeline(sequences.sequenced_deployments(t))
    return timeline.live_compliance_findings(stays, t)


def pending_promotions(spark: SparkSession, source: str) -> DataFrame:
    """Versions that wait to move on to their family's next environment, and what that would change there."""
    t = _tables(spark, source)
    stays = timeline.environment_timeline(sequences.sequenced_deployments(t))
    return timeline.pending_promotions(stays, environments.environment_order(t), t.application_component)


def component_exposure(spark: SparkSession, source: str) -> DataFrame:
    """When each component was live in each environment, and in how many families."""
    t = _tables(spark, source)
    deployments = sequences.sequenced_deployments(t).drop("application", "environment")
    return exposure.component_exposure(timeline.environment_timeline(deployments), t)


def components_released_together(spark: SparkSession, source: str, min_together: int = 10) -> DataFrame:
    """Pairs of components that at least ``min_together`` deployments brought to an environment together."""
    t = _tables(spark, source)
    return exposure.components_released_together(sequences.sequenced_deployments(t), t, min_together)


# Delivery performance

def delivery_performance_report(spark: SparkSession, source: str) -> DataFrame:
    """Deployments, lead time, share of rollbacks and time to roll back, per domain, environment and month."""
    t = _tables(spark, source)
    return performance.delivery_performance(sequences.sequenced_deployments(t), t.application)


def deployment_rate_shifts(spark: SparkSession, source: str) -> DataFrame:
    """The months in which a family began to deploy lastingly more or less often."""
    t = _tables(spark, source)
    return performance.deployment_rate_shifts(frequency.monthly_counts(monthly_extract(spark, source, t)))


# Maintenance of the relations

def ingest_delivery_tables(spark: SparkSession, source: str, destination: str | None = None) -> DataFrame:
    return maintenance.ingest_delivery_tables(spark, source, destination)


def validate_delivery_tables(spark: SparkSession, source: str) -> DataFrame:
    """Rule violation counts, stored as a table; the inputs are only read."""
    return _stored(quality.validate_delivery_tables(_tables(spark, source)), "validation")


def quarantine_deployments(spark: SparkSession, source: str) -> DataFrame:
    """Store clean and quarantined deployments; return the quarantined rows with their reason."""
    judged = _stored(quality.judge_deployments(_tables(spark, source)), "deployment_judged")
    clean, quarantined = quality.quarantine_split(judged)
    _stored(clean, "deployment_clean")
    return _stored(quarantined, "deployment_quarantine")


def merge_deployments(spark: SparkSession, target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target`` by deployment id and store the merged table."""
    return _stored(maintenance.merge_by_key(target, batch, ["deploymentid"]), "deployment")


# Streams

def deployment_frequency_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream the deployments at ``source`` into running monthly counts; return the counts."""
    t = _tables(spark, source)
    return streams.run_monthly_counts(spark, relation_path(spark, source, "deployment"), t.application, t.environment)


def latest_deployment_stream(spark: SparkSession, source: str) -> DataFrame:
    return streams.run_latest_deployment(spark, relation_path(spark, source, "deployment"))


def environment_presence_stream(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return streams.run_environment_presence(spark, relation_path(spark, source, "deployment"), t.application, t.environment)


# The service's single request

def _parse_id(value: str | None) -> int | None:
    try:
        return int(value) if value is not None else None
    except ValueError:
        return None


def report_request(spark: SparkSession, source: str, frequency_param: str | None = None,
                   lag: str | None = None, appname: str | None = None, appid: str | None = None) -> DataFrame:
    """``(report, document)`` for one request, choosing the report as the service does.

    ``frequency_param`` present (any value) selects the frequency chart of the
    family of ``appid``; else ``lag`` present selects the lead-time chart of
    ``appname``; otherwise the scorecard of the scope of ``appid``. A request
    that selects nothing returns the report's empty document.
    """
    t = _tables(spark, source)
    version = _parse_id(appid)
    if frequency_param is not None:
        kind, empty = "frequency", exports.EMPTY_FREQUENCY
        if version is None:
            docs = None
        else:
            docs = publish.frequency_documents(family_extract(t, version))
    elif lag is not None:
        kind, empty = "lag", exports.EMPTY_LEAD_TIME
        if appname is None:
            docs = None
        else:
            docs = publish.lead_time_documents(t, appname)
    else:
        kind, empty = "scorecard", exports.EMPTY_SCORECARD
        if version is None:
            docs = None
        else:
            report = scorecard.compliance_scorecard(only_scope_of(t, version), few=True)
            docs = exports.scorecard_record_export(report, environment_names(t))
    if docs is None:
        return spark.createDataFrame([(kind, empty)], "report string, document string")
    return docs.agg(F.coalesce(F.first("document"), F.lit(empty)).alias("document")).select(
        F.lit(kind).alias("report"), "document")
