"""Publishing the documents of all three reports in one run.

Every scope stands alone: a component that reports different values for one metric holds back the scorecards
of the scopes that it is in, and nothing else. What was held back, and why, is part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import frequency, lead_time, scorecard
from cadence.plans import exports
from cadence.session import write_table
from cadence.sources.tables import DeliveryTables

PUBLISHED, FAILED = "published", "failed"
SHARDS = 16


def frequency_documents(monthly: DataFrame) -> DataFrame:
    """``(scope, document)``: the chart of each family in a monthly extract."""
    return exports.frequency_series_export(*frequency.frequency_series(monthly))


def lead_time_documents(t: DeliveryTables, appname: str | None = None) -> DataFrame:
    """``(scope, document)``: the lead-time chart of every scope, or of the one named ``appname``."""
    versions, axes = lead_time.lead_time_rows(t, appname)
    return exports.lead_time_series_export(versions, axes, lead_time.pair_rows(t, appname).select("scope").distinct())


def scope_conflicts(rows: DataFrame) -> DataFrame:
    """``(scope, conflicts)`` of the scorecard scopes that hold a conflict, as ``<component id>:<metric>``."""
    found = rows.select("scope", "compid", F.explode("conflict").alias("metric"))
    entry = F.concat_ws(":", F.col("compid").cast("string"), "metric")
    return found.groupBy("scope").agg(F.array_sort(F.collect_set(entry)).alias("conflicts"))


def report_documents(t: DeliveryTables, monthly: DataFrame, environment_names: list[str]) -> DataFrame:
    """``(report, scope, state, document, conflicts)``: one row per report and scope.

    ``report`` is ``frequency``, ``lag`` or ``scorecard``. A scorecard scope with conflicts is ``failed``: it has no
    document and lists them. Every other row is ``published``.
    """
    none = F.array().cast("array<string>")

    def published(report: str, documents: DataFrame) -> DataFrame:
        return documents.select(F.lit(report).alias("report"), F.col("scope").cast("string").alias("scope"),
                                F.lit(PUBLISHED).alias("state"), "document", none.alias("conflicts"))

    rows = scorecard.scorecard_rows(t)
    held_back = scope_conflicts(rows)
    report = scorecard.report_rows(rows.join(held_back, "scope", "left_anti"), t, numbered=False)
    failed = held_back.select(F.lit("scorecard").alias("report"), "scope", F.lit(FAILED).alias("state"),
                              F.lit(None).cast("string").alias("document"), "conflicts")
    return (published("frequency", frequency_documents(monthly)).unionByName(published("lag", lead_time_documents(t)))
            .unionByName(published("scorecard", exports.scorecard_record_export(report, environment_names)))
            .unionByName(failed))


def _shard(scope: Column) -> Column:
    return F.crc32(scope.cast("binary")) % SHARDS


def write_report_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write report documents so that a report and a scope lead to one small folder; return the written table."""
    written = write_table(documents.withColumn("shard", _shard(F.col("scope"))).repartition("report", "shard"), path,
                          partition_by=["report", "shard"], compression="zstd")  # documents repeat their keys
    return written.select(*documents.columns)


def find_document(spark: SparkSession, path: str, report: str, scope: str) -> DataFrame:
    """The published row of one report and scope; only its folder is read."""
    return (spark.read.parquet(path).where((F.col("report") == report) & (F.col("shard") == _shard(F.lit(scope)))
                                           & (F.col("scope") == scope)).drop("shard"))
