"""Keeping report tables current while deployments arrive as a stream.

Deployments are read with Structured Streaming from a folder of Parquet
files; versions and environments are static tables joined to each micro-batch.
Progress and operator state live in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows.

Results that change over time (counts, latest rows) are written by
``foreachBatch`` as an append-only log of row versions tagged with the
micro-batch id. A replayed micro-batch writes the same rows again, so readers
that take, per key, the newest version are unaffected: the sink is idempotent
without deleting anything. For large state, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.expressions import family_of, month_start
from cadence.session import new_table_path, path_kind, shared_dir
from cadence.sources.schemas import schema_of


def deployment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream deployment rows from ``path``: a folder of Parquet files, or one file."""
    reader = spark.readStream.schema(schema_of("deployment"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_kind(spark, path) == "file":
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _append_versions(output: str):
    """A ``foreachBatch`` function appending each micro-batch's rows under ``batch_id``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)
    return write


LOG_SCHEMAS = {
    "counts": "scope bigint, application string, environment string, month date, frequency bigint, batch_id bigint",
    "latest": "appid bigint, envid bigint, deploymentid bigint, startts timestamp_ntz, batch_id bigint",
}


def read_log(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Rows appended to a version log so far; none yet when nothing has been written."""
    if path_kind(spark, output) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)


def read_latest_versions(spark: SparkSession, output: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current rows of the counts log: per key, the newest batch's row."""
    log = read_log(spark, output, LOG_SCHEMAS["counts"])
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *[c for c in columns if c not in keys])).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in columns if c not in keys])


def _locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    shared_dir(spark)
    base = new_table_path(spark, name)
    return output or os.path.join(base, "table"), checkpoint or os.path.join(base, "checkpoint")


def start_monthly_counts(spark: SparkSession, deployments: DataFrame, application: DataFrame,
                         environment: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running monthly counts per family, version, environment and month.

    Repeated deployment rows count once (streaming de-duplication on the
    deployment id, which identifies a row). There is no watermark: a row that
    arrives months late still counts in its own month.
    """
    versions = application.distinct().select(
        F.col("id").alias("app_key"), F.col("name").alias("application"),
        family_of(F.col("id"), F.col("parentid")).alias("scope"))
    envs = environment.select(F.col("id").alias("env_key"), F.col("name").alias("environment"))
    rows = (deployments.dropDuplicates(["deploymentid"])
            .join(versions, F.col("appid") == F.col("app_key"))
            .join(envs, F.col("envid") == F.col("env_key"))
            .select("scope", "application", "environment", month_start(F.col("startts")).alias("month"))
            .where(F.col("scope").isNotNull() & F.col("application").isNotNull()
                   & F.col("environment").isNotNull() & F.col("month").isNotNull()))
    counts = rows.groupBy("scope", "application", "environment", "month").agg(F.count(F.lit(1)).alias("frequency"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_versions(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_latest_deployment(deployments: DataFrame, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Per version and environment id, the deployment with the highest positive id.

    The state keeps one ``max`` per pair; a late row with a lower id never
    replaces the stored one.
    """
    valid = deployments.where((F.col("deploymentid") > 0) & F.col("appid").isNotNull())
    best = valid.groupBy("appid", "envid").agg(F.max(F.struct("deploymentid", "startts")).alias("pick"))
    rows = best.select("appid", "envid", F.col("pick.deploymentid").alias("deploymentid"),
                       F.col("pick.startts").alias("startts"))
    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_versions(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_environment_presence(deployments: DataFrame, application: DataFrame, environment: DataFrame,
                               output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each newly seen ``(appid, environment)`` pair to a Parquet folder.

    De-duplication state remembers every pair emitted, and the file sink
    commits each micro-batch exactly once, so a restart repeats no pair.
    """
    versions = application.select(F.col("id").alias("app_key")).distinct()
    envs = environment.where(F.col("name").isNotNull()).select(
        F.col("id").alias("env_key"), F.col("name").alias("environment"))
    pairs = (deployments.join(versions, F.col("appid") == F.col("app_key"))
             .join(envs, F.col("envid") == F.col("env_key"))
             .select("appid", "environment")
             .dropDuplicates(["appid", "environment"]))
    writer = (pairs.writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_monthly_counts(spark: SparkSession, deployments_path: str, application: DataFrame,
                       environment: DataFrame, output: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Process every deployment available now and return the current counts."""
    output, checkpoint = _locations(spark, "deployment_frequency_stream", output, checkpoint)
    query = start_monthly_counts(spark, deployment_stream(spark, deployments_path), application, environment,
                                 output, checkpoint)
    query.awaitTermination()
    return read_latest_versions(spark, output, ["scope", "application", "environment", "month"],
                                ["scope", "application", "environment", "month", "frequency"])


def read_latest_deployments(spark: SparkSession, output: str) -> DataFrame:
    """Current latest deployment per ``(appid, envid)`` from the stream's log."""
    log = read_log(spark, output, LOG_SCHEMAS["latest"])
    best = log.groupBy("appid", "envid").agg(F.max(F.struct("deploymentid", "startts")).alias("pick"))
    return best.select("appid", "envid", F.col("pick.deploymentid").alias("deploymentid"),
                       F.col("pick.startts").alias("startts"))


def run_latest_deployment(spark: SparkSession, deployments_path: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Process every deployment available now and return the latest row per pair."""
    output, checkpoint = _locations(spark, "latest_deployment_stream", output, checkpoint)
    start_latest_deployment(deployment_stream(spark, deployments_path), output, checkpoint).awaitTermination()
    return read_latest_deployments(spark, output)


def run_environment_presence(spark: SparkSession, deployments_path: str, application: DataFrame,
                             environment: DataFrame, output: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Process every deployment available now and return all pairs emitted so far."""
    output, checkpoint = _locations(spark, "environment_presence_stream", output, checkpoint)
    start_environment_presence(deployment_stream(spark, deployments_path), application, environment,
                               output, checkpoint).awaitTermination()
    return read_log(spark, output, "appid bigint, environment string")

