"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the reports rely on. Times are read and written as UTC, and
# adaptive execution re-plans joins and partition counts from runtime sizes.
# A compressed megabyte of ids and times can take 40 MB in a hash table or a sort, so that partitions are kept small:
# a task's memory then doesn't grow with the tables, nor with one version's share of all deployments.
REPORT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
}

OUTPUT_DIR_CONF = "cadence.output.dir"


def build_session(master: str | None = None, app_name: str = "cadence", **conf: str) -> SparkSession:
    """Create or reuse a session with the report settings.

    ``master`` is only needed outside ``spark-submit``; extra keyword settings
    use underscores for dots (``spark_sql_shuffle_partitions="8"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in REPORT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, for checkpoints and job tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). When none
    is configured and Spark runs in local mode, a private temporary folder is
    created for this session; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="cadence-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"file"`` or ``"folder"`` if ``path`` exists, else None, on whichever file system it names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(location):
        return None
    return "file" if system.getFileStatus(location).isFile() else "folder"


def output_root(spark: SparkSession) -> str:
    """Where job tables go: ``cadence.output.dir`` if set, else the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(shared_dir(spark), "tables")


def new_table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run's copy of table ``name``.

    Every run writes to its own folder, so a job never overwrites or deletes
    data it did not create.
    """
    base = root or output_root(spark)
    return os.path.join(base, name, f"run-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    Reading the table back cuts the lineage: later steps and retries start
    from the files instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
