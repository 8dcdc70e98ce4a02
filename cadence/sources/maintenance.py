"""Copying the relations into typed tables, and upserting batches into them."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import new_table_path, write_table
from cadence.sources.schemas import TABLE_NAMES
from cadence.sources.tables import load_tables

# Java exception names that mark a source error worth retrying.
TRANSIENT_ERRORS = ("SQLTransientException", "SQLTransientConnectionException", "SQLRecoverableException",
                    "SocketTimeoutException", "ConnectException", "EOFException", "Connection reset")


def is_transient(error: Exception) -> bool:
    text = f"{type(error).__name__}: {error}"
    return any(marker in text for marker in TRANSIENT_ERRORS)


def with_retries(action: Callable[[int], int], attempts: int = 3, pause: float = 0.2) -> int:
    """Run ``action(attempt)``, retrying transient source errors up to ``attempts`` times."""
    for attempt in range(1, attempts + 1):
        try:
            return action(attempt)
        except Exception as error:
            if attempt == attempts or not is_transient(error):
                raise
            time.sleep(pause * attempt)
    raise AssertionError("unreachable")


def ingest_delivery_tables(spark: SparkSession, source: str, destination: str | None = None, *,
                           schema_prefix: str = "", slices: int = 16, table_names: dict[str, str] | None = None,
                           properties: dict[str, str] | None = None, attempts: int = 3) -> DataFrame:
    """Copy the eight relations into typed Parquet tables; ``(table_name, rows)`` per relation.

    Each relation is read with its declared schema (JDBC sources in parallel
    slices of their key), written unchanged, and counted from the written
    files. A missing relation fails the job; transient source errors are
    retried, each attempt writing to its own folder.
    """
    root = destination or new_table_path(spark, "delivery")
    counts = []
    for name in TABLE_NAMES:
        def copy(attempt: int, name: str = name) -> int:
            tables = load_tables(spark, source, schema_prefix=schema_prefix, slices=slices, table_names=table_names,
                                 properties=properties)
            written = write_table(getattr(tables, name), os.path.join(root, name, f"attempt-{attempt}"))
            return written.count()
        counts.append((name, with_retries(copy, attempts)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``: batch rows replace target rows with the same key.

    Target rows whose key is absent from the batch are kept, the rest come
    from the batch. Applying the same batch again gives the same rows, since
    the result already holds every batch row. Repeated batch rows count once; two different rows of
    one key fail the job. The anti join shuffles only the batch's keys against the target.
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    values = F.struct(*[c for c in target.columns if c not in keys])
    rows = (batch.select(*target.columns).distinct().groupBy(*keys)
            .agg(F.any_value(values).alias("row"), F.count(F.lit(1)).alias("n")))
    message = F.concat(F.lit("the batch holds different rows for key "), F.to_json(F.struct(*keys)))
    single = rows.where(F.when(F.col("n") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return kept.unionByName(single.select(*keys, "row.*"))
