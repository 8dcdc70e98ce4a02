"""Small helpers the corpus operators share: reading tables, storing results, adding columns safely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cadence.session import new_table_path, write_table


def read(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``source``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    return write_table(df, new_table_path(df.sparkSession, name))


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(df: DataFrame, names: list[str]) -> list[Column]:
    """The columns of ``df`` but those called ``names``, which a result is about to replace."""
    replaced = {n.lower() for n in names}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in replaced]


def with_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct ``result`` as columns, in place of any so called."""
    held = fresh(df, "_result")
    kept = df.select(*without(df, names), result.alias(held))
    return kept.select(*[kept[f"`{c}`"] for c in kept.columns if c != held],
                       *[kept[held][n].alias(n) for n in names])
