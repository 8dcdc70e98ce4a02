"""Loading the delivery relations from a Parquet folder or a JDBC database."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import path_kind
from cadence.sources.schemas import SLICE_COLUMN, TABLE_DDL, TABLE_NAMES, schema_of


class DeliveryTables:
    """The eight input relations, each a lazy DataFrame with its declared schema.

    A relation is opened when it is first asked for, so a source only needs those
    that a report reads. Rows are kept exactly as stored: repeats, nulls and dangling keys included.
    """

    def __init__(self, load: Callable[[str], DataFrame] | None = None, **tables: DataFrame) -> None:
        self._load = load
        self._held = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES or (name not in self._held and self._load is None):
            raise AttributeError(name)
        if name not in self._held:
            self._held[name] = self._load(name)
        return self._held[name]

    @property
    def spark(self) -> SparkSession:
        return self.application.sparkSession

    def with_tables(self, **tables: DataFrame) -> DeliveryTables:
        """A copy with some relations replaced."""
        return DeliveryTables(self._load, **{**self._held, **tables})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df``, dealt out by their values before any are compared.

    A plain ``distinct`` first gathers the different rows of each scan task, whose memory then grows with the row
    groups of the file. Rows that hardly repeat are shuffled either way.
    """
    return df.repartition(*df.columns).distinct()


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of relation ``name``, cast to their types."""
    schema = schema_of(name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def relation_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a source folder keeps a relation: ``<name>.parquet``, or else ``<name>``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path if path_kind(spark, path) else path.removesuffix(".parquet")


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a relation (a file or a folder of part files) with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(relation_path(spark, folder, name))


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Whether a source folder holds relation ``name``; databases are expected to."""
    return source.startswith("jdbc:") or path_kind(spark, relation_path(spark, source, name)) is not None


def jdbc_slices(spark: SparkSession, url: str, table: str, column: str, slices: int,
                properties: dict[str, str]) -> dict[str, str]:
    """Options that split a JDBC read into ``slices`` ranges of ``column``.

    The bounds come from one ``min``/``max`` query; rows outside them still
    land in the first or last slice, so no row is lost if the table grows.
    """
    bounds = (spark.read.format("jdbc")
              .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **properties)
              .load().first())
    if bounds is None or bounds[0] is None or bounds[1] is None or bounds[0] == bounds[1]:
        return {}
    return {"partitionColumn": column, "lowerBound": str(bounds[0]), "upperBound": str(bounds[1]),
            "numPartitions": str(slices)}


def jdbc_options(url: str, name: str, schema_prefix: str = "", table_names: dict[str, str] | None = None,
                 properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options that read relation ``name`` over JDBC.

    ``table_names`` gives the database's own name of a relation where it is not ``schema_prefix`` plus
    ours. Column types are forced with ``customSchema`` so the result does not depend on the
    database's type mapping.
    """
    table = (table_names or {}).get(name, f"{schema_prefix}{name}")
    return {"url": url, "dbtable": table, "customSchema": TABLE_DDL[name], **(properties or {})}


def load_tables(spark: SparkSession, source: str, *, schema_prefix: str = "", slices: int = 16,
                table_names: dict[str, str] | None = None,
                properties: dict[str, str] | None = None) -> DeliveryTables:
    """The eight relations of ``source``, each opened on first use.

    ``source`` is either a folder holding one Parquet file (or folder) per relation, or a ``jdbc:``
    URL; for a database, ``schema_prefix`` (such as ``"dm.dm_"``) is put before each relation name
    that ``table_names`` does not map, ``properties`` carries the driver, user and password, and
    large relations are read in ``slices``.
    """
    def load(name: str) -> DataFrame:
        if not source.startswith("jdbc:"):
            return read_parquet_table(spark, source, name)
        options = jdbc_options(source, name, schema_prefix, table_names, properties)
        if name in SLICE_COLUMN and slices > 1:
            options |= jdbc_slices(spark, source, options["dbtable"], SLICE_COLUMN[name], slices, properties or {})
        return conform(spark.read.format("jdbc").options(**options).load(), name)

    return DeliveryTables(load)
