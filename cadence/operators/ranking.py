"""Numbering rows, and reading the previous row, within groups when one group may hold a large share of rows.

A ``row_number().over(Window.partitionBy(group))`` sends every row of a group to one task. Here
the rows are range-partitioned on (group, order) and checkpointed once to the shared folder, so a hot
group spreads over several partitions; each partition numbers its own rows and adds the count of
the group's rows in earlier partitions. Equal sort keys always share a range partition, so ties
are ranked correctly. Previous-row values work the same way, with the last row of each group and
partition carried to the next partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import new_table_path, shared_dir, write_table

_PART = "_range_part"
_LOCAL = "_local_rank"
_OFFSET = "_rank_offset"


def _ranker(method: str) -> Column:
    if method == "row_number":
        return F.row_number()
    if method == "rank":
        return F.rank()
    raise ValueError(f"unknown ranking method {method!r}")


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str,
                method: str = "row_number", kind: str = "int") -> DataFrame:
    """Add column ``name``: 1, 2, ... within each ``group`` by ``order``.

    ``method`` is ``row_number`` (no ties) or ``rank`` (ties share the lowest
    rank and the next rank skips). Group columns must not be null; without any,
    all rows are one group. ``kind`` is the column's integer type.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(g) for g in group]
    parted = df.repartitionByRange(*keys, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    window = Window.partitionBy(*group, _PART).orderBy(*order)
    local = parted.withColumn(_LOCAL, _ranker(method).over(window))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy(*group, _PART).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn(_OFFSET, F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    joined = local.join(offsets, [*group, _PART], "inner")
    return (joined.withColumn(name, (F.col(_LOCAL) + F.col(_OFFSET)).cast(kind))
            .drop(_PART, _LOCAL, _OFFSET))


def previous_within(df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str],
                    prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: its value in the row before, within ``group``.

    ``order`` names columns, ascending, that order each group totally (the first row of a group gets
    nulls). Group columns must not be null.

    Each range partition takes its values from its own earlier rows; the first
    row of a group in a partition takes the last row of that group in the
    nearest earlier partition holding it. Those last rows are one per group and
    partition, so carrying them across is a small aggregate, not a shuffle of
    the group.
    """
    shared_dir(df.sparkSession)
    parted = (df.repartitionByRange(*[F.col(c) for c in (*group, *order)])
              .withColumn(_PART, F.spark_partition_id()).checkpoint())
    window = Window.partitionBy(*group, _PART).orderBy(*order)
    local = parted.select("*", F.row_number().over(window).alias(_LOCAL),
                          *[F.lag(c).over(window).alias(prefix + c) for c in columns])
    tails = (parted.groupBy(*group, _PART)
             .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_tail")))
    carried = tails.select(*group, _PART,
                           F.lag("_tail").over(Window.partitionBy(*group).orderBy(_PART)).alias("_carry"))
    joined = local.join(carried, [*group, _PART], "inner")
    return joined.select(
        *df.columns,
        *[F.when(F.col(_LOCAL) == 1, F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in columns])


def running_within(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of ``group`` up to and including this one.

    ``order`` names columns, ascending, that order each group totally. Neither ``value`` nor the group may be null. Each
    range partition sums its own rows and adds the group's total of earlier partitions.
    """
    shared_dir(df.sparkSession)
    parted = (df.repartitionByRange(*[F.col(c) for c in (*group, *order)])
              .withColumn(_PART, F.spark_partition_id()).checkpoint())
    sofar = Window.partitionBy(*group, _PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy(*group, _PART).agg(F.sum(value).alias("_n"))
               .select(*group, _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET)))
    local = parted.withColumn(_LOCAL, F.sum(value).over(sofar))
    return local.join(offsets, [*group, _PART]).select(*df.columns, (F.col(_LOCAL) + F.col(_OFFSET)).alias(name))


def covered_within(df: DataFrame, group: Sequence[str], at: str, change: str, member: str) -> DataFrame:
    """The stretches of each ``group`` in which the sum of ``change`` so far is above 0, one row per stretch.

    ``(*group, start, end, members, peak)``: the values of ``at`` where the sum leaves 0 and is back there (null if it
    never is), the distinct values of ``member`` in between, and the largest sum. Changes with equal ``at`` count as
    one, and those of one ``member`` that cancel each other as none; the sum is never below 0. Only ``member`` may be
    null, and isn't counted then.

    The rows are dealt out by range once, which also brings the changes that cancel each other together. Each range partition sums its own and adds the group's total of earlier partitions;
    rows before a partition's first start belong to the last start of the partitions before.
    """
    spark = df.sparkSession
    shared_dir(spark)
    dealt = (df.repartitionByRange(*[F.col(c) for c in (*group, at)]).groupBy(*group, at, member)
             .agg(F.sum(change).alias(change)).where(F.col(change) != 0))
    parted = dealt.withColumn(_PART, F.spark_partition_id()).checkpoint()
    sofar = Window.partitionBy(*group, _PART).orderBy(at)  # up to and with all rows of equal ``at``
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy(*group, _PART).agg(F.sum(change).alias("_n"))
               .select(*group, _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET)))
    summed = (parted.select("*", F.sum(change).over(sofar).alias(_LOCAL),
                            F.sum(change).over(Window.partitionBy(*group, _PART, at)).alias("_step"))
              .join(offsets, [*group, _PART]).withColumn("_sum", F.col(_LOCAL) + F.col(_OFFSET)))
    starts = F.when((F.col("_sum") > 0) & (F.col("_sum") == F.col("_step")), F.col(at))
    placed = summed.select(*group, _PART, at, member, "_sum", F.max(starts).over(sofar).alias("_start"))
    pieces = write_table(placed.groupBy(*group, _PART, "_start", member).agg(
        F.max(F.when(F.col("_sum") == 0, F.col(at))).alias("_end"), F.max("_sum").alias("_peak")),
        new_table_path(spark, "covered_pieces"))
    carried = (pieces.groupBy(*group, _PART).agg(F.max("_start").alias("_last"))
               .select(*group, _PART, F.max("_last").over(before).alias("_carry")))
    return (pieces.join(carried, [*group, _PART]).groupBy(*group, F.coalesce("_start", "_carry").alias("start"))
            .agg(F.max("_end").alias("end"), F.count_distinct(member).alias("members"), F.max("_peak").alias("peak")))


def runs_within(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                columns: Sequence[str]) -> DataFrame:
    """The runs of rows with equal ``value`` that follow each other within ``group``, one row per run.

    A run has the columns of its first row, its number of ``rows`` and, as ``next_<c>`` for each of
    ``columns``, the value of ``c`` in the first row of the group's next run (null for the last). ``order`` names
    columns, ascending, that order each group totally. Neither ``value`` nor the group may be null.

    A run may reach over any number of range partitions. Each partition marks where runs start, which takes only the
    last value of the partitions before; a run then ends where the next one starts, in its own partition or in
    the nearest later one that starts any.
    """
    shared_dir(df.sparkSession)
    parted = (df.repartitionByRange(*[F.col(c) for c in (*group, *order)])
              .withColumn(_PART, F.spark_partition_id()).checkpoint())
    window = Window.partitionBy(*group, _PART).orderBy(*order)
    across = Window.partitionBy(*group).orderBy(_PART)
    parts = parted.groupBy(*group, _PART).agg(
        F.max_by(value, F.struct(*order)).alias("_tail"), F.count(F.lit(1)).alias("_n"))
    carried = parts.select(
        *group, _PART, F.lag("_tail").over(across).alias("_carry"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"))
    local = parted.select("*", F.row_number().over(window).alias(_LOCAL), F.lag(value).over(window).alias("_before"))
    placed = local.join(carried, [*group, _PART], "inner")
    before = F.when(F.col(_LOCAL) == 1, F.col("_carry")).otherwise(F.col("_before"))
    starts = (placed.where(before.isNull() | (F.col(value) != before))
              .withColumn("_place", F.col(_LOCAL) + F.col(_OFFSET)))
    mark = F.struct("_place", *columns)
    heads = starts.groupBy(*group, _PART).agg(F.min_by(mark, F.struct(*order)).alias("_head"))
    later = heads.select(*group, _PART, F.lead("_head").over(across).alias("_later"))
    ended = starts.withColumn("_next", F.lead(mark).over(window)).join(later, [*group, _PART], "inner")
    following = F.coalesce("_next", "_later")
    return ended.select(
        *df.columns, (F.coalesce(following["_place"], F.col("_total") + 1) - F.col("_place")).alias("rows"),
        *[following[c].alias(f"next_{c}") for c in columns])


def quantiles_within(df: DataFrame, group: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """``group``, its number of ``rows`` and exact quantiles of ``value``, one row per group.

    For each name in ``percents``, the smallest value that at least so many percent of the group's values do not
    exceed. Null values are left out. Group columns must not be null. Values are ranked in range partitions, so a
    group of any size is never gathered. They are stored first, as counting, dealing out and ranking each read them.
    """
    valued = write_table(df.where(F.col(value).isNotNull()).select(*group, value),
                         new_table_path(df.sparkSession, "ranked_values"))
    sizes = valued.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    ranked = rank_within(valued, group, [F.col(value)], "_place", kind="bigint").join(sizes, list(group))
    wanted = {name: F.ceil(F.col("rows") * F.lit(p) / F.lit(100)) for name, p in percents.items()}
    picked = ranked.where(F.col("_place").isin(*wanted.values()))
    return picked.groupBy(*group).agg(F.any_value("rows").alias("rows"), *[
        F.max(F.when(F.col("_place") == place, F.col(value))).alias(name) for name, place in wanted.items()])
