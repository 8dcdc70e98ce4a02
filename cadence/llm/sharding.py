"""Splitting a table into shards of nearly equal bytes by histogram sort.

Each round counts, exactly and over all rows, the bytes below a set of candidate
key boundaries; the candidates around each wanted boundary move closer until one
is within tolerance. The rows then move once, each to its final part. Only one
total per candidate ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import fresh, without

CANDIDATES_PER_ROUND = 2048


@dataclass(frozen=True)
class Boundaries:
    """Keys that cut a table into parts; ``rows_below[i]`` rows have a key under ``keys[i]``."""

    keys: list[int]
    rows_below: list[int]


def part_of(key: Column, boundaries: list[int]) -> Column:
    """How many of the sorted ``boundaries`` are at or below ``key``, by binary search."""
    if not boundaries:
        return F.lit(0)
    keys = F.lit(boundaries).cast("array<bigint>")
    steps = F.lit([1 << b for b in reversed(range(len(boundaries).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(keys, at + step - 1) <= key, at + step)
                       .otherwise(at))


def find_boundaries(df: DataFrame, key: Column, size: Column, parts: int, tolerance: float = 0.01) -> Boundaries:
    """Boundaries of ``parts`` parts whose ``size`` totals are equal to within ``tolerance`` of a part.

    ``key`` is a bigint without nulls. Where one key alone outweighs the tolerance, its
    nearer edge is taken: rows of equal keys are never separated.
    """
    rows = df.select(key.cast("bigint").alias("key"), size.cast("bigint").alias("size"))
    low, high, total = rows.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if low is None or parts < 2:
        return Boundaries([], [])
    wanted = [total * i / parts for i in range(1, parts)]
    ranges = [(low, high + 1)] * len(wanted)
    found: dict[int, tuple[int, int]] = {}
    while len(found) < len(wanted):
        open_ = [i for i in range(len(wanted)) if i not in found]
        each = max(1, CANDIDATES_PER_ROUND // len(open_))
        probes = sorted({ranges[i][0] + (ranges[i][1] - ranges[i][0]) * j // (each + 1)
                         for i in open_ for j in range(1, each + 1)} | {e for i in open_ for e in ranges[i]})
        probes = [p for p in probes if p < 1 << 63]
        counted = {r.part: r for r in rows.groupBy(part_of(F.col("key"), probes).alias("part"))
                   .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()}
        below, seen, n = [], 0, 0
        for part in range(len(probes)):
            if part in counted:
                seen, n = seen + counted[part].size, n + counted[part].rows
            below.append((probes[part], seen, n))
        for i in open_:
            inside = [b for b in below if ranges[i][0] <= b[0] <= ranges[i][1]]
            best = min(inside, key=lambda b: abs(b[1] - wanted[i]))
            under = max((b[0] for b in inside if b[1] <= wanted[i]), default=ranges[i][0])
            over = min((b[0] for b in inside if b[1] > wanted[i]), default=ranges[i][1])
            if abs(best[1] - wanted[i]) <= tolerance * total / parts or over - under <= 1:
                found[i] = (best[0], best[2])
            ranges[i] = (under, over)
    cuts = sorted(found.values())
    return Boundaries([k for k, _ in cuts], [n for _, n in cuts])


def shard(df: DataFrame, key: Column, size: Column, shards: int, rows_per_task: int = 200_000,
          tolerance: float = 0.01) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard, in key order).

    Shards are ranges of ``key`` with nearly equal ``size`` totals. A shard is itself cut into
    parts of about ``rows_per_task`` rows, each numbered by its own task, so no shard is gathered
    in one place. ``df`` is read several times: pass a stored table. Null keys count as 0, null
    sizes as nothing; columns called ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    key, size = F.coalesce(key.cast("bigint"), F.lit(0)), F.coalesce(size.cast("bigint"), F.lit(0))
    pieces = max(1, -(-df.count() // (shards * rows_per_task)))
    cuts = find_boundaries(df, key, size, shards * pieces, tolerance / pieces)
    starts = [0, *cuts.rows_below]
    firsts = [starts[min(p - p % pieces, len(starts) - 1)] for p in range(len(starts))]
    offsets = F.lit([a - b for a, b in zip(starts, firsts, strict=True)]).cast("array<bigint>")
    part, sort = fresh(df, "_part"), fresh(df, "_sort")
    dealt = df.select(*without(df, ["shard", "slot"]), part_of(key, cuts.keys).alias(part), key.alias(sort))
    place = F.row_number().over(Window.partitionBy(part).orderBy(sort)) - 1
    return (dealt.withColumn("slot", F.get(offsets, F.col(part)) + place)
            .withColumn("shard", F.floor(F.col(part) / pieces).cast("int")).drop(part, sort))
