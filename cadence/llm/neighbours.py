"""Nearest vectors by multiprobe p-stable hashing.

Random projections, cut into cells of equal width, give each vector a bucket in several
tables. A query visits its own bucket and then the neighbouring ones in the order in which they are
likely to hold near vectors. Every bucket is searched by exact distance, and the
tables' findings are merged. Queries that find too few this way are compared with all vectors. Cell width and number of buckets to visit come from a bounded sample, in which
the true neighbours are known.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import stored

TABLES = 4
PROJECTIONS = 4
ROWS_PER_SLICE = 5_000
# Every way to step to an adjacent cell, or not, in each projection.
_STEPS = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))


@dataclass
class Hashing:
    """Projections (tables x dimensions x projections), offsets in cells, cell width, buckets to visit."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    probes: int = len(_STEPS)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie, in cells: (tables, vectors, projections)."""
        return np.einsum("nd,tdk->tnk", vectors, self.directions) / self.width + self.offsets[:, None]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table: (vectors, tables)."""
        return _code(np.floor(self.places(vectors)), np.arange(len(self.offsets))[:, None]).T

    def visits(self, vectors: np.ndarray) -> np.ndarray:
        """The likeliest buckets of each vector in each table: (vectors, tables * probes)."""
        places = self.places(vectors)
        order = np.argsort(_costs(places), axis=2, kind="stable")[:, :, :self.probes]
        cells = np.floor(places)[:, :, None] + _STEPS[order]
        codes = _code(cells, np.arange(len(self.offsets))[:, None, None])
        return codes.transpose(1, 0, 2).reshape(len(vectors), -1)


def _code(cells: np.ndarray, table: np.ndarray) -> np.ndarray:
    """One number for a table and a cell."""
    total = np.broadcast_to(table, cells.shape[:-1]).astype(np.int64)
    for k in range(cells.shape[-1]):
        total = total * 1_000_003 + cells[..., k].astype(np.int64)
    return total


def _costs(places: np.ndarray) -> np.ndarray:
    """Squared distance from each place to each adjacent cell; near vectors lie in the closest ones."""
    inside = places - np.floor(places)
    sides = np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2], -1)
    return sum(sides[..., k, :][..., _STEPS[:, k] + 1] for k in range(PROJECTIONS))


def _calibrated(sample: np.ndarray, neighbours: int, recall: float, seed: int = 7) -> Hashing:
    """The width and probes that reach ``recall`` in the sample while visiting the fewest vectors."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(TABLES, sample.shape[1], PROJECTIONS))
    shares = rng.uniform(size=(TABLES, PROJECTIONS))
    queries = sample[:200]
    distance = ((queries ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * queries @ sample.T)
    distance[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    near = np.argsort(distance, 1)[:, :min(neighbours, len(sample) - 1)]
    typical = float(np.sqrt(max(np.median(np.take_along_axis(distance, near, 1)), 1e-12))) if near.size else 1.0
    best = (np.inf, Hashing(directions, shares, 8 * typical))
    for factor in (1.0, 1.5, 2.0, 3.0, 4.0, 8.0) if near.size else ():
        hashing = Hashing(directions, shares, factor * typical)
        at, own = hashing.places(sample), hashing.places(queries)
        ranks = np.argsort(np.argsort(_costs(own), axis=2, kind="stable"), axis=2)
        found = np.full(distance.shape, len(_STEPS))
        for t in range(TABLES):
            moved = np.floor(at[t])[None] - np.floor(own[t])[:, None]
            code = ((np.clip(moved, -1, 1) + 1) @ 3 ** np.arange(PROJECTIONS - 1, -1, -1)).astype(int)
            rank = np.where((np.abs(moved) <= 1).all(2), np.take_along_axis(ranks[t], code, 1), len(_STEPS))
            found = np.minimum(found, rank)
        needed = int(np.quantile(np.take_along_axis(found, near, 1), recall, method="higher")) + 1
        share = (found < needed).mean()
        if needed <= len(_STEPS) and share < best[0]:
            best = (share, Hashing(directions, shares, factor * typical, needed))
    return best[1]


def _usable(vector: str) -> F.Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def fit(vectors: DataFrame, neighbours: int = 10, recall: float = 0.97, sample_rows: int = 4_000) -> Hashing | None:
    """Choose the hashing from at most ``sample_rows`` distinct vectors (column ``vector``); None without vectors.

    Copies are left out: their distance of zero says nothing about how far apart other neighbours lie.
    """
    drawn = vectors.select("vector", F.xxhash64("vector").alias("draw"))
    chosen = drawn.select("draw").distinct().orderBy("draw").limit(sample_rows)
    rows = (drawn.join(F.broadcast(chosen), "draw").groupBy("draw").agg(F.any_value("vector").alias("vector"))
            .orderBy("draw").select("vector").toArrow()["vector"].to_pylist())
    return _calibrated(np.array(rows, float), neighbours, recall) if rows else None


def _nearest(neighbours: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(rows) and len(queries):
            ids, held = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
            for query, vector, within in zip(queries["id"], queries["vector"], queries["within"], strict=True):
                distance = np.sqrt(((held - vector.astype(float)) ** 2).sum(1))
                distance[(ids == query) | (distance > within)] = np.inf
                limit = np.partition(distance, neighbours - 1)[neighbours - 1] if len(ids) > neighbours else np.inf
                at = np.flatnonzero((distance <= limit) & (distance < np.inf))
                at = at[np.lexsort((ids[at], distance[at]))][:neighbours]
                for part, values in zip(found, (np.full(len(at), query), ids[at], distance[at]), strict=True):
                    part.append(values)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, found), strict=True)))
    return search


def _found(filed: DataFrame, asking: DataFrame, neighbours: int) -> DataFrame:
    """The nearest rows of ``filed`` to each query in ``asking``, among those with its ``bucket`` and ``slice``.

    Rows further away than the query's distance ``within`` are left out.
    """
    return (filed.groupBy("bucket", "slice").cogroup(asking.groupBy("bucket", "slice"))
            .applyInPandas(_nearest(neighbours), "query_id bigint, id bigint, score double"))


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    merged = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "score")


def _searched_whole(held: DataFrame, asked: DataFrame, neighbours: int) -> DataFrame:
    """The nearest rows of ``held`` by comparing each query with every row, a block of both at a time."""
    slices, parts = (max(1, -(-df.count() // ROWS_PER_SLICE)) for df in (held, asked))

    def dealt(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    filed = (held.withColumn("slice", dealt(slices))
             .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    asking = (asked.withColumn("within", F.lit(float("inf"))).withColumn("bucket", dealt(parts))
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    return _ranked(_found(filed, asking, neighbours), neighbours)


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, recall: float = 0.97) -> DataFrame:
    """For each row of ``queries``, the nearest rows of ``vectors`` by Euclidean distance.

    Both have a bigint ``id`` and an array ``vector``; a query never finds its own id. Returns
    ``query_id``, ``rank`` (from 1), ``id`` and the exact distance ``score``; ties go to the smaller id. Null,
    zero and non-finite vectors, and those whose length is not the commonest, take no part. Copies of a row
    count once. Buckets with many vectors are cut into slices that each query visits, so none is left
    out and none overloads a task. A query that finds fewer than ``neighbours`` rows in its buckets searches all rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("bigint").alias("id"),
                         F.col("vector").cast("array<double>").alias("vector")).where(_usable("vector"))

    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    length = clean(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return empty
    held, asked = (clean(df).where(F.size("vector") == length["n"]) for df in (vectors, queries))
    hashing = fit(held, neighbours, recall)

    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series(list(hashing.buckets(np.stack(texts.to_numpy())))) if len(texts) else pd.Series([], dtype=object)

    def visits(texts: pd.Series) -> pd.Series:
        return pd.Series(list(hashing.visits(np.stack(texts.to_numpy())))) if len(texts) else pd.Series([], dtype=object)

    filed = held.withColumn("bucket", F.explode(F.pandas_udf(buckets, "array<bigint>")("vector")))
    sizes = (filed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_SLICE).cast("int").alias("slices")))
    filed = (filed.join(sizes, "bucket")
             .withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")).drop("slices"))
    asking = (asked.select("*", F.posexplode(F.pandas_udf(visits, "array<bigint>")("vector")).alias("visit", "bucket"))
              .join(sizes, "bucket").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .drop("slices"))
    # The likeliest bucket of each table comes first; the others only return what is nearer than the last row found there.
    likeliest = F.col("visit") % hashing.probes == 0
    first = stored(_ranked(_found(filed, asking.where(likeliest).withColumn("within", F.lit(float("inf"))), neighbours),
                           neighbours), "likeliest_nearest")
    within = first.where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"), F.col("score").alias("within"))
    later = (asking.where(~likeliest).join(within, "id", "left")
             .withColumn("within", F.coalesce("within", F.lit(float("inf")))))
    found = stored(_ranked(first.drop("rank").unionByName(_found(filed, later, neighbours)), neighbours), "nearest")
    full = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti"), "short_queries")
    if short.isEmpty():
        return found
    return (found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(*found.columns)
            .unionByName(_searched_whole(held, short, neighbours)))
