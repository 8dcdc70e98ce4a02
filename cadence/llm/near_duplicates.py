"""Near-duplicate texts by Order MinHash, checked by banded alignment.

A text's sketch holds, for each of several hash functions, its two smallest occurrence-labelled
five-word shingles in the order in which they stand in the text. Texts that share
one such pair are likely to be edits of each other and form a group. One task links a whole group: only texts of
different classes that share one of their rarest shingles are aligned, so copies of one text are linked one by one, and
texts that merely share a passage are not compared. Larger groups are first split by further pairs; texts that this
parts get fresh sketches, until a further round links no more of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import components
from cadence.llm.shingles import aligned_similarity, mix, occurrences, shingles
from cadence.llm.tables import fresh, stored

SKETCHES = 12
MINIMA = 2
SIMILARITY = 0.8
FILTER_BITS = 1 << 26  # 8 MB at any corpus size
GROUP_TEXTS = 4_000  # what one task links at once
GROUP_SHINGLES = 4_000_000
LINKS_AT_ONCE = 20_000
_LABEL = np.uint64(0xD1B54A32D192ED03)
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def order_sketch(found: np.ndarray, turn: int = 0) -> list[int]:
    """For each hash function, one number for the smallest labelled shingles in text order.

    Each ``turn`` has hash functions of its own.
    """
    seeds = mix(_SEEDS + np.uint64(turn))
    labelled = mix(found + occurrences(found).astype(np.uint64) * _LABEL)
    taken = min(MINIMA, len(labelled))
    ranks = mix(labelled[None, :] ^ seeds[:, None])
    at = np.sort(np.argpartition(ranks, taken - 1, axis=1)[:, :taken], axis=1)
    total = seeds.copy()
    for k in range(taken):
        total = mix(total * np.uint64(3) + labelled[at[:, k]])
    return total.view(np.int64).tolist()


def _sketch(texts: pd.Series) -> pd.DataFrame:
    found = [shingles(t) for t in texts]
    return pd.DataFrame({"size": [len(x) for x in found], "sketch": [order_sketch(x) if len(x) else [] for x in found]})


def packed(texts: pd.Series) -> pd.Series:
    """Compressed texts, to be dealt out to groups: shingles take twice the room and more."""
    return pd.Series([zlib.compress(t.encode("utf-8", "replace"), 1) for t in texts], dtype=object)


def packed_shingles(text: bytes) -> np.ndarray:
    """The shingles of a packed text."""
    return shingles(zlib.decompress(text).decode())


def linked_texts(texts: list[np.ndarray], classes: list) -> list[tuple[int, int]]:
    """Pairs of similar texts (as shingles) that join all classes of a group which any similar pair joins.

    A text similar to another has 0.8 of its labelled shingles, so among the others and one more must be a common one.
    Each text is held against those that share one of so many of its rarest shingles, and of these only against
    texts of other classes with which it has enough shingles in common, in whatever order. Alignment decides.
    """
    _, label = np.unique(np.array(classes, object).astype(bytes), return_inverse=True)
    if len(texts) == 2:
        alike = label[0] != label[1] and aligned_similarity(*texts, SIMILARITY) >= SIMILARITY
        return [(0, 1)] if alike else []
    sizes, links = np.array([len(t) for t in texts]), []
    starts = np.cumsum(sizes) - sizes
    labelled = np.concatenate([mix(t + occurrences(t).astype(np.uint64) * _LABEL) for t in texts])
    _, number, count = np.unique(labelled, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(texts)), sizes)
    by_rarity = np.lexsort((number, count[number], owner))
    needed = np.minimum(sizes, sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64) + 1)
    kept = by_rarity[np.arange(len(owner)) - starts[owner] < needed[owner]]
    ends = np.cumsum(needed)
    rare = number[kept]
    order = np.argsort(rare, kind="stable")
    holders, first = owner[kept][order], np.searchsorted(rare[order], np.arange(len(count) + 1))
    for i in range(len(texts)):
        other = label != label[i]
        if not other.any():
            break
        near = np.zeros(len(texts), bool)
        for x in rare[ends[i] - needed[i]:ends[i]].tolist():
            near[holders[first[x]:first[x + 1]]] = True
        near[:i + 1] = False
        near = np.flatnonzero(near & other)
        if len(near) > 4:
            mine = np.zeros(len(count), bool)
            mine[number[starts[i]:starts[i] + sizes[i]]] = True
            shared = np.add.reduceat(mine[number], starts, dtype=np.int64)[near]
            near = near[shared >= SIMILARITY * (sizes[near] + sizes[i] - shared) - 1e-9]
        while len(near := near[label[near] != label[i]]):
            j, near = int(near[0]), near[1:]
            if aligned_similarity(texts[i], texts[j], SIMILARITY) >= SIMILARITY:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def _link_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within groups whose texts follow each other."""
    group, keys, classes, texts, found = None, [], [], [], []
    for batch in batches:
        for bucket, key, held, raw in zip(batch["bucket"], batch["key"], batch["class"], batch["packed"], strict=True):
            if bucket != group:
                found += [(keys[i], keys[j]) for i, j in linked_texts(texts, classes)] if len(keys) > 1 else []
                group, keys, classes, texts = bucket, [], [], []
                if len(found) >= LINKS_AT_ONCE:
                    yield pd.DataFrame(found, columns=["a", "b"])
                    found = []
            keys.append(key)
            classes.append(held.hex())
            texts.append(packed_shingles(raw))
    found += [(keys[i], keys[j]) for i, j in linked_texts(texts, classes)] if len(keys) > 1 else []
    if found:
        yield pd.DataFrame(found, columns=["a", "b"])


def _likely_in(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``row`` may be in ``rows``; none that is gets lost.

    A bitmap of fixed size, marked at the hash of each wanted row, goes to the texts, so that most others are
    dropped where they are read. With far more rows than bits it lets everything pass, and the exact join decides.
    """
    def place(df: DataFrame) -> DataFrame:
        return df.withColumn("place", F.pmod("row", F.lit(FILTER_BITS)) + 1)

    marks = (place(rows).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks")))
    placed = place(texts).withColumn("part", F.bitmap_bucket_number("place"))
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.expr("substring(marks, cast(bitmap_bit_position(place) div 8 as int) + 1, 1)")), 16, 10)
    return (placed.join(F.broadcast(marks), "part")
            .where(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1).select(*texts.columns))


def _groups(sketches: DataFrame) -> DataFrame:
    """``bucket``, ``slot`` and the given columns of texts that share a sketch; groups of the same texts count once."""
    spread = sketches.select("*", F.posexplode("sketch").alias("slot", "value")).drop("sketch")
    spread = spread.withColumn("bucket", F.xxhash64("slot", "value")).drop("value")
    shared = spread.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("y"))
    kept = shared.where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket")
    return stored(spread.join(kept, "bucket"), "sketch_groups")


def _split(members: DataFrame, sketches: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``members`` in groups that one task can link, and the texts of groups that had to be split (None without any).

    Groups are split by one more sketch at a time. Texts that agree in all of them are dealt out at random, each part with
    one text that is common to all.
    """
    parted = None
    for step in range(1, SKETCHES + 1):
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("load"), F.min("key").alias("common"))
        parts = F.ceil(F.greatest(F.col("n") / GROUP_TEXTS, F.col("load") / GROUP_SHINGLES))
        large = stored(sizes.select("bucket", "common", parts.cast("int").alias("parts")).where("parts > 1"), "large_groups")
        if large.isEmpty():
            break
        held = members.join(large, "bucket")
        parted = held.select("key").distinct() if parted is None else parted
        if step < SKETCHES:
            value = F.get("sketch", (F.col("slot") + step) % SKETCHES)
            moved = held.join(sketches.select("key", "sketch"), "key").withColumn("bucket", F.xxhash64("bucket", value))
        else:
            everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
            own = F.array(F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
            part = F.explode(F.when(F.col("key") == F.col("common"), everywhere).otherwise(own))
            moved = held.withColumn("part", part).withColumn("bucket", F.xxhash64("bucket", "part"))
        members = stored(members.join(large, "bucket", "left_anti").unionByName(moved.select(*members.columns)), "split_groups")
    return members, parted


def similar_classes(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Classes of distinct texts linked by similarity: ``key`` and ``class``, for those with any link.

    ``sketches`` holds ``key``, ``size`` and ``sketch`` of each distinct text, and the ``row`` of ``texts`` that
    has it; ``texts`` holds ``row``, ``key`` and ``text``. Only texts that share a sketch with another are fetched,
    once, by ``row``: copies of one text have different rows, so they spread over all tasks.
    """
    def sketched_anew(turn: int) -> Column:
        def sketch(found: pd.Series) -> pd.DataFrame:
            held = [packed_shingles(x) for x in found]
            return pd.DataFrame({"size": [len(x) for x in held], "sketch": [order_sketch(x, turn) for x in held]})
        return F.pandas_udf(sketch, "size int, sketch array<bigint>")("packed")

    members = _groups(sketches)
    wanted = members.select("row").distinct()
    # Not a semi join: Spark would move that below the bitmap and shuffle all texts.
    texts = stored(_likely_in(texts, wanted).join(wanted, "row").select("key", "text").dropDuplicates(["key"])
                   .select("key", F.pandas_udf(packed, "binary")("text").alias("packed")), "candidate_texts")
    members, links, turn = members.drop("row"), None, 0
    classes = texts.select("key", F.col("key").alias("class"))
    while True:
        members, parted = _split(members, sketches)
        found = stored(members.select("bucket", "key").join(classes, "key").join(texts, "key")
                       .repartition("bucket").sortWithinPartitions("bucket", "key")
                       .select("bucket", "key", "class", "packed").mapInPandas(_link_groups, "a binary, b binary"), "links")
        if turn and found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        joined = components(links)
        classes = stored(texts.select("key").join(joined.withColumnRenamed("node", "key"), "key", "left")
                         .select("key", F.coalesce("component", "key").alias("class")), "classes")
        if parted is None:
            break
        turn += 1
        sketches = stored(texts.join(parted, "key", "left_semi")
                          .select("key", sketched_anew(turn).alias("s")).select("key", "s.size", "s.sketch"),
                          "fresh_sketches")
        members = _groups(sketches)
        mixed = (members.join(classes, "key").groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most"))
                 .where("least != most").select("bucket"))
        members = members.join(mixed, "bucket", "left_semi")
    return classes


def near_duplicates(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` with ``class_id``, equal for copies and near copies, and ``is_first`` for the one of each class to keep.

    Near copies share 0.8 or more of their five-word shingles in the same order; classes are closed under
    such links. ``class_id`` is the smallest ``order`` of the class. Null texts count as empty; texts
    without words are only alike if equal. The first has the smallest ``order``; rows that repeat both its
    ``order`` and its text are first, too. Columns of these names are replaced.
    """
    key, rank = fresh(docs, "_text_key"), fresh(docs, "_row")
    keyed = docs.withColumn(key, F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))))
    plain = keyed.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                         F.col(order).alias("first"), F.xxhash64(order, key).alias("row"))
    sketch = F.pandas_udf(_sketch, "size int, sketch array<bigint>")
    sketched = plain.select("key", "first", sketch("text").alias("s"))
    distinct = stored(sketched.groupBy("key").agg(F.min("first").alias("first"), F.any_value("s").alias("s"))
                      .select("key", "first", "s.size", "s.sketch"), "distinct_texts")
    similar = similar_classes(distinct.select("key", F.xxhash64("first", "key").alias("row"), "size", "sketch"),
                              plain.select("row", "key", "text"))
    classes = (distinct.select("key", "first").join(similar, "key", "left")
               .withColumn("class", F.coalesce("class", "key")))
    firsts = classes.groupBy("class").agg(F.min("first").alias("class_id"),
                                              F.min_by("key", F.struct("first", "key")).alias("kept"))
    labels = classes.join(firsts, "class").select(F.col("key").alias(key), "class_id",
                                                      (F.col("key") == F.col("kept")).alias(rank), "first")
    kept = [c for c in docs.columns if c.lower() not in ("class_id", "is_first")]
    out = keyed.select(*[f"`{c}`" for c in kept], key).join(labels, key)
    first = F.col(rank) & F.col(order).eqNullSafe(F.col("first"))
    return out.select(*[out[f"`{c}`"] for c in kept], out["class_id"], first.alias("is_first"))
