"""The prefix tree of conversations: which opening turns many of them share, and what sharing them saves.

The tree is built as a burst trie. A container under a tree node holds what follows that node in each different
conversation. Containers with too many entries burst: their entries move on by their next turn, into containers one turn deeper.
The remaining ones are small; tasks sort each and sweep it once into its nodes. Nodes that burst then add up their children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import stored

MOST_ENTRIES = 10_000
MOST_BURSTS = 100_000  # containers that can burst in one round: their list goes to every task
NODES_AT_ONCE = 20_000
NO_IDS = hashlib.sha256(b"").hexdigest()

NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, its turns in order as ``path``, and ``node``: a digest of all of them, one turn after the other."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    step = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"),
                    turn.alias("id"), F.length(text).alias("chars"))
    rows = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    path = F.transform(F.sort_array(F.collect_list("step")),
                       lambda s: F.struct(s["id"].alias("id"), s["chars"].alias("chars")))
    node = F.aggregate("path", F.lit(b""), lambda key, s: F.unhex(F.md5(F.concat(key, s["id"]))))
    return rows.groupBy("conv_id").agg(path.alias("path")).select("conv_id", "path", node.alias("node"))


def _id_digests(paths: DataFrame) -> DataFrame:
    """Per ``node`` with equal conversations: the least ``conv_id``, their number ``n`` and the digest ``ends`` of their ids.

    Ranges of (node, id) write out their ids, so a group of very many copies is spread over tasks; what is
    left to one task is to hash a few long strings, one after the other.
    """
    parted = stored(paths.select("node", "conv_id").repartitionByRange("node", "conv_id")
                    .withColumn("part", F.spark_partition_id()), "conversation_ids")
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    lists = parted.groupBy("node", "part").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"),
                                               listed.alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, first, n, digest = None, None, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for key, conv_id, more, ids in zip(batch["node"], batch["conv_id"], batch["n"], batch["ids"], strict=True):
                if key == node:
                    digest.update(b",")
                else:
                    done.append((node, first, n, digest.hexdigest()))
                    node, first, n, digest = key, conv_id, 0, hashlib.sha256()
                digest.update(ids.encode())
                n += more
            yield pd.DataFrame([d for d in done if d[0] is not None], columns=["node", "conv_id", "n", "ends"])
        if node is not None:
            yield pd.DataFrame([(node, first, n, digest.hexdigest())], columns=["node", "conv_id", "n", "ends"])

    return (lists.repartition("node").sortWithinPartitions("node", "conv_id")
            .select("node", "conv_id", "n", "ids").mapInPandas(run, "node binary, conv_id bigint, n bigint, ends string"))


def _swept(head: pd.Series, rows: list[tuple]) -> dict[str, list]:
    """The nodes of one container whose entries ``(ids, chars, conv_id, n, ends)`` are sorted; the head comes first."""
    up, chars, first, n, ends = [-1], [head["chars"]], [None], [0], [NO_IDS]
    open_nodes, before = [0], ()
    for ids, lengths, conv_id, copies, digest in rows:
        shared = 0
        while shared < min(len(ids), len(before)) and ids[shared] == before[shared]:
            shared += 1
        del open_nodes[shared + 1:]
        for length in lengths[shared:]:
            up.append(open_nodes[-1])
            open_nodes.append(len(chars))
            chars.append(length)
            first.append(None)
            n.append(0)
            ends.append(NO_IDS)
        at, before = open_nodes[-1], ids
        first[at], n[at], ends[at] = conv_id, copies, digest
    children, leaves, saved, depth = ([0] * len(up) for _ in range(4))
    for i in range(len(up) - 1, -1, -1):  # children stand behind their parents
        leaves[i] = leaves[i] or 1
        saved[i] += (n[i] - 1) * chars[i]
        if i:
            p = up[i]
            first[p] = first[i] if first[p] is None else min(first[p], first[i])
            n[p] += n[i]
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    for i in range(1, len(up)):
        depth[i] = depth[up[i]] + 1
    return {"conv_id": first, "depth": [head["depth"] + d for d in depth],
            "parent_conv_id": [head["parent_conv_id"], *(first[p] for p in up[1:])], "n_convs": n, "n_children": children,
            "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ends, "parent": [head["parent"]] + [None] * (len(up) - 1)}


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of containers whose entries follow each other, sorted."""
    head, rows, nodes = None, [], {}

    def as_frame() -> pd.DataFrame:
        return pd.DataFrame(nodes).astype({"parent_conv_id": "Int64"})

    for batch in batches:
        entries = zip(batch["ids"], batch["chars_of"], batch["conv_id"], batch["n"], batch["ends"], strict=True)
        for i, (key, (ids, *rest)) in enumerate(zip(batch["head"], entries, strict=True)):
            if head is None or key != head["head"]:
                for name, values in (_swept(head, rows) if rows else {}).items():
                    nodes.setdefault(name, []).extend(values)
                head, rows = batch.iloc[i][["head", "parent", "parent_conv_id", "depth", "chars"]], []
                head["parent_conv_id"] = None if pd.isna(head["parent_conv_id"]) else int(head["parent_conv_id"])
            rows.append((tuple(ids), *rest))
            if nodes and len(nodes["depth"]) >= NODES_AT_ONCE:
                yield as_frame()
                nodes = {}
    for name, values in (_swept(head, rows) if rows else {}).items():
        nodes.setdefault(name, []).extend(values)
    if nodes:
        yield as_frame()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = MOST_ENTRIES) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn`` (null first; equal ones by content, repeated rows are turns of their
    own); null roles and texts are empty. A node stands for a distinct sequence of first turns, and conversations that start
    with it are its members; the root has depth 0 and no text. ``conversations`` may list ids that have no turn at all: they end
    at the root. Without any conversation there is no node. Other columns are left out.

    Returns ``conv_id`` (the node's least member: turn number ``depth`` of it is the node's text), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (characters that
    need not be stored again, if each node is stored once), and ``ends_sha256``: the SHA-256 of the ids of members
    that end here, ascending and comma-joined.

    Equal conversations are one entry, however many there are. Containers with over ``most`` entries burst, one turn deeper each
    round. A task holds one container, and the ids of one conversation's turns (16 bytes each), at a time.
    """
    paths = stored(_paths(turns, conversations), "conversation_paths")
    entries = stored(_id_digests(paths).join(paths, ["node", "conv_id"]).select(
        F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("parent"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        F.lit(0).alias("chars"), "conv_id", "n", "ends", "path"), "trie_entries")
    most = max(most, entries.count() // MOST_BURSTS)
    small, burst = [], []
    while True:
        depth = len(burst)
        over = stored(entries.groupBy("head", "parent", "parent_conv_id", "chars").agg(
            F.count(F.lit(1)).alias("entries"), F.min("conv_id").alias("least"), F.sum("n").alias("n_convs"),
            F.max(F.when(F.size("path") == 0, F.col("ends"))).alias("ends")).where(F.col("entries") > most), "burst_heads")
        if over.isEmpty():
            small.append(entries.withColumn("depth", F.lit(depth)))
            break
        burst.append(over)
        marked = entries.join(F.broadcast(over.select("head", "least")), "head", "left")
        small.append(marked.where(F.col("least").isNull()).drop("least").withColumn("depth", F.lit(depth)))
        turn = F.get("path", F.lit(0))
        entries = stored(marked.where(F.col("least").isNotNull() & (F.size("path") > 0)).select(
            F.unhex(F.md5(F.concat("head", turn["id"]))).alias("head"), F.col("head").alias("parent"),
            F.col("least").alias("parent_conv_id"), turn["chars"].alias("chars"), "conv_id", "n", "ends",
            F.slice("path", 2, F.greatest(F.size("path"), F.lit(1))).alias("path")), "trie_entries")
    held = small[0]
    for more in small[1:]:
        held = held.unionByName(more)
    swept = stored(held.withColumn("ids", F.col("path.id")).withColumn("chars_of", F.col("path.chars")).drop("path")
                   .repartition("head").sortWithinPartitions("head", "ids").mapInPandas(_sweep, f"{NODES}, parent binary"),
                   "trie_nodes")
    nodes, below = swept, None
    for depth in reversed(range(len(burst))):
        children = swept.where((F.col("depth") == depth + 1) & F.col("parent").isNotNull())
        children = children if below is None else children.unionByName(below)
        sums = children.groupBy(F.col("parent").alias("head")).agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
        below = stored(burst[depth].join(sums, "head").select(
            F.col("least").alias("conv_id"), F.lit(depth).cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
            "n_children", "n_leaves", (F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
            F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"), "parent"), "burst_nodes")
        nodes = nodes.unionByName(below)
    return nodes.drop("parent")
