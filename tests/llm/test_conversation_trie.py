"""The conversation tree against a plain Python version. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from cadence.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(held)) for c, held in turns.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return sorted((held[0], len(node), members[node[:-1]][0] if node else -1, len(held), len(children[node]), *totals(node),
                   hashlib.sha256(",".join(str(c) for c in held if paths[c] == node).encode()).hexdigest())
                  for node, held in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("most", [1, 5, 10_000])
def test_tree_equals_a_plain_version(spark, most):
    rng = random.Random(most)
    rows = []
    for c in range(150):
        for turn in range(rng.randrange(1, 6)):
            rows.append((c * 3, turn, rng.choice(["user", "bot"]), rng.choice(["é", "yes", "a longer text"]), "kept"))
    rows += [(1000 + c, t, "user", f"copied {t}", "kept") for c in range(300) for t in range(3)]
    rows += [(5, None, None, None, ""), (5, 0, "", None, ""), (8, 0, "user", "é", ""), (8, 0, "user", "é", ""),
             (7, 0, "us", "eré", ""), (4000, 1, "user", "x" * 100_000, "")]
    turns = spark.createDataFrame(rows, TURNS).repartition(6)
    silent = spark.createDataFrame([(1,), (3,), (9999,), (1,)], "conv_id long")
    assert found(prefix_trie(turns, silent, most)) == plain_trie(rows, (1, 3, 9999))


def test_no_conversations_and_only_silent_ones(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    assert found(prefix_trie(none, spark.createDataFrame([(10,), (9,)], "conv_id long"))) == plain_trie([], (9, 10))
