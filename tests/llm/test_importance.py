"""Importance resampling against a plain Python version. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cadence.llm import importance


def plain_runs(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return found, [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain_resample(docs, target, percent, least, longest, buckets, seed):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(r) for _, text in docs for r in plain_runs(text, longest)[1])
    t = Counter(bucket(r) for text in target for r in plain_runs(text, longest)[1])
    total_s, total_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    out, enough = [], []
    for doc_id, text in docs:
        found, runs = plain_runs(text, longest)
        gained = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in map(bucket, runs)]
        weight = math.floor(sum(gained) / len(gained)) if gained else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(runs), weight, score, None])
        if len(found) >= least:
            enough.append(out[-1])
    enough.sort(key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(enough[:percent * len(enough) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_a_plain_version(spark, longest):
    rng = random.Random(longest)
    pool = ["Ab", "ba", "É", "x9", "ünd", "-", "a_b", "\x00", "long" * 30, "c.d"]
    docs = [(i, " ".join(rng.choices(pool, k=rng.randrange(40)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " \n"), (403, "ab " * 20_000)]
    target = [" ".join(rng.choices(pool[:3], k=30)) for _ in range(10)] + [None, ""]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, score string").repartition(7)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(frame, goal, percent=25, least_words=10, longest=longest, buckets=50, seed=7)
    assert sorted(map(tuple, found.collect())) == plain_resample(docs, target, 25, 10, longest, 50, 7)


def test_empty_tables_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a b c")] * 3 + [(None, "a b c")], "doc_id long, text string")
    goal = spark.createDataFrame([], "text string")
    found = importance.resample(frame, goal, percent=50, least_words=1)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == [1, 2] and found.count() == 4
    assert importance.resample(frame.limit(0), goal).count() == 0
