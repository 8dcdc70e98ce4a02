"""Drawing the documents that resemble a target collection most, by importance resampling.

Texts are bags of hashed word runs. A bucket's gain is the logarithm of how much commoner its runs are in
the target than in the documents; a document's weight is the mean gain of its runs. Gumbel noise, fixed by
the document's id, turns the heaviest weights into a random draw without replacement.

Words are split in UTF-8 bytes: one translation table lower-cases A-Z and blanks every other ASCII character
that is no letter or digit. The checksum of a run of words is carried on from that of the run without its last word.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import stored
from cadence.operators.ranking import rank_within

# Bytes of words (digits, letters, all beyond ASCII); A-Z become a-z, everything else a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))
TEXTS_AT_ONCE = 200


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


def features(found: list[bytes], longest: int) -> list[int]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by single spaces."""
    runs = list(map(zlib.crc32, found))
    held = runs
    for n in range(1, longest):
        runs = [zlib.crc32(b" " + word, run) for run, word in zip(runs, found[n:], strict=False)]
        held = held + runs
    return held


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Each task adds up its own; null texts have none."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                held: Counter[int] = Counter()
                for t in texts[i:i + TEXTS_AT_ONCE]:
                    held.update(features(words(t), longest))
                places = np.fromiter(held.keys(), np.int64, len(held)) % buckets
                np.add.at(total, places, np.fromiter(held.values(), np.int64, len(held)))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down; every bucket counts as having one more run."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from the SHA-256 of ``seed:key``."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words, those most like ``target`` likeliest.

    One row per document: ``key``, ``n_features`` (word runs, repeats counted), ``weight`` (mean gain, rounded down; 0
    without words), ``score`` (weight and noise) and ``rank``: 1, 2, ... by falling score, ties by ``key``, null if
    not drawn. Null texts have no words. Other columns are left out. Rows are ranked in ranges, never in one task.
    """
    gained = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))

    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = words(t)
            places = np.array(features(found, longest), np.int64) % buckets
            rows.append((len(found), len(places), int(gained[places].sum()) // max(1, len(places))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weighed = docs.select(F.col(key).alias("key"), F.pandas_udf(weigh, "n_words bigint, n_features bigint, weight bigint")(
        F.col(text)).alias("w")).select("key", "w.*")
    score = F.col("weight") + F.coalesce(noise(F.col("key"), seed), F.lit(0))
    scored = stored(weighed.select("key", "n_features", "weight", score.alias("score"),
                                   (F.col("n_words") >= least_words).alias("long_enough")), "importance")
    drawn = scored.where("long_enough").count() * percent // 100
    ranked = rank_within(scored, [], [F.col("long_enough").desc(), F.col("score").desc(), F.col("key").asc()],
                         "rank", kind="bigint")
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("long_enough") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
