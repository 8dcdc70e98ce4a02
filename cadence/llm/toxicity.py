"""Toxicity by multiple-instance learning: documents carry labels, sentences get the scores.

A document is toxic if any of its sentences is: its score is the noisy-or of its sentences'
scores. Training moves the sentence model so that this noisy-or fits the document labels;
the same sentence scores then point at the offending passages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import stored, with_fields

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def telling_words(texts: DataFrame, most: int = 300, least_texts: int = 5, lift: float = 3.0) -> list[str]:
    """Words that toxic texts hold at least ``lift`` times as often as clean ones do.

    Half a text is added to each count, so that a word without clean texts has a rate, too.

    ``texts`` has ``text`` and ``toxic`` (0 or 1), each text once, so that repeated documents
    lend their words no weight. The ``most`` with the strongest association are kept.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not size["n"] or not size["toxic"]:
        return []
    toxic = (F.col("toxic") + 0.5) / (size["toxic"] + 1)
    clean = (F.col("n") - F.col("toxic") + 0.5) / (size["n"] - size["toxic"] + 1)
    counts = (texts.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
              .where((F.col("toxic") >= least_texts) & (toxic >= lift * clean)))
    gain = F.col("toxic") * F.log(toxic / clean)
    return [r["word"] for r in counts.orderBy(F.desc(gain), "word").limit(most).select("word").collect()]


@dataclass
class ToxicityModel:
    """Weights of the telling words in a sentence, and the chance of toxicity without any."""

    words: dict[str, int]
    weights: np.ndarray
    intercept: float
    leak: float

    def sentences(self, text: str | None) -> list[tuple[int, int, list[int]]]:
        """Start, end and telling words of each sentence that has some."""
        found = []
        for s in _SENTENCE.finditer(text or ""):
            known = {self.words[w] for w in _WORD.findall(s.group().lower()) if w in self.words}
            if known:
                found.append((s.start(), s.end(), sorted(known)))
        return found

    def judge(self, text: str | None) -> tuple[float, list[dict]]:
        """The noisy-or of the sentence scores, and the sentences with a score of 0.5 or more."""
        clean, offending = 1.0 - self.leak, []
        for start, end, known in self.sentences(text):
            score = 1.0 / (1.0 + np.exp(-(self.intercept + self.weights[known].sum())))
            clean *= 1.0 - score
            if score >= 0.5:
                offending.append({"start": start, "end": end, "score": float(score)})
        return 1.0 - clean, offending


def _train(bags: list[list[list[int]]], labels: np.ndarray, words: int, steps: int = 300,
           decay: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Fit sentence weights to document labels through the noisy-or, by gradient ascent (Adam)."""
    doc = np.array([i for i, bag in enumerate(bags) for _ in bag], np.int64)
    sentence = np.array([j for j, s in enumerate(s for bag in bags for s in bag) for _ in s], np.int64)
    feature = np.array([f for bag in bags for s in bag for f in s], np.int64)
    evidence = np.bincount(doc, minlength=len(bags)) > 0
    leak = float(np.clip((labels[~evidence].sum() + 0.1) / ((~evidence).sum() + 10.0), 1e-4, 0.4))
    theta = np.concatenate([np.zeros(words), [-1.0]])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[feature], len(doc))
        p = 1.0 / (1.0 + np.exp(-z))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags))) * (1 - leak)
        pull = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        up = pull[doc] * p / len(bags)
        slope = np.concatenate([np.bincount(feature, up[sentence], words), [up.sum()]]) - decay * theta / words
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.999 ** t)) + 1e-9)
    return theta[:-1], float(theta[-1]), leak


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents, chosen by a hash of their ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``. The chosen ids are few enough to send to every task, so
    the documents are read where they lie.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and the document label ``toxic`` (0 or 1) of a bounded sample.

    Rows without either are left out, and equal texts count once, as toxic if any of them is; without labelled rows
    every text scores near 0.
    """
    rows = stored(sample.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
                  .groupBy("text").agg(F.max("toxic").alias("toxic")).withColumn("key", F.xxhash64("text")), "toxicity_sample")
    words = telling_words(rows)
    blank = ToxicityModel({w: i for i, w in enumerate(words)}, np.zeros(len(words)), -10.0, 1e-3)
    if not words:
        return blank

    def bags(texts: pd.Series) -> pd.Series:
        return pd.Series([[s for *_, s in blank.sentences(t)] for t in texts], dtype=object)

    known = F.pandas_udf(bags, "array<array<int>>")
    found = rows.select(known("text").alias("bag"), "toxic").toArrow()
    weights, intercept, leak = _train(found["bag"].to_pylist(), np.array(found["toxic"].to_pylist()), len(words))
    return ToxicityModel(blank.words, weights, intercept, leak)


def _judge(model: ToxicityModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.judge(t) for t in texts], columns=["score", "offending"])
    return judge


def assess(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with the toxicity ``score`` of ``text`` (0 to 1) and its ``offending`` sentences.

    Offsets are code points, the end exclusive. Null and empty texts get the low score of a text
    without evidence. Columns of these names are replaced.
    """
    judge = F.pandas_udf(_judge(model), "score double, offending array<struct<start:int,end:int,score:double>>")
    return with_fields(docs, judge(F.col(text)), ["score", "offending"])
