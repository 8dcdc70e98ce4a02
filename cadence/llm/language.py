"""Language identification by unigram pieces, summed over all ways to split each word.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum over all segmentations into pieces, which the
forward algorithm finds in one pass; expectation-maximisation over the same lattice
learns the piece probabilities. Words are scored a few thousand distinct ones at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import with_fields

UNDETERMINED = "und"
LONGEST_WORD = 32  # longer runs of letters are read in stretches of this many
TEXTS_AT_ONCE = 2_500
LETTERS_ADDED = 50
FOREIGN = 2.2
WORDS_AT_ONCE = 4_096  # bounds the tables that segmentations are summed in
_LETTERS = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")  # and numbers such as \u00bd, which are then cut out
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one character longer."""
    mixed = (hashes ^ codes) * _FACTOR
    return mixed ^ (mixed >> np.uint64(29))


def letters_of(text: str) -> list[str]:
    """The runs of letters in a text, long ones in stretches."""
    words = _LETTERS.findall(text)
    if all(map(str.isalpha, words)):
        return words
    return [w for word in words for w in "".join(c if c.isalpha() else " " for c in word).split()]


@dataclass
class Pieces:
    """A vocabulary as sorted hashes of its pieces; the last number stands for any other character."""

    hashes: np.ndarray
    seen: np.ndarray
    longest: int

    @classmethod
    def of(cls, pieces: list[str]) -> Pieces:
        """The letters-only pieces of a vocabulary, in lower case, word marks removed."""
        plain = {p.strip("▁Ġ").lower() for p in pieces}
        kept = sorted(p for p in plain if p and len(p) <= LONGEST_WORD and p.isalpha())
        found = np.zeros(len(kept), np.uint64)
        for i, p in enumerate(kept):
            for c in p:
                found[i:i + 1] = _extend(found[i:i + 1], np.uint64(ord(c)))
        found = np.unique(found)
        seen = np.zeros(1 << 20, bool)
        seen[(found >> np.uint64(44)).astype(np.int64)] = True
        return cls(found, seen, max(map(len, kept), default=1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's piece number, or -1."""
        out = np.full(hashes.shape, -1, np.int32)
        maybe = self.seen[(hashes >> np.uint64(44)).astype(np.int64)]
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == wanted, at, -1)
        return out

    def lattice(self, words: list[str]) -> list[np.ndarray]:
        """For words of one length: by piece length, the piece number at each start (-1: none)."""
        n = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.reshape(len(words), n).astype(np.uint64)
        edges, hashes = [], np.zeros_like(codes)
        for size in range(1, min(n, self.longest) + 1):
            hashes = _extend(hashes[:, :n - size + 1], codes[:, size - 1:])
            numbers = self.numbers(hashes)
            edges.append(np.where(numbers < 0, len(self.hashes), numbers) if size == 1 else numbers)
        return edges


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words of equal length and their places, a bounded number at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        for first in range(0, len(same), WORDS_AT_ONCE):
            rows = same[first:first + WORDS_AT_ONCE]
            yield rows, [words[i] for i in rows]


def _forward(edges: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Total probability of all segmentations of each prefix: (length + 1, words, languages).

    The last row of ``chances`` is zero, where -1 (no such piece) points.
    """
    rows, n = edges[0].shape
    total = np.zeros((n + 1, rows, chances.shape[1]))
    total[0] = 1.0
    for end in range(1, n + 1):
        for size in range(1, min(end, len(edges)) + 1):
            number = edges[size - 1][:, end - size]
            if size == 1 or (number >= 0).any():
                total[end] += total[end - size] * chances[number]
    return total


@dataclass
class LanguageModel:
    """Piece probabilities by language: one row a piece, then any other character, then zeros."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray
    priors: np.ndarray
    usual: np.ndarray  # by language, minus the log-probability of a letter in the texts it was learned from

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for rows, same in _by_length(words):
            out[rows] = np.log(np.maximum(_forward(self.pieces.lattice(same), self.chances)[-1], 1e-300))
        return out

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language of each text over all its words, its posterior probability, and how strange the text is in it.

        Strangeness compares the text's letters with the language's usual ones: about 1 in texts of that language, more
        in others. Short texts tell little, so ``LETTERS_ADDED`` usual letters are added to each.
        """
        index: dict[str, int] = defaultdict(count().__next__)  # numbers each new word
        found = []
        for text in texts:
            words = letters_of(text.lower()) if text else []
            found.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
        labels, scores, strange = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
        if not index or not self.languages:
            return labels, scores, strange
        table, letters = self.word_scores(list(index)), np.fromiter(map(len, index), np.int64, len(index))
        for i, words in enumerate(found):
            if len(words):
                fit = table[words].sum(0)
                log = fit + self.priors
                best = int(log.argmax())
                labels[i], scores[i] = self.languages[best], 1.0 / np.exp(log - log[best]).sum()
                usual = self.usual[best]
                strange[i] = (LETTERS_ADDED * usual - fit[best]) / ((LETTERS_ADDED + letters[words].sum()) * usual)
        return labels, scores, strange


def _fit_chances(words: list[str], counts: np.ndarray, pieces: Pieces, rounds: int) -> np.ndarray:
    """Piece probabilities by language that make the counted words likelier, over ``rounds`` of EM."""
    size, languages = len(pieces.hashes) + 1, counts.shape[1]
    chances = np.vstack([np.full((size, languages), 1.0 / size), np.zeros(languages)])
    groups = [(rows, pieces.lattice(same)) for rows, same in _by_length(words)]
    for _ in range(rounds):
        expected = np.full((size, languages), 0.02)
        for rows, edges in groups:
            n, forward = edges[0].shape[1], _forward(edges, chances)
            backward = np.zeros_like(forward)
            backward[n] = 1.0
            weight = counts[rows] / np.maximum(forward[n], 1e-300)
            for start in range(n - 1, -1, -1):
                for length in range(1, min(n - start, len(edges)) + 1):
                    number = edges[length - 1][:, start]
                    used = np.flatnonzero(number >= 0)
                    ahead = chances[number[used]] * backward[start + length][used]
                    backward[start][used] += ahead
                    share = ahead * forward[start][used] * weight[used]
                    for k in range(languages):
                        expected[:, k] += np.bincount(number[used], share[:, k], size)
        chances[:size] = expected / expected.sum(0)
    return chances


def fit(docs: DataFrame, vocabulary: list[str], text: str = "text", lang: str = "lang",
        docs_per_language: int = 1000, most_words: int = 150_000, most_languages: int = 200,
        rounds: int = 4) -> LanguageModel:
    """Learn piece probabilities from the rows of ``docs`` that have a text and a ``lang``.

    The sample is bounded: about ``docs_per_language`` documents of each of the ``most_languages``
    commonest languages, chosen by a hash of their text, and the ``most_words`` commonest pairs of word and
    language in them. Without such rows the model answers "und" for every text.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "lang").limit(most_languages).collect()}
    languages = sorted(sizes)
    pieces = Pieces.of(vocabulary)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces.hashes) + 2, 0)), np.zeros(0), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    letters = F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0))
    counted = (rows.where(draw < F.element_at(share, F.col("lang"))).select("lang", F.explode(letters).alias("word"))
               .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), "word", "lang").limit(most_words).toArrow())
    table = pd.DataFrame({c: counted[c].to_pylist() for c in counted.column_names})
    words, at = np.unique(table["word"].to_numpy(object).astype(str), return_inverse=True)
    counts = np.zeros((len(words), len(languages)))
    counts[at, np.searchsorted(languages, table["lang"].to_numpy(object).astype(str))] = table["n"]
    words = [str(w) for w in words]
    total = np.array([sizes[k] for k in languages], float)
    model = LanguageModel(languages, pieces, _fit_chances(words, counts, pieces, rounds), np.log(total / total.sum()),
                          np.ones(len(languages)))
    letters = counts.T @ np.array([len(w) for w in words], float)
    model.usual = np.maximum(-(counts * model.word_scores(words)).sum(0), 1e-9) / np.maximum(letters, 1)
    return model


def _predictor(model: LanguageModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.classify(texts.iloc[i:i + TEXTS_AT_ONCE].tolist())
                     for i in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.DataFrame({"lang_pred": [x for labels, *_ in parts for x in labels],
                                "score": np.concatenate([np.zeros(0), *(s for _, s, _ in parts)]),
                                "strangeness": np.concatenate([np.zeros(0), *(s for *_, s in parts)])})
    return predict


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its posterior probability ``score`` and ``strangeness``, from ``text`` alone.

    The posterior compares learned languages only. Strangeness is about 1 for texts in the predicted language and above
    ``FOREIGN`` for most texts in languages that were not learned. Null texts and texts without a letter are "und" with
    score 0 and no strangeness. Columns of these names are replaced.
    """
    predict = F.pandas_udf(_predictor(model), "lang_pred string, score double, strangeness double")
    return with_fields(docs, predict(F.col(text)), ["lang_pred", "score", "strangeness"])
