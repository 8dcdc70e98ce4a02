"""Finding licence notices in texts, also misspelt ones.

A notice with at most k errors, cut into k + 1 pieces, keeps at least one piece intact.
One pass of a multi-pattern automaton finds such pieces; only around them does the
``regex`` library look for the notice with a bounded number of errors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import with_fields

# Phrases that name a licence wherever their words follow each other, and the licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short notices that are also found with errors: the licence, and the words that tell it from others, which must be right.
NOTICES = {
    "under the mit license": ("mit", {"mit"}),
    "under the mpl license": ("mpl", {"mpl"}),
    "under the bsd license": ("bsd", {"bsd"}),
    "apache license version 1": ("apache-1", {"1"}),
    "apache license version 2": ("apache-2", {"2"}),
    "licensed under cc by": ("cc-by", {"cc", "by"}),
    "licensed under cc by nc": ("cc-by-nc", {"by", "nc"}),
    "licensed under cc by nd": ("cc-by-nd", {"by", "nd"}),
    "licensed under cc by sa": ("cc-by-sa", {"by", "sa"}),
    "gnu general public license": ("gpl", set()),
    "gnu lesser general public license": ("lgpl", set()),
    "mozilla public license": ("mpl", set()),
    "redistribution and use in source and binary forms": ("bsd", set()),
    "all rights reserved": ("all-rights-reserved", set()),
}
CHARACTERS_PER_ERROR = 10

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
          "labels array<string>, spans array<struct<label:string,start_word:long,end_word:long,errors:int>>, "
          "score double")

# Bytes of words (digits, letters, all beyond ASCII); A-Z become a-z, everything else a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))


def _errors(notice: str) -> int:
    return len(notice) // CHARACTERS_PER_ERROR


@lru_cache(maxsize=1)
def _seeds() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """The automaton of all notices' pieces, and each notice's pattern with bounded errors."""
    pieces: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        n = _errors(notice) + 1
        cuts = [len(notice) * i // n for i in range(n + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(notice[a:b], []).append((notice, a))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    patterns = {n: regex.compile(rf"(?b)(?<![^ ])(?:{n}){{e<={_errors(n)}}}(?![^ ])") for n in NOTICES}
    return automaton, patterns


def _fuzzy(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Notices in a text of single-spaced words: label, start, end, errors."""
    automaton, patterns = _seeds()
    reached: dict[str, int] = {}
    windows: dict[str, list[list[int]]] = {}
    for end, (length, places) in automaton.iter(text):
        for notice, offset in places:
            start, spare = end + 1 - length - offset, _errors(notice) + 1
            low, high = max(0, start - spare), start + len(notice) + spare
            if low <= reached.get(notice, -1):
                windows[notice][-1][1] = max(high, windows[notice][-1][1])
            else:
                windows.setdefault(notice, []).append([low, high])
            reached[notice] = windows[notice][-1][1]
    for notice, ranges in windows.items():
        for low, high in ranges:
            label, deciding = NOTICES[notice]
            for hit in patterns[notice].finditer(text, low, min(high, len(text))):
                if deciding.issubset(hit[0].split()):
                    yield label, hit.start(), hit.end(), sum(hit.fuzzy_counts)


def scan_text(text: str | None) -> tuple:
    """The licences of one text, as the fields of ``RESULT``; of overlapping notices, the closest stays."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    if not words:
        return 0, 0, None, None, [], [], [], 0.0
    joined = b" ".join(words).decode("utf-8", "replace")
    base = [(label, hit.start(), hit.start() + len(phrase), 0) for phrase, label in PHRASES.items() if phrase in joined
            for hit in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", joined)]
    found = [*base]
    for hit in sorted(set(_fuzzy(joined)), key=lambda s: (s[3], s[1] - s[2], s)):
        if hit not in found and not any(hit[1] < end and start < hit[2] for _, start, end, _ in found):
            found.append(hit)
    found.sort(key=lambda s: s[1:])
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32) if found else []
    spans = [(label, int(np.searchsorted(spaces, a)), int(np.searchsorted(spaces, b)) + 1, errors)
             for label, a, b, errors in found]
    starts = [int(np.searchsorted(spaces, a)) for _, a, *_ in base]
    best = max((1.0 - errors / (b - a) for _, a, b, errors in found), default=0.0)
    return (len(words), len(base), min(starts, default=None), max(starts, default=None),
            sorted({label for label, *_ in base}), sorted({label for label, *_ in found}), spans, best)


def _scan(texts: pd.Series) -> pd.DataFrame:
    names = [f.split()[0] for f in re.split(r", (?=\w+ )", RESULT)]
    return pd.DataFrame([scan_text(t) for t in texts], columns=names).astype(
        {"first_word": "Int64", "last_word": "Int64"})


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licence notices of ``text``.

    Adds the number of words and of exact phrases, the first and last word a phrase starts at (null
    without one), the labels of exact phrases and of all notices, every notice's span in words (the
    end exclusive) with its errors, and the closeness of the best one. Null and empty texts have none.
    Columns of these names are replaced.
    """
    return with_fields(docs, F.pandas_udf(_scan, RESULT)(F.col(text)),
                       ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "spans", "score"])
