"""Hashes of words and of five-word shingles as arrays, and the alignment of two such sequences."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Letters, digits and all bytes beyond ASCII belong to words.
_IN_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127 for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = max(4096, 2 * n)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        held = np.multiply.accumulate(factors)
        if size <= 1 << 21:
            _powers[base] = held
    return held[:n]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, case ignored."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = _IN_WORD[raw]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = np.where(inside, (raw + np.uint64(1)) * _power(_BASE, len(raw)), np.uint64(0))
    return mix(np.add.reduceat(terms, starts) * _power(_INVERSE, len(raw))[starts])


def shingles(text: str) -> np.ndarray:
    """A hash of every run of five words; one of all words if there are fewer, none without words."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)


def occurrences(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    order = np.argsort(values, kind="stable")
    placed = values[order]
    new = np.concatenate([[True], placed[1:] != placed[:-1]])
    first = np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - first
    return out


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    return int(differs[0]) if len(differs) else n


def _banded_matches(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence among alignments that stay within ``band`` of the diagonal.

    The state of a column is one big integer, a bit for each row (0: the row adds a match).
    Columns go in stretches; each only holds the rows that its part of the band can reach.
    """
    matches, low, high, state = 0, 0, 0, 0
    stretch = max(256, band)
    for begin in range(0, len(b), stretch):
        columns = b[begin:begin + stretch]
        new_low = min(high, max(0, begin - band))
        done = state & ((1 << (new_low - low)) - 1)
        matches += (new_low - low) - done.bit_count()
        state >>= new_low - low
        new_high = max(high, min(len(a), begin + stretch + band))
        state |= ((1 << (new_high - high)) - 1) << (high - new_low)
        low, high = new_low, new_high
        rows = dict.fromkeys(columns, 0)
        for i in range(low, high):
            if a[i] in rows:
                rows[a[i]] |= 1 << (i - low)
        full = (1 << (high - low)) - 1
        for x in columns:
            hit = state & rows[x]
            if hit:
                state = ((state + hit) | (state - hit)) & full
    return matches + (high - low) - state.bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles in common order, as a share of all: matches / (len(a) + len(b) - matches).

    Exact where the result is ``least`` or more; otherwise possibly too low. An alignment that
    good leaves so few shingles out that it cannot stray from the diagonal by more than the band.
    """
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return float(total == 0)
    start = _common_start(a, b)
    end = _common_start(a[start:][::-1], b[start:][::-1])
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    matches = start + end
    if len(a) and len(b):
        (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        most = matches + int(np.minimum(n[i], m[j]).sum())
        if most < least * (total - most):
            return 0.0
        band = int(total * (1 - least) / (1 + least)) + 1
        matches += _banded_matches(a.tolist(), b.tolist(), band)
    return matches / (total - matches)
