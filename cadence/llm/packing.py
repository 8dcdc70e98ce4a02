"""Packing documents into training sequences of several permitted lengths, counted in tokens.

Pieces go, longest first, into the open sequence that they fill best. When none has room, a new one opens, of the
permitted length that costs least for each token it can be filled with by the pieces still to come. At last every
sequence shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tiktoken_ext.openai_public import r50k_pat_str

CAPACITIES = (4_096, 8_192, 16_384)
END = "\x03"  # closes each document in a sequence's text, as the end id does in its tokens
DOCUMENTS_AT_ONCE = 20_000
TOKENS_AT_ONCE = 4_000_000
SEQUENCES_AT_ONCE = 32  # what leaves a task in one batch

SEQUENCE = ("sequence_id long, capacity int, used int, "
            "pieces array<struct<doc_id:long,start:int,length:int,offset:int>>, tokens array<int>, text string")


def default_cost(capacity: int) -> float:
    """What a sequence costs to train on: its length, and attention's growing share."""
    return capacity * (1 + capacity / 131_072)


class _Ahead:
    """How full a new bin can get with the pieces still to come, which are sorted, longest first."""

    def __init__(self, lengths: list[int]) -> None:
        self.falling = [-n for n in lengths]
        self.sums = [0, *accumulate(lengths)]

    def fill(self, at: int, room: int) -> int:
        """What the pieces from ``at`` on put into ``room``, always taking the longest that fits.

        Every step takes a whole run of pieces and leaves less than half of the room.
        """
        left = room
        while (at := bisect_left(self.falling, -left, at)) < len(self.falling) and left:
            end = bisect_left(self.sums, self.sums[at] + left + 1, at) - 1
            left -= self.sums[end] - self.sums[at]
            at = end
        return room - left


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES,
             cost: Callable[[int], float] = default_cost) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin, and each bin's capacity.

    No piece may be longer than the largest capacity; lengths are 1 or more. Equal pieces go in their given order.
    """
    sizes = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order].tolist()
    ahead = _Ahead(falling)

    def price(size: int, n: int, at: int) -> float:
        """Cost of each token in a new bin of ``size`` for a piece of ``n``."""
        filled = n + ahead.fill(at + 1, size - n)
        return cost(sizes[bisect_left(sizes, filled)]) / filled

    bins, used, free = np.zeros(len(lengths), np.int64), [], []
    for at, (i, n) in enumerate(zip(order.tolist(), falling, strict=True)):
        fits = bisect_left(free, (n, -1))
        if fits < len(free):
            room, b = free.pop(fits)
        else:
            room, b = min(sizes[bisect_left(sizes, n):], key=lambda size: price(size, n, at)), len(used)
            used.append(0)
        bins[i] = b
        used[b] += n
        if room > n:
            insort(free, (room - n, b))
    final = np.array(sizes)[np.searchsorted(sizes, np.array(used, np.int64))]
    return bins, final


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> tuple[Encoding, list[bytes]]:
    """The byte-level tokenizer of a file of ranks, and the UTF-8 bytes that each id stands for."""
    numbers = {b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    token_bytes = [b""] * (max(numbers.values()) + 1)
    for token, number in numbers.items():
        token_bytes[number] = token
    return Encoding("ranks", pat_str=r50k_pat_str, mergeable_ranks=numbers, special_tokens={}), [*token_bytes, END.encode()]


def cuts(ids: np.ndarray, longest: int, opens: np.ndarray) -> list[int]:
    """Where to cut a document's tokens into pieces of at most ``longest``: only before tokens that open a character."""
    found = [0]
    while len(ids) - found[-1] > longest:
        at = found[-1] + longest
        while at > found[-1] + 1 and not opens[ids[at]]:
            at -= 1
        found.append(at)
    return [*found, len(ids)]


def _sequences(docs: list[tuple], first_id: int, capacities: Sequence[int], token_bytes: list[bytes],
               opens: np.ndarray) -> Iterator[pd.DataFrame]:
    """The sequences of one stretch of documents (id, token ids, text), a few at a time.

    Only those few are put together at once: a whole stretch of tokens and text would be held several times over on its
    way out of the task.
    """
    pieces = []
    for doc, ids, text in docs:
        ends = cuts(ids, max(capacities), opens)
        for start, stop in zip(ends, ends[1:], strict=False):
            part = ids[start:stop]
            whole = len(ends) == 2
            pieces.append((doc, start, part, text + END if whole else
                           b"".join(map(token_bytes.__getitem__, part.tolist())).decode("utf-8", "replace")))
    bins, sizes = best_fit(np.array([len(ids) for _, _, ids, _ in pieces], np.int64), capacities)
    members: list[list[int]] = [[] for _ in sizes]
    for i, b in enumerate(bins.tolist()):
        members[b].append(i)
    for first in range(0, len(sizes), SEQUENCES_AT_ONCE):
        held, used, tokens, texts = [], [], [], []
        for inside in members[first:first + SEQUENCES_AT_ONCE]:
            parts = [pieces[i] for i in inside]
            ends = [0, *accumulate(len(ids) for _, _, ids, _ in parts)]
            held.append([{"doc_id": doc, "start": start, "length": len(ids), "offset": offset}
                         for (doc, start, ids, _), offset in zip(parts, ends, strict=False)])
            used.append(ends[-1])
            tokens.append(np.concatenate([ids for _, _, ids, _ in parts]))
            texts.append("".join([text for *_, text in parts]))
        yield pd.DataFrame({"sequence_id": range(first_id + first, first_id + first + len(used)),
                            "capacity": sizes[first:first + len(used)], "used": used, "pieces": held, "tokens": tokens,
                            "text": texts})


def pack(docs: DataFrame, ranks: bytes, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Training sequences made of ``doc_id`` and ``text``: one row each, with its tokens, its text and the pieces it holds.

    ``ranks`` is the file of a byte-level tokenizer's ranks. All lengths and places count its tokens; the id after its last
    one closes each document. A document longer than the largest capacity goes on in further pieces. Each task packs its own
    rows, a bounded stretch at a time, so nothing is shuffled and no task holds more than a stretch and one document.
    Null texts count as empty: only their end is packed. Without documents there are no sequences.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, token_bytes = tokenizer(ranks)
        opens = np.array([b[0] & 0xC0 != 0x80 for b in token_bytes])
        end = np.array([len(token_bytes) - 1], np.uint32)
        next_id, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids = np.concatenate([encoding.encode_to_numpy(text or "", disallowed_special=()), end]).view(np.int32)
                held.append((None if pd.isna(doc) else int(doc), ids, text or ""))
                size += len(ids)
                if len(held) >= DOCUMENTS_AT_ONCE or size >= TOKENS_AT_ONCE:
                    for packed in _sequences(held, next_id, capacities, token_bytes, opens):
                        next_id += len(packed)
                        yield packed
                    held, size = [], 0
        if held:
            yield from _sequences(held, next_id, capacities, token_bytes, opens)

    return docs.select("doc_id", "text").mapInPandas(run, SEQUENCE)
