"""Token ids of a corpus in binary files that give any token without decoding others.

Files hold directly addressable codes. Ids are cut into chunks of a few bits, the lowest first. The first level has
one chunk of every id and a bitmap of those that go on; the next level has the second chunks of just those, and so on.
Counting the set bits before an id, with a directory of counts every 512 bits, tells where its next chunk lies. Ids
that follow each other do so on every level, so a document is a few short reads. Each file picks the chunk
widths that make it smallest.

Layout, little-endian, every part padded to 8 bytes: ``HEADER`` numbers; document ids (int64, the least
one for null); where each document ends (uint64); then per level the chunks and, but for the last level, the bitmap
and its directory (uint64).
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import stored
from cadence.session import new_table_path

MAGIC = 0x31304B4F54434144  # "DACTOK01"
HEADER = 4  # magic, documents, tokens, chunk widths (8 bits each, lowest first)
NO_ID = -(1 << 63)
BLOCK = 512  # bits between entries of a rank directory
CHARACTERS_AT_ONCE = 1 << 21
WORDS_KEPT = 500_000
WORDS_A_TEXT = 100
FILES_PER_TASK = 4
# Beside these, a space always starts a new piece of a byte-level tokenizer.
_SPACES = re.compile(r"\s (?:\s|\Z)")
_WHITE = re.compile(r"\s")
# Latin letters up to the last one, and what follows: nothing, or ASCII or punctuation that is no letter.
_WORD_AND_TAIL = (r"(?s)^(?P<word>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+)"
                  r"(?P<tail>(?:[\x00-@\[-`{-\x7F\x{2010}-\x{2027}].*)?)$")


def _nibbles(packed: np.ndarray) -> np.ndarray:
    out = np.empty(2 * len(packed), np.uint8)
    out[0::2], out[1::2] = packed & 15, packed >> 4
    return out


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits (a multiple of 4) of each value, side by side."""
    per = width // 4
    out = np.zeros(len(values) * per + len(values) * per % 2, np.uint8)
    for j in range(per):
        out[j:len(values) * per:per] = (values >> np.uint32(4 * j)).astype(np.uint8) & 15
    return out[0::2] | out[1::2] << 4


def _unpack(packed: np.ndarray, width: int, start: int, stop: int) -> np.ndarray:
    per = width // 4
    first = start * per
    held = _nibbles(packed[first // 2:(stop * per + 1) // 2])[first % 2:][:(stop - start) * per]
    held = held.reshape(-1, per).astype(np.uint32)
    return sum((held[:, j] << np.uint32(4 * j) for j in range(1, per)), held[:, 0])


def chunk_widths(ids: np.ndarray) -> list[int]:
    """The chunk widths that store ``ids`` in the fewest bits, lowest chunk first; all multiples of 4."""
    longer = [len(ids)]  # how many ids need more than 0, 4, 8, ... bits
    while longer[-1]:
        longer.append(int((ids >> np.uint32(4 * len(longer)) > 0).sum()) if len(longer) < 8 else 0)
    best: list[tuple[float, list[int]]] = [(0.0, [])]  # for the chunks up to each length
    for end in range(1, len(longer)):
        last = longer[end] == 0
        best.append(min(((best[start][0] + longer[start] * (4 * (end - start) + (0 if last else 1 + 64 / BLOCK)),
                          [*best[start][1], 4 * (end - start)]) for start in range(end)), key=lambda b: b[0]))
    return best[-1][1] or [4]


def _padded(part: np.ndarray) -> bytes:
    raw = part.tobytes()
    return raw + bytes(-len(raw) % 8)


def as_file(doc_ids: Sequence[int | None], ends: Sequence[int], ids: np.ndarray) -> bytes:
    """The contents of one file: documents whose tokens are ``ids`` up to their end."""
    ids = ids.astype(np.uint32, copy=False)
    widths = chunk_widths(ids)
    parts = [np.array([MAGIC, len(doc_ids), len(ids), sum(w << 8 * i for i, w in enumerate(widths))], np.uint64),
             np.array([NO_ID if d is None else d for d in doc_ids], np.int64), np.array(ends, np.uint64)]
    rest = ids
    for level, width in enumerate(widths):
        parts.append(_pack(rest, width))
        if level < len(widths) - 1:
            goes_on = rest >= np.uint32(1 << width)
            bitmap = np.packbits(goes_on, bitorder="little")
            blocks = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK), dtype=np.uint64) if len(rest) else []
            parts += [bitmap, np.array([0, *accumulate(map(int, blocks))], np.uint64)]
            rest = rest[goes_on] >> np.uint32(width)
    return b"".join(map(_padded, parts))


@dataclass
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray | None = None
    directory: np.ndarray | None = None

    def rank(self, i: int) -> int:
        """How many of the first ``i`` ids go on to the next level."""
        block = i // BLOCK
        bits = int.from_bytes(self.bitmap[block * BLOCK // 8:(i + 7) // 8].tobytes(), "little")
        return int(self.directory[block]) + (bits & ((1 << i - block * BLOCK) - 1)).bit_count()


class TokenFile:
    """Random access to a file's tokens, given its contents or a memory map of them."""

    def __init__(self, contents: bytes | memoryview) -> None:
        self._held, self._at = memoryview(contents), 0
        magic, documents, self.tokens, widths = map(int, self._next(HEADER, np.uint64))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids = self._next(documents, np.int64)
        self.ends = self._next(documents, np.uint64).astype(np.int64)
        self._levels, n = [], self.tokens
        for width in filter(None, widths.to_bytes(8, "little")):
            level = _Level(width, self._next((n * width + 7) // 8, np.uint8))
            if widths >> 8 * (len(self._levels) + 1):
                level.bitmap = self._next((n + 7) // 8, np.uint8)
                level.directory = self._next(-(-n // BLOCK) + 1, np.uint64)
                n = int(level.directory[-1])
            self._levels.append(level)

    def _next(self, count: int, kind: type) -> np.ndarray:
        part = np.frombuffer(self._held, kind, count, self._at)
        self._at += -(-part.nbytes // 8) * 8
        return part

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` to before ``stop``; only their own chunks are read."""
        out, places, shift = np.zeros(stop - start, np.uint32), slice(None), 0
        for level in self._levels:
            chunks = _unpack(level.chunks, level.width, start, stop)
            out[places] |= chunks << np.uint32(shift)
            if level.bitmap is None or start == stop:
                break
            goes_on = np.unpackbits(level.bitmap[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:][:stop - start]
            places = np.flatnonzero(goes_on) if shift == 0 else places[np.flatnonzero(goes_on)]
            start = level.rank(start)
            stop, shift = start + len(places), shift + level.width
        return out

    def document(self, i: int) -> np.ndarray:
        """The tokens of the file's document number ``i``."""
        return self.ids(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))


class Encoder:
    """A byte-level tokenizer that encodes each distinct word once.

    Such a tokenizer never joins a space to what stands before it, so texts may be cut there, but within longer
    white space; texts with such are encoded whole. Nor does it join a word to what follows its last letter, so the
    pieces between spaces are put together from a word and its tail. Arrow finds the distinct pieces of many texts; only
    those are looked up. New words are encoded together, one a line: a line break between them is a token of its own.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, end_id: int, threads: int = 1) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))  # read when the library first encodes
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.end = np.array([end_id], np.uint32).tobytes()
        self.line_break, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.words: dict[str, bytes] = {}  # ids, four bytes each, of words after a space
        self.tails: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, known: dict[str, bytes], parts: pa.Array, before: str) -> list[bytes]:
        """The ids of distinct ``parts``, each after ``before``. Those with white space of their own are encoded one by one."""
        wanted = parts.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in wanted if p not in known]
        odd = [p for p in new if not p or _WHITE.search(p)]
        known.update(zip(odd, self._encoded([before + p for p in odd]), strict=True))
        plain = [p for p in new if p not in known]
        lines = ["".join([f"{before}{p}\n" for p in plain[i:i + WORDS_A_TEXT]]) for i in range(0, len(plain), WORDS_A_TEXT)]
        raw, at = b"".join(self._encoded(lines)), 0
        for part, stop in zip(plain, (np.flatnonzero(np.frombuffer(raw, np.uint32) == self.line_break) * 4).tolist(),
                              strict=True):
            known[part] = raw[at:stop]
            at = stop + 4
        found = [known[p] for p in wanted]
        if len(known) > WORDS_KEPT:
            known.clear()
            known.update(zip(wanted, found, strict=True))
        return found

    def _pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """The ids of each piece after a space."""
        parts = pc.extract_regex(pieces, _WORD_AND_TAIL)  # null where a piece can't be cut
        words = pc.coalesce(pc.struct_field(parts, "word"), pieces).dictionary_encode()
        tails = pc.fill_null(pc.struct_field(parts, "tail"), "").dictionary_encode()
        ids = [*self._look_up(self.words, words.dictionary, " "), *self._look_up(self.tails, tails.dictionary, "")]
        held = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, ids)]) // 4, np.frombuffer(b"".join(ids), np.uint32))
        pairs = np.stack([words.indices.to_numpy(), tails.indices.to_numpy() + len(words.dictionary)], axis=1)
        both = held.take(pa.array(pairs.ravel()))
        return pa.LargeListArray.from_arrays(both.offsets.to_numpy()[::2], both.values)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id, four bytes each."""
        parted = [(t, "", "") if _SPACES.search(t) else t.partition(" ") for t in texts]
        split = pc.split_pattern(pa.array([rest if space else None for _, space, rest in parted], pa.large_string()), " ")
        found = split.flatten().dictionary_encode()
        ids = self._pieces(found.dictionary).take(found.indices)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(split), 0).to_pylist()])
        flat, places = ids.values.to_numpy(), ids.offsets.to_numpy()[ends].tolist()
        return [b"".join((first, flat[start:stop].tobytes(), self.end)) for first, start, stop in
                zip(self._encoded([first for first, _, _ in parted]), places, places[1:], strict=False)]


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int, threads: int) -> Encoder:
    return Encoder(definition, end_id, threads)


def _system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a local or mounted path, or a URI that pyarrow knows) and the path on it."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def open_file(path: str) -> TokenFile:
    """A token file; local ones are memory-mapped."""
    system, place = _system(path)
    if isinstance(system, fs.LocalFileSystem):
        return TokenFile(np.memmap(place, np.uint8, "r"))
    with system.open_input_file(place) as file:
        return TokenFile(file.read())


def write(docs: DataFrame, definition: str, folder: str | None = None, end_id: int = 2,
          tokens_per_file: int = 1 << 22) -> DataFrame:
    """Encode ``text`` of ``docs`` with a byte-level ``tokenizers`` definition (JSON) and write token files.

    Documents stand in ascending ``doc_id`` (null ids first, equal ones by text), each closed by ``end_id``; null texts
    count as empty, and other columns are left out. Returns the list of files in order: ``path``, ``documents``,
    ``tokens`` and ``start``, the number of tokens in all files before. Every attempt of a task writes files of its own
    names and the list holds those of the attempts that counted, so lost executors do no harm. ``folder`` (default: a new
    one beside the session's tables) must be reachable by all executors. A table without rows gives no files.
    """
    folder = folder or new_table_path(docs.sparkSession, "token_files")
    threads = int(docs.sparkSession.conf.get("spark.task.cpus", "1"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(definition, end_id, threads), TaskContext.get().partitionId()
        system, place = _system(folder)
        system.create_dir(place, recursive=True)
        doc_ids, ends, held, seq = [], [], [], 0

        def close() -> pd.DataFrame:
            name = f"part-{part:06d}-{seq:04d}-{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{place}/{name}") as file:
                file.write(as_file(doc_ids, ends, np.frombuffer(b"".join(held), np.uint32)))
            return pd.DataFrame({"part": [part], "seq": [seq], "path": [f"{folder}/{name}"],
                                 "documents": [len(doc_ids)], "tokens": [ends[-1]]})

        for batch in batches:
            keys, texts = batch["doc_id"].astype(object), [t or "" for t in batch["text"]]
            group = np.cumsum([len(t) for t in texts]) // CHARACTERS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for i, j in zip(cuts, cuts[1:], strict=False):
                for key, ids in zip(keys[i:j], encoder.encode(texts[i:j]), strict=True):
                    doc_ids.append(None if pd.isna(key) else int(key))
                    held.append(ids)
                    ends.append((ends[-1] if ends else 0) + len(ids) // 4)
                    if ends[-1] >= tokens_per_file:
                        yield close()
                        doc_ids, ends, held, seq = [], [], [], seq + 1
        if doc_ids:
            yield close()

    sorted_docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(sorted_docs.mapInPandas(run, "part int, seq int, path string, documents bigint, tokens bigint"),
                   "token_file_list")
    # Tokens before a file: those of earlier parts (one number each), and of earlier files of its part.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("before")))
    within = F.coalesce(F.sum("tokens").over(earlier.partitionBy("part").orderBy("seq")), F.lit(0))
    return (files.withColumn("within", within).join(parts, "part")
            .select("path", "documents", "tokens", (F.col("before") + F.col("within")).alias("start")))


def read(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``files`` has ``path`` and ``start``, as :func:`write` returns them. The checksum is that of the ids as little-endian
    unsigned 32-bit integers. ``ids`` is null unless ``with_ids``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["start"], strict=True):
                file = open_file(path)
                starts = [0, *file.ends.tolist()]
                for i in range(0, len(file.doc_ids), 1000):
                    held = [file.document(j) for j in range(i, min(i + 1000, len(file.doc_ids)))]
                    yield pd.DataFrame({
                        "doc_id": [None if d == NO_ID else d for d in file.doc_ids[i:i + 1000].tolist()],
                        "start": [before + s for s in starts[i:i + len(held)]],
                        "n_tokens": [len(x) for x in held], "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in held],
                        "ids": [x.astype(np.int64) if with_ids else None for x in held]}).astype({"doc_id": "Int64"})

    tasks = max(1, -(-files.count() // FILES_PER_TASK))
    return files.select("path", "start").repartition(tasks).mapInPandas(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<bigint>")
