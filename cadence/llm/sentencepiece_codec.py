"""SentencePiece models run by the ``tokenizers`` library.

The model file is read as the protobuf it is. Its normaliser, word marks, merges or unigram
scores, and byte fallback are rebuilt; the results equal SentencePiece's own, which
``check_parity`` verifies. Pieces never reach across the start of a word, so each distinct word is encoded once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cadence.llm.tables import with_fields

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
WORDS_KEPT = 100_000
TEXTS_AT_ONCE = 500
PARITY_SHARE = 1_000  # one text in so many is checked against SentencePiece itself
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class Codec:
    """Encoder and decoder rebuilt from the bytes of a SentencePiece model."""

    def __init__(self, model: bytes, threads: int = 1) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))  # read when the library first encodes
        from tokenizers import Tokenizer, models, normalizers

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        pieces, spec, trainer = list(proto.pieces), proto.normalizer_spec, proto.trainer_spec
        if any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in pieces) or trainer.treat_whitespace_as_suffix:
            raise ValueError("pieces that reach into the next word are not supported")
        if any(p.type == USER_DEFINED for p in pieces):
            raise ValueError("user-defined pieces are not supported")
        self.prefix, self.trims = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        charsmap = spec.precompiled_charsmap
        self.normalizer = normalizers.Precompiled(charsmap) if charsmap else None
        unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        fallback = trainer.byte_fallback
        if trainer.model_type == UNIGRAM:
            inner = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
        elif trainer.model_type == BPE:
            inner = models.BPE(vocab={p.piece: i for i, p in enumerate(pieces)}, merges=self._merges(pieces),
                               unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(inner)
        self.words: dict[str, bytes] = {}  # piece numbers of each encoded word, four bytes each
        self.bytes_of = [bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE
                         else b"" if p.type in (CONTROL, UNUSED)
                         else trainer.unk_surface.encode() if p.type == UNKNOWN
                         else p.piece.replace(MARK, " ").encode() for p in pieces]

    @staticmethod
    def _merges(pieces: list) -> list[tuple[str, str]]:
        """Every pair of pieces that joins to a piece, best score first."""
        number = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        pairs = [(-p.score, number[p.piece[:i]], number[p.piece[i:]], p.piece[:i], p.piece[i:])
                 for p in pieces if p.type == NORMAL for i in range(1, len(p.piece))
                 if p.piece[:i] in number and p.piece[i:] in number]
        return [(left, right) for *_, left, right in sorted(pairs)]

    def _marked(self, text: str) -> str:
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        text = re.sub(" +", " ", text).strip(" ") if self.trims else text
        return (" " * self.prefix + text).replace(" ", MARK) if text else ""

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece numbers of each text; new words are encoded together, by several threads."""
        split = [_WORD.findall(self._marked(t)) for t in texts]
        if len(self.words) > WORDS_KEPT:
            self.words = {}
        new = list(set().union(*split).difference(self.words))
        for word, done in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.words[word] = array("i", done.ids).tobytes()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, numbers: np.ndarray) -> str:
        """The text of piece numbers; bytes that form no character become replacement characters."""
        text = b"".join(map(self.bytes_of.__getitem__, numbers.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _codec(model: bytes, threads: int) -> Codec:
    return Codec(model, threads)


@lru_cache(maxsize=1)
def _own(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def check_parity(model: bytes, texts: list[str], codec: Codec | None = None) -> None:
    """Raise an error unless SentencePiece itself encodes and decodes ``texts`` in the same way."""
    codec, own = codec or Codec(model), _own(model)
    for text, numbers in zip(texts, codec.encode(texts), strict=True):
        wanted = own.encode(text)
        if numbers.tolist() != wanted or codec.decode(numbers) != own.decode(wanted):
            raise ValueError(f"the rebuilt model differs from SentencePiece on {text[:80]!r}")


def _threads(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.task.cpus", "1"))


def _encoder(model: bytes, threads: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model, threads)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.iloc[i:i + TEXTS_AT_ONCE]]
                check_parity(model, [t for t in texts if crc32(t.encode("utf-8", "replace")) % PARITY_SHARE == 0], codec)
                numbers = codec.encode(texts)
                yield pd.DataFrame({"tokens": numbers, "n_tokens": [len(x) for x in numbers],
                                    "restored": [codec.decode(x) == t for x, t in zip(numbers, texts, strict=True)]})
    return encode


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the ``tokens`` of ``text``, their number ``n_tokens``, and whether they decode to it (``restored``).

    The tasks check one whole text in ``PARITY_SHARE``, chosen by its checksum, against SentencePiece itself; a difference
    fails the job. Null and empty texts have no tokens. Columns of these names are replaced.
    """
    run = F.pandas_udf(_encoder(model, _threads(docs)), "tokens array<int>, n_tokens int, restored boolean")
    return with_fields(docs, run(F.col(text)), ["tokens", "n_tokens", "restored"])


def decode(encoded: DataFrame, model: bytes, tokens: str = "tokens", name: str = "text") -> DataFrame:
    """``encoded`` with the text of column ``tokens``; null tokens give null. A column called ``name`` is replaced."""
    threads = _threads(encoded)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model, threads)
        for batch in batches:
            yield pd.Series([None if x is None else codec.decode(x) for x in batch], dtype=object)

    return with_fields(encoded, F.struct(F.pandas_udf(run, "string")(F.col(tokens)).alias(name)), [name])
