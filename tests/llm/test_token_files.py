"""Token files: exact round trips, random access and the tokenizer's own ids. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import token_files


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("most", [1, 15, 16, 300, 70_000, 2**32 - 1])
def test_any_stretch_of_a_file_reads_back(most):
    rng = np.random.default_rng(most)
    for n in (0, 1, 2, 511, 512, 513, 5000):
        ids = (rng.random(n) ** 6 * most).astype(np.uint32)
        file = token_files.TokenFile(token_files.as_file([7, None], [n // 3, n], ids))
        assert file.ids(0, n).tolist() == ids.tolist()
        assert [file.document(i).tolist() for i in (0, 1)] == [ids[:n // 3].tolist(), ids[n // 3:].tolist()]
        for _ in range(20):
            a, b = sorted(rng.integers(0, n + 1, 2).tolist())
            assert file.ids(a, b).tolist() == ids[a:b].tolist()


def test_files_are_smaller_than_two_bytes_a_token():
    ids = np.random.default_rng(3).zipf(1.3, 100_000).clip(1, 50_256).astype(np.uint32)
    assert len(token_files.as_file([1], [len(ids)], ids)) < 1.7 * len(ids)


def test_pieces_encode_like_whole_texts(definition):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    rng = random.Random(5)
    parts = ["a", "it's", " ", "  ", "\n", "\n\n", "\t", "é", "\xa0", "\x1c", "!", "12", "<|endoftext|>", "🙂", " ", "b,c"]
    texts = ["", " ", *["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]]
    found = token_files.Encoder(definition, 2).encode(texts)
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_words_are_encoded_once_whatever_follows_them(definition):
    from tokenizers import Tokenizer
    words = ["stone", "\u00e9t\u00e9", "Weather"]
    tails = ["", ".", "'s", "\u2019s", "\u2014and", "2nd", ".\nNext"]
    odd = ["ab\u044f", "e\u0301t", "x\u00b2", "na\u00efve\u01c5\u0250", "\u4e2d\u6587", "_a", "a\x00b"]  # not cut into words and tails
    pieces = [w + t for w in words for t in tails] + odd
    encoder, tokenizer = token_files.Encoder(definition, 2), Tokenizer.from_str(definition)
    texts = [" ".join(pieces), " ".join(reversed(pieces)), *pieces]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], text
    assert set(words) <= set(encoder.words) and len(encoder.words) <= len(words) + len(odd)


def test_documents_read_back_in_order_of_their_ids(spark, definition):
    from tokenizers import Tokenizer
    rng = random.Random(1)
    texts = [None, "", "é " * 3000, *["".join(rng.choices("ab c\n", k=rng.randrange(200))) for _ in range(300)]]
    rows = [(i * 7 % 1009, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (0, "repeated id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(5)
    files = token_files.write(docs, definition, tokens_per_file=2000)
    assert files.count() > 3
    found = sorted(token_files.read(files).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_str(definition), 0
    wanted = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for row, (doc_id, text, _) in zip(found, wanted, strict=True):
        ids = [*tokenizer.encode(text or "").ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read(token_files.write(docs.where(F.lit(False)), definition)).count() == 0
