"""The columns that the corpus queries derive from their operators' results, worked out again in plain Python."""

import hashlib
import os
import zlib

import pytest

from cadence.llm import queries
from tests.llm.test_operators import fixed_rule_spans


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, sf_dir):
    """Each document's whole text, in ascending order of the ids."""
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)}


def rows_of(df, texts):
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == texts.keys()
    return rows


def test_personal_data_digest_and_counts(spark, sf_dir, texts):
    for i, row in rows_of(queries.personal_data(spark, sf_dir), texts).items():
        spans = fixed_rule_spans(texts[i])
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(kind == k for k, *_ in spans) for kind in ("email", "ip", "card", "phone")]


def test_edited_texts(spark, sf_dir, texts):
    rows, ids = rows_of(queries.document_fingerprints(spark, sf_dir), texts), list(texts)
    for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[after][:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_next <= 1 and (edited != text or rows[i].fingerprint == rows[i].edited_fingerprint)


def test_shard_places(spark, sf_dir, texts):
    rows = rows_of(queries.document_shards(spark, sf_dir), texts)
    for i, row in rows.items():
        raw = texts[i].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
    for shard in range(queries.SHARDS):
        slots = sorted(r.slot for r in rows.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_held_out_folds(spark, sf_dir, texts):
    languages = rows_of(queries.document_languages(spark, sf_dir), texts)
    toxicity = rows_of(queries.toxicity_scores(spark, sf_dir), texts)
    for i in texts:
        assert languages[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert toxicity[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert toxicity[i].predicted == (toxicity[i].score >= 0.5) and 0 <= toxicity[i].score <= 1
