"""Each corpus operator applied to the tables of a folder: functions of (spark, source)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cadence.llm import (fingerprints, importance, language, licenses, near_duplicates, neighbours, packing,
                         sentencepiece_codec, sharding, token_files, toxicity)
from cadence.llm import personal_data as private
from cadence.llm.tables import read, stored

SHARDS = 8
MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"  # the same vocabulary


def model_bytes(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def vocabulary(folder: str | None = None) -> list[str]:
    """The pieces of that model."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model_bytes(folder))
    return [p.piece for p in proto.pieces if p.type == sentencepiece_codec.NORMAL]


def token_ranks(folder: str | None = None) -> bytes:
    """The byte-level tokenizer's ranks in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data and secrets of every document: counts by kind, and all spans."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    found = private.find(docs, private.fit(docs)).select("doc_id", "spans")

    def count(kind: str) -> Column:
        held = F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))
        return F.size(held).cast("bigint").alias(f"n_{kind}")

    base = private.listing(F.filter("spans", lambda s: s["base"]))
    return found.select("doc_id", *[count(k) for k in private.BASE_KINDS], F.sha2(base, 256).alias("base_sha256"),
                        private.listing(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_duplicates.near_duplicates(read(spark, source, "documents").select("doc_id", "text")).drop("text")


def sentencepiece_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Every document as SentencePiece tokens."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode(docs, model_bytes()).drop("text")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a fifth of the labels is held out."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    labels = read(spark, source, "labels").select("doc_id", "toxic")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.where(fold("doc_id", 5) != 0)))
    return toxicity.assess(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "offending")


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edited_copies(read(spark, source, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read(spark, source, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Training sequences of three permitted lengths from every document: tokens, text, and the pieces they are made of."""
    return packing.pack(read(spark, source, "documents"), token_ranks())


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes; equal texts stay side by side.

    The sort key is the hash of the text, refined by that of the id, so a boundary falls inside a group of equal
    texts only where the group is too large for the balance.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(text).bitwiseAND(~0xFFFFFF).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(0xFFFFFF))
    rows = stored(read(spark, source, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")), "document_sizes")
    placed = sharding.shard(rows, F.col("key"), F.col("size"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Licence notices of every document, exact and misspelt."""
    found = licenses.scan(read(spark, source, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score", "spans")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document; a third of the labels is held out."""
    docs = read(spark, source, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(fold("doc_id", 3) != 1), vocabulary())
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))


def token_id_files(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in binary token files, read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), encoding="utf-8") as file:
        definition = file.read()
    files = token_files.write(read(spark, source, "documents"), definition)
    return token_files.read(files, with_ids=False).drop("ids")


def benchmark_like_sample(spark: SparkSession, source: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, and every document's weight."""
    return importance.resample(read(spark, source, "documents"), read(spark, source, "benchmark"))
