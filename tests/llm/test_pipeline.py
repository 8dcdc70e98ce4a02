"""What each stage of the corpus pipeline keeps and changes. The added documents are made up."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NULL, NO_LETTER, COPY, ADDRESS = range(10**6, 10**6 + 4)


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, sf_dir):
    given = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = given.where("lang is not null and length(text) > 1000").orderBy("doc_id").first()["text"]
    rows = [(NULL, None), (NO_LETTER, "12 ½ !"), (COPY, text), (ADDRESS, "Write to ann@example.org. " + text[::-1])]
    added = spark.createDataFrame([(i, t, None, "added", len(t or "")) for i, t in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    return given.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in given.schema]))


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_language_stage_drops_texts_without_letters(spark, docs, sf_dir):
    kept = corpus_pipeline.known_language(spark, docs, sf_dir)
    assert kept.columns == docs.columns and not ids(kept) & {NULL, NO_LETTER} and COPY in ids(kept)
    assert kept.where("doc_id = %d" % COPY).first().lang is not None


def test_near_duplicate_stage_keeps_the_first_copy(spark, docs, sf_dir):
    kept = corpus_pipeline.one_of_each_class(spark, docs, sf_dir)
    text = docs.where(F.col("doc_id") == COPY).first().text
    assert kept.columns == docs.columns and COPY not in ids(kept) and ADDRESS in ids(kept)
    assert kept.where(F.col("text") == text).count() <= 1


def test_personal_data_stage_redacts_and_keeps_all(spark, docs, sf_dir):
    kept = corpus_pipeline.redacted(spark, docs, sf_dir)
    row = kept.where(F.col("doc_id") == ADDRESS).first()
    assert ids(kept) == ids(docs) and row.text.startswith("Write to <email>. ") and row.n_chars == len(row.text)


def test_packing_stage_holds_every_character(spark, docs, sf_dir):
    packed = corpus_pipeline.training_sequences(spark, docs, sf_dir).agg(F.sum(F.length("text"))).first()[0]
    assert packed == docs.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).first()[0]


def test_toxicity_stage_keeps_most_documents(spark, docs, sf_dir):
    kept = corpus_pipeline.without_toxic(spark, docs, sf_dir)
    assert kept.columns == docs.columns and {NULL, NO_LETTER} <= ids(kept) and kept.count() > 0.7 * docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_pass_on_empty_tables(spark, docs, sf_dir, name, stage):
    assert stage(spark, docs.limit(0), sf_dir).count() == 0
