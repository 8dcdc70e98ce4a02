"""Turn raw documents into training sequences: language, toxicity, near-duplicates, personal data, packing.

Every stage takes the documents that the one before kept, as a stored table. Stages that use Python workers lower
the session's Arrow batch size, so that a worker never holds many long texts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import language, near_duplicates, packing, personal_data, toxicity
from cadence.llm.queries import token_ranks, vocabulary
from cadence.llm.tables import fresh, read, stored


BATCH_BYTES = 8 << 20


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; missing ``lang`` labels are filled in.

    Texts that are null or have no letter, those that no language clearly explains best, and those whose letters are
    strange to all of these languages go.
    """
    _small_batches(spark)
    found = language.identify(docs, language.fit(docs, vocabulary()))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5)
                       & (F.col("strangeness") < language.FOREIGN))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model of the labelled ones doesn't find toxic."""
    _small_batches(spark)
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    return toxicity.assess(docs, model).where(F.col("score") < 0.5).select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of copies and near copies.

    Classes are found without the other columns; each document then moves once, to meet the list of those kept.
    """
    _small_batches(spark)
    row = fresh(docs, "_row")
    marked = docs.withColumn(row, F.concat_ws(":", "doc_id", F.md5(F.coalesce("text", F.lit("")))))
    kept = near_duplicates.near_duplicates(marked.select("doc_id", "text", row)).where("is_first").select(row).distinct()
    return marked.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind; ``n_chars`` follows."""
    found = personal_data.find(docs, personal_data.fit(docs))
    return (found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts in training sequences."""
    _small_batches(spark)
    return packing.pack(docs, token_ranks())


STAGES = [
    ("language", known_language),
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each_class),
    ("personal_data", redacted),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``, each to the stored result of the one before."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
