"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before kept and returns a DataFrame, which is written and read again as
the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, packing, personal_data, quality, simhash
from orderlake.llm.storage import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that their nearest labelled neighbours vote to be of good quality."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(F.struct("*").alias("doc"), "text")
    return quality.score_quality(scored, model).where("score >= 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each near-duplicate group.

    Rows that share a doc_id are one document. Those without one can't be told apart and stay.
    """
    groups = simhash.near_duplicates(docs, words=3, max_bits=3)
    kept = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
    return docs.join(kept.where("not first").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of benchmark items."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"), size=13)
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def mask_private_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    field = personal_data.learn_field(docs)
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text"), field))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer(), 2048)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
