"""Preparation of training sequences from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before it kept.  Between stages the documents are written and read again,
so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalflow.llm import exact_dedup, packing, pii, queries, simhash, toxicity
from vitalflow.llm.tables import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, folder))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_copies", remove_copies),
    ("remove_near_copies", remove_near_copies),
    ("redact_personal_data", redact_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
