"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm import packing, personal_data, quality_rules, repeated_text, simhash
from areaflow.session import shared_root


def _with_text(documents: DataFrame) -> DataFrame:
    """``documents`` with n_chars, if they have it, counted again."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.good_documents(documents)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group of near copies; rows without an id stay."""
    groups = simhash.near_duplicates(documents)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(
        documents.columns)


def remove_repeated_text(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out long strings that stand earlier in the corpus."""
    return _with_text(repeated_text.remove_repeats(documents))


def mask_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _with_text(documents.withColumn("text", personal_data.masked("text")))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Places the token pieces of all documents in training sequences."""
    return packing.pack_documents(documents)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated text", remove_repeated_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written below ``spark.checkpoint.dir``."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
