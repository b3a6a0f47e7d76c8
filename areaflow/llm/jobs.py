"""One function per job over a folder of ``<table>.parquet`` files: ``fn(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm import (
    byte_bpe,
    compression_quality,
    embedding_links,
    packing,
    page_text,
    periodic_runs,
    personal_data,
    quality_rules,
    ranked_search,
    repeated_sentences,
    repeated_text,
    simhash,
    table_bpe,
)
from areaflow.sources.tables import read_table


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_texts(read_table(spark, tables_dir, "pages"))


def _round_trip(documents: DataFrame, coded: Column) -> DataFrame:
    return documents.select("doc_id", coded.alias("c")).select(
        "doc_id", F.expr("cast(octet_length(c.ids) / 4 as long)").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"), F.sha2("c.decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    return _round_trip(read_table(spark, tables_dir, "documents"), byte_bpe.round_trip("text"))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.quality_report(read_table(spark, tables_dir, "documents"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data found in every document."""
    return personal_data.personal_data_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""
    return repeated_text.repeat_report(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is good, learnt from the labelled ones."""
    return compression_quality.quality_scores(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of nearly the same direction, and their groups."""
    return embedding_links.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences and lines that stand earlier in the corpus."""
    return repeated_sentences.without_repeated_sentences(read_table(spark, tables_dir, "documents"))


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with most repeats, and digests of them and of the text without them."""
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("r")).select("doc_id", "r.*")
    most = F.expr("""
        reduce(runs, cast(null as struct<start: long, length: long, period: long>), (best, r) ->
               if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("(1000 * most.length) div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def ranked_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``token_round_trip``, with the vocabulary for many languages, which is a file of token ranks."""
    return _round_trip(read_table(spark, tables_dir, "documents"), table_bpe.round_trip("text"))
