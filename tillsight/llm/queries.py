"""The text operators applied to the tables of one folder, with their standard settings.

Each function takes a session and the folder that holds ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet, and returns one result for the whole table. Most write intermediate tables
to the shared checkpoint folder when called.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    clusters,
    decontamination,
    filter_audit,
    fingerprints,
    languages,
    mixing,
    near_duplicates,
    packing,
    pages,
    personal_data,
    quality,
    repeated_passages,
    token_counts,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixing.mix_shares(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return languages.predict_languages(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document for the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without all but the first copy of each repeated passage."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are."""
    return fingerprints.fingerprint_neighbours(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences, with a checksum of the ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a hash of its centroid's components."""
    clustered = clusters.cluster_vectors(table(spark, folder, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clustered.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of their orders, by language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
