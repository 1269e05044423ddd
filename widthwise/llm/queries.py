"""The training-data operators applied to a folder of tables, with production parameters.

Each function takes (spark, folder) and returns its whole result; the folder holds
``documents``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, collocations, divergence, language, licenses, mixing, privacy, quality, shards, simhash, vectors, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 3-word shingles differ in at most 2 bits."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.quality_report(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archive packages that it was written to."""
    return warc.archive_round_trip(_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it."""
    return privacy.privacy_report(_table(spark, folder, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, probability and draw of every document in a mixture with tempered sources, languages and topics."""
    return mixing.mixing_report(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, as link counts and groups."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.98)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with their coverage and place."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    return bpe.tokenize_documents(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shards.shard_documents(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"), most_words=3, support=10, absorbed_percent=50, per_language=2000)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"), least_docs=30, per_group=50)
