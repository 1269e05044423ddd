"""From raw documents to token ids, in five stages.

Poor texts go, one document of each group of near duplicates stays, personal data
is taken out, sources are sampled to their target weights, and what is left is
tokenised.  Each stage is written as Parquet under the session's shared folder and
read again by the next, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.llm import bpe, mixing, privacy, quality, simhash
from widthwise.tables import shared_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes personal data and the words that reveal it out of the texts."""
    return privacy.sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics meet their target weights."""
    return mixing.sample_mixture(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    tokens = bpe.tokenize_documents(docs.select(F.struct("doc_id", "lang", "source", "text").alias("doc"), "text"), id_col="doc")
    same = F.coalesce("doc.text", F.lit("")) == F.col("decoded")
    return tokens.select("doc.doc_id", "doc.lang", "doc.source", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
