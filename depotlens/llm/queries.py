"""Each operator with production settings over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import (
    co_training, divergence, exact_dedup, language_id, language_model, mixing, near_duplicates, packing, sharding,
    vector_copies, vector_search,
)
from depotlens.llm.tables import in_share, read_documents

# A text is short-form below this number of characters.
LONG_FORM = 4000
SHARDS = 24
# Weights of the mixture's tree: text form, then language; sources count alike.
MIXTURE = {"long": 0.4, "short": 0.6,
           "long/en": 0.4, "long/de": 0.2, "long/fr": 0.2, "long/es": 0.2,
           "short/en": 0.4, "short/de": 0.2, "short/fr": 0.2, "short/es": 0.2}


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def mixture_levels(docs: DataFrame) -> list:
    """Form of the text, language and source, from the root down."""
    form = F.when(F.length(docs["text"]) >= LONG_FORM, "long").otherwise("short")
    return [form, docs["lang"], docs["source"]]


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents equal another, white space aside, and which one stays."""
    return exact_dedup.find_copies(read_documents(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = read_documents(spark, tables_dir)
    held_out = in_share(F.col("doc_id"), 4, 2)
    prototypes = language_id.learn_languages(docs.filter(~held_out))
    predicted = language_id.identify_languages(docs, prototypes)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen so that forms, languages and sources reach their weights."""
    docs = read_documents(spark, tables_dir)
    return mixing.mix_sources(docs, mixture_levels(docs), MIXTURE)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with a checksum per piece."""
    pieces = packing.pack_sequences(read_documents(spark, tables_dir), tokenizer_dir())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates.group_similar(read_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return vector_search.search_vectors(vectors, vectors["vec_id"] % 50 == 0)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all texts, learned from six sevenths of them."""
    held_out = in_share(F.col("doc_id"), 7, 2)
    scores = language_model.score_texts(read_documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, alike ones together."""
    docs = read_documents(spark, tables_dir)
    dimensions = {"length": F.log1p(F.length(docs["text"])), "lang": docs["lang"], "source": docs["source"]}
    placed = sharding.assign_shards(docs, dimensions, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good: neither of low quality nor toxic."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return co_training.score_quality(docs, labels.select("doc_id", good.alias("good")), [docs["source"], docs["lang"]])


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's words differ from other sources and from its language."""
    return divergence.audit_sources(read_documents(spark, tables_dir))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least 0.98."""
    return vector_copies.group_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
