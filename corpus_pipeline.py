"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and gets what the one before it
kept. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.llm import exact_dedup, language_id, mixing, near_duplicates, packing, queries
from depotlens.llm.tables import read_documents, save

# Texts less similar than this to every learned language are in none of them;
# short ones need less.
LEAST_SIMILARITY = 0.1
# The part of all tokens that the mixture may use.
MIXTURE_SHARE = 0.8
# How often the mixture may take a document where its language is scarce.
MIXTURE_EPOCHS = 4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages learned from all of them.

    Texts without a letter go.
    """
    return language_id.keep_known(docs, language_id.learn_languages(docs), LEAST_SIMILARITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    return near_duplicates.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents chosen so that forms, languages and sources reach their weights.

    Scarce ones are repeated.
    """
    return mixing.take_mixed(docs, queries.mixture_levels(docs), queries.MIXTURE, MIXTURE_SHARE, MIXTURE_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2,048, a row per piece of a document."""
    return packing.pack_sequences(docs, queries.tokenizer_dir())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written first."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
