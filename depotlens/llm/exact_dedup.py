"""Exact deduplication of long texts through recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import SPACES, free_name, save, tidy

# A chunk ends at a punctuation mark or symbol after one of a few characters.
# Such places are rarer than the least length of a chunk, so borders depend on
# the text around them and are found again behind an edit.
CHUNK = r"(?s).{64,8192}?[aio1-3][\p{P}\p{S}]|.{1,8192}"
ATTEMPTS = 5


def normalised(text: Column) -> Column:
    """The text without white space; a missing text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def text_digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(normalised(text), F.lit(CHUNK), F.lit(0))


def _chunk_id(chunk: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(F.lit(seed + 1), chunk).alias("b"))


def verified_seed(docs: DataFrame, text: str = "text") -> int:
    """A seed for which each chunk identifier stands for one chunk only.

    Deduplicates the chunks of all texts, each copied once at most per task,
    and compares those that share an identifier. With 128-bit identifiers the
    first seed practically always holds.
    """
    for seed in range(0, 2 * ATTEMPTS, 2):
        chunks = docs.select(F.explode(_chunks(docs[text])).alias("chunk"))
        distinct = chunks.select(_chunk_id(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        clashes = distinct.groupBy("id").count().filter(F.col("count") > 1)
        if clashes.isEmpty():
            return seed
    raise ValueError("chunk identifiers clash under every seed")


@tidy
def find_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents have equal texts, white space aside, and which one stays.

    Each text becomes a recipe, the ordered list of its chunks' identifiers,
    and only recipes are grouped and compared. The longest original text
    stays, then the smallest id. Missing and empty texts are equal. Of rows
    that repeat an id and a text, one stays. Other columns are ignored.

    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.
    """
    seed = verified_seed(docs, text)
    recipes = save(docs.select(
        docs[id].alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.length(docs[text]), F.lit(0)).alias("length"),
        F.transform(_chunks(docs[text]), lambda chunk: _chunk_id(chunk, seed)).alias("recipe"),
        text_digest(docs[text]).alias("text_sha256"),
    ), "recipes")
    # Bitwise NOT turns the largest value into the smallest id.
    best = F.max(F.struct("length", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row")))
    groups = save(recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size")), "copy-groups")
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.bitwise_not("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.bitwise_not("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; see ``find_copies``."""
    found = find_copies(docs, id, text)
    name, digest = free_name(docs, "found_id"), free_name(docs, "digest")
    ids = found.groupBy(F.col("doc_id").alias(name)).agg(F.count("*").alias("rows"), F.count_if("kept").alias("stay"))
    changed = ids.filter("stay < rows").select(name, "stay")
    rest = docs.join(changed, docs[id].eqNullSafe(changed[name]), "left_anti")
    mixed = changed.filter("stay > 0").select(name)
    if mixed.isEmpty():
        return rest
    # Ids that repeat, of whose rows some stay, are settled text by text.
    kept = found.filter("kept").select(F.col("doc_id").alias(name), F.col("text_sha256").alias("kept_digest")).distinct()
    some = docs.join(mixed, docs[id].eqNullSafe(mixed[name]), "left_semi")
    some = some.withColumn(digest, text_digest(F.col(text)))
    same = some[id].eqNullSafe(kept[name]) & (some[digest] == kept["kept_digest"])
    return rest.unionByName(some.join(kept, same, "left_semi").dropDuplicates([id, digest]).drop(digest))
