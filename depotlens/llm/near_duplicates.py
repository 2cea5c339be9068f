"""Group documents that share most of their word n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.components import connected_components
from depotlens.llm.tables import arrow_rows, free_name, save, tidy
from depotlens.llm.words import mix, shingles, word_hashes

# Shingles are counted in classes by their first 23 bits. Tasks exchange these
# counts in blocks, without those that are 0.
COUNT_BITS, COUNT_BLOCKS = 23, 64
# Classes of shingles whose counts' parity a set remembers, in 64-bit words.
# Sets from a certain size on also have more and finer classes.
PARITY_WORDS, FINE_WORDS, FINE_SIZE = 16, 128, 800
# Ids of texts to compare or drop are sent to all tasks if there are no more than this
# (16 MB); beyond it, texts are moved to the ids.
BROADCAST_ROWS = 1_000_000
# Texts that a task holds at once, with the hashes of all their words.
TEXTS_AT_ONCE = 300


def _pack_counts(counts: np.ndarray) -> bytes:
    """The counts above 0, each with the step from the one before it."""
    found = np.flatnonzero(counts)
    return zlib.compress(np.concatenate([np.diff(found, prepend=-1), counts[found]]).tobytes(), 1)


def _add_counts(total: np.ndarray, data: bytes) -> None:
    steps, counts = np.frombuffer(zlib.decompress(data), np.int64).reshape(2, -1)
    total[np.cumsum(steps) - 1] += counts


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each block."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            _add_counts(sums.setdefault(block, np.zeros((1 << COUNT_BITS) // COUNT_BLOCKS, np.int64)), data.as_py())
    for block, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([_pack_counts(counts)])],
                                         ["block", "counts"])


def _count_classes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's texts each class has, in blocks."""
    counts = np.zeros(1 << COUNT_BITS, np.int32)
    for batch in batches:
        values, _ = shingles(*word_hashes(batch.column(0)), width)
        np.add.at(counts, (values >> np.uint64(64 - COUNT_BITS)).astype(np.int32), 1)
    for block, part in enumerate(np.split(counts, COUNT_BLOCKS)):
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([_pack_counts(part)])],
                                         ["block", "counts"])


def _count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the shingles of each class are in all texts, on a scale of 0 to 255.

    A shingle in many texts makes its class stand out. The scale decides in
    which order sets are searched and not what is found.
    """
    schema = "block int, counts binary"
    blocks = docs.select("text").mapInArrow(lambda batches: _count_classes(batches, width), schema)
    blocks = blocks.withColumn("part", F.spark_partition_id() % COUNT_BLOCKS)
    # Counts of some tasks first, then of all, so that no task reads too many.
    blocks = blocks.repartition("block", "part").select("block", "counts").mapInArrow(_sum_blocks, schema)
    blocks = blocks.repartition("block").mapInArrow(_sum_blocks, schema)
    total = np.zeros((COUNT_BLOCKS, (1 << COUNT_BITS) // COUNT_BLOCKS), np.int64)
    for row in save(blocks, "shingle-counts").collect():
        _add_counts(total[row.block], row.counts)
    return np.minimum(8 * np.log2(1 + total.ravel()), 255).astype(np.uint8)


def _parity(values: np.ndarray, words: int) -> list[int]:
    """For each class of shingles, by their first bits, whether their number is odd."""
    classes = (values >> np.uint64(65 - (64 * words).bit_length())).astype(np.int64)
    bits = np.bincount(classes, minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def _set_name(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, hash, parity bits and rarest shingles of each text's set.

    Two sets that are similar enough share one of these first shingles, as
    the others alone are too few.
    """
    frequency = _count_shingles(docs, width)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, borders = shingles(*word_hashes(batch.column(1)), width)
            weight = frequency[(values >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            names, parities, firsts = [], [], []
            for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
                own, size = values[start:end], end - start
                parities.append(_parity(own, PARITY_WORDS) + (_parity(own, FINE_WORDS) if size >= FINE_SIZE else []))
                names.append(_set_name(own))
                order = np.argsort(weight[start:end], kind="stable")
                first = size - -(-percent * size // 100) + 1 if size else 0
                firsts.append(own[order[:first]].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in firsts])]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int64), *firsts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(borders)), pa.array(names, pa.int64()),
                 pa.array(parities, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["doc_id", "size", "set", "parity", "first"])

    schema = "doc_id long, size long, set long, parity array<long>, first array<long>"
    return save(docs.mapInArrow(describe, schema), "shingle-sets")


def _sent_if_few(ids: DataFrame) -> DataFrame:
    """Saved ids that a join sends to all tasks, so that texts stay where they are, unless there are too many."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _least_shared(size: Column, other: Column, percent: int) -> Column:
    """How many shingles two sets of these sizes must share."""
    return F.ceil(percent * (size + other) / (100 + percent))


def _candidates(rows: DataFrame, others: DataFrame, percent: int, condition: Column | None = None) -> DataFrame:
    """Pairs of sets with a rare shingle in common, after length and position filters.

    A pair's first common shingle has no common one before it, so what follows
    it in either set bounds what they can share.
    """
    a, b = rows.alias("a"), others.alias("b")
    pairs = a.join(b, F.col("a.shingle") == F.col("b.shingle")).filter("a.set != b.set")
    if condition is not None:
        pairs = pairs.filter(condition)
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    pairs = pairs.filter((100 * small >= percent * large)
                         & (left >= _least_shared(F.col("a.size"), F.col("b.size"), percent)))
    return pairs.select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs that are similar enough, compared once and only if they may join two groups.

    Parity bits that differ show shingles that only one of both sets has. The
    sets of the pairs that are left are made again from their texts.
    """
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, borders = shingles(*word_hashes(batch.column(1)), width)
            lists = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values.view(np.int64)))
            # A repeated id may bring a text that has another set.
            names = [_set_name(values[start:end]) for start, end in zip(borders[:-1], borders[1:])]
            right = pa.array(np.array(names, np.int64) == batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["set", "shingles"]).filter(right)

    for end in ("a", "b"):
        summary = sets.select(F.col("set").alias(end), F.col("size").alias(f"size_{end}"), F.col("parity").alias(f"parity_{end}"))
        pairs = pairs.join(summary, end)
    least = _least_shared(F.col("size_a"), F.col("size_b"), percent)
    fine = F.least("size_a", "size_b") >= FINE_SIZE
    part = lambda name: F.slice(name, F.when(fine, PARITY_WORDS + 1).otherwise(1), F.when(fine, FINE_WORDS).otherwise(PARITY_WORDS))
    differ = F.aggregate(F.zip_with(part("parity_a"), part("parity_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    pairs = pairs.filter(differ <= F.col("size_a") + F.col("size_b") - 2 * least).select("a", "b", least.alias("least"))
    pairs = save(pairs, "likely-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "doc_id"), "set")
    named = _sent_if_few(save(named, "paired-sets"))
    members = save(docs.join(named, "doc_id").select("set", "text").mapInArrow(
        list_shingles, "set long, shingles array<long>"), "members")

    def compare(pairs: DataFrame) -> DataFrame:
        # The set that many pairs share comes last, so it is not moved with each.
        for end in ("b", "a"):
            pairs = pairs.join(members.select(F.col("set").alias(end), F.col("shingles").alias(f"shingles_{end}")), end)
        shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return save(pairs.filter(shared >= F.col("least")).select("a", "b"), "similar-pairs")

    # First one pair of each set, then those that may join two groups.
    first = pairs.groupBy("b").agg(F.min_by(F.struct("a", "least"), "a").alias("first")).select("first.a", "b", "first.least")
    links = compare(first)
    groups = connected_components(links)
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    return links.union(compare(pairs.filter(apart).select("a", "b", "least")))


@tidy
def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Documents with similar sets of word n-grams, in groups.

    Two documents link when their sets of ``width``-word shingles share at
    least ``percent`` of their union. Equal sets are compared as one. Sets
    are compared with one that stands for their group, and only then with those of
    other groups, so near copies are not expanded into all their pairs.

    A text with fewer words has one shingle; an empty or missing one has none
    and links with nothing. Long texts are compared whole. Other columns are
    ignored. Returns a row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links reach.
    """
    docs = docs.select(docs[id].cast("long").alias("doc_id"), docs[text].alias("text"))
    with arrow_rows(docs.sparkSession, TEXTS_AT_ONCE):
        described = _describe_sets(docs, width, percent)
        groups = _link_sets(docs, described, width, percent)
    return _name_groups(described, groups).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def _name_groups(described: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest document id of each group of sets."""
    # A set without shingles stays alone, named by its document.
    placed = described.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    full, empty = placed.filter("size > 0"), placed.filter("size = 0")
    smallest = save(full.groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    return full.join(smallest, "component").unionByName(empty.withColumn("component_id", F.col("doc_id")))


def _shared_rows(described: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set that it may share with a similar one.

    What follows a shingle in its set bounds how large a similar set can be in
    which it is the first common one. In order of size, a row stays if the next
    set is within its bound, or if it is within the bound of a set before it.
    """
    rows = described.filter("size > 0").select("set", "size", F.posexplode("first").alias("place", "shingle"))
    order = Window.partitionBy("shingle").orderBy("size", "set")
    rows = rows.withColumn("last", F.lag("set").over(order)).filter("last is null or last != set").drop("last")
    rows = rows.withColumn("bound", F.floor((100 + percent) * (F.col("size") - F.col("place")) / percent) - F.col("size"))
    before = F.max("bound").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"next": F.lead("size").over(order), "before": before})
    return save(rows.filter("next <= bound or size <= before").drop("bound", "next", "before"), "shared-rows")


def _paired_sets(described: DataFrame, rows: DataFrame) -> DataFrame:
    """Size, parity bits and a document of each set in ``rows``."""
    return save(described.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                                             F.first("parity").alias("parity"))
                .join(rows.select("set").distinct(), "set"), "sets")


def _link_sets(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of the sets that have a similar one.

    Sets that share a rare shingle are first compared with one of them only,
    which joins most groups of near copies; then each remaining pair of
    different groups. The groups are those of all links.
    """
    rows = _shared_rows(described, percent)
    # Of near copies, the one with the fewest changes has the most shared shingles. It leads.
    # Only those count that a set of equal size could share first, as larger sets keep more.
    even = F.col("size") - F.col("place") >= _least_shared(F.col("size"), F.col("size"), percent)
    rows = rows.join(rows.groupBy("set").agg(F.count_if(even).alias("n")), "set")
    leaders = rows.groupBy("shingle").agg(F.max_by("set", F.struct("n", "set")).alias("leader"))
    rows = save(rows.drop("n").join(leaders, "shingle"), "led-rows")

    sets = _paired_sets(described, rows)
    first = rows.filter("set = leader")
    links = _verified(_candidates(rows, first, percent), sets, docs, width, percent)
    groups = connected_components(links)

    # Sets outside the largest group of a shingle meet all others of that shingle.
    rows = save(rows.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set")), "grouped-rows")
    largest = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
    largest = save(largest.filter("groups > 1").drop("groups"), "largest-groups")
    rows = rows.join(largest, "shingle")
    apart = F.expr("a.component != b.component and a.set != a.leader and b.set != b.leader "
                   "and (b.component = b.largest or a.set < b.set)")
    rest = save(_candidates(rows.filter("component != largest"), rows, percent, apart), "remaining-pairs")
    if rest.isEmpty():
        return groups
    return connected_components(links.union(_verified(rest, sets, docs, width, percent)))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Rows that repeat an id stay or go together; see ``group_similar``.
    """
    name = free_name(docs, "kept_id")
    groups = group_similar(docs, width, percent, id, text)
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(name)).distinct()
    others = _sent_if_few(save(others, "near-copies"))
    return docs.join(others, docs[id] == others[name], "left_anti")
