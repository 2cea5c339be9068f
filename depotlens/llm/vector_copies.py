"""Group vectors that point almost the same way."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, exp, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.llm.components import connected_components
from depotlens.llm.tables import arrow_rows, save, tidy

# One-dimensional projections of each vector, and how far a window reaches to
# both sides, in standard deviations of what parts two vectors just similar enough.
PROJECTIONS, REACH = 24, 2.0
# Part of all such pairs that each step must find.
RECALL = 0.9995
# Vectors compared in one task, queries counted at once, and pairs verified at once.
BLOCK, QUERIES, PAIRS = 8192, 512, 1 << 16
# A label with more vectors than this is cut into cells, by the projections'
# intervals of this width; a cell of any size is compared whole.
CELL, INTERVAL = 8192, 2.0


def least_collisions(recall: float = RECALL) -> int:
    """The most collisions that can be asked for and still be reached with this chance.

    Two vectors at distance d have projections that differ by a normal
    variable with deviation d, so each window holds the other with one known chance.
    """
    inside, total = erf(REACH / sqrt(2)), 0.0
    for count in range(PROJECTIONS, 0, -1):
        total += comb(PROJECTIONS, count) * inside**count * (1 - inside) ** (PROJECTIONS - count)
        if total >= recall:
            return count
    return 0


def _cuts(vectors: int, distance: float, full: int) -> tuple[int, int]:
    """Projections that name a cell, and how many times vectors are dealt to cells.

    Two vectors just similar enough share a cell at least once with the chance asked for.
    """
    cuts = max(0, ceil(log2(max(1, vectors) / full)))
    wide = INTERVAL / distance
    same = erf(wide / sqrt(2)) - sqrt(2 / pi) / wide * (1 - exp(-(wide**2) / 2))
    return cuts, 1 if cuts == 0 else ceil(log(1 - RECALL) / log(1 - same**cuts))


def _directions(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1, a row each."""
    out = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    out /= np.abs(out).max(1, keepdims=True)  # so that no square overflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _name_cells(unit: np.ndarray, vectors: int, distance: float, full: int) -> np.ndarray:
    """The cell of each vector in each deal, as a number."""
    cuts, deals = _cuts(vectors, distance, full)
    chance = np.random.default_rng(5)
    lines, shifts = chance.standard_normal((unit.shape[1], cuts * deals)), chance.uniform(0, INTERVAL, cuts * deals)
    at = np.floor((unit @ lines + shifts) / INTERVAL).astype(np.int64).reshape(len(unit), deals, cuts)
    return at @ chance.integers(1, 1 << 62, cuts)


def _to_cells(distance: float, full: int):
    """Add its cells to each vector; vectors of a label and length are dealt alike."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, kind = np.unique(np.stack([batch["size"].to_numpy(), batch["width"].to_numpy()]), axis=1, return_inverse=True)
            for k, (size, width) in enumerate(kinds.T.tolist()):
                part = batch.filter(pa.array(kind.ravel() == k))
                cells = _name_cells(_directions(part["vector"], width), size, distance, full)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * cells.shape[1], pa.int32()), pa.array(cells.ravel()))
                yield part.append_column("cells", lists)

    return name


def _similar_pairs(unit: np.ndarray, others: np.ndarray, reach: float, collisions: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of similar vectors in both arrays, a part at a time."""
    lines = np.random.default_rng(13).standard_normal((unit.shape[1], PROJECTIONS))
    ours, theirs = (unit @ lines).T, (others @ lines).T
    # A vector's rank on each line tells whether a window holds it.
    order = theirs.argsort(1)
    ranks = np.empty(order.shape, np.uint16)
    np.put_along_axis(ranks, order, np.arange(len(others), dtype=np.uint16)[None], 1)
    ordered = np.take_along_axis(theirs, order, 1)
    first = np.array([np.searchsorted(line, own - reach) for line, own in zip(ordered, ours)]).astype(np.uint16)
    size = np.array([np.searchsorted(line, own + reach, "right") for line, own in zip(ordered, ours)]).astype(np.uint16) - first
    for start in range(0, len(unit), QUERIES):
        part = slice(start, start + QUERIES)
        counts = np.zeros((len(unit[part]), len(others)), np.uint8)
        for line in range(PROJECTIONS):
            counts += ranks[line] - first[line, part, None] < size[line, part, None]
        a, b = np.nonzero(counts >= collisions)
        for at in range(0, len(a), PAIRS):
            x, y = a[at : at + PAIRS] + start, b[at : at + PAIRS]
            similar = np.einsum("ij,ij->i", unit[x], others[y]) >= least
            yield x[similar], y[similar]


def _link_block(distance: float, collisions: int, least: float):
    """Compare the vectors of a block, or of two, and tell each one's links and group."""
    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, width, deal, _, low, high = (part.as_py() for part in key)
        table = table.combine_chunks()
        ids, copies, block = (table[name].to_numpy() for name in ("id", "copies", "block"))
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :deal]
        unit = _directions(table["vector"].combine_chunks(), width)
        ours, theirs = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in _similar_pairs(unit[ours], unit[theirs], REACH * distance, collisions, least):
            a, b = ours[a], theirs[b]
            # Each pair counts once, where it meets first.
            new = (a < b) if low == high else np.ones(len(a), bool)
            new &= ~(cells[a] == cells[b]).any(1)
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while len(a):
                x, y = group[a], group[b]
                apart = x != y
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
                while (group != group[group]).any():
                    group = group[group]
        found = links > 0
        return pa.table({"a": ids[found], "b": ids[group[found]], "links": links[found]})

    return link


@tidy
def group_vectors(vectors: DataFrame, least: float = 0.98, id: str = "vec_id", vector: str = "embedding",
                  label: str = "label") -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``least``.

    Only vectors with equal labels are compared, and equal vectors as one. Each is projected
    to many random lines. On each line, sorted, a window around a vector holds
    those that may be similar; pairs that meet in enough windows are verified
    with their exact cosine. How many are enough follows from the chance that a
    window holds a vector just similar enough, so that nearly no link is missed.

    Large labels are first cut into cells of vectors that lie in the same
    intervals of some lines, several times, so that the work grows little faster than
    the number of vectors. A full cell is compared in blocks, by many tasks.

    Vectors that are missing, zero, or hold missing or infinite components, and
    those without a label or an id, link with nothing. Vectors of different length never link.
    Other columns are ignored. Returns a row per input row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    that links reach) and ``kept`` (whether that is its own).
    """
    spark, distance = vectors.sparkSession, sqrt(2 - 2 * least)
    rows = vectors.select(vectors[id].cast("long").alias("vec_id"), vectors[label].alias("label"), vectors[vector].alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # Equal vectors have equal names.
    name = F.when(usable, F.unhex(F.md5(F.col("vector").cast("string").cast("binary"))))
    rows = rows.withColumns({"name": name, "width": F.size("vector").cast("long")})
    with arrow_rows(spark, 2000):
        distinct = save(rows.filter("name is not null").groupBy("label", "width", "name").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "distinct-vectors")
        sizes = distinct.groupBy("label", "width").agg(F.count("*").alias("size"))
        plain = distinct.join(sizes, ["label", "width"]).select("label", "width", "size", "id", "copies", "vector")
        dealt = plain.mapInArrow(_to_cells(distance, CELL), T.StructType([*plain.schema, T.StructField("cells", T.ArrayType(T.LongType()))]))
        dealt = dealt.select("label", "width", "id", "copies", "vector", "cells", F.posexplode("cells").alias("deal", "cell"))
        full = save(dealt.groupBy("label", "width", "deal", "cell").agg(F.expr(f"(count(*) - 1) div {BLOCK} + 1").alias("blocks")),
                    "cells")
        dealt = dealt.join(full, ["label", "width", "deal", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "label", "width", "deal", "cell", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
            "id", "copies", "block", "cells", "vector")
        links = save(met.groupBy("label", "width", "deal", "cell", "low", "high").applyInArrow(
            _link_block(distance, least_collisions(), least), "a long, b long, links long"), "links")
    groups = connected_components(links.select("a", "b"))
    linked = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    named = distinct.join(linked, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "width", "name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    out = rows.drop("vector").join(named, ["label", "width", "name"], "left").withColumn(
        "component_id", F.coalesce("component_id", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                      F.col("component_id").eqNullSafe(F.col("vec_id")).alias("kept"))
