"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import arrow_rows, save, tidy

# Vectors that pivots are drawn from fix the cells, not what is found.
PIVOTS = 64
BLOCK = 1024
# Scores that don't fit 64 bits become the largest or smallest number that does.
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
PACKED = "cell int, ids binary, vectors binary, radius double, least binary"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole numbers floor(256 * x), a row per vector, short ones filled with 0."""
    out = np.zeros((len(vectors), width))
    lists = vectors.cast(pa.list_(pa.float64()))
    sizes, flat = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == out.size:
        out[:] = flat.reshape(out.shape)
    else:
        rows = np.repeat(np.arange(len(sizes)), sizes)
        out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return np.floor(256 * out)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    if most < 2**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    # Whole numbers of any size, for the few vectors with such components.
    small_a, small_b = (np.abs(x).max(1, initial=0) * np.sqrt(x.shape[1]) < 2**30 for x in (a, b))
    out = np.empty((len(a), len(b)), np.int64)
    out[np.ix_(small_a, small_b)] = a[small_a].astype(np.int64) @ b[small_b].astype(np.int64).T
    whole = lambda x: np.array([[int(value) for value in row] for row in x.tolist()], object).reshape(x.shape)
    for rows, columns in ((~small_a, np.ones(len(b), bool)), (small_a, ~small_b)):
        if rows.any() and columns.any():
            out[np.ix_(rows, columns)] = np.clip(whole(a[rows]) @ whole(b[columns]).T, LOWEST, HIGHEST).astype(np.int64)
    return out


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and its distance to the cell's pivot."""
    cells = ((pivots**2).sum(1) - 2 * vectors @ pivots.T).argmin(1)
    return cells, np.linalg.norm(vectors - pivots[cells], axis=1)


def _pack(cells: np.ndarray, ids: np.ndarray, vectors: np.ndarray, radius: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    """One row per cell that holds the cell's vectors."""
    rows = []
    for cell in np.unique(cells).tolist():
        at = cells == cell
        rows.append((cell, ids[at].tobytes(), vectors[at].tobytes(), float(radius[at].max()), least[at].tobytes()))
    names = ["cell", "ids", "vectors", "radius", "least"]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.float64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def _match(queries: DataFrame, cells: DataFrame, width: int, k: int) -> DataFrame:
    """The best ``k`` of each block of vectors for each query sent to its cell."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 3]
            for query_ids, query_vectors, least, ids, vectors in zip(*[column.to_pylist() for column in batch.columns]):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                scores = _scores(np.frombuffer(query_vectors).reshape(-1, width), np.frombuffer(vectors).reshape(-1, width))
                allowed = (scores >= np.frombuffer(least, np.int64)[:, None]) & (query_ids[:, None] != ids)
                for row in np.flatnonzero(allowed.any(1)):
                    at = np.flatnonzero(allowed[row])
                    at = at[np.lexsort((ids[at], -scores[row, at]))[:k]]
                    found.append((np.full(len(at), query_ids[row]), ids[at], scores[row, at]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                             ["query_id", "vec_id", "score"])

    sent = queries.select("cell", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "least")
    pairs = sent.join(cells.select("cell", "ids", "vectors"), "cell").drop("cell")
    return save(pairs.mapInArrow(solve, "query_id long, vec_id long, score long"), "matches")


def _best(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


@tidy
def search_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components are first turned into floor(256 * x). Vectors lie in the cell of
    their nearest pivot. A query is answered within its own cell; its k-th
    score there, with each cell's radius, tells which other cells can hold a
    better vector, and only to those the query is copied. Hot cells consist of
    many blocks, which are searched apart.

    Vectors that are null, or have components that are null or not finite,
    take no part; shorter ones are filled up with zeros. The smaller id wins a tie.
    Scores beyond 64 bits count as the nearest number that fits. A row never matches its own id. Other columns are
    ignored. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    usable = F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.select(vectors[id].cast("long").alias("id"), vectors[vector].alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(usable & F.col("id").isNotNull())
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    drawn = rows.orderBy(F.xxhash64("id")).limit(PIVOTS).select("vector").toArrow()
    if not len(drawn):
        return rows.selectExpr("id as query_id", "0 as rank", "id as vec_id", "id as score")
    pivots = np.unique(_matrix(drawn.column(0).combine_chunks(), width), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch.column(1), width)
                cells, radius = _nearest(matrix, pivots)
                least = np.full(len(cells), LOWEST)
                yield _pack(cells, batch.column(0).to_numpy(), matrix, radius, least)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy each query to the other cells that can hold a better vector."""
        for batch in batches:
            if len(batch):
                matrix, least = _matrix(batch.column(1), width), batch.column(2).to_numpy()
                home, distance = _nearest(matrix, pivots)
                norms = np.linalg.norm(matrix, axis=1)[:, None]
                # A margin for rounding, in proportion to what was added up.
                middle, reach = matrix @ pivots.T, norms * np.maximum(radii, 0)
                bounds = middle + reach + 1e-9 * (norms * np.linalg.norm(pivots, axis=1) + reach) + 1
                query, cell = np.nonzero((bounds >= least[:, None]) & (np.arange(len(pivots)) != home[:, None]) & (radii >= 0))
                if len(query):
                    yield _pack(cell, batch.column(0).to_numpy()[query], matrix[query], distance[query], least[query])

    spark = vectors.sparkSession
    with arrow_rows(spark, BLOCK):
        cells = save(rows.select("id", "vector").mapInArrow(assign, PACKED), "cells")
        queries = save(rows.filter("is_query").select("id", "vector").mapInArrow(assign, PACKED), "home-queries")
    radii = np.full(len(pivots), -1.0)
    for cell, radius in cells.groupBy("cell").agg(F.max("radius")).collect():
        radii[cell] = radius
    with arrow_rows(spark, 8):
        near = save(_best(_match(queries, cells, width, k), k), "near-matches")
    limits = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    waiting = rows.filter("is_query").join(limits, "id", "left").select(
        "id", "vector", F.coalesce("least", F.lit(int(LOWEST))).alias("least"))
    with arrow_rows(spark, BLOCK):
        queries = save(waiting.mapInArrow(spread, PACKED), "far-queries")
    with arrow_rows(spark, 8):
        far = _match(queries, cells, width, k)
    found = near.select("query_id", "vec_id", "score").union(far).distinct()
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
