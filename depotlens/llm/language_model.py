"""Score texts with a weighted backoff automaton of word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import arrow_rows, save, tidy
from depotlens.llm.words import MULTIPLIER, mix, word_hashes
from depotlens.operators.relational import union_by_name

# Stands for the end of a text among the hashes of words.
END = np.uint64(0x5851F42D4C957F2D)
BLOCK_WORDS = 2_000_000
# N-grams are added up in ranges of their hashes, 2 ** RANGE_BITS or more.
RANGE_BITS = 7
# What each n-gram's count gives up for others; sums are exact in quarters.
DISCOUNT, UNITS = 0.75, 4
# Blocks exchange n-grams in so many turns, as each turn's copies take disk space.
TURNS = 4
BLOCKS = ("block long, doc_ids array<long>, learn array<boolean>, borders binary, tokens binary, "
          "words array<long>, counts array<int>")


def _number_words(docs: DataFrame) -> DataFrame:
    """Blocks of texts whose words are numbered within the block.

    Later steps only exchange a block's distinct words with the rest of the
    corpus. ``counts`` has how often each occurs in texts to learn from.
    """
    def block_row(block: int, parts: list[tuple]) -> pa.RecordBatch:
        ids = pa.concat_arrays([part[0] for part in parts])
        learn = np.concatenate([part[1] for part in parts])
        sizes = np.concatenate([part[3] for part in parts])
        hashes = np.concatenate([part[2] for part in parts])
        words = _distinct(hashes)
        tokens = _find(words, hashes)
        counts = np.bincount(tokens[np.repeat(learn, sizes)], minlength=len(words)).astype(np.int32)
        borders = np.concatenate([[0], np.cumsum(sizes)])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), one(ids), one(pa.array(learn)), pa.array([borders.astype(np.int64).tobytes()]),
             pa.array([_pack(tokens)]), one(pa.array(words.view(np.int64))), one(pa.array(counts))],
            ["block", "doc_ids", "learn", "borders", "tokens", "words", "counts"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            hashes, borders = word_hashes(batch.column(1))
            tokens = np.insert(hashes, borders[1:], END)
            learn = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            parts.append((batch.column(0), learn, tokens, np.diff(borders) + 1))
            size += len(tokens)
            if size >= BLOCK_WORDS:
                yield block_row(block, parts)
                block, parts, size = block + 1, [], 0
        if size:
            yield block_row(block, parts)

    with arrow_rows(docs.sparkSession, 1000):
        return save(docs.mapInArrow(number, BLOCKS), "numbered-words")


def _only_row(block: pa.RecordBatch | pa.Table) -> dict:
    """The row of a block. Its lists stay arrays, which take far less memory."""
    return {name: column[0].values if pa.types.is_list(column.type) else column[0].as_py()
            for name, column in zip(block.schema.names, block.columns)}


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    borders, tokens = np.frombuffer(row["borders"], np.int64), _unpack(row["tokens"], np.int64)
    return np.array(row["words"], np.int64), tokens, borders, np.array(row["learn"], bool)


def _gram_hashes(words: np.ndarray, tokens: np.ndarray, borders: np.ndarray, order: int) -> list[np.ndarray]:
    """Of each length, the hash of the n-gram that ends at each token, or 0.

    An n-gram lies within one text; where a text has fewer words so far, it is 0.
    """
    single = words.view(np.uint64)[tokens]
    grams = [single]
    for length in range(2, order + 1):
        longer = np.zeros(len(tokens), np.uint64)
        longer[1:] = mix(grams[-1][:-1] * np.uint64(MULTIPLIER) + single[1:] + np.uint64(length))
        for place in range(length - 1):
            at = borders[:-1] + place
            longer[at[at < borders[1:]]] = 0
        grams.append(longer)
    return grams


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order; sorting them is much faster than hashing."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def _count_grams(grams: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order, and how often each occurs in texts to learn from."""
    keys = _distinct(grams[grams != 0])
    seen, times = np.unique(grams[learned & (grams != 0)], return_counts=True)
    counts = np.zeros(len(keys), np.int64)
    counts[np.searchsorted(keys, seen)] = times
    return keys, counts


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted hash among ascending keys, or -1.

    Hashes are spread evenly, so the first bits of one nearly tell its place.
    """
    if not len(keys):
        return np.full(len(wanted), -1)
    low, span = keys[0], int(keys[-1] - keys[0])
    shift = np.uint64(max(0, span.bit_length() - len(keys).bit_length()))
    sizes = np.bincount(((keys - low) >> shift).astype(np.int64))
    at = (np.cumsum(sizes) - sizes)[np.minimum((wanted - low) >> shift, np.uint64(len(sizes) - 1)).astype(np.int64)]
    keys = np.append(keys, np.uint64(2**64 - 1))
    behind = np.flatnonzero(keys[at] < wanted)
    while len(behind):
        at[behind] += 1
        behind = behind[keys[at[behind]] < wanted[behind]]
    at[(keys[at] != wanted) | (at == len(keys) - 1)] = -1
    return at


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed after their number, the first bytes of all together.

    Keys ascend, so only the steps between them are kept.
    """
    steps = np.diff(values, prepend=np.uint64(0)) if values.dtype == np.uint64 else values
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd")
    values = np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()
    return np.cumsum(values, dtype=kind) if kind is np.uint64 else values


def _in_ranges(block: int, keys: np.ndarray, values: np.ndarray, bits: int, length: int = 0) -> pa.RecordBatch:
    """A row for each range of ascending keys, by their first bits.

    Each length of n-grams has ranges of its own, after those of shorter ones.
    """
    borders = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    ranges = np.flatnonzero(np.diff(borders))
    parts = [slice(borders[k], borders[k + 1]) for k in ranges]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(ranges), block)), pa.array(ranges + (length << bits)), pa.array([_pack(keys[x]) for x in parts], pa.binary()),
         pa.array([_pack(values[x]) for x in parts], pa.binary())], ["block", "range", "keys", "values"])


def _sum_over_blocks(parts: DataFrame, least: int) -> DataFrame:
    """Sums of each key's values over all blocks, sent to each block that has the key.

    A block finds its keys again, so it only gets their sums, in the same order.
    Sums below ``least`` become 0. ``first`` marks each other key in one of its
    blocks.
    """
    def add_up(rows: pa.Table) -> pa.Table:
        lists = [_unpack(x.as_py(), np.uint64) for x in rows.column("keys")]
        borders, every = np.cumsum([len(own) for own in lists])[:-1], np.concatenate(lists)
        keys = _distinct(every)
        at = _find(keys, every)
        sums, place = np.zeros(len(keys), np.int64), np.empty(len(keys), np.int64)
        np.add.at(sums, at, np.concatenate([_unpack(x.as_py(), np.int64) for x in rows.column("values")]))
        sums[sums < least] = 0
        place[at] = np.arange(len(at))
        marks = np.zeros(len(at), bool)
        marks[place[sums > 0]] = True
        return pa.table({"to": rows.column("block"), "range": rows.column("range"),
                         "sums": pa.array([_pack(x) for x in np.split(sums[at], borders)], pa.binary()),
                         "first": pa.array([np.packbits(x).tobytes() for x in np.split(marks, borders)], pa.binary())})

    return parts.groupBy("range").applyInArrow(add_up, "to long, range long, sums binary, first binary")


def _in_turns(blocks: DataFrame, others: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
              name: str) -> DataFrame:
    """Apply ``work`` to each block and the rows of ``others`` sent ``to`` it."""
    mine = lambda block, turn: F.pmod(F.xxhash64(block), F.lit(TURNS)) == turn
    return union_by_name([save(blocks.filter(mine("block", turn)).groupBy("block").cogroup(
        others.filter(mine("to", turn)).groupBy("to")).applyInArrow(work, schema), name) for turn in range(TURNS)])


def _joined(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sums and marks of all keys of a block, in the order of its ranges."""
    order = np.argsort(rows.column("range").to_numpy()).tolist()
    lists = [_unpack(rows.column("sums")[k].as_py(), np.int64) for k in order]
    marks = [np.unpackbits(np.frombuffer(rows.column("first")[k].as_py(), np.uint8), count=len(own)).astype(bool)
             for k, own in zip(order, lists)]
    return np.concatenate([np.empty(0, np.int64), *lists]), np.concatenate([np.empty(0, bool), *marks])


def _place_arcs(grams: list[np.ndarray], arcs: tuple) -> tuple[list[tuple], np.ndarray]:
    """The arcs of each length from two words on, and all states in ascending order.

    ``arcs`` has the sums and marks of all distinct n-grams. Those of arcs are
    returned, with the place of the arc that ends at each token, or -1. Words
    are states even if only other blocks have seen their arcs.
    """
    placed, states, start = [], [grams[0][:0], grams[0]], 0
    for longer in grams[1:]:
        keys = _distinct(longer[longer != 0])
        sums, first = (values[start : start + len(keys)] for values in arcs)
        start, kept = start + len(keys), sums > 0
        placed.append((sums[kept], first[kept], _find(keys[kept], longer)))
        states.append(keys[kept])
    return placed, _distinct(np.concatenate(states[:-1]))


def _learn_ngrams(blocks: DataFrame, order: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """For each block, the arcs and the failure arcs that its texts can use.

    An n-gram of two words and more that occurs at least twice is an arc, from
    the words before its last one. The first table has how often each occurs,
    and 0 for other n-grams.
    The second has, for words with arcs, the counts of all their arcs less the
    discounts, in units of ``1 / UNITS``: what the failure arc doesn't get.
    """
    def count(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = _only_row(batch)
            words, tokens, borders, learn = _read(row)
            # None if single words are all that is asked for.
            for grams in _gram_hashes(words, tokens, borders, min(length, order))[1:][-1:]:
                yield _in_ranges(row["block"], *_count_grams(grams, np.repeat(learn, np.diff(borders))), bits, length)

    def add_arcs(block: pa.Table, arcs: pa.Table) -> pa.Table:
        row = _only_row(block)
        grams = _gram_hashes(*_read(row)[:3], order)
        placed, states = _place_arcs(grams, _joined(arcs))
        sums = np.zeros(len(states), np.int64)
        for shorter, (counts, first, at) in zip(grams, placed):
            ends = np.empty(len(counts), np.int64)
            ends[at[at >= 0]] = np.flatnonzero(at >= 0)
            np.add.at(sums, _find(states, shorter[ends[first] - 1]), UNITS * counts[first] - int(UNITS * DISCOUNT))
        return pa.Table.from_batches([_in_ranges(row["block"], states, sums, bits)])

    schema = "block long, range long, keys binary, values binary"
    columns = blocks.select("block", "words", "tokens", "borders", "learn")
    # One length after another, as each takes memory and disk space.
    with arrow_rows(blocks.sparkSession, 1):
        arcs = union_by_name([save(_sum_over_blocks(columns.mapInArrow(partial(count, length), schema), 2), "arcs")
                              for length in range(2, max(2, order) + 1)])

    @tidy
    def failure_arcs() -> DataFrame:
        left = _in_turns(columns, arcs, add_arcs, schema, "arcs-left")
        return union_by_name([save(_sum_over_blocks(left.filter(F.col("range") % TURNS == turn), 1), "arcs-left-in-all")
                              for turn in range(TURNS)])

    return arcs, failure_arcs()


def _follow_arcs(grams: list[np.ndarray], counts: np.ndarray, chances: np.ndarray, arcs: tuple, held: tuple) -> np.ndarray:
    """The probability of each token after those before it.

    All tokens are read at once. ``counts`` and ``chances`` are those of the
    tokens as single words. Longer words before a token are states: an arc for
    the token adds its part to what the failure arc passes on from the state
    with one word less, so that each state's probabilities sum to 1.
    """
    placed, states = _place_arcs(grams, arcs)
    states, kept = states[held[0] > 0], held[0][held[0] > 0]
    for shorter, longer, (sums, _, at) in zip(grams, grams[1:], placed):
        ends = np.flatnonzero(longer)
        state = _find(states, shorter[ends - 1])
        ends, state = ends[state >= 0], state[state >= 0]
        chances = chances.copy()
        chances[ends] *= 1 - kept[state] / UNITS / counts[ends - 1]
        ends, found = np.flatnonzero(at >= 0), sums[at[at >= 0]]
        chances[ends] += (found - DISCOUNT) / counts[ends - 1]
        counts = np.zeros(len(longer), np.int64)
        counts[ends] = found
    return chances


@tidy
def score_texts(docs: DataFrame, learn: Column, order: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those marked ``learn``.

    Tokens are words, A-Z lower-cased, and one end per text. Each known word
    gives up a part of its count to unknown ones, which count as one token.
    N-grams of up to ``order`` words refine this where they occur at least twice.

    A missing or empty text has its end only. Other columns are ignored,
    repeated rows scored each. Returns ``doc_id``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (each word by its count plus one) and
    ``score``.
    """
    rows = docs.select(docs[id].cast("long").alias("doc_id"), docs[text].alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = _number_words(rows)
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("own"))
    totals = save(words.groupBy("word").agg(F.sum("own").alias("n")), "word-counts")
    tokens, kinds, once, twice = totals.agg(
        F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens = tokens or 0
    # The part of its count that a known word gives up for unknown ones.
    given = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    # As many ranges as blocks, so that neither grows with the corpus.
    bits = max(RANGE_BITS, blocks.count().bit_length())
    arcs, held = _learn_ngrams(blocks, order, bits)

    def score(block: pa.Table, others: pa.Table) -> pa.Table:
        row = _only_row(block)
        words, numbers, borders, _ = _read(row)
        counts = np.array(row["counts"], np.int64)
        part = lambda kind: others.filter(pc.equal(others.column("kind"), kind))
        counts[part("word").column("place").to_numpy()] = part("word").column("n").to_numpy()
        chances = np.where(counts > 0, counts - given, given * kinds) / tokens if tokens else np.ones(len(counts))
        base = np.log10((counts + 1) / (tokens + kinds + 1))[numbers]
        known = (counts > 0)[numbers]
        chances = _follow_arcs(_gram_hashes(words, numbers, borders, order), counts[numbers], chances[numbers],
                               _joined(part("arc")), _joined(part("failure arc")))
        scores = np.add.reduceat(np.log10(chances), borders[:-1])
        sizes = np.diff(borders)
        return pa.table({"doc_id": row["doc_ids"], "n_tokens": sizes,
                         "n_known": np.add.reduceat(known.astype(np.int64), borders[:-1]),
                         "train_tokens": np.full(len(sizes), tokens, np.int64),
                         "base_score": np.add.reduceat(base, borders[:-1]), "score": pa.array(scores, pa.float64())})

    # A block only needs counts of words that other blocks have too.
    others = words.join(totals, "word").filter("n != own").select(
        F.col("block").alias("to"), "place", "n", F.lit("word").alias("kind"))
    for table, kind in ((arcs, "arc"), (held, "failure arc")):
        others = others.unionByName(table.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return _in_turns(blocks, others, score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
                     "scores")
