"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = "<|endoftext|>"
REMEMBERED = 500_000
END = 1


@lru_cache(maxsize=1)
def _plain_encoder(tokenizer_dir: str) -> Callable[[str], bytes]:
    """Encodes a text without special tokens as 32-bit ids."""
    import tiktoken

    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        return array("I", plain.encode_ordinary(text)).tobytes()

    return encode


def _encoder(tokenizer_dir: str) -> Callable[[str], bytes]:
    """Encodes a text as 32-bit ids, remembering the ids of frequent words.

    A border lies before each single blank and around each single line end, so
    that words can be encoded one by one. Texts with other white space are
    encoded whole, and those that hold the special token by its own tokenizer.
    Each task makes its own encoder: a worker goes on to other steps, which
    need the memory of its words.
    """
    from tokenizers import Tokenizer

    encode = _plain_encoder(tokenizer_dir)

    class Words(dict):
        """Ids of words that come after ``before``."""

        def __init__(self, before: str):
            self.before = before

        def __missing__(self, word: str) -> bytes:
            if len(self) >= REMEMBERED:
                self.clear()
            ids = self[word] = encode(self.before + word)
            return ids

    first, later, line_end = Words(""), Words(" "), encode("\n")

    def encode_line(line: str) -> bytes:
        head, *rest = line.split(" ")
        return first[head] + b"".join([later[word] for word in rest])

    def encode_text(text: str) -> bytes:
        if SPECIAL in text:
            tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if " ".join(text.split()) != text.replace("\n", " "):
            return encode(text)
        return line_end.join(map(encode_line, text.split("\n")))

    return encode_text


def tokenise(docs: DataFrame, tokenizer_dir: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of each text and its end mark, as little-endian 32-bit integers.

    A missing text counts as empty. ``tokenizer_dir`` must exist on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _encoder(tokenizer_dir)
        end = array("I", [END]).tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [encode_text(value.as_py() or "") + end for value in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(docs[id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item when the largest goes first, each to the first bin with room.

    A tournament tree holds the largest free capacity below each node, so the
    first bin with room is found on a single way down from the root.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < sizes[item]:
                node += 1
        bins[item] = node - leaves
        free[node] -= sizes[item]
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def pack_sequences(docs: DataFrame, tokenizer_dir: str, length: int = 2048, group_size: int = 4096, seed: int = 5,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    A document's ids are cut into full sequences and a rest. The rests of a
    random group of about ``group_size`` documents are packed first-fit
    decreasing; groups are independent, so their size bounds a task's memory
    and the padding left does not depend on how many there are.

    A missing or empty text has its end mark only. Rows that repeat an id are
    packed each. Other columns are ignored; an empty table gives no rows.
    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``ids`` (32-bit
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    groups = max(1, -(-docs.count() // group_size))
    rows = tokenise(docs, tokenizer_dir, id, text)
    rows = rows.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        sizes = np.array([len(value) // 4 for value in ids])
        full, rest = sizes // length, sizes % length
        rests = np.flatnonzero(rest)
        bins = dict(zip(rests.tolist(), first_fit_decreasing(rest[rests].tolist(), length)))
        first = table.column("group")[0].as_py() << 32
        next_full, used, pieces = first + len(ids), {}, []
        for k, (doc_id, value) in enumerate(zip(table.column("doc_id").to_pylist(), ids)):
            for part in range(full[k] + (k in bins)):
                start, sequence, offset = part * length, next_full, 0
                piece = value[4 * start : 4 * (start + length)]
                if part == full[k]:
                    sequence = first + bins[k]
                    offset = used.get(sequence, 0)
                    used[sequence] = offset + len(piece) // 4
                else:
                    next_full += 1
                pieces.append((doc_id, start, len(piece) // 4, piece, int(sizes[k]), sequence, offset))
        columns = zip(*pieces)
        return pa.table([pa.array(c, field.type) for c, field in zip(columns, out)], schema=out)

    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return rows.groupBy("group").applyInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
