import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from depotlens.llm import sharding
from tests.llm.documents import empty_frame, odd_documents, odd_frame


def place(docs, **settings):
    dimensions = {"length": F.length(docs["text"]), "lang": docs["lang"], "source": docs["source"]}
    return sharding.assign_shards(docs, dimensions, **settings).collect()


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_nearly_equal_bytes_and_whole_groups_of_copies(spark):
    chance = random.Random(6)
    rows = []
    for k in range(4000):
        text = "x" * 900 if k % 3 == 0 else f"copy {k // 4}" if k % 3 == 1 else str(k) * chance.randrange(100)
        rows.append((k, text, chance.choice(["en", "en", "de", None]), chance.choice(["a", "a", "b", "c"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for shards in (1, 7, 24):
        found = place(docs, shards=shards)
        assert len(found) == len(rows)
        check_slots(found)
        size = Counter()
        for r in found:
            size[r.shard] += r.size
        assert sorted(size) == list(range(shards))
        assert max(size.values()) < 1.1 * sum(size.values()) / shards
        assert min(size.values()) > 0.9 * sum(size.values()) / shards
        where = defaultdict(set)
        for r in found:
            where[rows[r.doc_id][1]].add(r.shard)
        assert all(len(s) == 1 for text, s in where.items() if text != "x" * 900)


def test_leaves_reach_the_target(spark):
    docs = spark.createDataFrame([(k, "y" * 92, "en", "a") for k in range(1000)],
                                 "doc_id long, text string, lang string, source string")
    assert {r.shard for r in place(docs, target_bytes=20_000)} == set(range(5))


def test_odd_documents(spark):
    found = place(odd_frame(spark), shards=4)
    check_slots(found)
    encode = lambda row: (row[1] or "").encode()
    assert sorted(str((r.doc_id, r.size, r.text_crc32)) for r in found) == sorted(
        str((row[0], len(encode(row)) + 8, zlib.crc32(encode(row)))) for row in odd_documents())
    assert place(empty_frame(spark), shards=4) == []
