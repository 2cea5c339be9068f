import hashlib
import re
from collections import defaultdict

from depotlens.llm import exact_dedup
from tests.llm.documents import empty_frame, odd_documents, odd_frame, prose


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copies_match_a_comparison_of_whole_texts(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[bare(text)].append((-len(text or ""), doc_id if doc_id is not None else 1 << 62, doc_id))
    expected = []
    for text, members in groups.items():
        keep = min(members)[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(doc_id, keep, len(members), digest) for _, _, doc_id in members]
    found = exact_dedup.find_copies(odd_frame(spark)).collect()
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    # One row of each group stays, also where rows repeat an id.
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_one_whole_row_stays_for_each_text(spark):
    docs = odd_frame(spark)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [bare(row.text) for row in kept.collect()]
    assert len(texts) == len(set(texts)) == len({bare(row[1]) for row in odd_documents()})


def test_chunk_borders_follow_the_text(spark):
    text = "".join(word + "." * (k % 7 == 0) for k, word in enumerate(prose(6, 5000)))
    rows = spark.createDataFrame([("a", text), ("b", "new" + text)], "k string, text string")
    a, b = [set(r.c) for r in rows.select(exact_dedup._chunks(rows.text).alias("c")).collect()]
    assert len(a) > 50 and len(a & b) >= len(a) - 3


def test_empty_table(spark):
    assert exact_dedup.find_copies(empty_frame(spark)).count() == 0
    assert exact_dedup.drop_copies(empty_frame(spark)).count() == 0
