import random
import re
import tracemalloc

import pyarrow as pa

from depotlens.llm import near_duplicates
from depotlens.llm.components import connected_components
from depotlens.llm.tables import setting
from tests.llm.documents import empty_frame, odd_documents, odd_frame, prose


def word_sets(text, width=5):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows):
    """Size and smallest linked id of each row, by comparing all pairs."""
    sets = [(doc_id, word_sets(text)) for doc_id, text in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, sets):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), least[g]) for g, (doc_id, s) in zip(group, sets))


def result(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.group_similar(df).collect())


def test_odd_documents_match_all_pairs(spark):
    rows = [(row[0], row[1]) for row in odd_documents() if row[0] is not None]
    assert result(odd_frame(spark).filter("doc_id is not null")) == brute_force(rows)
    assert near_duplicates.group_similar(odd_frame(spark)).count() == len(odd_documents())


def test_chains_and_shared_passages_match_all_pairs(spark):
    """Edits that add up, so that the ends of a chain are no copies, and a common passage."""
    chance, rows, passage = random.Random(5), [], prose(9, 60)
    for chain in range(6):
        words = prose(20 + chain, 90)
        for step in range(12):
            words = list(words)
            words[chance.randrange(90)] = f"edit{chain}x{step}"
            extra = passage if step % 4 == 0 else []
            rows.append((len(rows), " ".join([*words, *extra])))
    rows += [(len(rows) + k, " ".join([*passage, f"only{k}", *prose(50 + k, k)])) for k in range(25)]
    chance.shuffle(rows)
    docs, expected = spark.createDataFrame(rows, "doc_id long, text string").repartition(5), brute_force(rows)
    assert result(docs) == expected
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [row[0] for row in expected if row[0] == row[2]]


def test_one_document_of_each_group_stays(spark):
    docs = odd_frame(spark)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.collect()}
    assert {11, 15, None, 0, 1, 100} <= ids and not {12, 13, 14, 16} & ids


def test_only_shingles_that_similar_sets_may_share_are_kept(spark):
    """No pair of sets is lost, and a shingle that only sets of other sizes have goes."""
    chance, percent, sets = random.Random(3), 80, []
    for name in range(150):
        size = chance.randrange(1, 60)
        sets.append((name, size, chance.sample(range(40), size - -(-percent * size // 100) + 1)))
    sets += [*sets[:20], (200, 10, [100, 101, 102]), (201, 500, [100, 101, 102])]
    described = spark.createDataFrame(sets, "set long, size long, first array<long>").repartition(4)
    expected = set()
    for a, size_a, first_a in sets:
        for b, size_b, first_b in sets:
            least = -(-percent * (size_a + size_b) // (100 + percent))
            if a < b and 100 * min(size_a, size_b) >= percent * max(size_a, size_b) and any(
                    min(size_a - first_a.index(x), size_b - first_b.index(x)) >= least for x in {*first_a} & {*first_b}):
                expected.add((a, b))
    rows = near_duplicates._shared_rows(described, percent)
    assert {(r.a, r.b) for r in near_duplicates._candidates(rows, rows, percent).collect()} == expected != set()
    assert rows.count() == rows.select("set", "shingle").distinct().count()
    assert rows.filter("shingle >= 100").isEmpty()


def test_texts_stay_where_they_are_when_few_are_dropped(spark, capsys):
    docs = odd_frame(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        near_duplicates.keep_one_of_each_group(docs).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("(id * 7) % 301 as a", "((id + 1) * 7) % 301 as b")
    assert [r.component for r in connected_components(links).select("component").distinct().collect()] == [0]


def test_empty_table(spark):
    assert near_duplicates.group_similar(empty_frame(spark)).count() == 0


def test_a_task_counts_shingles_in_little_memory():
    texts = [" ".join(prose(seed, 200)) for seed in range(20)]
    batches = [pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])] * 3
    next(near_duplicates._count_classes(iter(batches), 5))  # tables that are made once
    tracemalloc.start()
    blocks = list(near_duplicates._count_classes(iter(batches), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(blocks) == near_duplicates.COUNT_BLOCKS and peak < 50e6
