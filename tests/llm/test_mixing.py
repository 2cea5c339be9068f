import random
from collections import Counter

from pyspark.sql import functions as F

from depotlens.llm import mixing
from tests.llm.documents import empty_frame, odd_documents, odd_frame


def share_out(budget, children):
    """Fill the children evenly by weight, a small step at a time."""
    got = {name: 0.0 for name, _, _ in children}
    while budget > 1e-9 and (open_ := [c for c in children if got[c[0]] < c[1] - 1e-9]):
        weight = sum(c[2] for c in open_)
        step = min(budget / weight, min((c[1] - got[c[0]]) / c[2] for c in open_))
        for name, _, w in open_:
            got[name] += step * w
        budget -= step * weight
    return got


def test_shortages_go_to_siblings_before_ancestors(spark):
    chance = random.Random(4)
    leaves = [(a, b, chance.choice([0, 5, 40, 300, 2000])) for a in "xyz" for b in "1234"]
    weights = {"x": 3.0, "y": 0.5, "x/1": 4.0, "y/3": 0.1, "z/2": 0.0}
    weigh = lambda path: weights.get(path, 1.0)
    usable = [leaf for leaf in leaves if weigh(f"{leaf[0]}/{leaf[1]}") > 0]
    frame = spark.createDataFrame(leaves, "a string, b string, tokens long")
    for budget in (0, 50, 900, 4000, 100_000):
        upper = share_out(budget, [(a, 2 * sum(t for x, _, t in usable if x == a), weigh(a)) for a in "xyz"])
        expected = {}
        for a in "xyz":
            found = share_out(upper[a], [(b, 2 * t, weigh(f"{a}/{b}")) for x, b, t in usable if x == a])
            expected |= {(a, b): share for b, share in found.items()}
        found = {(r.a, r.b): r.budget for r in mixing.leaf_budgets(frame, ["a", "b"], weights, budget, 2).collect()}
        assert found.keys() == expected.keys()
        assert all(abs(found[k] - expected[k]) < 1e-6 for k in expected), budget


def test_each_leaf_takes_a_prefix_of_random_epochs(spark):
    chance = random.Random(8)
    rows = [(k, "w " * chance.randrange(0, 30), chance.choice("aaab")) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokens = {k: len(text.split()) + 1 for k, text, _ in rows}
    held = Counter()
    for k, _, source in rows:
        held[source] += tokens[k]
    taken = mixing.mix_sources(docs, [docs["source"]], {"b": 3.0}, 0.9, epochs=3).collect()
    used, times = Counter(), Counter()
    for r in taken:
        assert r.tokens == tokens[r.doc_id]
        used[r.path] += r.tokens
        times[r.doc_id] += 1
    total = sum(held.values())
    b = min(3 * held["b"], 0.9 * total * 0.75)
    assert 0 <= b - used["b"] < 32 and 0 <= 0.9 * total - b - used["a"] < 32
    assert len(set(times[k] for k, _, s in rows if s == "b")) <= 2
    again = mixing.mix_sources(docs.repartition(7), [docs["source"]], {"b": 3.0}, 0.9, epochs=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, taken))


def test_odd_documents(spark):
    docs = odd_frame(spark)
    levels = [docs["lang"], docs["source"]]
    everything = mixing.take_mixed(docs, levels, {}, 1.0)
    assert everything.columns == docs.columns and everything.count() == len(odd_documents())
    assert mixing.take_mixed(docs, levels, {}, 0.3).count() < len(odd_documents())
    assert mixing.mix_sources(empty_frame(spark), [F.lit("a")], {}).count() == 0


def test_scarce_documents_are_taken_once_for_each_epoch(spark):
    docs = spark.createDataFrame([(k, "w w w", "b" if k < 10 else "a") for k in range(100)], "doc_id long, text string, source string")
    taken = Counter(r.doc_id for r in mixing.take_mixed(docs, [docs["source"]], {}, 0.6, epochs=3).collect())
    assert all(taken[k] == 3 for k in range(10)) and sum(taken.values()) == 60 and max(taken.values()) == 3


def test_words_are_counted_with_an_end(spark):
    rows = spark.createDataFrame([(None,), ("",), (" \n",), ("a",), (" a  b\tc ",)], "text string")
    assert [r.n for r in rows.select(mixing.count_words(rows.text).alias("n")).collect()] == [1, 1, 1, 2, 4]
