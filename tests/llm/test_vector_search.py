import math
import random

from depotlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score long, cell string"


def expected(rows, k, every):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query in whole:
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(df, k=5, every=3):
    return sorted(map(tuple, vector_search.search_vectors(df, df["vec_id"] % every == 0, k).collect()))


def test_matches_all_pairs(spark):
    """Clusters of vectors, many equal ones, ties and vectors that take no part."""
    chance = random.Random(2)
    centres = [[chance.uniform(-4, 4) for _ in range(6)] for _ in range(9)]
    rows = [(k, [x + chance.gauss(0, 0.2) for x in chance.choice(centres)], 0, "clash") for k in range(500)]
    rows += [(500 + k, [1.0, 0.5, -0.25, 0.0, 2.0, 1.0], 0, "clash") for k in range(150)]
    rows += [(700, None, 0, ""), (702, [None] * 6, 0, ""), (705, [math.inf] * 6, 0, ""), (708, [math.nan] * 6, 0, ""),
             (711, [], 0, ""), (714, [1.0, 2.0], 0, ""), (717, [0.0] * 6, 0, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    as_floats = [(r.vec_id, r.embedding) for r in df.collect()]
    assert search(df) == expected(as_floats, 5, 3)


def test_large_components_take_part(spark):
    """One vector has the best match by far, and scores that need more than 64 bits tie."""
    rows = [(k, [float(k), 1.0, -2.0], 0, "") for k in range(40)] + [(50, [2_000_000.0, 0.0, 1.0], 0, "")]
    assert search(spark.createDataFrame(rows, SCHEMA)) == expected(rows, 5, 3)
    rows += [(60, [1e30, 0.0, 0.0], 0, ""), (61, [-3e20, 1.0, 0.0], 0, ""), (63, [2e25, 0.0, 0.0], 0, "")]
    found = {(q, rank): (i, score) for q, rank, i, score in search(spark.createDataFrame(rows, SCHEMA))}
    assert found[3, 1] == (60, 2**63 - 1) and found[60, 1] == (1, 2**63 - 1) and found[0, 1][1] == 327_680


def test_fewer_vectors_than_asked_for(spark):
    rows = [(k, [float(k), 1.0], 0, "") for k in range(3)]
    assert search(spark.createDataFrame(rows, SCHEMA)) == expected(rows, 5, 3)
    assert search(spark.createDataFrame([], SCHEMA)) == []
    assert search(spark.createDataFrame([(1, None, 0, "")], SCHEMA)) == []
