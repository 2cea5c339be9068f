import math

import numpy as np

from depotlens.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int, id string, links int, cell string"


def expected(rows, least=0.98):
    """Links and smallest linked ids, by comparing all pairs."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) if usable(v) and label is not None else None
            for _, v, label in rows]
    links, group = [0] * len(rows), [r[0] for r in rows]
    for a in range(len(rows)):
        for b in range(a):
            if (unit[a] is not None and unit[b] is not None and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b])
                    and unit[a] @ unit[b] >= least):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return sorted((r[0], n, g, g == r[0]) for r, n, g in zip(rows, links, group))


def result(spark, rows):
    df = spark.createDataFrame([(*r, "clash", 1, "") for r in rows], SCHEMA).repartition(4)
    found = vector_copies.group_vectors(df)
    floats = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    return sorted(map(tuple, found.collect())), expected(floats)


def made_up(count, width=24):
    """Single vectors, chains of small steps, near copies at all distances, and equal ones."""
    chance, rows = np.random.default_rng(4), []
    centres = chance.standard_normal((12, width))
    for k in range(count):
        vector = chance.standard_normal(width) if k % 3 else centres[k % 12] + chance.standard_normal(width) * chance.uniform(0, 0.25)
        rows.append((k, vector.tolist(), k % 4 if k % 2 else 0))
    step = chance.standard_normal(width)
    for k in range(30):
        step = step + 0.15 * chance.standard_normal(width)
        rows.append((count + k, step.tolist(), 1))
    rows += [(count + 100 + k, [1.0] * width, 0) for k in range(60)] + [(count + 200, [2.0] * width, 0)]
    odd = [None, [], [0.0] * width, [None] * width, [math.nan] * width, [math.inf] * width, [3e38] * width, [1.0, 2.0], [1.0, 2.1]]
    return rows + [(count + 300 + k, v, 0) for k, v in enumerate(odd)] + [(count + 400 + k, [1.0] * width, None) for k in range(2)]


def test_matches_all_pairs(spark):
    found, right = result(spark, made_up(700))
    assert found == right


def test_cells_and_blocks_find_the_same(spark, monkeypatch):
    """Small cells and blocks, so that vectors meet several times and hot cells are split."""
    monkeypatch.setattr(vector_copies, "BLOCK", 20)
    monkeypatch.setattr(vector_copies, "CELL", 50)
    found, right = result(spark, made_up(300))
    assert found == right


def test_deals_reach_the_recall():
    """Pairs just similar enough share a cell of a large label."""
    chance = np.random.default_rng(9)
    a = chance.standard_normal((20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = chance.standard_normal(a.shape)
    side -= (side * a).sum(1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * side
    met = [vector_copies._name_cells(x, 10**6, 0.2, 8192) for x in (a, b)]
    assert (met[0] == met[1]).any(1).mean() > 0.998
    assert len(np.unique(met[0][:, 0])) > 60


def test_empty_table(spark):
    assert vector_copies.group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
