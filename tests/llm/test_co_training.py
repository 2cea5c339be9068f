import random

import numpy as np

from depotlens.llm import co_training
from tests.llm.documents import empty_frame, odd_documents, odd_frame, prose


def test_held_out_documents_are_told_apart(spark):
    """Bad made-up documents shout or repeat themselves and mostly come from one source."""
    chance, rows = random.Random(3), []
    for k in range(1200):
        good = chance.random() < 0.7
        words = prose(k, chance.randrange(20, 80))
        text = " ".join(words) if good else " ".join(words).upper() + "!!" if k % 2 else " ".join(words[:2] * 30)
        rows.append((k, text, "web" if good == (chance.random() < 0.9) else "spam", good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean")
    labels = docs.filter("doc_id % 3 = 0").select("doc_id", "good")
    found = co_training.score_quality(docs, labels, [docs["source"]]).filter("doc_id % 3 != 0").collect()
    right = np.mean([(r.score > 0.5) == rows[r.doc_id][3] for r in found])
    assert len(found) == 800 and right > 0.95
    assert np.mean([(r.metadata_score > 0.5) == rows[r.doc_id][3] for r in found]) > 0.8


def test_confident_labels_help_the_other_view():
    """One view sees the class clearly; the other has few labels of its own."""
    chance = np.random.default_rng(1)
    labels = np.array([0.0, 1.0] * 20)
    truth = chance.integers(0, 2, 4000).astype(float)
    view = lambda classes, gap, width: chance.normal(size=(len(classes), width)) + gap * classes[:, None]
    clear, weak = view(labels, 9, 1), view(labels, 0.5, 15)
    pools = [view(truth, 9, 1), view(truth, 0.5, 15)]
    held = np.arange(len(labels)) % 5 == 4
    alone = co_training.fit_logistic(weak[~held], labels[~held])

    def surest(teacher, weights, label, number):
        sure = co_training._logits(pools[teacher], weights) * (1 if label else -1)
        best = [k for k in np.argsort(-sure, kind="stable")[:number] if sure[k] > 3.5]
        return {k: pools[1 - teacher][k] for k in best}

    (_, taught), _ = co_training.co_train([clear, weak], labels, held, surest)
    test_labels = chance.integers(0, 2, 2000).astype(float)
    test = view(test_labels, 0.5, 15)
    right = lambda weights: np.mean((co_training._logits(test, weights) > 0) == test_labels)
    assert right(taught) > right(alone) + 0.02


def test_few_labels_of_one_kind_are_enough(spark):
    """Of 200 made-up documents 8 are bad and shout."""
    rows = [(k, text if k % 25 else text.upper(), k % 25 > 0) for k in range(200) for text in [" ".join(prose(k, 40))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    found = {r.doc_id: r.score for r in co_training.score_quality(docs, docs.select("doc_id", "good"), []).collect()}
    assert max(found[k] for k in range(0, 200, 25)) < min(score for k, score in found.items() if k % 25)


def test_odd_documents(spark):
    docs = odd_frame(spark)
    labels = docs.selectExpr("doc_id", "doc_id % 2 = 0 as good")
    for given in (labels, labels.limit(0)):
        found = co_training.score_quality(docs, given, [docs["source"], docs["lang"]]).collect()
        assert len(found) == len(odd_documents()) and all(0 <= r.score <= 1 for r in found)
    assert co_training.score_quality(empty_frame(spark), labels, []).count() == 0
