import random

import pyarrow as pa

from depotlens.llm import language_id
from tests.llm.documents import empty_frame, odd_documents, odd_frame

# Syllables of three made-up languages.
SYLLABLES = {"xa": ["the", "ing", "and", "ou"], "xb": ["der", "sch", "und", "ei"], "xc": ["é", "que", "les", "eau"]}


def texts(seed, count):
    chance = random.Random(seed)
    word = lambda language: "".join(chance.choices(SYLLABLES[language], k=chance.randrange(1, 4)))
    return [(k, " ".join(word(x) for _ in range(chance.randrange(5, 60))), x)
            for k in range(count) for x in [chance.choice(list(SYLLABLES))]]


def test_held_out_texts_get_their_language(spark):
    prototypes = language_id.learn_languages(spark.createDataFrame(texts(1, 150), "doc_id long, text string, lang string"))
    assert list(prototypes) == ["xa", "xb", "xc"]
    held_out = texts(2, 200)
    docs = spark.createDataFrame(held_out, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, prototypes).collect()}
    assert sum(found[k].lang_pred == x for k, _, x in held_out) >= 196
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_documents(spark):
    docs = odd_frame(spark)
    found = language_id.identify_languages(docs, language_id.learn_languages(docs)).collect()
    assert len(found) == len(odd_documents())
    unknown = {r.doc_id for r in found if r.lang_pred == "und"}
    assert unknown == {0, 1, 2, 7}


def test_empty_table_and_nothing_learned(spark):
    assert language_id.learn_languages(empty_frame(spark)) == {}
    assert {r.lang_pred for r in language_id.identify_languages(odd_frame(spark), {}).collect()} == {"und"}


def test_only_long_texts_in_no_known_language_are_rejected(spark):
    prototypes = language_id.learn_languages(spark.createDataFrame(texts(1, 150), "doc_id long, text string, lang string"))
    rows = [(0, "Avec."), (1, "zz"), (2, "the und"), (3, "жук дом лес " * 40), (4, "the ingand outhe " * 40), (5, "12 !"), (6, None)]
    kept = language_id.keep_known(spark.createDataFrame(rows, "doc_id long, text string"), prototypes, 0.1)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 4]


def test_workers_forget_vectors_after_their_task(spark):
    """Workers are used again by later steps, which need the memory."""
    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([language_id._vectors.cache_info().currsize])], ["n"])

    docs = spark.createDataFrame(texts(3, 80), "doc_id long, text string, lang string").repartition(4)
    prototypes = language_id.learn_languages(docs)
    assert language_id.identify_languages(docs, prototypes).count() == 80
    assert language_id.keep_known(docs, prototypes, 0.1).count() > 70
    assert {r.n for r in spark.range(8).mapInArrow(remembered, "n long").collect()} == {0}
