import corpus_pipeline
from tests.llm.documents import SCHEMA, empty_frame, odd_frame


def test_each_stage_works_on_what_the_last_one_kept(spark):
    docs, kept = odd_frame(spark), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").persist()
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
        kept[name] = [row.doc_id for row in docs.collect()]
    assert not {0, 1, 2, 7} & set(kept["language"])
    assert kept["language"].count(11) == 2 and {12, 13, 14, 15, 16} <= set(kept["language"])
    assert kept["exact copies"].count(11) == 1 and {13, 14, 15, 16} <= set(kept["exact copies"])
    assert not {13, 14, 16} & set(kept["near copies"])
    assert set(kept["mixture"]) < set(kept["near copies"])
    packed = corpus_pipeline.pack(spark, docs, "")
    assert {row.doc_id for row in packed.collect()} == set(kept["mixture"])


def test_empty_documents(spark):
    docs = empty_frame(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
