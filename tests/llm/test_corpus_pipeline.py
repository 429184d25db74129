import os

from corpus_pipeline import STAGES, run


def test_stages_in_turn(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert sorted(docs.columns) == ["doc_id", "lang", "n_chars", "source", "text"], name
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and set(kept) <= ids and len(kept) > 0.7 * len(ids), name
        ids = set(kept)
    assert {r.doc_id for r in run(spark, folder).select("doc_id").collect()} == ids
