import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from propensio.llm import toxicity
from tests.llm.rows import AWKWARD, documents, prose


def test_gradients_match_differences():
    words = toxicity.Words([b"abc de foe " * 9, b"", b"x abc q " * 30, b"de"])
    ids, owner = words.windows()
    assert owner.tolist() == [0, 2, 2, 3] and (ids >= 0).sum(1).tolist() == [27, 64, 58, 1]
    inputs = toxicity.Inputs(words, np.arange(len(words.distinct)), toxicity.Odds(words.hashes[2:3], np.array([2.0])))
    p = {k: v.astype(np.float64) for k, v in toxicity.first_weights().items()}
    each = np.arange(1.0, len(ids) + 1)
    loss = lambda: toxicity.forward(p, toxicity.gate_tables(p, inputs.vectors(p)), ids) @ each
    keep, vectors = {}, inputs.vectors(p)
    toxicity.forward(p, toxicity.gate_tables(p, vectors), ids, keep)
    for name, g in toxicity.gradients(p, inputs, vectors, ids, keep, each).items():
        flat, at = p[name].reshape(-1), np.abs(g).argmax()
        own = flat[at]
        sides = []
        for d in (1e-3, -1e-3):
            flat[at] = own + d
            sides.append(loss())
        flat[at] = own
        assert np.isclose((sides[0] - sides[1]) / 2e-3, np.reshape(g, -1)[at], rtol=1e-2, atol=1e-3), name


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.score(docs, labels).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = {y: np.mean([r.predicted == y for r in rows if r.toxic == y]) for y in (0, 1)}
    assert right[0] > 0.97 and right[1] > 0.85


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, AWKWARD, clashing=True)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.0}
    texts = [prose(i, 30) + (" vile" if i % 3 == 0 else "") for i in range(120)] + AWKWARD
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(120)] + [(121, None, None), (9999, 1, 1)], "doc_id long, quality int, toxic int")
    rows = toxicity.score(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in rows if r.doc_id < 120]) > 0.9
    assert all(r.score == 0 for r in rows if not (texts[r.doc_id] or "").strip())
    kept = toxicity.drop_toxic(documents(spark, texts), labels)
    assert kept.columns == docs.columns[:5] and kept.count() == sum(not r.predicted for r in rows)


def test_empty(spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int").withColumn("text", F.lit("x"))
    assert toxicity.score(documents(spark, []), labels).count() == 0


def test_passages_of_half_a_window_lie_whole_in_one():
    words = toxicity.Words([" ".join("".join("abcdefghij"[int(d)] for d in str(i)) for i in range(n)).encode() for n in (70, 333)])
    ids, owner = words.windows()
    for text, n in enumerate((70, 333)):
        number = words.number[words.text == text]
        held = [set(w) for w in ids[owner == text]]
        assert len(number) == n and all(any(w.issuperset(number[i : i + 32]) for w in held) for i in range(n - 31))
