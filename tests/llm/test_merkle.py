import hashlib
import re

from pyspark.sql import functions as F

from propensio.llm import merkle
from tests.llm.rows import AWKWARD, documents, prose


def test_half_edits(spark):
    texts = AWKWARD + [prose(s, 40 + s) for s in range(60)]
    rows = {r.doc_id: r for r in merkle.half_edits(documents(spark, texts, clashing=True)).collect()}
    own = [t or "" for t in texts]
    prints = {}
    for i, text in enumerate(own):
        half, r = len(text) // 2, rows[i]
        following = own[(i + 1) % len(own)]
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for body, mark in ((text, r.fingerprint), (edited, r.edited_fingerprint)):
            assert prints.setdefault(body, mark) == mark
        assert (r.near_edited == 1) == (edited == text) and (r.near_next == 1) == (following == text)
        a, b = text.split("\n"), edited.split("\n")
        assert r.edited_paragraphs == [k for k, p in enumerate(b) if k >= len(a) or a[k] != p]
        if i >= len(AWKWARD):
            assert 0.35 < r.near_edited < 0.65 and r.near_next < 0.2
    assert len(set(prints.values())) == len(prints) and len(rows) == len(texts)


def test_single_and_no_document(spark):
    (row,) = merkle.half_edits(documents(spark, ["ab\ncd"])).collect()
    assert row.near_next == 1 and row.edited_paragraphs == [1]
    assert merkle.half_edits(documents(spark, [])).count() == 0


def _leaves(text):
    """The pieces between places where a word ends in a frequent letter or a mark."""
    return {p for line in text.split("\n") for p in re.findall(r"[^\n]{1,32}?(?:[adeghinouy!-/:-@\[-`{-~]\s|$)|[^\n]{1,32}", line)}


def test_likeness_follows_from_two_fingerprints(spark):
    long, short = prose(7, 3000), prose(8, 80)
    pairs = [(short, "x" + short), (short, short[:200] + " new" + short[200:]), (short, prose(9, 80)), (long, "x" + long), (long, long[:9000] + prose(10, 1300)), (short, ""), ("", "")]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    prints = df.select("i", *[merkle.fingerprint(merkle.tree(F.col(c))["root"], merkle.sketch(F.col(c))).alias(c) for c in "ab"])
    read = prints.select("i", (F.col("a") == F.col("b")).alias("same"), *[merkle.read_sketch(F.col(c)).alias(c) for c in "ab"])
    got = {r["i"]: r["near"] for r in read.select("i", merkle.likeness(F.col("a"), F.col("b"), F.col("same")).alias("near")).collect()}
    for i, (a, b) in enumerate(pairs):
        x, y = _leaves(a), _leaves(b)
        want = 1 if a == b else min(len(x & y) / max(len(x), len(y)), 0.999)
        assert abs(got[i] - want) < (1e-9 if max(len(x), len(y)) < 48 else 0.15), i
    assert got[0] > 0.9 and got[1] > 0.85 and got[2] < 0.1 and got[3] > 0.95


def test_root_tells_where_line_feeds_are(spark):
    df = spark.createDataFrame([("a\nb",), ("ab",), ("a\nb\n",), ("",)], "text string")
    assert df.select(merkle.tree(F.col("text"))["root"]).distinct().count() == 4
