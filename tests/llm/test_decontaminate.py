import hashlib
import re

import pytest

from propensio.llm import decontaminate
from tests.llm.rows import AWKWARD, documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    out = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, body in items:
            w = words(body)
            n = min(10, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
            for k in range(len(own) - n + 1 if n else 0):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i] = (len(own), len(hit), len(found), digest, bool(hit))
    return out


@pytest.mark.parametrize("short", [False, True])
def test_matches_search_for_every_window(spark, short):
    passage = prose(9, 45)
    items = [(2, passage), (10, "Intro. " + passage[20:] + " outro"), (3, None), (4, ""), (5, prose(8, 10)), (6, prose(8, 10)), (7, prose(7, 12))]
    items += [(11, "a"), (12, "word word"), (13, "漢字 👩‍👩‍👧 ９９")] if short else []
    texts = [t for t in AWKWARD if not t or len(t) < 8000] + [
        passage.upper(), prose(3, 50) + " " + passage[15:120] + "; " + prose(4, 50), prose(8, 10) + "! " + prose(8, 10), prose(7, 12)[:-9], " ".join(passage.split()[:9]), " ".join(passage.split()[3:13]),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(documents(spark, texts, clashing=True), benchmark).collect()
    want = expected(texts, items)
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    kept = decontaminate.drop_contaminated(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, w in want.items() if not w[4]]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(documents(spark, []), benchmark).count() == 0
    assert [r.n_hit for r in decontaminate.contamination(documents(spark, ["a b"]), benchmark).collect()] == [0]
