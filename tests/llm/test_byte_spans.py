import hashlib
import random
from collections import Counter

import pytest

from propensio.llm import byte_spans
from tests.llm.rows import AWKWARD, documents, prose


def expected(texts, length):
    own = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in own for i in range(len(t) - length + 1))
    out = {}
    for n, t in enumerate(own):
        gone = set()
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        kept = bytes(b for i, b in enumerate(t) if i not in gone)
        out[n] = (len(t), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest(), kept)
    return out


@pytest.mark.parametrize("length,stretches", [(200, 20_000), (24, 20_000), (24, 2)])
def test_matches_counting_every_string(spark, length, stretches, monkeypatch):
    monkeypatch.setattr(byte_spans, "ANCHOR_STRETCHES", stretches)
    shared = prose(50, 60)
    texts = AWKWARD[:22] + [prose(60 + i, 20 + i) + shared[i : 300 + i] + prose(90 + i, 30) for i in range(25)] + ["é" * 150, prose(1, 60)[5:]]
    rows = byte_spans.remove_repeated_bytes(documents(spark, texts, clashing=True), length).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(texts, length)


@pytest.mark.parametrize("block", [22, 9])
def test_stretches_cover_each_window_once(block, monkeypatch):
    monkeypatch.setattr(byte_spans, "PLACE_BITS", block)
    text = (prose(3, 400) + "ab" * 300).encode()
    first, n, at, anchor, content = byte_spans.stretches(text, 60)
    assert [i for a, b in zip(first, n) for i in range(a, a + b)] == list(range(len(text) - 59))
    # each anchor lies in all windows of its stretch
    assert (at >= n - 1).all() and (at + 10 <= 60).all()
    assert len(anchor) == len(content) == len(first)


def test_stretches_that_share_a_window_are_kept():
    r = random.Random(4)
    for length in (24, 31, 200):
        gram = length // 6
        for _ in range(300):
            window = bytes(r.choices(b"abcdef", k=length))
            at = r.randint(0, length - gram)
            cut = [r.randint(0, at), r.randint(0, length - gram - at)]
            texts, places = [window], [at]
            for _ in range(2):
                before = bytes(r.choices(b"xyz", k=r.randint(0, 9)))
                texts.append(before + window + bytes(r.choices(b"uvw", k=r.randint(0, 9))))
                places.append(len(before) + at)
            # this one agrees around the anchor only
            texts.append(window[cut[0] : length - cut[1]].upper())
            places.append(at - cut[0])
            assert byte_spans.may_share_window(texts, places, length) == [True, True, True, False]


def test_empty(spark):
    assert byte_spans.remove_repeated_bytes(documents(spark, [])).count() == 0
