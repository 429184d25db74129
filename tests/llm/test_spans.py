import tracemalloc

import numpy as np

from propensio.llm import spans


def test_equal_spans_hash_alike_wherever_they_stand():
    word = np.random.default_rng(1).integers(97, 123, 2 * spans.BLOCK + 5, dtype=np.uint8)
    for size in (1, 7, len(word)):
        starts = np.array([0, spans.BLOCK - 3, 3 * spans.BLOCK])
        hashes = []
        for at in starts:
            text = np.full(6 * spans.BLOCK, 32, np.uint8)
            text[at : at + size] = word[:size]
            hashes += spans.span_hashes(text, np.array([at, at]), np.array([at + size, at + size + 1])).tolist()
        assert len(set(hashes[::2])) == len(set(hashes[1::2])) == 1 and hashes[0] != hashes[1]


def test_hashing_a_long_text_takes_memory_in_proportion_and_keeps_none():
    text = np.full(1 << 22, 97, np.uint8)
    text[::8] = 32
    starts, ends = spans.word_spans(text)
    tracemalloc.start()
    try:
        hashes = spans.span_hashes(text, starts, ends)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept - hashes.nbytes < 1 << 20 and most < 16 * len(text)
