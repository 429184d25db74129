import os

import pytest
from tokenizers import Tokenizer

from propensio.llm import bpe, token_store
from propensio.sources.tables import fresh_location
from tests.llm.rows import AWKWARD, documents, prose

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_text_match_the_tokenizer(spark):
    texts = AWKWARD + ["the International unbelievably longwordswithoutspaces aaaaaaaaaaa hahahahahaha"]
    own = Tokenizer.from_file(WORDS)
    rows = bpe.decode(bpe.encode(documents(spark, texts, clashing=True), WORDS), WORDS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids, texts[r.doc_id]
        assert r.text == own.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("merges", [["a a"], ["a b", "b a", "ab a", "a ba"], ["a a", "aa a", "aa aa", "b aa", "a b"], ["b a", "a a", "aa b", "ba a", "baa b"]])
def test_automaton_matches_merging_in_order(merges):
    merges = [m.split() for m in merges]
    vocab = {t: i for i, t in enumerate(dict.fromkeys([*"abc", *("".join(m) for m in merges)]))}
    automaton = bpe.MergeAutomaton(vocab, merges)
    for n in range(1, 9):
        for k in range(3**n if n < 7 else 700):
            word = "".join("abc"[k // 3**i % 3] for i in range(n))
            tokens = list(word)
            for a, b in merges:
                i = 0
                while i < len(tokens) - 1:
                    if tokens[i : i + 2] == [a, b]:
                        tokens[i : i + 2] = [a + b]
                    i += 1
            assert automaton.encode(word) == [vocab[t] for t in tokens], word


def test_stored_ids_come_back(spark):
    import zlib

    import numpy as np

    texts = AWKWARD + [prose(s, 50) for s in range(50)]
    own = Tokenizer.from_file(BYTES)
    path = fresh_location(spark, "tokens")
    dictionary = token_store.write_tokens(documents(spark, texts, clashing=True), BYTES, path)
    start = 0
    for r in token_store.read_tokens(spark, path, dictionary).orderBy("doc_id").collect():
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids), texts[r.doc_id]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    with pytest.raises(ValueError):
        token_store.TokenFile(b"\n".join(token_store._file(iter([(1, b"", 0)]), "other", 2)) + b"\n", dictionary)


def test_empty(spark):
    path = fresh_location(spark, "tokens")
    dictionary = token_store.write_tokens(documents(spark, []), BYTES, path)
    assert token_store.read_tokens(spark, path, dictionary).count() == 0
    assert bpe.encode(documents(spark, []), WORDS).count() == 0
