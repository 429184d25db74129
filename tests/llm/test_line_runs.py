import random
import re

import pytest

from propensio.llm import line_runs
from tests.llm.rows import AWKWARD, documents, prose


def expected(texts, m, words):
    """Lines left of each text, by looking at every run of up to m lines in order."""
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n") if text is not None else []
        gone = set()
        for i, n in ((i, n) for i in range(len(lines)) for n in range(1, m + 1) if i + n <= len(lines)):
            run = tuple(lines[i : i + n])
            if n == m or sum(len(re.findall("[^ \t-\r]+", line)) for line in run) >= words:
                if run in seen:
                    gone |= set(range(i, i + n))
                seen.add(run)
        out.append((lines, gone))
    return out


@pytest.mark.parametrize("m, words", [(1, 50), (2, 5), (3, 50), (3, 7), (5, 9)])
def test_later_copies_go(spark, m, words):
    r = random.Random(m)
    texts = AWKWARD[:18] + ["\n".join(r.choice(["a", "b", "c", "d e f", "g  h i j k"]) for _ in range(r.randint(0, 30))) for _ in range(60)]
    texts += ["one\ntwo\nthree\nfour\nfive\nsix"] * 3 + ["same\n" * 40, "zero\none\ntwo\nthree\nfour\nfive\nseven"]
    rows = line_runs.remove_repeated_lines(documents(spark, texts, clashing=True), m, words).collect()
    assert len(rows) == len(texts)
    left = expected(texts, m, words)
    for r in rows:
        lines, gone = left[r.doc_id]
        assert r.text == (None if texts[r.doc_id] is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
        assert (r.n_lines, r.n_removed, r.n_runs) == (len(lines), len(gone), sum(i - 1 not in gone for i in gone))


def test_stage_keeps_columns_and_drops_whole_copies(spark):
    run = "one\ntwo\nthree\nfour"
    texts = [run, "x\n" + run, run, None, "", "", "own line"]
    docs = documents(spark, texts)
    kept = line_runs.keep_first_runs(docs)
    assert kept.schema.names == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {0: (run, None), 1: ("x", 1), 3: (None, None), 4: ("", None), 5: ("", None), 6: ("own line", None)}


def test_long_passage_on_one_line(spark):
    passage = prose(4, 60).replace("\n", " ")
    texts = ["first\n" + passage + "\nown end", "other\n" + passage + "\nits end", passage, passage[: len(passage) // 2]]
    kept = line_runs.keep_first_runs(documents(spark, texts))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: texts[0], 1: "other\nits end", 3: texts[3]}


def test_empty(spark):
    assert line_runs.remove_repeated_lines(documents(spark, [])).count() == 0
