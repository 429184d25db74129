"""Pages of a few site templates, made up for the tests."""

import html
import random

import pytest
from pyspark.sql import functions as F

from propensio.llm.html_tree import parse
from propensio.llm.wrappers import aligned, expression, extract_articles, wrapper_of
from tests.llm.rows import prose

SCHEMA = "page_id long, url string, html string"


def _blocks(seed):
    r = random.Random(seed)
    return [prose(seed * 10 + i, r.randint(5, 60)).replace("\n", "") + " & <b> 'ö'" for i in range(r.randint(1, 9))]


def _news(seed, blocks):
    notice = '<div class="cookie-notice"><p>We use cookies.</p></div>' if seed % 2 else ""
    body = "".join(f"<p>{html.escape(b)}\n  </p>" for b in blocks[1:])
    return (
        f"<html><head><title>{seed}</title><script>if (a<b) '</p>'</script></head><body class='has-sidebar'>{notice}<header><a href=/>Home</a></header>"
        f"<nav><ul><li><a>{seed}</a></ul></nav><main><article id=post-{seed}><header><h1>{html.escape(blocks[0])}</h1></header>{body}"
        f"<div class='share'>Share {seed}</div></article><section id='comments'><article>I disagree {seed}</article></section></main>"
        f"<aside>Read more {seed}</aside><footer>&copy; {seed}</footer>"
    )


def _plain(seed, blocks):
    """No element says what it is, and blocks and links are left open."""
    body = "".join(f"<p>{html.escape(b)}" for b in blocks)
    return f"<body><div><ul><li><a href=1>One {seed}<li><a href=2>Two</ul></div><div>{body}</div><div>All rights reserved</div><!-- {seed} -->"


def _table(seed, blocks):
    body = "<br>".join(html.escape(b) for b in blocks)
    return f"<TABLE><TR><TD class=menu>Menu {seed}<TD>{body}<TD class=ads>Buy {seed}</TABLE>"


@pytest.mark.parametrize("template", [_news, _plain, _table])
def test_articles_of_a_host(spark, template):
    rows = [(i, f"https://site.example/{i}", template(i, _blocks(i))) for i in range(12)]
    rows += [(i + 100, f"https://alone{i}.example/", template(i, _blocks(i))) for i in range(3) if template is not _plain]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for row in extract_articles(df).collect():
        text = " ".join(" ".join(_blocks(row["page_id"] % 100)).split())
        assert row["text"] == text and row["n_chars"] == len(text)


def test_awkward_pages(spark):
    pages = [None, "", "just text &amp; more", "<", "<p", "<script>x", "<!-- open", "<a href='", "</p></div>", "<div>" * 3000 + "deep", "<p>" + "long " * 50_000]
    want = ["", "", "just text & more", "<", "", "", "", "", "", "deep", " ".join(["long"] * 50_000)]
    rows = [(i, url, p) for i, p in enumerate(pages) for url in (None, "not a url", "http://[bad", f"http://h{i}.example/")]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"host": F.lit("x"), "wrapper": F.lit("x"), "text": F.lit("x")})
    got = [(r["page_id"], r["text"]) for r in extract_articles(df).collect()]
    assert sorted(got) == sorted((i, want[i]) for i in range(len(pages)) for _ in range(4))
    assert extract_articles(df.limit(0)).count() == 0


def test_mismatches_become_slots_optional_blocks_and_groups():
    a, b, c = (wrapper_of(parse(p)) for p in (
        "<h1>One</h1><p>a</p><p>b</p><div>Same</div>", "<h1>Two</h1><p>c</p><div>Same</div><hr>", "<h1>Three</h1><ul><li>x</ul><p>c</p><p>d</p><p>e</p><div>Same</div>",
    ))
    assert expression(aligned(a, b)) == "<h1>#</h1>(<p>#</p>)+<div>text</div>"
    assert expression(aligned(aligned(a, b), c)) == "<h1>#</h1>(<p>#</p>)+<div>text</div>(<ul><li>text</li></ul>)?"
