"""The main text of web pages, by wrappers that are inferred from all pages of a host.

A wrapper is an expression without alternatives for the markup of a host's pages. It starts as one page. Each further page is
aligned with it, block by block, and a mismatch makes it more general: a block that some pages lack becomes optional, one
that occurs a varying number of times becomes a repeated group, and text that differs becomes a slot. Merging
two wrappers works alike, so tasks infer wrappers of their own pages first, and only these meet per host.

What a page can't tell about itself, its host's wrapper can: text that stands on every page belongs to the site, and the
part with the most text that differs is the article, where no element says so.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.html_tree import Element, parse
from propensio.llm.storage import stored

#: Equal siblings beyond this number are a repeated group even in a single page.
SEPARATE = 6
#: Pages of different text that must agree on a piece of text before it counts as the site's own.
WITNESSES = 5
#: Hosts whose wrappers a task holds before it passes them on.
HOSTS_HELD = 2_000
#: Never part of an article, by tag or by what the element is called.
DROPPED_TAGS = frozenset("head nav footer aside form button select menu dialog".split())
DROPPED_KINDS = frozenset("comments advert menu sidebar notice share form footer".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of a block's text that one block in it must hold for the article to lie in there, and of links that make a menu.
MOST, MENU = 0.7, 0.6


def _texts(block: Element) -> str:
    return " ".join(" ".join(text for _, text in block.pieces).split())


def wrapper_of(block: Element) -> dict:
    """The wrapper that fits one page: per block its number of characters, of linked ones, the text's checksum, and its parts.

    ``parts`` has, per label, the least and greatest number of such blocks, and a wrapper for each of
    them, or a single one for all if they are a repeated group.
    """
    text = _texts(block)
    own = {"chars": len(text), "linked": min(block.linked, len(text)), "text": zlib.crc32(text.encode("utf-8", "replace")), "parts": {}}
    for child in block.children:
        low, high, inner = own["parts"].get(child.label, (0, 0, []))
        own["parts"][child.label] = [low + 1, high + 1, [*inner, wrapper_of(child)] if low < SEPARATE else _grouped([*inner, wrapper_of(child)])]
    return own


def _grouped(wrappers: list[dict]) -> list[dict]:
    first, *rest = wrappers
    for other in rest:
        first = aligned(first, other)
    return [first]


def aligned(a: dict, b: dict) -> dict:
    """The least general wrapper that fits whatever ``a`` or ``b`` fits."""
    out = {"chars": a["chars"] + b["chars"], "linked": a["linked"] + b["linked"], "text": a["text"] if a["text"] == b["text"] else None, "parts": {}}
    for label in a["parts"] | b["parts"]:
        (low, high, inner), (other_low, other_high, other) = (x["parts"].get(label, (0, 0, [])) for x in (a, b))
        if not inner or not other:
            merged = inner or other
        elif len(inner) == len(other) and (high, low) == (other_high, other_low):
            merged = [aligned(x, y) for x, y in zip(inner, other)]
        else:
            merged = _grouped([*inner, *other])
        out["parts"][label] = [min(low, other_low), max(high, other_high), merged]
    return out


def expression(wrapper: dict, label: str = "") -> str:
    """The wrapper as a regular expression over tags: ``#`` is a text slot, ``?`` an optional and ``+`` a repeated group."""
    inside = "" if not wrapper["chars"] else "#" if wrapper["text"] is None else "text"
    for name, (low, high, inner) in wrapper["parts"].items():
        sign = "" if low and high == len(inner) else "?" if high == len(inner) else "+" if low else "*"
        inside += "".join(f"({part}){sign}" if sign else part for part in (expression(w, name) for w in inner))
    return f"<{label}>{inside}</{label}>" if label else inside


def _dropped(label: str) -> bool:
    tag, _, kind = label.partition(".")
    return tag in DROPPED_TAGS or kind in DROPPED_KINDS


def _mass(wrapper: dict) -> int:
    """Characters outside links, without blocks that are never part of an article or are the same on every page."""
    own = 0 if wrapper.get("site") else wrapper["chars"] - wrapper["linked"]
    return own + sum(_mass(w) for label, (_, _, inner) in wrapper["parts"].items() if not _dropped(label) for w in inner)


def _named(wrapper: dict, names: tuple[str, ...], through: bool) -> list[dict]:
    """The outermost blocks of these tags or kinds; ``through``: also inside blocks that are usually dropped."""
    found = []
    for label, (_, _, inner) in wrapper["parts"].items():
        tag, _, kind = label.partition(".")
        if not _dropped(label) and (tag in names or kind in names):
            found += inner
        elif through or not _dropped(label):
            found += [x for w in inner for x in _named(w, names, through)]
    return found


def mark_article(wrapper: dict, pages: int) -> dict:
    """Mark in place the blocks that hold the article (``main``) and text that belongs to the site (``site``)."""

    def mark_site(w: dict, label: str) -> None:
        alike = pages >= WITNESSES and w["chars"] and w["text"] is not None
        w["site"] = bool(alike and label.partition(".")[0] not in HEADINGS)
        for name, (_, _, inner) in w["parts"].items():
            for x in inner:
                mark_site(x, name)

    mark_site(wrapper, "")
    for names, through in ((("article",), False), (("article",), True), (("main",), True), (("text",), False)):
        blocks = [b for b in _named(wrapper, names, through) if _mass(b)]
        if blocks:
            for block in blocks if names != ("text",) else [max(blocks, key=_mass)]:
                block["main"] = True
            return wrapper
    block = wrapper
    while True:
        inner = [w for label, (_, _, ws) in block["parts"].items() if not _dropped(label) and not label.startswith("header") for w in ws]
        largest = max(inner, key=_mass, default=None)
        # a group of equal blocks, such as paragraphs, is the text itself
        single = largest is not None and any(largest in ws and high == len(ws) for _, high, ws in block["parts"].values())
        if not single or not largest["parts"] or _mass(largest) < MOST * _mass(block):
            block["main"] = block["guessed"] = True
            return wrapper
        block = largest


def article_pieces(page: Element, wrapper: dict) -> list[tuple[int, str]]:
    """(place, text) of the blocks of a page that its marked wrapper assigns to the article."""
    found: list[tuple[int, str]] = []

    def visit(block: Element, own: dict | None, inside: bool, guessed: bool) -> None:
        own = own or {"parts": {}}
        inside, guessed = inside or own.get("main", False), guessed or own.get("guessed", False)
        if inside and not own.get("site"):
            found.extend(block.pieces)
        seen: dict[str, int] = {}
        for child in block.children:
            low, high, inner = own["parts"].get(child.label, (0, 0, []))
            at = seen[child.label] = seen.get(child.label, -1) + 1
            part = inner[at if high == len(inner) and at < len(inner) else 0] if inner else None
            if inside and _dropped(child.label):
                continue
            if inside and guessed and (child.tag == "header" or child.kind == "header" or _is_menu(child)):
                continue
            visit(child, part, inside, guessed)

    visit(page, wrapper, False, False)
    return found


def _is_menu(block: Element) -> bool:
    def sums(b: Element) -> tuple[int, int]:
        inner = [sums(c) for c in b.children]
        return b.linked + sum(x for x, _ in inner), len(_texts(b)) + sum(y for _, y in inner)

    linked, chars = sums(block)
    return block.tag in ("ul", "ol", "div", "table") and linked > MENU * chars


def main_text(html: str, marked: dict | None) -> str:
    """The article of a page, each block's white space made single, blocks joined by one space."""
    page = parse(html)
    pieces = article_pieces(page, marked) if marked else []
    if not pieces:
        # a page unlike the others of its host, or without one, is judged by itself
        pieces = article_pieces(page, mark_article(wrapper_of(page), 1))
    return " ".join(" ".join(text.split()) for _, text in sorted(pieces))


@lru_cache(64)
def _read(wrapper: str) -> dict:
    return json.loads(wrapper)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for ``pages`` of (host, html): one wrapper per host, as JSON, with the article marked.

    Every task first aligns its own pages of a host, so a host with a third of all pages sends one small wrapper per task.
    """

    def gathered(rows: Iterator[tuple[str, dict, list[int]]]) -> Iterator[dict]:
        held: dict[str, tuple[dict, list[int]]] = {}
        for host, wrapper, witnesses in rows:
            if host in held:
                own, seen = held[host]
                held[host] = aligned(own, wrapper), sorted({*seen, *witnesses})[:WITNESSES]
            else:
                if len(held) >= HOSTS_HELD:
                    yield held
                    held = {}
                held[host] = wrapper, witnesses
        yield held

    def frame(held: dict, finish=lambda wrapper, witnesses: wrapper) -> pd.DataFrame:
        rows = [(host, json.dumps(finish(*own), separators=(",", ":")), own[1]) for host, own in held.items()]
        return pd.DataFrame(rows, columns=["host", "wrapper", "witnesses"])

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((h, wrapper_of(parse(page or "")), [zlib.crc32((page or "").encode("utf-8", "replace"))]) for b in batches for h, page in zip(b["host"], b["html"]))
        yield from map(frame, gathered(rows))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # rows come sorted by host, so one host is held at a time
        rows = ((h, json.loads(w), list(seen)) for b in batches for h, w, seen in zip(b["host"], b["wrapper"], b["witnesses"]))
        for held in gathered(rows):
            yield frame(held, lambda wrapper, witnesses: mark_article(wrapper, len(witnesses)))

    schema = "host string, wrapper string, witnesses array<long>"
    own = pages.where("host is not null").select("host", "html").mapInPandas(infer, schema)
    return own.repartition("host").sortWithinPartitions("host", "wrapper").mapInPandas(join, schema).select("host", "wrapper")


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of every page, without menus, adverts, notices, comments and the like.

    ``text`` has references decoded, white space inside a block as one space, and blocks in page order joined by one space; it is empty for
    pages without text, null html included. Pages are compared with others of the host in ``url``; those without a valid one are
    judged alone. Rows are kept as they are, repeated ones too.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(infer_wrappers(rows), "wrappers")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page or "", _read(w) if w else None) for page, w in zip(batch["html"], batch["wrapper"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
