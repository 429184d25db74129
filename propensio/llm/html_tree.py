"""Web pages as trees of blocks, from markup in any state: unclosed, misnested or cut off."""

from __future__ import annotations

import html
import re

#: A comment, an element whose content isn't markup, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|math|object|video|audio|canvas)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag ends, if one is open within the nearest of the boundary elements.
ENDS = {tag: ("p",) for tag in "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()}
ENDS |= {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "option": ("option",)}
ENDS |= {"tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "tbody": ("tr", "td", "th", "thead", "tbody")}
BOUNDARY = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",), "tbody": ("table",)}
#: What the words of a class, id or role say about an element; the first kind that fits counts.
KINDS = {
    "comments": "comment comments respond replies disqus",
    "advert": "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs",
    "sidebar": "sidebar aside widget widgets related recommended complementary",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice notices notification overlay paywall popup subscribe subscription toast",
    "share": "share sharing social",
    "form": "form login search signup",
    "footer": "colophon contentinfo copyright footer",
    "header": "header masthead",
    "text": "article content entry main post story",
}
KIND_OF = {word: kind for kind, words in KINDS.items() for word in words.split()}
ORDER = {kind: i for i, kind in enumerate(KINDS)}
#: Deeper elements count as part of the one at this depth.
DEEPEST = 64


class Element:
    """A block element: its tag and kind, the blocks in it, and its own text in pieces, each with its place in the page."""

    __slots__ = ("children", "linked", "pieces", "tag", "label")

    def __init__(self, tag: str, kind: str = ""):
        self.tag, self.label = tag, f"{tag}.{kind}" if kind else tag
        self.children: list[Element] = []
        self.pieces: list[tuple[int, str]] = []
        self.linked = 0

    @property
    def kind(self) -> str:
        return self.label[len(self.tag) + 1 :]


def _kind(attributes: str) -> str:
    words = (w.lower() for found in NAMES.findall(attributes) for w in WORD.findall("".join(found)))
    return min((KIND_OF[w] for w in words if w in KIND_OF), key=ORDER.get, default="")


def parse(page: str) -> Element:
    """The page's root, with everything that is text, references decoded and white space as it stands."""
    root = Element("")
    open_blocks, line, place, in_link, at = [root], [], 0, 0, 0

    def end_line() -> None:
        nonlocal place
        if line:
            text = "".join(line)
            line.clear()
            if not text.isspace():
                open_blocks[-1].pieces.append((place, text))
                place += 1

    def add(text: str) -> None:
        if text:
            line.append(html.unescape(text) if "&" in text else text)
            if in_link:
                open_blocks[-1].linked += len(text)

    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if found["close"] else 1
            continue
        end_line()
        in_link = 0
        if found["close"]:
            depth = next((i for i in range(len(open_blocks) - 1, 0, -1) if open_blocks[i].tag == tag), 0)
            if depth:
                del open_blocks[depth:]
            continue
        edges = BOUNDARY.get(tag, ("table", "ul", "ol", "dl"))
        for i in range(len(open_blocks) - 1, 0, -1):
            if open_blocks[i].tag in edges:
                break
            if open_blocks[i].tag in ENDS.get(tag, ()):
                del open_blocks[i:]
        if tag in EMPTY:
            continue
        if len(open_blocks) < DEEPEST:
            attributes = found["attributes"]
            block = Element(tag, _kind(attributes) if attributes and tag not in ("html", "body") else "")
            open_blocks[-1].children.append(block)
            open_blocks.append(block)
    add(page[at:])
    end_line()
    return root
