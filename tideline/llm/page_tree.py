"""Web pages as trees of blocks: a forgiving parser and the features of each block."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Comments, elements whose content is no markup, tags, and declarations, in this order.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>[^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z][^>]*>", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
# Elements that stand on their own in the page; all others are part of the text around them.
BLOCKS = ENDS_PARAGRAPH | frozenset("audio body button canvas caption center dd dialog dt figcaption head hgroup html legend li "
                                    "object optgroup option summary tbody td tfoot th thead tr video".split())
# Elements whose text is not shown as part of the page.
HIDDEN = frozenset("iframe noscript select svg template".split())
HIDDEN_EDGES = re.compile(rf"<(/?)({'|'.join(sorted(HIDDEN))})\b(?![^<>]*/>)", re.IGNORECASE)
# An element closes open ones of the second kind, unless one of the third kind stands between.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
CLOSES = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in CLOSES.items()}

TELLING = frozenset("article aside footer form header main nav".split())

# Words in class, id, role and itemprop that tell what a block is for.
CLUES = {
    "advert": "ad ads advert advertisement adsense banner promo promotion sponsor sponsored",
    "body": "article body content entry main post story text",
    "comment": "comment comments disqus discussion replies reply respond",
    "end": "bottom colophon copyright foot footer legal",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc",
    "notice": "alert consent cookie cookies gdpr modal notice overlay popup",
    "related": "more popular recommended related share sharing social tags trending",
    "side": "aside rail sidebar widget widgets",
    "sign": "form login newsletter search signup subscribe subscription",
    "top": "banner header masthead top topbar",
}
CLUE_OF = {w: clue for clue, words in CLUES.items() for w in words.split()}


@dataclass(slots=True)
class Block:
    """An element that stands on its own in the page; texts holds (place in the page, text) pairs."""
    parent: int
    tag: str
    clues: frozenset[str]
    attributes: str
    texts: list[tuple[int, str]] = field(default_factory=list)
    chars: int = 0
    linked: int = 0


def clues_of(attributes: str) -> frozenset[str]:
    if "=" not in attributes:
        return frozenset()
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
    return frozenset(CLUE_OF[w] for part in PARTS.findall(names) if (w := part.lower()) in CLUE_OF)


def hiding(html: str) -> set[int]:
    """Where the hidden elements begin that also end; a start tag without an end tag hides nothing."""
    begun: dict[str, list[int]] = {}
    closed = set()
    for m in HIDDEN_EDGES.finditer(html):
        begins = begun.setdefault(m[2].lower(), [])
        if not m[1]:
            begins.append(m.start())
        elif begins:
            closed.add(begins.pop())
    return closed


def parse(html: str) -> list[Block]:
    """The blocks of a page, parents before children; the first is the page itself.

    Missing end tags are supplied, stray ones ignored.  Text in scripts, styles, titles,
    drawings and the like is left out.  A line break counts as white space.  Links, emphasis
    and other elements within a line never part the text around them.
    """
    blocks = [Block(-1, "page", frozenset(), "")]
    open_tags: list[tuple[str, int]] = []  # tag, block its text belongs to
    hides = hiding(html)
    links = hidden = place = at = 0

    def text(upto: int) -> None:
        nonlocal place
        if upto > at and not hidden:
            block = blocks[open_tags[-1][1] if open_tags else 0]
            value = unescape(html[at:upto])
            block.texts.append((place, value))
            size = len(value) - value.count(" ") if value.strip() else 0
            block.chars += size
            block.linked += size if links else 0
            place += 1

    def close(index: int) -> None:
        nonlocal hidden, links
        links -= sum(tag == "a" for tag, _ in open_tags[index:])
        hidden -= sum(tag in HIDDEN for tag, _ in open_tags[index:])
        del open_tags[index:]

    for m in TOKEN.finditer(html):
        text(m.start())
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if m["end"]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    close(i)
                    break
            continue
        if tag in HIDDEN and m.start() not in hides:
            continue
        if tag in ENDS_PARAGRAPH:
            kinds, stop = frozenset("p"), frozenset(("td", "th", "li"))
        else:
            kinds, stop = CLOSES.get(tag, (frozenset(), frozenset()))
        for i in range(len(open_tags) - 1, -1, -1) if kinds else ():
            if open_tags[i][0] in kinds:
                close(i)
                break
            if open_tags[i][0] in stop:
                break
        here = open_tags[-1][1] if open_tags else 0
        if tag in VOID:
            if tag in ("br", "hr"):
                blocks[here].texts.append((place, " "))
                place += 1
            continue
        if tag in BLOCKS and not hidden:
            blocks.append(Block(here, tag, clues_of(m["attributes"]), m["attributes"]))
            here = len(blocks) - 1
        links += tag == "a"
        hidden += tag in HIDDEN
        open_tags.append((tag, here))
    text(len(html))
    return blocks


def features(blocks: list[Block]) -> list[list[str]]:
    """What is known of each block: its tag, clues, amount of text, share of link text with all it holds, and
    the clues or tag of the nearest telling element around it."""
    chars, linked = [b.chars for b in blocks], [b.linked for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        chars[blocks[i].parent] += chars[i]
        linked[blocks[i].parent] += linked[i]
    out, around = [], []
    for b, total, links in zip(blocks, chars, linked, strict=True):
        above = around[b.parent] if b.parent >= 0 else ()
        around.append([f"in {c}" for c in b.clues] or ([f"in {b.tag}"] if b.tag in TELLING else above))
        size = 0 if not b.chars else 1 if b.chars < 25 else 2 if b.chars < 100 else 3
        share = 0 if not links else 1 if 3 * links < total else 2 if links < total else 3
        out.append([f"tag {b.tag}", f"size {size}", f"links {share}", *(f"clue {c}" for c in b.clues), *above])
    return out
