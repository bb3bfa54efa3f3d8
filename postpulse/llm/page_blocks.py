"""Cut an HTML page into its text blocks, each with the path of open tags above it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b(?P<rawrest>[^>]*)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<(?P<broken>/?[a-z][^>]*)(?:>|\Z)|</?\Z",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Tags that stand inside a line of text and don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these closes an open one of the same group, up to the nearest container.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                    "nav ol p pre section table ul".split())
#: Tags that may only stay open inside their own container.
_CONTAINERS = frozenset("ul ol dl table body article section div nav aside main footer header form".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order: path words (tags, classes, ids), decoded text, share of it in links.

    White space inside a block becomes one space.  Comments, scripts and styles
    have no blocks; tags cut off at the page's end are dropped.
    """
    found: list[Block] = []
    tags: list[tuple[str, tuple[str, ...]]] = []  # open block tags with their names
    text: list[str] = []
    links, in_link, titled = 0, 0, False

    def end_block() -> None:
        nonlocal links
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            path = tuple(name for _, names in tags for name in names)
            found.append(Block(path, joined, min(1.0, links / len(joined))))
        text.clear()
        links = 0

    place = 0
    for m in _MARKUP.finditer(page):
        if m.start() > place and not titled:
            text.append(page[place : m.start()])
            links += (m.start() - place) * (in_link > 0)
        place = m.end()
        tag = m["tag"] and m["tag"].lower()
        if tag is None:
            continue
        ending = bool(m["end"])
        if tag == "title":
            titled = not ending
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if ending else 1
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if ending:
            for depth in range(len(tags) - 1, -1, -1):
                if tags[depth][0] == tag:
                    del tags[depth:]
                    break
                if tag not in _CONTAINERS and tags[depth][0] in _CONTAINERS:
                    break
            continue
        closes = _CLOSES.get(tag, set()) | ({"p"} if tag in _ENDS_P else set())
        for depth in range(len(tags) - 1, -1, -1):
            if tags[depth][0] in closes:
                del tags[depth:]
                break
            if tags[depth][0] in _CONTAINERS:
                break
        if tag not in _EMPTY:
            named = " ".join(next(filter(None, g), "") for g in _NAMES.findall(m["rest"])).lower() if m["rest"] else ""
            shown = () if tag in ("html", "body") else (f"<{tag}>",)  # above every block, so they tell nothing
            tags.append((tag, (*shown, *_WORDS.findall(named))))
    if not titled:
        text.append(page[place:])
    end_block()
    return found
