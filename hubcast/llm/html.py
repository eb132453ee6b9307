"""Main text of web pages by scoring the element tree.

Every text block gives points for its length and commas to the element that
holds it and, halved at each step, to the elements above. Points shrink with
the share of text inside links. The element with the most points is the
article's container. The ``article`` or ``main`` element around it is taken
whole; text beside the container belongs to it unless it consists of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.llm.shared import free_name, position, read_whole

#: A comment, a closing or opening tag with its attributes, or a declaration; each ends with the page at the latest.
#: Quotes hold an attribute's value together only right after its ``=``.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))*+)(?:>|\Z)"""
                    r"""|<[!?][^>]*+(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold article text.
NOISE = RAW | {"head", "nav", "footer", "aside", "button", "select", "svg", "canvas", "template",
               "object", "video", "audio", "menu", "dialog"}
#: Elements inside a line of text; all others begin a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that an opening tag of the same group closes.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Classes, ids and roles that mark page furniture, also with a word for their place or shape.
FURNITURE = re.compile(
    r"(?:(?:site|global|post|social)[_-])?"
    r"(?:(?P<replies>comments?|disqus|replies|respond)|ads?|advert\w*|banner|breadcrumbs?|byline|consent|cookies?|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|box|buttons?|container|inner|left|links?|list|right|section|wrap|wrapper|\d+))*"
    r"|(?P<header>(?:(?:site|global)[_-])?header)", re.IGNORECASE)
#: With more than this share of the page's unlinked text, an element is no furniture whatever its name.
#: Readers' replies are often longer than the article.
MOST, MOST_REPLIES = 0.5, 0.95
#: A form is one around the page's text, as some site builders write, only if it holds a block of this length.
PROSE = 60
#: Lists of at least so many links and nothing else are menus.
MENU_LINKS = 2
#: Elements named as the article start with these points.
NAMED = {"article": 25.0, "main": 15.0}
#: A sibling joins the container from this share of its points.
SIBLING_SHARE = 0.2
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Block(NamedTuple):
    """One text block, and how many of its characters stand inside links."""

    words: str
    linked: int


class Element:
    """One element: its blocks and children in page order, and its points.

    ``most`` is set where the name means furniture: the share of the page's
    text above which the element is none.
    """

    __slots__ = ("tag", "parent", "parts", "text", "linked", "points", "noise", "most")

    def __init__(self, tag: str, parent: Element | None, noise: bool, most: float | None = None) -> None:
        self.tag, self.parent, self.noise, self.most = tag, parent, noise, most
        self.parts: list[Block | Element] = []
        self.text = self.linked = 0
        self.points = NAMED.get(tag, 0.0)

    def silence(self) -> None:
        self.noise, self.text, self.linked, self.parts = True, 0, 0, []


def is_noise(tag: str, parent: Element) -> bool:
    """Whether an element never holds article text."""
    return tag in NOISE or tag == "header" and not in_article(parent)


def furniture(tag: str, attributes: str, parent: Element) -> float | None:
    """``most`` of a form or an element whose class, id or role means page furniture, else None."""
    if tag == "form":
        return MOST
    if not attributes or tag in ("html", "body", "article", "main"):
        return None
    words = [w for m in NAMES.finditer(attributes) for w in (m[2] or m[3] or m[4] or "").split()]
    found = [m for m in map(FURNITURE.fullmatch, words) if m and not (m["header"] and in_article(parent))]
    return None if not found else MOST_REPLIES if any(m["replies"] for m in found) else MOST


def in_article(element: Element | None) -> bool:
    while element:
        if element.tag in NAMED:
            return True
        element = element.parent
    return False


def parse(html: str) -> list[Element]:
    """All elements in page order, the root first. Unclosed and stray tags are tolerated.

    Inline markup does not make elements: its text joins the block around it,
    unless its name means furniture, and what stands inside links is counted.
    Noise keeps no text.
    """
    root = here = Element("", None, False)
    elements, block, linked, links, at = [root], [], 0, 0, 0
    muted: list[str] = []  # open inline elements from one that is furniture on

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(block)).split())
        if text and not here.noise:
            here.parts.append(Block(text, min(linked, len(text))))
            here.text += len(text)
            here.linked += here.parts[-1].linked
        block.clear()
        linked = 0

    while at < len(html):
        tag = MARKUP.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if not muted:
            block.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if tag[1]:
                while muted and name in muted and muted.pop() != name:
                    pass
            elif name not in VOID and (muted or furniture(name, tag[3], here)):
                muted.append(name)
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                block.append(" ")
            continue
        close_block()
        muted.clear()
        links = 0
        if tag[1]:
            match = here
            while match and match.tag != name:
                match = match.parent
            if match and match.parent:
                here = match.parent
            continue
        if here.tag in CLOSED_BY.get(name, ()) or here.tag == "p":
            here = here.parent
        if name in VOID:
            continue
        child = Element(name, here, here.noise or is_noise(name, here), furniture(name, tag[3], here))
        here.parts.append(child)
        elements.append(child)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif not tag[3].rstrip().endswith("/"):
            here = child
    close_block()
    return elements


def drop_furniture(elements: list[Element]) -> None:
    """Turn elements that are furniture by name into noise, but never one around the article.

    That is one that holds the ``main`` element (on pages without it, an
    ``article``) or, inside it or without any, most of the page's unlinked
    text. Where the names would leave no text, they are ignored; forms still go.
    """
    if all(e.most is None for e in elements):
        return
    free = {e: e.text - e.linked for e in elements}
    prose = {e for e in elements for part in e.parts if isinstance(part, Block) and len(part.words) >= PROSE}
    depth: dict[Element | None, int] = {None: 0}
    for e in elements:
        depth[e] = depth[e.parent] + (e.most is not None)
    for e in reversed(elements):
        if e.parent:
            free[e.parent] += free[e]
            if e in prose:
                prose.add(e.parent)
    articles = [e for tag in ("main", "article") for e in elements if e.tag == tag and free[e]]
    articles = [e for e in articles if e.tag == articles[0].tag]
    # an article inside more furniture than others is a teaser or a reply
    least = min((depth[e] for e in articles), default=0)
    articles = [e for e in articles if depth[e] == least]
    around, within = set(), set(articles)
    for e in articles:
        while e and e not in around:
            around.add(e)
            e = e.parent
    dropped = set()
    for e in elements:
        if e.parent in within:
            within.add(e)
        if e.parent in dropped or e.most is not None and e not in around and not (
                (not articles or e in within) and free[e] > e.most * free[elements[0]]
                and (e.tag != "form" or e in prose)):
            dropped.add(e)
    if not any(e.text > e.linked for e in elements if e not in dropped):
        forms = set()
        for e in elements:
            if e in dropped and (e.tag == "form" or e.parent in forms):
                forms.add(e)
        dropped = forms
    for e in dropped:
        e.silence()


def drop_menus(elements: list[Element]) -> None:
    """Turn lists of nothing but links into noise."""
    text, linked, links = ({e: 0 for e in elements} for _ in range(3))
    for e in reversed(elements):
        own = [part for part in e.parts if isinstance(part, Block)]
        text[e] += e.text
        linked[e] += e.linked
        links[e] += sum(part.linked > 0 for part in own)
        if e.parent:
            for total in (text, linked, links):
                total[e.parent] += total[e]
    menus = set()
    for e in elements:
        if e.parent in menus or e.tag in ("ul", "ol") and links[e] >= MENU_LINKS and linked[e] == text[e]:
            menus.add(e)
            e.silence()


def give_points(elements: list[Element]) -> None:
    """Pass each block's points upwards, then discount every element by its link density."""
    for element in elements:
        for block in element.parts:
            if isinstance(block, Block):
                points = 1 + block.words.count(",") + min(3.0, len(block.words) / 100)
                # a paragraph is no container: its points start at the element around it
                holder = element.parent if element.tag in ("p", "h1", "h2", "h3", "pre", "li") else element
                while holder and points > 0.01:
                    holder.points += points
                    holder, points = holder.parent, points / 2
    for element in reversed(elements):
        if element.parent:
            element.parent.text += element.text
            element.parent.linked += element.linked
    for element in elements:
        element.points *= 1 - element.linked / max(1, element.text)


def blocks(element: Element) -> list[str]:
    """Text blocks below ``element`` in page order."""
    found, waiting = [], [element]
    while waiting:
        part = waiting.pop()
        if isinstance(part, Block):
            found.append(part.words)
        elif not part.noise:
            waiting.extend(reversed(part.parts))
    return found


def belongs(part: Block | Element, best: Element) -> bool:
    """Whether what stands beside the container ``best`` is text of the article."""
    if isinstance(part, Block):
        return best.tag not in NAMED and part.linked < 0.25 * len(part.words)
    if part is best or part.noise:
        return part is best
    if part.points >= max(10.0, SIBLING_SHARE * best.points):
        return True
    # a named article is complete, but its headline or a long paragraph may stand before it
    return part.linked < 0.25 * part.text and (
        best.tag not in NAMED or part.tag in HEADINGS or part.tag == "p" and part.text > 80)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    elements = parse(html or "")
    drop_furniture(elements)
    drop_menus(elements)
    give_points(elements)
    holders = [e for e in elements if not e.noise and e.text]
    if not holders:
        return ""
    best = around = max(holders, key=lambda e: e.points)
    while around := around.parent:
        if around.tag in NAMED:
            best = around
    if not best.parent:
        return "\n".join(blocks(best))
    return "\n".join(w for part in best.parent.parts if belongs(part, best)
                     for w in ([part.words] if isinstance(part, Block) else blocks(part)))


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page's whole ``html``. Null or empty pages give an empty text.

    The new column stands last; its name gets underscores while another column has it.
    """
    source = position(pages, html)
    out = pages.select("*", F.lit("").alias(free_name(pages.columns, name))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(source)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=out.names)

    return pages.mapInArrow(run, out)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_whole(spark, root, "pages").select("page_id", "url", "html")
    found = extract_text(pages).select("page_id", "url", "text")
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
