"""The main text of web pages, without what the pages of a site have in common.

Each page is parsed once into blocks of text. Scripts, menus, adverts, comments and the like go by their
element or by a class or id that says so. Everything else that the pages of a site share is
found by counting: every element that holds blocks is hashed with all it contains, the hashes are
counted per host over pages with different main texts, and elements that recur are deleted. Elements
of a few words recur by chance on a large host, so they only count if they consist of links.

Markup lies, so no page is emptied for it. An element that holds most of a page's text is its layout,
whatever its name. If a page has an article only the article is kept, even one inside an unwanted
element if there is no other, and counting never takes more than half of an article.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import add_columns
from tillsight.operators.materialize import materialize, work_folder

# An element is a template if it is on this many of a host's different pages. One with fewer words
# than FEW_WORDS must consist of links.
MIN_PAGES = 10
FEW_WORDS = 4

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never text to read.
_HIDDEN = frozenset(
    "head title script style noscript template button select textarea iframe svg object audio video canvas".split()
)
# Parts of the page around its main text.
_AROUND = frozenset("nav footer aside form dialog menu".split())
_IN_HEAD = frozenset("title base link meta style script noscript template".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_PROSE = frozenset("article blockquote body h1 h2 h3 h4 h5 h6 html main p pre".split())
_LISTS = frozenset(("ul", "ol", "dl", "table"))
# Whole class names and ids of what readers add, and of adverts and notices.
_ADDED = frozenset(
    "ad ads advert adverts advertisement advertising sponsored comment comments comment-list comments-area "
    "disqus_thread cookie-notice cookie-banner cookie-consent newsletter newsletter-signup share-buttons "
    "social-share related-posts related-articles".split()
)
# Those of page parts, which mean something else inside an article.
_PARTS = frozenset(
    "banner breadcrumb breadcrumbs consent cookies footer site-footer menu main-menu nav navbar navigation notice "
    "popup promo related share sharing sidebar site-header social subscribe widget".split()
)
_ROLES = frozenset("navigation banner contentinfo complementary search dialog form menu alert".split())
# What a new block of the first kind closes if it is still open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass(slots=True)
class _Node:
    tag: str
    hidden: bool = False
    article: bool = False
    # Unwanted elements around and including this one, as their places in ``PageParser.unwanted``.
    unwanted: tuple[int, ...] = ()
    first: int = 0
    template: bool = False


class _Block(NamedTuple):
    text: str
    words: int
    article: bool
    unwanted: tuple[int, ...]
    linked: bool


class PageParser(HTMLParser):
    """Collects ``blocks`` of text, ``elements`` (first and end block) and the ``unwanted`` ones."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.elements: list[tuple[int, int]] = []
        self.unwanted: list[str] = []
        self._open = [_Node("")]
        self._parts: list[str] = []
        self._links = 0
        self._linked = True

    def _end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            above = self._open[-1]
            self.blocks.append(_Block(" ".join(words), len(words), above.article, above.unwanted, self._linked))
        self._parts, self._linked = [], True

    def _close(self) -> None:
        if self._open[-1].tag in _BLOCKS:
            self._end_block()
        node = self._open.pop()
        self._links -= node.tag == "a"
        if node.template and len(self.blocks) > node.first:
            self.elements.append((node.first, len(self.blocks)))

    def _close_to(self, tags: set[str], within: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, if no element of ``within`` is in between."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._close()
                return
            if self._open[depth].tag in within:
                return

    @staticmethod
    def _unwanted_kind(tag: str, attrs: dict[str, str | None], inside: bool) -> str | None:
        """Why an element is unwanted: ``added`` by others, a page ``part``, or a part by ``name``."""
        names = {n.lower() for n in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()}
        if names & _ADDED and tag not in _PROSE - {"article"}:
            return "added"
        if tag == "form":
            return "name"
        if tag in _AROUND or tag == "header" and not inside or attrs.get("role") in _ROLES:
            return "part"
        return "name" if names & _PARTS and not inside and tag not in _PROSE else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close()
        if tag == "br":
            self._parts.append(" ")
        if tag in _BLOCKS and not self._open[-1].hidden:
            self._close_to({"p"}, _BLOCKS)
            if tag in _CLOSES:
                self._close_to(_CLOSES[tag], _LISTS)
            self._end_block()
        if tag in _VOID:
            return
        above, named = self._open[-1], dict(attrs)
        hidden = above.hidden or tag in _HIDDEN or "hidden" in named or named.get("aria-hidden") == "true"
        article = above.article or tag in ("article", "main") or named.get("role") == "main"
        unwanted, around = self._unwanted_kind(tag, named, above.article), above.unwanted
        if unwanted and not hidden:
            around = (*around, len(self.unwanted))
            self.unwanted.append(unwanted)
        template = tag in _BLOCKS and not article or tag in _BLOCKS - _PROSE
        self._open.append(_Node(tag, hidden, article, around, len(self.blocks), template))
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in _VOID:
            # A stray end tag of inline markup doesn't close blocks around it.
            self._close_to({tag}, frozenset() if tag in _BLOCKS or tag in _HIDDEN else _BLOCKS)

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and not data.isspace():
            self._close()
        if not self._open[-1].hidden:
            self._parts.append(data)
            self._linked = self._linked and (self._links > 0 or data.isspace())

    def finish(self) -> None:
        """End all that is still open."""
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def main_blocks(self) -> list[int]:
        """The places of the blocks that belong to the main text, as far as the markup tells."""
        held = [0] * len(self.unwanted)
        for block in self.blocks:
            for i in block.unwanted:
                held[i] += block.words
        half = sum(block.words for block in self.blocks) / 2
        # Only a name or a form around most of the page says nothing about the text in it.
        parts = {i for i, kind in enumerate(self.unwanted) if kind != "name" or held[i] <= half}
        added = {i for i, kind in enumerate(self.unwanted) if kind == "added"}
        wanted = [i for i, block in enumerate(self.blocks) if parts.isdisjoint(block.unwanted)]
        article = [i for i in wanted if self.blocks[i].article]
        if article:
            return article
        inside = [i for i, b in enumerate(self.blocks) if b.article and added.isdisjoint(b.unwanted)]
        return max(wanted, inside, key=lambda places: sum(self.blocks[i].words for i in places))


class Page(NamedTuple):
    """The main blocks of a page, whether they are an article, and its elements."""

    blocks: list[str]
    article: bool
    # First and end block of those that may be a template.
    elements: list[tuple[int, int]]


def parse_page(html: str) -> Page:
    """The page's main blocks and the elements that hold them."""
    parser = PageParser()
    parser.feed(html)
    parser.finish()
    kept = parser.main_blocks()
    place = {i: k for k, i in enumerate(kept)}
    blocks = [parser.blocks[i] for i in kept]
    elements = set()
    for first, end in parser.elements:
        if first in place and end - 1 in place:
            inside = blocks[place[first] : place[end - 1] + 1]
            if all(b.linked for b in inside) or sum(b.words for b in inside) >= FEW_WORDS:
                elements.add((place[first], place[end - 1] + 1))
    return Page([b.text for b in blocks], bool(blocks) and blocks[0].article, sorted(elements))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _parsed(pages: list[str]) -> dict[str, list]:
    """Blocks of each page, a digest of them all, and its elements with digests of their content."""
    parsed = [parse_page(html) for html in pages]
    return {
        "blocks": [p.blocks for p in parsed],
        "article": [p.article for p in parsed],
        "main": [_digest("\n".join(p.blocks)) for p in parsed],
        "elements": [
            [{"first": i, "end": j, "content": _digest("\n".join(p.blocks[i:j]))} for i, j in p.elements]
            for p in parsed
        ],
    }


def site_templates(elements: DataFrame, min_pages: int) -> DataFrame:
    """(host, content) of the elements on many pages of a host, from rows (host, main, content).

    Pages with the same main text count once, so copies of a page don't make it a template.
    """
    pages = elements.groupBy("host", "content").agg(F.count_distinct("main").alias("pages"))
    return pages.where(F.col("pages") >= min_pages).select("host", "content")


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, ``text`` and ``n_chars``.

    Blocks of text are joined by line breaks; white space inside a block is one space. A null or
    empty page, or one without main text, has an empty text. Pages without a url share one host.
    An element that is on ``min_pages`` different pages of a host is deleted, however many pages the
    host has.
    """
    folder = work_folder(pages.sparkSession, "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w*:?//([^/:?#]*)", 1)), F.lit(""))
    parsed = materialize(
        add_columns(
            pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host.alias("host"), "html"),
            _parsed,
            {
                "blocks": "array<string>",
                "article": "boolean",
                "main": "bigint",
                "elements": "array<struct<first:int,end:int,content:bigint>>",
            },
            text="html",
        ),
        f"{folder}/parsed",
    )
    elements = parsed.select("row", "host", "main", F.inline("elements"))
    found = materialize(
        elements.join(site_templates(elements, min_pages), ["host", "content"])
        .groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("cover")),
        f"{folder}/found",
    )
    deleted = lambda i: F.exists("cover", lambda c: (c["first"] <= i) & (i < c["end"]))
    own = F.array_join(F.filter("blocks", lambda _, i: ~deleted(i)), "\n")
    whole = F.array_join("blocks", "\n")
    spared = F.col("cover").isNull() | (F.col("article") & (2 * F.length("own") < F.length("whole")))
    return (
        parsed.join(found, "row", "left")
        .withColumns({"whole": whole, "own": own})
        .select("page_id", "url", F.when(spared, F.col("whole")).otherwise(F.col("own")).alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )
