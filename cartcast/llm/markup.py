"""Converts HTML to lines of plain text, with blank lines at layout boundaries.

Pages are often minified, so lines are split on tags rather than source line breaks. A block tag ends a line, and a
layout tag also adds a blank line. A container ("box"), such as a <div> or table cell, is surrounded by a full gap if it
has multiple lines. Boilerplate identified by its tag or attributes, such as <nav> or class="advert", is also removed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML elements, grouped by their effect on text extraction.
LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header html main menu nav section".split()
)
BOX_TAGS = LAYOUT_TAGS | {"td"}
BLOCK_TAGS = BOX_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li"
    " ol p pre summary table th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# A class such as "has-sidebar" or "tag-social" describes the content and does not indicate boilerplate.
MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

# Matches comments, non-content elements, tags and declarations. Unclosed markup extends to the end of the input.
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Matches numeric character references with more digits than any code point needs.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Content levels, stored as `standing`: how strongly the semantic markup identifies text as main content.
UNDECLARED, IN_MAIN, IN_ARTICLE = range(3)
# A line with at least this fraction of link text is treated as navigation.
LINK_DENSITY_THRESHOLD = 0.7


@dataclass
class Line:
    """A block of text. `weight` is its length excluding link text, which down-weights navigation menus.

    `box` is the ID of the innermost enclosing container. `style` is a hash of that container's tag and class path.
    """

    text: str = ""
    weight: int = 0
    is_link: bool = False
    standing: int = UNDECLARED
    box: int = 0
    style: int = 0


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    style: int = 0
    standing: int = UNDECLARED
    in_link: bool = False
    hidden: bool = False
    # Suspected boilerplate may wrap the main content. A descendant at one of these content levels is still extracted.
    cleared_by: tuple[int, ...] = ()


def strip_markup(html: str, gap: int) -> list[Line]:
    """Extract the page's text lines, with `gap` blank lines around each article and none inside it."""
    builder, position = _PageBuilder(gap), 0
    for match in MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : match.start()])
        position = match.end()
        if tag := match["tag"]:
            builder.add_tag(tag.lower(), bool(match["closing"]), match["attributes"])
    builder.add_text(html[position:])
    return builder.finish()


class _PageBuilder:
    """Accumulates text lines while tracking the stack of open elements."""

    def __init__(self, gap: int) -> None:
        self.gap = gap
        self.lines: list[Line] = []
        self.blanks_before = Counter()
        # Pairs of (open element, index of its first line).
        self.stack = [(_Element(), 0)]
        self.open_tags = Counter()
        self.unboxed: list[int] = []
        self.n_boxes = 0
        self.pieces: list[str] = []
        self.linked = 0

    def add_text(self, text: str) -> None:
        element, _ = self.stack[-1]
        if text and not (element.hidden or element.cleared_by):
            self.pieces.append(
                unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.linked += len(self.pieces[-1]) * element.in_link

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Process a tag. An end tag also closes any open descendants; an unmatched end tag closes nothing."""
        if tag in BLOCK_TAGS:
            self._end_line()
            self.blanks_before[len(self.lines)] += (
                tag in LAYOUT_TAGS and self.stack[-1][0].standing < IN_ARTICLE
            )
        if is_end_tag:
            remaining = self.open_tags[tag] - 1
            while self.open_tags[tag] > remaining >= 0:
                self._close()
        elif tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            if tag in BLOCK_TAGS and self.stack[-1][0].tag == "p":
                self._close()
            if tag in IMPLICITLY_CLOSED_TAGS and self.stack[-1][0].tag == tag:
                self._close()
            self._open(tag, attributes)

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self.stack) > 1:
            self._close()
        blanks = [Line()] * self.gap
        return [
            entry
            for i, line in enumerate(self.lines)
            for entry in (*blanks[: self.blanks_before[i]], line)
        ]

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            content_level = self.stack[-1][0].standing
            is_link = self.linked >= LINK_DENSITY_THRESHOLD * len(text)
            weight = (
                int(content_level == IN_ARTICLE) if is_link else len(text) - self.linked
            )
            self.unboxed.append(len(self.lines))
            self.lines.append(Line(text, weight, is_link, content_level))
        self.pieces, self.linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        outer, _ = self.stack[-1]
        element = _create_child_element(outer, tag, attributes)
        # Following the HTML standard, treat a nested article after the outer article's text as a user comment.
        if (
            tag == "article"
            and self.unboxed
            and self.lines[self.unboxed[-1]].standing == IN_ARTICLE
        ):
            element = element._replace(hidden=True)
        self.stack.append((element, len(self.lines)))
        self.open_tags[tag] += 1

    def _close(self) -> None:
        element, start_index = self.stack.pop()
        self.open_tags[element.tag] -= 1
        is_article = element.standing == IN_ARTICLE
        if (is_article or element.tag in BOX_TAGS) and self.stack[-1][
            0
        ].standing < IN_ARTICLE:
            self.n_boxes += 1
            while self.unboxed and self.unboxed[-1] >= start_index:
                line = self.lines[self.unboxed.pop()]
                line.box, line.style = self.n_boxes, element.style
            if (
                element.standing > self.stack[-1][0].standing
                or len(self.lines) - start_index > 1
            ):
                self.blanks_before[start_index] = self.blanks_before[
                    len(self.lines)
                ] = self.gap


@lru_cache(maxsize=1024)
def _create_child_element(outer: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    split_names = [
        re.findall("[a-z]+", name)
        for name in names
        if tag not in ("html", "body", "main")
    ]
    words = {
        word
        for tokens in split_names
        if MODIFIER_WORDS.isdisjoint(tokens)
        for word in tokens
    }

    is_article = tag == "article" or attrs.get("itemprop") == "articlebody"
    content_level = (
        IN_ARTICLE
        if is_article
        else IN_MAIN if tag == "main" or attrs.get("role") == "main" else UNDECLARED
    )
    cleared_by = () if content_level in outer.cleared_by else outer.cleared_by
    if not BOILERPLATE_WORDS.isdisjoint(words):
        cleared_by = (IN_MAIN,)
    elif (
        tag == "form"
        or (tag == "header" or "header" in names)
        and outer.standing < IN_ARTICLE
    ):
        cleared_by = cleared_by or (IN_MAIN, IN_ARTICLE)

    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _Element(
        tag,
        style=xxh64_intdigest(f"{tag} {attrs.get('class')}".encode(), outer.style),
        standing=max(outer.standing, content_level),
        in_link=outer.in_link or tag == "a" and "href" in attrs,
        hidden=outer.hidden or is_hidden or tag in BOILERPLATE_TAGS,
        cleared_by=cleared_by,
    )
