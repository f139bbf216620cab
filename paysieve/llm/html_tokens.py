"""Tokenize HTML into a flat list of tags and text runs. Malformed markup never raises an error."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

BOILERPLATE = "<furniture>"

PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption address summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """html body main article section div header footer nav aside form fieldset figure details
    center ul ol dl table thead tbody tfoot tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th".split())
_BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer form button select label dialog template svg canvas object".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo
    sidebar complementary widget related share social ad ads advert adverts advertisement sponsor
    sponsored promo banner cookie cookies consent notice newsletter subscribe popup modal dialog
    comment comments reply replies aside side foot copyright signup recommended""".split()
)

# Names become features of a broadcast model, so their length is capped.
_MAX_NAME_LENGTH = 40

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Build tools generate names such as c3ad9f, whose letters must not be read as keywords.
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag or text run. For text, ``kind`` is the enclosing tag; for tags, ``words`` is 0."""

    kind: str
    container: str
    words: int
    text: str
    parts_blocks: bool = False


@dataclass(slots=True)
class _Element:
    tag: str
    first_token: int
    block: str
    word_kind: str
    container: str
    is_furniture: bool = False
    is_main: bool = False


class Page:
    """A tokenized page. ``marked`` is the range of ``tokens`` marked up as the article, if any.

    Scripts, styles and comments produce no tokens. Each hidden or boilerplate element (menu,
    footer, advert, etc.) is collapsed, along with its contents, into one ``BOILERPLATE`` token.
    """

    def __init__(self, markup: str) -> None:
        self.tokens: list[Token] = []
        self._open = [_Element("", 0, "body", "body", "")]
        self._open_tags: Counter[str] = Counter()
        self._suspects: list[_Element] = []
        self._articles: list[range] = []
        self._mains: list[range] = []

        offset = 0
        for match in _MARKUP.finditer(markup):
            if offset < match.start():
                self._add_text(markup[offset : match.start()])
            offset = match.end()
            _, slash, tag, attributes = match.groups()
            if slash:
                self._close(tag[:_MAX_NAME_LENGTH].lower())
            elif tag:
                self._start(tag[:_MAX_NAME_LENGTH].lower(), attributes)
        self._add_text(markup[offset:])
        while len(self._open) > 1:
            self._close_innermost()
        self.marked = self._marked()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        parent = self._open[-1]
        word_count = len(text.split())
        if word_count:
            self.tokens.append(
                Token(parent.word_kind, parent.container, word_count, text)
            )
        elif text and self.tokens:
            self.tokens[-1] = self.tokens[-1]._replace(
                text=self.tokens[-1].text.rstrip() + " "
            )

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        block = self._open[-1].block
        if (is_block and block == "p") or (
            tag == block and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self._close(block)
        parent = self._open[-1]
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            is_break = tag in ("br", "hr")
            self.tokens.append(
                Token(f"<{tag}>", parent.container, 0, " " * is_break, is_break)
            )
            return

        name, is_boilerplate, is_header, is_main = _classify_element(tag, attributes)
        in_article = self._open_tags["article"] or self._open_tags["main"]
        is_reply = tag == "article" and self._open_tags[tag] > 0
        if is_main or (tag == "h1" and in_article):
            # A form or an element with a misleading class may wrap the whole page.
            while self._suspects:
                self._suspects.pop().is_furniture = False
        element = _Element(
            tag,
            len(self.tokens),
            tag if is_block else parent.block,
            tag if is_block or tag == "a" else parent.word_kind,
            name if is_block and name else parent.container,
            is_boilerplate or is_reply or (is_header and not in_article),
            is_main,
        )
        if element.is_furniture and (tag == "form" or tag not in _BOILERPLATE_TAGS):
            self._suspects.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self.tokens.append(
            Token(f"<{tag}>", element.container, 0, " " * is_block, is_block)
        )

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._start("br", "")

    def _close_innermost(self) -> str:
        element = self._open.pop()
        tag, start = element.tag, element.first_token
        self._open_tags[tag] -= 1
        is_block = tag in BLOCK_TAGS
        if element.is_furniture:
            self.tokens[start:] = [
                Token(BOILERPLATE, self._open[-1].container, 0, " ", is_block)
            ]
            for regions in (self._articles, self._mains):
                while regions and regions[-1].start > start:
                    regions.pop()
            return tag

        if tag == "article" and not self._open_tags[tag]:
            self._articles.append(range(start + 1, len(self.tokens)))
        elif element.is_main:
            self._mains.append(range(start + 1, len(self.tokens)))
        self.tokens.append(
            Token(f"</{tag}>", element.container, 0, " " * is_block, is_block)
        )
        return tag

    def _marked(self) -> range | None:
        """Find the article with an ``<h1>`` or most of the words; fall back to the main element."""
        with_h1 = [
            a for a in self._articles if any(self.tokens[i].kind == "<h1>" for i in a)
        ]
        articles = with_h1 or self._articles
        word_counts = [
            sum(self.tokens[i].words for i in article) for article in articles
        ]
        if word_counts and 2 * max(word_counts) >= sum(word_counts):
            return articles[word_counts.index(max(word_counts))]
        return self._mains[-1] if self._mains else None


@lru_cache(maxsize=256)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return an element's first class, id or role, and its boilerplate, header and main flags."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    if tag in ("html", "body"):
        names = []
    keywords = {
        word.lower()
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _GENERATED_NAME.sub("", name))
    }
    is_main = tag == "main" or attrs.get("role") == "main"
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not keywords.isdisjoint(_BOILERPLATE_NAMES)
    )
    is_header = tag == "header" or not {"header", "site-header", "topbar"}.isdisjoint(
        names
    )
    return (
        "".join(names[:1])[:_MAX_NAME_LENGTH],
        is_boilerplate and not is_main,
        is_header,
        is_main,
    )
