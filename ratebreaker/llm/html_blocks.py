"""Parse HTML into a tree of text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a text block. All others, such as b or span, are treated as inline.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Never treated as hidden: these are void elements or are typically unhidden by scripts.
_NEVER_HIDDEN_TAGS = frozenset(
    "area base body col embed html img input link meta source track".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_NAME_ATTRIBUTES = ("class", "id", "role", "aria-label")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASS = re.compile(
    r"\b(ads?|adsbygoogle|advert\w*|promo|sponsored)\b", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A block-level element. `parent` is an index into `Page.elements`, where 0 is the root."""

    tag: str
    parent: int
    classes: str = ""
    names: str = ""


@dataclass(slots=True)
class Block:
    """A text block, with the index of its enclosing element and the length of its link text."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    """Elements and blocks in document order, so a parent always precedes its children."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", 0)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Extract a page's visible text, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    # HTMLParser raises on "<![" and overlong character references, which browsers treat as a
    # comment and an invalid character respectively.
    parser.feed(_OVERLONG_REFERENCE.sub("�", html.replace("<![", "<!-[")))
    if not re.match(r"<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._current, self._open = 0, Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._unseen: Counter[str] = Counter()
        self._unseen_tag = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if self._unseen_tag:
            self._unseen[tag] += 1
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._begin_element(tag, attributes)
        elif _is_excluded(tag, attributes):
            self._unseen_tag, self._unseen = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._unseen[tag]:
            self._unseen[tag] -= 1
            if not self._unseen[self._unseen_tag]:
                self._unseen_tag = ""
        elif self._open[tag]:
            self.end_block()
            self._unseen_tag, self._in_link = "", False
            while self._end_element() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._linked += len(" ".join(data.split())) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        """Flush the buffered text to a new block, skipping it if blank."""
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(Block(self._current, text, self._linked))
        self._pieces, self._linked, self._after_break = [], 0, False

    def _begin_element(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_block()
        elements = self.page.elements
        while (
            open_tag := elements[self._current].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_element()
        if open_tag in HEADINGS and (tag == "p" or tag in HEADINGS):
            self._end_element()
        names = [attributes[name] for name in _NAME_ATTRIBUTES if name in attributes]
        names += ["hidden"] * _is_hidden(attributes)
        elements.append(
            Element(tag, self._current, attributes.get("class", ""), " ".join(names))
        )
        self._current = len(elements) - 1
        self._open[tag] += 1

    def _end_element(self) -> str:
        element = self.page.elements[self._current]
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag


def _is_excluded(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an inline element should be skipped because it is invisible or an advert."""
    if tag in ("a", "ins", "small", "span") and _ADVERT_CLASS.search(
        attributes.get("class", "")
    ):
        return True
    return (
        tag in _INVISIBLE_TAGS
        or _is_hidden(attributes)
        and tag not in _NEVER_HIDDEN_TAGS
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
