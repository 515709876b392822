"""Extract the text lines of an HTML page and label them from their markup for boilerplate removal."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "a": {"a"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role that indicate boilerplate, a page header or main content.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = {"header", "masthead"}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Names such as "has-sidebar" or "tag-social" describe the element's context or topic, so they are ignored.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_LINK_DENSITY = 0.6


class LineLabel(IntEnum):
    """Whether the markup excludes a line from the main content, is inconclusive, or marks it as article text."""

    EXCLUDED = 0
    OPEN = 1
    DECLARED = 2


class _Zone(IntEnum):
    """Page regions, ordered from least likely (boilerplate) to most likely to contain the main content."""

    FURNITURE = 0
    ARTICLE_IN_FURNITURE = 1
    UNMARKED = 2
    CONTENT = 3
    ARTICLE = 4


class _Element(NamedTuple):
    tag: str
    zone: _Zone
    unseen: bool


class _Line(NamedTuple):
    text: str
    zone: _Zone
    is_heading: bool


def parse_page(html: str) -> tuple[str, list[str], list[LineLabel]]:
    """Return the page title, the text of its blocks in document order, and a label for each block.

    The main content comes from the highest-ranked zone that has text. If that zone has no ``h1``, one from another
    non-boilerplate zone is also eligible.
    """
    parser = _LineParser()
    # HTMLParser raises an error on "<![", whereas browsers skip it like any unknown declaration.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    main_zone = max([_Zone.ARTICLE_IN_FURNITURE, *(line.zone for line in parser.lines)])
    lacks_heading = not any(
        line.is_heading and line.zone == main_zone for line in parser.lines
    )

    def label_line(line: _Line) -> LineLabel:
        if line.zone == main_zone:
            return LineLabel.DECLARED if main_zone == _Zone.ARTICLE else LineLabel.OPEN
        return (
            LineLabel.OPEN
            if lacks_heading and line.is_heading and line.zone >= _Zone.UNMARKED
            else LineLabel.EXCLUDED
        )

    return (
        parser.title.strip(),
        [line.text for line in parser.lines],
        list(map(label_line, parser.lines)),
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.lines: list[_Line] = []
        self._open = [_Element("", _Zone.UNMARKED, False)]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._depths[self._open.pop().tag] -= 1
        if tag not in _VOID_TAGS:
            parent, attributes = self._open[-1], dict(attrs)
            is_hidden = (
                tag in _NON_TEXT_TAGS
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            )
            self._open.append(
                _Element(
                    tag,
                    _classify_zone(tag, attributes, parent.zone),
                    parent.unseen or is_hidden,
                )
            )
            self._depths[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_line()
            self._depths[self._open.pop().tag] -= 1

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0
        elif self._open[-1].tag == "title" and not self.title:
            self.title = data

    def close(self):
        # Discard a tag or comment truncated at the end of the page so that it is not emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.reset()
        super().close()
        self._end_line()

    def _end_line(self):
        if text := " ".join("".join(self._parts).split()):
            zone = self._open[-1].zone
            is_heading = self._depths["h1"] > 0
            is_menu = (
                self._link_chars > _MAX_LINK_DENSITY * len(text)
                and zone != _Zone.ARTICLE
            )
            self.lines.append(
                _Line(text, _Zone.FURNITURE if is_menu else zone, is_heading)
            )
        self._parts, self._link_chars = [], 0


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: _Zone
) -> _Zone:
    if tag not in _BLOCK_TAGS or tag in ("html", "body"):
        return parent_zone
    words = {tag}
    for name in (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role")).split()
        if attributes
        else ()
    ):
        name_words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        words |= set() if name_words & _MODIFIER_WORDS else name_words
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, _Zone.CONTENT)
    is_page_header = (
        words & _HEADER_WORDS
        and not words & _CONTENT_WORDS
        and parent_zone == _Zone.UNMARKED
    )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_page_header:
        return _Zone.FURNITURE
    if parent_zone < _Zone.UNMARKED:
        return _Zone.ARTICLE_IN_FURNITURE if tag == "article" else parent_zone
    if tag == "article":
        return _Zone.ARTICLE
    return max(parent_zone, _Zone.CONTENT) if words & _CONTENT_WORDS else parent_zone
