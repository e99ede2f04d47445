"""Parse an HTML page into one line of text per block, annotated with markup metadata."""

import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# A line's zone: unmarked, marked boilerplate such as a menu, the page header, the declared main
# content, a marked article, or a prose element within an article.
UNMARKED, FURNITURE, HEADER, MAIN, ARTICLE, PROSE = range(6)

Line = tuple[int, str]

_NON_CONTENT_TAGS = set(
    "script style title template noscript svg iframe select textarea button".split()
)
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog".split())
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_LAYOUT_TAGS = set(
    "html body header div section ul ol dl table tr hr figure address fieldset details summary"
    " hgroup center article main".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _LAYOUT_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that a start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Matches the start of a boilerplate class, id or role, with an optional prefix such as "site".
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|user|reader)[-_]?)?"
    r"(?:ad|advert|advertisement|sponsor|sponsored|promo|banner|nav|navbar|navigation|menu"
    r"|breadcrumb|masthead|footer|contentinfo|sidebar|complementary|related|share|social|cookie"
    r"|consent|notice|alert|dialog|popup|newsletter|subscribe|comment)s?(?![a-z])"
)


class Box(NamedTuple):
    """A block element's line range, class attribute and tag."""

    first: int
    end: int
    kind: str
    tag: str = ""

    def holds(self, other: "Box") -> bool:
        """Return whether this box contains every line of ``other``."""
        return self.first <= other.first and other.end <= self.end


class PageLines(NamedTuple):
    """A page's ``(zone, text)`` lines, with the indices of headlines and link-heavy lines.

    Boxes precede their ancestors. An article is a single box, regardless of its child elements.
    """

    lines: list[Line]
    boxes: list[Box]
    headlines: list[int]
    links: list[int]


def parse_page_lines(html: str) -> PageLines:
    """Extract one line per block with visible text, collapsing whitespace to single spaces."""
    parser = _LineParser()
    # The parser rejects these constructs, which browsers treat as comments and U+FFFD.
    parser.feed(re.sub(r"&#\d{30,};?", "�", html.replace("<![", "<!")))
    return parser.finish()


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = PageLines([], [], [], [])
        self._pieces: list[str] = []
        self._link_pieces: list[str] = []
        self._in_link = False
        # Stack of open elements: (tag, zone or None if hidden, nearest block tag).
        self._open: list[tuple[str, int | None, str]] = [("", UNMARKED, "")]
        self._open_tags: Counter = Counter()
        # Maps stack depth to (first line, class) for open elements that will become boxes.
        self._open_boxes: dict[int, tuple[int, str]] = {}
        self._line_zone = UNMARKED

    def finish(self) -> PageLines:
        # Any input still buffered is either trailing text or truncated markup.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.handle_data(unescape(self.rawdata))
        self._end_line()
        while self._open_boxes:
            self._close_element()
        return self._page

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone is not None:
            self._pieces.append(data)
            self._line_zone = zone
            if self._in_link and self._open_tags["a"]:
                self._link_pieces.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS and self._open[-1][1] is not None:
            self._end_line()
            while (block := self._open[-1][2]) == "p" or block in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(block)
        if tag not in _VOID_TAGS:
            (_, zone, block), attr_map = self._open[-1], dict(attrs)
            if tag == "a":
                self._in_link = "href" in attr_map
            elif tag in _BLOCK_TAGS:
                block = tag
                if zone in (UNMARKED, MAIN):
                    box = len(self._page.lines), attr_map.get("class") or ""
                    self._open_boxes[len(self._open)] = box
            self._open.append((tag, _resolve_zone(zone, tag, attr_map), block))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        ends_block = tag == "p" or (tag in _BLOCK_TAGS and self._open_tags[tag])
        if ends_block and self._open[-1][1] is not None:
            self._end_line()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            # An inline end tag never closes a visible block nested inside it.
            if tag not in _BLOCK_TAGS and self._open[-1][0] in _BLOCK_TAGS:
                if self._open[-1][1] is not None:
                    return
            closed_tag = self._close_element()

    def _close_element(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        end = len(self._page.lines)
        start, css_class = self._open_boxes.pop(len(self._open), (end, ""))
        if start < end:
            self._page.boxes.append(Box(start, end, css_class, tag))
        return tag

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            page = self._page
            if self._open[-1][2] == "h1":
                page.headlines.append(len(page.lines))
            elif 2 * len(" ".join("".join(self._link_pieces).split())) > len(text):
                page.links.append(len(page.lines))
            page.lines.append((self._line_zone, text))
        self._pieces, self._link_pieces = [], []


def _resolve_zone(
    parent_zone: int | None, tag: str, attrs: dict[str, str | None]
) -> int | None:
    if parent_zone is None or tag in _NON_CONTENT_TAGS or "hidden" in attrs:
        return None
    names = (
        " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        if attrs
        else ""
    )
    boilerplate_match = (
        names
        and tag not in ("html", "body")
        and _BOILERPLATE_NAME_PATTERN.search(names.lower())
    )
    if tag not in _BLOCK_TAGS:
        return (
            None
            if boilerplate_match and parent_zone not in (MAIN, PROSE)
            else parent_zone
        )
    # Some sites wrap the whole page in a form, so declared main content overrides the parent zone.
    if attrs.get("itemprop") == "articleBody":
        return PROSE
    if tag == "main" or attrs.get("role") == "main":
        return PROSE if tag == "article" or parent_zone in (ARTICLE, PROSE) else MAIN
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS or boilerplate_match:
        return FURNITURE
    if parent_zone == HEADER or (tag == "header" and parent_zone == UNMARKED):
        return HEADER
    if tag == "article":
        return PROSE
    if parent_zone in (UNMARKED, MAIN):
        return parent_zone
    return PROSE if tag in _PROSE_TAGS else ARTICLE
