"""Parse HTML into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")

# Elements whose content is never prose.
_SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe textarea select button object canvas".split()
)

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes and the containers that limit the search scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass
class Page:
    """DOM nodes in document order, so a parent precedes its children. Node 0 is the root and its own parent."""

    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: dict[int, dict[str, str | None]] = field(default_factory=dict)
    texts: dict[int, str] = field(default_factory=dict)
    linked: list[int] = field(default_factory=list)


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._stack = [0]
        self._open: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._linked = self._unseen_depth = 0
        self._in_link, self._unseen = False, ""
        self._unseen_tags: set[str] = set()

    def updatepos(self, _: int, position: int) -> int:
        """Skip line number tracking, since line numbers are never reported."""
        return position

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen
            self._unseen_tags.add(tag)
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._close(self._open["p"][-1])
            if tag in _IMPLIED_END_TAGS:
                depth, scope_depth = (
                    max(self._open[name][-1] for name in names)
                    for names in _IMPLIED_END_TAGS[tag]
                )
                self._close(depth if depth > scope_depth else 0)
            self._open[tag].append(len(self._stack))
            self._stack.append(self._add(tag))
            if attributes:
                self.page.attributes[self._stack[-1]] = dict(attributes)
        elif tag in _SKIPPED_TAGS:
            self._unseen, self._unseen_depth, self._unseen_tags = tag, 1, set()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attributes)
        elif tag in ("br", "hr"):
            self._pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if (
            self._unseen_depth
            and tag in _BLOCK_TAGS
            and tag not in self._unseen_tags
            and self._open[tag][-1]
        ):
            # An unclosed skipped element, such as <button>, ends with its enclosing block.
            self._unseen_depth = 0
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._close(self._open[tag][-1])
        elif tag == "a":
            self._in_link = False
        elif tag == "br":
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.texts[self._add(TEXT)] = text
                self.page.linked.append(min(self._linked, len(text)))
            self._pieces, self._linked = [], 0

    def _add(self, tag: str) -> int:
        self.page.parents.append(self._stack[-1])
        self.page.depths.append(len(self._stack))
        self.page.tags.append(tag)
        return len(self.page.tags) - 1

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and its open descendants. The root is never closed."""
        while 0 < depth < len(self._stack):
            self._open[self.page.tags[self._stack.pop()]].pop()


def parse(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags, inferring missing ones and dropping truncated tags."""
    builder = _PageBuilder()
    # The trailing comment flushes text the parser would otherwise buffer as a possibly incomplete character reference.
    builder.feed(
        _LONG_CHAR_REFERENCE.sub(
            _normalize_char_reference, html.removeprefix("\N{BYTE ORDER MARK}")
        )
        + "<!---->"
    )
    builder.end_block()
    return builder.page


def _normalize_char_reference(reference: re.Match) -> str:
    """Return an equivalent character reference that stays within Python's digit limit for int conversion."""
    return "&#" + (reference[1].lstrip("0")[:8] or "0")
