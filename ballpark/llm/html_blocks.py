"""Parse a web page into an element tree and a sequence of leaf blocks (runs of text between block-level tags)."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags and ARIA roles that mark a page's main content.
CONTENT_TAGS = ("article", "main")
_ROLE_TO_TAG = {
    "article": "article",
    "main": "main",
    "dialog": "dialog",
    "alertdialog": "dialog",
}

# Tags grouped by how they are rendered.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# These attributes often identify an element's purpose even when its class names are auto-generated.
_LABEL_ATTRIBUTES = frozenset(
    "aria-label data-component data-module data-qa data-test data-test-id data-testid itemprop".split()
)

# Wildcard key that matches any block tag when looking up open elements.
_ANY_BLOCK = "any block"
# Elements with optional end tags: start tag -> (tags it implicitly closes, containers that limit the scope).
_IMPLICIT_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["tr", "table"]),
    "th": (["td", "th"], ["tr", "table"]),
    "tr": (["tr"], ["table"]),
    "a": (["a"], [_ANY_BLOCK]),
}
_PARAGRAPH_SCOPES = [_ANY_BLOCK, "iframe", "noscript", "object", "template", "textarea"]
_MARKUP_START_PATTERN = re.compile("<[A-Za-z!/?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``kind`` is its tag or the tag implied by its role; ``names`` holds its classes, id and role.

    ``labels`` holds other hints about its purpose: descriptive attributes and the tag name of a custom element.
    The counts cover the whole subtree: characters outside links (``prose``) and inside ``links``, leaf blocks and
    form controls. ``opening`` is the index of the first block in the subtree.
    """

    tag: str = ""
    kind: str = ""
    block_tag: str = "body"
    names: str = ""
    labels: str = ""
    shown: bool = True
    in_link: bool = False
    parent: Element | None = None
    prose: int = 0
    links: int = 0
    blocks: int = 0
    controls: int = 0
    opening: float = float("inf")


class Block(NamedTuple):
    """A leaf block: its text, its enclosing block-level tag and the ``elements`` that directly contain the text."""

    text: str
    tag: str
    elements: list[Element]
    link_share: float


class Page(NamedTuple):
    """A parsed page: ``elements`` in pre-order, starting with the root, and ``blocks`` in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str | None) -> Page:
    """Extract all visible text from possibly malformed HTML, decoding character references and collapsing whitespace.

    A tag or comment truncated by the end of the input is dropped. Runs in linear time at any nesting depth.
    """
    parser = _TreeParser()
    parser.feed(html or "")
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    blocks = []
    for run in parser.runs:
        if fragments := [
            (length, element) for data, element in run if (length := len(data.strip()))
        ]:
            blocks.append(
                _build_block(
                    " ".join("".join(data for data, _ in run).split()),
                    fragments,
                    len(blocks),
                )
            )
    for element in reversed(parser.elements[1:]):
        parent = element.parent
        parent.prose += element.prose
        parent.links += element.links
        parent.blocks += element.blocks
        parent.controls += element.controls
        parent.opening = min(parent.opening, element.opening)
    return Page(parser.elements, blocks)


def _build_block(
    text: str, fragments: list[tuple[int, Element]], block_index: int
) -> Block:
    total_chars = link_chars = 0
    for length, element in fragments:
        total_chars += length
        link_chars += length * element.in_link
        element.links += length * element.in_link
        element.prose += length * (not element.in_link)
        element.opening = min(element.opening, block_index)
    elements = [element for _, element in fragments]
    elements[0].blocks += 1
    return Block(text, elements[0].block_tag, elements, link_chars / total_chars)


def _extract_labels(tag: str, attributes: dict[str, str | None]) -> str:
    """Return space-separated labels, each hyphenated like a class name. ``data-ad`` attributes contribute their name."""
    labels = [tag] if "-" in tag else []
    for key, value in attributes.items():
        if key in _LABEL_ATTRIBUTES and value:
            labels.append("-".join(value.split()))
        elif key == "data-ad" or key.startswith("data-ad-"):
            labels.append(key.removeprefix("data-"))
    return " ".join(labels)


class _TreeParser(HTMLParser):
    """Collects all ``elements`` in pre-order and the ``runs`` of text between visible block-level tags."""

    def __init__(self):
        super().__init__()
        self.elements = [Element()]
        self.runs: list[list[tuple[str, Element]]] = [[]]
        self._path = self.elements.copy()
        # Per-tag stack of open depths, with 0 as a sentinel, so that end tags never have to scan the path.
        self._depths = defaultdict(lambda: [0])

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], _PARAGRAPH_SCOPES)
        parent, attributes = self._path[-1], dict(attrs)
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_visible = parent.shown and not is_hidden
        parent.controls += tag in _FORM_CONTROL_TAGS
        if tag in BLOCK_TAGS and is_visible:
            self._end_run()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        # Inside <pre>, classes such as "comment" are only used for syntax highlighting.
        has_hints = (attrs or "-" in tag) and parent.block_tag != "pre"
        # A footer in a blockquote or figure is an attribution, so treat it as a caption.
        kind = (
            "figcaption"
            if tag == "footer" and parent.tag in ("blockquote", "figure")
            else tag
        )
        element = Element(
            tag,
            kind=_ROLE_TO_TAG.get(attributes.get("role"), kind),
            block_tag=kind if tag in BLOCK_TAGS else parent.block_tag,
            names=(
                " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
                if has_hints
                else ""
            ),
            labels=_extract_labels(tag, attributes) if has_hints else "",
            shown=is_visible,
            in_link=parent.in_link or (tag == "a" and "name" not in attributes),
            parent=parent,
        )
        self._depths[tag].append(len(self._path))
        if tag in BLOCK_TAGS:
            self._depths[_ANY_BLOCK].append(len(self._path))
        self._path.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS and self._path[-1].shown:
            self._end_run()
        # As in browsers, an unmatched inline end tag never closes a block element.
        self._close(
            [tag], [] if tag in BLOCK_TAGS or tag in _HIDDEN_TAGS else [_ANY_BLOCK]
        )

    def handle_data(self, data):
        if (element := self._path[-1]).shown:
            self.runs[-1].append((data, element))

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` like a comment, as browsers do. The standard library parser raises on most of these."""
        return self.parse_bogus_comment(i, report)

    def _end_run(self) -> None:
        if self.runs[-1]:
            self.runs.append([])

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless one of ``scope_tags`` is deeper."""
        depth = max(self._depths[tag][-1] for tag in tags)
        if not depth or any(self._depths[tag][-1] > depth for tag in scope_tags):
            return
        while len(self._path) > depth:
            element = self._path.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._depths[_ANY_BLOCK].pop()
                if element.shown:
                    self._end_run()
