"""Per-block features for the main text extractor: ancestors, text statistics and position relative to the main content.

This module does not classify blocks. A name such as ``related`` is only a hint, which the model weighs against the
element's content: ``related-posts`` containing links is boilerplate, while ``related-work`` containing a heading and
paragraphs is not.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from ballpark.llm.html_blocks import BLOCK_TAGS, CONTENT_TAGS, Element, Page

# Sites identify boilerplate either by tag or by a word in one of the element's names.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"""ad|ads\w*|advert\w*|alert|banner|breadcrumbs?|comment(s|list)?|complementary|consent|contentinfo|cookies?
    |copyright|dfp|disclaimer|discussion|disqus|donate|footer|gdpr|login|masthead|menu|modal|nav(bar|igation)?
    |newsletter|notice|pagination|popup|promo|related|repl(y|ies)|respond|responses|search|shar(e|ing)|sidebar|social
    |sponsor\w*|subscri(be|ption)|teasers?|toc|widgets?""",
    re.VERBOSE,
)
# Site builders wrap the article itself in a widget, so these only flag elements with at most half of the page's prose.
_WRAPPER_WORDS = ("widget", "widgets")
# Words that describe page layout rather than a topic.
_LAYOUT_WORDS = frozenset(
    """amp app area article articles bar block body bottom box button buttons col column container content div entry
    form gpt icons inline inner item items left link links list main media module outer overlay page panel post posts
    primary prompt reader right row secondary section signup site slot stories story text thread top unit user wrap
    wrapper""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ENTRY_TAGS = frozenset("article div li".split())
_MARKED = "marked"
_DOUBTFUL = "doubtful"
_PLAIN = "plain"

# Fraction of an element's content score that propagates to its parent. Unlisted elements propagate all of it.
_SCORE_PROPAGATION_WEIGHTS = {
    "article": 0.0,
    "main": 0.0,
    "td": 0.5,
    "div": 0.6,
    "li": 0.8,
}
# Score multiplier for the innermost multi-block container of a headline.
_TITLE_BONUS = 3
_MOST, _NEARLY_ALL = 0.75, 0.9
_SHORT_BLOCK_LENGTH = 50
_NEAREST_WORDS = 8


def extract_block_features(page: Page, with_words: bool = True) -> list[list[str]]:
    """Return each block's features: its position, text statistics, and ancestor tags, names and density classes."""
    layout = _Layout(page)
    traits, words = layout.handed_down()
    content_start = layout.content.opening if layout.content else 0
    features = []
    for index, block in enumerate(page.blocks):
        shared_traits = frozenset.intersection(
            *(traits[element] for element in block.elements)
        )
        position = (
            "inside"
            if "inside" in shared_traits
            else "before" if index < content_start else "after"
        )
        is_headline = block.tag in _HEADING_TAGS and index == content_start
        text_stats = {
            "tag": block.tag,
            "length": len(block.text).bit_length(),
            # Ignore links in the headline, which often links to its own page.
            "links": 0 if is_headline else round(4 * block.link_share),
            "sentence": block.text[-1] in ".!?。",
            "copyright": "©" in block.text,
            "opens": is_headline,
        }
        text_features = (
            f"{position} {name}={value}" for name, value in text_stats.items()
        )
        inherited = (
            f"{'inside' if position == 'inside' else 'outside'} {trait}"
            for trait in sorted(shared_traits)
        )
        name_features = (
            min((words[element] for element in block.elements), key=len)
            if with_words
            else ()
        )
        features.append([*text_features, *inherited, *name_features])
    return features


class _Layout:
    """Assigns each element a boilerplate hint and finds ``content``, the page's main text container, if any."""

    def __init__(self, page: Page):
        self._page, self._top = page, page.elements[0]
        self._elements = [
            element for element in page.elements[1:] if element.prose or element.links
        ]
        self._titled = self._holders_of("h1")
        self._demote_entries()
        self._wrappers = set(_iter_ancestors(self._evident_content()))
        self._hints = {}
        self._set_aside = set()
        in_content = set()
        for element in self._elements:
            if element.kind in CONTENT_TAGS or element.parent in in_content:
                in_content.add(element)
            self._hints[element] = self._hint(element, element in in_content)
            if self._hints[element] == _MARKED or element.parent in self._set_aside:
                self._set_aside.add(element)
        self._sections = Counter(
            (section.parent, section.tag)
            for section in filter(self._is_section, self._elements)
        )
        self._listings = self._find_listings()
        self.content = self._densest()

    def handed_down(
        self,
    ) -> tuple[dict[Element, frozenset[str]], dict[Element, list[str]]]:
        """Return the traits each element inherits from its ancestors, and the nearest words from their names.

        Wrappers around all or most of the main content carry no signal about the blocks inside and are excluded.
        """
        traits = {self._top: frozenset()}
        words = {self._top: []}
        for element in (self._top, *self._elements):
            if element is self.content:
                traits[element], words[element] = (
                    frozenset(["inside", f"content={element.kind in CONTENT_TAGS}"]),
                    [],
                )
            elif (
                element.parent
                and "inside" in traits[element.parent]
                and self._is_body(element)
            ):
                traits[element], words[element] = (
                    traits[element.parent],
                    words[element.parent],
                )
            elif element.parent:
                traits[element] = traits[element.parent].union(self._traits(element))
                prefix = "~" if self._hints[element] == _DOUBTFUL else "."
                name_words = [
                    prefix + word.lower()
                    for word in _NAME_WORD_PATTERN.findall(element.names)
                ]
                words[element] = (name_words + words[element.parent])[:_NEAREST_WORDS]
        return traits, words

    def _is_body(self, element: Element) -> bool:
        is_plain = (
            self._hints[element] == _PLAIN
            and element.kind != "article"
            and element not in self._listings
        )
        return (
            is_plain and element.blocks > 1 and 2 * element.prose > self.content.prose
        )

    def _traits(self, element: Element) -> Iterator[str]:
        hint = self._hints[element]
        if hint != _PLAIN:
            yield hint
        if element.kind in BLOCK_TAGS:
            yield f"in {element.kind}"
        if hint != _PLAIN or element.blocks > 1 or element.controls:
            yield f"{hint} {self._density(element)}"

    def _density(self, element: Element) -> str:
        if element.links > element.prose:
            return "links"
        if element in self._listings:
            return "listing"
        if (
            self._is_section(element)
            and self._sections[element.parent, element.tag] > 2
        ):
            return "chapter"
        if element.controls:
            return "controls"
        if element.block_tag in _HEADING_TAGS:
            return "heading"
        if self._is_section(element):
            return "section"
        return (
            "prose"
            if element.prose >= _SHORT_BLOCK_LENGTH * element.blocks
            else "short"
        )

    def _is_section(self, element: Element) -> bool:
        first_block = self._page.blocks[element.opening]
        return (
            element.blocks > 1
            and first_block.tag in _HEADING_TAGS
            and first_block.link_share < 0.5
        )

    def _find_listings(self) -> set[Element]:
        """Return elements made up mostly of three or more similar entries with links, such as comments or teasers."""
        groups = defaultdict(list)
        for element in self._elements:
            if (
                element.tag in _ENTRY_TAGS
                and element.blocks > 1
                and element.links
                and not self._is_section(element)
            ):
                groups[
                    element.parent, element.tag, element.names.partition(" ")[0]
                ].append(element.prose)
        return {
            parent
            for (parent, *_), sizes in groups.items()
            if len(sizes) > 2 and sum(sizes) > _MOST * parent.prose
        }

    def _hint(self, element: Element, in_content: bool) -> str:
        if element.kind in _BOILERPLATE_TAGS:
            return _MARKED
        if element in self._wrappers:
            return _PLAIN
        hint = _MARKED if element.tag == "form" else _PLAIN
        ignored_words = _WRAPPER_WORDS if 2 * element.prose > self._top.prose else ()
        for name in f"{element.names} {element.labels}".split():
            words = [
                word
                for word in map(str.lower, _NAME_WORD_PATTERN.findall(name))
                if word not in ignored_words
            ]
            unmatched_words = [
                word for word in words if not _BOILERPLATE_WORD_PATTERN.fullmatch(word)
            ]
            if len(unmatched_words) < len(words) and hint != _MARKED:
                hint = (
                    _MARKED if _LAYOUT_WORDS.issuperset(unmatched_words) else _DOUBTFUL
                )
        is_page_header = not in_content and (element.names or element.tag) in (
            "header",
            "site-header",
        )
        return (
            _MARKED
            if is_page_header and not self._leads_running_text(element)
            else hint
        )

    def _leads_running_text(self, header: Element) -> bool:
        end = header.opening + header.blocks
        following = self._page.blocks[end : end + 1]
        has_sibling_p = any(
            block.tag == "p" and block.elements[0].parent is header.parent
            for block in following
        )
        return has_sibling_p and not header.links

    def _holders_of(
        self, tag: str, excluded: set[Element] = frozenset()
    ) -> set[Element]:
        containers = {
            block.elements[0] for block in self._page.blocks if block.tag == tag
        } - excluded
        for element in reversed(self._elements):
            if element in containers:
                containers.add(element.parent)
        return containers

    def _demote_entries(self) -> None:
        """Articles without a headline that together fill the content, as in live coverage, are its sections."""
        entries_by_parent = defaultdict(list)
        for element in self._elements:
            if (
                element.kind == "article"
                and element.parent.kind in CONTENT_TAGS
                and element not in self._titled
            ):
                entries_by_parent[element.parent].append(element)
        for parent, entries in entries_by_parent.items():
            if (
                len(entries) > 1
                and sum(entry.prose for entry in entries) > _NEARLY_ALL * parent.prose
            ):
                for entry in entries:
                    entry.kind = "section"

    def _evident_content(self) -> Element | None:
        """Return the largest titled article, else the main element, else the innermost titled one with most prose."""
        dominant = [
            element for element in self._elements if 2 * element.prose > self._top.prose
        ]
        candidates = (
            [
                element
                for element in self._elements
                if element.kind == "article" and element in self._titled
            ]
            or [element for element in self._elements if element.kind == "main"]
            or [element for element in dominant if element in self._titled][-1:]
            or [
                element
                for element in dominant
                if element.prose == self._top.prose and self._is_section(element)
            ][-1:]
        )
        return max(candidates, key=lambda element: element.prose, default=None)

    def _densest(self) -> Element | None:
        """Return the highest-scoring container, expanded to include its headline or enclosing content element."""
        titled, scores = self._holders_of("h1", self._set_aside), {
            self._top: self._top.prose
        }
        scores |= {element: element.prose for element in self._elements}
        titled_parents = {element.parent for element in titled if element.blocks > 1}
        for element in reversed(scores):
            if (
                element in titled
                and element.blocks > 1
                and element not in titled_parents
            ):
                scores[element] *= _TITLE_BONUS
            if element.parent:
                is_excluded = (
                    self._hints[element] == _MARKED or element.parent in self._listings
                )
                weight = (
                    0
                    if is_excluded
                    else _SCORE_PROPAGATION_WEIGHTS.get(element.kind, 1)
                )
                scores[element.parent] += weight * scores[element] - element.prose
        candidates = [
            element for element in reversed(scores) if element not in self._set_aside
        ]
        best = max(candidates, key=lambda element: round(scores[element]))
        if scores[best] < 1:
            return None
        content_ancestors = (
            element for element in _iter_ancestors(best) if element.kind in CONTENT_TAGS
        )
        containers = (
            element
            for element in _iter_ancestors(best)
            if element.kind in CONTENT_TAGS or element in titled
        )
        sections = (
            element for element in _iter_ancestors(best) if self._is_section(element)
        )
        article = next(content_ancestors, None)
        if article and article.kind == "article":
            return article
        return next(containers, None) or next(sections, best)


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
