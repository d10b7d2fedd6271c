"""Infer a host's page template by wrapper induction and use it to extract each page's article.

A wrapper is a union-free regular expression over the token stream (Crescenzi et al., 2001). It is
initialized from the first page and generalized by aligning each subsequent page with it. Elements
found on only one side become optional, recurring sequences become repeated groups, and text that
differs becomes a slot. Labels are unique within each level, so matching never backtracks.

Slots aggregate statistics across pages to identify template boilerplate, link-only blocks, and
the location of most of the page-specific content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

from clickmill.llm.markup import HEADING_TAGS, PROSE_TAGS, TEXT_TAG, Node

# Minimum number of distinct pages that must share a text for it to count as template text.
MIN_TEMPLATE_PAGES = 3

# Text share above which a subtree is the article, and link density above which a slot is a menu.
DOMINANT_SHARE = 2 / 3

# Repeated multi-field records are usually comments or teasers, so their text is down-weighted.
RECORD_WEIGHT = 0.1


@dataclass(slots=True)
class Pattern:
    """An expression node that occurs `times` times in a row, or any number of times if None.

    Adjacent siblings with the same `group` repeat together.
    """

    label: str
    times: int | None = 1
    is_optional: bool = False
    group: object | None = None
    children: list[Pattern] = field(default_factory=list)
    places: dict[str, int] = field(default_factory=dict)
    is_new: bool = True

    @property
    def repeats(self) -> bool:
        return self.times is None or self.group is not None

    def align(self, element: Node) -> None:
        """Generalize this pattern just enough to match `element` as well."""
        cursor = 0
        for label, run in groupby(element.children, lambda node: node.label):
            nodes = list(run)
            if label not in self.places:
                self._insert(
                    cursor, Pattern(label, len(nodes), is_optional=not self.is_new)
                )
            index = self.places[label]
            if index < cursor:
                self._repeat(index, cursor)
            self._skip(cursor, index)
            child, cursor = self.children[index], index + 1
            if child.times != len(nodes) or (
                len(nodes) > 1 and nodes[0].tag in ("p", "li")
            ):
                child.times = None
            for node in nodes:
                child.align(node)
        self._skip(cursor, len(self.children))
        self.is_new = False

    def __str__(self) -> str:
        inner = ""
        for group, members in groupby(self.children, lambda child: child.group):
            joined = "".join(map(str, members))
            inner += joined if group is None else f"({joined})+"
        atom = TEXT_TAG if self.label == TEXT_TAG else f"<{self.label}>{inner}</>"
        if self.times is None:
            return f"({atom}){'*' if self.is_optional else '+'}"
        quantified = atom if self.times == 1 else f"({atom}){{{self.times}}}"
        return f"({quantified})?" if self.is_optional else quantified

    def _insert(self, index: int, child: Pattern) -> None:
        if 0 < index < len(self.children):
            prev_group = self.children[index - 1].group
            next_group = self.children[index].group
            if prev_group is next_group is not None:
                child.group, child.is_optional = prev_group, True
        self.children.insert(index, child)
        for new_index, pattern in enumerate(self.children[index:], index):
            self.places[pattern.label] = new_index

    def _skip(self, start: int, stop: int) -> None:
        for child in self.children[start:stop]:
            child.is_optional = True

    def _repeat(self, start: int, cursor: int) -> None:
        """Merge `children[start:cursor]` into one repeated group when an earlier label recurs."""
        overlapping_groups = {child.group for child in self.children[start:cursor]} - {
            None
        }
        group = object()
        for index, child in enumerate(self.children):
            in_range = start <= index < cursor
            if in_range or child.group in overlapping_groups:
                child.is_optional |= not in_range or bool(
                    overlapping_groups - {child.group}
                )
                child.group = group


@dataclass(slots=True)
class Slot:
    """Text statistics across pages for one position in the wrapper and its descendants."""

    pattern: Pattern
    below: dict[tuple[str, int], Slot] = field(default_factory=dict)
    pages: int = 0
    last_page: int = -1
    first_text: str = ""
    varies: bool = False
    chars: int = 0
    link_chars: int = 0
    own_chars: float = 0

    @property
    def is_template(self) -> bool:
        return not self.varies and self.pages >= MIN_TEMPLATE_PAGES

    @property
    def is_menu(self) -> bool:
        return self.link_chars > DOMINANT_SHARE * self.chars

    @property
    def is_record(self) -> bool:
        is_section = any(label in HEADING_TAGS for label, _ in self.below)
        return self.pattern.repeats and len(self.below) > 1 and not is_section

    @property
    def weight(self) -> float:
        """Average number of characters per page, excluding template and link text."""
        return self.own_chars / self.pages

    def match(self, element: Node) -> Iterator[tuple[Node, Slot]]:
        """Yield each non-boilerplate child with its slot. Repeated elements share a slot."""
        for label, run in groupby(element.children, lambda node: node.label):
            pattern = self.pattern.children[self.pattern.places[label]]
            for index, node in enumerate(run):
                key = (label, 0 if pattern.repeats else index)
                if not node.is_furniture:
                    yield node, self.below.get(key) or self.below.setdefault(
                        key, Slot(pattern)
                    )

    def fill(self, node: Node, page_index: int) -> None:
        if not self.pages:
            self.first_text = node.text
        self.varies |= node.text != self.first_text
        self.pages += page_index != self.last_page
        self.last_page = page_index
        self.chars += len(node.text)
        self.link_chars += node.link_chars
        for child, slot in self.match(node):
            slot.fill(child, page_index)

    def weigh(self) -> None:
        self.own_chars = 0 if self.is_template else max(self.chars - self.link_chars, 0)
        for slot in self.below.values():
            slot.weigh()
            self.own_chars += slot.own_chars * (RECORD_WEIGHT if slot.is_record else 1)


class Wrapper:
    """A template induced from a set of pages and used to extract their articles."""

    def __init__(self, pages: Iterable[Node]) -> None:
        self.root = Slot(Pattern("html"))
        pages_by_content: dict[tuple[str, ...], list[Node]] = {}
        for page in pages:
            self.root.pattern.align(page)
            pages_by_content.setdefault(tuple(_iter_content_texts(page)), []).append(
                page
            )
        # Count duplicate pages once, or their article would be mistaken for template text.
        for page_index, duplicates in enumerate(pages_by_content.values()):
            for page in duplicates:
                self.root.fill(page, page_index)
        self.root.weigh()

    def __str__(self) -> str:
        return str(self.root.pattern)

    def main_text(self, page: Node) -> str:
        """Return the article of one of the input pages, with blocks separated by blank lines."""
        blocks = list(_extract_article(page, self.root, in_landmark=False))
        content = [text for text, is_template in blocks if not is_template]
        # If most of an article is identical across pages, treat them as versions of that article.
        is_mostly_content = 2 * sum(map(len, content)) >= sum(
            len(text) for text, _ in blocks
        )
        has_landmark = bool(page.holds - {"h1"})
        return "\n\n".join(
            content if is_mostly_content or not has_landmark else (t for t, _ in blocks)
        )


def _iter_content_texts(node: Node) -> Iterator[str]:
    if node.text:
        yield node.text
    for child in node.children:
        if not child.is_furniture:
            yield from _iter_content_texts(child)


def _extract_article(
    node: Node, slot: Slot, in_landmark: bool
) -> Iterator[tuple[str, bool]]:
    """Yield blocks from a landmark, or else from the subtree with the most page-specific text."""
    in_landmark |= node.tag in ("main", "article")
    matches = list(slot.match(node))
    if not matches or node.tag == "article" or node.tag in PROSE_TAGS:
        yield from _iter_text_blocks(node, slot, in_landmark)
        return
    landmarks = [pair for pair in matches if pair[0].holds - {"h1"}]
    candidates = landmarks or matches
    best_node, best_slot = max(candidates, key=lambda pair: pair[1].weight)
    is_dominant = best_slot.weight > DOMINANT_SHARE * sum(
        child_slot.weight for _, child_slot in candidates
    )
    is_container = (
        best_node.tag not in PROSE_TAGS | {TEXT_TAG} and not best_slot.pattern.repeats
    )
    if not landmarks and not (is_dominant and is_container):
        yield from _iter_text_blocks(node, slot, in_landmark)
        return
    for child, child_slot in matches:
        is_prose_or_title = child.tag in PROSE_TAGS or "h1" in child.holds
        if child is best_node or (not is_dominant and child.holds - {"h1"}):
            yield from _extract_article(child, child_slot, in_landmark)
        elif (
            is_prose_or_title
            and child.holds <= {"h1"}
            and (in_landmark or not landmarks)
        ):
            yield from _iter_text_blocks(child, child_slot, in_landmark)


def _iter_text_blocks(
    node: Node, slot: Slot, in_landmark: bool
) -> Iterator[tuple[str, bool]]:
    """Yield `(text, is_template)` for each non-menu text block under `node`.

    Inside a landmark, headings and prose with a bare tag label count as article content, no matter
    how often they recur.
    """
    is_container = node.tag not in HEADING_TAGS and (
        "." in node.label or node.tag in ("div", "section")
    )
    for child, child_slot in slot.match(node):
        if child.tag != TEXT_TAG:
            yield from _iter_text_blocks(child, child_slot, in_landmark)
        elif (
            not child_slot.is_menu
            or node.tag in HEADING_TAGS
            or (in_landmark and node.tag == "p")
        ):
            yield child.text, child_slot.is_template and (
                is_container or not in_landmark
            )
