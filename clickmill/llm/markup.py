"""Parse possibly malformed HTML into a balanced stream of block elements and text nodes.

Inline markup is flattened to text. Scripts, styles, comments and hidden elements are dropped,
and missing end tags are inferred, so pages that share a template produce comparable streams.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

TEXT_TAG = "#text"

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol dl figure address".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """article aside caption center dd details dialog div dt fieldset figcaption footer form header
    hgroup hr li main menu nav section summary table tbody td tfoot th thead tr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
FORM_CONTROL_TAGS = frozenset("button label select".split())
OPTIONAL_TAGS = frozenset("html head body".split())

# Maps a start tag to (open tags it implicitly closes, ancestor tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tag names, roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer form header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

# Blocks nested beyond this depth still end the current text node but add no tree level.
MAX_DEPTH = 100

TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? |
    <(?P<end>/?) (?P<name>[a-zA-Z][^\s/>]*) (?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+) >?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references that are outside the Unicode range or may exceed the digit limit of `int`.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*+[0-9]{8,};?|&#0{64,}[0-9]*;?")


@dataclass(slots=True)
class Node:
    """A block element with its children, or a text node. `label` is the alignment key."""

    tag: str
    label: str
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list[Node] = field(default_factory=list)
    chars: int = 0
    holds: frozenset[str] = frozenset()


class _OpenElement(NamedTuple):
    """A parser stack entry: an open element and the block nodes that enclose its content."""

    tag: str
    blocks: tuple[Node, ...]
    is_hidden: bool
    is_link: bool


def read_page(source: str | None) -> Node:
    """Parse an HTML page into a tree.

    Each node records its text length in `chars` and the landmark or `h1` tags in its subtree
    in `holds`.
    """
    parser = _PageParser()
    source = source or ""
    position = 0
    while match := TAG_PATTERN.search(source, position):
        parser.add_text(source[position : match.start()])
        position = match.end()
        tag = (match["name"] or "").lower()
        if not tag or tag in OPTIONAL_TAGS:
            continue
        if match["end"]:
            parser.end(tag)
        elif tag not in SKIPPED_TAGS:
            parser.start(tag, match["rest"])
        elif not match["rest"].endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(
                source, position
            )
            position = end_tag.start()
    parser.add_text(source[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.root = Node("html", "html")
        self.stack = [_OpenElement("html", (self.root,), False, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.page_chars = 0

    def add_text(self, raw: str) -> None:
        if raw and not self.stack[-1].is_hidden:
            text = (
                html.unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(text)
            self.link_chars += len(text.strip()) * self.stack[-1].is_link

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
            self._end_text()
        if tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS:
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).split()
        hints = {
            tag,
            *(word.lower() for name in names for word in WORD_PATTERN.findall(name)),
        } & BOILERPLATE_KEYWORDS
        if self.open_tags["article"] or tag in HEADING_TAGS:
            hints.discard("header")

        _, blocks, is_hidden, is_link = self.stack[-1]
        is_hidden |= "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        if tag in BLOCK_TAGS and len(blocks) < MAX_DEPTH:
            label = ".".join([tag, *(WORD_PATTERN.findall(names[0]) if names else ())])
            node = Node(
                "main" if attrs.get("role") == "main" else tag, label, bool(hints)
            )
            blocks[-1].children.append(node)
            blocks += (node,)
        else:
            is_hidden |= bool(hints) or tag in FORM_CONTROL_TAGS
        self.stack.append(
            _OpenElement(tag, blocks, is_hidden, is_link or "href" in attrs)
        )
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open `tag`. An inline end tag never closes a block."""
        if tag in BLOCK_TAGS:
            self._end_text()
        while self.open_tags[tag] and (
            tag in BLOCK_TAGS or self.stack[-1].tag not in BLOCK_TAGS
        ):
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def finish(self) -> Node:
        self._end_text()
        self._summarize(self.root)
        return self.root

    def _end_implied(self, tag: str) -> None:
        parent_tag = self.stack[-1].blocks[-1].tag
        if parent_tag == "p" or (parent_tag in HEADING_TAGS and tag in PROSE_TAGS):
            self.end(parent_tag)
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            ancestors = (block.tag for block in reversed(self.stack[-1].blocks))
            nearest = next(
                (
                    name
                    for name in ancestors
                    if name in tags_to_close or name in scope_tags
                ),
                None,
            )
            if nearest in tags_to_close:
                self.end(nearest)

    def _end_text(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            node = Node(
                TEXT_TAG,
                TEXT_TAG,
                text=text,
                link_chars=self.link_chars,
                chars=len(text),
            )
            self.stack[-1].blocks[-1].children.append(node)
            self.page_chars += len(text)
        self.pieces, self.link_chars = [], 0

    def _summarize(self, node: Node) -> None:
        # Distinguish unnamed containers by the tag of their first child.
        if node.label in ("div", "section", "td") and node.children:
            node.label += f":{node.children[0].tag}"
        node.holds = frozenset({node.tag} & {"main", "article", "h1"})
        for child in node.children:
            if child.tag != TEXT_TAG:
                self._summarize(child)
            node.chars += child.chars
            if not child.is_furniture:
                node.holds |= child.holds
        # Content wrappers are not boilerplate: a page-wide form, a class such as `with-sidebar` or
        # an unclosed menu. Detecting the last needs a landmark, since a page header may have an h1.
        is_dominant = "h1" in node.holds and 2 * node.chars > self.page_chars
        may_be_wrapper = (
            "article" in node.holds
            or node.tag == "form"
            or node.tag not in BOILERPLATE_KEYWORDS
        )
        if "main" in node.holds or (is_dominant and may_be_wrapper):
            node.is_furniture = False
