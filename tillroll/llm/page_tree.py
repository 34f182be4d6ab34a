"""Parse HTML into a tree of block elements and the text blocks they directly contain.

Pages are rarely well-formed. Optional end tags are inferred, unmatched end tags are ignored, and
any elements still open are closed at the end of the input. The parser is iterative, so there is
no limit on nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain paragraph text, and elements that contain other blocks.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header
    hgroup main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and elements whose content is not rendered as readable text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
# Open elements implicitly closed by each start tag. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}

# Tags and class, ID or role tokens that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination paywall popup promo recommended related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Matches comments, raw text elements, tags and declarations. Each also terminates at the end of
# the input, which avoids rescanning and keeps truncated markup out of the text.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)(?=[\s>])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integer strings with thousands of digits, and no code point is this long.
_LONG_REFERENCE = re.compile("&#[0-9]{100,}")
# Modifier classes that describe an element's features, state or topic rather than its purpose.
_QUALIFIER = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S+"
    r"|(?<!\S)\S+[-_](?:closed|disabled|enabled|open)(?!\S)"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TITLE_WORD = re.compile(r"[^\W\d_]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element. `names` holds the tokens from its class, ID and role attributes."""

    parent: int
    tag: str
    names: frozenset[str] = frozenset()


class Block(NamedTuple):
    """Text between two block boundaries, with the index of the node that directly contains it."""

    node: int
    text: str
    link_chars: int
    n_links: int


class _OpenElement(NamedTuple):
    """An open element, with its own or enclosing node index and the flags its text inherits."""

    tag: str
    node: int
    is_unseen: bool
    is_link: bool


def parse_page(html: str) -> tuple[list[Node], list[Block]]:
    """Return nodes and blocks in document order. Node 0 is the root; parents precede children."""
    builder = _TreeBuilder()
    position = int(html.startswith("\ufeff"))
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.close(markup["tag"].lower())
        elif markup["tag"]:
            builder.open(markup["tag"].lower(), markup["rest"])
    builder.add_text(html[position:])
    builder.end_block()
    builder.forget_title_anchors()
    return builder.nodes, builder.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes, self.blocks = [Node(-1, "body")], []
        self._open = [_OpenElement("body", 0, False, False)]
        # Open element counts, keyed by tag for blocks and by (tag, node) for inline elements.
        self._n_open = Counter()
        # Attributes of nodes that have an ID, keyed by node index.
        self._anchored: dict[int, dict[str, str]] = {}
        self._parts = []
        self._link_chars = 0
        self._n_links = 0
        self._after_break = False

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag in _NON_CONTENT_TAGS and raw_attributes.endswith("/")
        ):
            self._separate(tag)
        elif tag not in _DOCUMENT_TAGS:
            attributes = _ATTRIBUTE.findall(raw_attributes)
            self._enter(
                tag, {name.lower(): value.strip("\"'") for name, value in attributes}
            )

    def close(self, tag: str) -> None:
        top = self._open[-1]
        if tag in HEADING_TAGS and self.nodes[top.node].tag in HEADING_TAGS:
            tag = self.nodes[top.node].tag
        if not self._n_open[_end_tag_scope(tag, top.node)]:
            return
        while True:
            top = self._open[-1]
            if top.node != self._open[-2].node and not top.is_unseen:
                self.end_block()
            self._n_open[_end_tag_scope(top.tag, top.node)] -= 1
            if self._open.pop().tag == tag:
                return

    def add_text(self, escaped_text: str) -> None:
        top = self._open[-1]
        if escaped_text and not top.is_unseen:
            self._parts.append(
                text := unescape(_LONG_REFERENCE.sub("&#xFFFD", escaped_text))
            )
            self._after_break &= text.isspace()
            self._link_chars += len(" ".join(text.split())) if top.is_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1].node, text, self._link_chars, self._n_links)
            )
        self._parts, self._link_chars, self._n_links = [], 0, 0

    def forget_title_anchors(self) -> None:
        """Exclude a container's ID from its `names` if the ID is a slug of its multi-word heading.

        Such IDs do not describe the container's purpose. Boilerplate like "Leave a reply" follows
        the same pattern, so the container must be an article, or a child or sibling of a
        non-boilerplate section whose ID also matches its heading.
        """
        titles = {}
        for block in self.blocks:
            heading = self.nodes[block.node]
            if heading.tag in HEADING_TAGS and heading.parent in self._anchored:
                title = _TITLE_WORD.findall(block.text.lower())
                if title == _TITLE_WORD.findall(
                    self._anchored[heading.parent]["id"].lower()
                ):
                    titles[heading.parent] = title
        sections = {n for n in titles if not self.nodes[n].names & BOILERPLATE_WORDS}
        sections_and_parents = sections | {self.nodes[n].parent for n in sections}
        for n, title in titles.items():
            node = self.nodes[n]
            if len(title) > 1 and (
                node.tag == "article" or node.parent in sections_and_parents
            ):
                node.names = _extract_element_names(
                    node.tag, self._anchored[n] | {"id": ""}
                )

    def _separate(self, tag: str) -> None:
        """Treat one `<br>` as whitespace. Start a new block on consecutive `<br>`s or an `<hr>`."""
        if tag in ("br", "hr") and not self._open[-1].is_unseen:
            if tag == "hr" or self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
        if is_block:
            tags_to_close = HEADING_TAGS | {"p"} | _IMPLIED_END_TAGS.get(tag, set())
            while (current_tag := self.nodes[self._open[-1].node].tag) in tags_to_close:
                self.close(current_tag)
        elif tag == "a":
            self.close("a")
        names = _extract_element_names(tag, attributes)
        parent = self._open[-1]
        node = parent.node
        skip_text = (
            parent.is_unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        if is_block:
            self.end_block()
            node = len(self.nodes)
            self.nodes.append(Node(parent.node, _effective_tag(tag, attributes), names))
            if attributes.get("id"):
                self._anchored[node] = attributes
        elif names & BOILERPLATE_WORDS and not self._n_open["pre"]:
            skip_text = True
        is_link = tag == "a" and "href" in attributes
        self._n_links += is_link and not skip_text
        self._open.append(_OpenElement(tag, node, skip_text, is_link or parent.is_link))
        self._n_open[_end_tag_scope(tag, node)] += 1


def _end_tag_scope(tag: str, node: int) -> str | tuple[str, int]:
    """Return the key used to match an end tag. Inline tags are scoped to their enclosing block."""
    return (
        tag
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS or tag in _NON_CONTENT_TAGS
        else (tag, node)
    )


def _effective_tag(tag: str, attributes: dict[str, str]) -> str:
    """Treat a `div` or `section` with the role `main` or `article` as that element."""
    role = attributes.get("role")
    return role if role in ("article", "main") and tag in ("div", "section") else tag


def _extract_element_names(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract the class, ID and role tokens that describe an element's purpose.

    For headings, ignore multi-word IDs, which are anchors generated from the heading text, and the
    token "header", which refers to a section header rather than the site header.
    """
    element_id, *labels = (attributes.get(name, "") for name in ("id", "class", "role"))
    if tag not in HEADING_TAGS:
        return _tokenize_labels(*labels, element_id)
    return _tokenize_labels(
        *labels, element_id if len(_tokenize_labels(element_id)) == 1 else ""
    ) - {"header"}


def _tokenize_labels(*labels: str) -> frozenset[str]:
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_QUALIFIER.sub("", " ".join(labels))))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
