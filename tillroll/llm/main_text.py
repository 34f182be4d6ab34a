"""Extract the main text of web pages by scoring each page's DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
a weight that decays at each level. A container's score is then discounted by its link density.
The highest-scoring container is selected, along with siblings that appear to be related content.

Pages are processed independently, so extraction is a single pass with no shuffle and is unaffected
by host skew, even if one host accounts for a third of all pages.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillroll.functions.columns import column_named
from tillroll.llm.batches import map_texts
from tillroll.llm.page_tree import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Node,
    parse_page,
)

# Tags and class, ID or role tokens that identify an article or the content area containing it.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Latin, Arabic, ideographic and full-width commas.
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。！？")


@dataclass(frozen=True)
class ScoringSettings:
    """Weights and thresholds for content scoring.

    A paragraph scores one point per comma, one for reaching `paragraph_chars`, and one per
    `chars_per_point` characters, capped at `length_points`. The score propagates to its ancestors,
    weighted by `ancestor_shares` (nearest first). Nodes marked as content get a `marked_points`
    bonus. Siblings qualify at `sibling_share` of the best container's score. A container with
    multiple links and a link density above `menu_link_density` is classified as a menu.
    """

    paragraph_chars: int = 25
    chars_per_point: int = 100
    length_points: int = 3
    ancestor_shares: tuple[float, ...] = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
    marked_points: float = 25
    sibling_share: float = 0.2
    menu_link_density: float = 0.5

    def points(self, text: str) -> float:
        """Return the score of a single paragraph."""
        length_score = min(len(text) / self.chars_per_point, self.length_points)
        return (
            min(len(text) / self.paragraph_chars, 1)
            + length_score
            + sum(map(text.count, _COMMAS))
        )


def main_text(html: Column, scoring: ScoringSettings = ScoringSettings()) -> Column:
    """Return the article text in document order, one block per line, with HTML entities decoded.

    Whitespace within a block, including a single line break, collapses to one space. Menus,
    headers, footers, sidebars, notices, ads, forms, user comments and hidden content are removed.
    Null, empty or boilerplate-only pages return ''. There is no limit on page length or nesting
    depth. Ties between containers are broken by document order.
    """
    return map_texts(html, partial(_extract_main_text_batch, scoring), "string")


def extract_main_text(
    pages: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Replace the HTML column with its extracted `main_text`.

    Preserves all rows, including duplicates, and all other columns, except that an existing
    `text_column` is overwritten. Empty input returns an empty DataFrame.
    """
    other_columns = map(column_named, pages.drop(html_column, text_column).columns)
    return pages.select(
        *other_columns, main_text(column_named(html_column), scoring).alias(text_column)
    )


def _extract_main_text_batch(scoring: ScoringSettings, pages: pa.Array) -> pa.Array:
    articles = (
        select_article_blocks(*parse_page(page.as_py()), scoring) for page in pages
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in articles], pa.string()
    )


def select_article_blocks(
    nodes: list[Node], blocks: list[Block], scoring: ScoringSettings
) -> list[Block]:
    """Return the blocks of a parsed page that belong to its article."""
    blocks = _remove_boilerplate(nodes, blocks)
    char_counts = _subtree_sums(
        nodes, ((block.node, len(block.text)) for block in blocks)
    )
    link_chars = _subtree_sums(
        nodes, ((block.node, block.link_chars) for block in blocks)
    )
    n_links = _subtree_sums(nodes, ((block.node, block.n_links) for block in blocks))
    link_density = [
        linked / max(total, 1) for linked, total in zip(link_chars, char_counts)
    ]
    raw_scores = _propagate_scores(nodes, blocks, scoring)
    scores = [
        raw_score * (1 - density)
        for raw_score, density in zip(raw_scores, link_density)
    ]

    def score_candidate(n: int) -> float:
        has_content_marker = nodes[n].tag in _CONTENT_WORDS or bool(
            nodes[n].names & _CONTENT_WORDS
        )
        return scores[n] + has_content_marker * scoring.marked_points * (
            1 - link_density[n]
        )

    best = max(
        (n for n in range(len(nodes)) if scores[n] > 0),
        key=score_candidate,
        default=None,
    )
    if best is None:
        return []
    container = _expand_container(nodes, best, char_counts)
    # A wrapper inherits the score of a child that contains all its text, if that score is higher.
    for n in range(len(nodes) - 1, 0, -1):
        if char_counts[nodes[n].parent] == char_counts[n]:
            scores[nodes[n].parent] = max(scores[nodes[n].parent], scores[n])
    min_score = scoring.sibling_share * score_candidate(best)
    content_roots = {
        container,
        *_select_related_siblings(nodes, blocks, container, scores, min_score),
    }
    menus = {
        n
        for n, node in enumerate(nodes)
        if n_links[n] > 1
        and link_density[n] > scoring.menu_link_density
        and node.tag not in PARAGRAPH_TAGS
    }
    in_content = _subtree_mask(nodes, content_roots)
    in_menu = _subtree_mask(nodes, menus - set(_self_and_ancestors(nodes, best)))
    return [
        block for block in blocks if in_content[block.node] and not in_menu[block.node]
    ]


def _remove_boilerplate(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements, unless the element wraps the article.

    Some sites wrap the whole page in a form, or in a `div` named after its sidebar. Headings in an
    article's own header are also kept, because that header contains the headline.
    """
    non_link_chars = _subtree_sums(
        nodes, ((b.node, len(b.text) - b.link_chars) for b in blocks)
    )
    n_main, n_h1 = (
        _subtree_sums(
            nodes, ((n, 1) for n, node in enumerate(nodes) if node.tag == tag)
        )
        for tag in ("main", "h1")
    )
    boilerplate = {
        n
        for n, node in enumerate(nodes)
        if (node.tag in BOILERPLATE_TAGS or node.names & BOILERPLATE_WORDS)
        and not (
            n_main[n]
            or (
                n_h1[n]
                and 2 * non_link_chars[n] > non_link_chars[0]
                and not _is_header(node)
            )
        )
    }
    in_article = _subtree_mask(
        nodes, {n for n, node in enumerate(nodes) if _has_article_header(node)}
    )
    article_headers = {n for n in boilerplate if in_article[n] and _is_header(nodes[n])}
    in_boilerplate = _subtree_mask(nodes, boilerplate - article_headers)
    in_header = _subtree_mask(nodes, article_headers)
    return [
        block
        for block in blocks
        if not in_boilerplate[block.node]
        and (nodes[block.node].tag in HEADING_TAGS or not in_header[block.node])
    ]


def _propagate_scores(
    nodes: list[Node], blocks: list[Block], scoring: ScoringSettings
) -> list[float]:
    """Propagate paragraph scores to ancestors, treating a container's own text as a paragraph."""
    scores = [0.0] * len(nodes)
    for block in blocks:
        node = nodes[block.node]
        container = node.parent if node.tag in PARAGRAPH_TAGS else block.node
        block_score = scoring.points(block.text)
        for weight, ancestor in zip(
            scoring.ancestor_shares, _self_and_ancestors(nodes, container)
        ):
            scores[ancestor] += weight * block_score
    return scores


def _expand_container(nodes: list[Node], best: int, char_counts: list[int]) -> int:
    """Return the nearest `article` at or above `best`, falling back to its outermost wrapper."""
    ancestors = list(_self_and_ancestors(nodes, best))
    wrapper = min(n for n in ancestors if char_counts[n] == char_counts[best])
    return next((n for n in ancestors if nodes[n].tag == "article"), wrapper)


def _select_related_siblings(
    nodes: list[Node],
    blocks: list[Block],
    container: int,
    scores: list[float],
    min_score: float,
) -> set[int]:
    """Select siblings by score, matching labels or sentence-like text, plus preceding headings."""
    container_node = nodes[container]
    siblings = {
        n for n, node in enumerate(nodes) if node.parent == container_node.parent
    }
    related = {
        n
        for n in siblings
        if scores[n] >= min_score
        or (scores[n] and container_node.names and nodes[n] == container_node)
    }
    related.update(
        block.node
        for block in blocks
        if block.node in siblings
        and nodes[block.node].tag in ("p", "pre", "blockquote")
        and block.text.endswith(_SENTENCE_ENDS)
        and 4 * block.link_chars < len(block.text)
    )
    last_index = max([container, *related])
    headings = (
        n for n in siblings if nodes[n].tag in HEADING_TAGS or _is_header(nodes[n])
    )
    return related | {n for n in headings if n < last_index}


def _has_article_header(node: Node) -> bool:
    """Return whether a header inside this node belongs to an article rather than the site."""
    return node.tag in ("article", "main") or bool(node.names & _ARTICLE_WORDS)


def _is_header(node: Node) -> bool:
    return node.tag == "header" or "header" in node.names


def _self_and_ancestors(nodes: list[Node], n: int) -> Iterable[int]:
    """Yield the indices of a node and its ancestors, nearest first."""
    while n >= 0:
        yield n
        n = nodes[n].parent


def _subtree_sums(
    nodes: list[Node], node_values: Iterable[tuple[int, int]]
) -> list[int]:
    sums = [0] * len(nodes)
    for n, value in node_values:
        sums[n] += value
    for n in range(len(nodes) - 1, 0, -1):
        sums[nodes[n].parent] += sums[n]
    return sums


def _subtree_mask(nodes: list[Node], roots: set[int]) -> list[bool]:
    """Return a boolean mask selecting `roots` and their descendants."""
    mask = [0 in roots]
    for n in range(1, len(nodes)):
        mask.append(n in roots or mask[nodes[n].parent])
    return mask
