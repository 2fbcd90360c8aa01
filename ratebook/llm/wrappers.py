"""Wrapper induction: infer the layout shared by a site's pages and identify the slots that hold content.

Each page is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched nodes are inserted into it
(Zhai and Liu, WWW 2005). Text that appears in the same slot on most pages is treated as template. Varying text is
treated as content, and the branch that contains most of it is extracted as the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from ratebook.llm.html_tree import HEADING_TAGS, TEXT_TAG, Node
from ratebook.llm.page_furniture import is_article, is_main, remove_boilerplate

_PROSE = "#prose"
_PROSE_TAGS = HEADING_TAGS | {TEXT_TAG, "p", "blockquote", "pre"}
_LIST_TAGS = frozenset(("ul", "ol", "dl", "figure"))
# Above these limits, similar siblings collapse into one repeating slot and a wide element's children are grouped by tag.
_MAX_SIMILAR_SIBLINGS = 8
_MAX_CHILDREN = 64
# An article element with no headline and less than this share of the varying text is a teaser for another page.
_TEASER_SHARE = 0.2
# Up to this many pages with the same headline are more likely versions of one article than a site without headlines.
_SMALL_SAMPLE_PAGES = 5
_DIGITS = re.compile(r"[0-9]+")


@dataclass(frozen=True)
class WrapperRules:
    """Thresholds for classifying template text, article branches and menus.

    Text is constant if it appears on at least ``constant_share`` of its slot's pages and on at least ``min_pages``.
    A branch holds the article if it has more than ``article_share`` of the varying text. A slot is a menu if more
    than ``menu_share`` of its text is link text.
    """

    constant_share: float = 0.8
    min_pages: int = 2
    article_share: float = 0.6
    menu_share: float = 0.6


@dataclass(slots=True, eq=False)
class Slot:
    """A wrapper node with text statistics across pages. Duplicate pages count toward ``visits`` but not ``pages``."""

    label: str
    children: list[Slot] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    visits: int = 0
    varying_chars: int = 0
    link_chars: int = 0


@dataclass(slots=True, eq=False)
class PageNode:
    """The part of a page that aligns with one slot: a single element, or a run of paragraphs or records."""

    label: str
    nodes: list[Node]
    children: list[PageNode]
    blocks: list[Node]
    slot: Slot | None = None

    def walk(self) -> Iterator[PageNode]:
        yield self
        for child in self.children:
            yield from child.walk()


def extract_main_texts(
    bodies: Sequence[Node], rules: WrapperRules = WrapperRules()
) -> list[str]:
    """Extract the article text from each page of a single site, joining blocks with blank lines."""
    for body in bodies:
        remove_boilerplate(body)
    pages = [_build_page_tree("body", [body]) for body in bodies]
    wrapper = Slot("body")
    for page in pages:
        _merge_into_wrapper(page, wrapper, simple_tree_matching(page, wrapper)[1])

    for part in (part for page in _deduplicate_pages(pages) for part in page.walk()):
        part.slot.pages += 1
        part.slot.texts.update({block.text for block in part.blocks})
    varying_by_page = [_find_varying_blocks(page, rules) for page in pages]
    for page, blocks in zip(pages, varying_by_page):
        _accumulate_char_counts(page, blocks)
    return [
        "\n\n".join(_extract_article(page, blocks, rules))
        for page, blocks in zip(pages, varying_by_page)
    ]


def simple_tree_matching(
    part: PageNode, slot: Slot
) -> tuple[int, dict[PageNode, Slot]]:
    """Return the size and node pairs of the maximum tree matching that preserves labels, parents and sibling order."""
    if part.label != slot.label:
        return 0, {}
    child_matches = [
        [simple_tree_matching(child, child_slot) for child_slot in slot.children]
        for child in part.children
    ]
    scores = [[0] * (len(slot.children) + 1) for _ in range(len(part.children) + 1)]
    for i in reversed(range(len(part.children))):
        for j in reversed(range(len(slot.children))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + child_matches[i][j][0],
            )

    pairs, i, j = {part: slot}, 0, 0
    while scores[i][j]:
        size, child_pairs = child_matches[i][j]
        if size and scores[i][j] == scores[i + 1][j + 1] + size:
            pairs |= child_pairs
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i][j + 1]:
            j += 1
        else:
            i += 1
    return scores[0][0] + 1, pairs


def _build_page_tree(label: str, nodes: list[Node]) -> PageNode:
    if label == _PROSE or len(nodes) > 1 or nodes[0].tag in _LIST_TAGS:
        return PageNode(
            label, nodes, [], [block for node in nodes for block in node.blocks()]
        )
    runs = []
    for child_label, run in groupby(nodes[0].children, _get_node_label):
        siblings = list(run)
        is_repeating = child_label == _PROSE or len(siblings) > _MAX_SIMILAR_SIBLINGS
        runs += (
            [(child_label, siblings)]
            if is_repeating
            else [(child_label, [node]) for node in siblings]
        )
    if len(runs) > _MAX_CHILDREN:
        by_tag = defaultdict(list)
        for child_label, siblings in runs:
            by_tag[child_label.partition(" ")[0]] += siblings
        runs = by_tag.items()
    return PageNode(label, nodes, [_build_page_tree(*run) for run in runs], [])


def _get_node_label(node: Node) -> str:
    """Return the node's alignment label. Digits are stripped because names like ``post-17`` vary between pages."""
    if node.tag in _PROSE_TAGS:
        return _PROSE
    names = node.attributes.get("class", "").split() or [node.attributes.get("id", "")]
    return f"{node.tag} {_DIGITS.sub('', names[0])}"


def _merge_into_wrapper(
    part: PageNode, slot: Slot, pairs: dict[PageNode, Slot]
) -> None:
    """Assign each page node to a slot. An unmatched node gets a new slot after its left sibling's."""
    part.slot, position = slot, 0
    for child in part.children:
        if child in pairs:
            position = slot.children.index(pairs[child], position)
        else:
            slot.children.insert(position, Slot(child.label))
        _merge_into_wrapper(child, slot.children[position], pairs)
        position += 1


def _deduplicate_pages(pages: Sequence[PageNode]) -> list[PageNode]:
    """Deduplicate pages by text so that a republished article is not mistaken for template."""
    return list(
        {
            tuple(block.text for block in page.nodes[0].blocks()): page
            for page in pages
        }.values()
    )


def _find_varying_blocks(
    root: PageNode, rules: WrapperRules, among: int = 0
) -> set[Node]:
    """Return the blocks of every page node that contains varying text.

    A run of paragraphs is included in full if any of it varies, because articles can also share passages.
    Text frequency is relative to the slot's page count or ``among``, whichever is larger.
    """

    def is_constant(block: Node, slot: Slot) -> bool:
        return slot.texts[block.text] >= max(
            rules.min_pages, rules.constant_share * max(slot.pages, among)
        )

    varying_parts = (
        part
        for part in root.walk()
        if not all(is_constant(block, part.slot) for block in part.blocks)
    )
    return {block for part in varying_parts for block in part.blocks}


def _accumulate_char_counts(
    part: PageNode, varying_blocks: set[Node]
) -> tuple[int, int]:
    """Add the total and link character counts of each subtree's varying text to its slot."""
    counts = [
        (len(block.text), block.link_chars)
        for block in part.blocks
        if block in varying_blocks
    ]
    counts += [
        _accumulate_char_counts(child, varying_blocks) for child in part.children
    ]
    chars, link_chars = map(sum, zip((0, 0), *counts))
    part.slot.visits += 1
    part.slot.varying_chars += chars
    part.slot.link_chars += link_chars
    return chars, link_chars


def _extract_article(
    page: PageNode, varying_blocks: set[Node], rules: WrapperRules
) -> list[str]:
    declared = _find_declared_article(page)
    branch = (
        declared
        if is_article(declared.nodes[0])
        else _find_content_branch(declared, varying_blocks, rules)
    )
    blocks = set(_iter_non_menu_blocks(branch, rules))
    if not is_article(branch.nodes[0]):
        link_heavy_blocks = {
            block
            for block in blocks
            if block.link_chars > rules.menu_share * len(block.text)
        }
        blocks -= link_heavy_blocks - _find_headlines(branch)
    content = blocks & _find_varying_blocks(branch, rules, among=branch.slot.pages)
    if _are_article_versions(branch, content):
        content = blocks
    return [
        block.text
        for node in branch.nodes
        for block in node.blocks()
        if block in content
    ]


def _find_declared_article(page: PageNode) -> PageNode:
    """Return the top-scoring article in the top-scoring main element, or that element if the article is a teaser."""
    main = max(
        (part for part in page.walk() if is_main(part.nodes[0])),
        key=_content_score,
        default=page,
    )
    article = max(
        (part for part in main.walk() if is_article(part.nodes[0])),
        key=_content_score,
        default=main,
    )
    return (
        article
        if _find_headlines(article)
        or _content_score(article) >= _TEASER_SHARE * _content_score(main)
        else main
    )


def _find_content_branch(
    part: PageNode, varying_blocks: set[Node], rules: WrapperRules
) -> PageNode:
    """Descend while one child holds most of the varying text, stopping if that would exclude the headline."""
    while containers := [child for child in part.children if child.children]:
        best_child = max(containers, key=_content_score)
        loses_headline = _find_headlines(part) & varying_blocks and not _find_headlines(
            best_child
        )
        if loses_headline or _content_score(best_child) <= rules.article_share * sum(
            map(_content_score, part.children)
        ):
            break
        part = best_child
    return part


def _iter_non_menu_blocks(part: PageNode, rules: WrapperRules) -> Iterator[Node]:
    yield from part.blocks
    for child in part.children:
        if (
            child.label == _PROSE
            or child.slot.link_chars <= rules.menu_share * child.slot.varying_chars
        ):
            yield from _iter_non_menu_blocks(child, rules)


def _are_article_versions(branch: PageNode, content: set[Node]) -> bool:
    """Return whether the shared text in this branch is a republished article rather than template."""
    headlines = _find_headlines(branch)
    return not content or (
        branch.slot.pages <= _SMALL_SAMPLE_PAGES
        and bool(headlines)
        and not headlines & content
    )


def _find_headlines(part: PageNode) -> set[Node]:
    return {
        block
        for node in part.nodes
        for inner in node.walk()
        if inner.tag == "h1"
        for block in inner.blocks()
    }


def _content_score(part: PageNode) -> float:
    """Return the average number of varying, non-link characters per page in this node's slot."""
    return (part.slot.varying_chars - part.slot.link_chars) / part.slot.visits
