"""Remove HTML boilerplate identified by tags, ARIA roles, class names and ids.

Ads, comments and many menus vary between pages, so cross-page comparison cannot distinguish them from content.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from ratebook.llm.html_tree import HEADING_TAGS, Node

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class names to ignore: those describing a state or topic rather than the element type, and the article's own header.
_MODIFIER_RE = re.compile(
    r"(?i)(^|[-_])(has|is|no|with|without)[-_]|^(category|tag)-|^(article|entry|post)[-_]+header$"
)
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Boilerplate that can contain its own articles or headlines, and must not be mistaken for a content wrapper.
_NON_WRAPPER_MARKERS = frozenset(
    "aside banner comment comments complementary disqus footer header masthead nav recommended related replies".split()
)
# Without a stronger signal, a form counts as a content wrapper if it holds at least this fraction of the page's text.
_FORM_WRAPPER_THRESHOLD = 0.9


def is_article(node: Node) -> bool:
    return "article" in (node.tag, node.attributes.get("role"))


def is_main(node: Node) -> bool:
    return "main" in (node.tag, node.attributes.get("role"))


def remove_boilerplate(body: Node) -> None:
    """Remove boilerplate elements in place, along with any elements left without text."""
    _prune(body, _find_content_wrappers(body), in_article=False)


def _find_content_wrappers(body: Node) -> set[Node]:
    """Return the elements enclosing the main content.

    These are preserved even if they are forms or are named after a sidebar they contain.
    """
    paths = _find_paths(
        body,
        lambda node: is_main(node) or is_article(node) or node.tag in ("h1", "form"),
    )
    candidates = [
        path
        for path in paths
        if not any(
            _get_boilerplate_markers(node) & _NON_WRAPPER_MARKERS for node in path
        )
    ]
    best_path = max(
        candidates, key=lambda path: _content_priority(path[-1]), default=[]
    )
    if (
        best_path
        and best_path[-1].tag == "form"
        and non_link_text_length(best_path[-1])
        < _FORM_WRAPPER_THRESHOLD * non_link_text_length(body)
    ):
        return set()
    return set(best_path)


def _content_priority(node: Node) -> tuple:
    return is_main(node), is_article(node), node.tag == "h1", non_link_text_length(node)


def _find_paths(node: Node, predicate: Callable[[Node], bool]) -> Iterator[list[Node]]:
    for child in node.children:
        if predicate(child):
            yield [child]
        if len(child.children) > 1 or child.children and not child.children[0].text:
            yield from ([child, *path] for path in _find_paths(child, predicate))


def _prune(node: Node, wrappers: set[Node], in_article: bool) -> None:
    in_article = in_article or is_article(node) or is_main(node)
    retained_children = []
    for child in node.children:
        if child.text:
            retained_children.append(child)
        elif child in wrappers or not _is_boilerplate(child, in_article):
            _prune(child, wrappers, in_article)
            retained_children += [child] if child.children else []
    node.children = retained_children


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    markers = _get_boilerplate_markers(node)
    if in_article and markers == {"header"}:
        return not any(descendant.tag in HEADING_TAGS for descendant in node.walk())
    return bool(markers)


def _get_boilerplate_markers(node: Node) -> set[str]:
    markers = {node.tag} & _BOILERPLATE_TAGS
    if node.attributes:
        # Ignore heading ids, which usually just repeat the heading text.
        names = node.attributes.get("class", "").split() + [
            node.attributes.get("id", "")
        ] * (node.tag not in HEADING_TAGS)
        words = {
            word.lower()
            for name in names
            if not _MODIFIER_RE.search(name)
            for word in _WORD_RE.findall(name)
        }
        markers |= (
            words & _BOILERPLATE_KEYWORDS
            | {node.attributes.get("role")} & _BOILERPLATE_ROLES
        )
    return markers


def non_link_text_length(node: Node) -> int:
    """Return the number of text characters outside links."""
    return sum(len(block.text) - block.link_chars for block in node.blocks())
