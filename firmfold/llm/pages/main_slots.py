"""Identify the wrapper slots that contain the article, using statistics from the host's pages."""

from collections.abc import Iterator

from firmfold.llm.pages.tokens import BOILERPLATE_MARKER
from firmfold.llm.pages.wrappers import Node

# The search descends into a container with more than this fraction of its parent's non-template prose.
_DOMINANT_FRACTION = 0.6

# An ``article`` with less than this fraction of the longest one's prose is treated as a teaser.
_TEASER_FRACTION = 0.25
_MAX_LINK_DENSITY = 0.7

_CONTAINERS = (
    "body",
    "main",
    "article",
    "section",
    "div",
    "center",
    "form",
    "table",
    "tr",
    "td",
)


def find_article_texts(wrapper: Node) -> list[int]:
    """Return the sorted indices of the article's texts, given a wrapper aligned with a page.

    Boilerplate is removed first. The article region is then the ``article`` or ``main`` elements or,
    if there are none, the innermost container with most of the non-template text. Template text and
    link-dense blocks in the region are excluded; a headline outside it is included if it has none.
    """
    page = _prune_unused_optionals(wrapper)
    page = _remove_boilerplate(page, _prose_length(page))
    region = _find_marked_region(page) or _find_dominant_region(page)
    parts = (
        [region]
        if any(_find_outermost(region, "h1"))
        else [region, *_find_outermost(page, "h1")]
    )
    is_mostly_variable = 2 * _prose_length(region) > _prose_length(
        region, template=True
    )
    return sorted(
        i
        for part in parts
        for i in _iter_content_indices(part, drop_template=is_mostly_variable)
    )


def _prune_unused_optionals(node: Node) -> Node:
    """Remove optional subtrees that contain no text from the current page."""
    children = map(_prune_unused_optionals, node.children)
    return node._replace(
        children=tuple(child for child in children if child.holds or child.children)
    )


def _find_outermost(node: Node, tag: str) -> Iterator[Node]:
    if _tag(node) == tag:
        yield node
    else:
        for child in node.children:
            yield from _find_outermost(child, tag)


def _tag(node: Node) -> str:
    return node.label.rstrip(BOILERPLATE_MARKER).partition(".")[0]


def _prose_length(node: Node, template: bool = False) -> int:
    """Count the characters outside links, excluding template text by default."""
    included_nodes = (n for n in node.walk() if template or not n.slot.is_template)
    return sum(n.slot.chars - n.slot.linked for n in included_nodes)


def _remove_boilerplate(
    node: Node, total_prose_length: int, in_article: bool = False
) -> Node:
    """Remove boilerplate nodes, except containers of the whole article and the article's headline."""
    children = []
    for child in node.children:
        if not child.label.endswith(BOILERPLATE_MARKER) or _is_article_container(
            child, total_prose_length
        ):
            child_in_article = in_article or _tag(child) == "article"
            children.append(
                _remove_boilerplate(child, total_prose_length, child_in_article)
            )
        elif in_article and _tag(child) == "header":
            children += _find_outermost(child, "h1")
    return node._replace(children=tuple(children))


def _is_article_container(node: Node, total_prose_length: int) -> bool:
    has_landmark = any(_tag(n) in ("main", "h1") for n in node.walk())
    return (
        _tag(node) in _CONTAINERS
        and has_landmark
        and 2 * _prose_length(node) >= total_prose_length
    )


def _find_marked_region(page: Node) -> Node | None:
    for tag in ("article", "main"):
        if candidates := list(_find_outermost(page, tag)):
            threshold = _TEASER_FRACTION * max(map(_prose_length, candidates))
            return Node(
                tag,
                tuple(node for node in candidates if _prose_length(node) >= threshold),
            )
    return None


def _find_dominant_region(node: Node) -> Node:
    threshold = _DOMINANT_FRACTION * _prose_length(node)
    for child in node.children:
        if _tag(child) in _CONTAINERS and _prose_length(child) > threshold:
            return _find_dominant_region(child)
    return node


def _iter_content_indices(node: Node, drop_template: bool) -> Iterator[int]:
    if not (drop_template and node.slot.is_template):
        yield from node.held_texts()
    for child in node.children:
        if not _is_link_dense(child):
            yield from _iter_content_indices(child, drop_template)


def _is_link_dense(node: Node) -> bool:
    if _tag(node) not in ("div", "section", "ul", "ol", "table"):
        return False
    slots = [n.slot for n in node.walk()]
    return sum(slot.linked for slot in slots) > _MAX_LINK_DENSITY * sum(
        slot.chars for slot in slots
    )
