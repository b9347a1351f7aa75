"""Wrapper induction: infer union-free regular expressions over token streams by alignment.

Each page starts as a literal expression that matches only itself. Two expressions are generalised
by aligning them (following Crescenzi, Mecca and Merialdo, 2001): text mismatches become slots, and
tag mismatches become a repeat of the preceding nodes or, failing that, an optional node.
"""

import json
import zlib
from collections import deque
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import compress, islice
from typing import NamedTuple

from firmfold.llm.pages.tokens import END_TOKEN, BOILERPLATE_MARKER, TEXT_TOKEN, Page

REPEAT = "+"

# A slot is template text if its value never varies and appears on at least this many distinct pages.
MIN_TEMPLATE_PAGES = 3

_MAX_REPEAT_LENGTH = 6
_LOOK_AHEAD = 32
_GENERIC_CONTAINERS = ("div", "section", "table", "tr", "td")


class Slot(NamedTuple):
    """Statistics for one text position. ``constant`` is the text's checksum, or None if it varies.

    While the text is constant, ``pages`` stores the smallest few checksums of the pages containing
    it. Duplicate pages share a checksum, so their content is not mistaken for template text.
    """

    seen: int = 0
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    pages: Sequence[int] = ()

    @property
    def is_template(self) -> bool:
        return len(self.pages) == MIN_TEMPLATE_PAGES

    def merged(self, other: "Slot") -> "Slot":
        if not (self.seen and other.seen):
            return self if self.seen else other
        sums = (
            self.seen + other.seen,
            self.chars + other.chars,
            self.linked + other.linked,
        )
        if self.constant is None or self.constant != other.constant:
            return Slot(*sums)
        return Slot(
            *sums,
            self.constant,
            sorted({*self.pages, *other.pages})[:MIN_TEMPLATE_PAGES],
        )


class Node(NamedTuple):
    """A wrapper node: an element, a text, or a ``REPEAT`` matching (a? b? ...)+ over its children.

    ``holds`` stores the indices of the current page's texts that are aligned with this node, as
    nested tuples so that merging two nodes requires no copying.
    """

    label: str
    children: tuple["Node", ...] = ()
    optional: bool = False
    slot: Slot = Slot()
    holds: tuple = ()

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def held_texts(self) -> Iterator[int]:
        stack = list(self.holds)
        while stack:
            if isinstance(item := stack.pop(), tuple):
                stack += item
            else:
                yield item

    def __str__(self) -> str:
        """Format the expression, e.g. ``div(h1(#) (p(#))+ footer('')?)``, where ``''`` is constant text."""
        inner = " ".join(map(str, self.children))
        suffix = "?" * self.optional
        if self.label == TEXT_TOKEN:
            return (TEXT_TOKEN if self.slot.constant is None else "''") + suffix
        return (
            f"({inner})+{suffix}"
            if self.label == REPEAT
            else f"{self.label}({inner}){suffix}"
        )


def build_slots(page: Page) -> list[Slot]:
    """Build a slot for each text. Pages that differ only in boilerplate count as duplicates."""
    texts = ["\n".join(lines) for lines in page.texts]
    content_texts = list(compress(texts, _iter_content_flags(page.tokens))) or texts
    page_checksum = zlib.crc32("\n".join(content_texts).encode())
    return [
        Slot(1, len(text), link_chars, zlib.crc32(text.encode()), (page_checksum,))
        for text, link_chars in zip(texts, page.linked)
    ]


def _iter_content_flags(tokens: Iterable[str]) -> Iterator[bool]:
    """Yield whether each text is content: it has no boilerplate ancestor nearer than ``article`` or ``main``."""
    content_stack = [True]
    for token in tokens:
        if token == TEXT_TOKEN:
            yield content_stack[-1]
        elif token == END_TOKEN:
            content_stack.pop()
        else:
            is_article = token.startswith(("article", "main"))
            content_stack.append(
                is_article
                or (content_stack[-1] and not token.endswith(BOILERPLATE_MARKER))
            )


def build_literal_wrapper(tokens: Iterable[str], text_nodes: Iterable[Node]) -> Node:
    """Build the wrapper for a single token stream, using the given node for each text token."""
    text_nodes = iter(text_nodes)
    labels = []
    levels = [[]]
    for token in tokens:
        if token == TEXT_TOKEN:
            levels[-1].append(next(text_nodes))
        elif token == END_TOKEN:
            children = tuple(levels.pop())
            levels[-1].append(Node(labels.pop(), children))
        else:
            labels.append(token)
            levels.append([])
    return Node("html", tuple(levels[0]))


def generalise(a: Node, b: Node) -> Node:
    """Merge two nodes with the same label into an expression that matches anything either matches."""
    children = _align(a.children, b.children) if a.children or b.children else ()
    text_indices = (a.holds, b.holds) if a.holds and b.holds else a.holds or b.holds
    return Node(
        a.label, children, a.optional or b.optional, a.slot.merged(b.slot), text_indices
    )


def with_repeats(node: Node) -> Node:
    """Collapse repeated patterns in long sibling sequences into ``REPEAT`` nodes."""
    collapsed = []
    remaining = deque(map(with_repeats, node.children))
    if len(remaining) <= _LOOK_AHEAD or node.label == REPEAT:
        return node._replace(children=tuple(remaining))
    while remaining:
        if _try_extend_repeat(collapsed, remaining):
            continue
        if width := _repeated_width(collapsed, remaining):
            pattern = collapsed[-width:]
            collapsed = collapsed[:-width]
            _add_repeat(collapsed, pattern)
        else:
            collapsed.append(remaining.popleft())
    return node._replace(children=tuple(collapsed))


def slots_by_path(node: Node, parent_path: str = "") -> Iterator[tuple[str, Slot]]:
    """Yield the label path and slot of each text node. Alignment never changes these paths."""
    if node.label == TEXT_TOKEN:
        yield parent_path, node.slot
    for child in node.children:
        yield from slots_by_path(child, _path(parent_path, node))


def with_template(node: Node, paths: Container[str], parent_path: str = "") -> Node:
    """Return a final wrapper with the text nodes at ``paths`` marked as template text."""
    if node.label == TEXT_TOKEN and parent_path in paths:
        return node._replace(
            slot=node.slot._replace(pages=tuple(range(MIN_TEMPLATE_PAGES)))
        )
    children = (
        with_template(child, paths, _path(parent_path, node)) for child in node.children
    )
    return node._replace(children=tuple(children))


def to_json(wrapper: Node) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(document: str) -> Node:
    def build_node(
        label: str, children: list, optional: bool, slot: list, _: list
    ) -> Node:
        return Node(
            label,
            tuple(build_node(*child) for child in children),
            optional,
            Slot(*slot),
        )

    return build_node(*json.loads(document))


def _path(parent_path: str, node: Node) -> str:
    return parent_path if node.label == REPEAT else f"{parent_path}/{node.label}"


def _align(a: Sequence[Node], b: Sequence[Node]) -> tuple[Node, ...]:
    aligned: list[Node] = []
    left, right = deque(a), deque(b)
    while left or right:
        if _try_extend_repeat(aligned, left) or _try_extend_repeat(aligned, right):
            continue
        if left and right and _members_overlap(left[0], right[0]):
            if REPEAT in (left[0].label, right[0].label):
                _add_repeat(aligned, [left.popleft(), right.popleft()])
            else:
                aligned.append(generalise(left.popleft(), right.popleft()))
        elif width := _repeated_width(aligned, left) or _repeated_width(aligned, right):
            pattern = aligned[-width:]
            aligned = aligned[:-width]
            _add_repeat(aligned, pattern)
        else:
            optional_side = (
                left
                if _distance_to_match(left, right) <= _distance_to_match(right, left)
                else right
            )
            aligned.append(optional_side.popleft()._replace(optional=True))
    return tuple(aligned)


def _members(node: Node) -> tuple[Node, ...]:
    return node.children if node.label == REPEAT else (node,)


def _nodes_match(a: Node, b: Node) -> bool:
    """Match nodes by label. Non-empty generic containers must also have a matching leading child."""
    if (
        a.label != b.label
        or a.label not in _GENERIC_CONTAINERS
        or not (a.children and b.children)
    ):
        return a.label == b.label
    return any(_members_overlap(x, y) for x in a.children[:2] for y in b.children[:2])


def _members_overlap(a: Node, b: Node) -> bool:
    return any(_nodes_match(x, y) for x in _members(a) for y in _members(b))


def _repeated_width(aligned: list[Node], remaining: deque[Node]) -> int:
    """Return the length of the shortest suffix of ``aligned`` matching a prefix of ``remaining``, or 0."""
    for width in range(1, min(_MAX_REPEAT_LENGTH, len(aligned), len(remaining)) + 1):
        if all(map(_members_overlap, aligned[-width:], remaining)):
            return width
    return 0


def _distance_to_match(remaining: deque[Node], other: deque[Node]) -> int:
    """Return how many nodes of ``remaining`` must be skipped to match the next node of ``other``."""
    if not (remaining and other):
        return 0 if remaining else _LOOK_AHEAD
    lookahead = enumerate(islice(remaining, _LOOK_AHEAD))
    return next(
        (offset for offset, node in lookahead if _members_overlap(node, other[0])),
        _LOOK_AHEAD,
    )


def _try_extend_repeat(aligned: list[Node], remaining: deque[Node]) -> bool:
    matches = (
        bool(aligned and remaining)
        and aligned[-1].label == REPEAT
        and _members_overlap(aligned[-1], remaining[0])
    )
    if matches:
        aligned[-1] = _merge_into_repeat(aligned[-1], remaining.popleft())
    return matches


def _add_repeat(aligned: list[Node], pattern: list[Node]) -> None:
    """Append a repeat of ``pattern`` to ``aligned``, merging in any directly preceding occurrences."""
    repeat = Node(REPEAT)
    for node in pattern:
        repeat = _merge_into_repeat(repeat, node)
    while aligned and _members_overlap(repeat, aligned[-1]):
        repeat = _merge_into_repeat(repeat, aligned.pop())
    aligned.append(repeat)


def _merge_into_repeat(repeat: Node, node: Node) -> Node:
    members = list(repeat.children)
    for new_member in _members(node):
        match_index = next(
            (i for i, member in enumerate(members) if _nodes_match(member, new_member)),
            None,
        )
        if match_index is None:
            members.append(new_member._replace(optional=False))
        else:
            members[match_index] = generalise(
                members[match_index], new_member._replace(optional=False)
            )
    return Node(REPEAT, tuple(members), repeat.optional or node.optional)
