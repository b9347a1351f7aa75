"""Brute-force reference implementations, written for clarity rather than speed."""

import unicodedata
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import cache
from itertools import combinations
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmfold.columns import COUNTRY, ID, NAME
from tests.support.results import collect_tuples


class Record(NamedTuple):
    id: int | str
    name: str
    country: str


def as_records(frame: DataFrame) -> list[Record]:
    """Collect a DataFrame as a list of records, sorted by ascending id."""
    return sorted(map(Record._make, collect_tuples(frame.select(ID, NAME, COUNTRY))))


def clean_name(raw: str | None) -> str:
    def is_allowed(character: str) -> bool:
        return (
            unicodedata.category(character)[0] in "LN"
            or character == "_"
            or character.isspace()
        )

    return "".join(filter(is_allowed, (raw or "").lower())).strip()


@cache
def jaro(a: str, b: str) -> float:
    window = max(max(len(a), len(b)) // 2 - 1, 0)
    matched_chars, matched_indices = [], set()
    for i, character in enumerate(a):
        for j in range(max(i - window, 0), min(i + window + 1, len(b))):
            if j not in matched_indices and b[j] == character:
                matched_chars.append(character)
                matched_indices.add(j)
                break
    m = len(matched_indices)
    t = (
        sum(
            character != b[j]
            for character, j in zip(matched_chars, sorted(matched_indices))
        )
        // 2
    )
    return (m / len(a) + m / len(b) + (m - t) / m) / 3 if m else 0.0


def jaro_winkler(a: str, b: str) -> float:
    score = jaro(a, b)
    return (
        score + min(len(commonprefix([a, b])), 4) * 0.1 * (1 - score)
        if score > 0.7
        else score
    )


def jaccard_chars(a: Iterable, b: Iterable) -> float:
    return len(set(a) & set(b)) / max(len(set(a) | set(b)), 1)


def jaccard_tokens(a: str, b: str) -> float:
    return jaccard_chars(a.split(), b.split())


@cache
def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def name_level(
    a: str,
    b: str,
    jaro_winkler_cutoffs: Sequence[float] = (0.9, 0.85, 0.75),
    jaccard_cutoffs: Sequence[float] = (0.9, 0.8, 0.7),
) -> int:
    conditions = [
        a == b,
        *(jaro_winkler(a, b) >= cutoff for cutoff in jaro_winkler_cutoffs),
        *(jaccard_chars(a, b) >= cutoff for cutoff in jaccard_cutoffs),
        True,
    ]
    return len(conditions) - 1 - conditions.index(True)


def pairs_where(
    records: Sequence[Record], condition: Callable[[Record, Record], bool]
) -> list[tuple[Record, Record]]:
    return [(a, b) for a, b in combinations(records, 2) if condition(a, b)]


def same_country(a: Record, b: Record) -> bool:
    return a.country == b.country


def shortest_path_lengths(start: Hashable, edges: Iterable[tuple]) -> dict:
    """Return the shortest path length, in edges, from `start` to each reachable node."""
    return _breadth_first_search(start, _build_adjacency(edges))


def components(edges: Iterable[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    adjacency, labels = _build_adjacency(edges), {}
    for node in sorted(adjacency):
        if node not in labels:
            labels.update(dict.fromkeys(_breadth_first_search(node, adjacency), node))
    return labels


def brute_force_deduplicate(
    records: Sequence[Record], is_match: Callable[[Record, Record], bool]
) -> list[tuple]:
    """Cluster matching records and return rows with the seven output columns.

    The record with the longest name represents its cluster; ties are broken by smallest id.
    """
    labels = components((a.id, b.id) for a, b in pairs_where(records, is_match))
    clusters = defaultdict(list)
    for record in sorted(records, key=lambda record: (-len(record.name), record.id)):
        clusters[labels.get(record.id, record.id)].append(record)
    return [
        (cluster_id, *record, members[0].name, members[0].country, rank == 0)
        for cluster_id, members in clusters.items()
        for rank, record in enumerate(members)
    ]


def _build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def _breadth_first_search(start: Hashable, adjacency: dict) -> dict:
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances
