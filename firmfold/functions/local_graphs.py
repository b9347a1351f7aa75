"""In-memory graph algorithms for the bounded edge set of a single task. Node IDs are zero-based."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def dense_ranks(columns: Sequence[pa.Array]) -> np.ndarray:
    """Number the distinct rows of non-null columns 0, 1, 2 and so on, in ascending order."""
    combined = None
    for column in columns:
        encoded = column.dictionary_encode()
        ranks = (
            pc.rank(encoded.dictionary)
            .take(encoded.indices)
            .to_numpy()
            .astype(np.int64)
            - 1
        )
        if combined is not None and combined.any():
            ranks = np.unique(combined * len(ranks) + ranks, return_inverse=True)[1]
        combined = ranks
    return combined


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components connected by edges (a, b), updating ``roots`` in place.

    ``roots`` maps each node to the smallest node in its connected component.
    """
    while len(a):
        a, b = roots[a], roots[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def relax_edges(distances: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Relax hop ``distances`` in place along edges (a, b); unreached nodes have infinite distance.

    Returns each node's predecessor from its last update, or -1 if it was not updated.
    """
    edge_src = np.concatenate([a, b])
    edge_dst = np.concatenate([b, a])
    edge_dst = edge_dst[np.argsort(edge_src, kind="stable")]
    degrees = np.bincount(edge_src, minlength=len(distances))
    starts = np.cumsum(degrees) - degrees
    parents = np.full(len(distances), -1)
    frontier = np.flatnonzero(np.isfinite(distances))
    while len(frontier):
        fan_out = degrees[frontier]
        sources = np.repeat(frontier, fan_out)
        offsets = np.arange(len(sources)) - np.repeat(
            np.cumsum(fan_out) - fan_out, fan_out
        )
        targets = edge_dst[starts[sources] + offsets]
        new_distances = distances[sources] + 1
        is_shorter = new_distances < distances[targets]
        np.minimum.at(distances, targets, new_distances)
        is_shortest = is_shorter & (new_distances == distances[targets])
        parents[targets[is_shortest]] = sources[is_shortest]
        frontier = np.unique(targets[is_shortest])
    return parents
