"""Weighted sets of word shingles and their exact similarity."""

from dataclasses import dataclass

import numpy as np

from firmfold.llm.hashing.words import HashedWords, expand_ranges

_HASH_BITS = 48


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, sorted by text index and then by hash."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def of(self, text_index: int) -> slice:
        return slice(self.offsets[text_index], self.offsets[text_index + 1])


def all_shingles(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, hash) per ``width``-word shingle. Shorter or empty texts produce one."""
    text_indices, starts = expand_ranges(
        words.starts, np.maximum(words.counts - width + 1, 1)
    )
    return text_indices, words.hash_runs(
        starts, np.minimum(starts + width, words.ends[text_indices])
    )


def shingle_sets(words: HashedWords, width: int, weighted: bool) -> ShingleSets:
    """Build the set of distinct shingles for each text.

    weighted: give a shingle that occurs n times a weight of 1 + ln(n) instead of 1. Log scaling
        prevents one heavily repeated line from dominating the rest of the text.
    """
    if len(words.counts) > 1 << (64 - _HASH_BITS):
        raise ValueError(f"{len(words.counts)} texts are too many for one batch")
    text_indices, hashes = all_shingles(words, width)
    packed_keys = text_indices.astype(np.uint64) << _HASH_BITS | hashes >> (
        64 - _HASH_BITS
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    text_indices = (packed_keys >> _HASH_BITS).astype(np.int64)
    return ShingleSets(
        text_indices,
        packed_keys & np.uint64((1 << _HASH_BITS) - 1),
        1 + np.log(counts) if weighted else np.ones(len(counts)),
        np.searchsorted(text_indices, np.arange(len(words.counts) + 1)),
    )


def probability_jaccard(sets: ShingleSets, a: int, b: int) -> float:
    """Compute the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    With equal weights this is the ordinary Jaccard index (Moulton and Jiang, 2018). Sorting the
    shared shingles by x / y determines every maximum, so the inner sums reduce to prefix sums.
    """
    all_x = sets.weights[sets.of(a)]
    all_y = sets.weights[sets.of(b)]
    _, a_indices, b_indices = np.intersect1d(
        sets.hashes[sets.of(a)],
        sets.hashes[sets.of(b)],
        assume_unique=True,
        return_indices=True,
    )
    order = np.argsort(all_x[a_indices] / all_y[b_indices])
    x = all_x[a_indices[order]]
    y = all_y[b_indices[order]]
    x_sums = all_x.sum() - np.cumsum(x)
    y_sums = all_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


class SimilarityPrefilter:
    """Upper bounds on a text's similarity to its candidates; exact when shared weights match."""

    def __init__(self, sets: ShingleSets):
        self._sets = sets
        unique_hashes, self._numbers = np.unique(sets.hashes, return_inverse=True)
        self._own_weights = np.zeros(len(unique_hashes))
        self._totals = np.bincount(sets.owners, sets.weights)

    def bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        sets = self._sets
        query_slice = self._sets.of(query)
        pair, pos = expand_ranges(
            sets.offsets[candidates],
            sets.offsets[candidates + 1] - sets.offsets[candidates],
        )
        self._own_weights[self._numbers[query_slice]] = sets.weights[query_slice]
        x = self._own_weights[self._numbers[pos]]
        self._own_weights[self._numbers[query_slice]] = 0
        shared = np.flatnonzero(x)
        pair = pair[shared]
        x = x[shared]
        y = sets.weights[pos[shared]]
        unshared = self._totals[candidates] - np.bincount(pair, y, len(candidates))
        return np.bincount(
            pair, 1 / (self._totals[query] / x + unshared[pair] / y), len(candidates)
        )
