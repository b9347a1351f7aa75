"""Vectorized similarity measures over the values in a single task.

Spark has no Jaro similarity, and its higher-order functions are interpreted and far too slow for
billions of pairs. Each measure is built from a column of values and provides two methods:
``between`` computes the similarity of the given pairs, and ``may_reach`` cheaply prunes the pairs
from two groups that cannot reach a threshold. Pruning never produces false negatives.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa

from firmfold.functions.jaro_grid import JaroGrid
from firmfold.functions.sequences import (
    FLOAT32_TOLERANCE,
    MAX_SHORT_LENGTH,
    Index,
    Sequences,
)

# Winkler prefix boost: 0.1 per common leading character, up to four, applied if Jaro exceeds 0.7.
PREFIX_SCALE = 0.1
MAX_PREFIX = 4
BOOST_THRESHOLD = 0.7

# Radix used to split symbol IDs into digits for lookups. Must be a power of two.
_BASE = 64

# Cost of a grid pass in pairwise comparisons: a fixed overhead plus a fraction of the grid size.
_GRID_COST_IN_PAIRS = 3_000
_GRID_COST_SHARE = 0.05

# String length quantile that sets the grid width. Longer strings fall back to pairwise comparison.
_GRID_COVERAGE = 0.97


def min_length_ratio(jaro_winkler: float) -> float:
    """Return the minimum length ratio for this similarity, using Jaro <= (2 + ratio) / 3."""
    boost = MAX_PREFIX * PREFIX_SCALE
    return max(3 * (jaro_winkler - boost) / (1 - boost) - 2 - FLOAT32_TOLERANCE, 0)


def jaro_from_counts(matches, out_of_order, length_a, length_b):
    """Compute Jaro similarity from match counts, out-of-order counts and string lengths."""
    in_order_ratio = (matches - out_of_order // 2) / np.maximum(matches, 1)
    return (matches / length_a + matches / length_b + in_order_ratio) / 3


def min_match_ratios(jaro_winkler: float) -> np.ndarray:
    """Return the minimum 3 * Jaro - 1 for this similarity by prefix length, minus a tolerance."""
    boosts = np.arange(MAX_PREFIX + 1) * PREFIX_SCALE
    min_jaro = ((jaro_winkler - boosts) / (1 - boosts)).clip(
        min=min(jaro_winkler, BOOST_THRESHOLD)
    )
    return np.float32(3 * min_jaro - 1 - FLOAT32_TOLERANCE)


class SimilarityMeasure(Protocol):
    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the similarity for each pair of row indices."""

    def may_reach(self, threshold: float, rows: Index, columns: Index) -> np.ndarray:
        """Return a boolean matrix of pairs that may reach the threshold (no false negatives)."""


class ExactMatch:
    """Score 1 for equal values and 0 otherwise. Nulls never match."""

    def __init__(self, values: pa.Array):
        encoded = values.dictionary_encode()
        dtype = np.min_scalar_type(-2 - len(encoded.dictionary))
        self._as_left = encoded.indices.fill_null(-1).to_numpy().astype(dtype)
        self._as_right = encoded.indices.fill_null(-2).to_numpy().astype(dtype)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._as_left[left] == self._as_right[right]

    def may_reach(self, threshold: float, rows: Index, columns: Index) -> np.ndarray:
        return np.equal.outer(self._as_left[rows], self._as_right[columns])


class PrefixMatch:
    """Score 1 if one string is a prefix of the other and 0 otherwise. Nulls never match.

    In sorted order, all strings with a given prefix form a contiguous range starting at the prefix.
    """

    def __init__(self, values: pa.Array):
        texts = values.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
        sorted_texts = sorted(set(texts) - {None})
        ranges = {None: (-1, -1)}
        for start, text in enumerate(sorted_texts):
            end = start + 1
            if end < len(sorted_texts) and sorted_texts[end].startswith(text):
                end = bisect_right(
                    sorted_texts, text, end, key=lambda other, n=len(text): other[:n]
                )
            ranges[text] = start, end
        self._starts, self._ends = np.array(
            [ranges[text] for text in texts], np.int32
        ).T.copy()

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self._starts[left] < self._ends[right]) & (
            self._starts[right] < self._ends[left]
        )

    def may_reach(self, threshold: float, rows: Index, columns: Index) -> np.ndarray:
        starts_before = np.less.outer(self._starts[rows], self._ends[columns])
        return starts_before & np.greater.outer(self._ends[rows], self._starts[columns])


class Jaro:
    """Jaro similarity, based on matching characters within a window and their transpositions."""

    def __init__(self, values: pa.Array):
        self.texts = Sequences.of_characters(values)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.texts.measure(
            left, right, self._of_short_pairs, self._of_long_pairs
        )

    def _of_long_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute Jaro similarity for long strings.

        Each character of ``a`` matches the first unmatched equal character in its window of ``b``.
        """
        texts, lengths = self.texts, self.texts.lengths
        pair_ids, symbols, positions = texts.unfold(a)
        base = texts.first_key(b[pair_ids], symbols)
        length = lengths[b][pair_ids]
        starts = texts.ordered.searchsorted(
            base + np.maximum(positions - length // 2 + 1, 0)
        )
        ends = texts.ordered.searchsorted(
            base + np.minimum(positions + length // 2, length)
        )
        candidates = _first_free_indices(
            starts, ends, np.diff(pair_ids << 32 | symbols, prepend=-1) != 0
        )

        hits = np.flatnonzero(candidates < ends)
        pair_ids, symbols, positions_b = (
            pair_ids[hits],
            symbols[hits],
            texts.ordered[candidates[hits]] - base[hits],
        )
        matched_a, matched_b = (
            symbols[np.argsort(pair_ids << 32 | pos)]
            for pos in (positions[hits], positions_b)
        )
        counts = (
            np.bincount(ids, minlength=len(a))
            for ids in (pair_ids, pair_ids[matched_a != matched_b])
        )
        return jaro_from_counts(*counts, lengths[a], lengths[b])

    def _of_short_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute Jaro similarity for short strings, using bitmasks of positions in ``b``."""
        lengths = self.texts.lengths
        longest_first = np.argsort(-lengths[a].astype(np.int8), kind="stable")
        a, b = a[longest_first], b[longest_first]
        radii = np.maximum(lengths[b] // 2 - 1, 0).astype(np.uint64)
        windows = (2 << radii) - 1
        unmatched = ~np.zeros_like(radii)
        steps = []
        for position, occurrences in enumerate(self._occurrences(a, b)):
            active = slice(len(occurrences))
            match_bits = _lowest_bit(occurrences & windows[active] & unmatched[active])
            unmatched[active] ^= match_bits
            windows[active] += windows[active] + (position < radii[active])
            steps.append((active, occurrences, match_bits != 0))

        # The k-th match in a is in order if the k-th matched position in b has the same symbol.
        remaining = ~unmatched
        in_order = np.zeros_like(unmatched)
        matches = np.bitwise_count(remaining)
        for active, occurrences, matched in steps:
            next_match = _lowest_bit(remaining[active]) * matched
            remaining[active] ^= next_match
            in_order[active] |= next_match & occurrences
        out_of_order = matches - np.bitwise_count(in_order)
        similarity = np.empty(len(a))
        similarity[longest_first] = jaro_from_counts(
            matches, out_of_order, lengths[a], lengths[b]
        )
        return similarity

    def _occurrences(self, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        """For each position in ``a``, yield bitmasks of where its symbol occurs in ``b``.

        Only pairs whose ``a`` string is long enough to have that position are included.
        """
        lengths = self.texts.lengths[a]
        starts = self.texts.starts[a]
        row_offsets = b * _BASE
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            digit_masks = (
                masks.take(
                    row_offsets[:num_active]
                    + digits[position:].take(starts[:num_active])
                )
                for digits, masks in self._masks_by_digit
            )
            yield reduce(np.bitwise_and, digit_masks)

    @cached_property
    def _masks_by_digit(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Symbol position bitmasks per string, split by digit to save memory on large alphabets."""
        texts = self.texts
        remaining = self.texts.renumbered
        tables = []
        bits = 1 << (
            np.arange(len(remaining)) - texts.starts.repeat(texts.lengths)
        ).view(np.uint64)
        while remaining.any():
            digits = remaining & (_BASE - 1)
            remaining = remaining // _BASE
            masks = np.zeros(len(texts.lengths) * _BASE, np.uint64)
            np.add.at(masks, texts.owners * _BASE + digits, bits)
            tables.append((digits, masks))
        return tables


class JaroWinkler(Jaro):
    """Jaro similarity with the Winkler boost for a common prefix."""

    def __init__(self, values: pa.Array):
        super().__init__(values)
        self._heads = self.texts.leading(slice(None), MAX_PREFIX)
        self._initials = self._heads[:, 0].astype(np.uint8)
        self._inverse_lengths = 1 / np.float32(self.texts.lengths.clip(min=1))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.from_jaro(super().between(left, right), left, right)

    def from_jaro(
        self, similarity: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Apply the prefix boost to each pair's Jaro similarity in place."""
        eligible = np.flatnonzero(similarity > BOOST_THRESHOLD)
        prefix_len = _common_prefix_length(
            self._heads.take(left[eligible], 0), self._heads.take(right[eligible], 0)
        )
        similarity[eligible] += prefix_len * PREFIX_SCALE * (1 - similarity[eligible])
        return similarity

    @cached_property
    def openings(self) -> tuple[np.ndarray, np.ndarray]:
        """One-byte hashes of each string's first symbol and of its first two symbols."""
        return self._initials, self._initials * 37 + self._heads[:, 1].astype(np.uint8)

    def may_reach(self, threshold: float, rows: Index, columns: Index) -> np.ndarray:
        """Prune pairs using the bound Jaro <= (m/|a| + m/|b| + 1) / 3 for m shared characters."""
        match_ratios = self.texts.most_shared(rows, columns)
        match_ratios *= np.add.outer(
            self._inverse_lengths[rows], self._inverse_lengths[columns]
        )
        return self._suffice(match_ratios, threshold, rows, columns)

    def narrow(
        self, candidates: np.ndarray, threshold: float, rows: Index, columns: Index
    ) -> np.ndarray:
        """Prune candidate pairs further using a much tighter upper bound on similarity.

        The shared-character bound prunes too few pairs at low thresholds. In that case, matching
        the whole grid at once is cheaper than matching only the candidates pairwise.
        """
        grid_cost = _GRID_COST_IN_PAIRS + _GRID_COST_SHARE * candidates.size
        if np.count_nonzero(candidates) < grid_cost:
            return candidates
        lengths = [self.texts.lengths[side] for side in (rows, columns)]
        widths = [
            np.sort(lens)[int(_GRID_COVERAGE * len(lens))].clip(1, MAX_SHORT_LENGTH)
            for lens in lengths
        ]
        too_long = np.logical_or.outer(*map(np.greater, lengths, widths))
        grid = JaroGrid(*map(self.texts.leading, (rows, columns), widths))
        match_ratios = np.add.outer(
            self._inverse_lengths[rows], self._inverse_lengths[columns]
        )
        match_ratios *= grid.matches
        candidates = candidates & (
            too_long | self._suffice(match_ratios, threshold, rows, columns)
        )
        if np.count_nonzero(candidates & ~too_long) < grid_cost:
            return candidates
        divisors = grid.matches + (grid.matches == 0)
        match_ratios -= np.divide(grid.out_of_order() // 2, divisors, dtype=np.float32)
        return candidates & (
            too_long | self._suffice(match_ratios, threshold, rows, columns)
        )

    def _suffice(
        self, match_ratios: np.ndarray, threshold: float, rows: Index, columns: Index
    ) -> np.ndarray:
        """Return whether each pair reaches the threshold, given Jaro = (match ratio + 1) / 3."""
        min_ratios = min_match_ratios(threshold)
        candidates = match_ratios >= min_ratios[0]

        # Only compare prefixes for the few pairs that share a first symbol and need the boost.
        same_initial = np.equal.outer(self._initials[rows], self._initials[columns])
        flat_idx = np.flatnonzero(
            same_initial & ~candidates & (match_ratios >= min_ratios[-1])
        )
        row_idx, col_idx = np.divmod(flat_idx, match_ratios.shape[1])
        prefixes = self._heads[rows].take(row_idx, axis=0), self._heads[columns].take(
            col_idx, axis=0
        )
        candidates.put(
            flat_idx,
            match_ratios.take(flat_idx) >= min_ratios[_common_prefix_length(*prefixes)],
        )
        return candidates


class Jaccard:
    """Jaccard similarity: intersection over union of two strings' symbol sets."""

    def __init__(self, texts: Sequences):
        self.sets = texts.without_repeats()

    @classmethod
    def of_characters(cls, values: pa.Array) -> "Jaccard":
        return cls(Sequences.of_characters(values))

    @classmethod
    def of_words(cls, values: pa.Array) -> "Jaccard":
        return cls(Sequences.of_words(values))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute similarity with bitmasks, or by sorting if both strings have rare symbols."""
        (masks, has_rare), sets = self._masks, self.sets
        overlap = np.bitwise_count(masks[left] & masks[right])
        similarity = overlap / np.maximum(
            sets.lengths[left] + sets.lengths[right] - overlap, 1
        )
        fallback_idx = np.flatnonzero(has_rare[left] & has_rare[right])
        fallback_fns = self._of_short_pairs, self._of_long_pairs
        similarity[fallback_idx] = sets.measure(
            left[fallback_idx], right[fallback_idx], *fallback_fns
        )
        return similarity

    @cached_property
    def _masks(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-string bitmasks of the 64 most frequent symbols, and flags for any rarer symbols."""
        sets = self.sets
        counts = np.bincount(self.sets.renumbered)
        top_symbols = np.argsort(-counts)[:64]
        bits = np.zeros(len(counts), np.uint64)
        bits[top_symbols] = 1 << np.arange(len(top_symbols), dtype=np.uint64)
        masks = np.zeros(len(sets.lengths), np.uint64)
        np.add.at(masks, sets.owners, bits[sets.renumbered])
        return masks, np.bitwise_count(masks) < sets.lengths

    def may_reach(self, threshold: float, rows: Index, columns: Index) -> np.ndarray:
        """Prune pairs by overlap: Jaccard >= t iff overlap >= t / (1 + t) * (|a| + |b|)."""
        min_ratio = threshold / (1 + threshold) - FLOAT32_TOLERANCE
        scaled_sizes = (
            np.float32(min_ratio * self.sets.lengths[side]) for side in (rows, columns)
        )
        return self.sets.most_shared(rows, columns) >= np.add.outer(*scaled_sizes)

    def _of_long_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sets, sizes = self.sets, self.sets.lengths
        pair_ids, symbols, _ = sets.unfold(a)
        keys = (sets.first_key(b[pair_ids], bound) for bound in (symbols, symbols + 1))
        starts, ends = map(sets.ordered.searchsorted, keys)
        overlap = np.bincount(pair_ids, ends - starts)
        return overlap / (sizes[a] + sizes[b] - overlap)

    def _of_short_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sizes = self.sets.lengths
        merged = np.hstack(
            [self.sets.leading(side, sizes[side].max()) for side in (a, b)]
        )
        merged.sort()
        overlap = np.count_nonzero(
            (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] > 0), axis=1
        )
        return overlap / (sizes[a] + sizes[b] - overlap)


def _first_free_indices(
    starts: np.ndarray, ends: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Greedily assign each range its first free index; a result >= its end means none is free.

    Range bounds are non-decreasing within each group. Each step clamps the next free index, and a
    composition of clamps is itself a clamp, so all steps are resolved by a doubling prefix scan.
    """
    indices = np.arange(len(starts))
    low = starts - indices
    high = (
        np.where(is_group_start, starts, np.maximum(starts, np.roll(ends, 1))) - indices
    )
    step = 1
    while (low < high).any():
        composed = [
            bound[:-step].clip(low[step:], high[step:]) for bound in (low, high)
        ]
        (low[step:], high[step:]), step = composed, 2 * step
    return low + indices


def _common_prefix_length(prefixes_a: np.ndarray, prefixes_b: np.ndarray) -> np.ndarray:
    is_equal = ((prefixes_a == prefixes_b) & (prefixes_a > 0)).T
    return sum(accumulate(is_equal, np.logical_and))


def _lowest_bit(masks: np.ndarray) -> np.ndarray:
    return masks & -masks
