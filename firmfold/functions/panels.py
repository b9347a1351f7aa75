"""Exact similarity levels for all pairs between a panel (thousands of texts) and its candidates.

The overlap of two texts is a sum over their parts: symbol patterns such as "e at positions 3 and
9". Most parts recur across a panel, so each distinct part is compared with each candidate once and
the result is stored in a lookup table. A text's overlap is then the sum of the table rows for its
parts, at one byte per pair.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property

import numpy as np

from firmfold.functions.measures import (
    BOOST_THRESHOLD,
    MAX_PREFIX,
    Jaccard,
    JaroWinkler,
    SimilarityMeasure,
    jaro_from_counts,
    min_match_ratios,
)
from firmfold.functions.sequences import MAX_SHORT_LENGTH, Sequences

# Takes a strip (a slice of panel rows) and a mask of the pairs to evaluate, and returns each pair's
# level: the number of cutoffs it meets.
StripGrades = Callable[[slice, np.ndarray], np.ndarray]

# For match counting, frequent symbols get a dedicated bin and the rest share bins. Collisions can
# only overestimate the count. Bin 0 is reserved for padding.
_OWN_BINS, _SHARED_BINS = 64, 64
_BINS = _OWN_BINS + _SHARED_BINS

# Number of leading symbols in a text's head. At four bits each, they fill one machine word.
_HEAD_LENGTH = 16
_HEX_DIGIT_MASKS = np.array(
    [16**count // 15 for count in range(_HEAD_LENGTH + 1)], np.uint64
)

# Comparing the heads of two texts costs as much as matching over this many bytes of masks.
_HEAD_COST = 24

# Batch sizes chosen to fit in the CPU cache.
_TABLE_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 192, 16_000


class Panel:
    """A fixed set of rows that is scored against successive batches of candidates.

    The base class handles binary (0 or 1) measures, for which ``may_reach`` is exact.

    Attributes:
        part_count: Number of rows in the lookup tables, which have one column per candidate.
    """

    part_count = 1

    def __init__(
        self, measure: SimilarityMeasure, cutoffs: Sequence[float], rows: np.ndarray
    ):
        self._measure = measure
        self._cutoffs = np.sort(cutoffs)
        self._rows = rows

    def against(self, columns: np.ndarray) -> StripGrades:
        """Precompute shared state for these candidates and return a function that scores strips."""
        measure, rows = self._measure, self._rows
        return lambda strip, _: measure.may_reach(1, rows[strip], columns).view(
            np.uint8
        )


class JaccardPanel(Panel):
    """Jaccard panel, where each part is a bitmask over eight symbols of similar frequency."""

    def __init__(self, measure: Jaccard, cutoffs: Sequence[float], rows: np.ndarray):
        super().__init__(measure, cutoffs, rows)
        text_idx, symbols, _ = measure.sets.unfold(rows)
        self._ranks = _rank_by_frequency(measure.sets, symbols)
        ranks = self._ranks[symbols]
        self._octets = int(ranks.max(initial=0)) // 8 + 1
        cells, cell_idx = np.unique(
            text_idx * self._octets + ranks // 8, return_inverse=True
        )
        bitmasks = np.bincount(cell_idx, 1 << ranks % 8).astype(np.int64)
        parts, part_ids = np.unique(
            cells % self._octets << 8 | bitmasks, return_inverse=True
        )
        self._part_octets = parts >> 8
        self._part_choices = parts.astype(np.uint8)[:, None]
        self._slots = _slots(len(rows), cells // self._octets, part_ids + 1)
        self.part_count = len(parts) + 1
        self._sizes, self._size_of_row = np.unique(
            measure.sets.lengths[rows], return_inverse=True
        )

    def against(self, columns: np.ndarray) -> StripGrades:
        sets = self._measure.sets
        count_dtype = np.min_scalar_type(self._sizes[-1] + 1)
        text_idx, symbols, _ = sets.unfold(columns)
        ranks = self._ranks[symbols]
        masks = np.zeros((self._octets + 1, len(columns)), np.uint8)
        np.add.at(
            masks,
            ((ranks // 8).clip(max=self._octets), text_idx),
            np.uint8(1 << ranks % 8),
        )
        table = np.zeros((self.part_count, len(columns)), count_dtype)
        table[1:] = np.bitwise_count(masks[self._part_octets] & self._part_choices)
        min_overlaps = self._least_shared(sets.lengths[columns]).astype(count_dtype)

        def compute_levels(strip: slice, _: np.ndarray) -> np.ndarray:
            overlap = _sum_parts(table, self._slots[:, strip])
            levels = np.zeros(overlap.shape, np.min_scalar_type(len(min_overlaps)))
            for min_overlap in min_overlaps:
                levels += (
                    overlap >= min_overlap.take(self._size_of_row[strip], 0)
                ).view(np.uint8)
            return levels

        return compute_levels

    def _least_shared(self, candidate_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size needed, by cutoff, row set size and candidate."""
        sizes = self._sizes[:, None]
        cutoffs = self._cutoffs[:, None]
        totals = np.arange(self._sizes[-1] + candidate_sizes.max() + 1)
        min_overlap = np.rint(totals * cutoffs / (1 + cutoffs))
        min_overlap += min_overlap / np.maximum(totals - min_overlap, 1) < cutoffs
        return np.minimum(min_overlap.take(sizes + candidate_sizes, 1), sizes + 1)


class JaroWinklerPanel(Panel):
    """Jaro-Winkler panel that prunes pairs with cheap bounds before scoring them.

    Jaro matches each symbol independently, so the match count is a sum over ``_SymbolParts``. That
    count prunes most pairs. If many remain, as with long texts, transpositions in the texts' heads
    prune more. The remaining pairs are scored exactly.

    All texts must have 1 to ``MAX_SHORT_LENGTH`` symbols, and rows must be sorted by length. Only
    pairs whose candidate is at least as long as the row are relevant, so the candidate determines
    the match window.
    """

    def __init__(
        self, measure: JaroWinkler, cutoffs: Sequence[float], rows: np.ndarray
    ):
        super().__init__(measure, cutoffs, rows)
        self._lengths = measure.texts.lengths[rows]
        self._symbols = measure.texts.leading(rows, self._lengths.max())
        ranks = _rank_by_frequency(measure.texts, self._symbols[self._symbols > 0]) + 1
        self._bins = np.uint8(
            np.where(ranks < _OWN_BINS, ranks, _OWN_BINS + ranks % _SHARED_BINS)
        )
        self._bins[0] = 0
        self._binned = self._bins[self._symbols]
        self._is_folded = self._binned.max(axis=1) >= _OWN_BINS
        self._parts = _SymbolParts(self._binned)
        self._uses_by_strip = {}
        self.part_count = self._parts.count
        self._needed, self._too_many = _compute_match_bounds(float(self._cutoffs[0]))

    def against(self, columns: np.ndarray) -> StripGrades:
        measure = self._measure
        lengths = self._measure.texts.lengths[columns]
        candidates = measure.texts.leading(columns, lengths.max())
        radii = np.maximum(lengths // 2 - 1, 0)
        binned = self._bins[candidates]
        same_radius = radii.min() == radii.max()
        bounds = [
            _prefix_counts(binned, self._parts.width, shift)
            for shift in (-radii, radii + 1)
        ]
        num_rows = self._lengths.searchsorted(lengths.max(), "right")
        table = self._parts.matches(*bounds, num_rows)
        min_matches = self._needed.take(lengths, 2)
        masks, offsets = _position_masks(candidates, len(self._bins))

        @cache
        def get_head_tables() -> tuple[np.ndarray, _Heads]:
            return self._heads.bits(*bounds, num_rows), _Heads(binned)

        def check_match_counts(strip: slice, matches: np.ndarray) -> np.ndarray:
            rows = self._rows[strip]
            row_lengths = self._lengths[strip]
            may_match = matches >= min_matches[0].take(row_lengths, 0)
            for min_count, prefixes in zip(min_matches[1:], measure.openings):
                same_prefix = np.equal.outer(prefixes[rows], prefixes[columns])
                same_prefix &= matches >= min_count.take(row_lengths, 0)
                may_match |= same_prefix
            return may_match

        def check_match_order(
            strip: slice, matches: np.ndarray, cells: np.ndarray
        ) -> np.ndarray:
            rows, (bits, heads), row = (
                self._rows[strip],
                get_head_tables(),
                cells // len(columns),
            )
            col = cells - row * len(columns)
            initials = measure.openings[0]
            reverse_bits = heads.bits(
                *self._head_windows(strip, radii[0]), len(columns)
            )
            left = self._heads.matched(bits, strip, row, cells)
            right = heads.matched(reverse_bits, slice(None), col, col * len(rows) + row)
            bound_idx = 2 * (initials[rows].take(row) == initials[columns].take(col))
            for axis_idx in (
                self._lengths[strip][row],
                lengths[col],
                matches.take(cells),
            ):
                bound_idx = bound_idx * (MAX_SHORT_LENGTH + 1) + axis_idx
            may_match = _count_differing_digits(
                *left, *right
            ) // 2 < self._too_many.take(bound_idx)
            return may_match | self._is_folded[strip].take(row)

        def compute_levels(strip: slice, pair_mask: np.ndarray) -> np.ndarray:
            rows = self._rows[strip]
            row_lengths = self._lengths[strip]
            matches = _sum_parts(table, self._parts.by_symbol[:, strip])
            cells = np.flatnonzero(check_match_counts(strip, matches) & pair_mask)
            width = row_lengths.max()
            if (
                same_radius
                and len(cells) * width * masks.itemsize > _HEAD_COST * pair_mask.size
            ):
                cells = cells[check_match_order(strip, matches, cells)]
            levels = np.zeros(pair_mask.shape, np.min_scalar_type(len(self._cutoffs)))
            row_offsets = offsets.take(self._symbols[strip, :width].T)
            for batch in np.array_split(cells, len(cells) // _PAIRS_AT_ONCE + 1):
                row = batch // len(columns)
                col = batch - row * len(columns)
                radius = radii[:1] if same_radius else radii.take(col)
                counts = _match(masks, row_offsets, row, col, radius)
                jaro = jaro_from_counts(
                    *counts, row_lengths.take(row), lengths.take(col)
                )
                viable = np.flatnonzero(jaro >= min(self._cutoffs[0], BOOST_THRESHOLD))
                scores = measure.from_jaro(
                    jaro[viable], rows[row[viable]], columns[col[viable]]
                )
                levels.put(batch[viable], self._cutoffs.searchsorted(scores, "right"))
            return levels

        return compute_levels

    @cached_property
    def _heads(self) -> "_Heads":
        return _Heads(self._binned)

    def _head_windows(self, strip: slice, reach: int) -> list[np.ndarray]:
        """Return the strip's ``_prefix_counts`` at both window bounds for each head position."""
        if (key := (strip.start, strip.stop)) not in self._uses_by_strip:
            dedicated = self._binned[strip] * (self._binned[strip] < _OWN_BINS)
            self._uses_by_strip[key] = _prefix_counts(
                dedicated, self._lengths[strip].max() + 1, 0
            )
        counts = self._uses_by_strip[key]
        positions = np.arange(_HEAD_LENGTH)
        return [
            counts.take(positions + shift, 0, mode="clip")
            for shift in (-reach, reach + 1)
        ]


class _SymbolParts:
    """Index of the distinct parts of binned texts. A part is a symbol with its first k positions.

    Attributes:
        count: Number of distinct parts.
        by_position: One column per text, holding the part that ends at each position.
        by_symbol: One column per text, holding the longest part for each of its symbols.
    """

    def __init__(self, binned: np.ndarray):
        (num_texts, self.width), (text_idx, positions) = binned.shape, np.nonzero(
            binned
        )
        ordered = np.sort(
            (text_idx * _BINS + binned[text_idx, positions]) * self.width + positions
        )
        runs, positions = np.divmod(ordered, self.width)
        starts = np.flatnonzero(np.diff(runs, prepend=-1))
        (text_idx, bins), counts = np.divmod(runs[starts], _BINS), np.diff(
            starts, append=len(runs)
        )

        # Each step extends a batch of parts by one position. Part 0 is the empty part; the others
        # are numbered in order of first occurrence in the texts.
        parts = np.zeros(len(starts), np.int64)
        self.count = 1
        self._steps = []
        self.by_position = np.zeros((self.width, num_texts), np.int64)
        for depth in range(counts.max()):
            active = np.flatnonzero(counts > depth)
            shape = (self.count, self.width, _BINS)
            last_pos = positions[starts[active] + depth]
            keys = np.ravel_multi_index((parts[active], last_pos, bins[active]), shape)
            _, firsts, part_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            part_ids = self.count + np.argsort(np.argsort(firsts))[part_ids]
            parts[active] = self.by_position[last_pos, text_idx[active]] = part_ids
            for batch in np.array_split(
                np.sort(firsts), len(firsts) // _TABLE_ROWS_AT_ONCE + 1
            ):
                text = text_idx[active[batch[0]]]
                span = slice(self.count, self.count + len(batch))
                self._steps.append(
                    (text, (span, *np.unravel_index(keys[batch], shape)))
                )
                self.count = span.stop
        self.by_symbol = _slots(num_texts, text_idx, parts)

    def matches(self, lower: np.ndarray, upper: np.ndarray, texts: int) -> np.ndarray:
        """Count the matches of each part in each candidate.

        Args:
            lower: The candidates' ``_prefix_counts`` at the start of each window.
            upper: The candidates' ``_prefix_counts`` at the end of each window.
            texts: Number of leading texts whose parts are evaluated.
        """
        table = self._new_table(lower.shape[-1])
        for span, parents, _, hits in self._hits(lower, upper, texts):
            np.add(table.take(parents, 0), hits, table[span])
        return table

    def _hits(
        self, lower: np.ndarray, upper: np.ndarray, texts: int
    ) -> Iterator[tuple]:
        """Yield batches of parts with their parents, last positions and match flags there.

        A part consumes a candidate's occurrences of its symbol in order, so it only needs the
        number already consumed or skipped, and the number before each window bound.
        """
        num_bins = lower.shape[1]
        consumed = self._new_table(lower.shape[-1])
        lower, upper = (
            counts.reshape(-1, counts.shape[-1]) for counts in (lower, upper)
        )
        for span, parents, pos, symbols in (
            step for text, step in self._steps if text < texts
        ):
            cells = pos * num_bins + symbols * (symbols < num_bins)
            next_occurrence = np.maximum(
                lower.take(cells, 0), consumed.take(parents, 0)
            )
            hits = (next_occurrence < upper.take(cells, 0)).view(np.uint8)
            np.add(next_occurrence, hits, consumed[span])
            yield span, parents, pos, hits

    def _new_table(self, num_candidates: int) -> np.ndarray:
        table = np.empty((self.count, num_candidates), np.uint8)
        table[0] = 0
        return table


class _Heads(_SymbolParts):
    """Part index over the texts' heads, used to recover the first matched symbols of a pair."""

    def __init__(self, binned: np.ndarray):
        heads = np.pad(binned, [(0, 0), (0, _HEAD_LENGTH)])[:, :_HEAD_LENGTH]
        super().__init__(heads)

        # For each half of a head and each 8-bit mask, pack the selected symbols as hex digits.
        digits = np.uint32(heads % 16).T.reshape(2, 8, -1, 1)
        self._choices = np.zeros((2, len(heads), 256), np.uint32)
        for bit in range(8):
            suffixes = self._choices[..., : 1 << bit]
            self._choices[..., 1 << bit : 2 << bit] = suffixes << 4 | digits[:, 7 - bit]

    def bits(self, lower: np.ndarray, upper: np.ndarray, texts: int) -> np.ndarray:
        """Return a table of match bits by part and candidate.

        If a part's last position matches, its bit within that half of the head is set.
        """
        table = self._new_table(lower.shape[-1])
        for span, _, pos, hits in self._hits(lower, upper, texts):
            np.multiply(hits, np.uint8(128 >> pos % 8)[:, None], table[span])
        return table

    def matched(
        self, bits: np.ndarray, strip: slice, texts: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched symbols as hex digits, and their count, for the given strip cells."""
        halves, offsets = [], texts * 256
        for slots, packed in zip(
            np.split(self.by_position[:, strip], 2), self._choices[:, strip]
        ):
            match_masks = _sum_parts(bits, slots).take(cells)
            halves.append(
                (packed.take(offsets + match_masks), np.bitwise_count(match_masks))
            )
        (first, first_count), (second, second_count) = halves
        return np.uint64(second) << 4 * first_count | first, first_count + second_count


def create_panel(
    measure: SimilarityMeasure, cutoffs: Sequence[float], rows: np.ndarray
) -> Panel:
    """Create the panel implementation for the given measure."""
    panel_cls = {JaroWinkler: JaroWinklerPanel, Jaccard: JaccardPanel}.get(
        type(measure), Panel
    )
    return panel_cls(measure, cutoffs, rows)


def _rank_by_frequency(texts: Sequences, symbols: np.ndarray) -> np.ndarray:
    """Rank every symbol of ``texts`` by descending frequency in ``symbols``."""
    return np.argsort(np.argsort(-np.bincount(symbols, minlength=texts.kinds)))


@cache
def _compute_match_bounds(cutoff: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum matches and exclusive transposition limits for a Jaro-Winkler cutoff.

    Both are indexed by common prefix length (0, 1 or any) and the two text lengths. The
    transposition limits are also indexed by match count.
    """
    lengths = np.arange(MAX_SHORT_LENGTH + 1).clip(1)
    ratios = min_match_ratios(cutoff)[[0, 1, MAX_PREFIX]]
    min_ratio, len_a, len_b, matches = np.ix_(
        ratios, lengths, lengths, range(MAX_SHORT_LENGTH + 1)
    )
    max_transpositions = np.floor(
        matches * (matches / len_a + matches / len_b - min_ratio)
    )
    limits = np.uint8((max_transpositions + 1).clip(0, matches))
    return np.uint8(np.count_nonzero(limits == 0, axis=-1)), limits


def _prefix_counts(
    binned: np.ndarray, width: int, shifts: np.ndarray | int
) -> np.ndarray:
    """Count the occurrences before each of ``width`` shifted positions, per bin and text."""
    text_idx, positions = np.nonzero(binned)
    counts = np.zeros((width + 1, int(binned.max()) + 1, len(binned)), np.uint8)
    start_pos = (positions + 1 - np.broadcast_to(shifts, len(binned))[text_idx]).clip(
        0, width
    )
    cells = np.ravel_multi_index(
        (start_pos, binned[text_idx, positions], text_idx), counts.shape
    )
    np.add.at(counts.reshape(-1), cells, np.uint8(1))
    for position in range(1, width):
        counts[position] += counts[position - 1]
    return counts[:width]


def _position_masks(
    texts: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a position bitmask per symbol and text, and the offset of each symbol's masks."""
    text_idx, positions = np.nonzero(texts)
    symbols = texts[text_idx, positions]
    is_used = np.bincount(symbols, minlength=vocab_size) > 0
    offsets = np.cumsum(is_used) * is_used * len(texts)
    masks = np.zeros(
        offsets.max() + len(texts), np.min_scalar_type(2 ** texts.shape[1] - 1)
    )
    np.add.at(masks, offsets[symbols] + text_idx, 1 << positions.astype(masks.dtype))
    return masks, offsets


def _match(
    masks: np.ndarray,
    offsets: np.ndarray,
    row: np.ndarray,
    col: np.ndarray,
    reach: np.ndarray,
) -> np.ndarray:
    """Count the Jaro matches and out-of-order matches of each pair.

    Args:
        masks: The candidates' position bitmasks.
        offsets: Offset into ``masks`` of each row symbol, indexed by position and row.
        row: Row index of each pair. Must be sorted in ascending order.
        col: Candidate index of each pair.
        reach: Radius of the match window.
    """
    pairs_per_row = np.bincount(row, minlength=offsets.shape[1])
    reach = reach.astype(masks.dtype)
    windows = (2 << reach) - 1
    unmatched = ~np.zeros(len(row), masks.dtype)
    steps = []
    for position, row_offsets in enumerate(offsets):
        cells = row_offsets.repeat(pairs_per_row)
        cells += col
        occurrences = masks.take(cells, mode="wrap")
        available = occurrences & windows
        available &= unmatched
        steps.append((occurrences, available != 0))
        available &= -available
        unmatched ^= available
        windows += windows + (position < reach)

    # The row's k-th match is in order if the candidate's k-th matched position has the same symbol.
    pending = ~unmatched
    in_order = np.zeros_like(unmatched)
    matches = np.bitwise_count(pending)
    for occurrences, matched in steps:
        remaining = pending - matched
        remaining &= pending
        pending ^= remaining
        pending &= occurrences
        in_order |= pending
        pending = remaining
    return np.stack([matches, matches - np.bitwise_count(in_order)])


def _count_differing_digits(
    a: np.ndarray, len_a: np.ndarray, b: np.ndarray, len_b: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance over the lowest ``min(len_a, len_b)`` hex digits."""
    diff = a ^ b
    diff |= diff >> 2
    diff |= diff >> 1
    return np.bitwise_count(diff & _HEX_DIGIT_MASKS.take(np.minimum(len_a, len_b)))


def _slots(num_texts: int, text_idx: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Arrange parts into one zero-padded column per text. ``text_idx`` must be ascending."""
    slot_idx = (
        np.arange(len(text_idx)) - text_idx.searchsorted(np.arange(num_texts))[text_idx]
    )
    slots = np.zeros((slot_idx.max(initial=0) + 1, num_texts), np.int64)
    slots[slot_idx, text_idx] = parts
    return slots


def _sum_parts(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    total = np.empty((slots.shape[1], table.shape[1]), table.dtype)
    for start in range(0, len(total), _TABLE_ROWS_AT_ONCE):
        batch = slice(start, start + _TABLE_ROWS_AT_ONCE)
        sums = table.take(slots[0, batch], 0, total[batch], "clip")
        remaining = slots[1:, batch]
        for parts in remaining[remaining.any(axis=1)]:
            sums += table.take(parts, 0)
    return total
