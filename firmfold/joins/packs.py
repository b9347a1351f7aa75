"""Per-task processing of a pack of tiles: prefilter the pairs, then compare the remaining ones."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmfold.columns import NAME, RECORDS
from firmfold.functions.local_graphs import dense_ranks, union_components
from firmfold.functions.measures import (
    PrefixMatch,
    ExactMatch,
    JaroWinkler,
    SimilarityMeasure,
)
from firmfold.functions.panels import create_panel
from firmfold.functions.sequences import MAX_SHORT_LENGTH
from firmfold.functions.similarity import BATCH_MEASURES
from firmfold.joins.tiles import BOTH, LEFT, RIGHT, SIDE
from firmfold.settings import CONTINUES, EXACT, Comparison, Pattern, all_patterns

# Pairs are prefiltered in slabs that fit in the CPU cache, and compared in batches large enough to
# amortize numpy call overhead.
_SLAB_ROWS, _SLAB_COLUMNS = 512, 512
_BATCH_PAIRS = 20_000
_FIRST_PART_PAIRS = 4_000

# Linking: the number of partners compared in the first step, its growth factor per step, and the
# minimum size at which a connected component skips its internal pairs after a step.
_FIRST_PARTNERS = 128
_PARTNER_GROWTH = 4
_SMALLEST_GROUP = 32

# Minimum rows and partners for panel-based counting to be worthwhile. It keeps one counter per
# combination of check outcomes, so the number of combinations is capped.
_LEAST_PANEL_ROWS = 1_024
_LEAST_PANEL_PARTNERS = 256
_MOST_OUTCOMES = 1 << 16

# A panel is compared with up to _PANEL_COLUMNS partners at a time, one strip of rows after another.
# Fewer partners are used if a lookup table would grow too large.
_MOST_PANEL_ROWS = 20_000
_PANEL_COLUMNS = 1_024
_STRIP_ROWS = 1_024
_MOST_TABLE_CELLS = 30_000_000

_MEASURES = {EXACT: ExactMatch, CONTINUES: PrefixMatch, **BATCH_MEASURES}

# Parallel arrays with one entry per pair: left row indices, right row indices, and any flags.
_Batch = list[np.ndarray]
_PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Slab(NamedTuple):
    """Two arrays of row indices into a pack, with a boolean matrix marking which form a pair."""

    rows: np.ndarray
    columns: np.ndarray
    paired: np.ndarray

    def row_numbers(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert indices into the flattened matrix to left and right row indices."""
        row_idx = flat_indices // self.paired.shape[1]
        col_idx = flat_indices - row_idx * self.paired.shape[1]
        return self.rows[row_idx], self.columns[col_idx]


class PanelRows(NamedTuple):
    """Row indices into a pack, with the start of each row's partner range and their shared end."""

    rows: np.ndarray
    firsts: np.ndarray
    end: int

    def strips(self, columns: np.ndarray) -> Iterator[tuple[slice, Slab]]:
        """Yield each slice of the panel's rows with its slab against the given partners."""
        for start in range(
            0, self.firsts.searchsorted(columns[-1], "right"), _STRIP_ROWS
        ):
            row_slice = slice(start, start + _STRIP_ROWS)
            rows = self.rows[row_slice]
            partner_starts = self.firsts[row_slice]
            if partner_starts[-1] <= columns[0]:
                yield row_slice, Slab(
                    rows, columns, np.ones((len(rows), len(columns)), bool)
                )
            else:
                yield row_slice, Slab(
                    rows,
                    columns,
                    np.int32(columns) >= np.int32(partner_starts)[:, None],
                )


class Pack:
    """The rows of one or more complete tiles, sorted so each row's partners are contiguous.

    A row's partners are the rows it is paired with. They are sorted by name length to minimize
    padding within a slab.
    """

    def __init__(self, rows: pa.RecordBatch, tile_columns: Sequence[str]):
        tile = dense_ranks([rows[name] for name in tile_columns])
        side = rows[SIDE].to_numpy()
        lengths = np.zeros(len(rows))
        if NAME in rows.schema.names:
            lengths = (
                pc.utf8_length(rows[NAME].cast(pa.large_string()))
                .fill_null(0)
                .to_numpy()
            )
        order = np.lexsort((lengths, side, tile))
        self.rows = rows.take(order)
        tile = tile[order]
        side = side[order]
        self._lengths, self._measures = lengths[order], {}
        self._tile, self._side = tile, side

        end = np.searchsorted(tile, tile, side="right")
        right_counts = np.bincount(tile[side == RIGHT], minlength=len(tile))[tile]
        has_duplicates = (
            self.rows[RECORDS].to_numpy() > 1 if RECORDS in rows.schema.names else False
        )
        self_join_start = np.arange(len(rows)) + 1 - has_duplicates
        first = np.select(
            [side == BOTH, side == LEFT], [self_join_start, end - right_counts], end
        )
        self._first_partner = first.astype(np.int32)
        self._end_of_partners = end.astype(np.int32)

    def measure(self, column: str, name: str) -> SimilarityMeasure:
        """Return the named similarity measure for a column, cached for reuse across comparators."""
        if (column, name) not in self._measures:
            self._measures[column, name] = _MEASURES[name](self.rows[column])
        return self._measures[column, name]

    def is_on_names(self, measure: SimilarityMeasure) -> bool:
        """Check whether a cached measure uses the name column, whose length is the sort key."""
        return any(
            cached is measure and key[0] == NAME
            for key, cached in self._measures.items()
        )

    def slabs(self) -> Iterator[Slab]:
        """Yield slabs that cover every pair in every tile exactly once."""
        for rows, columns in self._strips():
            yield from self._slabs_of(rows, columns)

    def split_off_panels(self) -> tuple[list[PanelRows], "Pack"]:
        """Return panels for the short-name pairs in large tiles, and a pack with all other pairs.

        Each pair is assigned to the row with the shorter name, because that name has fewer parts.
        """
        side = self._side
        lengths = self._lengths.astype(np.int64)
        side_prefix, partner_prefix = (
            (3 * np.int64(self._tile) + 1 + s) << 32 for s in (side, -side)
        )
        sort_keys = side_prefix + lengths
        cross_join_start = sort_keys.searchsorted(
            partner_prefix + lengths + (side == RIGHT)
        )
        first = np.where(side == BOTH, self._first_partner, cross_join_start)
        short_end, end = (
            sort_keys.searchsorted(partner_prefix + limit)
            for limit in (MAX_SHORT_LENGTH + 1, 1 << 32)
        )

        panels = []
        eligible = np.flatnonzero((lengths > 0) & (first < short_end))
        _, starts, sizes = np.unique(
            side_prefix[eligible], return_index=True, return_counts=True
        )
        for start, size in np.column_stack([starts, sizes])[sizes >= _LEAST_PANEL_ROWS]:
            for rows in np.array_split(
                eligible[start : start + size], -(-size // _MOST_PANEL_ROWS)
            ):
                panel = PanelRows(rows, first[rows], short_end[rows[0]])
                if panel.end - panel.firsts[0] >= _LEAST_PANEL_PARTNERS:
                    panels.append(panel)
                    first[rows] = panel.end
        if not panels:
            return [], self
        remainder = copy(self)
        remainder._first_partner, remainder._end_of_partners = first.astype(
            np.int32
        ), end.astype(np.int32)
        return panels, remainder

    def partner_lists(self, panel: PanelRows, table_rows: int) -> Iterator[np.ndarray]:
        """Yield a panel's partners in chunks sized for a lookup table with ``table_rows`` rows.

        Partners with the same Jaro match window are cheaper to compare together, so large groups of
        them get their own chunks.
        """
        partners = np.arange(panel.firsts[0], panel.end)
        sizes = np.unique(self._lengths[partners] // 2, return_counts=True)[1]
        split_points = np.cumsum(sizes[:-1])[
            np.maximum(sizes[:-1], sizes[1:]) >= _LEAST_PANEL_PARTNERS
        ]
        chunk_size = min(math.ceil(_MOST_TABLE_CELLS / table_rows), _PANEL_COLUMNS)
        for group in np.split(partners, split_points):
            yield from np.array_split(group, math.ceil(len(group) / chunk_size))

    def linking_steps(self, components: np.ndarray) -> Iterator[Iterator[Slab]]:
        """Yield the slabs for each linking step, skipping only pairs within a multi-row component.

        components: the component id of each row. The caller merges them in place between steps.
        """
        narrow_slabs = []
        for rows, columns in self._strips():
            if len(columns) <= 2 * _SLAB_COLUMNS:
                narrow_slabs.append(self._slabs_of(rows, columns))
                continue
            similar_length_idx = np.argmax(
                self._lengths[columns] >= np.median(self._lengths[rows])
            )
            columns = np.roll(columns, -similar_length_idx)
            step_size = _FIRST_PARTNERS
            while len(rows) and len(columns):
                yield self._slabs_of(rows, columns[:step_size])
                columns = columns[step_size:]
                step_size = step_size * _PARTNER_GROWTH
                largest = np.bincount(components[rows]).argmax()
                if (in_largest := components[rows] == largest).sum() >= _SMALLEST_GROUP:
                    yield self._slabs_of(
                        rows[in_largest], columns[components[columns] != largest]
                    )
                    rows = rows[~in_largest]
        yield chain.from_iterable(narrow_slabs)

    def _strips(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of adjacent rows that have partners, with the range covering those partners."""
        first = self._first_partner
        end = self._end_of_partners
        for start in range(0, len(self.rows), _SLAB_ROWS):
            rows = np.arange(start, min(start + _SLAB_ROWS, len(self.rows)))
            if len(rows := rows[first[rows] < end[rows]]):
                yield rows, np.arange(
                    first[rows].min(), end[rows].max(), dtype=np.int64
                )

    def _slabs_of(self, rows: np.ndarray, columns: np.ndarray) -> Iterator[Slab]:
        first = self._first_partner[rows, None]
        end = self._end_of_partners[rows, None]
        width = _SLAB_COLUMNS * (_SLAB_ROWS // len(rows))
        for offset in range(0, len(columns), width):
            chunk = columns[offset : offset + width]
            if first.max() <= chunk.min() and chunk.max() < end.min():
                yield Slab(rows, chunk, np.ones((len(rows), len(chunk)), bool))
            else:
                yield Slab(
                    rows, chunk, (np.int32(chunk) >= first) & (np.int32(chunk) < end)
                )

    def record_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the record pairs represented by each pair of spellings, including self-pairs."""
        left_counts = self._copies[left]
        right_counts = self._copies[right]
        pair_counts = left_counts * right_counts
        self_pairs = np.flatnonzero(left == right)
        pair_counts[self_pairs] = (
            pair_counts[self_pairs] - left_counts[self_pairs]
        ) // 2
        return pair_counts

    def record_pairs_in(self, slab: Slab) -> int:
        """Sum ``record_pairs`` over a slab from ``slabs``, using its partner ranges."""
        first, end = (
            bound[slab.rows].clip(slab.columns[0], slab.columns[-1] + 1)
            for bound in (self._first_partner, self._end_of_partners)
        )
        return self._record_pairs_in_ranges(slab.rows, first, end)

    def record_pairs_of(self, panel: PanelRows) -> int:
        """Sum ``record_pairs`` over a panel."""
        return self._record_pairs_in_ranges(*panel)

    def _record_pairs_in_ranges(
        self, rows: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> int:
        record_counts = self._copies[rows]
        self_paired_counts = record_counts[(first <= rows) & (rows < end)]
        partner_counts = self._copies_before[end] - self._copies_before[first]
        return (
            record_counts @ partner_counts
            - self_paired_counts @ (self_paired_counts + 1) // 2
        )

    @cached_property
    def _copies(self) -> np.ndarray:
        return self.rows[RECORDS].to_numpy().astype(np.int64)

    @cached_property
    def _copies_before(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._copies))


class ComparedPairs(NamedTuple):
    """The left and right row indices of each pair, and its pattern's index in ``all_patterns``."""

    left: np.ndarray
    right: np.ndarray
    patterns: np.ndarray


class _TestedLevel(NamedTuple):
    comparison: int
    gamma: int
    cutoff: float


@dataclass
class _MeasureCheck:
    """A similarity measure on one column, computed once for all comparison levels that use it."""

    measure: SimilarityMeasure
    levels: list[_TestedLevel] = field(default_factory=list)

    @property
    def cutoffs(self) -> list[float]:
        """The thresholds at which the check's outcome changes, in ascending order."""
        if isinstance(self.measure, ExactMatch | PrefixMatch):
            return [1]
        return sorted({level.cutoff for level in self.levels})

    def may_pass(self, slab: Slab) -> np.ndarray:
        min_cutoff = min(level.cutoff for level in self.levels)
        candidate_mask = self.measure.may_reach(min_cutoff, slab.rows, slab.columns)
        if isinstance(self.measure, JaroWinkler):
            return self.measure.narrow(
                candidate_mask & slab.paired, min_cutoff, slab.rows, slab.columns
            )
        return candidate_mask

    def passes_throughout(self, slab: Slab, candidate_mask: np.ndarray) -> bool:
        return (
            isinstance(self.measure, ExactMatch)
            and (candidate_mask >= slab.paired).all()
        )

    def serves(self, comparison: int) -> bool:
        return any(level.comparison == comparison for level in self.levels)


class PairComparator:
    """Finds the pairs in a pack that have one of the target comparison patterns.

    Levels below a comparison's lowest target level are not evaluated. Their pairs fall through to
    level 0, which is not a target either.
    """

    def __init__(
        self, comparisons: Sequence[Comparison], target_patterns: Collection[Pattern]
    ):
        self._comparisons = comparisons
        self._is_wanted = np.array(
            [pattern in target_patterns for pattern in all_patterns(comparisons)]
        )
        self._lowest_gammas = [min(gammas) for gammas in zip(*target_patterns)]

    def graded_pairs(self, pack: Pack) -> Iterator[ComparedPairs]:
        """Yield batches of pairs that have a target pattern."""
        if not self._is_wanted.any():
            return
        checks = self._tests_on(pack)
        yield from self._wanted(
            _concat_into_batches(self._screened_pairs(pack.slabs(), checks)), checks
        )

    def links(self, pack: Pack) -> tuple[np.ndarray, np.ndarray]:
        """Return the component root and row index of every row in a pair with a target pattern.

        The root is the lowest row index connected through such pairs. Pairs that are already
        connected are not compared, and in large components they skip prefiltering too.
        """
        roots = np.arange(len(pack.rows), dtype=np.int32)
        matched = np.zeros(len(pack.rows), bool)

        def is_unlinked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.where(matched[left], roots[left], -1) != roots[right]

        def drop_linked_pairs(slabs: Iterator[Slab]) -> Iterator[Slab]:
            for rows, columns, pair_mask in slabs:
                if (
                    unlinked_mask := pair_mask & is_unlinked(rows[:, None], columns)
                ).any():
                    yield Slab(rows, columns, unlinked_mask)

        if self._is_wanted.any():
            checks = self._tests_on(pack)
            for slabs in pack.linking_steps(roots):
                batches = _concat_into_batches(
                    self._screened_pairs(drop_linked_pairs(slabs), checks)
                )
                unlinked_batches = _still_needed(batches, is_unlinked)
                for left, right, _ in self._wanted(unlinked_batches, checks):
                    matched[left] = matched[right] = True
                    union_components(roots, left, right)
        return roots[matched], np.flatnonzero(matched)

    def counts(self, pack: Pack) -> np.ndarray:
        """Count the record pairs with each target pattern in a pack of spellings."""
        checks = self._tests_on(pack)
        counts = np.zeros(len(self._is_wanted), np.int64)
        if _can_use_panels(pack, checks):
            panels, pack = pack.split_off_panels()
            for panel in panels:
                np.add.at(
                    counts,
                    self._outcome_patterns(checks),
                    _count_outcomes(pack, panel, checks),
                )
        for left, right, weights, *candidate_masks in _concat_into_batches(
            _iter_weighted_pairs(pack, checks)
        ):
            np.add.at(
                counts, self._patterns(left, right, checks, candidate_masks), weights
            )
        return counts * self._is_wanted

    def _outcome_patterns(self, checks: Sequence[_MeasureCheck]) -> np.ndarray:
        """Map each combination of check outcomes (number of cutoffs met) to its pattern index."""
        similarity_grids = np.meshgrid(
            *([0, *check.cutoffs] for check in checks), indexing="ij"
        )
        gammas = np.zeros((len(self._comparisons), similarity_grids[0].size), np.int32)
        for check, similarity in zip(checks, similarity_grids):
            for comparison, gamma, cutoff in check.levels:
                passed = similarity.ravel() >= cutoff
                gammas[comparison][passed] = gammas[comparison][passed].clip(min=gamma)
        return np.ravel_multi_index(gammas, [len(c.levels) for c in self._comparisons])

    def _tests_on(self, pack: Pack) -> list[_MeasureCheck]:
        checks: dict[tuple[str, str], _MeasureCheck] = {}
        for comparison_idx, comparison in enumerate(self._comparisons):
            for gamma, level in comparison.numbered_levels:
                if gamma >= self._lowest_gammas[comparison_idx]:
                    column = level.column or comparison.column
                    if (key := (column, level.measure)) not in checks:
                        checks[key] = _MeasureCheck(pack.measure(*key))
                    checks[key].levels.append(
                        _TestedLevel(comparison_idx, gamma, level.cutoff)
                    )
        return list(checks.values())

    def _wanted(
        self, batches: Iterator[_Batch], checks: Sequence[_MeasureCheck]
    ) -> Iterator[ComparedPairs]:
        for left, right, *candidate_masks in batches:
            patterns = self._patterns(left, right, checks, candidate_masks)
            selected = (
                slice(None) if self._is_wanted.all() else self._is_wanted[patterns]
            )
            yield ComparedPairs(left[selected], right[selected], patterns[selected])

    def _screened_pairs(
        self, slabs: Iterator[Slab], checks: Sequence[_MeasureCheck]
    ) -> Iterator[_Batch]:
        """Prefilter each slab, yielding left and right row indices and a candidate mask per check."""
        required_comparisons = [
            i for i, min_gamma in enumerate(self._lowest_gammas) if min_gamma > 0
        ]
        for slab in slabs:
            candidate_masks, pair_mask = [
                check.may_pass(slab) for check in checks
            ], slab.paired
            for i in required_comparisons:
                comparison_masks = (
                    mask
                    for mask, check in zip(candidate_masks, checks)
                    if check.serves(i)
                )
                pair_mask &= reduce(np.logical_or, comparison_masks)
            flat_indices = np.flatnonzero(pair_mask)
            yield [
                *slab.row_numbers(flat_indices),
                *(mask.take(flat_indices) for mask in candidate_masks),
            ]

    def _patterns(
        self,
        left: np.ndarray,
        right: np.ndarray,
        checks: Sequence[_MeasureCheck],
        candidate_masks: Sequence[np.ndarray],
    ) -> np.ndarray:
        gammas = np.zeros((len(self._comparisons), len(left)), np.int32)
        for check, mask in zip(checks, candidate_masks):
            candidates = np.flatnonzero(mask)
            similarity = check.measure.between(left[candidates], right[candidates])
            for comparison, gamma, cutoff in check.levels:
                passed = candidates[similarity >= cutoff]
                gammas[comparison][passed] = gammas[comparison][passed].clip(min=gamma)
        patterns = gammas[0]
        for comparison, comparison_gammas in zip(self._comparisons[1:], gammas[1:]):
            patterns = patterns * len(comparison.levels) + comparison_gammas
        return patterns


def _can_use_panels(pack: Pack, checks: Sequence[_MeasureCheck]) -> bool:
    jaro_measures = (
        check.measure for check in checks if isinstance(check.measure, JaroWinkler)
    )
    num_outcomes = math.prod(len(check.cutoffs) + 1 for check in checks)
    return num_outcomes <= _MOST_OUTCOMES and all(map(pack.is_on_names, jaro_measures))


def _count_outcomes(
    pack: Pack, panel: PanelRows, checks: Sequence[_MeasureCheck]
) -> np.ndarray:
    """Count a panel's record pairs for each combination of check outcomes (number of cutoffs met).

    Most pairs match only on values shared by the whole block. That default outcome is counted by
    subtracting all other outcomes from the total.
    """
    sizes = [len(check.cutoffs) + 1 for check in checks]
    all_partners = slice(panel.firsts[0], panel.end)
    matches_all = [
        isinstance(check.measure, ExactMatch)
        and check.measure.may_reach(1, panel.rows[:1], all_partners).all()
        for check in checks
    ]
    default_outcome = int(np.ravel_multi_index(np.int64(matches_all), sizes))
    counts = np.zeros(math.prod(sizes), np.int64)
    measure_panels = [
        create_panel(check.measure, check.cutoffs, panel.rows) for check in checks
    ]
    for columns in pack.partner_lists(panel, max(p.part_count for p in measure_panels)):
        compare_fns = [p.against(columns) for p in measure_panels]
        for row_slice, slab in panel.strips(columns):
            outcomes = np.zeros(
                slab.paired.shape, np.min_scalar_type(max(len(counts) - 1, *sizes))
            )
            for size, compare_fn in zip(sizes, compare_fns):
                outcomes *= size
                outcomes += compare_fn(row_slice, slab.paired)
            flat_indices = np.flatnonzero((outcomes != default_outcome) & slab.paired)
            np.add.at(
                counts,
                outcomes.take(flat_indices),
                pack.record_pairs(*slab.row_numbers(flat_indices)),
            )
    counts[default_outcome] = pack.record_pairs_of(panel) - counts.sum()
    return counts


def _iter_weighted_pairs(
    pack: Pack, checks: Sequence[_MeasureCheck]
) -> Iterator[_Batch]:
    """Yield left and right row indices, record pair counts, and a candidate mask per check.

    Pairs in a slab that no check distinguishes all have the same pattern, so they are collapsed
    into one representative pair carrying their total weight.
    """
    for slab in pack.slabs():
        candidate_masks, needs_comparison = [
            check.may_pass(slab) for check in checks
        ], np.zeros_like(slab.paired)
        for check, mask in zip(checks, candidate_masks):
            if not check.passes_throughout(slab, mask):
                needs_comparison |= mask
        flat_indices, default_mask = (
            np.flatnonzero(slab.paired & needs_comparison),
            slab.paired & ~needs_comparison,
        )
        if default_mask.any():
            flat_indices = np.append(flat_indices, default_mask.argmax())
        left, right = slab.row_numbers(flat_indices)
        weights = pack.record_pairs(left, right)
        weights[-1:] += pack.record_pairs_in(slab) - weights.sum()
        yield [
            left,
            right,
            weights,
            *(mask.take(flat_indices) for mask in candidate_masks),
        ]


def _concat_into_batches(parts: Iterator[_Batch]) -> Iterator[_Batch]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0])
        if size >= _BATCH_PAIRS:
            yield (
                part
                if len(buffer) == 1
                else [np.concatenate(arrays) for arrays in zip(*buffer)]
            )
            buffer, size = [], 0
    if size:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def _still_needed(
    batches: Iterator[_Batch], pair_filter: _PairFilter
) -> Iterator[_Batch]:
    """Filter each batch, yielding a small sample first as it often makes most of the rest redundant."""
    for batch in batches:
        left, right, *_ = batch
        sample_mask = np.arange(len(left)) % max(len(left) // _FIRST_PART_PAIRS, 1) == 0
        for mask in (sample_mask, ~sample_mask):
            if len(selected := np.flatnonzero(mask & pair_filter(left, right))):
                yield [array[selected] for array in batch]
