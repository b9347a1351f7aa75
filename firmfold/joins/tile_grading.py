"""Compare the pairs in each tile within a task, without materializing them as rows.

Almost all pairs in a large block are obvious non-matches, and emitting a row for each would cost
far more than pruning it. Each task therefore filters its tiles with lossless bounds, compares the
remaining pairs, and returns only what the caller needs: matches, counts, links or best matches.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from firmfold.columns import ID, NAME, RECORDS
from firmfold.functions.local_graphs import dense_ranks
from firmfold.functions.sequences import FLOAT32_TOLERANCE, Sequences
from firmfold.joins.packs import PairComparator, Pack
from firmfold.joins.tiles import IS_CUT, TASK, TILE, Tiling
from firmfold.limits import TILE_ROWS
from firmfold.settings import Comparison, Pattern, all_patterns

# A match criterion: the comparisons to evaluate and the patterns that count as a match.
Criterion = tuple[Sequence[Comparison], Collection[Pattern]]

_PATTERN = "_pattern"

# Rows may be wide, so limit the number of pairs whose values are held in memory at once.
_OUTPUT_BATCH_SIZE = 4_096


def tile_pairs(
    tiling: Tiling, comparisons: Sequence[Comparison], patterns: Collection[Pattern]
) -> DataFrame:
    """Return pairs matching any of ``patterns``, with all ``_l``, ``_r`` and gamma columns."""
    comparator = PairComparator(comparisons, patterns)
    columns = tiling.rows.columns
    is_self_join = tiling.others is None

    def generate_pairs(pack: Pack) -> Iterator[dict]:
        id_ranks = dense_ranks([pack.rows[ID]])
        for left, right, pattern_ids in comparator.graded_pairs(pack):
            swap = (id_ranks[left] > id_ranks[right]) & is_self_join
            left, right = np.where(swap, right, left), np.where(swap, left, right)
            for start in range(0, len(left), _OUTPUT_BATCH_SIZE):
                batch_slice = slice(start, start + _OUTPUT_BATCH_SIZE)
                values = _pair_values(
                    pack, columns, left[batch_slice], right[batch_slice]
                )
                yield {**values, _PATTERN: pattern_ids[batch_slice]}

    schema = _pair_schema(tiling, columns).add(_PATTERN, "integer")
    return _with_gammas(_apply_per_pack(tiling, generate_pairs, schema), comparisons)


def tile_counts(tiling: Tiling, comparisons: Sequence[Comparison]) -> DataFrame:
    """Return partial record pair counts (``pairs``) by gamma pattern for tiles of spellings."""
    comparator = PairComparator(comparisons, set(all_patterns(comparisons)))

    def count_pairs(pack: Pack) -> Iterator[dict]:
        counts = comparator.counts(pack)
        pattern_ids = np.flatnonzero(counts)
        yield {_PATTERN: pattern_ids.astype(np.int32), "pairs": counts[pattern_ids]}

    schema = StructType().add(_PATTERN, "integer").add("pairs", "long")
    return _with_gammas(_apply_per_pack(tiling, count_pairs, schema), comparisons)


def tile_links(tiling: Tiling, criteria: Mapping[int, Criterion]) -> DataFrame:
    """Return id pairs for each ``criterion`` that span the connected components of its matches.

    Rows that are already connected are not compared, so even a tile with dense matches is cheap
    to process and returns no more links than it has rows. All criteria share one shuffle.
    """
    comparators = {i: PairComparator(*criterion) for i, criterion in criteria.items()}

    def link_to_roots(pack: Pack, criterion_id: int) -> dict:
        roots, matched = comparators[criterion_id].links(pack)
        ids = _pair_values(pack, [ID], roots, matched)
        return {**ids, "criterion": np.full(len(matched), criterion_id, np.int32)}

    schema = _pair_schema(tiling, [ID]).add("criterion", "integer")
    return _apply_per_pack(
        tiling, lambda pack: (link_to_roots(pack, i) for i in comparators), schema
    )


def tile_best_matches(
    tiling: Tiling, comparisons: Sequence[Comparison], scores: Mapping[Pattern, float]
) -> DataFrame:
    """Return the best match (``_r``) per row (``_l``) and tile: highest score, then lowest id."""
    comparator = PairComparator(comparisons, scores)
    is_self_join = tiling.others is None
    pattern_scores = [
        scores.get(pattern, -math.inf) for pattern in all_patterns(comparisons)
    ]
    score_ranks = np.unique(pattern_scores, return_inverse=True)[1]

    def select_best_matches(pack: Pack) -> Iterator[dict]:
        descending_id_order = np.argsort(-dense_ranks([pack.rows[ID]]))
        id_ranks = np.argsort(descending_id_order)

        # Encode (score rank, id rank, pattern) as one integer that orders a row's candidates and
        # can be decoded to recover the best match and its pattern.
        dims = (len(score_ranks), len(pack.rows), len(score_ranks))
        best_keys = np.full(len(pack.rows), -1)
        for left, right, pattern_ids in comparator.graded_pairs(pack):
            for source, candidate in (
                [(left, right), (right, left)] if is_self_join else [(left, right)]
            ):
                key_parts = score_ranks[pattern_ids], id_ranks[candidate], pattern_ids
                np.maximum.at(best_keys, source, np.ravel_multi_index(key_parts, dims))
        matched = np.flatnonzero(best_keys >= 0)
        _, best_id_ranks, pattern_ids = np.unravel_index(best_keys[matched], dims)
        ids = _pair_values(pack, [ID], matched, descending_id_order[best_id_ranks])
        yield {**ids, _PATTERN: pattern_ids.astype(np.int32)}

    schema = _pair_schema(tiling, [ID]).add(_PATTERN, "integer")
    return _with_gammas(
        _apply_per_pack(tiling, select_best_matches, schema), comparisons
    )


def tile_edit_candidates(tiling: Tiling, max_edits: int) -> DataFrame:
    """Return candidate pairs whose names share enough characters to be within ``max_edits``."""
    columns = tiling.rows.columns

    def generate_candidates(pack: Pack) -> Iterator[dict]:
        names = Sequences.of_characters(pack.rows[NAME])
        min_overlap = np.float32(names.lengths - max_edits - FLOAT32_TOLERANCE)
        for slab in pack.slabs():
            left_lengths = names.lengths[slab.rows]
            right_lengths = names.lengths[slab.columns]
            if (
                max(
                    left_lengths.min() - right_lengths.max(),
                    right_lengths.min() - left_lengths.max(),
                )
                > max_edits
            ):
                continue
            max_overlap = names.most_shared(slab.rows, slab.columns)
            threshold = np.maximum(
                min_overlap[slab.columns], min_overlap[slab.rows].min()
            )
            cells = np.flatnonzero(slab.paired & (max_overlap >= threshold))
            left, right = slab.row_numbers(cells)
            if (is_candidate := max_overlap.take(cells) >= min_overlap[left]).any():
                yield _pair_values(
                    pack, columns, left[is_candidate], right[is_candidate]
                )

    return _apply_per_pack(tiling, generate_candidates, _pair_schema(tiling, columns))


def _apply_per_pack(
    tiling: Tiling, func: Callable[[Pack], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to all tiles, batching small tiles into packs to amortize call overhead."""
    tile_keys = tiling.identity

    def process_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.record_batch, func(Pack(pa.concat_batches(list(batches)), tile_keys))
        )

    tiled = reduce(DataFrame.unionByName, tiling.placed())
    nested_keys = [
        name
        for name in tile_keys
        if not isinstance(tiled.schema[name].dataType, AtomicType)
    ]
    packs_per_task = math.ceil(
        tiling.row_count / tiling.tasks / TILE_ROWS.of(tiled.sparkSession)
    )
    pack_id = F.expr(
        f"if({IS_CUT}, {TILE}, pmod({TILE}, {tiling.tasks * max(packs_per_task, 1)}))"
    )
    packed = tiled.withColumns(
        {"_pack": pack_id, **{name: F.to_json(name) for name in nested_keys}}
    )
    return (
        tiling.deal_out(packed)
        .groupBy("_pack", TASK)
        .applyInArrow(process_pack, schema)
    )


def _pair_values(
    pack: Pack, columns: Sequence[str], left: np.ndarray, right: np.ndarray
) -> dict:
    sides = {"l": left, "r": right}
    return {
        f"{name}_{s}": pack.rows[name].take(sides[s]) for name in columns for s in sides
    }


def _pair_schema(tiling: Tiling, columns: Sequence[str]) -> StructType:
    schema = StructType()
    for name in columns:
        for side in "lr":
            schema.add(f"{name}_{side}", tiling.rows.schema[name].dataType)
    return schema


def _with_gammas(df: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    level_counts = [len(comparison.levels) for comparison in comparisons]
    gammas = {
        c.gamma_column: F.expr(
            f"int({_PATTERN} div {math.prod(level_counts[i + 1 :])} % {level_counts[i]})"
        )
        for i, c in enumerate(comparisons)
    }
    return df.withColumns(gammas).drop(_PATTERN)
