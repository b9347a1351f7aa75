"""Edit-distance similarity join on names, with no false negatives.

The tiled strategy prefilters on shared characters and returns pairs directly to the caller.
However, each tile holds a copy of its rows, so replication grows with block size.

When tiling would shuffle more copies than a name has signatures, names are joined on signatures
instead. If a name is split into ``max_edits + 1`` segments, at least one survives that many edits
unchanged and at nearly the same position (Li et al., "Pass-Join", 2011). The index side is keyed by
its segments, the probe side by the substrings that could match a segment, and only names that share
a key are compared. Two names can share several keys, so deduplicating pairs costs another shuffle.

A common segment such as "ng ltd" occurs in a fixed fraction of all names, which would still make
the join quadratic. Removing the shared segment leaves two names within the same edit distance, so
hot blocks are recursively split on segments of the remainder while that prunes enough pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import NAME, NAME_L, NAME_R
from firmfold.joins.skew import join_lookup
from firmfold.joins.tile_grading import tile_edit_candidates
from firmfold.joins.tiles import (
    LengthBounds,
    Tiling,
    join_blocks,
    unique_pair_condition,
)
from firmfold.limits import TILE_ROWS
from firmfold.storage.scratch import materialize

_BLOCK = "_block"

# A block is hot if it exceeds the first fraction of the tile row limit. It is split only if that
# leaves less than the second fraction of its pairs.
_HOT_BLOCK_FRACTION = 1 / 4
_SPLIT_THRESHOLD_FRACTION = 1 / 4


def within_edit_distance(max_edits: int) -> str:
    """Return a SQL predicate for names within ``max_edits``, which exits early on distant pairs."""
    return f"levenshtein({NAME_L}, {NAME_R}, {max_edits}) >= 0"


def pairs_within_edits(
    rows: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    others: DataFrame | None = None,
) -> DataFrame:
    """Return the subset of ``all_pairs`` with equal keys and names at most ``max_edits`` apart."""
    length_bounds = LengthBounds(
        *(f"length({NAME}) + {offset}" for offset in (0, -max_edits, max_edits))
    )
    tiling = Tiling(rows, keys, others, length_bounds)
    if _is_tiling_cheaper(tiling, max_edits):
        return tile_edit_candidates(tiling, max_edits).filter(
            within_edit_distance(max_edits)
        )
    return pairs_by_signature(rows, keys, max_edits, others)


def _is_tiling_cheaper(tiling: Tiling, max_edits: int) -> bool:
    """Check whether tiling replicates no more rows than the first round of segmentation would."""
    if tiling.pair_count <= TILE_ROWS.of(tiling.rows.sparkSession) * tiling.row_count:
        return True
    num_segments = max_edits + 1
    one_table = tiling.others is None
    probes_per_row = sum(
        (max_edits**2 - diff**2) // 2 + num_segments
        for diff in _length_differences(max_edits, one_table)
    )
    probe_count = tiling.rows.count()
    index_count = probe_count if one_table else tiling.others.count()
    return (
        sum(side.count() for side in tiling.placed())
        <= probe_count * probes_per_row + index_count * num_segments
    )


def _length_differences(max_edits: int, one_table: bool) -> range:
    """Return the allowed values of probe name length minus indexed name length."""
    return range(0 if one_table else -max_edits, max_edits + 1)


def pairs_by_signature(
    rows: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    others: DataFrame | None = None,
) -> DataFrame:
    """Match distinct names by signature, then join the matches back to their rows."""
    key_names = [f"_rule_key{i}" for i in range(len(keys))]

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        aliased_cols = (f"`{name}` AS `{name}_{side}`" for name in df.columns)
        return df.selectExpr(
            *(f"{key} AS {name}" for key, name in zip(keys, key_names)), *aliased_cols
        )

    def select_distinct_names(df: DataFrame, name_col: str) -> DataFrame:
        return materialize(
            df.select(*key_names, F.col(name_col).alias(NAME)).distinct()
        )

    left = alias_side(rows, "l")
    right = alias_side(rows if others is None else others, "r")
    names = select_distinct_names(left, NAME_L)
    other_names = None if others is None else select_distinct_names(right, NAME_R)
    fuzzy_matches = materialize(
        _find_similar_names(names, key_names, max_edits, other_names)
    )
    exact_matches = names.selectExpr(
        *key_names, f"{NAME} AS {NAME_L}", f"{NAME} AS {NAME_R}"
    )
    with_matched_name = join_lookup(
        left, fuzzy_matches.unionByName(exact_matches), [*key_names, NAME_L]
    )
    pairs = join_blocks(with_matched_name, right, [*key_names, NAME_R]).drop(*key_names)
    if others is None:
        return pairs.filter(
            f"{NAME_L} <> {NAME_R} OR {unique_pair_condition(rows.columns)}"
        )
    return pairs


def _find_similar_names(
    names: DataFrame, keys: Sequence[str], max_edits: int, others: DataFrame | None
) -> DataFrame:
    """Return the keys and both names for each pair of non-identical names within ``max_edits``."""
    probes = _block_by_length(
        names, keys, _length_differences(max_edits, one_table=others is None)
    )
    index = _block_by_length(names if others is None else others, keys, [0])
    probe_dfs, index_dfs = [], []
    while True:
        probes = _block_by_segment(probes, max_edits, may_have_moved=True)
        index = _block_by_segment(index, max_edits, may_have_moved=False)
        if (hot_blocks := _find_blocks_to_split(index, max_edits)) is None:
            break
        probe_dfs.append(join_lookup(probes, hot_blocks, [_BLOCK], "left_anti"))
        index_dfs.append(join_lookup(index, hot_blocks, [_BLOCK], "left_anti"))
        probes = materialize(join_lookup(probes, hot_blocks, [_BLOCK], "left_semi"))
        index = materialize(join_lookup(index, hot_blocks, [_BLOCK], "left_semi"))

    left, right = (
        reduce(DataFrame.unionByName, dfs).select(
            *keys, _BLOCK, F.col(NAME).alias(name_col)
        )
        for dfs, name_col in (
            ([*probe_dfs, probes], NAME_L),
            ([*index_dfs, index], NAME_R),
        )
    )
    canonical_order = f"length({NAME_L}) > length({NAME_R}) OR {NAME_L} < {NAME_R}"
    return (
        join_blocks(left, right, [*keys, _BLOCK])
        .filter(canonical_order if others is None else f"{NAME_L} <> {NAME_R}")
        .filter(within_edit_distance(max_edits))
        .select(*keys, NAME_L, NAME_R)
        .distinct()
    )


def _block_by_length(
    names: DataFrame, keys: Sequence[str], length_diffs: Sequence[int]
) -> DataFrame:
    """Emit each name once per length difference, blocked on its length minus that difference."""
    length_diff_expr = f"explode(array({', '.join(map(str, length_diffs))})) AS _gap"
    return (
        names.selectExpr(*keys, NAME, f"{NAME} AS _rest", length_diff_expr)
        .withColumn("_length", F.expr("length(_rest) - _gap"))
        .filter("_length >= 0")
        .withColumn(_BLOCK, F.xxhash64(*keys, "_length"))
    )


def _block_by_segment(
    rows: DataFrame, max_edits: int, may_have_moved: bool
) -> DataFrame:
    """Split each block on the segments of a ``_length``-long string, removing each from ``_rest``.

    At least one unchanged segment is preceded by exactly as many edits as segments, which bounds
    how far it can shift.
    """
    num_segments = max_edits + 1
    segment_shifts = ", ".join(
        f"({segment}, {shift})"
        for segment in range(num_segments)
        for shift in (range(-segment, segment + 1) if may_have_moved else [0])
    )
    start, end = (
        f"int({n} * _length div {num_segments}) + _shift" for n in ("_n", "(_n + 1)")
    )
    update_exprs = {
        _BLOCK: f"xxhash64({_BLOCK}, _n, substr(_rest, _start + 1, _end - _start))",
        "_rest": "concat(substr(_rest, 1, _start), substr(_rest, _end + 1))",
        "_length": "_length - (_end - _start)",
    }
    return (
        rows.selectExpr("*", f"inline(array({segment_shifts})) AS (_n, _shift)")
        .selectExpr("*", f"{start} AS _start", f"{end} AS _end")
        .filter(
            f"abs(_gap - _shift) <= {max_edits} - _n AND _start >= 0 AND _end <= _length + _gap"
        )
        .selectExpr(
            *(f"{update_exprs.get(name, name)} AS {name}" for name in rows.columns)
        )
    )


def _find_blocks_to_split(index: DataFrame, max_edits: int) -> DataFrame | None:
    """Return the hot blocks worth splitting, or None. Blocks of near-identical names are skipped."""
    hot_threshold = _HOT_BLOCK_FRACTION * TILE_ROWS.of(index.sparkSession)
    sizes = index.filter(f"_length > {max_edits}").groupBy(_BLOCK).count()
    hot_blocks = materialize(
        sizes.filter(F.col("count") > hot_threshold).withColumnRenamed("count", "_size")
    )
    if hot_blocks.isEmpty():
        return None
    hot_rows = join_lookup(index, hot_blocks, [_BLOCK]).withColumn(
        "_parent", F.col(_BLOCK)
    )
    blocks_to_split = materialize(
        _block_by_segment(hot_rows, max_edits, may_have_moved=False)
        .groupBy("_parent", "_size", _BLOCK)
        .count()
        .groupBy(F.col("_parent").alias(_BLOCK))
        .agg(F.expr("sum(count / _size * (count - 1) / _size) AS pairs_left"))
        .filter(F.col("pairs_left") < _SPLIT_THRESHOLD_FRACTION)
        .select(_BLOCK)
    )
    return None if blocks_to_split.isEmpty() else blocks_to_split
