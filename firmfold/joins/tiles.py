"""Distribute each block's candidate pairs evenly across the cluster.

The cost of a block is quadratic in its row count, so a large block can cause a straggler task even
when its size in bytes is small. Large blocks are therefore split into chunks, and each combination
of two chunks forms a tile. Every pair in a block belongs to exactly one tile, and no tile contains
more than two chunks.

If only rows of similar length can match, chunks are range-partitioned by length, and a row is
replicated only to tiles whose opposite chunk overlaps its length bounds.

Block sizes and lengths are estimated from a sample. The estimates affect only how the work is
partitioned, not the result.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import ID_L, ID_R, RECORDS
from firmfold.joins.skew import join_lookup
from firmfold.limits import MAX_PAIRS, TILE_ROWS
from firmfold.storage.scratch import materialize

TILE = "_tile"
TASK = "_task"
SIDE = "_side"
IS_CUT = "_is_cut"

# Within a tile, LEFT rows pair with RIGHT rows, and BOTH rows pair with each other.
LEFT, BOTH, RIGHT = -1, 0, 1

_SAMPLED_ROWS_PER_CHUNK = 128

# Each row is replicated once per chunk on the opposite side. To limit replication, once a block has
# enough chunks for parallelism, the chunks grow instead, up to a maximum multiple of the base size.
_CHUNKS_BEFORE_GROWTH = 8
_MAX_CHUNK_GROWTH = 8

# Work is measured in pairs; shuffling one row costs about as much as filtering this many pairs.
_PAIRS_PER_ROW = 100
_MIN_TASK_WORK = 400_000
_MAX_TASK_WORK = 100_000_000
_TASKS_PER_CORE = 3
_MAX_TASKS = 1_000_000

_LENGTH_QUANTILES = 64


class LengthBounds(NamedTuple):
    """SQL expressions for a row's length and the minimum and maximum length of a possible match."""

    length: str
    least: str
    most: str


class Tiling:
    """Partition an equi-join of ``rows`` with itself, or with ``others``, into tiles.

    Args:
        keys: Blocking keys as row-level SQL expressions. Rows with a null key are never paired.
        reach: Length bounds used to prune pairs. Some out-of-bounds pairs may remain.
        scale: Multiplier for the initial chunk size. Higher values also delay chunk growth to
            avoid straggler tiles. The maximum chunk size is unaffected.

    Attributes:
        identity: The columns that form a tile's composite key.
        row_count: Estimated number of rows.
        pair_count: Estimated number of pairs.
        tasks: Number of partitions, based on the estimated work.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        others: DataFrame | None = None,
        reach: LengthBounds | None = None,
        scale: int = 1,
    ):
        self.rows = rows
        self.others = others
        self._reach = reach
        self._scale = scale
        self._keys = {f"_key{i}": key for i, key in enumerate(keys or ["0"])}
        self._chunk_rows = TILE_ROWS.of(rows.sparkSession)
        self.identity = [TILE, *self._keys]

        block_stats = self._estimate_blocks()
        is_large = f"greatest(left_rows, right_rows) > {self._chunk_rows}"
        totals = block_stats.selectExpr("sum(rows)", "sum(pairs)", f"any({is_large})")
        self.row_count, self.pair_count, has_large_blocks = (
            v or 0 for v in totals.first()
        )
        if self.pair_count > MAX_PAIRS.of(rows.sparkSession):
            raise ValueError(
                f"Blocking on {', '.join(keys)} gives about {self.pair_count:.1e} pairs, "
                f"more than {MAX_PAIRS.setting} allows"
            )
        work = self.pair_count + _PAIRS_PER_ROW * self.row_count
        self.tasks = _task_count(rows.sparkSession, work)
        self._large_blocks = None
        if has_large_blocks:
            chunk_counts = self._chunk_count("left"), self._chunk_count("right")
            large_blocks = block_stats.filter(is_large).selectExpr(
                TILE, *chunk_counts, "_quantiles"
            )
            self._large_blocks = materialize(large_blocks)

    def placed(self) -> list[DataFrame]:
        """Return each input DataFrame with its rows replicated once per assigned tile."""
        return [self._place(rows, side) for rows, side in self._sides()]

    def deal_out(self, tiled: DataFrame) -> DataFrame:
        """Repartition by ``_task``. Round-robin tile assignment is far more even than hashing."""
        task_id = F.expr(f"int(pmod({TILE}, {self.tasks}))")
        return tiled.withColumn(TASK, task_id).repartitionById(self.tasks, TASK)

    def _sides(self) -> list[tuple[DataFrame, int]]:
        if self.others is None:
            return [(self.rows, BOTH)]
        return [(self.rows, LEFT), (self.others, RIGHT)]

    def _keyed(self, rows: DataFrame, side: int) -> DataFrame:
        """Assign rows to their block's first tile. Any additional tiles use consecutive ids."""
        first_tile = f"shiftright(xxhash64({', '.join(self._keys)}), 1)"
        return (
            rows.selectExpr(
                "*", *(f"{key} AS {name}" for name, key in self._keys.items())
            )
            .filter(" AND ".join(f"{name} IS NOT NULL" for name in self._keys))
            .selectExpr("*", f"{first_tile} AS {TILE}", f"{side} AS {SIDE}")
        )

    def _estimate_blocks(self) -> DataFrame:
        """Estimate each block's total and per-side row counts, pair count and length quantiles."""
        length, quantiles = "0", "0"
        if self._reach:
            percentiles = ", ".join(
                f"{n / _LENGTH_QUANTILES}D" for n in range(1, _LENGTH_QUANTILES)
            )
            length, quantiles = (
                self._reach.length,
                f"approx_percentile(size, array({percentiles}), 500)",
            )
        fraction = min(1.0, _SAMPLED_ROWS_PER_CHUNK / self._chunk_rows)
        samples = [
            self._keyed(rows.sample(fraction, side), side).selectExpr(
                TILE, SIDE, f"{length} size"
            )
            for rows, side in self._sides()
        ]
        left_count = f"count_if({SIDE} <> {RIGHT})"
        right_count = f"count_if({SIDE} <> {LEFT})"
        pairs_per_row = (
            f"({right_count} - 1) / 2" if self.others is None else right_count
        )
        return (
            reduce(DataFrame.union, samples)
            .groupBy(TILE)
            .agg(
                F.expr(f"count(*) / {fraction}D AS rows"),
                F.expr(f"{left_count} / {fraction}D AS left_rows"),
                F.expr(f"{right_count} / {fraction}D AS right_rows"),
                F.expr(f"{left_count} / {fraction**2}D * {pairs_per_row} AS pairs"),
                F.expr(f"{quantiles} AS _quantiles"),
            )
        )

    def _chunk_count(self, side: str) -> str:
        base_chunks = f"{side}_rows / {self._chunk_rows}"
        min_chunks = f"{base_chunks} / {_MAX_CHUNK_GROWTH}"
        growth_threshold = _CHUNKS_BEFORE_GROWTH * math.isqrt(self._scale)
        num_chunks = f"greatest(least({base_chunks} / {self._scale}, {growth_threshold}), {min_chunks}, 1)"
        return f"ceil({num_chunks}) AS _{side}_chunks"

    def _place(self, rows: DataFrame, side: int) -> DataFrame:
        """Assign each row of a large block to a chunk and replicate it per opposite chunk."""
        keyed = self._keyed(rows, side)
        if self._large_blocks is None:
            return keyed.withColumn(IS_CUT, F.lit(False))
        this_side, other_side = (
            ("right", "left") if side == RIGHT else ("left", "right")
        )
        chunk_id, other_chunk_ids = self._chunks(
            rows, f"_{this_side}_chunks", f"_{other_side}_chunks"
        )
        chunked = (
            join_lookup(keyed, self._large_blocks, [TILE], "left")
            .withColumn(IS_CUT, F.isnotnull("_left_chunks"))
            .fillna(1, ["_left_chunks", "_right_chunks"])
            .withColumn(f"_{this_side}", F.when(F.col(IS_CUT), chunk_id).otherwise(0))
            .withColumn(
                f"_{other_side}", F.explode(F.coalesce(other_chunk_ids, F.lit([0])))
            )
        )
        offset = "_left * _right_chunks + _right"
        if side == BOTH:
            # In a self-join, each chunk pair forms one tile, with the lower chunk on the left.
            chunked = chunked.withColumn(SIDE, F.expr("int(signum(_left - _right))"))
            max_chunk = "greatest(_left, _right)"
            offset = f"{max_chunk} * ({max_chunk} + 1) div 2 + least(_left, _right)"
        return chunked.withColumn(TILE, F.expr(f"{TILE} + {offset}")).select(
            *keyed.columns, IS_CUT
        )

    def _chunks(
        self, rows: DataFrame, count_col: str, other_count_col: str
    ) -> tuple[Column, Column]:
        """Return a row's chunk id and those it pairs with, given each side's chunk count column.

        With length bounds, each length maps to a range of quantiles, and a row is hashed to a
        position in that range. Chunks divide these positions evenly, so they stay balanced even
        when many rows have the same length.
        """
        row_hash = F.xxhash64(*rows.columns)
        if self._reach is None:
            return F.pmod(row_hash, F.col(count_col)), F.expr(
                f"sequence(0, {other_count_col} - 1)"
            )

        # Sorting a length into the quantile array is far cheaper than an interpreted ``filter``.
        def rank(length: str, ascending: bool) -> Column:
            ordered = F.sort_array(
                F.concat("_quantiles", F.array(F.expr(length))), ascending
            )
            return F.array_position(ordered, F.expr(length)) - 1

        def range_start(length: str) -> Column:
            return F.coalesce(rank(length, ascending=True), F.lit(0))

        def range_end(length: str) -> Column:
            return F.coalesce(
                _LENGTH_QUANTILES - rank(length, ascending=False), F.lit(1)
            )

        length, min_length, max_length = self._reach
        low = range_start(length) * F.col(count_col)
        high = range_end(length) * F.col(count_col)
        position = low + F.pmod(row_hash, high - low)
        first = range_start(min_length) * F.col(other_count_col)
        last = range_end(max_length) * F.col(other_count_col) - 1
        chunk_id, *other_bounds = (
            F.floor(pos / _LENGTH_QUANTILES) for pos in (position, first, last)
        )
        return chunk_id, F.sequence(*other_bounds)


def join_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, keeping partitions balanced regardless of key skew.

    Non-key columns must have different names on the two sides.
    """
    tiling = Tiling(left, keys, right)
    tiled_left, tiled_right = tiling.placed()
    right_columns = [name for name in right.columns if name not in keys]
    return _join_tiles(tiling, tiled_left, left.columns, tiled_right, right_columns)


def all_pairs(tiling: Tiling) -> DataFrame:
    """Return one row per pair across all tiles, with columns suffixed ``_l`` and ``_r``.

    In a self-join, each unordered pair appears once, in either order. A spelling that represents
    multiple records is also paired with itself.
    """
    columns = tiling.rows.columns
    tiled = tiling.placed()
    left_columns, right_columns = (
        [F.col(name).alias(f"{name}_{s}") for name in columns] for s in "lr"
    )
    left = tiled[0].filter(f"{SIDE} <> {RIGHT}")
    right = tiled[-1].filter(f"{SIDE} <> {LEFT}")
    pairs = _join_tiles(tiling, left, [*left_columns, SIDE], right, right_columns)
    return pairs.filter(f"{SIDE} = {LEFT} OR {unique_pair_condition(columns)}").drop(
        SIDE
    )


def unique_pair_condition(columns: Sequence[str]) -> str:
    """Return a SQL predicate that deduplicates the symmetric pairs of a self-join."""
    self_pair_clause = (
        f" OR {ID_L} = {ID_R} AND {RECORDS}_l > 1" if RECORDS in columns else ""
    )
    return f"{ID_L} < {ID_R}{self_pair_clause}"


def _join_tiles(
    tiling: Tiling,
    left: DataFrame,
    left_columns: Sequence[Column | str],
    right: DataFrame,
    right_columns: Sequence[Column | str],
) -> DataFrame:
    """Sort-merge join the tiles; a broadcast join would leave the work on the few scan tasks."""
    left = tiling.deal_out(left.select(*tiling.identity, *left_columns))
    right = tiling.deal_out(right.select(*tiling.identity, *right_columns))
    keys = [*tiling.identity, TASK]
    return left.join(right.hint("merge"), keys).drop(*keys)


def _task_count(spark: SparkSession, work: float) -> int:
    """Choose a partition count from the number of pairs, which AQE cannot infer from byte sizes."""
    slots = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    target_parallelism = min(math.ceil(work / _MIN_TASK_WORK), slots)
    return min(max(target_parallelism, math.ceil(work / _MAX_TASK_WORK), 1), _MAX_TASKS)
