"""Mix sources by target weight into shuffled shards that are each representative of the full mix.

1. Each source gets a target word count, met by full passes plus one randomly sampled partial pass.
2. The rows sampled from each source are randomly assigned to blocks of roughly equal size.
3. A binary tree splits the per-source block counts across shards, with one multivariate
   hypergeometric draw per node. This has the same distribution as a global shuffle of the blocks,
   gives exact totals per source and shard, and lets each shard compute its blocks independently.
4. Rows are repartitioned once, to their block's shard, and randomly ordered within it.

All randomness comes from hashes and seeded draws, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmfold.functions.rows import create_local_dataframe
from firmfold.limits import Limit
from firmfold.llm.corpus import DOC_ID, TEXT, unused_column_name
from firmfold.llm.hashing.words import expand_ranges
from firmfold.storage.scratch import materialize, scratch_scope

Source = str | None

# A source's cutoff range is narrowed to this many documents before one task finds the exact cutoff.
BOUNDARY_ROWS = Limit("spark.firmfold.llm.boundaryRows", 128)

# The plan has one row per source and is broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000

_RANK_SPACE_SIZE = 1 << 62
_MAX_BINS = 1_024
_BLOCKS_PER_SHARD = 256
_MAX_TASKS = 200_000

# NumPy's sampler requires fewer than a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class Quota:
    """Per-source quota: ``passes`` full passes, plus ranks under ``below_rank`` or in ``top_ups``."""

    size: int
    target: float
    passes: int
    below_rank: int = 0
    top_ups: tuple[int, ...] = ()


@dataclass(frozen=True)
class MixPlan:
    quotas: Mapping[Source, Quota]
    seed: int


class _Boundary(NamedTuple):
    """The rank range containing a partial pass's cutoff, its document count and the words needed."""

    low: int
    high: int
    documents: int
    wanted: int


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count, split on ASCII whitespace)."""
    size = F.regexp_count(
        F.coalesce(TEXT, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("bigint")
    return materialize(docs.select(DOC_ID, "source", size.alias("size")))


def source_names(sizes_df: DataFrame) -> list[Source]:
    """Return the source names sorted by code point, nulls last."""
    return list(_source_totals(sizes_df))


def plan_mix(
    sizes_df: DataFrame,
    weights: Mapping[Source, float],
    *,
    volume: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Select documents to meet each source's word target, given the output of ``document_sizes``.

    weights: weight per source. Null is a valid source; sources without a weight are excluded.
    volume: size of the mix, as a multiple of the total input word count.
    max_passes: maximum number of times a document may be used. Any shortfall this causes for a
        source is redistributed across the other sources by weight.

    Documents are never truncated, so a target is met to within half a document, usually a few
    words. If a document does not fit, the gap is filled from all the source's remaining documents.
    Rows with the same source and ``doc_id``, including null, are selected or skipped together.
    """
    totals = _source_totals(sizes_df)
    word_counts = {source: size for source, (_, size) in totals.items()}
    quotas, boundaries = {}, {}
    for source, target in allocate_word_targets(
        word_counts, weights, volume, max_passes
    ).items():
        passes, remainder = divmod(target, word_counts[source] or 1)
        quotas[source] = Quota(word_counts[source], float(target), passes)
        if words_needed := round(remainder):
            boundaries[source] = _Boundary(
                0, _RANK_SPACE_SIZE, totals[source][0], words_needed
            )
    ranked_df = sizes_df.select("source", "size", _random_rank(seed).alias("rank"))
    cutoffs = _find_pass_cutoffs(ranked_df, _narrow_boundaries(ranked_df, boundaries))
    top_ups = _fill_gaps(ranked_df, cutoffs)
    for source, (rank, _) in cutoffs.items():
        quotas[source] = replace(
            quotas[source], below_rank=rank, top_ups=top_ups.get(source, ())
        )
    return MixPlan(quotas, seed)


def draw_mix(
    docs: DataFrame, plan: MixPlan, *, shard_words: int = 4_000_000, min_shards: int = 8
) -> DataFrame:
    """Emit each row once per use in the plan, adding ``epoch``, ``shard`` and ``position``.

    These are the zero-based repetition index, shard index and position within the shard. Output is
    grouped by shard and ordered by position. Null and empty texts are sampled normally but count as
    zero words. Empty input gives empty output, and existing columns with these names are replaced.
    """
    spark, quotas = docs.sparkSession, plan.quotas
    total_words = sum(quota.target for quota in quotas.values())
    num_shards = max(min_shards, math.ceil(total_words / shard_words))
    block_words = total_words / min(num_shards * _BLOCKS_PER_SHARD, _MAX_BLOCKS) or 1
    block_counts = np.ceil(
        [quota.target / block_words for quota in quotas.values()]
    ).astype(np.int64)
    allocations = {
        source: (quota.passes, quota.below_rank, quota.top_ups, int(start), int(count))
        for (source, quota), start, count in zip(
            quotas.items(), np.cumsum(block_counts) - block_counts, block_counts
        )
    }
    schema = "passes int, below_rank bigint, top_ups array<bigint>, first bigint, blocks bigint"
    ranked_df = docs.drop("epoch", "shard", "position").select(
        F.struct("*").alias("document"), "source", _random_rank(plan.seed).alias("rank")
    )
    num_copies = F.expr(
        "passes + int(rank < below_rank OR array_contains(top_ups, rank))"
    )
    sampled_df = (
        _join_by_source(ranked_df, allocations, schema)
        .select(
            "*",
            F.posexplode(F.array_repeat(F.lit(0), num_copies)).alias("epoch", "unused"),
        )
        .withColumn("block", F.expr("first + pmod(xxhash64(rank, epoch), blocks)"))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("epoch", "rank", "shard")
    )
    assigned_df = sampled_df.join(
        materialize(
            _assign_blocks_to_shards(spark, block_counts, num_shards, plan.seed)
        ),
        "block",
    )
    partitioned_df = assigned_df.repartitionById(min(num_shards, _MAX_TASKS), "shard")
    position = (F.row_number().over(shard_window) - 1).alias("position")
    return partitioned_df.select("document.*", "epoch", "shard", position)


def allocate_word_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    volume: float,
    max_passes: int,
) -> dict[Source, Fraction]:
    """Allocate exact word targets by weight, starting with the sources that hit their cap first."""
    if volume < 0 or max_passes < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "Weights and volume cannot be negative, and one pass must be allowed"
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(volume) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = words_left * active_weights[source] / weight_left
        targets[source] = min(uncapped_target, Fraction(max_passes * sizes[source]))
        words_left = words_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


def shard_quotas(
    block_counts: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the shard's first block id and block count for each source.

    Block ids are consecutive across sources. Each tree node has its own seed, so every root-to-leaf
    traversal through a node reproduces the same draw.
    """
    total = int(block_counts.sum())
    starts = np.cumsum(block_counts) - block_counts
    counts = block_counts
    low, high = 0, num_shards
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _random_rank(seed: int) -> Column:
    """Return a seeded random rank in [0, ``_RANK_SPACE_SIZE``) that orders a source's documents."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), DOC_ID), 2)


def _source_totals(sizes_df: DataFrame) -> dict[Source, tuple[int, int]]:
    totals_df = sizes_df.groupBy("source").agg(F.count("*"), F.sum("size"))
    rows = totals_df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES:,} sources; group the smaller ones"
        )
    return {source: (num_docs, num_words) for source, num_docs, num_words in rows}


def _join_by_source(
    df: DataFrame, values: Mapping[Source, tuple], schema: str
) -> DataFrame:
    """Inner join with a broadcast lookup table of per-source values (at most ``MAX_SOURCES``)."""
    join_key = unused_column_name(df, "planned")
    lookup_rows = [(source, *row) for source, row in values.items()]
    lookup_df = create_local_dataframe(
        df.sparkSession, lookup_rows, f"{join_key} string, {schema}"
    )
    return df.join(
        F.broadcast(lookup_df), F.col("source").eqNullSafe(F.col(join_key))
    ).drop(join_key)


def _filter_to_boundaries(
    ranked_df: DataFrame, boundaries: Mapping[Source, _Boundary]
) -> DataFrame:
    schema = "low bigint, high bigint, documents bigint, wanted bigint"
    return _join_by_source(ranked_df, boundaries, schema).filter(
        "rank >= low AND rank < high"
    )


def _narrow_boundaries(
    ranked_df: DataFrame, boundaries: dict[Source, _Boundary]
) -> dict[Source, _Boundary]:
    """Narrow each boundary iteratively using rank histograms, to avoid sorting each source."""
    max_rows = BOUNDARY_ROWS.of(ranked_df.sparkSession)
    while oversized := {
        source: boundary
        for source, boundary in boundaries.items()
        if boundary.documents > max_rows and boundary.high - boundary.low > 1
    }:
        num_bins_sql = f"least({_MAX_BINS}, 2 * documents div {max_rows})"
        bin_start = F.expr("rank - (rank - low) % width").alias("start")
        bin_window = Window.partitionBy("source").orderBy("start")
        cutoff_bins_df = (
            _filter_to_boundaries(ranked_df, oversized)
            .withColumn("width", F.expr(f"(high - low - 1) div {num_bins_sql} + 1"))
            .groupBy("source", "high", "width", "wanted", bin_start)
            .agg(F.count("*").alias("documents"), F.sum("size").alias("words"))
            .withColumn(
                "wanted",
                F.col("wanted") - F.sum("words").over(bin_window) + F.col("words"),
            )
            .filter("wanted > 0 AND wanted <= words")
            .selectExpr(
                "source", "start", "least(start + width, high)", "documents", "wanted"
            )
        )
        boundaries = boundaries | {
            source: _Boundary(*fields) for source, *fields in cutoff_bins_df.collect()
        }
    return boundaries


def _find_pass_cutoffs(
    ranked_df: DataFrame, boundaries: Mapping[Source, _Boundary]
) -> dict[Source, tuple]:
    """Return, per source, the rank at which its target is reached and the word gap before it."""

    def find_cutoff(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("rank")
        ranks, sizes, words_needed = (
            candidates[name].to_numpy() for name in ("rank", "size", "wanted")
        )
        cutoff = np.searchsorted(np.cumsum(sizes), words_needed[0])
        gap = words_needed[0] - sizes[:cutoff].sum()
        return pa.table(
            {"source": candidates["source"][:1], "rank": [ranks[cutoff]], "gap": [gap]}
        )

    by_rank = _filter_to_boundaries(ranked_df, boundaries).groupBy(
        "source", "wanted", "rank"
    )
    by_source = by_rank.agg(F.sum("size").alias("size")).groupBy("source")
    cutoffs_df = by_source.applyInArrow(
        find_cutoff, "source string, rank bigint, gap bigint"
    )
    return {source: (rank, gap) for source, rank, gap in cutoffs_df.collect()}


def _fill_gaps(
    ranked_df: DataFrame, cutoffs: Mapping[Source, tuple]
) -> dict[Source, tuple[int, ...]]:
    """Return the ranks that fill each source's gap, from all documents outside its partial pass.

    Selection uses a histogram of document sizes, so no task has to load a source's documents.
    """

    def select_sizes(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("size", "descending")])
        sizes, counts, gap = (
            histogram[name].to_numpy() for name in ("size", "count", "gap")
        )
        fill_counts = _choose_fill_counts(sizes, counts, gap[0])
        selection = histogram.select(["source", "size"]).append_column(
            "taken", pa.array(fill_counts)
        )
        return selection.filter(fill_counts > 0)

    with scratch_scope(ranked_df.sparkSession):
        candidates_df = materialize(
            _join_by_source(ranked_df, cutoffs, "below_rank bigint, gap bigint")
            .filter("rank >= below_rank")
            .groupBy("source", "gap", "rank")
            .agg(F.sum("size").alias("size"))
            .filter("size > 0 AND size < 2 * gap")
        )
        by_source = (
            candidates_df.groupBy("source", "gap", "size").count().groupBy("source")
        )
        fill_counts_df = by_source.applyInArrow(
            select_sizes, "source string, size bigint, taken bigint"
        )
        selection_df = materialize(fill_counts_df.toDF("planned", "words", "taken"))
        # A literal row_number limit lets Spark prune each size's higher ranks before the shuffle.
        max_fill_count = selection_df.agg(F.max("taken")).first()[0] or 0
        rank_window = Window.partitionBy("source", "size").orderBy("rank")
        top_ups_df = (
            candidates_df.join(
                F.broadcast(selection_df), F.expr("source <=> planned AND size = words")
            )
            .withColumn("place", F.row_number().over(rank_window))
            .filter(f"place <= {max_fill_count} AND place <= taken")
            .groupBy("source")
            .agg(F.sort_array(F.collect_list("rank")))
        )
        return {source: tuple(ranks) for source, ranks in top_ups_df.collect()}


def _choose_fill_counts(sizes: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """Choose how many documents of each size (sorted descending) to use to approximate the gap.

    Greedily take the largest documents that fit, then one more if it reduces the error. Use a
    single document instead if it is closer to the gap than the greedy result.
    """
    fill_counts = np.zeros(len(sizes), np.int64)
    residual = gap
    for i, (size, count) in enumerate(zip(sizes, counts)):
        fill_counts[i] = min(count, residual // size)
        residual -= fill_counts[i] * size
    available = np.flatnonzero(fill_counts < counts)
    if len(available) and sizes[available[-1]] < 2 * residual:
        fill_counts[available[-1]] += 1
        residual = sizes[available[-1]] - residual
    nearest = np.argmin(np.abs(sizes - gap))
    if abs(sizes[nearest] - gap) < residual:
        fill_counts[:] = 0
        fill_counts[nearest] = 1
    return fill_counts


def _assign_blocks_to_shards(
    spark: SparkSession, block_counts: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                _, block_ids = expand_ranges(
                    *shard_quotas(block_counts, num_shards, shard, seed)
                )
                yield pa.record_batch(
                    {
                        "block": block_ids,
                        "shard": np.full(len(block_ids), shard, np.int32),
                    }
                )

    return spark.range(num_shards).mapInArrow(assign_blocks, "block bigint, shard int")
