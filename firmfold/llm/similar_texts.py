"""Cluster similar texts using sketches, LSH banding, exact verification and connected components.

Two texts are linked by an edge if they share a band key and their exact similarity meets the
threshold. All such texts end up connected, yet candidate pairs are never materialized. Instead,
texts are shuffled into tiles of bounded size. Each tile compares only texts that collide and are
not yet connected, and returns a spanning forest.

1. Texts are grouped by ``home``, the smallest node id they collide with, so duplicates share a
   group. Small groups are packed into tiles. A large group is split across several, with each text
   sent to two of them, which connects even a third of the corpus with only 2x replication. Large
   groups that share a bucket each send one representative to a tile for that bucket.
2. A bucket is *unresolved* if it still spans several components that have not all been compared.
   Only its texts outside the largest component need to be compared with the others, using one
   tile per pair of cells (size-bounded partitions of texts).

The second step is quadratic in the number of texts that collide without being similar. A widely
quoted or paraphrased passage would trigger this, but each such text also has unique words. So
unresolved buckets are first pruned of texts with too many unique shingles to match any other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.columns import ID_L, ID_R
from firmfold.functions.arithmetic import total
from firmfold.graph.components import connected_components
from firmfold.joins.skew import join_lookup
from firmfold.limits import Limit
from firmfold.llm.collisions import find_candidate_collisions, sketch_texts
from firmfold.llm.corpus import TEXT, digest
from firmfold.llm.hashing.shingles import (
    ShingleSets,
    SimilarityPrefilter,
    all_shingles,
    probability_jaccard,
    shingle_sets,
)
from firmfold.llm.hashing.sketches import Bands, tune_bands
from firmfold.llm.hashing.words import HashedWords, expand_ranges
from firmfold.llm.sparse_join import join_sparse
from firmfold.storage.scratch import materialize, scratch_scope

# Bytes of text per cell; a tile holds two cells.
CELL_BYTES = Limit("spark.firmfold.llm.cellBytes", 1_000_000)

# Minimum number of bytes counted per text, which also bounds the number of texts per tile.
_MIN_LOAD = 4_000

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and the maximum false negative rate for pairs at the threshold."""

    sketch: Callable[[ShingleSets, int], np.ndarray]
    weighted: bool
    threshold: float = 0.8
    shingle_words: int = 5
    max_miss_chance: float = 1e-4
    max_hashes: int = 128

    @property
    def bands(self) -> Bands:
        return tune_bands(self.threshold, self.max_miss_chance, self.max_hashes)

    def shingles(self, words: HashedWords) -> ShingleSets:
        return shingle_sets(words, self.shingle_words, self.weighted)


class _CellPartitioner:
    """Partitions texts by ``home`` into bounded cells, packing small groups and splitting large ones."""

    def __init__(self, texts: DataFrame):
        num_cells = F.ceil(total("load") / CELL_BYTES.of(texts.sparkSession)).alias(
            "pieces"
        )
        self._split = materialize(
            texts.groupBy("home").agg(num_cells).filter("pieces > 1")
        )
        self._packs = max(2 * texts.agg(num_cells).first()[0] - 1, 1)

    def place(self, texts: DataFrame) -> DataFrame:
        """Add each text's ``cell`` and, for split groups, an independently hashed ``second_cell``."""

        def salted_cell(seed: int) -> Column:
            salt = F.pmod(F.xxhash64("digest", F.lit(seed)), "pieces")
            return F.when(F.isnotnull("pieces"), F.xxhash64("home", salt))

        cell = F.coalesce(salted_cell(0), F.pmod("home", F.lit(self._packs)))
        with_split_counts = join_lookup(texts, self._split, ["home"], "left")
        return with_split_counts.withColumns(
            {"cell": cell, "second_cell": salted_cell(1)}
        )


def cluster_similar_texts(
    rows: DataFrame, similarity: SimilarityConfig, min_words: int = 0
) -> DataFrame:
    """Return a materialized table with each non-null ``text`` replaced by its ``component`` id.

    Rows with fewer than ``min_words`` words are dropped. The other columns should be small.
    """
    with scratch_scope(rows.sparkSession) as persist_result:
        sketches = sketch_texts(
            rows, partial(_band_keys, similarity, similarity.bands), min_words
        )
        candidates = _find_candidate_texts(
            rows.select(F.xxhash64(TEXT).alias("node"), TEXT), sketches
        )
        partitioned = _CellPartitioner(candidates).place(candidates)
        components = _components(
            _verify(_assign_primary_tiles(partitioned), similarity)
        )
        unresolved = materialize(
            _find_unresolved_buckets(partitioned.drop(TEXT), components)
        )
        if not unresolved.isEmpty():
            tile_assignments = _assign_cross_component_tiles(
                _prune_by_similarity_bound(unresolved, candidates, similarity)
            )
            edges = _verify(candidates.join(tile_assignments, "digest"), similarity)
            components = _components(edges.union(components))
        members = _with_component(sketches.drop("node", "keys"), components)
        return persist_result(members.select(*rows.drop(TEXT).columns, "component"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Look up each row's ``component`` by ``digest``, defaulting to the digest for singletons."""
    joined = join_lookup(rows, components, ["digest"], "left")
    return joined.withColumn("component", F.coalesce("component", "digest"))


def _find_candidate_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the distinct colliding texts with their shared ``keys``, ``home`` and ``load``."""
    with scratch_scope(texts.sparkSession) as persist_result:
        members = materialize(find_candidate_collisions(sketches))
        min_node = F.min("node").alias("least")
        max_node = F.max("node").alias("most")
        buckets = (
            members.groupBy("key")
            .agg(min_node, max_node)
            .filter("least < most")
            .drop("most")
        )
        colliding_nodes = materialize(
            join_lookup(members, buckets, ["key"])
            .groupBy("node")
            .agg(F.min("least").alias("home"), F.collect_set("key").alias("keys"))
        )
        load = F.greatest(F.octet_length(TEXT), F.lit(_MIN_LOAD))
        return persist_result(
            join_sparse(texts, colliding_nodes, ["node"], keys_like=sketches)
            .select(
                digest(F.col(TEXT)).alias("digest"),
                "home",
                "keys",
                load.alias("load"),
                TEXT,
            )
            .dropDuplicates(["digest"])
        )


def _band_keys(
    similarity: SimilarityConfig, bands: Bands, words: HashedWords
) -> pa.ListArray:
    keys = bands.keys(
        similarity.sketch(similarity.shingles(words), bands.signature_size)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * bands.count, keys.ravel()
    )


def _assign_primary_tiles(partitioned: DataFrame) -> DataFrame:
    assigned_cells = F.array_distinct(F.array_compact(F.array("cell", "second_cell")))
    tiled = partitioned.withColumn("tiles", assigned_cells)
    representatives = materialize(
        partitioned.filter("pieces IS NOT NULL")
        .select("digest", "home", F.explode("keys").alias("key"))
        .groupBy("key", "home")
        .agg(F.min_by("digest", F.xxhash64("key", "digest")).alias("digest"))
        .withColumn("homes", F.count("*").over(Window.partitionBy("key")))
        .filter("homes > 1")
        .groupBy("digest")
        .agg(F.collect_list("key").alias("tiles"))
    )
    if not representatives.isEmpty():
        tiled = tiled.unionByName(partitioned.join(representatives, "digest"))
    return tiled.withColumn("component", F.col("digest"))


def _components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, already_stars=True).toDF("digest", "component")


def _find_unresolved_buckets(
    partitioned: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of each unresolved bucket, flagging those outside its largest component.

    Texts in the same unsplit group have already been compared and share a ``met`` value. Each
    member's new ``home`` is the largest component it collides with. If that component spans
    several cells, texts outside it get a separate ``home``, because every cell containing one of
    them requires a copy of the whole component.
    """
    texts = materialize(_with_component(partitioned, components))
    component_sizes = texts.groupBy("component").agg(F.sum("load").alias("bulk"))
    members = materialize(
        join_lookup(texts, component_sizes, ["component"])
    ).selectExpr(
        "digest",
        "component",
        "load",
        "struct(bulk, xxhash64(component) AS label) AS own",
        "if(pieces IS NULL, home, xxhash64(digest)) AS met",
        "explode(keys) AS key",
    )
    is_unresolved = F.expr("min(own) < max(own) AND min(met) < max(met)").alias(
        "is_open"
    )
    buckets = members.groupBy("key").agg(F.max("own").alias("largest"), is_unresolved)

    largest_component = F.max("largest").over(Window.partitionBy("digest"))
    needs_separate_group = (F.col("own") != largest_component) & (
        largest_component["bulk"] > CELL_BYTES.of(texts.sparkSession)
    )
    return join_lookup(members, materialize(buckets.filter("is_open")), ["key"]).select(
        "key",
        "digest",
        "component",
        "load",
        F.xxhash64(largest_component, needs_separate_group).alias("home"),
        (F.col("own") != F.col("largest")).alias("is_outsider"),
    )


def _prune_by_similarity_bound(
    unresolved: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members whose upper bound on similarity within their bucket is below the threshold.

    At best, a match shares all of a text's shingles except its unique ones (``own``). If even the
    bucket's smallest text has more shingles than that, the ``surplus`` lowers the bound. The
    surplus is scaled down because repeated shingles can reduce its relative weight.
    """
    texts = candidates.join(unresolved, "digest", "left_semi")
    members = materialize(
        unresolved.join(_shingle_counts(texts, similarity.shingle_words), "digest")
    )
    buckets = members.groupBy("key").agg(
        F.min("kinds").alias("fewest"),
        F.max(F.expr("1 + log1p(size - kinds)")).alias("heaviest"),
    )
    upper_bound = F.expr("coalesce((size - own) / (size + surplus), 1)")
    return materialize(
        join_lookup(members, buckets, ["key"])
        .withColumn("surplus", F.expr("greatest(fewest - (kinds - own), 0) / heaviest"))
        .filter(upper_bound >= similarity.threshold - _TOLERANCE)
        .select(unresolved.columns)
    )


def _shingle_counts(texts: DataFrame, width: int) -> DataFrame:
    """Count each text's shingles: total (``size``), distinct (``kinds``) and unique to it (``own``)."""
    shingled = sketch_texts(
        texts.select(TEXT),
        lambda words: words.list_by_text(*all_shingles(words, width)),
    )
    nodes_by_shingle = shingled.select(F.explode("keys").alias("key"), "node").groupBy(
        "key"
    )
    node_ranges = nodes_by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unique_counts = (
        node_ranges.filter("node = last").groupBy("node").agg(F.count("*").alias("own"))
    )
    size_exprs = "array_size(keys) AS size", "array_size(array_distinct(keys)) AS kinds"
    counts = shingled.selectExpr("node", "digest", *size_exprs).join(
        unique_counts, "node", "left"
    )
    return counts.fillna({"own": 0})


def _assign_cross_component_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign the ``tiles`` in which each text is compared with other components in its buckets.

    Texts outside a bucket's largest component (``is_outsider``) are paired with every cell of the
    bucket. The rest are paired only with cells that contain such a text.
    """
    partitioner = _CellPartitioner(
        unresolved.select("digest", "home", "load").distinct()
    )
    unresolved = materialize(
        partitioner.place(unresolved).drop("home", "load", "pieces", "second_cell")
    )
    target_cells = unresolved.selectExpr(
        "key", "cell AS host", "explode(array(true, NOT is_outsider)) AS is_outsider"
    ).distinct()
    tile = F.xxhash64(F.least("cell", "host"), F.greatest("cell", "host"))
    cell_pairs = join_lookup(unresolved, target_cells, ["key", "is_outsider"])
    return cell_pairs.groupBy("digest", "component").agg(
        F.collect_set(tile).alias("tiles")
    )


def _verify(dealt: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        endpoints = np.array(list(_spanning_links(tile, similarity)), np.int64).reshape(
            -1, 2
        )
        return pa.table(
            [tile["digest"].take(indices) for indices in endpoints.T], [ID_L, ID_R]
        )

    replicated = dealt.select(
        F.explode("tiles").alias("tile"), "digest", "component", "keys", TEXT
    )
    return replicated.groupBy("tile").applyInArrow(
        find_edges, f"{ID_L} binary, {ID_R} binary"
    )


def _spanning_links(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest of the tile's similarity graph."""
    if len(tile) < 2:
        return
    shingles = similarity.shingles(HashedWords(tile[TEXT].combine_chunks()))
    prefilter = SimilarityPrefilter(shingles)
    threshold = similarity.threshold - _TOLERANCE
    labels = np.array(tile["component"].combine_chunks().dictionary_encode().indices)
    for text_index, candidates in enumerate(
        _iter_candidate_indices(tile["keys"].combine_chunks())
    ):
        candidates = candidates[labels[candidates] != labels[text_index]]
        if not len(candidates):
            continue
        for candidate in candidates[
            prefilter.bounds(text_index, candidates) >= threshold
        ]:
            if (
                labels[candidate] != labels[text_index]
                and probability_jaccard(shingles, text_index, candidate) >= threshold
            ):
                labels[labels == labels[candidate]] = labels[text_index]
                yield text_index, candidate


def _iter_candidate_indices(keys: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield, for each row, the indices of later rows that share at least one of its keys."""
    flat_keys = keys.flatten().to_numpy()
    row_indices = pc.list_parent_indices(keys).to_numpy()
    order = np.argsort(flat_keys, kind="stable")
    match_starts = np.argsort(order) + 1
    match_counts = (
        np.searchsorted(flat_keys[order], flat_keys, side="right") - match_starts
    )
    offsets = np.searchsorted(row_indices, np.arange(len(keys) + 1))
    for start, end in zip(offsets, offsets[1:]):
        candidates = row_indices[
            order[expand_ranges(match_starts[start:end], match_counts[start:end])[1]]
        ]
        yield np.flatnonzero(np.bincount(candidates))
