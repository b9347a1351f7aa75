"""Shortest paths and bridge detection within clusters of any size and depth.

A cluster whose edges fit in one task is traversed locally. A larger cluster is split into connected
partitions that do fit. Each partition is fully traversed before results are exchanged, so the
number of Spark iterations depends on how many partitions a path crosses, not on its length.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, ID, ID_L, ID_R, PAIR
from firmfold.functions.arithmetic import deterministic_uniform
from firmfold.functions.local_graphs import relax_edges
from firmfold.graph.components import assign_clusters, connected_components
from firmfold.joins.skew import join_pair_lookup, join_lookup
from firmfold.limits import TASK_EDGES
from firmfold.storage.scratch import materialize, scratch_scope

_MIN_EDGES_PER_TASK = 5_000
_CUT_RATE_GROWTH = 8


def hops_to_root(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each non-root node to its cluster's root.

    edges: distinct id pairs with their ``cluster_id``.
    roots: one ``root`` id per ``cluster_id``.
    """
    with scratch_scope(edges.sparkSession) as keep_result:
        small_edges, large_edges, edge_count = _split_by_cluster_size(edges, roots)
        distances = _traverse_in_packs(
            small_edges, edge_count, _improved_nodes, "hops int"
        )
        if large_edges is not None:
            distances = distances.unionByName(
                _build_large_cluster_trees(large_edges).filter("hops > 0")
            )
        return keep_result(distances.select(ID, "hops"))


def find_bridges(edges: DataFrame) -> DataFrame:
    """Find the bridges (edges on no cycle) and the number of nodes each one would disconnect.

    edges: distinct id pairs, smaller id first, with their ``cluster_id`` (the cluster's minimum id).

    Returns the pair, the endpoint farther from the minimum id (``far_end``), and the node count on
    that side (``far_side``).

    Each edge gets a 64-bit hash (``mark``). XORing the hashes over a subtree's nodes cancels the
    internal edges and leaves only those that exit the subtree. The edge to the subtree's parent is
    a bridge if only its own hash remains (Pritchard and Thurimella, "Fast computation of small cuts
    via cycle space sampling", 2011). There are no false negatives, and the false positive
    probability is 2^-64 per edge.
    """
    roots = edges.select(CLUSTER, F.col(CLUSTER).alias("root")).distinct()
    with scratch_scope(edges.sparkSession) as keep_result:
        small_edges, large_edges, edge_count = _split_by_cluster_size(edges, roots)
        hashed_edges = small_edges.withColumn("mark", F.xxhash64(*PAIR))
        subtrees = _traverse_in_packs(
            hashed_edges, edge_count, _local_subtrees, "size long, mark long"
        )
        if large_edges is not None:
            subtrees = subtrees.unionByName(_subtrees_by_doubling(large_edges))
        parent_edge = {ID_L: F.least(ID, "parent"), ID_R: F.greatest(ID, "parent")}
        bridges = subtrees.withColumns(parent_edge).filter(
            F.col("mark") == F.xxhash64(*PAIR)
        )
        return keep_result(
            bridges.selectExpr(*PAIR, f"{ID} AS far_end", "size AS far_side")
        )


def _split_by_cluster_size(
    edges: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split edges by whether their cluster fits in one task.

    Returns the small clusters' edges prepared for traversal, the large clusters' edges (or None),
    and the total edge count.
    """
    max_edges = TASK_EDGES.of(edges.sparkSession)
    sizes = edges.groupBy(CLUSTER).agg(F.count("*").alias("edges"))
    clusters = materialize(sizes.join(roots.select(CLUSTER, "root"), CLUSTER))
    edge_count, max_size = clusters.agg(F.sum("edges"), F.max("edges")).first()
    with_roots = join_lookup(edges.select(*PAIR, CLUSTER), clusters, [CLUSTER])
    small_edges = with_roots.filter(F.col("edges") <= max_edges).selectExpr(
        *PAIR,
        f"{CLUSTER} AS part",
        f"if({ID_L} = root, 0, NULL) AS hops_l",
        f"if({ID_R} = root, 0, NULL) AS hops_r",
    )
    large_edges = (
        materialize(with_roots.filter(F.col("edges") > max_edges))
        if (max_size or 0) > max_edges
        else None
    )
    return small_edges, large_edges, edge_count or 0


def _traverse_in_packs(
    edges: DataFrame, edge_count: int, traverse_fn: Callable, extra_schema: str
) -> DataFrame:
    """Hash whole graph partitions into packs and apply ``traverse_fn`` to each pack.

    ``traverse_fn`` must return the node id, its parent and the columns in ``extra_schema``.
    """
    spark = edges.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, edge_count // _MIN_EDGES_PER_TASK + 1
    )
    num_packs = max(parallelism, math.ceil(edge_count / TASK_EDGES.of(spark)))
    num_tasks = max(parallelism, math.ceil(edge_count / TASK_EDGES.default))
    id_type = edges.schema[ID_L].dataType.simpleString()
    return (
        edges.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(4 * num_packs)))
        .repartition(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(traverse_fn, f"{ID} {id_type}, parent {id_type}, {extra_schema}")
    )


def _compute_shortest_paths(
    edges: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Propagate known distances and return node ids, edge endpoint indices, hops and parents."""
    endpoints = pa.concat_arrays(
        [*edges[ID_L].chunks, *edges[ID_R].chunks]
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    known_hops = np.concatenate(
        [edges[hops_col].to_numpy() for hops_col in ("hops_l", "hops_r")]
    )
    hops = np.full(len(endpoints.dictionary), np.inf)
    np.fmin.at(hops, node_indices, known_hops)
    return (
        endpoints.dictionary,
        node_indices,
        hops,
        relax_edges(hops, *np.split(node_indices, 2)),
    )


def _improved_nodes(edges: pa.Table) -> pa.Table:
    ids, _, hops, parents = _compute_shortest_paths(edges)
    improved = np.flatnonzero(parents >= 0)
    return pa.table(
        {
            ID: ids.take(improved),
            "parent": ids.take(parents[improved]),
            "hops": np.int32(hops[improved]),
        }
    )


def _local_subtrees(edges: pa.Table) -> pa.Table:
    ids, node_indices, hops, parents = _compute_shortest_paths(edges)
    sizes = np.ones(len(ids), np.int64)
    hashes = np.zeros(len(ids), np.int64)
    np.bitwise_xor.at(hashes, node_indices, np.tile(edges["mark"].to_numpy(), 2))
    non_roots = np.flatnonzero(parents >= 0)
    non_roots = non_roots[np.argsort(-hops[non_roots])]
    for level in np.split(non_roots, np.flatnonzero(np.diff(hops[non_roots])) + 1):
        np.add.at(sizes, parents[level], sizes[level])
        np.bitwise_xor.at(hashes, parents[level], hashes[level])
    tree = {ID: ids.take(non_roots), "parent": ids.take(parents[non_roots])}
    return pa.table({**tree, "size": sizes[non_roots], "mark": hashes[non_roots]})


def _build_large_cluster_trees(edges: DataFrame) -> DataFrame:
    """Return each node with its ``hops`` from the root and its shortest-path ``parent``."""
    partitioned_edges = _partition_edges(edges.select(*PAIR))
    edge_count = partitioned_edges.count()
    tree = edges.selectExpr(
        f"root AS {ID}", "nullif(root, root) AS parent", "0 AS hops"
    ).distinct()
    while True:
        with_hops = join_pair_lookup(partitioned_edges, tree.select(ID, "hops"), "left")
        improved = materialize(
            _traverse_in_packs(with_hops, edge_count, _improved_nodes, "hops int")
        )
        if improved.isEmpty():
            return tree
        shortest = F.min(F.struct("hops", "parent")).alias("best")
        tree = tree.unionByName(improved).groupBy(ID).agg(shortest).select(ID, "best.*")
        tree = materialize(tree)


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Assign each edge to a connected graph partition (``part``) that fits in one task.

    Nodes are cut at random with probability proportional to their degree, so hubs are cut first and
    long chains stay mostly intact. Oversized partitions are split again at a higher rate until, in
    the worst case, every edge is its own partition.
    """
    max_edges = TASK_EDGES.of(edges.sparkSession)
    completed = []
    for attempt in count(1):
        cut_probability = F.col("count") * (_CUT_RATE_GROWTH**attempt / max_edges)
        degrees = edges.select(F.explode(F.array(*PAIR)).alias(ID)).groupBy(ID).count()
        uncut_nodes = materialize(
            degrees.filter(
                deterministic_uniform(attempt, ID) >= cut_probability
            ).select(ID)
        )
        components = connected_components(
            join_pair_lookup(edges, uncut_nodes, "left_semi")
        )
        component_id = F.coalesce(f"{CLUSTER}_l", f"{CLUSTER}_r")
        partition_id = F.when(component_id.isNull(), F.xxhash64(*PAIR)).otherwise(
            F.xxhash64(component_id)
        )
        assigned = join_pair_lookup(
            edges, materialize(assign_clusters(uncut_nodes, components)), "left"
        )
        assigned = materialize(assigned.select(*PAIR, partition_id.alias("part")))
        oversized = (
            assigned.groupBy("part")
            .count()
            .filter(F.col("count") > max_edges)
            .select("part")
        )
        oversized = materialize(oversized)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, assigned)
        completed.append(
            materialize(join_lookup(assigned, oversized, ["part"], "left_anti"))
        )
        edges = materialize(
            join_lookup(assigned, oversized, ["part"], "left_semi").select(*PAIR)
        )


def _subtrees_by_doubling(edges: DataFrame) -> DataFrame:
    """Compute each subtree's size and XOR of edge hashes by pointer doubling, in O(log depth) steps.

    After step k, each node has aggregated its descendants fewer than 2^k levels down and points to
    the ancestor 2^k levels up, which receives that aggregate in the next step.
    """
    endpoints = edges.select(
        F.explode(F.array(*PAIR)).alias(ID), F.xxhash64(*PAIR).alias("mark")
    )
    node_totals = endpoints.groupBy(ID).agg(
        F.lit(1).cast("long").alias("size"), F.bit_xor("mark").alias("mark")
    )
    tree = _build_large_cluster_trees(edges)
    subtrees = materialize(
        tree.selectExpr(ID, "parent", "parent AS ancestor").join(node_totals, ID)
    )
    for _ in range(tree.agg(F.max("hops")).first()[0].bit_length()):
        descendant_totals = subtrees.groupBy(F.col("ancestor").alias(ID)).agg(
            F.sum("size").alias("lower_size"), F.bit_xor("mark").alias("lower_mark")
        )
        next_ancestors = subtrees.selectExpr(f"{ID} AS ancestor", "ancestor AS further")
        joined = join_lookup(subtrees, next_ancestors, ["ancestor"], "left").join(
            descendant_totals, ID, "left"
        )
        subtrees = materialize(
            joined.selectExpr(
                ID,
                "parent",
                "further AS ancestor",
                "size + coalesce(lower_size, 0) AS size",
                "mark ^ coalesce(lower_mark, 0) AS mark",
            )
        )
    return subtrees.filter("parent IS NOT NULL").drop("ancestor")
