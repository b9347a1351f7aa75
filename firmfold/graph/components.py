"""Cluster matched pairs using connected components.

The graph is contracted until it fits in a single task. First, each task replaces its edges with
one star per local component. Then, while the edge count exceeds the per-task limit, every node
merges into the neighbour that ranks first in a random order (Lacki et al., "Connected components
at scale via local contractions", 2018). Each step removes a constant fraction of the nodes, so
even the longest chain needs only logarithmically many steps, and clusters contracted to a single
node drop out. A step is a partial aggregate and two salted joins, so high-degree nodes cause no
skew. Every step is materialized, so completed steps survive executor loss or an interrupted run.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, ID, ID_L, ID_R
from firmfold.functions.local_graphs import dense_ranks, union_components
from firmfold.joins.skew import join_pair_lookup, join_lookup
from firmfold.limits import TASK_EDGES
from firmfold.storage.scratch import materialize, scratch_scope
from firmfold.storage.stores import StageStore


class ConvergenceError(RuntimeError):
    """Raised when an algorithm exceeds its iteration limit. No partial result is returned."""


def connected_components(
    edges: DataFrame,
    by: Sequence[str] = (),
    *,
    already_stars: bool = False,
    read_once: bool = False,
    max_steps: int = 200,
    progress: StageStore | None = None,
) -> DataFrame:
    """Label every ``unique_id`` in ``edges`` with the smallest id in its connected component.

    The edges are read once, and the result is materialized by default.

    Args:
        edges: ``unique_id_l`` and ``unique_id_r`` of any orderable type. Direction and duplicates
            have no effect, a self-loop only adds its node, and edges with a null id are ignored.
        by: Non-null columns that identify independent graphs, all processed in the same pass.
        already_stars: Skip the initial star reduction because upstream tasks have applied it.
        read_once: The caller reads the result only once, so it need not be materialized.
        max_steps: Maximum number of contraction steps before raising ``ConvergenceError``.
        progress: Checkpoint store for resuming an interrupted run. Use one store per graph.
    """
    spark = edges.sparkSession
    limit = TASK_EDGES.of(spark)
    edges = edges.select(*by, ID_L, ID_R).filter(
        f"{ID_L} IS NOT NULL AND {ID_R} IS NOT NULL"
    )

    def checkpoint(
        name: str, build: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        if progress is None:
            return materialize(build(*args))
        return progress.stage(f"{name}-{limit}", lambda: build(*args))

    graph = checkpoint(
        "graph-0", lambda: edges if already_stars else _to_stars(edges, by, limit)
    )
    is_too_large = _max_edge_count(graph, by) > limit
    if not is_too_large and progress is None:
        labels = _label_components_locally(graph, by)
        return labels if read_once else materialize(labels)

    with scratch_scope(spark) as keep:
        merges = []
        while is_too_large:
            step = len(merges) + 1
            if step > max_steps:
                raise ConvergenceError(
                    f"The clusters have not settled after {max_steps} steps"
                )
            merges.append(checkpoint(f"merges-{step}", _choose_merges, graph, by, step))
            graph = checkpoint(f"graph-{step}", _contract, graph, merges[-1], by, limit)
            is_too_large = _max_edge_count(graph, by) > limit

        labels = checkpoint("labels", _label_components_locally, graph, by)
        for step, step_merges in reversed(list(enumerate(merges))):
            labels = checkpoint(
                f"labels-{step}", _propagate_labels, step_merges, labels, by
            )
        return keep(_relabel_by_min_id(labels, by)) if merges else labels


def assign_clusters(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``cluster_id`` to rows with unique ids. Unmatched rows become singleton clusters."""
    joined = rows.join(components, ID, "left")
    return joined.select(*rows.columns, F.coalesce(CLUSTER, ID).alias(CLUSTER))


def _max_edge_count(graph: DataFrame, by: Sequence[str]) -> int:
    if not by:
        return graph.count()
    return graph.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def _to_stars(edges: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Reduce each chunk of about ``limit`` edges in a partition to one star per component.

    The output depends on edge order, which may change when a task is retried. It must be
    materialized immediately, or a shuffle could mix stars from different task attempts.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= limit:
                yield _build_star_edges(buffer, by, with_centres=False)
                buffer, num_edges = [], 0
        if num_edges:
            yield _build_star_edges(buffer, by, with_centres=False)

    return edges.mapInArrow(reduce_partition, edges.schema.toNullable())


def _label_components_locally(graph: DataFrame, by: Sequence[str]) -> DataFrame:
    """Label nodes by component. The caller must ensure that each graph fits in one task."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            yield _build_star_edges(non_empty_batches, by, with_centres=True)

    schema = graph.schema.toNullable()
    if by:
        partitioned = graph.repartition(
            graph.sparkSession.sparkContext.defaultParallelism, *by
        )
        stars = partitioned.groupBy(*by).applyInArrow(label_nodes, schema)
    else:
        stars = graph.coalesce(1).mapInArrow(label_nodes, schema)
    return stars.selectExpr(*by, f"{ID_R} AS {ID}", f"{ID_L} AS {CLUSTER}")


def _build_star_edges(
    batches: list[pa.RecordBatch], by: Sequence[str], with_centres: bool
) -> pa.RecordBatch:
    """Build edges from the smallest node (the centre) of each component to its other nodes.

    A centre gets a self-loop if ``with_centres`` is set or if it has no other edge.
    """
    edges = pa.concat_batches(batches)
    group_keys = {name: pa.concat_arrays([edges[name]] * 2) for name in by}
    ids = pa.concat_arrays([edges[ID_L], edges[ID_R]])
    nodes = dense_ranks([*group_keys.values(), ids])
    roots = np.arange(nodes.max() + 1)
    union_components(roots, *np.split(nodes, 2))
    node_to_row = np.empty_like(roots)
    node_to_row[nodes] = np.arange(len(nodes))
    output_mask = with_centres | (np.bincount(roots, minlength=len(roots)) <= 1)
    members = node_to_row[output_mask]
    centres = node_to_row[roots[output_mask]]
    columns = {name: values.take(members) for name, values in group_keys.items()}
    return pa.record_batch(
        {**columns, ID_L: ids.take(centres), ID_R: ids.take(members)}
    )


def _choose_merges(graph: DataFrame, by: Sequence[str], step: int) -> DataFrame:
    """Choose each node's merge ``target`` by lowest hash among itself and its neighbours."""
    min_expr = f"if(xxhash64({step}, {ID_L}) <= xxhash64({step}, {ID_R}), {ID_L}, {ID_R}) AS first"
    return (
        graph.selectExpr(*by, min_expr, f"explode(array({ID_L}, {ID_R})) AS {ID}")
        .groupBy(*by, ID)
        .agg(F.expr(f"min_by(first, xxhash64({step}, first)) AS target"))
    )


def _contract(
    graph: DataFrame, merges: DataFrame, by: Sequence[str], limit: int
) -> DataFrame:
    remapped = join_pair_lookup(graph, merges, by=by).filter("target_l <> target_r")
    return _to_stars(
        remapped.select(*by, "target_l", "target_r").toDF(*graph.columns), by, limit
    )


def _propagate_labels(
    merges: DataFrame, labels: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Assign each node its merge target's label, or the target's id if it has no label."""
    joined = join_lookup(
        merges, labels.withColumnRenamed(ID, "target"), [*by, "target"], "left"
    )
    return joined.select(*by, ID, F.coalesce(CLUSTER, "target").alias(CLUSTER))


def _relabel_by_min_id(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    min_ids = labels.groupBy(*by, CLUSTER).agg(F.min(ID).alias("smallest"))
    joined = join_lookup(labels, min_ids, [*by, CLUSTER])
    return joined.select(*by, ID, F.col("smallest").alias(CLUSTER))
