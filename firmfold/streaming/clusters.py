"""Incrementally merge stored clusters from a stream of pair scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmfold.columns import CLUSTER, ID, PAIR
from firmfold.graph.components import connected_components
from firmfold.joins.skew import join_pair_lookup, join_lookup
from firmfold.operators.pair_tables import filter_by_threshold
from firmfold.settings import DEFAULT_THRESHOLD
from firmfold.storage.scratch import materialize, scratch_scope
from firmfold.storage.stores import IndexedTable
from firmfold.streaming.feeds import start

_FIRST_MATCHED_AT = "first_matched_at"


def cluster_table(spark: SparkSession, table_dir: str) -> IndexedTable:
    """Return the table that ``start_clustering`` maintains in ``table_dir``."""
    return IndexedTable(spark, table_dir, ID, F.array(F.xxhash64(CLUSTER)))


def start_clustering(
    scores_df: DataFrame,
    table_dir: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each matched ID's cluster and earliest match time."""
    table = cluster_table(scores_df.sparkSession, table_dir)
    writer = scores_df.writeStream.foreachBatch(
        lambda df, _: merge_scores(table, df, threshold)
    )
    return start(scores_df.sparkSession, writer, checkpoint, interval)


def merge_scores(table: IndexedTable, scores_df: DataFrame, threshold: float) -> None:
    """Idempotently merge one batch of scores into the stored clusters.

    New matches are mapped to edges between clusters, so the connected components graph is never
    larger than the batch. Only the IDs in the batch and the members of relabelled clusters are
    written, and only the buckets containing them are read.
    """
    with scratch_scope(scores_df.sparkSession):
        matches_df = materialize(
            filter_by_threshold(scores_df, threshold).select(*PAIR, "scored_at")
        )
        endpoints_df = matches_df.select(
            F.explode(F.array(*PAIR)).alias(ID),
            F.col("scored_at").alias(_FIRST_MATCHED_AT),
        )
        singletons_df = endpoints_df.select(
            ID, F.col(ID).alias(CLUSTER), _FIRST_MATCHED_AT
        )
        stored_df = (
            table.read(near=singletons_df) if table.exists() else singletons_df.limit(0)
        )
        existing_df = stored_df.join(
            singletons_df.select(ID).distinct(), ID, "left_semi"
        )
        assignments_df = materialize(
            _aggregate_members(singletons_df.unionByName(existing_df))
        )

        edges_df = join_pair_lookup(matches_df, assignments_df).select(
            f"{CLUSTER}_l", f"{CLUSTER}_r"
        )
        components_df = connected_components(edges_df.toDF(*PAIR)).toDF(
            CLUSTER, "merged"
        )
        updates_df = join_lookup(assignments_df, components_df, [CLUSTER])
        if table.exists():
            relabelled_df = components_df.filter(f"merged <> {CLUSTER}")
            members_df = table.find(relabelled_df.select(F.xxhash64(CLUSTER)))
            updates_df = updates_df.unionByName(
                join_lookup(members_df, relabelled_df, [CLUSTER])
            )
        table.upsert(
            _aggregate_members(updates_df.withColumn(CLUSTER, F.col("merged")))
        )


def _aggregate_members(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy(ID).agg(
        F.min(CLUSTER).alias(CLUSTER), F.min(_FIRST_MATCHED_AT).alias(_FIRST_MATCHED_AT)
    )
