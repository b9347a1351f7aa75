"""Cluster records from pairwise matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, ID, ID_L, ID_R, PAIR, PROBABILITY, RECORDS
from firmfold.graph.components import assign_clusters, connected_components
from firmfold.joins.skew import join_pair_lookup, join_lookup
from firmfold.model import Model
from firmfold.operators.matching import match_links
from firmfold.operators.pair_tables import between, match_edges, filter_by_threshold
from firmfold.operators.representatives import format_result, with_representatives
from firmfold.settings import DEFAULT_THRESHOLD, Settings
from firmfold.storage.scratch import materialize
from firmfold.storage.stores import StageStore, fingerprint_rows


def cluster_records(
    records: DataFrame, scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``cluster_id``: the smallest id in each record's connected component of matches."""
    edges = between(filter_by_threshold(scores, threshold), records)
    return assign_clusters(records, connected_components(edges, read_once=True))


def cluster_matched_ids(
    scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    progress_folder: str | None = None,
) -> DataFrame:
    """Cluster from scores alone, returning only matched ids, each with its ``cluster_size``.

    With a ``progress_folder``, a later call on the same matches resumes from the last checkpoint.
    """
    edges = filter_by_threshold(scores, threshold).select(*PAIR)
    checkpoint_store = None
    if progress_folder:
        checkpoint_store = StageStore(scores.sparkSession, progress_folder).within(
            fingerprint_rows(edges)
        )
    return with_cluster_size(connected_components(edges, progress=checkpoint_store))


def with_cluster_size(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the number of members of each row's cluster as ``cluster_size``."""
    sizes = members.groupBy(*by, CLUSTER).agg(F.count("*").alias("cluster_size"))
    return join_lookup(members, sizes, [*by, CLUSTER]).select(
        *members.columns, "cluster_size"
    )


def cluster_spellings(spellings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the matched spellings with their ``cluster_id``.

    All records of a matched spelling belong to its cluster. All other records are singletons.
    """
    components = connected_components(matches, read_once=True)
    return materialize(spellings.drop(RECORDS).join(components, ID))


def match_and_cluster_spellings(
    spellings: DataFrame, model: Model, settings: Settings, threshold: float
) -> DataFrame:
    """Cluster a model's matches like ``cluster_spellings``, without enumerating the matched pairs."""
    passing_patterns = model.passing(settings.comparisons, threshold)
    links = match_links(
        spellings, settings.blocking_rules, settings.comparisons, passing_patterns
    )
    components = connected_components(links, already_stars=True, read_once=True)
    return materialize(spellings.drop(RECORDS).join(components, ID))


def spread_over_records(
    records: DataFrame, clustered_spellings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join clustered spellings back to all records and format the result.

    Representatives are chosen among the spellings, so the records themselves are joined only once.
    """
    join_keys = [
        name for name in clustered_spellings.columns if name not in (ID, CLUSTER)
    ]
    resolved = materialize(with_representatives(clustered_spellings).drop(ID))
    return format_result(
        join_lookup(records, resolved, join_keys, "left", nulls_match=True), keep=keep
    )


def label_records(records: DataFrame, clustered_spellings: DataFrame) -> DataFrame:
    """Add ``cluster_id`` to all records, given the clusters of their spellings."""
    join_keys = [
        name for name in clustered_spellings.columns if name not in (ID, CLUSTER)
    ]
    members = join_lookup(
        records, clustered_spellings.drop(ID), join_keys, "left", nulls_match=True
    )
    return members.withColumn(CLUSTER, F.coalesce(CLUSTER, ID))


def merge_clusters_by_source_id(members: DataFrame, source_id_col: str) -> DataFrame:
    """Merge clusters that share a source id, using the smallest source id as the new cluster id."""
    source_ids = materialize(
        members.select(CLUSTER, F.col(source_id_col).alias(ID_L)).distinct()
    )
    min_source_ids = source_ids.groupBy(CLUSTER).agg(F.min(ID_L).alias(ID_R))
    merged = connected_components(join_lookup(source_ids, min_source_ids, [CLUSTER]))
    return join_lookup(
        members.drop(CLUSTER),
        merged.withColumnRenamed(ID, source_id_col),
        [source_id_col],
    )


def cluster_source_ids(
    records: DataFrame,
    scores: DataFrame,
    source_id_col: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Map each non-empty source id string to the smallest one in its connected component."""
    id_mapping = records.filter(F.col(source_id_col) != "").select(
        ID, F.col(source_id_col).alias("own")
    )
    edges = join_pair_lookup(filter_by_threshold(scores, threshold), id_mapping)
    components = connected_components(edges.select("own_l", "own_r").toDF(*PAIR))
    source_ids = id_mapping.select(F.col("own").alias(ID)).distinct()
    return assign_clusters(source_ids, components).withColumnRenamed(ID, source_id_col)


def edges_by_threshold(edges: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Explode each edge into one row per ``threshold`` that its score meets."""
    threshold_col = F.explode(
        F.lit([float(threshold) for threshold in thresholds])
    ).alias("threshold")
    return edges.select("*", threshold_col).filter(
        F.col(PROBABILITY) >= F.col("threshold")
    )


def split_oversized_clusters(
    records: DataFrame,
    scores: DataFrame,
    max_size: int,
    thresholds: Sequence[float] = (0.5, 0.6, 0.7, 0.8, 0.9),
) -> DataFrame:
    """Assign each record its cluster at the lowest ``threshold`` that satisfies ``max_size``.

    A cluster that is still too large at the highest threshold is not split further. All thresholds
    are clustered in one pass.
    """
    if max_size < 1:
        raise ValueError(f"The size limit must be at least 1, not {max_size}")
    thresholds = sorted(map(float, thresholds))
    edges = edges_by_threshold(
        between(filter_by_threshold(scores, thresholds[0]), records), thresholds
    )
    components = connected_components(edges, by=["threshold"])
    clusters_by_threshold = with_cluster_size(components, by=["threshold"])

    # Clusters only shrink as the threshold rises, so the skipped thresholds are always the lowest.
    should_split = (F.col("cluster_size") > max_size) & (
        F.col("threshold") < thresholds[-1]
    )
    assignments = clusters_by_threshold.groupBy(ID).agg(
        F.count_if(should_split).cast("int").alias("skipped"),
        F.min(
            F.when(~should_split, F.struct("threshold", CLUSTER, "cluster_size"))
        ).alias("layer"),
    )
    return records.join(assignments, ID, "left").select(
        *records.columns,
        F.coalesce(f"layer.{CLUSTER}", ID).alias(CLUSTER),
        F.coalesce("layer.cluster_size", F.lit(1)).alias("cluster_size"),
        F.lit(thresholds)[F.coalesce("skipped", F.lit(0))].alias("threshold"),
    )


def cluster_with_verdicts(
    records: DataFrame,
    scores: DataFrame,
    verdicts: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Cluster records after adding confirmed pairs to the matches and removing rejected pairs.

    ``has_conflict`` flags both records of a rejected pair that is still transitively connected.
    """
    verdicts = materialize(verdicts.select(*PAIR, "verdict"))
    confirmed, rejected = (
        verdicts.filter(cond).select(*PAIR) for cond in ("verdict", "NOT verdict")
    )
    retained_edges = match_edges(scores, threshold, among=records).join(
        rejected, PAIR, "left_anti"
    )
    components = connected_components(
        retained_edges.select(*PAIR).unionByName(confirmed)
    )
    conflicting_ids = (
        join_pair_lookup(rejected, components)
        .filter(f"{CLUSTER}_l = {CLUSTER}_r")
        .select(F.explode(F.array(*PAIR)).alias(ID), F.lit(True).alias("has_conflict"))
        .distinct()
    )
    flagged = assign_clusters(records, components).join(conflicting_ids, ID, "left")
    return flagged.fillna(False, ["has_conflict"])
