"""Summary statistics and output tables for clustering results.

``members`` are cleaned records with a ``cluster_id``. Per-cluster metrics use aggregations rather
than window functions, so clusters of any size are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, COUNTRY, ID, NAME, RECORDS
from firmfold.functions.arithmetic import safe_divide, total
from firmfold.graph.components import connected_components
from firmfold.joins.skew import join_lookup
from firmfold.operators.clustering import edges_by_threshold
from firmfold.operators.pair_tables import match_edges
from firmfold.operators.representatives import representative
from firmfold.storage.scratch import materialize


def summarise_run(result: DataFrame, threshold: float) -> DataFrame:
    """Return a run's summary metrics, counting clusters by their single representative."""
    record_count = F.count("*")
    cluster_count = F.count_if("is_representative")
    return result.agg(
        record_count.alias("total_records"),
        cluster_count.alias("clusters"),
        safe_divide(record_count, cluster_count, if_none=0.0).alias("avg_cluster_size"),
        F.lit(float(threshold)).alias("threshold"),
    )


def result_statistics(result: DataFrame) -> DataFrame:
    """Return one row of result statistics without assuming one representative per cluster."""
    cluster_stats = result.groupBy(CLUSTER).agg(
        F.count("*").alias("size"),
        F.count_if(F.col("is_representative").cast("boolean")).alias("representatives"),
        F.sum(F.length(NAME)).alias("characters"),
    )
    return cluster_stats.agg(
        total("size").alias("total_records"),
        F.count("*").alias("clusters"),
        total("representatives").alias("representatives"),
        F.coalesce(F.avg("size"), F.lit(0.0)).alias("avg_cluster_size"),
        F.coalesce(F.max("size"), F.lit(0)).alias("max_cluster_size"),
        total("characters").alias("name_characters"),
    )


def threshold_sweep(
    records: DataFrame, scores: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute edge and cluster metrics per threshold, clustering all thresholds in one pass."""
    edges = materialize(match_edges(scores, min(thresholds), among=records))
    threshold_edges = edges_by_threshold(edges, thresholds)
    component_stats = (
        connected_components(threshold_edges, by=["threshold"], read_once=True)
        .groupBy("threshold", CLUSTER)
        .count()
        .groupBy("threshold")
        .agg(
            F.count("*").alias("groups"),
            F.sum("count").alias("linked"),
            F.max("count").alias("largest"),
        )
    )
    return (
        records.agg(F.count("*").alias(RECORDS))
        .withColumn("threshold", F.explode(F.lit([float(t) for t in thresholds])))
        .join(
            threshold_edges.groupBy("threshold").agg(F.count("*").alias("edges")),
            "threshold",
            "left",
        )
        .join(component_stats, "threshold", "left")
        .fillna(0)
        .selectExpr(
            "threshold",
            "edges",
            f"{RECORDS} - linked + groups AS clusters",
            f"{RECORDS} - linked AS singletons",
            f"greatest(largest, least({RECORDS}, 1)) AS largest_cluster",
            RECORDS,
        )
        .withColumn("avg_cluster_size", safe_divide(RECORDS, "clusters", if_none=0.0))
        .drop(RECORDS)
    )


def size_distribution(members: DataFrame) -> DataFrame:
    """Count clusters and records per cluster size.

    The unpartitioned windows stay small: n records have fewer than sqrt(2n) distinct cluster sizes.
    """
    cumulative_records = F.sum(RECORDS).over(Window.orderBy(F.desc("cluster_size")))
    share = safe_divide(cumulative_records, F.sum(RECORDS).over(Window.partitionBy()))
    return (
        members.groupBy(CLUSTER)
        .agg(F.count("*").alias("cluster_size"))
        .groupBy("cluster_size")
        .agg(F.count("*").alias("clusters"), F.min(CLUSTER).alias("example_cluster_id"))
        .withColumn(RECORDS, F.expr("cluster_size * clusters"))
        .withColumn("share_at_or_above", share)
        .select(
            "cluster_size",
            "clusters",
            RECORDS,
            "share_at_or_above",
            "example_cluster_id",
        )
    )


def build_company_table(members: DataFrame) -> DataFrame:
    """Build one row per cluster. ``members`` must have ``display_name`` and ``source_system``."""
    representative_record = representative(NAME, COUNTRY, "display_name")
    representatives = members.groupBy(CLUSTER).agg(
        representative_record[ID].alias("representative_id"),
        representative_record[NAME].alias("representative_name"),
        representative_record[COUNTRY].alias("representative_country"),
        representative_record["display_name"].alias("display_name"),
        F.count("*").alias("cluster_size"),
    )
    distinct_counts = members.groupBy(CLUSTER).agg(
        F.count_distinct(NAME).alias("distinct_names"),
        F.count_distinct(COUNTRY).alias("distinct_countries"),
        F.count_distinct("source_system").alias("sources"),
    )
    return representatives.join(distinct_counts, CLUSTER)


def build_alias_directory(members: DataFrame, mentions: DataFrame) -> DataFrame:
    """Map each (name, country) to the cluster with most of its records and count its mentions.

    ``mentions`` must be cleaned and deduplicated.
    """
    aliases = materialize(
        members.groupBy(NAME, COUNTRY, CLUSTER)
        .count()
        .groupBy(NAME, COUNTRY)
        .agg(
            F.min(F.struct(-F.col("count"), CLUSTER))[CLUSTER].alias(CLUSTER),
            F.count("*").alias("clusters"),
            F.sum("count").alias(RECORDS),
        )
    )
    names = members.groupBy(CLUSTER).agg(
        representative(NAME)[NAME].alias("representative_name")
    )
    mention_counts = mentions.groupBy(NAME, COUNTRY).agg(F.count("*").alias("mentions"))
    return (
        join_lookup(aliases, names, [CLUSTER])
        .join(mention_counts, [NAME, COUNTRY], "left")
        .fillna(0, ["mentions"])
        .select(
            NAME,
            COUNTRY,
            CLUSTER,
            "representative_name",
            "clusters",
            RECORDS,
            "mentions",
        )
    )


def cluster_changes(members: DataFrame, legacy: DataFrame) -> DataFrame:
    """Map legacy clusters to new ones and classify each mapping as same, split, merged or mixed."""
    legacy_key = "legacy_cluster_id"
    assignments = legacy.filter(F.col(CLUSTER).isNotNull()).select(
        ID, F.col(CLUSTER).alias(legacy_key)
    )
    overlaps = materialize(
        members.join(assignments, ID)
        .groupBy(legacy_key, CLUSTER)
        .agg(F.count("*").alias("shared_records"))
    )
    legacy_stats = overlaps.groupBy(legacy_key).agg(
        (F.count("*") > 1).alias("split"),
        F.min(F.struct(-F.col("shared_records"), CLUSTER))[CLUSTER].alias("successor"),
    )
    new_stats = overlaps.groupBy(CLUSTER).agg((F.count("*") > 1).alias("merged"))
    change_kind = (
        F.when(F.col("split") & F.col("merged"), "mixed")
        .when(F.col("split"), "split")
        .when(F.col("merged"), "merged")
        .otherwise("same")
    )
    with_legacy_stats = join_lookup(overlaps, legacy_stats, [legacy_key])
    return join_lookup(
        with_legacy_stats, new_stats, [CLUSTER], keys_like=overlaps
    ).select(
        legacy_key,
        CLUSTER,
        "shared_records",
        change_kind.alias("change_kind"),
        (F.col(CLUSTER) == F.col("successor")).alias("is_successor"),
    )
