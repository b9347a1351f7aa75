"""Graph diagnostics for companies merged by false matches: sparse clusters, hubs and chains.

``members`` are cleaned records with a ``cluster_id``; ``edges`` are their distinct matches, with
the smaller id on the left.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import (
    CLUSTER,
    COUNTRY,
    COUNTRY_L,
    COUNTRY_R,
    ID,
    ID_L,
    ID_R,
    NAME,
    NAME_L,
    NAME_R,
    PAIR,
    PROBABILITY,
)
from firmfold.functions.arithmetic import pair_count, safe_divide
from firmfold.functions.rows import explode_rows
from firmfold.graph import walks
from firmfold.joins.skew import join_pair_lookup, join_lookup
from firmfold.operators.comparison import compute_comparison_vectors
from firmfold.operators.pair_tables import scored_pairs
from firmfold.operators.representatives import representative
from firmfold.settings import DEFAULT_COMPARISONS, DEFAULT_THRESHOLD
from firmfold.storage.scratch import materialize

# The lowest Jaro-Winkler level (cut-off 0.75) in the default name comparison.
_MIN_SIMILAR_NAME_LEVEL = 4


def cohesion(
    members: DataFrame, scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute edge density and score statistics for each non-singleton cluster."""
    edge_score = F.when(F.col(PROBABILITY) >= threshold, F.col(PROBABILITY))
    intra_cluster_stats = (
        join_pair_lookup(
            scored_pairs(scores), members.select(ID, CLUSTER), ids_like=scores
        )
        .filter(f"{CLUSTER}_l = {CLUSTER}_r")
        .groupBy(F.col(f"{CLUSTER}_l").alias(CLUSTER))
        .agg(
            F.count(edge_score).alias("edges"),
            F.min(edge_score).alias("min_score"),
            F.avg(edge_score).alias("avg_score"),
            F.count_if(edge_score.isNull()).alias("rejected_pairs"),
        )
    )
    density = safe_divide("edges", pair_count("cluster_size")).alias("density")
    return intra_cluster_stats.join(_sizes(members), CLUSTER).select(
        CLUSTER,
        "cluster_size",
        "edges",
        density,
        "min_score",
        "avg_score",
        "rejected_pairs",
    )


def find_hubs(records: DataFrame, edges: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` records by degree, with triangle counts and clustering coefficients.

    To avoid generating all pairs of a hub's neighbours, collect the hubs adjacent to each record,
    then count each edge towards the hubs adjacent to both of its endpoints.
    """
    directions = [
        {"hub": F.col(src), ID: F.col(dst)} for src, dst in ((ID_L, ID_R), (ID_R, ID_L))
    ]
    neighbours = edges.select(explode_rows(directions))
    top_hubs = materialize(
        neighbours.groupBy("hub")
        .agg(F.count("*").alias("partners"))
        .orderBy(F.desc("partners"), "hub")
        .limit(top_n)
    )
    hub_neighbours = join_lookup(neighbours, top_hubs, ["hub"], "left_semi")
    adjacent_hubs = materialize(
        hub_neighbours.groupBy(ID).agg(F.collect_list("hub").alias("hubs"))
    )
    triangle_counts = (
        join_pair_lookup(edges, adjacent_hubs)
        .select(F.explode(F.array_intersect("hubs_l", "hubs_r")).alias("hub"))
        .groupBy("hub")
        .agg(F.count("*").alias("linked_partner_pairs"))
    )
    return (
        records.select(F.col(ID).alias("hub"), NAME, COUNTRY)
        .join(top_hubs, "hub")
        .join(triangle_counts, "hub", "left")
        .fillna(0, ["linked_partner_pairs"])
        .withColumn(
            "closure", safe_divide("linked_partner_pairs", pair_count("partners"))
        )
        .withColumnRenamed("hub", ID)
    )


def bridges(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge whose removal disconnects a cluster, with the record count on each side."""
    cluster_edges = _with_cluster_id(edges, members)
    bridge_edges = materialize(
        cluster_edges.join(walks.find_bridges(cluster_edges), PAIR)
    )
    side_size_exprs = (
        f"if(far_end = {ID}_{side}, far_side, cluster_size - far_side) AS side_{side}"
        for side in "lr"
    )
    with_cluster_size = join_lookup(bridge_edges, _sizes(members), [CLUSTER])
    return with_cluster_size.selectExpr(*PAIR, CLUSTER, PROBABILITY, *side_size_exprs)


def chain_depth(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest path length from each record to its cluster representative."""
    roots = materialize(
        members.groupBy(CLUSTER).agg(representative()[ID].alias("root"))
    )
    hops = walks.hops_to_root(_with_cluster_id(edges, members), roots)
    return (
        join_lookup(members.select(ID, CLUSTER), roots, [CLUSTER])
        .join(hops, ID, "left")
        .selectExpr(
            ID, CLUSTER, "root AS representative_id", "coalesce(hops, 0) AS hops"
        )
    )


def find_weak_members(result: DataFrame) -> DataFrame:
    """Return members with low name similarity to their representative, or a different country."""
    column_mapping = {
        NAME: NAME_L,
        "representative_name": NAME_R,
        COUNTRY: COUNTRY_L,
        "representative_country": COUNTRY_R,
    }
    pairs = result.filter("NOT is_representative").withColumnsRenamed(column_mapping)
    return (
        compute_comparison_vectors(pairs, DEFAULT_COMPARISONS, keep_similarities=True)
        .filter(f"gamma_name < {_MIN_SIMILAR_NAME_LEVEL} OR gamma_country = 0")
        .select(
            ID,
            CLUSTER,
            F.col(NAME_L).alias(NAME),
            F.col(NAME_R).alias("representative_name"),
            F.col(f"jaro_winkler_{NAME}").alias("jaro_winkler"),
            "gamma_name",
            "gamma_country",
        )
    )


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy(CLUSTER).agg(F.count("*").alias("cluster_size"))


def _with_cluster_id(edges: DataFrame, members: DataFrame) -> DataFrame:
    return materialize(
        join_lookup(edges, members.select(F.col(ID).alias(ID_L), CLUSTER), [ID_L])
    )
