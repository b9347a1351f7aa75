"""Normalise externally supplied pair tables: external matcher scores and clerical reviews.

Rows are deduplicated before any record lookup. Hot ids are detected on the input table, where
sampling does not require a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import ID, ID_L, ID_R, PAIR, PROBABILITY
from firmfold.joins.skew import join_pair_lookup
from firmfold.settings import DEFAULT_THRESHOLD, validate_threshold


def canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and pairs with a null id, and put the smaller id on the left."""
    ordered_ids = {ID_L: F.least(*PAIR), ID_R: F.greatest(*PAIR)}
    return pairs.filter(f"{ID_L} <> {ID_R}").withColumns(ordered_ids)


def between(
    pairs: DataFrame, records: DataFrame, ids_like: DataFrame | None = None
) -> DataFrame:
    """Filter to pairs whose ids both exist in ``records``."""
    return join_pair_lookup(pairs, records.select(ID), "left_semi", ids_like=ids_like)


def listed_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Canonicalise and deduplicate the pairs, then join the columns of both records."""
    return join_pair_lookup(
        canonicalise_pairs(pairs).select(*PAIR).distinct(), records, ids_like=pairs
    )


def filter_by_threshold(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows scoring in [threshold, 1], including duplicates. Null and NaN scores are dropped."""
    validate_threshold(threshold)
    return canonicalise_pairs(
        scores.filter(f"{PROBABILITY} BETWEEN {float(threshold)}D AND 1")
    )


def match_edges(
    scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return each unordered pair with its maximum probability, if that meets the threshold.

    among: if given, keep only pairs with both ids in these records.
    """
    filtered_scores = filter_by_threshold(scores, threshold)
    edges = filtered_scores.groupBy(*PAIR).agg(F.max(PROBABILITY).alias(PROBABILITY))
    return edges if among is None else between(edges, among, ids_like=filtered_scores)


def scored_pairs(scores: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return the maximum valid probability for each unordered pair that has one."""
    return match_edges(scores, 0.0, among)


def review_verdicts(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return one verdict per reviewed record pair, with its review and reviewer counts."""
    verdicts = resolve_verdicts(
        reviews,
        F.count("*").alias("reviews"),
        F.count_distinct("reviewer").alias("reviewers"),
        (F.min("is_match") != F.max("is_match")).alias("disputed"),
    )
    return between(verdicts, records, ids_like=reviews)


def labelled_pairs(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return the reviewed pairs with ``verdict``, ``decided_at`` and both records' columns."""
    return join_pair_lookup(resolve_verdicts(reviews), records, ids_like=reviews)


def resolve_verdicts(reviews: DataFrame, *aggregations: Column) -> DataFrame:
    """Return the latest non-null verdict for each reviewed pair, plus any extra aggregations."""
    conclusive_reviews = canonicalise_pairs(reviews.filter("is_match IS NOT NULL"))
    latest = F.max(F.struct("reviewed_at", "review_id", "is_match"))
    return conclusive_reviews.groupBy(*PAIR).agg(
        latest["is_match"].alias("verdict"),
        latest["reviewed_at"].alias("decided_at"),
        *aggregations,
    )
