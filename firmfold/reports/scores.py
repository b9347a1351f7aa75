"""Score distributions, and evaluation of scores and clusters against clerical review labels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.columns import (
    CLUSTER,
    COUNTRY_L,
    COUNTRY_R,
    ID,
    NAME_L,
    NAME_R,
    PAIR,
    PROBABILITY,
)
from firmfold.functions.arithmetic import safe_divide
from firmfold.functions.rows import explode_rows
from firmfold.joins.skew import join_pair_lookup
from firmfold.model import Model
from firmfold.operators.blocking import blocking_condition
from firmfold.operators.comparison import compute_comparison_vectors
from firmfold.operators.pair_tables import scored_pairs
from firmfold.operators.scoring import score
from firmfold.settings import DEFAULT_THRESHOLD, Settings
from firmfold.storage.scratch import materialize


def score_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Count the pairs in each equal-width score bin, and those at or above its lower bound."""
    all_bins = scores.sparkSession.range(bins, numPartitions=1).select("id", F.lit(0))
    descending_window = Window.orderBy(F.desc("bin"))
    return (
        scores.select(_score_bin(bins), F.lit(1).alias("pairs"))
        .union(all_bins)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("pairs").alias("pairs"))
        .select(
            "bin",
            (F.col("bin") / bins).alias("lower_bound"),
            "pairs",
            F.sum("pairs").over(descending_window).alias("pairs_at_or_above"),
        )
    )


def calibration(scores: DataFrame, labels: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean score and confirmed match rate of the reviewed pairs in each score bin.

    Where the two differ, scores are miscalibrated and a threshold cannot be read as a probability.
    """
    return (
        scores.join(labels, PAIR)
        .groupBy(_score_bin(bins))
        .agg(
            F.count("*").alias("reviewed_pairs"),
            F.avg(PROBABILITY).alias("mean_score"),
            F.avg(F.col("verdict").cast("int")).alias("confirmed_share"),
        )
    )


def _score_bin(bins: int) -> Column:
    return F.expr(f"int(least(floor({PROBABILITY} * {bins}), {bins - 1})) AS bin")


def model_errors(
    labelled: DataFrame,
    model: Model,
    settings: Settings,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the labelled pairs that the model misclassifies, with the ``cause`` of each error.

    To fix ``not_a_candidate``, loosen the blocking rules. For ``below_threshold``, lower the
    cut-offs or the threshold. For ``false_match``, do the opposite.
    """
    columns = [
        name.removesuffix("_l") for name in labelled.columns if name.endswith("_l")
    ]
    is_candidate = reduce(
        or_, (blocking_condition(rule, columns) for rule in settings.blocking_rules)
    )
    meets_threshold = F.col(PROBABILITY) >= threshold
    is_match = F.col("verdict")
    cause = (
        F.when(is_match & ~is_candidate, "not_a_candidate")
        .when(is_match & ~meets_threshold, "below_threshold")
        .when(~is_match & is_candidate & meets_threshold, "false_match")
    )
    gamma_columns = [comparison.gamma_column for comparison in settings.comparisons]
    return (
        score(
            materialize(compute_comparison_vectors(labelled, settings.comparisons)),
            model,
            settings,
        )
        .withColumn("cause", cause)
        .filter("cause IS NOT NULL")
        .select(
            *PAIR,
            NAME_L,
            NAME_R,
            COUNTRY_L,
            COUNTRY_R,
            *gamma_columns,
            PROBABILITY,
            "cause",
        )
    )


def threshold_accuracy(
    scores: DataFrame, labels: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute precision and recall at each threshold. Unscored pairs are predicted non-matches."""
    labelled = labels.join(scores, PAIR, "left")
    return _confusion_metrics(
        labelled, "threshold", {float(t): F.col(PROBABILITY) >= t for t in thresholds}
    )


def clustering_accuracy(
    clusterings: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Compute precision and recall per clustering. Same-cluster pairs are predicted matches."""
    columns = {name: f"cluster{i}" for i, name in enumerate(clusterings)}
    assignments = None
    for name, members in clusterings.items():
        cluster_ids = members.select(ID, F.col(CLUSTER).alias(columns[name]))
        assignments = (
            cluster_ids
            if assignments is None
            else assignments.join(cluster_ids, ID, "full")
        )
    labelled = join_pair_lookup(labels, materialize(assignments), "left")
    same_cluster = {
        name: F.expr(f"{column}_l = {column}_r") for name, column in columns.items()
    }
    return _confusion_metrics(labelled, "clustering", same_cluster)


def _confusion_metrics(
    labelled: DataFrame, key_column: str, predictions: Mapping[object, Column]
) -> DataFrame:
    """Compute confusion matrix metrics per prediction in one pass. Null predicts a non-match."""
    is_match, rows = F.col("verdict"), []
    for key, prediction in predictions.items():
        predicted = F.coalesce(prediction, F.lit(False))
        rows.append(
            {
                key_column: key,
                "true_positives": F.count_if(predicted & is_match),
                "false_positives": F.count_if(predicted & ~is_match),
                "false_negatives": F.count_if(~predicted & is_match),
                "true_negatives": F.count_if(~predicted & ~is_match),
            }
        )
    return labelled.agg(explode_rows(rows)).withColumns(
        {
            "match_precision": safe_divide(
                "true_positives", F.expr("true_positives + false_positives")
            ),
            "match_recall": safe_divide(
                "true_positives", F.expr("true_positives + false_negatives")
            ),
        }
    )


def build_review_queue(
    scores: DataFrame,
    labels: DataFrame,
    records: DataFrame,
    size: int,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the ``size`` unlabelled pairs nearest the threshold, joining names only for those."""
    sort_keys = [F.abs(F.col(PROBABILITY) - threshold), *PAIR]
    unlabelled = scored_pairs(scores, among=records).join(labels, PAIR, "left_anti")
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    closest_pairs = unlabelled.orderBy(*sort_keys).limit(size)
    queue = materialize(closest_pairs.withColumn("queue_rank", rank))
    queued_ids = queue.select(F.explode(F.array(*PAIR)).alias(ID))
    return join_pair_lookup(queue, records.join(queued_ids, ID, "left_semi")).select(
        "queue_rank", *PAIR, NAME_L, NAME_R, COUNTRY_L, COUNTRY_R, PROBABILITY
    )
