"""Queries for supervised and unsupervised training of the match model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import MENTION_ID, PAIR, PROBABILITY
from firmfold.model import HAND_SET_MODEL
from firmfold.operators.sampling import exact_sample
from firmfold.operators.scoring import parameter_table
from firmfold.operators.supervised import fit_pair_matcher
from firmfold.operators.training import (
    blocked_pair_counts,
    collect_counts,
    expectation_maximisation,
    random_pair_counts,
    train,
)
from firmfold.queries.inputs import (
    cleaned_mentions,
    cleaned_records,
    listed_pairs,
    reviewed_pairs,
)
from firmfold.reports import levels
from firmfold.reports.blocking import agreement_rates
from firmfold.settings import (
    COUNTRY_COMPARISON,
    COUNTRY_RULE,
    DEFAULT_COMPARISONS,
    DEFAULT_THRESHOLD,
    DEFAULT_TRAINING_SAMPLE,
    NAME_COMPARISON,
    prefix_rule,
)
from firmfold.sources.tables import read_table
from firmfold.storage.scratch import materialize

HOLDOUT_START = datetime(2025, 3, 1, tzinfo=UTC)


def train_match_model(
    spark: SparkSession, data_dir: str, sample_size: int = DEFAULT_TRAINING_SAMPLE
) -> DataFrame:
    """Train on unlabelled company records and return m, u and the weight for each level."""
    records = materialize(cleaned_records(spark, data_dir))
    return parameter_table(spark, train(records, sample_size=sample_size))


def training_sample(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_TRAINING_SAMPLE
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` cleaned mentions."""
    raw_row_count = read_table(spark, data_dir, "company_mentions").count()
    mentions = cleaned_mentions(spark, data_dir)
    return exact_sample(mentions, size, keys=[MENTION_ID], rough_count=raw_row_count)


def training_sample_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters trained on the default sample, half of it and a quarter of it."""
    return levels.sample_size_sweep(
        cleaned_records(spark, data_dir), DEFAULT_TRAINING_SAMPLE
    )


def estimate_u_random_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the u probability of each level from at most one million random pairs."""
    counts = random_pair_counts(cleaned_records(spark, data_dir), DEFAULT_COMPARISONS)
    return levels.build_u_table(spark, counts, DEFAULT_COMPARISONS)


def exact_agreement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact agreement rates on name, country or both, to validate sampled u estimates."""
    return agreement_rates(cleaned_records(spark, data_dir))


def em_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EM history for the name levels on all same-country pairs, using hand-set u."""
    counts = blocked_pair_counts(
        cleaned_records(spark, data_dir), COUNTRY_RULE, [NAME_COMPARISON]
    )
    iterations = expectation_maximisation(counts, [NAME_COMPARISON], HAND_SET_MODEL)
    return levels.training_history(spark, iterations).selectExpr(
        "iteration AS em_round", "gamma AS gamma_name", "m", "match_share", "converged"
    )


def em_country_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the country levels on pairs that share a name prefix, where countries can differ."""
    rule = prefix_rule(3, same_country=False)
    counts = blocked_pair_counts(
        cleaned_records(spark, data_dir), rule, [COUNTRY_COMPARISON]
    )
    iterations = expectation_maximisation(counts, [COUNTRY_COMPARISON], HAND_SET_MODEL)
    num_pairs = F.lit([counts.get((gamma,), 0) for gamma in (0, 1)])[
        F.col("gamma")
    ].cast("long")
    return levels.training_history(spark, iterations[-1:]).select(
        F.col("gamma").alias("gamma_country"),
        num_pairs.alias("pairs"),
        "m",
        "match_share",
        F.col("iteration").alias("rounds"),
        "converged",
    )


def em_joint_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly train the name and country levels on the listed pairs."""
    counts_df = levels.pattern_counts(
        listed_pairs(spark, data_dir), DEFAULT_COMPARISONS
    )
    counts = collect_counts(counts_df, DEFAULT_COMPARISONS)
    iterations = expectation_maximisation(counts, DEFAULT_COMPARISONS, HAND_SET_MODEL)
    return levels.training_history(spark, iterations[-1:]).withColumnRenamed(
        "iteration", "rounds"
    )


def m_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the m probability of each level from matches confirmed by reviewers."""
    confirmed_matches = reviewed_pairs(spark, data_dir).filter("verdict")
    return levels.estimate_m_from_matches(confirmed_matches, DEFAULT_COMPARISONS)


def review_trained_matcher(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a matcher on pairs labelled before ``held_out_from`` and score the holdout pairs."""
    labelled = materialize(reviewed_pairs(spark, data_dir))
    is_training = F.col("decided_at") < held_out_from
    scored = fit_pair_matcher(labelled.filter(is_training)).score(
        labelled.filter(~is_training)
    )
    predicted = (F.col(PROBABILITY) >= DEFAULT_THRESHOLD).alias("predicted")
    return scored.select(*PAIR, "verdict", PROBABILITY, predicted)
