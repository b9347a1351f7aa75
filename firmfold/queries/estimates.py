"""Low-cost estimates for sizing a job on the large feed before running it."""

from pyspark.sql import DataFrame, SparkSession

from firmfold.columns import ID, MENTION_ID
from firmfold.functions.text import prefix
from firmfold.operators.similar_names import similar_names
from firmfold.queries.inputs import (
    cleaned_mention_rows,
    cleaned_records,
    mentioned_names,
)
from firmfold.reports import estimates
from firmfold.sources.tables import read_table
from firmfold.storage.scratch import materialize

REPORTED_PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct name count per country, which determines the comparison cost."""
    return estimates.estimate_distinct_names(cleaned_mention_rows(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which names occur in at least 0.1% of rows, such as placeholders and large firms."""
    return estimates.estimate_frequent_names(cleaned_mention_rows(spark, data_dir))


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find most near-duplicate names within a country whose two-character prefixes differ."""
    names = materialize(mentioned_names(spark, data_dir))
    return similar_names(names, condition=prefix("name_l", 2) != prefix("name_r", 2))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pair score percentiles per country, to check whether one threshold suits all."""
    scores = read_table(spark, data_dir, "pair_scores")
    return estimates.score_quantiles(
        scores, cleaned_records(spark, data_dir), REPORTED_PERCENTILES
    )


def approx_level_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of same-country mention pairs at each name comparison level."""
    mentions = cleaned_mention_rows(spark, data_dir).withColumnRenamed(MENTION_ID, ID)
    return estimates.estimate_pairs_per_level(mentions)
