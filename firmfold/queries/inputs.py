"""Shared query inputs, read from a directory of company tables."""

from pyspark.sql import DataFrame, SparkSession

from firmfold.columns import MENTION_ID, REQUIRED_COLUMNS
from firmfold.conditions import get_referenced_columns
from firmfold.operators import pair_tables
from firmfold.operators.cleaning import clean, clean_records, require_columns
from firmfold.settings import DEFAULT_SETTINGS, Settings
from firmfold.sources.tables import read_table


def cleaned_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the valid, cleaned rows of ``company_records``, retaining any ``extra_columns``."""
    return clean_records(read_table(spark, data_dir, "company_records"), extra_columns)


def cleaned_mention_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return valid mention rows, including duplicates, with the columns ``settings`` references."""
    mentions = read_table(spark, data_dir, "company_mentions")
    require_columns(mentions, [MENTION_ID, *REQUIRED_COLUMNS])
    referenced_columns = get_referenced_columns(
        settings.blocking_rules, settings.comparisons, mentions.columns
    )
    return clean(
        mentions.select(
            *dict.fromkeys([MENTION_ID, *REQUIRED_COLUMNS, *referenced_columns])
        )
    )


def cleaned_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid mentions, deduplicated. Redelivered rows are exact duplicates."""
    return cleaned_mention_rows(spark, data_dir).distinct()


def mentioned_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of cleaned name and country in the mentions."""
    return cleaned_mention_rows(spark, data_dir).drop(MENTION_ID).distinct()


def listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs in ``pair_scores``, joined to the cleaned records on both sides."""
    scores = read_table(spark, data_dir, "pair_scores")
    return pair_tables.listed_pairs(scores, cleaned_records(spark, data_dir))


def reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled pairs and their verdicts, joined to the cleaned records on both sides."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    return pair_tables.labelled_pairs(reviews, cleaned_records(spark, data_dir))


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the ids and verdict of each labelled pair of cleaned records."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    resolved = pair_tables.resolve_verdicts(reviews)
    return pair_tables.between(
        resolved, cleaned_records(spark, data_dir), ids_like=reviews
    )
