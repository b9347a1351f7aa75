"""Similarities and comparison levels of record pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import NAME_L, NAME_R, PAIR
from firmfold.functions.similarity import (
    add_prefix_bonus,
    jaccard_chars,
    jaccard_tokens,
    jaro,
)
from firmfold.operators import pair_tables
from firmfold.operators.cleaning import distinct_spellings
from firmfold.operators.comparison import compute_comparison_vectors, level_label
from firmfold.operators.matching import count_patterns
from firmfold.queries.inputs import cleaned_records, listed_pairs, reviewed_pairs
from firmfold.reports import levels
from firmfold.settings import (
    DEFAULT_COMPARISONS,
    DEFAULT_RULES,
    NAME_COMPARISON,
    name_comparison,
    prefix_rule,
)
from firmfold.sources.documents import bundled_settings
from firmfold.sources.tables import read_table
from firmfold.storage.scratch import materialize

REVIEWED_CUTOFFS = (0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95)


def name_jaro_winkler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaro and Jaro-Winkler name similarity for each pair in ``pair_scores``."""
    return (
        listed_pairs(spark, data_dir)
        .withColumn("jaro", jaro(NAME_L, NAME_R))
        .withColumn("jaro_winkler", add_prefix_bonus(F.col("jaro"), NAME_L, NAME_R))
        .select(*PAIR, "jaro", "jaro_winkler")
    )


def name_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character and token Jaccard name similarity for each pair in ``pair_scores``."""
    return listed_pairs(spark, data_dir).select(
        *PAIR,
        jaccard_chars(NAME_L, NAME_R).alias("jaccard_chars"),
        jaccard_tokens(NAME_L, NAME_R).alias("jaccard_tokens"),
    )


def comparison_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default name and country comparison levels for each pair in ``pair_scores``."""
    vectors = compute_comparison_vectors(
        listed_pairs(spark, data_dir), DEFAULT_COMPARISONS
    )
    return vectors.select(*PAIR, "gamma_name", "gamma_country")


def comparison_levels_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute levels and labels for each pair in ``pair_scores`` using the template settings."""
    comparisons = bundled_settings("template").comparisons
    level_columns = [
        (c.gamma_column, level_label(c).alias(f"{c.name}_label")) for c in comparisons
    ]
    vectors = compute_comparison_vectors(listed_pairs(spark, data_dir), comparisons)
    return vectors.select(
        *PAIR, *(column for columns in level_columns for column in columns)
    )


def level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs by blocking rule and name level, to assess the costly country rule."""
    records = cleaned_records(spark, data_dir)
    return levels.level_histogram(records, DEFAULT_RULES, [NAME_COMPARISON])


def level_shift_token_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare name levels under character and token Jaccard for the primary rule's candidates."""
    variants = [
        name_comparison(name="chars"),
        name_comparison(jaccard_measure="jaccard_tokens", name="tokens"),
    ]
    spellings = materialize(distinct_spellings(cleaned_records(spark, data_dir)))
    return count_patterns(spellings, prefix_rule(2), variants)


def review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate and conflicting reviews into one label per reviewed pair."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    return pair_tables.review_verdicts(reviews, cleaned_records(spark, data_dir))


def similarity_cutoff_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the reviewed pairs per similarity measure and cut-off."""
    return levels.evaluate_cutoffs(reviewed_pairs(spark, data_dir), REVIEWED_CUTOFFS)
