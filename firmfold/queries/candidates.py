"""Candidate pair queries and reports for choosing blocking rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import (
    COUNTRY,
    COUNTRY_L,
    COUNTRY_R,
    ID,
    MENTION_ID,
    NAME_L,
    NAME_R,
    PAIR,
    RECORDS,
)
from firmfold.joins import shared_words
from firmfold.operators.blocking import (
    blocking_condition,
    candidate_pairs,
    pairs_for_rule,
)
from firmfold.operators.cleaning import distinct_spellings
from firmfold.operators.scoring import matching_columns
from firmfold.queries.inputs import (
    cleaned_mention_rows,
    cleaned_mentions,
    cleaned_records,
    mentioned_names,
    reviewed_pairs,
)
from firmfold.reports import blocking
from firmfold.settings import COUNTRY_RULE, DEFAULT_RULES, edit_rule, prefix_rule
from firmfold.sources.documents import bundled_settings, load_settings
from firmfold.storage.scratch import materialize


def candidate_pairs_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs and their values, blocked on country and a two-character name prefix."""
    records = materialize(cleaned_records(spark, data_dir))
    in_second_rule = blocking_condition(prefix_rule(3), records.columns).alias(
        "in_second_rule"
    )
    pairs = candidate_pairs(records, [prefix_rule(2)])
    return pairs.select(*PAIR, NAME_L, NAME_R, COUNTRY_L, COUNTRY_R, in_second_rule)


def candidate_pairs_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs for the template's rules, each with the first rule it satisfies."""
    records = materialize(cleaned_records(spark, data_dir))
    rules = bundled_settings("template").blocking_rules
    return candidate_pairs(records, rules).select(*PAIR, "match_key")


def near_spelling_pairs(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Return same-country pairs of distinct names within a maximum edit distance (default 3)."""
    spellings = materialize(distinct_spellings(cleaned_records(spark, data_dir)))
    pairs = pairs_for_rule(spellings, edit_rule(max_edits)).filter(
        f"{NAME_L} <> {NAME_R}"
    )
    return pairs.select(
        F.col(COUNTRY_L).alias(COUNTRY),
        F.least(NAME_L, NAME_R).alias("name_l"),
        F.greatest(NAME_L, NAME_R).alias("name_r"),
        F.levenshtein(NAME_L, NAME_R, max_edits).alias("edit_distance"),
        F.expr("records_l * records_r").alias("record_pairs"),
    )


def shared_word_pairs(
    spark: SparkSession, data_dir: str, cutoff: float = 0.7
) -> DataFrame:
    """Return same-country pairs of mentioned names whose token Jaccard score meets the cutoff."""
    return shared_words.shared_word_pairs(
        materialize(mentioned_names(spark, data_dir)), cutoff
    )


def blocking_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mention pairs that each default blocking rule would generate."""
    costs = blocking.rule_costs(
        cleaned_mention_rows(spark, data_dir), DEFAULT_RULES, MENTION_ID
    )
    is_selective = (F.col("share") < blocking.MAX_PAIR_FRACTION).alias(
        "under_one_percent"
    )
    return costs.select(
        "match_key", "blocks", "pairs", "new_pairs", "share", is_selective
    )


def settings_cost_check(
    spark: SparkSession, data_dir: str, document: str | None = None
) -> DataFrame:
    """Count the mention pairs that a settings file would generate; defaults to the template.

    The last row shows whether all rules combined stay under 1% of all possible pairs.
    """
    settings = (
        load_settings(spark, document) if document else bundled_settings("template")
    )
    mentions = cleaned_mention_rows(spark, data_dir, settings).withColumnRenamed(
        MENTION_ID, ID
    )
    matching_columns(mentions, settings)
    costs = blocking.rule_costs(mentions, settings.blocking_rules, once_per=ID)
    is_selective = F.col("total_share") < blocking.MAX_PAIR_FRACTION
    return costs.drop("blocks", "share").withColumn("under_one_percent", is_selective)


def largest_blocks(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the mention blocks that generate the most pairs under each default rule."""
    mention_rows = cleaned_mention_rows(spark, data_dir)
    report = blocking.largest_blocks(
        mention_rows, prefix_lengths=(2, 3, 0), top=top, once_per=MENTION_ID
    )
    return report.withColumnRenamed(RECORDS, "mentions")


def prefix_length_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the shortest name prefix that retains under 1% of each country's pairs."""
    return blocking.prefix_length_advice(cleaned_records(spark, data_dir))


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each blocking rule's recall on the matches confirmed by clerical review."""
    rules = {
        "prefix2": prefix_rule(2),
        "prefix3": prefix_rule(3),
        "edit3": edit_rule(3),
        "country": COUNTRY_RULE,
    }
    return blocking.rule_recall(reviewed_pairs(spark, data_dir), rules)


def cross_country_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names mentioned with multiple countries and count the pairs the default rules miss."""
    report = blocking.find_cross_country_names(cleaned_mentions(spark, data_dir))
    return report.withColumnRenamed(RECORDS, "mentions")
