"""Reports on pair distributions across comparison levels and the parameters trained from them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmfold.columns import NAME_L, NAME_R
from firmfold.functions.arithmetic import safe_divide, total
from firmfold.functions.rows import explode_rows, create_local_dataframe
from firmfold.functions.similarity import SIMILARITIES
from firmfold.operators.cleaning import distinct_spellings
from firmfold.operators.comparison import compute_comparison_vectors
from firmfold.operators.matching import count_patterns_by_rule
from firmfold.operators.sampling import exact_sample
from firmfold.operators.scoring import parameter_table
from firmfold.operators.training import (
    Iteration,
    PatternCounts,
    estimate_m,
    estimate_u,
    level_proportions,
    level_totals,
)
from firmfold.settings import DEFAULT_SETTINGS, BlockingRule, Comparison, Settings
from firmfold.storage.scratch import materialize, scratch_scope


def level_histogram(
    records: DataFrame, rules: Sequence[BlockingRule], comparisons: Sequence[Comparison]
) -> DataFrame:
    """Return the count and share of candidate pairs by blocking rule and comparison vector."""
    counts = count_patterns_by_rule(
        materialize(distinct_spellings(records)), rules, comparisons
    )
    return counts.withColumn(
        "share", safe_divide("pairs", F.sum("pairs").over(Window.partitionBy()))
    )


def evaluate_cutoffs(labelled: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Compute match and non-match counts, precision and recall per name similarity and cutoff."""
    similarities = labelled.select(
        "verdict",
        *(
            measure(NAME_L, NAME_R).alias(name)
            for name, measure in SIMILARITIES.items()
        ),
    )
    counts = explode_rows(
        {
            "measure": measure,
            "cutoff": float(cutoff),
            "matches": F.expr(f"count_if(verdict AND {measure} >= {cutoff}D)"),
            "non_matches": F.expr(f"count_if(NOT verdict AND {measure} >= {cutoff}D)"),
        }
        for measure in SIMILARITIES
        for cutoff in cutoffs
    )
    return (
        similarities.agg(counts, F.count_if("verdict").alias("confirmed"))
        .withColumn(
            "match_precision", safe_divide("matches", F.expr("matches + non_matches"))
        )
        .withColumn("match_recall", safe_divide("matches", "confirmed"))
        .drop("confirmed")
    )


def pattern_counts(pairs: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Count the given pairs by comparison vector."""
    gamma_columns = [comparison.gamma_column for comparison in comparisons]
    return (
        compute_comparison_vectors(pairs, comparisons)
        .groupBy(*gamma_columns)
        .agg(F.count("*").alias("pairs"))
    )


def estimate_m_from_matches(
    matches: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Return the count and share (m probability) of confirmed matches at each level."""
    level_counts = explode_rows(
        {
            "comparison": c.name,
            "gamma": gamma,
            "matches": total(F.expr(f"if({c.gamma_column} = {gamma}, pairs, 0)")),
        }
        for c in comparisons
        for gamma in range(len(c.levels))
    )
    counts = pattern_counts(matches, comparisons).agg(
        level_counts, F.sum("pairs").alias("confirmed")
    )
    return counts.withColumn("m", safe_divide("matches", "confirmed")).drop("confirmed")


def build_u_table(
    spark: SparkSession, sample_counts: PatternCounts, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Return the random pair count and the resulting u probability for each level."""
    total_pairs = sum(sample_counts.values())
    u_probabilities = level_proportions(sample_counts, comparisons)
    rows = [
        (name, gamma, num_pairs, total_pairs, u_probabilities[name][gamma])
        for name, level_counts in level_totals(sample_counts, comparisons).items()
        for gamma, num_pairs in enumerate(level_counts)
    ]
    schema = "comparison string, gamma int, pairs bigint, pairs_used bigint, u double"
    return create_local_dataframe(spark, rows if total_pairs else [], schema)


def training_history(spark: SparkSession, iterations: Sequence[Iteration]) -> DataFrame:
    """Return one row per EM iteration and level, with the estimates after that iteration."""
    rows = [
        (
            name,
            gamma,
            float(m),
            iteration.match_share,
            iteration.number,
            iteration.converged,
        )
        for iteration in iterations
        for name, m_probabilities in iteration.m.items()
        for gamma, m in enumerate(m_probabilities)
    ]
    schema = (
        "comparison string, gamma int, m double, match_share double, iteration int, "
        "converged boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def sample_size_sweep(
    records: DataFrame,
    max_size: int,
    halvings: int = 2,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the parameters trained on up to ``max_size`` records, on half of those, and so on.

    If the weights still change from one ``sample_size`` to the next, a larger sample is needed.
    """
    spark, tables = records.sparkSession, []
    with scratch_scope(spark):
        sample = materialize(records)
        row_count = sample.count()
        initial_model = estimate_u(sample, settings, population=row_count)
        sizes = {
            min(max_size, row_count) >> halving for halving in range(halvings + 1)
        } - {0}
        for size in sorted(sizes, reverse=True):
            sample, row_count = exact_sample(sample, size, rough_count=row_count), size
            parameters = parameter_table(
                spark, estimate_m(sample, initial_model, settings), settings
            )
            tables.append(parameters.selectExpr(f"{size}L AS sample_size", "*"))
    schema_template = parameter_table(spark, initial_model, settings).selectExpr(
        "0L AS sample_size", "*"
    )
    return reduce(DataFrame.unionByName, tables, schema_template.limit(0))
