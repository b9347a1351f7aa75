"""Single-pass, low-memory estimates of metrics that need a large shuffle to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmfold.columns import (
    COUNTRY,
    COUNTRY_L,
    COUNTRY_R,
    ID,
    NAME,
    PROBABILITY,
    RECORDS,
)
from firmfold.functions.arithmetic import pair_count, total, deterministic_uniform
from firmfold.functions.rows import create_local_dataframe
from firmfold.joins.skew import join_pair_lookup
from firmfold.operators.pair_tables import scored_pairs
from firmfold.operators.sampling import DEFAULT_SEED
from firmfold.operators.training import blocked_pair_counts
from firmfold.settings import EXACT, NAME_COMPARISON, BlockingRule, Comparison

# Every task builds one sketch per group. Groups are split into this many hash buckets so that no
# single task has to merge the sketches from all other tasks.
_NUM_SKETCH_BUCKETS = 32

# The rank error of a quantile is at most 1 / _QUANTILE_ACCURACY of the row count.
_QUANTILE_ACCURACY = 1_000


def estimate_distinct_names(records: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct name count per country.

    Each hash bucket of names has a small HyperLogLog sketch, unaffected by duplicates or row order.
    The buckets are disjoint, so their estimates can be summed, giving a standard error of 0.8%.
    """
    return (
        records.groupBy(COUNTRY, F.pmod(F.hash(NAME), F.lit(_NUM_SKETCH_BUCKETS)))
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct(NAME, 0.05).alias("names"),
        )
        .groupBy(COUNTRY)
        .agg(F.sum("rows").alias("row_count"), F.sum("names").alias("distinct_names"))
    )


def estimate_frequent_names(records: DataFrame, support: float = 0.001) -> DataFrame:
    """Return all names with a relative frequency of at least ``support``, and none below half that.

    Each hash bucket of names has a frequent-items sketch. Its error is less than a quarter of
    ``support``, even if the bucket receives four times its expected share of the rare names.
    """
    k, max_tracked = (
        math.ceil(factor / support / _NUM_SKETCH_BUCKETS) for factor in (16, 48)
    )
    top_names = F.expr(f"approx_top_k({NAME}, {k}, {max_tracked})").alias("top")
    return (
        records.groupBy(F.pmod(F.hash(NAME), F.lit(_NUM_SKETCH_BUCKETS)))
        .agg(top_names, F.count("*").alias("rows"))
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
        .select(F.inline("top"), "all_rows")
        .filter(F.col("count") >= 0.75 * support * F.col("all_rows"))
        .select(F.col("item").alias(NAME), F.col("count").alias("estimated_rows"))
    )


def score_quantiles(
    scores: DataFrame, records: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate score percentiles for the pairs within each country."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(PROBABILITY, fractions, _QUANTILE_ACCURACY)
    return (
        join_pair_lookup(
            scored_pairs(scores), records.select(ID, COUNTRY), ids_like=scores
        )
        .filter(F.col(COUNTRY_L) == F.col(COUNTRY_R))
        .groupBy(F.col(COUNTRY_L).alias(COUNTRY))
        .agg(F.count("*").alias("pairs"), quantiles.alias("score"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(COUNTRY, "pairs", F.inline(F.arrays_zip("percent", "score")))
        .select(COUNTRY, "percent", "pairs", "score")
    )


def estimate_pairs_per_level(
    records: DataFrame,
    comparison: Comparison = NAME_COMPARISON,
    target_pairs: int = 1_000_000,
    target_records: int = 400_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the number of same-country pairs of cleaned records at each name level.

    The total and exact-match pair counts are derived from group sizes. The remaining pairs are
    allocated in proportion to a uniform pair sample: records are downsampled, assigned to random
    groups, and paired within group and country. Rows with the same id are duplicates and count once.
    """
    if (comparison.column, comparison.levels[0].measure) != (NAME, EXACT):
        raise ValueError(
            "The forecast needs a name comparison that starts with the exact level"
        )
    record_count, total_pairs, exact_pairs = map(
        int,
        records.groupBy(COUNTRY, F.xxhash64(NAME))
        .agg(F.count_distinct(ID).alias("count"))
        .groupBy(COUNTRY)
        .agg(F.sum("count").alias(RECORDS), F.sum(pair_count("count")).alias("equal"))
        .agg(total(RECORDS), total(pair_count(RECORDS)), total("equal"))
        .first(),
    )
    inexact_pairs, sample_counts = total_pairs - exact_pairs, {}
    if inexact_pairs:
        fraction = min(
            1.0,
            max(target_records / record_count, math.sqrt(target_pairs / inexact_pairs)),
        )
        num_groups = max(1, int(inexact_pairs * fraction**2 / target_pairs))
        group_id = F.floor(deterministic_uniform(seed + 1, ID) * num_groups)
        sample = (
            records.filter(deterministic_uniform(seed, ID) < fraction)
            .distinct()
            .withColumn("_group", group_id)
        )
        sample_counts = blocked_pair_counts(
            sample, BlockingRule((COUNTRY, "_group")), [comparison]
        )

    level_counts = [
        sample_counts.get((gamma,), 0) for gamma in range(len(comparison.levels) - 1)
    ]
    estimates = [
        *(inexact_pairs * count // max(sum(level_counts), 1) for count in level_counts),
        exact_pairs,
    ]
    rows = [(gamma, estimate, total_pairs) for gamma, estimate in enumerate(estimates)]
    schema = (
        f"{comparison.gamma_column} int, estimated_pairs bigint, total_pairs bigint"
    )
    return create_local_dataframe(records.sparkSession, rows, schema)
