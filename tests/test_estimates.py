"""Tests that approximate queries stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, COUNTRY_L, ID, MENTION_ID, NAME, NAME_L, NAME_R
from firmfold.operators.matching import graded_pairs
from firmfold.operators.training import blocked_pair_counts
from firmfold.queries import estimates
from firmfold.queries.inputs import cleaned_mentions, mentioned_names
from firmfold.queries.shared_sql import MENTIONS, RECORDS, SCORED, build_query
from firmfold.reports.estimates import estimate_distinct_names
from firmfold.settings import COUNTRY_RULE, NAME_COMPARISON
from firmfold.storage.scratch import materialize
from tests.support.results import assert_rows, run_sql, collect_tuples

USABLE_ROWS_CTE = (
    "usable AS (SELECT m.* FROM mentions m JOIN company_mentions USING (mention_id))"
)


def test_distinct_name_estimate_is_within_five_percent_and_ignores_duplicates(spark):
    names = spark.range(200_000).selectExpr(
        f"string(id) AS {NAME}", f"'US' AS {COUNTRY}"
    )
    ((_, row_count, estimate),) = collect_tuples(estimate_distinct_names(names))
    assert row_count == 200_000 and abs(estimate - row_count) <= 0.05 * row_count
    with_duplicates = names.union(names.limit(70_000)).repartition(5)
    assert_rows(estimate_distinct_names(with_duplicates), [("US", 270_000, estimate)])


def test_approx_distinct_names_is_exact_at_low_cardinality(spark, odd_tables):
    exact_sql = "SELECT country, count(*), count(DISTINCT name) FROM usable GROUP BY 1"
    expected = run_sql(build_query(MENTIONS, USABLE_ROWS_CTE, exact_sql), odd_tables)
    assert_rows(
        estimates.approx_distinct_names(spark, odd_tables), collect_tuples(expected)
    )


def test_approx_frequent_names_includes_heavy_hitters_and_excludes_rare_names(
    spark, large_tables
):
    exact_sql = "SELECT name, count(*) FROM usable GROUP BY 1"
    exact_counts = dict(
        collect_tuples(
            run_sql(build_query(MENTIONS, USABLE_ROWS_CTE, exact_sql), large_tables)
        )
    )
    error_bound = sum(exact_counts.values()) / 2_000
    approx_counts = dict(
        collect_tuples(estimates.approx_frequent_names(spark, large_tables))
    )
    assert {
        name for name in exact_counts if exact_counts[name] >= 2 * error_bound
    } <= set(approx_counts)
    for name, estimate in approx_counts.items():
        assert exact_counts[name] >= error_bound >= abs(estimate - exact_counts[name])


def test_approx_score_quantiles_are_within_rank_error_bound(spark, large_tables):
    exact_sql = """SELECT l.country, list(score ORDER BY score) FROM scored
        JOIN records l ON l.id = a JOIN records r ON r.id = b AND r.country = l.country
        GROUP BY 1"""
    scores = dict(
        collect_tuples(run_sql(build_query(RECORDS, SCORED, exact_sql), large_tables))
    )
    quantiles = collect_tuples(estimates.approx_score_quantiles(spark, large_tables))
    assert len(quantiles) == len(scores) * len(estimates.REPORTED_PERCENTILES)
    for country, percentile, pair_count, score in quantiles:
        min_rank = scores[country].index(score) + 1
        tie_count = scores[country].count(score)
        tolerance = 0.01 * pair_count + 1
        assert pair_count == len(scores[country])
        assert (
            min_rank - tolerance
            <= pair_count * percentile / 100
            <= min_rank + tie_count - 1 + tolerance
        )


def test_approx_level_volume_is_close_to_exact_pair_counts(spark, large_tables):
    mentions = cleaned_mentions(spark, large_tables).withColumnRenamed(MENTION_ID, ID)
    exact_counts = blocked_pair_counts(mentions, COUNTRY_RULE, [NAME_COMPARISON])
    approx_counts = collect_tuples(estimates.approx_level_volume(spark, large_tables))
    assert [gamma for gamma, *_ in approx_counts] == list(range(8))
    for gamma, estimate, total_pairs in approx_counts:
        assert total_pairs == sum(exact_counts.values())
        assert (
            abs(estimate - exact_counts[gamma,])
            <= 0.05 * exact_counts[gamma,] + 0.0005 * total_pairs
        )


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_approx_similar_names_has_high_recall_for_different_prefixes(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    names = materialize(mentioned_names(spark, data_dir).withColumn(ID, F.col(NAME)))
    similar_pairs_df = graded_pairs(names, [COUNTRY_RULE], [NAME_COMPARISON], [(6,)])
    pairs = collect_tuples(similar_pairs_df.select(COUNTRY_L, NAME_L, NAME_R))
    expected = {(country, a, b) for country, a, b in pairs if a[:2] != b[:2]}
    actual = {
        row[:3]
        for row in collect_tuples(estimates.approx_similar_names(spark, data_dir))
    }
    assert actual <= expected
    assert len(actual) >= 0.9 * len(expected) > 0
