"""Tests for the recall and cost of MinHash blocking compared with blocking by country."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, COUNTRY, ID, NAME, PAIR
from firmfold.operators.blocking import pairs_for_rule
from firmfold.queries import jobs
from firmfold.queries.inputs import cleaned_records, mentioned_names
from firmfold.reports.blocking import rule_costs
from firmfold.settings import minhash_rule
from firmfold.storage.scratch import materialize
from tests.support.results import assert_rows, collect_tuples


def test_minhash_blocking_finds_nearly_all_country_rule_merges_and_no_others(
    spark, large_tables
):
    exact, approx = (
        dict(collect_tuples(query(spark, large_tables).select(ID, CLUSTER)))
        for query in (jobs.dedupe_given_model, jobs.dedupe_by_buckets)
    )
    overlap_counts = Counter(
        cluster_id
        for cluster_id, _ in {
            (approx[record_id], exact[record_id]) for record_id in exact
        }
    )
    assert set(overlap_counts.values()) == {1}
    assert len(approx) - len(overlap_counts) >= 0.98 * (
        len(exact) - len(set(exact.values()))
    )


def test_adding_a_country_does_not_change_existing_candidate_pairs(
    spark, sample_tables
):
    records = materialize(cleaned_records(spark, sample_tables))
    new_records = spark.range(2_100).selectExpr(
        "-1 - id", "base64(unhex(md5(string(id))))", "'new'"
    )
    actual = pairs_for_rule(records.union(new_records), minhash_rule()).filter(
        f"{COUNTRY}_l <> 'new'"
    )
    expected = pairs_for_rule(records, minhash_rule())
    assert_rows(actual.select(*PAIR), collect_tuples(expected.select(*PAIR)))


@pytest.mark.parametrize("names", [500, 2_500])
def test_minhash_blocking_compares_under_half_a_percent_of_pairs_at_any_size(
    spark, large_tables, names
):
    us_names = mentioned_names(spark, large_tables).filter(f"{COUNTRY} = 'US'")
    sample = us_names.withColumn(ID, F.xxhash64(NAME)).orderBy(ID).limit(names)
    assert 0 < rule_costs(sample, [minhash_rule()]).first().share < 0.005
