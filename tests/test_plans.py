"""Physical plan checks that guard against scalability regressions."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from firmfold.queries import candidates, clusters, comparisons, jobs
from tests.support.sessions import configured, get_query_plan


@pytest.fixture
def plans_of(spark, odd_tables, monkeypatch):
    """Return a function that captures a query's final plan and the plans of its intermediate writes."""
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        write_plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda query: "\n".join(
        [get_query_plan(query(spark, odd_tables)), *write_plans]
    )


@pytest.mark.parametrize(
    "query",
    [
        jobs.dedupe_across_countries,
        candidates.candidate_pairs_template,
        candidates.shared_word_pairs,
        clusters.attach_representatives,
        clusters.hub_records,
        clusters.cluster_changes,
    ],
)
def test_plans_have_no_cross_join_forced_broadcast_window_or_row_udf(
    spark, plans_of, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plans = plans_of(query)
    assert not re.findall("CartesianProduct|Broadcast|Window|BatchEvalPython", plans)


def test_each_side_of_a_blocking_join_is_shuffled_once(spark, odd_tables):
    assert (
        get_query_plan(candidates.candidate_pairs_primary(spark, odd_tables)).count(
            "Exchange"
        )
        == 2
    )


def test_similarities_are_computed_once_in_a_single_arrow_eval(plans_of):
    plans = plans_of(comparisons.comparison_levels)
    for fragment in ("ArrowEvalPython", "jaro_winkler(", "jaccard_chars("):
        assert plans.count(fragment) == 1
